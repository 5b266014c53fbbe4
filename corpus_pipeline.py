"""From raw documents to token files: the stages that prepare a training corpus, in order.

Each stage takes all documents that the one before it kept, and returns them with the columns that
``documents`` has; the last one returns the index of the token files. Documents are told apart by
doc_id, so rows without one end at the first stage that has to tell them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm import decontamination, language, mixing, near_copies, token_files
from lakecheck.llm.texts import new_shared_folder, read_table

#: A document stays if its likeliest language has at least this score.
LEAST_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters, and those that no learnt language fits.

    Where no document has both a text and a language to learn from, all documents with letters stay.
    """
    model = language.train(docs.where(~language.held_out()))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.predicted(spark, model, F.col("text"))
    return docs.where(found["score"] >= LEAST_LANGUAGE_SCORE)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the least doc_id of every group of near copies, once.

    Rows that share a doc_id but not their text all stay.
    """
    groups = near_copies.near_copy_groups(docs, shingle=3, bits=2)
    kept = groups.where("doc_id = component_id").select("doc_id")
    rows = docs.join(kept, "doc_id", "left_semi").withColumn("__text_hash", F.xxhash64("text"))
    return rows.dropDuplicates(["doc_id", "__text_hash"]).drop("__text_hash")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources come near their target weights."""
    return mixing.mix(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token files of the mix and returns where each document stands in them."""
    return token_files.token_file_index(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-copy removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        folder = new_shared_folder(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
