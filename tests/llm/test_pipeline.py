"""The stages one after another, on the small tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from lakecheck.llm.texts import read_table


def test_stages_keep_the_columns_and_one_of_each_group(spark, small, tmp_path):
    docs = read_table(spark, small, "documents")
    columns, counts = docs.columns, [docs.count()]
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, small).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        counts.append(docs.count())
        assert k == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
    assert counts[0] >= counts[1] >= counts[2] >= counts[3] > 0 and counts[4] == counts[5]
    rows = sorted(docs.collect(), key=lambda r: r.start)
    assert all(a.start + a.n_tokens == b.start and a.doc_id <= b.doc_id for a, b in zip(rows, rows[1:]))


def test_stages_take_empty_documents(spark, small):
    docs = read_table(spark, small, "documents").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small).count() == 0


def test_documents_without_known_languages_stay(spark, small):
    docs = read_table(spark, small, "documents").withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, small)
    assert kept.count() == docs.where(F.col("text").rlike(r"\p{L}")).count() > 0


def test_different_texts_with_one_id_stay(spark):
    texts = ["one text about rivers and the boats on them", "quite another text, on mountains and their goats"]
    docs = spark.createDataFrame([(1, texts[0]), (1, texts[1]), (1, texts[0]), (2, texts[0])], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == sorted((1, text) for text in texts)
