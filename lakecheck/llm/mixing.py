"""Mixing sources to target weights: how often each document goes into the training mix.

Everything is DataFrame work. Sizes are words. A source whose target is ``rate`` times its size
gives every document ``floor(rate)`` times, and once more with the fraction as the probability.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.llm.texts import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source that are drawn together, so that a source of any size is spread over tasks.
DRAWN_TOGETHER = 2_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """source, source_size, target and n_documents, from rows of source and size.

    Sources in code point order, null last, take the weights in turn. Together they are to give
    ``share`` times all words. A target stops at ``most`` times the source's size, and what is over
    goes to the others by weight. Sorted by the level at which each would stop, the sources that
    stop come first, so running sums give the final level without repeated rounds.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_documents"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn("cap", most * F.col("source_size"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    stopped = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighed.withColumn("level", (share * F.sum("source_size").over(every) - stopped) / sharing)
    final = F.max(F.when(F.col("cap") > F.col("weight") * F.col("level"), F.col("level"))).over(every)
    target = F.least(F.col("cap"), F.col("weight") * F.coalesce(final, F.lit(float("inf"))))
    return levels.select("source", "source_size", "n_documents", target.alias("target"))


def plan_mix(documents: DataFrame, kept: Column, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, most: float = 2.0, seed: int = 42) -> DataFrame:
    """``kept`` (as column row), size, source_size, target and copies of every document.

    The draws of a source go through its documents in order of size: with a step of the fraction
    and a start from a hash of the seed, every document has exactly that probability, and documents
    of like size are drawn evenly, so a source's words come near its target. Reruns agree.

    Null and empty texts have size 0. A null source is a source of its own. Repeated rows are
    documents of their own. An empty table gives an empty plan.
    """
    rows = documents.select(kept.alias("row"), "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    targets = source_targets(rows.select("source", "size"), weights, share, most).withColumnRenamed("source", "of")
    planned = rows.join(targets, rows["source"].eqNullSafe(targets["of"])).drop("of")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    groups = F.ceil(F.col("n_documents") / DRAWN_TOGETHER)
    planned = planned.withColumn("rate", rate).withColumn("part", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), groups))
    place = F.row_number().over(Window.partitionBy("source", "part").orderBy(F.col("size").desc(), F.xxhash64(F.lit(seed + 1), "doc_id")))
    start = F.pmod(F.xxhash64(F.lit(seed + 2), "source", "part"), F.lit(1 << 30)) / (1 << 30)
    fraction = F.col("rate") - F.floor("rate")
    once_more = F.floor(place * fraction + start) - F.floor((place - 1) * fraction + start)
    return planned.select("row", "size", "source_size", "target", (F.floor("rate") + once_more).alias("copies"))


def mix(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mix with the columns they had, each as often as the mix takes it."""
    plan = plan_mix(documents, F.struct("*"), **options).where("copies > 0")
    return plan.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each of the ``documents`` the mix takes."""
    plan = plan_mix(read_table(spark, base_dir, "documents"), F.struct("doc_id"))
    return plan.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
