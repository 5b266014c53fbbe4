"""Approximate monitoring statistics for very large snapshots.

* distinct roots use HyperLogLog++ (``approx_count_distinct``): a fixed-size sketch per group,
  merged map-side, independent of row order and of repeated rows;
* capital quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``) with a rank
  error of at most N / ``accuracy``;
* the top municipalities are counted exactly -- grouping by a code list of a few thousand values
  combines map-side into one row per code and task, which is cheaper than any sketch;
* e-mail completeness is estimated from an independent Bernoulli sample of the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions import parse
from lakecheck.sources import extracts

ROOT = "cd_cnpj_basico"


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return extracts.read_extract(spark, base_dir, name)


def distinct_roots(tables_by_name: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Estimated distinct company roots per extract and month (relative standard error ``rsd``)."""
    parts = [
        df.groupBy("anomes")
        .agg(F.approx_count_distinct(ROOT, rsd).cast("double").alias("raizes_estimadas"))
        .select(F.lit(name).alias("tabela"), "anomes", "raizes_estimadas")
        for name, df in tables_by_name.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def approx_distinct_roots(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_roots({n: _read(spark, base_dir, n) for n in extracts.REGISTRY_EXTRACTS})


def capital_quantiles(companies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of share capital per month."""
    capital = parse.decimal_comma(F.col("vl_capital_social"))
    q = F.percentile_approx(F.col("capital"), [0.5, 0.9, 0.99], accuracy)
    per_month = (
        companies.select("anomes", capital.alias("capital"))
        .where(F.col("capital").isNotNull())
        .groupBy("anomes")
        .agg(F.count(F.lit(1)).alias("linhas"), q.alias("q"))
    )
    return per_month.select(
        "anomes",
        "linhas",
        F.col("q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("q")[1].cast("decimal(18,2)").alias("p90"),
        F.col("q")[2].cast("decimal(18,2)").alias("p99"),
    )


def approx_capital_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return capital_quantiles(_read(spark, base_dir, extracts.COMPANIES))


def top_municipalities(establishments: DataFrame, month: str = "202512", n: int = 10) -> DataFrame:
    """The ``n`` municipalities with the most establishment rows in one month."""
    counts = (
        establishments.where((F.col("anomes") == month) & F.col("cd_municipio").isNotNull())
        .groupBy("cd_municipio")
        .agg(F.count(F.lit(1)).cast("double").alias("linhas_estimadas"))
    )
    return counts.orderBy(F.col("linhas_estimadas").desc(), F.col("cd_municipio")).limit(n)


def approx_top_municipalities(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_municipalities(_read(spark, base_dir, extracts.ESTABLISHMENTS))


def sampled_email_share(
    establishments: DataFrame, month: str = "202512", fraction: float = 0.01, seed: int | None = 17
) -> DataFrame:
    """E-mail completeness of one month estimated from a Bernoulli sample (each row kept
    independently with probability ``fraction``)."""
    sample = establishments.where(F.col("anomes") == month).sample(
        withReplacement=False, fraction=fraction, seed=seed
    )
    email = F.col("ds_email")
    agg = sample.agg(
        F.count(F.lit(1)).alias("amostra"),
        F.count_if(email.isNull() | (email == "")).alias("faltantes"),
    )
    return agg.select(
        "amostra",
        F.when(F.col("amostra") > 0, F.col("faltantes").cast("double") / F.col("amostra") * 100).alias("pct_estimado"),
    )


def sampled_email_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampled_email_share(_read(spark, base_dir, extracts.ESTABLISHMENTS))
