"""Deliveries, keys and rules at the edges: nothing is lost, counted twice or accepted by mistake."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from lakecheck.functions.text import is_ascii_digits
from lakecheck.operators import sql_rules
from lakecheck.operators.rules import SqlRule
from lakecheck.plans import registry, revenue
from lakecheck.sources import extracts, tables

RUN = datetime(2026, 2, 1, tzinfo=timezone.utc)


def test_a_line_break_at_the_end_is_not_part_of_a_number(spark):
    row = spark.sql("SELECT '12345678\n' AS cep, '12345678' AS plain").select(is_ascii_digits("cep", 8), is_ascii_digits("plain", 8)).first()
    assert tuple(row) == (False, True)


def test_sql_rule_may_end_in_a_comment(spark):
    verdict = sql_rules.evaluate_sql_rule(spark, SqlRule("SELECT 5 -- rows", "x = 5"))
    assert verdict.passou and verdict.vlr_regra == "5"


def test_rows_without_a_partition_value_come_back(spark, fresh_db):
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "")], "n int, p string")
    for _ in range(2):
        tables.replace_partitions(rows, "t", ["p"])
        assert sorted(r.n for r in spark.table("t").collect()) == [1, 2, 3]


def test_revenue_delivered_again_counts_once(spark, small):
    raw = extracts.read_extract(spark, small, extracts.STATE_REVENUE)
    again = raw.unionByName(raw.withColumn("arquivo", F.lit("again.csv")))
    assert sorted(revenue.monthly_outliers(again).select("nu_ano", "nu_mes", "sg_uf", "total").collect()) == sorted(
        revenue.monthly_outliers(raw).select("nu_ano", "nu_mes", "sg_uf", "total").collect()
    )


def test_repeated_keys_with_a_missing_part_can_conflict(spark):
    rows = [("202512", "1", None, "9", "a"), ("202512", "1", None, "9", "b"), ("202512", "2", "1", "9", "a")]
    establishments = spark.createDataFrame(rows, ["anomes", *registry.EST_KEY, "nome"])
    assert [tuple(r) for r in registry.key_uniqueness(establishments).collect()] == [("202512", 3, 2, 1, 1)]
