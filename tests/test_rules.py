"""Rule types on small DataFrames built here, including empty and odd inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakecheck.operators import rules, sql_rules
from lakecheck.operators.rules import CompletenessRule, SqlRule, TypeRule, UniqueRule, VolumeRule


def _one(df, rule):
    (v,) = rules.evaluate(df, [rule])
    return v.regra, v.vlr_regra, v.passou


def test_volume(spark):
    df = spark.range(5)
    assert _one(df, VolumeRule(5)) == ("Volume (Min 5)", "5", True)
    assert _one(df, VolumeRule(6)) == ("Volume (Min 6)", "5", False)


def test_completeness_text_counts_empty_but_not_blank(spark):
    df = spark.createDataFrame([("a",), ("",), (" ",), (None,)], "c string")
    assert _one(df, CompletenessRule("c")) == ("Completude (c)", "50.00% incompleto", False)
    assert _one(df, CompletenessRule("c", 0.5))[2] is True


def test_completeness_numbers_count_only_null(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (float("nan"),), (None,)], "c double")
    assert _one(df, CompletenessRule("c")) == ("Completude (c)", "25.00% incompleto", False)


def test_completeness_rounding_and_unrounded_verdict(spark):
    one_in_800 = spark.range(800).select(F.when(F.col("id") == 0, None).otherwise("x").alias("c"))
    assert _one(one_in_800, CompletenessRule("c"))[1:] == ("0.12% incompleto", False)
    tiny = spark.range(100000).select(F.when(F.col("id") == 0, None).otherwise("x").alias("c"))
    assert _one(tiny, CompletenessRule("c"))[1:] == ("0.00% incompleto", False)


def test_completeness_on_empty_scope_passes(spark):
    df = spark.createDataFrame([], "c string")
    assert _one(df, CompletenessRule("c")) == ("Completude (c)", "TABELA_VAZIA", True)


def test_unique_counts_repeated_values_with_null_as_one(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "c int")
    assert _one(df, UniqueRule("c")) == ("Unicidade (c)", "2 duplicados", False)
    df = spark.createDataFrame([(1,), (2,), (None,)], "c int")
    assert _one(df, UniqueRule("c"))[1:] == ("0 duplicados", True)
    assert _one(spark.createDataFrame([], "c int"), UniqueRule("c"))[1:] == ("0 duplicados", True)


def test_unique_on_column_named_count_and_composite_key(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b")], "count int, k string")
    assert _one(df, UniqueRule("count"))[1] == "1 duplicados"
    assert _one(df, UniqueRule(("count", "k")))[1] == "1 duplicados"


def test_types_match_by_substring_and_exact_name(spark):
    df = spark.createDataFrame([(1, 2, ("x",))], "b bigint, i int, s struct<name:string>")
    assert _one(df, TypeRule("b", "int")) == ("Tipo (b)", "Real: bigint | Exp: int", True)
    assert _one(df, TypeRule("i", "integer"))[2] is False
    assert _one(df, TypeRule("s", "string")) == ("Tipo (s)", "Real: struct<name:string> | Exp: string", True)
    assert _one(df, TypeRule("B", "bigint")) == ("Tipo (B)", "COLUNA AUSENTE", False)
    assert _one(df, TypeRule("missing", "int"))[1:] == ("COLUNA AUSENTE", False)


def test_rules_together_equal_rules_alone(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", None), ("", 2), (None, 2), ("b", 3)], "t string, n int"
    )
    all_rules = [
        VolumeRule(3), CompletenessRule("t"), CompletenessRule("n", 0.5), UniqueRule("t"), UniqueRule("n"),
        TypeRule("n", "int"),
    ]
    together = rules.evaluate(df, all_rules)
    alone = [rules.evaluate(df, [r])[0] for r in all_rules]
    assert together == alone
    assert rules.evaluate(df.repartition(3), all_rules) == together


def test_missing_column_is_a_failed_verdict(spark):
    df = spark.range(3)
    assert _one(df, CompletenessRule("nope"))[1:] == ("COLUNA AUSENTE", False)
    assert _one(df, UniqueRule("nope"))[1:] == ("COLUNA AUSENTE", False)


def test_sql_rule_first_cell_and_condition(spark):
    spark.createDataFrame([("1000000.00",)], "v string").selectExpr("CAST(v AS DECIMAL(18,2)) AS v").createOrReplaceTempView("money_rule_t")
    v = sql_rules.evaluate_sql_rule(spark, SqlRule("SELECT SUM(v) FROM money_rule_t", "lambda x: x > 1000000"))
    assert (v.regra, v.vlr_regra, v.passou) == ("Custom SQL", "1000000.00", False)
    v = sql_rules.evaluate_sql_rule(spark, SqlRule("SELECT COUNT(*) FROM money_rule_t", "lambda x: x == 1"))
    assert (v.regra, v.vlr_regra, v.passou) == ("Custom SQL", "1", True)


@pytest.mark.parametrize(
    "query",
    [
        "SELECT SUM(no_such_column) FROM money_rule_t",
        "SELECT v FROM money_rule_t WHERE 1 = 0",
        "SELECT MAX(CAST(NULL AS INT)) FROM money_rule_t",
        "DROP TABLE money_rule_t",
        "SELECT COUNT(*) FROM money_rule_t; DROP VIEW money_rule_t",
    ],
)
def test_sql_rule_failures_are_verdicts(spark, query):
    spark.createDataFrame([(1,)], "v int").createOrReplaceTempView("money_rule_t")
    v = sql_rules.evaluate_sql_rule(spark, SqlRule(query, "lambda x: x > 0"))
    assert v.regra == "Erro SQL" and v.passou is False and v.vlr_regra
    assert spark.catalog.tableExists("money_rule_t")


def test_condition_text():
    assert sql_rules.condition_sql("lambda x: x == 0") == "x == 0"
    assert sql_rules.condition_sql("x >= 2 and x < 5") == "x >= 2 and x < 5"
