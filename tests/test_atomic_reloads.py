"""Reloads that are stopped on purpose: readers find only old rows or only new ones."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lakecheck.sources import tables


class Stopped(RuntimeError):
    """Raised by the test to stop a load between two catalog calls."""


def rows(spark, months, version):
    return spark.createDataFrame([(k, version, m) for m in months for k in range(3)], "id long, versao string, mes string")


def contents(spark, name):
    return {tuple(r) for r in spark.table(name).groupBy("mes", "versao").agg(F.count("*")).collect()}


def test_a_reload_stopped_after_any_catalog_call_mixes_no_versions(spark, fresh_db, monkeypatch):
    old_months, new_months = ["1", "2", "3", ""], ["2", "3", "", "a=b/c"]
    old = {(m or None, "old", 3) for m in old_months}
    new = {(m or None, "new", 3) for m in new_months}
    run, seen = SparkSession.sql, []
    for allowed in range(40):
        name = f"t{allowed}"
        tables.replace_table(rows(spark, old_months, "old"), name, ["mes"])
        calls = {"left": allowed}

        def limited(self, query, *args, **kwargs):
            if query.startswith(("ALTER", "DROP", "CREATE", "COMMENT")):
                if not calls["left"]:
                    raise Stopped
                calls["left"] -= 1
            return run(self, query, *args, **kwargs)

        monkeypatch.setattr(SparkSession, "sql", limited)
        try:
            tables.replace_table(rows(spark, new_months, "new"), name, ["mes"])
            finished = True
        except Stopped:
            finished = False
        monkeypatch.setattr(SparkSession, "sql", run)
        seen.append(contents(spark, name))
        assert seen[-1] in (old, new)
        tables.replace_table(rows(spark, new_months, "new"), name, ["mes"])
        assert contents(spark, name) == new
        if finished:
            break
    assert finished and old in seen and seen[-1] == new
    assert tables.existing_partitions(spark, name) == {("2",), ("3",), (tables.NO_VALUE,), ("a=b/c",)}


def test_partitions_of_a_batch_switch_together(spark, fresh_db):
    tables.replace_partitions(rows(spark, ["1", "2"], "old"), "t", ["mes"])
    tables.replace_partitions(rows(spark, ["2", "3"], "new"), "t", ["mes"])
    assert contents(spark, "t") == {("1", "old", 3), ("2", "new", 3), ("3", "new", 3)}
    tables.switch_partitions(spark, "t", {})
    assert len(contents(spark, "t")) == 3


@pytest.mark.parametrize("keys", [["mes"], ["versao", "mes"]])
def test_a_table_without_rows_replaces_one_with_rows(spark, fresh_db, keys):
    tables.replace_table(rows(spark, ["1"], "old"), "t", keys)
    tables.replace_table(rows(spark, [], "new"), "t", keys)
    assert spark.table("t").count() == 0 and tables.existing_partitions(spark, "t") == set()
