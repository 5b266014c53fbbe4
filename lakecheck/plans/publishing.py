"""Write, check, publish: a registry month reaches readers only after it has passed its rules.

A delivery is converted and written to a new folder, a partition for each month. Every month is then
judged by itself. The verdicts are logged, and only after that do the months that passed become partitions
of the published table, where they were written; nothing is copied. Months that failed become
partitions of a table of their own, ``<table>_retida``. A month that is delivered again is judged
again: once it passes it leaves that table, and until then readers keep what was last published.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecheck.operators import audit, suite
from lakecheck.operators.rules import Verdict
from lakecheck.operators.scope import Scope
from lakecheck.operators.suite import RuleSpec, SuiteEntry
from lakecheck.plans import layouts, loads
from lakecheck.plans.layouts import Layout
from lakecheck.sources import extracts, tables

#: Rules that judge the rows they are given; SQL rules choose rows themselves, so they hold nothing back.
GATING_KINDS = ("check_count", "check_unique", "check_completeness", "check_datatype")
RESULT = "nm_tab string, anomes string, recebidas bigint, linhas bigint, regras bigint, falhas bigint, publicado boolean"


def month_rules(entries: Sequence[SuiteEntry], table: str, month: str) -> tuple[RuleSpec, ...]:
    """The rules of a suite that judge this month of a table: those for the latest month, and for it by name."""
    chosen = (e for e in entries if e.table == table and e.selector is not None and (str(e.selector).upper() == "MAX" or e.selector == month))
    return tuple(rule for e in chosen for rule in e.rules if rule.kind in GATING_KINDS)


@dataclass(frozen=True)
class Delivery:
    """A staged delivery of one table and the verdicts on each of its months."""

    layout: Layout
    schema: StructType
    received: dict[str, int]
    staged: dict[str, int]
    places: dict[tuple[str, ...], str]
    verdicts: dict[str, list[Verdict]]

    @property
    def passed(self) -> set[str]:
        return {month for month, found in self.verdicts.items() if all(v.passou for v in found)}


def stage_months(raw: DataFrame, layout: Layout, entries: Sequence[SuiteEntry], database: str, parallelism: int = 4) -> Delivery:
    """Write a delivery to a new folder, exact repeats once, and judge each month of it.

    Rows without a month have none to be published under and are left out.
    """
    spark = raw.sparkSession
    (key,) = layout.partition_by
    raw = raw.where(F.col(key).isNotNull() & (F.col(key) != ""))
    received = dict(raw.groupBy(key).count().collect())
    rows = loads.convert(raw, layout).distinct()
    rows = rows.select(*(c for c in rows.columns if c != key), key)
    folder = f"{tables.table_root(spark, layout.table, database)}/lote_{uuid.uuid4().hex}"
    rows.write.partitionBy(key).parquet(folder)
    staged = spark.read.schema(rows.schema).parquet(folder)

    def judge(month: str) -> list[Verdict]:
        entry = SuiteEntry(layout.table, (key,), month, month_rules(entries, layout.table, month))
        return suite.evaluate_in_scope(spark, entry, Scope(staged.where(F.col(key) == month), key, month))

    months = sorted(received)
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        verdicts = dict(zip(months, pool.map(judge, months)))
    places = tables.written_partitions(spark, folder, rows.schema, [key])
    return Delivery(layout, rows.schema, received, dict(staged.groupBy(key).count().collect()), places, verdicts)


def publish_passed(spark: SparkSession, deliveries: Sequence[Delivery], database: str, run_ts: datetime | None = None) -> DataFrame:
    """Log the verdicts, publish the months that passed and hold back the rest; one row for each month."""
    run_ts = audit.utc(run_ts)
    audit.create_audit_table(spark, database=database)
    logged = [
        audit.verdict_rows(spark, d.layout.table, *d.layout.partition_by, month, run_ts, found)
        for d in deliveries
        for month, found in d.verdicts.items()
        if found
    ]
    if logged:
        audit.append(reduce(DataFrame.unionByName, logged), database=database)
    result = []
    for d in deliveries:
        table, held = d.layout.table, f"{d.layout.table}_retida"
        for name, passes in ((table, True), (held, False)):
            tables.create_empty_table(spark, name, d.schema, d.layout.partition_by, d.layout.description, d.layout.comments(), database)
            chosen = {values: place for values, place in d.places.items() if (values[0] in d.passed) is passes}
            tables.switch_partitions(spark, name, chosen, database)
        tables.drop_partitions(spark, held, {(month,) for month in d.passed}, database)
        for month, found in d.verdicts.items():
            failed = sum(not v.passou for v in found)
            result.append((table, month, d.received[month], d.staged.get(month, 0), len(found), failed, not failed))
    return spark.createDataFrame(result, RESULT)


def gated_registry_publish(spark: SparkSession, base_dir: str, database: str = "publicado", run_ts: datetime | None = None) -> DataFrame:
    """Publish the registry months that pass the declared suite; the result says what became of each month."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {tables.qualified(database, None)}")
    entries = suite.suite_from_rules(extracts.read_extract(spark, base_dir, extracts.RULES))

    def stage(layout: Layout) -> Delivery:
        return stage_months(extracts.read_extract(spark, base_dir, layout.extract), layout, entries, database)

    with ThreadPoolExecutor(max_workers=len(layouts.REGISTRY_FACTS)) as pool:
        return publish_passed(spark, list(pool.map(stage, layouts.REGISTRY_FACTS)), database, run_ts)
