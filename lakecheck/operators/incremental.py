"""Suite runs that read only what changed since the last run.

What a rule needs of a partition is measured once and kept: its rows, its missing values, its repeated
keys, and for keys that must be unique across partitions how often each one occurs. The measures belong
to the partition's mark, a checksum of its files' names, sizes and times, so a partition that was
replaced or appended to is measured anew, and one that was not is never read again. Verdicts are put
together from the measures, so they equal those of a full run.

The measures are a small table beside the audit log (one row for each partition and measure); key
counts are written to folders that the table names. A run that is stopped before it records its
measures takes them again. SQL and consistency rules may read anything and are judged anew each time, as
are rules whose partition keys are not those of the table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakecheck.functions.text import is_missing
from lakecheck.operators import audit, rules, scope, suite
from lakecheck.operators.rules import CompletenessRule, TypeRule, UniqueRule, Verdict, VolumeRule
from lakecheck.operators.suite import SuiteEntry
from lakecheck.sources import tables

MEASURES = StructType([StructField(name, StringType()) for name in ("nm_tab", "marca", "medida", "valor")])
RESULT = "id_regra bigint, nm_tab string, nm_prtc_tab string, vlr_prtc_tab string, regra string, vlr_regra string, passou boolean"
ROWS = "linhas"


def _missing(column: str) -> str:
    return f"ausentes:{column}"


def _repeated(columns: Sequence[str]) -> str:
    return f"repetidas:{list(columns)}"


class MeasuredTable:
    """A table's partitions with their marks, and the measures known of them."""

    def __init__(self, spark: SparkSession, name: str, kept: DataFrame, folder: str, database: str | None = None):
        self.name, self.folder = name, folder
        self.rows = spark.table(tables.qualified(name, database))
        self.keys, self.marks = tables.partition_marks(spark, name, database)
        found = kept.where(F.col("nm_tab") == name).select("marca", "medida", "valor").distinct().collect()
        self.known = {(r["marca"], r["medida"]): r["valor"] for r in found}
        self.new: dict[tuple[str, str], str] = {}

    def add(self, mark: str, measure: str, value: object) -> None:
        self.known[mark, measure] = self.new[mark, measure] = str(value)

    def number(self, mark: str, measure: str) -> int:
        return int(self.known[mark, measure])

    def unmeasured(self, parts: Sequence[tuple], measure: str) -> list[tuple]:
        return [p for p in parts if (self.marks[p], measure) not in self.known]

    def only(self, parts: Sequence[tuple]) -> DataFrame:
        """The rows of some partitions; Spark prunes the others."""
        if not self.keys or len(parts) == len(self.marks):
            return self.rows
        schema = [self.rows.schema[k] for k in self.keys]

        def value(part: tuple) -> Column:
            return F.struct(*(F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(part, schema)))

        return self.rows.where(F.struct(*self.keys).isin([value(p) for p in parts]))

    def count(self, parts: Sequence[tuple], columns: Sequence[str] = ()) -> None:
        """Measure rows and missing values, all partitions that lack any of them in one job."""
        wanted = [ROWS, *map(_missing, columns)]
        todo = [p for p in parts if any((self.marks[p], m) not in self.known for m in wanted)]
        if not todo:
            return
        counts = [F.count_if(is_missing(c, isinstance(self.rows.schema[c].dataType, StringType))).alias(f"m{i}") for i, c in enumerate(columns)]
        found = self.only(todo).groupBy(*self.keys).agg(F.count(F.lit(1)).alias("n"), *counts).collect()
        width = len(self.keys)
        measured = {tuple(r[:width]): r[width:] for r in found}
        for part in todo:
            for measure, value in zip(wanted, measured.get(part, (0,) * len(wanted))):
                self.add(self.marks[part], measure, value)

    def repeated_keys(self, parts: Sequence[tuple], columns: Sequence[str]) -> int:
        """Key values on more than one row of these partitions taken together."""
        measure = _repeated(columns)
        together = "+".join(sorted(self.marks[p] for p in parts))
        mark = together if len(parts) == 1 else tables.text_mark(together)
        if (mark, measure) not in self.known:
            counted = self._occurrences(parts, columns) if len(parts) > 1 else self.only(parts).groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
            self.add(mark, measure, counted.where("n > 1").count())
        return self.number(mark, measure)

    def _occurrences(self, parts: Sequence[tuple], columns: Sequence[str]) -> DataFrame:
        """How often each key occurs, from the counts kept of each partition."""
        measure = f"chaves:{list(columns)}"
        names = [f"k{i}" for i in range(len(columns))]
        todo = self.unmeasured(parts, measure)
        if todo:
            folder = f"{self.folder}/{uuid.uuid4().hex}"
            marks = {self.marks[p]: p for p in todo}
            of_part = F.create_map(*(x for m, p in marks.items() for x in (F.lit(_label(p)), F.lit(m))))
            label = F.to_json(F.array(*(F.col(k).cast("string") for k in self.keys)))
            keyed = self.only(todo).select(of_part[label].alias("marca"), *(F.col(c).alias(n) for c, n in zip(columns, names)))
            keyed.groupBy("marca", *names).agg(F.count(F.lit(1)).alias("n")).write.parquet(folder)
            for mark in marks:
                self.add(mark, measure, folder)
        marks = [self.marks[p] for p in parts]
        folders = sorted({self.known[m, measure] for m in marks})
        counts = self.rows.sparkSession.read.parquet(*folders).where(F.col("marca").isin(marks))
        return counts.groupBy(*names).agg(F.sum("n").alias("n"))


def _label(part: tuple) -> str:
    return json.dumps([None if v is None else str(v) for v in part], ensure_ascii=False, separators=(",", ":"))


def resolve(table: MeasuredTable, entry: SuiteEntry) -> tuple[str, str, list[tuple]]:
    """The labels and partitions of an entry's scope, found without reading rows of measured partitions."""
    parts = list(table.marks)
    if not entry.keys or entry.selector is None:
        return scope.FULL_NAMES, scope.FULL_VALUES, parts
    places = [table.keys.index(k) for k in entry.keys]

    def chosen(part: tuple) -> tuple:
        return tuple(part[i] for i in places)

    if str(entry.selector).upper() != "MAX":
        labels = scope.fixed(table.rows, entry.keys, entry.selector)
        wanted = [F.lit(v).cast(table.rows.schema[k].dataType) for k, v in zip(entry.keys, scope.split_selector(entry.keys, entry.selector))]
        values = tuple(table.rows.sparkSession.range(1).select(*wanted).first())
        return labels.nm_prtc_tab, labels.vlr_prtc_tab, [p for p in parts if chosen(p) == values]
    table.count(parts)
    filled = [p for p in parts if table.number(table.marks[p], ROWS)]
    names = " | ".join(entry.keys)
    if not filled:
        return names, rules.EMPTY_SCOPE, []
    top = max(map(chosen, filled), key=lambda values: [(v is not None, v) for v in values])
    return names, " | ".join(map(str, top)), [p for p in filled if chosen(p) == top]


def judge(spark: SparkSession, entry: SuiteEntry, table: MeasuredTable) -> tuple[str, str, list[Verdict]]:
    """Labels and verdicts of an entry, in declared order, from measures where a rule allows it."""
    if entry.selector is not None and not set(entry.keys) <= set(table.keys):
        return suite.judge(spark, entry, lambda _: table.rows)
    names, values, parts = resolve(table, entry)
    built = [(spec, None if spec.problem() else spec.build()) for spec in entry.rules if spec.kind in rules.RULE_KINDS]
    complete = [r.column for _, r in built if isinstance(r, CompletenessRule) and rules.has_column(table.rows, r.column)]
    if any(isinstance(r, (VolumeRule, CompletenessRule)) for _, r in built):
        table.count(parts, list(dict.fromkeys(complete)))

    def total(measure: str) -> int:
        return sum(table.number(table.marks[p], measure) for p in parts)

    verdicts = []
    for spec, rule in built:
        columns = rule.columns if isinstance(rule, UniqueRule) else (rule.column,) if isinstance(rule, CompletenessRule) else ()
        if not all(rules.has_column(table.rows, c) for c in columns):
            verdicts.append(Verdict(rule.label, rules.MISSING_COLUMN, False))
        elif isinstance(rule, VolumeRule):
            verdicts.append(rules.volume_verdict(rule, total(ROWS)))
        elif isinstance(rule, CompletenessRule):
            verdicts.append(rules.completeness_verdict(rule, total(ROWS), total(_missing(rule.column))))
        elif isinstance(rule, UniqueRule):
            verdicts.append(rules.unique_verdict(rule, table.repeated_keys(parts, columns) if parts else 0))
        elif isinstance(rule, TypeRule):
            verdicts.append(rules.type_verdict(table.rows, rule))
        else:
            rows = table.only(parts) if parts else table.rows.where(F.lit(False))
            verdicts += suite.evaluate_in_scope(spark, replace(entry, rules=(spec,)), scope.Scope(rows, names, values))
    return names, values, verdicts


def run_changed(
    spark: SparkSession,
    entries: Sequence[SuiteEntry],
    run_ts: datetime | None = None,
    audit_name: str = audit.AUDIT_TABLE,
    database: str | None = None,
    parallelism: int = 8,
) -> DataFrame:
    """Judge a suite on the catalog's tables, reading only partitions that changed; one row per rule.

    The verdicts are appended to the audit log. Running again with the same ``run_ts`` adds none twice.
    A table or rule that can't be read gets failed verdicts, as in :func:`lakecheck.operators.suite.run_suite`.
    """
    run_ts = audit.utc(run_ts)
    audit.create_audit_table(spark, audit_name, database)
    measures = f"{audit_name}_medidas"
    tables.create_empty_table(spark, measures, MEASURES, comment="Measures of partitions that rules were judged by.", database=database)
    kept = spark.table(tables.qualified(measures, database))
    folder = f"{tables.table_root(spark, measures, database)}/chaves"
    todo: dict[str, list[SuiteEntry]] = {}
    for entry in entries:
        todo.setdefault(entry.table, []).append(entry)

    def run_table(name: str) -> tuple[list, list]:
        """Entries of one table share its measures, so they run one after another."""
        try:
            table = MeasuredTable(spark, name, kept, folder, database)
        except suite.RULE_ERRORS as exc:
            return [(e, suite.failed_entry(e, exc)) for e in todo[name]], []
        judged = []
        for entry in todo[name]:
            try:
                judged.append((entry, judge(spark, entry, table)))
            except suite.RULE_ERRORS:
                judged.append((entry, suite.judge(spark, entry, lambda _: table.rows)))
        return judged, [(name, mark, measure, value) for (mark, measure), value in table.new.items()]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        done = list(pool.map(run_table, todo))
    new = [row for _, rows in done for row in rows]
    if new:
        spark.createDataFrame(new, MEASURES).coalesce(1).write.insertInto(tables.qualified(measures, database))
    judged = [pair for pairs, _ in done for pair in pairs]
    logs = [audit.verdict_rows(spark, e.table, names, values, run_ts, verdicts) for e, (names, values, verdicts) in judged if verdicts]
    if logs:
        logged = audit.run_rows(spark, run_ts, audit_name, database)
        audit.append(reduce(DataFrame.unionByName, logs).exceptAll(logged), audit_name, database)
    result = [
        (spec.rule_id, e.table, names, values, v.regra, v.vlr_regra, v.passou)
        for e, (names, values, verdicts) in judged
        for spec, v in zip((s for s in e.rules if s.kind in rules.RULE_KINDS), verdicts)
    ]
    return spark.createDataFrame(result, RESULT)
