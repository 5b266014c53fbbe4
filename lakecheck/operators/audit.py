"""The audit log: one row per rule verdict, partitioned by the run date.

Columns: nm_tab, nm_prtc_tab, vlr_prtc_tab, timestamp, regra, vlr_regra, passou, anomesdia.
History reads select by partition (``anomesdia``) wherever a run is known, so Spark prunes the
partitions of other days.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lakecheck.sources import tables

AUDIT_TABLE = "qualidade_dados"

AUDIT_SCHEMA = StructType(
    [
        StructField("nm_tab", StringType()),
        StructField("nm_prtc_tab", StringType()),
        StructField("vlr_prtc_tab", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("regra", StringType()),
        StructField("vlr_regra", StringType()),
        StructField("passou", BooleanType()),
        StructField("anomesdia", StringType()),
    ]
)
AUDIT_COLUMNS = [f.name for f in AUDIT_SCHEMA.fields]

AUDIT_COMMENTS = {
    "nm_tab": "Table checked",
    "nm_prtc_tab": "Partition key names of the checked scope, or N/A for the whole table",
    "vlr_prtc_tab": "Partition values of the checked scope, FULL_LOAD or TABELA_VAZIA",
    "timestamp": "Time of the run (UTC)",
    "regra": "Rule label",
    "vlr_regra": "Metric of the rule as text",
    "passou": "True when the rule passed",
    "anomesdia": "Run date yyyyMMdd (UTC); partition key",
}
AUDIT_DESCRIPTION = "Verdicts of data-quality rules, one row per rule evaluation."

# Substrings that select each rule family in the audit history.
FAMILIES = ("Volume", "Completude", "Unicidade", "Tipo", "Custom")


def run_day(run_ts: datetime) -> str:
    """yyyyMMdd of a run time, in UTC."""
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=timezone.utc)
    return run_ts.astimezone(timezone.utc).strftime("%Y%m%d")


def utc(run_ts: datetime | None) -> datetime:
    if run_ts is None:
        return datetime.now(timezone.utc)
    return run_ts if run_ts.tzinfo else run_ts.replace(tzinfo=timezone.utc)


def create_audit_table(spark: SparkSession, name: str = AUDIT_TABLE, database: str | None = None) -> None:
    """Create the audit table if it does not exist; existing history is kept."""
    tables.create_empty_table(
        spark, name, AUDIT_SCHEMA, ("anomesdia",), AUDIT_DESCRIPTION, AUDIT_COMMENTS, database
    )


def audit_table(spark: SparkSession, name: str = AUDIT_TABLE, database: str | None = None) -> DataFrame:
    return spark.table(tables.qualified(name, database)).select(*AUDIT_COLUMNS)


def verdict_rows(
    spark: SparkSession,
    nm_tab: str,
    nm_prtc_tab: str,
    vlr_prtc_tab: str,
    run_ts: datetime,
    verdicts: Sequence,
) -> DataFrame:
    """Audit rows for the verdicts of one scope (a handful of rows, built on the driver)."""
    run_ts = utc(run_ts)
    day = run_day(run_ts)
    rows = [
        (nm_tab, nm_prtc_tab, vlr_prtc_tab, run_ts, v.regra, v.vlr_regra, bool(v.passou), day)
        for v in verdicts
    ]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def append(rows: DataFrame, name: str = AUDIT_TABLE, database: str | None = None) -> None:
    """Append verdict rows in one commit (verdicts are few: one row per rule)."""
    rows.select(*AUDIT_COLUMNS).coalesce(1).write.insertInto(tables.qualified(name, database))


def run_folder(spark: SparkSession, run_ts: datetime, name: str = AUDIT_TABLE, database: str | None = None) -> str:
    """Staging folder of one run, inside the audit table's root (hidden from table scans)."""
    stamp = utc(run_ts).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{tables.table_root(spark, name, database)}/_runs/{stamp}"


def stage(
    rows: DataFrame,
    run_ts: datetime,
    entry: str,
    name: str = AUDIT_TABLE,
    database: str | None = None,
) -> None:
    """Commit one suite entry's verdicts of a run to the run's staging folder (a new sub-folder).

    ``entry`` identifies the suite entry (letters and digits). Each attempt writes a folder of its
    own and never replaces an existing one; a failed attempt leaves only Spark's hidden temporary
    files, which readers ignore. An entry with no verdicts still leaves an empty committed folder.
    """
    spark = rows.sparkSession
    folder = f"{run_folder(spark, run_ts, name, database)}/entry_{entry}_{uuid.uuid4().hex}"
    rows.select(*AUDIT_COLUMNS).coalesce(1).write.mode("errorifexists").parquet(folder)


def staged_rows(
    spark: SparkSession, run_ts: datetime, name: str = AUDIT_TABLE, database: str | None = None
) -> DataFrame:
    """Verdict rows of a run committed to its staging folder so far (none if nothing is staged)."""
    folder = run_folder(spark, run_ts, name, database)
    try:
        return spark.read.schema(AUDIT_SCHEMA).parquet(f"{folder}/entry_*")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], AUDIT_SCHEMA)


def staged_entries(
    spark: SparkSession, run_ts: datetime, name: str = AUDIT_TABLE, database: str | None = None
) -> set[str]:
    """Identities of the suite entries whose verdicts a run has already committed to staging.

    Read from the names of the committed files, so entries with no verdicts count too.
    """
    folder = run_folder(spark, run_ts, name, database)
    try:
        files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(f"{folder}/entry_*")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    found = files.select(F.regexp_extract("path", r"/entry_([0-9a-f]+)_[0-9a-f]+/", 1).alias("e")).distinct()
    return {r["e"] for r in found.collect() if r["e"]}


def run_rows(
    spark: SparkSession, run_ts: datetime, name: str = AUDIT_TABLE, database: str | None = None
) -> DataFrame:
    """The audit rows of one run (its day's partition only)."""
    run_ts = utc(run_ts)
    return audit_table(spark, name, database).where(
        (F.col("anomesdia") == run_day(run_ts)) & (F.col("timestamp") == F.lit(run_ts))
    )


def by_family(history: DataFrame, family: str) -> DataFrame:
    """History rows whose rule label contains ``family`` (case-sensitive), all columns unchanged."""
    return history.where(F.col("regra").contains(family))


def with_families(history: DataFrame) -> DataFrame:
    """History rows with the rule family (``familia``) whose name their label contains, once for each family."""
    found = F.filter(F.array(*map(F.lit, FAMILIES)), lambda family: F.col("regra").contains(family))
    return history.select(F.explode(found).alias("familia"), *AUDIT_COLUMNS)


def newest_of_family(spark: SparkSession, family: str, name: str = AUDIT_TABLE, database: str | None = None) -> DataFrame:
    """The verdicts of one rule family in the audit table, newest first."""
    return by_family(audit_table(spark, name, database), family).orderBy(F.desc("timestamp"), "nm_tab", "regra")
