"""Continuous ingestion and monitoring with Structured Streaming.

Every job reads newly arrived extract files with Spark's file source and keeps its progress in a
checkpoint folder, so a stopped job restarts where it left off: files already committed are not
read again and no file is skipped.

* :func:`ingest_establishments` -- converts arriving establishment rows (as the batch load does)
  and appends them to a month-partitioned Parquet table through Spark's file sink. The sink's
  commit log makes the output exactly-once; read it with :func:`read_sink`, which honours that
  log, rather than by listing files.
* :func:`partition_volume` -- running row counts and latest arrival per (extract, month); late
  files of an older month update that month, however late. The state has one row per month.
* :func:`audit_failures` -- failed verdicts per (table, day) from the audit log, repeated rows
  once, with one alert row emitted the first time a (table, day) fails.
* :func:`hospital_beds_by_state` -- per-state monthly bed totals kept current as monthly files
  (some a quarter late) arrive; a later delivery of a facility-month replaces the earlier one.

Where a result must be replaced rather than appended, ``foreachBatch`` writes it idempotently:
replaying a micro-batch after a failure writes the same contents again. A stream writes in a session
of its own: a session that has read such a table before calls ``spark.catalog.refreshTable`` to see
what came since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakecheck.plans import hospital, layouts, loads
from lakecheck.sources import tables
from lakecheck.sources.delimited import text_schema


def file_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Newly arrived Parquet extract files under ``path`` (a folder or glob), oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# --- establishment ingestion ------------------------------------------------------------------------


def ingest_establishments(
    stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append converted establishment rows to ``table_path``, partitioned by month, exactly once."""
    layout = layouts.ESTABLISHMENTS
    rows = loads.convert(stream, layout)
    writer = (
        rows.writeStream.format("parquet")
        .partitionBy(*layout.partition_by)
        .option("checkpointLocation", checkpoint)
        .option("path", table_path)
        .outputMode("append")
    )
    return _run(writer, available_now)


def read_sink(spark: SparkSession, table_path: str, schema: StructType | None = None) -> DataFrame:
    """Read a streaming file sink through its commit log (files of failed attempts are ignored).

    The partition column keeps the declared text type when ``schema`` is given.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path)


def establishment_schema() -> StructType:
    """Schema of the establishment table written by :func:`ingest_establishments` (all text)."""
    return text_schema(layouts.ESTABLISHMENTS.columns)


# --- running partition volumes ----------------------------------------------------------------------


def partition_volume(
    streams: dict[str, DataFrame], table: str, checkpoint: str, available_now: bool = True,
    database: str | None = None,
) -> StreamingQuery:
    """Keep (tabela, anomes, linhas, ultima_chegada) current in ``table``.

    One streaming aggregation over the union of the extract streams; each micro-batch replaces the
    table with the complete (small) state, which makes replays idempotent.
    """
    parts = [s.select(F.lit(name).alias("tabela"), "anomes", "recebido_em") for name, s in streams.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.groupBy("tabela", "anomes").agg(
        F.count(F.lit(1)).alias("linhas"), F.max("recebido_em").alias("ultima_chegada")
    )

    def write(batch: DataFrame, _batch_id: int) -> None:
        tables.replace_table(
            batch,
            table,
            comment="Rows received and latest arrival per extract and month, kept by a streaming job.",
            database=database,
        )

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


# --- audit failures ---------------------------------------------------------------------------------


def audit_failures(
    history_stream: DataFrame,
    totals_table: str,
    alerts_table: str,
    checkpoint: str,
    available_now: bool = True,
    database: str | None = None,
) -> StreamingQuery:
    """Count failed verdicts per (nm_tab, anomesdia); raise one alert row per (nm_tab, anomesdia).

    Each micro-batch touches a few days. The failed verdicts of those days, the stored ones and the
    new, are kept once each in ``<totals_table>_vereditos``, and the days' totals are counted from
    them. So a verdict counts however late it arrives, repeats count once, and a replayed batch
    neither double-counts nor alerts twice.
    """
    key = ["nm_tab", "anomesdia"]
    seen_table = f"{totals_table}_vereditos"
    totals_full, seen_full, alerts_full = (tables.qualified(t, database) for t in (totals_table, seen_table, alerts_table))

    def write(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        failed = batch.where(~F.col("passou")).distinct().cache()
        days = failed.select("anomesdia").distinct()
        if spark.catalog.tableExists(seen_full):
            stored = spark.table(seen_full).join(days, "anomesdia", "left_semi").select(*failed.columns)
            seen = tables.replace_partitions(stored.unionByName(failed).distinct(), seen_table, ["anomesdia"], database=database)
        else:
            seen = tables.replace_partitions(failed, seen_table, ["anomesdia"], database=database)
        batch = (
            seen.join(days, "anomesdia", "left_semi")
            .groupBy(*key)
            .agg(F.count(F.lit(1)).alias("falhas"), F.min("timestamp").alias("primeira_falha"))
            .cache()
        )
        if spark.catalog.tableExists(totals_full):
            merged = spark.table(totals_full).join(batch.select(*key), key, "left_anti").unionByName(batch)
        else:
            merged = batch
        tables.replace_table(
            merged, totals_table, comment="Failed verdicts per table and day, kept by a streaming job.", database=database
        )
        new_alerts = batch.select(*key, F.col("primeira_falha").alias("alertado_em"))
        if spark.catalog.tableExists(alerts_full):
            new_alerts = new_alerts.join(spark.table(alerts_full).select(*key), key, "left_anti")
            new_alerts.write.insertInto(alerts_full)
        else:
            tables.replace_table(
                new_alerts, alerts_table, comment="One alert per table and day with a failed verdict.", database=database
            )
        batch.unpersist()
        failed.unpersist()

    writer = history_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


# --- hospital beds by state ---------------------------------------------------------------------------

BEDS_STATE_TABLE = "leitos_por_estabelecimento_atual"
BEDS_TOTALS_TABLE = "leitos_por_uf_mes"


def hospital_beds_by_state(
    beds_stream: DataFrame,
    checkpoint: str,
    state_table: str = BEDS_STATE_TABLE,
    totals_table: str = BEDS_TOTALS_TABLE,
    available_now: bool = True,
    database: str | None = None,
) -> StreamingQuery:
    """Keep per-(COMP, UF) bed totals current while monthly hospital files arrive.

    Each micro-batch touches a few months. For each touched month the current facility rows
    (one per CNES, the latest delivery) are merged with the batch's rows, and that month's
    partitions of the facility table and of the totals table are replaced. Other months are not
    read or written, and replaying a batch gives the same partitions.
    """
    rows = beds_stream.where(~hospital.is_header()).select(
        *[f.expr() for f in layouts.HOSPITAL_BEDS.fields], "arquivo", "recebido_em"
    )
    columns = layouts.HOSPITAL_BEDS.columns
    state_full = tables.qualified(state_table, database)

    def write(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.cache()
        months = [r[0] for r in batch.select("COMP").distinct().collect()]
        incoming = batch.select(*columns, "recebido_em")
        if spark.catalog.tableExists(state_full):
            current = spark.table(state_full).where(F.col("COMP").isin(months)).select(*columns, "recebido_em")
            incoming = incoming.unionByName(current)
        values = [c for c in columns if c not in ("COMP", "CNES")]
        best = (
            incoming.groupBy("COMP", "CNES")
            .agg(F.max(F.struct("recebido_em", *values)).alias("b"))
            .select("COMP", "CNES", *[F.col(f"b.{c}").alias(c) for c in values], F.col("b.recebido_em").alias("recebido_em"))
            .select(*columns, "recebido_em")
        )
        stored = tables.replace_partitions(best, state_table, ["COMP"], database=database)
        touched = stored.where(F.col("COMP").isin(months))
        tables.replace_partitions(hospital.beds_by_state_month(touched), totals_table, ["COMP"], database=database)
        batch.unpersist()

    writer = rows.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


# --- reference SQL for the final results (DuckDB, raw extracts registered under their own names) ---

INGESTED_ESTABLISHMENTS_SQL = """
SELECT cd_cnpj_basico, cd_cnpj_ordem, cd_cnpj_dv, cd_matriz_filial, cd_situacao_cadastral, cd_municipio, nr_cep,
       lower(ds_email) AS ds_email, anomes
FROM estabelecimentos_raw
"""

PARTITION_VOLUME_SQL = """
SELECT 'empresas_raw' AS tabela, anomes, count(*) AS linhas, max(recebido_em) AS ultima_chegada FROM empresas_raw GROUP BY anomes
UNION ALL SELECT 'estabelecimentos_raw', anomes, count(*), max(recebido_em) FROM estabelecimentos_raw GROUP BY anomes
UNION ALL SELECT 'socios_raw', anomes, count(*), max(recebido_em) FROM socios_raw GROUP BY anomes
"""

AUDIT_FAILURES_SQL = """
SELECT nm_tab, anomesdia, count(*) AS falhas, min("timestamp") AS primeira_falha
FROM (SELECT DISTINCT * FROM dq_history) WHERE NOT passou GROUP BY nm_tab, anomesdia
"""

BEDS_BY_STATE_SQL = hospital.BEDS_BY_STATE_SQL
