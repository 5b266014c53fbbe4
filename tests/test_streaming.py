"""Streaming jobs stopped and restarted from their checkpoints give the batch answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lakecheck.operators import audit
from lakecheck.plans import hospital, layouts, loads
from lakecheck.sources import extracts
from lakecheck.streaming import ingest


def _land(df, folder, names, start):
    for i, name in enumerate(names, start=start):
        df.where(F.col("arquivo") == name).coalesce(1).write.parquet(os.path.join(folder, f"{i:05d}"))


def _files(df):
    return [r[0] for r in df.groupBy("arquivo").agg(F.min("recebido_em").alias("t")).orderBy("t", "arquivo").collect()]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_establishment_ingest_exactly_once_across_restart(spark, small, tmp_path):
    raw = extracts.read_extract(spark, small, extracts.ESTABLISHMENTS)
    landing, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    files = _files(raw)
    _land(raw, landing, files[:3], 0)
    ingest.ingest_establishments(ingest.file_stream(spark, f"{landing}/*", raw.schema), sink, ckpt).awaitTermination()
    _land(raw, landing, files[3:], 3)
    ingest.ingest_establishments(ingest.file_stream(spark, f"{landing}/*", raw.schema), sink, ckpt).awaitTermination()
    # A third start with nothing new must not add anything.
    ingest.ingest_establishments(ingest.file_stream(spark, f"{landing}/*", raw.schema), sink, ckpt).awaitTermination()
    table = ingest.read_sink(spark, sink, ingest.establishment_schema())
    cols = layouts.ESTABLISHMENTS.columns
    assert _rows(table.select(*cols)) == _rows(loads.convert(raw, layouts.ESTABLISHMENTS).select(*cols))


def test_partition_volume_counts_late_files(spark, fresh_db, small, tmp_path):
    raws = {n: extracts.read_extract(spark, small, n) for n in extracts.REGISTRY_EXTRACTS}
    ckpt = str(tmp_path / "ckpt")
    for phase in (0, 1):
        for n, df in raws.items():
            files = _files(df)
            half = len(files) // 2
            chosen = files[:half] if phase == 0 else files[half:]
            _land(df, str(tmp_path / n), chosen, 0 if phase == 0 else half)
        streams = {n: ingest.file_stream(spark, str(tmp_path / n / "*"), df.schema) for n, df in raws.items()}
        ingest.partition_volume(streams, "volumes", ckpt).awaitTermination()
    got = _rows(spark.table("volumes").select("tabela", "anomes", "linhas", "ultima_chegada"))
    expected = []
    for n, df in raws.items():
        for r in df.groupBy("anomes").agg(F.count(F.lit(1)), F.max("recebido_em")).collect():
            expected.append((n, r[0], r[1], r[2]))
    assert got == sorted(expected, key=repr)


def test_audit_failures_alert_once_per_table_and_day(spark, fresh_db, small, tmp_path):
    hist = extracts.read_extract(spark, small, extracts.HISTORY).select(*audit.AUDIT_COLUMNS)
    days = [r[0] for r in hist.select("anomesdia").distinct().orderBy("anomesdia").collect()]
    landing, ckpt = str(tmp_path / "in"), str(tmp_path / "ckpt")
    half = len(days) // 2
    for phase, chosen in enumerate((days[:half], days[half:])):
        for i, day in enumerate(chosen, start=0 if phase == 0 else half):
            hist.where(F.col("anomesdia") == day).coalesce(1).write.parquet(f"{landing}/{i:05d}")
        stream = ingest.file_stream(spark, f"{landing}/*", hist.schema)
        ingest.audit_failures(stream, "falhas", "alertas", ckpt).awaitTermination()
    expected = (
        hist.distinct().where(~F.col("passou")).groupBy("nm_tab", "anomesdia")
        .agg(F.count(F.lit(1)).alias("falhas"), F.min("timestamp").alias("primeira_falha"))
    )
    assert _rows(spark.table("falhas").select("nm_tab", "anomesdia", "falhas", "primeira_falha")) == _rows(expected)
    alerts = spark.table("alertas")
    assert alerts.count() == alerts.select("nm_tab", "anomesdia").distinct().count() == expected.count()


def test_hospital_beds_by_state_tracks_late_deliveries(spark, fresh_db, small, tmp_path):
    raw = extracts.read_extract(spark, small, extracts.HOSPITAL_BEDS)
    landing, ckpt = str(tmp_path / "in"), str(tmp_path / "ckpt")
    files = _files(raw)
    half = len(files) // 2
    for chosen, start in ((files[:half], 0), (files[half:], half)):
        _land(raw, landing, chosen, start)
        stream = ingest.file_stream(spark, f"{landing}/*", raw.schema)
        ingest.hospital_beds_by_state(stream, ckpt).awaitTermination()
    got = spark.table(ingest.BEDS_TOTALS_TABLE).select("COMP", "UF", "hospitais", "leitos", "leitos_sus", "uti", "sem_contagem")
    assert _rows(got) == _rows(hospital.hospital_beds_by_state_month(spark, small))


def test_hospital_stream_replays_a_batch_that_failed_midway(spark, fresh_db, small, tmp_path, monkeypatch):
    from lakecheck.sources import tables

    raw = extracts.read_extract(spark, small, extracts.HOSPITAL_BEDS)
    landing, ckpt = str(tmp_path / "in"), str(tmp_path / "ckpt")
    _land(raw, landing, _files(raw), 0)
    real = tables.replace_partitions
    calls = {"n": 0}

    def fail_second_write(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("stopped on purpose between the two writes of a batch")
        return real(*args, **kwargs)

    monkeypatch.setattr(tables, "replace_partitions", fail_second_write)
    query = ingest.hospital_beds_by_state(ingest.file_stream(spark, f"{landing}/*", raw.schema), ckpt)
    try:
        query.awaitTermination()
    except Exception:
        pass
    assert calls["n"] == 2
    monkeypatch.setattr(tables, "replace_partitions", real)
    ingest.hospital_beds_by_state(ingest.file_stream(spark, f"{landing}/*", raw.schema), ckpt).awaitTermination()
    got = spark.table(ingest.BEDS_TOTALS_TABLE).select("COMP", "UF", "hospitais", "leitos", "leitos_sus", "uti", "sem_contagem")
    assert _rows(got) == _rows(hospital.hospital_beds_by_state_month(spark, small))


def test_a_failed_verdict_months_late_is_counted(spark, fresh_db, tmp_path):
    schema = "nm_tab string, timestamp timestamp, passou boolean, anomesdia string"
    landing, ckpt = str(tmp_path / "in"), str(tmp_path / "ckpt")
    for day in ("2025-09-01", "2025-06-01", "2025-06-01"):  # the last one is delivered twice
        spark.sql(f"SELECT 't' AS nm_tab, timestamp '{day} 10:00:00' AS timestamp, false AS passou, replace('{day}', '-', '') AS anomesdia").write.mode("append").parquet(landing)
        ingest.audit_failures(ingest.file_stream(spark, landing, spark.createDataFrame([], schema).schema), "falhas", "alertas", ckpt).awaitTermination()
    assert sorted((r.anomesdia, r.falhas) for r in spark.table("falhas").collect()) == [("20250601", 1), ("20250901", 1)]
    assert spark.table("alertas").count() == 2
