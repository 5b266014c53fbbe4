"""Robust anomaly models checked against a plain pandas computation."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from lakecheck.plans import audit_reports, revenue
from lakecheck.sources import extracts


def _robust(values: pd.Series) -> tuple[float, float]:
    med = float(np.percentile(values, 50))
    mad = float(np.percentile((values - med).abs(), 50)) * 1.4826
    return med, mad


def test_revenue_outliers_match_pandas(spark, small):
    raw = extracts.read_extract(spark, small, extracts.STATE_REVENUE)
    got = revenue.monthly_outliers(raw).toPandas()
    for uf, group in got.groupby("sg_uf"):
        med, mad = _robust(group["total"].astype(float))
        assert abs(group["mediana"].iloc[0] - med) <= 1e-6 * max(1.0, abs(med))
        assert abs(group["escala"].iloc[0] - mad) <= 1e-6 * max(1.0, abs(mad))


def test_volume_anomalies_flag_a_planted_spike(spark):
    # Made-up volume history: a steady table with one day ten times larger.
    rows = [
        ("t", "N/A", "FULL_LOAD", f"2025-01-{d:02d} 10:00:00", "Volume (Min 1)", str(1000 + d % 3), True, f"202501{d:02d}")
        for d in range(1, 21)
    ]
    rows.append(("t", "N/A", "FULL_LOAD", "2025-01-21 10:00:00", "Volume (Min 1)", "10000", True, "20250121"))
    hist = spark.createDataFrame(
        rows, "nm_tab string, nm_prtc_tab string, vlr_prtc_tab string, ts string, regra string, vlr_regra string, passou boolean, anomesdia string"
    ).withColumn("timestamp", F.to_timestamp("ts")).drop("ts")
    flagged = {r.anomesdia for r in audit_reports.volume_anomalies(hist).where("anomalo").collect()}
    assert flagged == {"20250121"}


def test_failure_streaks_across_days_match_a_plain_scan(spark):
    # Made-up verdict history for one rule: runs spread over several days, two rows per timestamp.
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(120):
        day = 1 + i // 10
        ts = f"2025-02-{day:02d} {i % 10:02d}:00:00"
        for k in range(rnd.choice([1, 2])):
            rows.append(("t", "N/A", "FULL_LOAD", ts, "Volume (Min 1)", str(k), rnd.random() < 0.6, f"202502{day:02d}"))
    hist = spark.createDataFrame(
        rows, "nm_tab string, nm_prtc_tab string, vlr_prtc_tab string, ts string, regra string, vlr_regra string, passou boolean, anomesdia string"
    ).withColumn("timestamp", F.to_timestamp("ts")).drop("ts")
    ordered = sorted(set(rows), key=lambda r: (r[3], not r[6], r[2], r[5], r[1], r[7]))
    longest = current = 0
    for r in ordered:
        current = 0 if r[6] else current + 1
        longest = max(longest, current)
    got = audit_reports.failure_streaks(hist).collect()[0]
    assert (got.verificacoes, got.maior_sequencia, got.sequencia_atual) == (len(ordered), longest, current)
