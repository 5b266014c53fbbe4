"""Reports over the audit history: status board, pass rates, failure streaks and volume trends.

Every report is a grouped aggregation of the audit log. Where a report needs "the row with the
greatest timestamp", it uses ``max(struct(timestamp, value))`` inside the aggregation instead of a
join or a window over raw history, so map-side partial aggregation absorbs any table or rule that
dominates the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.operators.audit import AUDIT_COLUMNS, FAMILIES
from lakecheck.sources import extracts

PAIR = ["nm_tab", "regra"]


def history(spark: SparkSession, base_dir: str) -> DataFrame:
    return extracts.read_extract(spark, base_dir, extracts.HISTORY)


def latest_verdict(hist: DataFrame) -> DataFrame:
    """Most recent verdict of every (table, rule label), with run and failure counts.

    Rows sharing a timestamp form one run of the pair: the run passed only if all its rows passed,
    and shows the greatest partition and metric texts among them.
    """
    runs = hist.groupBy(*PAIR, "timestamp").agg(
        (~F.bool_and("passou")).alias("failed"),
        F.max("vlr_prtc_tab").alias("vlr_prtc_tab"),
        F.max("vlr_regra").alias("vlr_regra"),
    )
    board = runs.groupBy(*PAIR).agg(
        F.max(F.struct("timestamp", "failed", "vlr_prtc_tab", "vlr_regra")).alias("last"),
        F.count(F.lit(1)).alias("execucoes"),
        F.count_if("failed").alias("falhas"),
    )
    return board.select(
        *PAIR,
        F.col("last.timestamp").alias("ultimo"),
        F.col("last.vlr_prtc_tab").alias("vlr_prtc_tab"),
        F.col("last.vlr_regra").alias("vlr_regra"),
        (~F.col("last.failed")).alias("passou"),
        "execucoes",
        "falhas",
    )


def audit_latest_verdict(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_verdict(history(spark, base_dir))


def daily_pass_rate(hist: DataFrame) -> DataFrame:
    """Checks, passes and pass rate per run date and table; every logged row counts."""
    return (
        hist.groupBy("anomesdia", "nm_tab")
        .agg(F.count(F.lit(1)).alias("verificacoes"), F.count_if("passou").alias("aprovadas"))
        .withColumn("taxa", F.col("aprovadas").cast("double") / F.col("verificacoes"))
    )


def audit_daily_pass_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_pass_rate(history(spark, base_dir))


def failure_streaks(hist: DataFrame) -> DataFrame:
    """Longest and current run of consecutive failures per (table, rule label).

    Exact repeated rows count once. Rows are ordered by time, passing before failing on ties. Each
    row is numbered by the passes that precede it (constant inside one failure run), so run
    lengths come from a grouped count. The running count is built in two levels -- passes per day
    summed over earlier days, plus a running count within the day -- so no window ever spans more
    than one day of one (table, rule), however long its history.
    """
    rows = hist.select(*AUDIT_COLUMNS).distinct().withColumn("dia", F.to_date("timestamp"))
    per_day = rows.groupBy(*PAIR, "dia").agg(F.sum(F.col("passou").cast("long")).alias("passes_dia"))
    earlier_days = Window.partitionBy(*PAIR).orderBy("dia").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.withColumn("antes", F.coalesce(F.sum("passes_dia").over(earlier_days), F.lit(0)))
    within_day = Window.partitionBy(*PAIR, "dia").orderBy(
        F.col("timestamp").asc(), F.col("passou").desc(), F.col("vlr_prtc_tab"), F.col("vlr_regra"),
        F.col("nm_prtc_tab"), F.col("anomesdia"),
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = (
        rows.withColumn("no_dia", F.sum(F.col("passou").cast("long")).over(within_day))
        .join(offsets.select(*PAIR, "dia", "antes"), [*PAIR, "dia"])
        .select(*PAIR, "passou", (F.col("antes") + F.col("no_dia")).alias("passes"))
    )
    per_pair = numbered.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("verificacoes"),
        F.sum(F.col("passou").cast("long")).alias("total_passes"),
    )
    runs = (
        numbered.where(~F.col("passou"))
        .groupBy(*PAIR, "passes")
        .agg(F.count(F.lit(1)).alias("comprimento"))
    )
    longest = runs.groupBy(*PAIR).agg(F.max("comprimento").alias("maior_sequencia"))
    # The run after the last pass is the current one; it exists only if the last row failed.
    current = runs.join(per_pair, PAIR).where(F.col("passes") == F.col("total_passes")).select(
        *PAIR, F.col("comprimento").alias("sequencia_atual")
    )
    return (
        per_pair.join(longest, PAIR, "left")
        .join(current, PAIR, "left")
        .select(
            *PAIR,
            "verificacoes",
            F.coalesce("maior_sequencia", F.lit(0)).cast("long").alias("maior_sequencia"),
            F.coalesce("sequencia_atual", F.lit(0)).cast("long").alias("sequencia_atual"),
        )
    )


def audit_failure_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return failure_streaks(history(spark, base_dir))


def volume_trend(hist: DataFrame) -> DataFrame:
    """Daily row counts per table from volume verdicts, with the change from the previous day."""
    counts = hist.where(
        F.col("regra").startswith("Volume (Min ") & F.col("vlr_regra").rlike(r"^[0-9]+\z")
    ).select("nm_tab", "anomesdia", "timestamp", F.col("vlr_regra").try_cast("bigint").alias("n"))
    daily = counts.groupBy("nm_tab", "anomesdia").agg(
        F.min("n").alias("menor"),
        F.max("n").alias("maior"),
        F.max(F.struct("timestamp", "n")).getField("n").alias("ultimo"),
    )
    by_day = Window.partitionBy("nm_tab").orderBy("anomesdia")
    return daily.withColumn("variacao", F.col("ultimo") - F.lag("ultimo").over(by_day))


def audit_volume_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return volume_trend(history(spark, base_dir))


def unmatched_rows(hist: DataFrame, families=FAMILIES) -> DataFrame:
    """Rows no rule-family listing shows (such as SQL errors), counted per table."""
    matched = F.lit(False)
    for fam in families:
        matched = matched | F.col("regra").contains(fam)
    return (
        hist.where(~matched)
        .groupBy("nm_tab")
        .agg(
            F.count(F.lit(1)).alias("linhas"),
            F.min("timestamp").alias("primeiro"),
            F.max("timestamp").alias("ultimo"),
            F.count_distinct("regra").alias("rotulos"),
        )
    )


def audit_unmatched_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return unmatched_rows(history(spark, base_dir))


def volume_anomalies(hist: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Learn each table's expected daily volume from its volume verdicts and flag outliers.

    The model per table is robust: the median daily count and the median absolute deviation
    (scaled by 1.4826 to estimate a standard deviation), computed with exact percentiles over the
    daily series. A day is anomalous when its robust z-score exceeds ``threshold``. Days are the
    table's last volume count of each run date.
    """
    daily = volume_trend(hist).select("nm_tab", "anomesdia", F.col("ultimo").alias("linhas"))
    model = daily.groupBy("nm_tab").agg(
        F.percentile("linhas", 0.5).alias("mediana"), F.count(F.lit(1)).alias("dias")
    )
    dev = daily.join(model, "nm_tab").withColumn("desvio", F.abs(F.col("linhas") - F.col("mediana")))
    mad = dev.groupBy("nm_tab").agg((F.percentile("desvio", 0.5) * 1.4826).alias("escala"))
    scored = dev.join(mad, "nm_tab").withColumn(
        "z",
        F.when(F.col("escala") > 0, (F.col("linhas") - F.col("mediana")) / F.col("escala")).otherwise(
            F.when(F.col("linhas") == F.col("mediana"), F.lit(0.0)).otherwise(F.lit(float("inf")))
        ),
    )
    return scored.select(
        "nm_tab",
        "anomesdia",
        "linhas",
        F.col("mediana").alias("esperado"),
        "escala",
        F.col("z").alias("escore"),
        (F.abs(F.col("z")) > threshold).alias("anomalo"),
    )


def volume_anomaly_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return volume_anomalies(history(spark, base_dir))


def verdict_changes(hist: DataFrame) -> DataFrame:
    """Rules whose verdict changed between their last two runs: new failures and recoveries.

    A run of a (table, rule label) is its rows at one timestamp (failed if any row failed). Runs
    are first reduced to one row per (pair, timestamp) by a grouped aggregation, so the ordering
    that follows sees one row per run, not one per logged row.
    """
    runs = hist.groupBy(*PAIR, "timestamp").agg(
        (~F.bool_and("passou")).alias("failed"), F.max("vlr_regra").alias("vlr_regra")
    )
    by_time = Window.partitionBy(*PAIR).orderBy(F.col("timestamp").desc())
    last_two = runs.withColumn("ordem", F.row_number().over(by_time)).where(F.col("ordem") <= 2)
    paired = last_two.groupBy(*PAIR).agg(
        F.max(F.when(F.col("ordem") == 1, F.struct("timestamp", "failed", "vlr_regra"))).alias("atual"),
        F.max(F.when(F.col("ordem") == 2, F.struct("timestamp", "failed", "vlr_regra"))).alias("anterior"),
    )
    changed = paired.where(
        F.col("anterior").isNotNull() & (F.col("atual.failed") != F.col("anterior.failed"))
    )
    return changed.select(
        *PAIR,
        F.when(F.col("atual.failed"), F.lit("nova_falha")).otherwise(F.lit("recuperada")).alias("mudanca"),
        F.col("anterior.timestamp").alias("execucao_anterior"),
        F.col("atual.timestamp").alias("execucao_atual"),
        F.col("anterior.vlr_regra").alias("vlr_anterior"),
        F.col("atual.vlr_regra").alias("vlr_atual"),
    )


def audit_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    return verdict_changes(history(spark, base_dir))


def run_summary(hist: DataFrame) -> DataFrame:
    """One row per table run (table and check time): checks, failures, SQL errors and pass rate.

    Lets a team compare consecutive runs of a table side by side; repeated log rows count as
    logged.
    """
    return (
        hist.groupBy("nm_tab", "timestamp")
        .agg(
            F.max("anomesdia").alias("anomesdia"),
            F.count(F.lit(1)).alias("verificacoes"),
            F.count_if(~F.col("passou")).alias("falhas"),
            F.count_if(F.col("regra") == "Erro SQL").alias("erros_sql"),
        )
        .withColumn("taxa_aprovacao", (F.col("verificacoes") - F.col("falhas")).cast("double") / F.col("verificacoes"))
    )


def suite_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_summary(history(spark, base_dir))


# --- reference SQL (DuckDB, the audit history registered as view dq_history) ------------------------

LATEST_VERDICT_SQL = """
WITH runs AS (
  SELECT nm_tab, regra, "timestamp", NOT bool_and(passou) AS failed,
         max(vlr_prtc_tab) AS vlr_prtc_tab, max(vlr_regra) AS vlr_regra
  FROM dq_history GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY nm_tab, regra ORDER BY "timestamp" DESC) AS rn,
         count(*) OVER (PARTITION BY nm_tab, regra) AS execucoes,
         count(*) FILTER (WHERE failed) OVER (PARTITION BY nm_tab, regra) AS falhas
  FROM runs
)
SELECT nm_tab, regra, "timestamp" AS ultimo, vlr_prtc_tab, vlr_regra, NOT failed AS passou,
       CAST(execucoes AS BIGINT) AS execucoes, CAST(falhas AS BIGINT) AS falhas
FROM ranked WHERE rn = 1
"""

DAILY_PASS_RATE_SQL = """
SELECT anomesdia, nm_tab, count(*) AS verificacoes, count(*) FILTER (WHERE passou) AS aprovadas,
       CAST(count(*) FILTER (WHERE passou) AS DOUBLE) / count(*) AS taxa
FROM dq_history GROUP BY anomesdia, nm_tab
"""

FAILURE_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT * FROM dq_history),
o AS (
  SELECT nm_tab, regra, passou,
         row_number() OVER w AS rn,
         sum(CASE WHEN passou THEN 1 ELSE 0 END) OVER w AS passes
  FROM d
  WINDOW w AS (PARTITION BY nm_tab, regra ORDER BY "timestamp", passou DESC, vlr_prtc_tab, vlr_regra, nm_prtc_tab, anomesdia
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
runs AS (SELECT nm_tab, regra, passes, count(*) AS len FROM o WHERE NOT passou GROUP BY ALL),
pairs AS (SELECT nm_tab, regra, count(*) AS verificacoes, sum(CASE WHEN passou THEN 1 ELSE 0 END) AS total_passes,
                 arg_max(passou, rn) AS last_passed
          FROM o GROUP BY ALL)
SELECT p.nm_tab, p.regra, CAST(p.verificacoes AS BIGINT) AS verificacoes,
       CAST(coalesce((SELECT max(len) FROM runs r WHERE r.nm_tab = p.nm_tab AND r.regra = p.regra), 0) AS BIGINT) AS maior_sequencia,
       CAST(CASE WHEN p.last_passed THEN 0 ELSE
         coalesce((SELECT len FROM runs r WHERE r.nm_tab = p.nm_tab AND r.regra = p.regra AND r.passes = p.total_passes), 0) END AS BIGINT)
         AS sequencia_atual
FROM pairs p
"""

VOLUME_TREND_SQL = """
WITH v AS (
  SELECT nm_tab, anomesdia, "timestamp", CAST(vlr_regra AS BIGINT) AS n FROM dq_history
  WHERE starts_with(regra, 'Volume (Min ') AND regexp_full_match(vlr_regra, '[0-9]+')
), d AS (
  SELECT nm_tab, anomesdia, min(n) AS menor, max(n) AS maior, arg_max(n, ("timestamp", n)) AS ultimo
  FROM v GROUP BY ALL
)
SELECT nm_tab, anomesdia, menor, maior, ultimo,
       ultimo - lag(ultimo) OVER (PARTITION BY nm_tab ORDER BY anomesdia) AS variacao
FROM d
"""

UNMATCHED_ROWS_SQL = """
SELECT nm_tab, count(*) AS linhas, min("timestamp") AS primeiro, max("timestamp") AS ultimo,
       count(DISTINCT regra) AS rotulos
FROM dq_history
WHERE NOT (strpos(regra, 'Volume') > 0 OR strpos(regra, 'Completude') > 0 OR strpos(regra, 'Unicidade') > 0
           OR strpos(regra, 'Tipo') > 0 OR strpos(regra, 'Custom') > 0)
GROUP BY nm_tab
"""

VERDICT_CHANGES_SQL = """
WITH runs AS (
  SELECT nm_tab, regra, "timestamp", NOT bool_and(passou) AS failed, max(vlr_regra) AS vlr_regra
  FROM dq_history GROUP BY ALL
), r AS (SELECT *, row_number() OVER (PARTITION BY nm_tab, regra ORDER BY "timestamp" DESC) AS ordem FROM runs),
a AS (SELECT * FROM r WHERE ordem = 1), b AS (SELECT * FROM r WHERE ordem = 2)
SELECT a.nm_tab, a.regra, CASE WHEN a.failed THEN 'nova_falha' ELSE 'recuperada' END AS mudanca,
       b."timestamp" AS execucao_anterior, a."timestamp" AS execucao_atual, b.vlr_regra AS vlr_anterior, a.vlr_regra AS vlr_atual
FROM a JOIN b USING (nm_tab, regra) WHERE a.failed <> b.failed
"""

RUN_SUMMARY_SQL = """
SELECT nm_tab, "timestamp", max(anomesdia) AS anomesdia, count(*) AS verificacoes,
       count(*) FILTER (WHERE NOT passou) AS falhas, count(*) FILTER (WHERE regra = 'Erro SQL') AS erros_sql,
       CAST(count(*) - count(*) FILTER (WHERE NOT passou) AS DOUBLE) / count(*) AS taxa_aprovacao
FROM dq_history GROUP BY nm_tab, "timestamp"
"""
