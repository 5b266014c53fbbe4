"""Federal revenue reports: parse quarantine, period coverage, consistency and yearly totals.

The revenue extracts are small per month but span years; every report is a grouped aggregation
over the parsed rows, so Spark combines partial results map-side and shuffles one row per group.
Per-year rankings and year-over-year comparisons run on the yearly totals (states x years rows).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.functions import parse
from lakecheck.plans import layouts, loads
from lakecheck.sources import extracts, tables

STATES = 27  # federative units reporting revenue
QUARANTINE_TABLE = "quarentena_valores_monetarios"


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return extracts.read_extract(spark, base_dir, name)


# --- parse quarantine ------------------------------------------------------------------------------


def _money_cells(df: DataFrame, table: str, columns) -> DataFrame:
    """One row per money cell: table, column, raw text and the source row it came from."""
    cells = F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(c).alias("texto")) for c in columns])
    source = F.to_json(F.struct(*[F.col(c) for c in df.columns if c not in extracts.DELIVERY_COLUMNS]))
    return df.select(
        F.lit(table).alias("tabela"), "arquivo", "recebido_em", source.alias("linha"), F.inline(cells)
    )


def rejected_money(state: DataFrame, ten_day: DataFrame) -> DataFrame:
    """Money cells whose text is present but the lenient parser turns into NULL, with their row."""
    cells = _money_cells(state, extracts.STATE_REVENUE, layouts.STATE_REVENUE_MONEY).unionByName(
        _money_cells(ten_day, extracts.TEN_DAY_REVENUE, layouts.TEN_DAY_MONEY)
    )
    return cells.where(parse.money_rejected(F.col("texto")))


def money_parse_quarantine(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Quarantine rejected money texts (with source row and file) and count them per text."""
    rejected = rejected_money(_read(spark, base_dir, extracts.STATE_REVENUE), _read(spark, base_dir, extracts.TEN_DAY_REVENUE))
    stored = tables.replace_table(
        rejected,
        QUARANTINE_TABLE,
        comment="Money texts the lenient parser turned into NULL, with their source row and file.",
        column_comments={
            "tabela": "Extract the value came from",
            "arquivo": "Delivered file",
            "recebido_em": "Arrival time of the file",
            "linha": "The source row as JSON",
            "coluna": "Money column",
            "texto": "Raw text that was rejected",
        },
        database=database,
    )
    return stored.groupBy("tabela", "coluna", "texto").agg(F.count(F.lit(1)).alias("linhas"))


# --- ten-day revenue ------------------------------------------------------------------------------


def parsed_ten_day(raw: DataFrame) -> DataFrame:
    return loads.convert(raw, layouts.TEN_DAY_REVENUE)


def net_mismatches(raw: DataFrame) -> DataFrame:
    """Distinct parsed ten-day rows whose net differs from gross - deductions + other (or has NULLs)."""
    rows = parsed_ten_day(raw).distinct()
    expected = (
        F.col("vl_arrecadacao_bruta")
        - F.col("vl_retificacao")
        - F.col("vl_compensacao")
        - F.col("vl_restituicao")
        + F.col("vl_outros")
    )
    diff = (F.col("vl_arrecadacao_liquida") - expected).cast("decimal(38,2)")
    return (
        rows.select("ds_tributo", "nu_ano", "nu_mes", "nu_decendio", diff.alias("diferenca"))
        .where(F.col("diferenca").isNull() | (F.col("diferenca") != 0))
    )


def ten_day_net_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return net_mismatches(_read(spark, base_dir, extracts.TEN_DAY_REVENUE))


def period_coverage(raw: DataFrame) -> DataFrame:
    """Tax months whose ten-day periods are incomplete, unexpected or repeated."""
    rows = raw.select(parse.trim_spaces("ds_tributo").alias("ds_tributo"), "nu_ano", "nu_mes", "nu_decendio")
    per_period = rows.groupBy("ds_tributo", "nu_ano", "nu_mes", "nu_decendio").agg(F.count(F.lit(1)).alias("n"))
    expected = F.array(F.lit("1"), F.lit("2"), F.lit("3"))
    per_month = per_period.groupBy("ds_tributo", "nu_ano", "nu_mes").agg(
        F.count(F.lit(1)).alias("periodos"),
        F.array_sort(F.collect_list("nu_decendio")).alias("presentes"),
        F.max("n").alias("maior"),
        F.sum("n").cast("long").alias("linhas"),
    )
    return per_month.where((F.col("presentes") != expected) | (F.col("maior") > 1)).select(
        "ds_tributo",
        "nu_ano",
        "nu_mes",
        "periodos",
        F.array_join(F.array_sort(F.array_except(expected, F.col("presentes"))), ",").alias("faltantes"),
        "linhas",
    )


def ten_day_period_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return period_coverage(_read(spark, base_dir, extracts.TEN_DAY_REVENUE))


def monthly_totals(raw: DataFrame) -> DataFrame:
    """Monthly gross, refund and net revenue of each tax from its ten-day periods."""
    rows = parsed_ten_day(raw).distinct()
    return rows.groupBy("ds_tributo", "nu_ano", "nu_mes").agg(
        F.count_distinct("nu_decendio").alias("periodos"),
        F.sum("vl_arrecadacao_bruta").cast("decimal(38,2)").alias("bruta"),
        F.sum("vl_restituicao").cast("decimal(38,2)").alias("restituicao"),
        F.sum("vl_arrecadacao_liquida").cast("decimal(38,2)").alias("liquida"),
    )


def ten_day_monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_totals(_read(spark, base_dir, extracts.TEN_DAY_REVENUE))


# --- state revenue ---------------------------------------------------------------------------------


def state_coverage(raw: DataFrame) -> DataFrame:
    """Per month: states reporting, states missing, rows and repeated rows."""
    return raw.groupBy("nu_ano", "nu_mes").agg(
        F.count_distinct("sg_uf").alias("estados"),
        F.count(F.lit(1)).alias("linhas"),
    ).select(
        "nu_ano",
        "nu_mes",
        "estados",
        (F.lit(STATES) - F.col("estados")).cast("long").alias("faltantes"),
        "linhas",
        (F.col("linhas") - F.col("estados")).alias("repetidas"),
    )


def state_revenue_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return state_coverage(_read(spark, base_dir, extracts.STATE_REVENUE))


def yearly_totals(raw: DataFrame) -> DataFrame:
    """Per (year, state): months covered, exact total of all 42 revenue columns, NULL amount count."""
    rows = loads.convert(raw, layouts.STATE_REVENUE).distinct()  # also across deliveries
    money = list(layouts.STATE_REVENUE_MONEY)
    row_total = reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0)).cast("decimal(38,2)") for c in money])
    row_nulls = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("long") for c in money])
    return rows.groupBy("nu_ano", "sg_uf").agg(
        F.count_distinct("nu_mes").alias("meses"),
        F.coalesce(F.sum(row_total), F.lit(0)).cast("decimal(38,2)").alias("total"),
        F.sum(row_nulls).cast("long").alias("nulos"),
    )


def state_revenue_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return yearly_totals(_read(spark, base_dir, extracts.STATE_REVENUE))


def yearly_growth(raw: DataFrame) -> DataFrame:
    """Growth of each state's yearly total over the previous year, complete years (12 months) only."""
    years = yearly_totals(raw).where(F.col("meses") == 12)
    by_year = Window.partitionBy("sg_uf").orderBy("nu_ano")
    with_prev = years.select(
        "nu_ano",
        "sg_uf",
        "total",
        F.lag("nu_ano").over(by_year).alias("ano_anterior"),
        F.lag("total").over(by_year).alias("total_anterior"),
    )
    return with_prev.where(F.col("ano_anterior") == F.col("nu_ano") - 1).select(
        "nu_ano",
        "sg_uf",
        "total",
        "total_anterior",
        F.when(
            F.col("total_anterior") != 0,
            (F.col("total") - F.col("total_anterior")).cast("double") / F.col("total_anterior").cast("double") * 100,
        ).alias("crescimento_pct"),
    )


def revenue_yearly_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return yearly_growth(_read(spark, base_dir, extracts.STATE_REVENUE))


def top_states(raw: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` states with the highest yearly revenue per year, with their share of the year."""
    years = yearly_totals(raw)
    rank = Window.partitionBy("nu_ano").orderBy(F.col("total").desc(), F.col("sg_uf").asc())
    whole_year = Window.partitionBy("nu_ano")
    ranked = years.select(
        "nu_ano",
        "sg_uf",
        "total",
        F.row_number().over(rank).alias("posicao"),
        F.sum("total").over(whole_year).alias("total_ano"),
    )
    return ranked.where(F.col("posicao") <= n).select(
        "nu_ano",
        F.col("posicao").cast("int").alias("posicao"),
        "sg_uf",
        "total",
        F.when(
            F.col("total_ano") != 0, F.col("total").cast("double") / F.col("total_ano").cast("double") * 100
        ).alias("participacao_pct"),
    )


def state_revenue_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_states(_read(spark, base_dir, extracts.STATE_REVENUE))


def monthly_outliers(raw: DataFrame, threshold: float = 3.5) -> DataFrame:
    """State-months whose total revenue is far from the state's usual month.

    Per state the model is the median monthly total and the median absolute deviation (scaled by
    1.4826), both exact percentiles over the state's months; a month is an outlier when its robust
    z-score exceeds ``threshold``. Monthly totals are the 42 columns summed over distinct rows.
    """
    rows = loads.convert(raw, layouts.STATE_REVENUE).distinct()  # also across deliveries
    money = list(layouts.STATE_REVENUE_MONEY)
    row_total = reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0)).cast("decimal(38,2)") for c in money])
    months = rows.groupBy("nu_ano", "nu_mes", "sg_uf").agg(
        F.coalesce(F.sum(row_total), F.lit(0)).cast("decimal(38,2)").alias("total")
    )
    value = F.col("total").cast("double")
    model = months.groupBy("sg_uf").agg(F.percentile(value, 0.5).alias("mediana"))
    dev = months.join(model, "sg_uf").withColumn("desvio", F.abs(value - F.col("mediana")))
    scale = dev.groupBy("sg_uf").agg((F.percentile("desvio", 0.5) * 1.4826).alias("escala"))
    scored = dev.join(scale, "sg_uf").withColumn(
        "escore",
        F.when(F.col("escala") > 0, (value - F.col("mediana")) / F.col("escala")).otherwise(
            F.when(value == F.col("mediana"), F.lit(0.0)).otherwise(F.lit(float("inf")))
        ),
    )
    return scored.select(
        "nu_ano", "nu_mes", "sg_uf", "total", "mediana", "escala", "escore",
        (F.abs(F.col("escore")) > threshold).alias("anomalo"),
    )


def revenue_monthly_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_outliers(_read(spark, base_dir, extracts.STATE_REVENUE))


# --- reference SQL (DuckDB, raw extracts registered as views under their own names) -------------


_money_sql = parse.lenient_money_sql

_UF_MONEY = layouts.STATE_REVENUE_MONEY
_TEN_MONEY = layouts.TEN_DAY_MONEY

_PARSED_UF_SQL = (
    "SELECT CAST(nu_ano AS INTEGER) AS nu_ano, nu_mes, sg_uf, "
    + ", ".join(f"{_money_sql(c)} AS {c}" for c in _UF_MONEY)
    + " FROM (SELECT DISTINCT * FROM arrecadacao_uf_raw)"
)

YEARLY_TOTALS_SQL = f"""
WITH p AS ({_PARSED_UF_SQL})
SELECT nu_ano, sg_uf, count(DISTINCT nu_mes) AS meses,
       CAST(coalesce(sum({" + ".join(f"coalesce({c}, 0)" for c in _UF_MONEY)}), 0) AS DECIMAL(38,2)) AS total,
       CAST(sum({" + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in _UF_MONEY)}) AS BIGINT) AS nulos
FROM p GROUP BY nu_ano, sg_uf
"""

YEARLY_GROWTH_SQL = f"""
WITH y AS ({YEARLY_TOTALS_SQL}), c AS (SELECT * FROM y WHERE meses = 12)
SELECT c.nu_ano, c.sg_uf, c.total, p.total AS total_anterior,
       CASE WHEN p.total <> 0 THEN CAST(c.total - p.total AS DOUBLE) / CAST(p.total AS DOUBLE) * 100 END AS crescimento_pct
FROM c JOIN c p ON p.sg_uf = c.sg_uf AND p.nu_ano = c.nu_ano - 1
"""

TOP_STATES_SQL = f"""
WITH y AS ({YEARLY_TOTALS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY nu_ano ORDER BY total DESC, sg_uf) AS posicao,
             sum(total) OVER (PARTITION BY nu_ano) AS total_ano FROM y)
SELECT nu_ano, CAST(posicao AS INTEGER) AS posicao, sg_uf, total,
       CASE WHEN total_ano <> 0 THEN CAST(total AS DOUBLE) / CAST(total_ano AS DOUBLE) * 100 END AS participacao_pct
FROM r WHERE posicao <= 5
"""

STATE_COVERAGE_SQL = """
SELECT nu_ano, nu_mes, count(DISTINCT sg_uf) AS estados, CAST(27 - count(DISTINCT sg_uf) AS BIGINT) AS faltantes,
       count(*) AS linhas, count(*) - count(DISTINCT (nu_ano, nu_mes, sg_uf)) AS repetidas
FROM arrecadacao_uf_raw GROUP BY nu_ano, nu_mes
"""

_PARSED_TEN_SQL = (
    "SELECT trim(ds_tributo, ' ') AS ds_tributo, CAST(nu_ano AS INTEGER) AS nu_ano, nu_mes, nu_decendio, "
    + ", ".join(f"{_money_sql(c)} AS {c}" for c in _TEN_MONEY)
)

NET_MISMATCH_SQL = f"""
WITH p AS ({_PARSED_TEN_SQL} FROM arrecadacao_decendial_raw),
d AS (SELECT DISTINCT * FROM p),
x AS (
  SELECT ds_tributo, nu_ano, nu_mes, nu_decendio,
         CAST(vl_arrecadacao_liquida - (vl_arrecadacao_bruta - vl_retificacao - vl_compensacao - vl_restituicao + vl_outros)
              AS DECIMAL(38,2)) AS diferenca
  FROM d
)
SELECT * FROM x WHERE diferenca IS NULL OR diferenca <> 0
"""

PERIOD_COVERAGE_SQL = """
WITH r AS (
  SELECT trim(ds_tributo, ' ') AS ds_tributo, nu_ano, nu_mes, nu_decendio, count(*) AS n
  FROM arrecadacao_decendial_raw GROUP BY ALL
), g AS (
  SELECT ds_tributo, nu_ano, nu_mes, count(*) AS periodos, list_sort(list(nu_decendio)) AS presentes,
         max(n) AS maior, sum(n) AS linhas
  FROM r GROUP BY ds_tributo, nu_ano, nu_mes
)
SELECT ds_tributo, nu_ano, nu_mes, periodos,
       array_to_string(list_sort(list_filter(['1', '2', '3'], lambda x: NOT list_contains(presentes, x))), ',') AS faltantes,
       CAST(linhas AS BIGINT) AS linhas
FROM g WHERE presentes <> ['1', '2', '3'] OR maior > 1
"""

MONTHLY_TOTALS_SQL = f"""
WITH p AS ({_PARSED_TEN_SQL} FROM (SELECT DISTINCT * FROM arrecadacao_decendial_raw))
SELECT ds_tributo, nu_ano, nu_mes, count(DISTINCT nu_decendio) AS periodos,
       CAST(sum(vl_arrecadacao_bruta) AS DECIMAL(38,2)) AS bruta,
       CAST(sum(vl_restituicao) AS DECIMAL(38,2)) AS restituicao,
       CAST(sum(vl_arrecadacao_liquida) AS DECIMAL(38,2)) AS liquida
FROM p GROUP BY ds_tributo, nu_ano, nu_mes
"""

MONEY_QUARANTINE_SQL = (
    "SELECT tabela, coluna, texto, count(*) AS linhas FROM ("
    + " UNION ALL ".join(
        [f"SELECT 'arrecadacao_uf_raw' AS tabela, '{c}' AS coluna, {c} AS texto FROM arrecadacao_uf_raw" for c in _UF_MONEY]
        + [f"SELECT 'arrecadacao_decendial_raw', '{c}', {c} FROM arrecadacao_decendial_raw" for c in _TEN_MONEY]
    )
    + f") WHERE texto IS NOT NULL AND ({_money_sql('texto')}) IS NULL GROUP BY tabela, coluna, texto"
)
