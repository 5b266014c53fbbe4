"""Hospital bed reports: header lines, count quarantine, clean load and capacity analyses.

The monthly hospital files are read headerless, so each file's header line arrives as a data row
whose every field is its own column name. The clean load drops those lines, keeps one row per
(month, facility) -- the latest delivery -- and sets the rest aside in a table of their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.functions import parse
from lakecheck.plans import layouts, loads
from lakecheck.sources import extracts, tables

CLEAN_TABLE = "fato_leitos_hospitalares_limpo"
SET_ASIDE_TABLE = "leitos_hospitalares_descartados"
QUARANTINE_TABLE = "quarentena_contagens_leitos"
ICU_KINDS = ("ADULTO", "PEDIATRICO", "NEONATAL", "QUEIMADO", "CORONARIANA")


def _read(spark: SparkSession, base_dir: str) -> DataFrame:
    return extracts.read_extract(spark, base_dir, extracts.HOSPITAL_BEDS)


def is_header(fields=layouts.HOSPITAL_FIELDS) -> Column:
    """True for a file header line: every file field equals its own column name.

    One array comparison instead of a chain of equalities keeps the expression small; a NULL
    field never matches.
    """
    row = F.array(*[F.col(c) for c in fields])
    names = F.array(*[F.lit(c) for c in fields])
    return F.coalesce(row == names, F.lit(False))


def without_headers(raw: DataFrame) -> DataFrame:
    return raw.where(~is_header())


def header_rows(raw: DataFrame) -> DataFrame:
    """Header lines per delivered file."""
    return raw.where(is_header()).groupBy("arquivo").agg(F.count(F.lit(1)).alias("linhas"))


def hospital_header_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return header_rows(_read(spark, base_dir))


def rejected_counts(raw: DataFrame) -> DataFrame:
    """Count cells whose text is present but is not a 32-bit integer, with their source row."""
    cells = F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(c).alias("texto")) for c in layouts.HOSPITAL_COUNTS])
    source = F.to_json(F.struct(*layouts.HOSPITAL_FIELDS))
    return raw.select(
        "COMP", "CNES", "arquivo", "recebido_em", source.alias("linha"), F.inline(cells)
    ).where(parse.int_rejected(F.col("texto")))


def hospital_count_quarantine(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Quarantine rejected bed-count texts (header lines included) and count them per text."""
    stored = tables.replace_table(
        rejected_counts(_read(spark, base_dir)),
        QUARANTINE_TABLE,
        comment="Hospital bed count texts that are not integers, with the row and file they came from.",
        column_comments={
            "coluna": "Count column",
            "texto": "Raw text that was rejected",
            "linha": "The source row as JSON",
            "arquivo": "Delivered file",
        },
        database=database,
    )
    return stored.groupBy("coluna", "texto").agg(F.count(F.lit(1)).alias("linhas"))


def converted_rows(raw: DataFrame) -> DataFrame:
    """Rows without header lines, converted as the load does, with their delivery metadata."""
    return without_headers(raw).select(
        *[f.expr() for f in layouts.HOSPITAL_BEDS.fields], "arquivo", "recebido_em"
    )


def clean_rows(raw: DataFrame) -> DataFrame:
    """One row per (COMP, CNES): the latest delivery, then the greatest converted values, NULL lowest.

    The choice is a ``max`` over a struct ordered (arrival, values in column order), evaluated as a
    partial aggregation: a facility-month delivered many times is reduced in every task before the
    shuffle, never sorted whole in one task.
    """
    columns = layouts.HOSPITAL_BEDS.columns
    values = [c for c in columns if c not in ("COMP", "CNES")]
    best = converted_rows(raw).groupBy("COMP", "CNES").agg(
        F.max(F.struct("recebido_em", *values, "arquivo")).alias("b")
    )
    return best.select(
        "COMP", "CNES", *[F.col(f"b.{c}").alias(c) for c in values], F.col("b.arquivo").alias("arquivo"),
        F.col("b.recebido_em").alias("recebido_em"),
    ).select(*columns, "arquivo", "recebido_em")


def _signature(columns) -> Column:
    """A row's ordering signature: arrival first, then converted values in column order, then file."""
    values = [c for c in columns if c not in ("COMP", "CNES")]
    return F.struct("recebido_em", *values, "arquivo")


def hospital_beds_clean_load(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Load one typed row per (month, facility) into a table partitioned by month.

    Rows are first counted per (COMP, CNES, signature), which collapses repeated deliveries
    map-side. The kept row of each key is its greatest signature. Every other signature, and the
    surplus copies of the kept one, are set aside with the header lines, so nothing delivered is
    lost. The counted signatures meet the winners (one row per key) in a join that adaptive
    execution can split when one facility-month is delivered very many times.
    """
    raw = _read(spark, base_dir)
    layout = layouts.HOSPITAL_BEDS
    columns = layout.columns
    # Identical deliveries collapse here, map-side, before anything else sees them.
    per_signature = (
        converted_rows(raw)
        .groupBy("COMP", "CNES", _signature(columns).alias("s"))
        .agg(F.count(F.lit(1)).alias("n"))
        .persist(StorageLevel.MEMORY_AND_DISK)  # both writes derive from it
    )
    # The winners: one row per facility-month.
    best = per_signature.groupBy("COMP", "CNES").agg(F.max("s").alias("melhor"))
    copies = F.col("n") - F.when(F.col("s").eqNullSafe(F.col("melhor")), 1).otherwise(0)
    losers = (
        per_signature.join(best, ["COMP", "CNES"])
        .where(copies > 0)
        .select("COMP", "CNES", F.explode(F.array_repeat(F.col("s"), copies.cast("int"))).alias("s"))
    )
    values = [c for c in columns if c not in ("COMP", "CNES")]

    def as_row(frame: DataFrame) -> DataFrame:
        return frame.select(
            "COMP", "CNES", *[F.col(f"s.{c}").alias(c) for c in values],
            F.col("s.arquivo").alias("arquivo"), F.col("s.recebido_em").alias("recebido_em"),
        )

    replaced = as_row(losers).select(
        F.lit("substituida").alias("motivo"),
        F.to_json(F.struct(*columns)).alias("linha"),
        "arquivo",
        "recebido_em",
    )
    headers = raw.where(is_header()).select(
        F.lit("cabecalho").alias("motivo"),
        F.to_json(F.struct(*layouts.HOSPITAL_FIELDS)).alias("linha"),
        "arquivo",
        "recebido_em",
    )
    tables.replace_table(
        replaced.unionByName(headers),
        SET_ASIDE_TABLE,
        comment="Hospital rows left out of the clean load: header lines and replaced deliveries.",
        column_comments={"motivo": "Why the row was set aside", "linha": "The row as JSON"},
        database=database,
    )
    kept = best.select("COMP", "CNES", F.col("melhor").alias("s"))
    stored = tables.replace_table(
        as_row(kept).select(*columns),
        CLEAN_TABLE,
        partition_by=layout.partition_by,
        comment="Hospital beds, one row per facility and month (latest delivery), without header lines.",
        column_comments=layout.comments(),
        database=database,
        cluster=True,
    )
    per_signature.unpersist()
    return stored.select(*columns)


def bed_consistency(raw: DataFrame) -> DataFrame:
    """Per month, rows whose bed counts contradict each other (NULL operands never count)."""
    rows = loads.convert(without_headers(raw), layouts.HOSPITAL_BEDS)
    icu_sum = reduce(lambda a, b: a + b, [F.col(f"UTI_{k}_EXIST").cast("long") for k in ICU_KINDS])

    def violated(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False))

    return rows.groupBy("COMP").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_if(violated(F.col("LEITOS_SUS") > F.col("LEITOS_EXISTENTE"))).alias("sus_acima"),
        F.count_if(violated(F.col("UTI_TOTAL_SUS") > F.col("UTI_TOTAL_EXIST"))).alias("uti_sus_acima"),
        F.count_if(violated(icu_sum > F.col("UTI_TOTAL_EXIST"))).alias("uti_acima_total"),
        F.count_if(violated(F.col("UTI_TOTAL_EXIST") > F.col("LEITOS_EXISTENTE"))).alias("uti_acima_leitos"),
        F.count_if(F.col("LEITOS_EXISTENTE").isNull()).alias("sem_contagem"),
    )


def hospital_bed_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return bed_consistency(_read(spark, base_dir))


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(F.col(c).cast("long")), F.lit(0)).cast("long")


def beds_by_state_month(clean: DataFrame) -> DataFrame:
    """Hospitals, beds, public-system beds and ICU beds per month and state."""
    return clean.groupBy("COMP", "UF").agg(
        F.count(F.lit(1)).alias("hospitais"),
        _sum0("LEITOS_EXISTENTE").alias("leitos"),
        _sum0("LEITOS_SUS").alias("leitos_sus"),
        _sum0("UTI_TOTAL_EXIST").alias("uti"),
        F.count_if(F.col("LEITOS_EXISTENTE").isNull()).alias("sem_contagem"),
    )


def hospital_beds_by_state_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return beds_by_state_month(clean_rows(_read(spark, base_dir)))


def icu_public_share(clean: DataFrame) -> DataFrame:
    """Share of ICU beds available to the public health system per month and region."""
    agg = clean.groupBy("COMP", "REGIAO").agg(_sum0("UTI_TOTAL_EXIST").alias("uti"), _sum0("UTI_TOTAL_SUS").alias("uti_sus"))
    return agg.withColumn(
        "participacao", F.when(F.col("uti") != 0, F.col("uti_sus").cast("double") / F.col("uti"))
    )


def icu_public_share_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return icu_public_share(clean_rows(_read(spark, base_dir)))


def _month_index(comp: Column) -> Column:
    """Months since year 0 for a yyyyMM text; NULL for text that is not a month."""
    return F.substring(comp, 1, 4).try_cast("int") * 12 + F.substring(comp, 5, 2).try_cast("int")


def reporting_gaps(raw: DataFrame) -> DataFrame:
    """Facilities that skipped months between their first and last report."""
    rows = without_headers(raw)
    per_facility = rows.groupBy("CNES").agg(
        F.min("COMP").alias("primeiro"),
        F.max("COMP").alias("ultimo"),
        F.count_distinct("COMP").alias("meses_reportados"),
    )
    span = _month_index(F.col("ultimo")) - _month_index(F.col("primeiro")) + 1
    return per_facility.withColumn(
        "meses_faltantes", (span - F.col("meses_reportados")).cast("long")
    ).where(F.col("meses_faltantes") > 0)


def hospital_reporting_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return reporting_gaps(_read(spark, base_dir))


def capacity_changes(clean: DataFrame) -> DataFrame:
    """Month-over-month changes of existing beds per facility (previous reported month, any gap)."""
    w = Window.partitionBy("CNES").orderBy("COMP")
    with_prev = clean.select(
        "CNES", "COMP", F.lag("LEITOS_EXISTENTE").over(w).alias("anterior"), F.col("LEITOS_EXISTENTE").alias("atual")
    )
    return with_prev.where(
        F.col("anterior").isNotNull() & F.col("atual").isNotNull() & (F.col("anterior") != F.col("atual"))
    ).withColumn("variacao", (F.col("atual") - F.col("anterior")).cast("int"))


def hospital_capacity_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return capacity_changes(clean_rows(_read(spark, base_dir)))


# --- reference SQL (DuckDB, the raw extract registered as view leitos_raw) ------------------------


_count_sql = parse.lenient_int_sql

_TEXT = [n for n, _ in layouts.HOSPITAL_TEXT]
_COUNTS = list(layouts.HOSPITAL_COUNTS)
_HEADER_SQL = " AND ".join(f"coalesce({c} = '{c}', false)" for c in layouts.HOSPITAL_FIELDS)

_PARSED_NO_HEADER_SQL = (
    "SELECT " + ", ".join(_TEXT) + ", " + ", ".join(f"{_count_sql(c)} AS {c}" for c in _COUNTS)
    + f", arquivo, recebido_em FROM leitos_raw WHERE NOT ({_HEADER_SQL})"
)

CLEAN_ROWS_SQL = (
    f"SELECT {', '.join(_TEXT + _COUNTS)} FROM (SELECT *, row_number() OVER (PARTITION BY COMP, CNES ORDER BY "
    + "recebido_em DESC NULLS LAST, "
    + ", ".join(f"{c} DESC NULLS LAST" for c in _TEXT + _COUNTS)
    + f") AS rn FROM ({_PARSED_NO_HEADER_SQL})) WHERE rn = 1"
)

HEADER_ROWS_SQL = f"SELECT arquivo, count(*) AS linhas FROM leitos_raw WHERE {_HEADER_SQL} GROUP BY arquivo"

COUNT_QUARANTINE_SQL = (
    "SELECT coluna, texto, count(*) AS linhas FROM ("
    + " UNION ALL ".join(f"SELECT '{c}' AS coluna, {c} AS texto FROM leitos_raw" for c in _COUNTS)
    + f") WHERE texto IS NOT NULL AND ({_count_sql('texto')}) IS NULL GROUP BY coluna, texto"
)

BED_CONSISTENCY_SQL = f"""
WITH p AS ({_PARSED_NO_HEADER_SQL})
SELECT COMP, count(*) AS linhas,
       count(*) FILTER (WHERE coalesce(LEITOS_SUS > LEITOS_EXISTENTE, false)) AS sus_acima,
       count(*) FILTER (WHERE coalesce(UTI_TOTAL_SUS > UTI_TOTAL_EXIST, false)) AS uti_sus_acima,
       count(*) FILTER (WHERE coalesce(CAST(UTI_ADULTO_EXIST AS BIGINT) + UTI_PEDIATRICO_EXIST + UTI_NEONATAL_EXIST
                                       + UTI_QUEIMADO_EXIST + UTI_CORONARIANA_EXIST > UTI_TOTAL_EXIST, false)) AS uti_acima_total,
       count(*) FILTER (WHERE coalesce(UTI_TOTAL_EXIST > LEITOS_EXISTENTE, false)) AS uti_acima_leitos,
       count(*) FILTER (WHERE LEITOS_EXISTENTE IS NULL) AS sem_contagem
FROM p GROUP BY COMP
"""

BEDS_BY_STATE_SQL = f"""
WITH c AS ({CLEAN_ROWS_SQL})
SELECT COMP, UF, count(*) AS hospitais, CAST(coalesce(sum(LEITOS_EXISTENTE), 0) AS BIGINT) AS leitos,
       CAST(coalesce(sum(LEITOS_SUS), 0) AS BIGINT) AS leitos_sus, CAST(coalesce(sum(UTI_TOTAL_EXIST), 0) AS BIGINT) AS uti,
       count(*) FILTER (WHERE LEITOS_EXISTENTE IS NULL) AS sem_contagem
FROM c GROUP BY COMP, UF
"""

ICU_SHARE_SQL = f"""
WITH c AS ({CLEAN_ROWS_SQL}),
g AS (SELECT COMP, REGIAO, CAST(coalesce(sum(UTI_TOTAL_EXIST), 0) AS BIGINT) AS uti,
             CAST(coalesce(sum(UTI_TOTAL_SUS), 0) AS BIGINT) AS uti_sus FROM c GROUP BY COMP, REGIAO)
SELECT COMP, REGIAO, uti, uti_sus, CASE WHEN uti <> 0 THEN CAST(uti_sus AS DOUBLE) / uti END AS participacao FROM g
"""

REPORTING_GAPS_SQL = f"""
WITH f AS (
  SELECT CNES, min(COMP) AS primeiro, max(COMP) AS ultimo, count(DISTINCT COMP) AS meses_reportados
  FROM leitos_raw WHERE NOT ({_HEADER_SQL}) GROUP BY CNES
), g AS (
  SELECT *, CAST((TRY_CAST(substr(ultimo, 1, 4) AS INTEGER) * 12 + TRY_CAST(substr(ultimo, 5, 2) AS INTEGER))
                 - (TRY_CAST(substr(primeiro, 1, 4) AS INTEGER) * 12 + TRY_CAST(substr(primeiro, 5, 2) AS INTEGER)) + 1
                 - meses_reportados AS BIGINT) AS meses_faltantes
  FROM f
)
SELECT * FROM g WHERE meses_faltantes > 0
"""

CAPACITY_CHANGE_SQL = f"""
WITH c AS ({CLEAN_ROWS_SQL}),
l AS (SELECT CNES, COMP, lag(LEITOS_EXISTENTE) OVER (PARTITION BY CNES ORDER BY COMP) AS anterior,
             LEITOS_EXISTENTE AS atual FROM c)
SELECT CNES, COMP, anterior, atual, CAST(atual - anterior AS INTEGER) AS variacao FROM l
WHERE anterior IS NOT NULL AND atual IS NOT NULL AND anterior <> atual
"""
