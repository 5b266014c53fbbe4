"""Table profiles: previews, partition volumes, missing-value profiles and delivery timing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakecheck.functions.text import joined_label
from lakecheck.plans.hospital import without_headers
from lakecheck.plans.layouts import HOSPITAL_FIELDS
from lakecheck.sources import extracts, tables

# White space that makes a text blank: space, tab and no-break space.
BLANK = "^[ \\t\\u00a0]+$"


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return extracts.read_extract(spark, base_dir, name)


def table_preview(spark: SparkSession, base_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` company snapshot rows by root, month, then every other column (NULL first)."""
    df = _read(spark, base_dir, extracts.COMPANIES)
    first = ["cd_cnpj_basico", "anomes"]
    order = first + [c for c in df.columns if c not in first]
    return tables.preview(df, n, order)


def partition_volumes(df: DataFrame, table: str, keys) -> DataFrame:
    """Rows, distinct rows and repeated rows per partition key tuple.

    Distinct rows are counted from one aggregation over every column (one shuffle); the per-key
    totals then come from partial sums of those counts.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_row.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("linhas"), F.count(F.lit(1)).alias("distintas")
    )
    return per_key.select(
        F.lit(table).alias("nm_tab"),
        joined_label(list(keys)).alias("particao"),
        "linhas",
        "distintas",
        (F.col("linhas") - F.col("distintas")).alias("repetidas"),
    )


def partition_volume_report(spark: SparkSession, base_dir: str) -> DataFrame:
    parts = [partition_volumes(_read(spark, base_dir, n), n, keys) for n, keys in extracts.PERIOD_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column: NULLs, empty strings, blank strings, share missing and distinct non-NULL values.

    One job: every cell is unpivoted to (column, value) and counted per distinct value with
    map-side combining, then folded per column. A column with a single repeated value collapses
    in the partial aggregation instead of landing on one task.
    """
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("coluna"),
                F.col(c).cast("string").alias("valor"),
                F.lit(c in text_cols).alias("texto"),
            )
            for c in df.columns
        ]
    )
    per_value = df.select(F.inline(cells)).groupBy("coluna", "valor", "texto").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("valor")
    is_text = F.col("texto")
    per_col = per_value.groupBy("coluna").agg(
        F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).cast("long").alias("nulos"),
        F.sum(F.when(is_text & (v == ""), F.col("n")).otherwise(0)).cast("long").alias("vazios"),
        F.sum(F.when(is_text & v.rlike(BLANK), F.col("n")).otherwise(0)).cast("long").alias("brancos"),
        F.sum("n").cast("long").alias("linhas"),
        F.count(v).alias("distintos"),
    )
    return per_col.select(
        "coluna",
        "nulos",
        "vazios",
        "brancos",
        ((F.col("nulos") + F.col("vazios")).cast("double") / F.col("linhas") * 100).alias("pct_incompleto"),
        "distintos",
    )


def completeness_profile(spark: SparkSession, base_dir: str, month: str = "202512") -> DataFrame:
    """Missing-value profile of every column of one establishment snapshot month."""
    df = _read(spark, base_dir, extracts.ESTABLISHMENTS).where(F.col("anomes") == month)
    return missing_profile(df)


def delivery_timing(tables_by_name: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per extract and month: first and last arrival, files, and whether it arrived late.

    A month is late when its last file arrived after the first file of some greater month.
    """
    parts = [
        df.groupBy(F.col(key).alias("mes")).agg(
            F.min("recebido_em").alias("primeiro"),
            F.max("recebido_em").alias("ultimo"),
            F.count_distinct("arquivo").alias("arquivos"),
        ).select(F.lit(name).alias("tabela"), "*")
        for name, (df, key) in tables_by_name.items()
    ]
    months = reduce(DataFrame.unionByName, parts)
    newer = Window.partitionBy("tabela").orderBy(F.col("mes").desc()).rowsBetween(Window.unboundedPreceding, -1)
    first_newer = F.min("primeiro").over(newer)
    return months.select(
        "tabela",
        "mes",
        "primeiro",
        "ultimo",
        F.coalesce(F.col("ultimo") > first_newer, F.lit(False)).alias("atrasado"),
        "arquivos",
    )


def late_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    sources = {n: (_read(spark, base_dir, n), "anomes") for n in extracts.REGISTRY_EXTRACTS}
    sources[extracts.HOSPITAL_BEDS] = (without_headers(_read(spark, base_dir, extracts.HOSPITAL_BEDS)), "COMP")
    return delivery_timing(sources)


# --- reference SQL (DuckDB, raw extracts registered as views under their own names) -------------

TABLE_PREVIEW_SQL = """
SELECT * FROM empresas_raw
ORDER BY cd_cnpj_basico NULLS FIRST, anomes NULLS FIRST, nm_razao_social NULLS FIRST, cd_natureza_juridica NULLS FIRST,
         cd_qualificacao_responsavel NULLS FIRST, vl_capital_social NULLS FIRST, cd_porte_empresa NULLS FIRST,
         ds_ente_federativo NULLS FIRST, arquivo NULLS FIRST, recebido_em NULLS FIRST
LIMIT 1000
"""

PARTITION_VOLUME_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS nm_tab, concat_ws(' | ', {', '.join(f"coalesce(CAST({k} AS VARCHAR), 'None')" for k in keys)}) AS particao, "
    f"CAST(sum(n) AS BIGINT) AS linhas, count(*) AS distintas, CAST(sum(n) AS BIGINT) - count(*) AS repetidas "
    f"FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY {', '.join(keys)}"
    for t, keys in extracts.PERIOD_KEYS.items()
)

LATE_DELIVERY_SQL = f"""
WITH m AS (
  SELECT 'empresas_raw' AS tabela, anomes AS mes, min(recebido_em) AS primeiro, max(recebido_em) AS ultimo,
         count(DISTINCT arquivo) AS arquivos FROM empresas_raw GROUP BY anomes
  UNION ALL SELECT 'estabelecimentos_raw', anomes, min(recebido_em), max(recebido_em), count(DISTINCT arquivo)
         FROM estabelecimentos_raw GROUP BY anomes
  UNION ALL SELECT 'socios_raw', anomes, min(recebido_em), max(recebido_em), count(DISTINCT arquivo)
         FROM socios_raw GROUP BY anomes
  UNION ALL SELECT 'leitos_raw', COMP, min(recebido_em), max(recebido_em), count(DISTINCT arquivo)
         FROM leitos_raw WHERE NOT ({" AND ".join(f"coalesce({c} = '{c}', false)" for c in HOSPITAL_FIELDS)})
         GROUP BY COMP
)
SELECT tabela, mes, primeiro, ultimo,
       coalesce(ultimo > (SELECT min(n.primeiro) FROM m n WHERE n.tabela = m.tabela AND n.mes > m.mes), false) AS atrasado,
       arquivos
FROM m
"""
