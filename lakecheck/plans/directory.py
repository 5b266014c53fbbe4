"""The registry's facts and code lists in one readable row for each establishment and month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions.text import is_ascii_digits
from lakecheck.plans import layouts
from lakecheck.sources import extracts

ROOT = "cd_cnpj_basico"
ESTABLISHMENT_KEY = (ROOT, "cd_cnpj_ordem", "cd_cnpj_dv")
#: Column with the name -> column with the code, and the code list that names it.
NAMED_CODES = {
    "atividade": ("cd_cnae_principal", "CNAECSV"),
    "motivo": ("cd_motivo_situacao_cadastral", "MOTICSV"),
    "pais": ("cd_pais", "PAISCSV"),
    "municipio": ("cd_municipio", "MUNICCSV"),
    "natureza": ("cd_natureza_juridica", "NATJUCSV"),
}


def newest_rows(rows: DataFrame, keys: Sequence[str], wanted: Sequence[str]) -> DataFrame:
    """One row for each key: that of the latest delivery, and of several the one with the greatest fields."""
    fields = [c for c in extracts.file_fields(rows) if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max(F.struct("recebido_em", *fields)).alias("r"))
    return newest.select(*keys, *(F.col(f"r.{c}") for c in wanted))


def directory(establishments: DataFrame, companies: DataFrame, partners: DataFrame, lookups: DataFrame) -> DataFrame:
    """Every establishment of every month with its company, its partners' number and the names behind its codes.

    Companies and partner counts are both grouped by month and root, so they meet without another shuffle;
    establishments are grouped by their own key first and moved once to meet them, where adaptive
    execution can split a root with very many of them. Rows of the raw tables are never joined.
    """
    key = ("anomes", ROOT)
    company = newest_rows(companies, key, ("nm_razao_social", "cd_natureza_juridica", "cd_porte_empresa"))
    distinct = partners.drop(*extracts.DELIVERY_COLUMNS).distinct()
    roots = company.join(distinct.groupBy(*key).agg(F.count(F.lit(1)).alias("socios")), list(key), "full")
    codes = [code for code, _ in NAMED_CODES.values() if code in establishments.columns]
    own = ("nm_fantasia", "cd_situacao_cadastral", "sg_uf", "dt_inicio_atividade", *codes)
    rows = newest_rows(establishments, ("anomes", *ESTABLISHMENT_KEY), own).join(roots, list(key), "left")
    for name, (code, kind) in NAMED_CODES.items():
        names = lookups.where(F.col("tipo_arquivo") == kind).groupBy(F.col("codigo").alias(code)).agg(F.min("descricao").alias(name))
        rows = rows.join(names, code, "left")
    opened = F.when(is_ascii_digits("dt_inicio_atividade", 8), F.try_to_date("dt_inicio_atividade", "yyyyMMdd"))
    return rows.select(
        "anomes", *ESTABLISHMENT_KEY, "nm_razao_social", "nm_fantasia", "natureza", "cd_porte_empresa", "cd_situacao_cadastral", "motivo",
        opened.alias("dt_inicio"), "atividade", "sg_uf", "municipio", "pais", F.coalesce("socios", F.lit(0)).alias("socios"),
    )


def establishment_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    names = (extracts.ESTABLISHMENTS, extracts.COMPANIES, extracts.PARTNERS, extracts.LOOKUPS)
    return directory(*(extracts.read_extract(spark, base_dir, name) for name in names))


# --- reference SQL (DuckDB, raw extracts registered as views under their own names) -------------


def _newest_sql(layout: layouts.Layout, keys: str) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in layout.columns)
    return f"SELECT * FROM {layout.extract} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY recebido_em DESC, {order}) = 1"


def _name_sql(code: str, kind: str) -> str:
    return f"(SELECT min(descricao) FROM lookups_raw WHERE tipo_arquivo = '{kind}' AND codigo = {code})"


DIRECTORY_SQL = f"""
WITH e AS ({_newest_sql(layouts.ESTABLISHMENTS, "anomes, cd_cnpj_basico, cd_cnpj_ordem, cd_cnpj_dv")}),
c AS ({_newest_sql(layouts.COMPANIES, "anomes, cd_cnpj_basico")}),
s AS (SELECT anomes, cd_cnpj_basico, count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (arquivo, recebido_em) FROM socios_raw) GROUP BY ALL)
SELECT e.anomes, e.cd_cnpj_basico, cd_cnpj_ordem, cd_cnpj_dv, nm_razao_social, nm_fantasia, {_name_sql("c.cd_natureza_juridica", "NATJUCSV")},
  cd_porte_empresa, cd_situacao_cadastral, {_name_sql("e.cd_motivo_situacao_cadastral", "MOTICSV")},
  CASE WHEN regexp_full_match(dt_inicio_atividade, '[0-9]{{8}}') THEN try_strptime(dt_inicio_atividade, '%Y%m%d')::DATE END,
  {_name_sql("e.cd_cnae_principal", "CNAECSV")}, sg_uf, {_name_sql("e.cd_municipio", "MUNICCSV")}, {_name_sql("e.cd_pais", "PAISCSV")}, coalesce(s.n, 0)
FROM e LEFT JOIN c USING (anomes, cd_cnpj_basico) LEFT JOIN s USING (anomes, cd_cnpj_basico)
"""
