"""Reports that compare or profile the monthly registry snapshots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.functions.text import is_ascii_digits
from lakecheck.sources import extracts

ESTABLISHMENT_KEY = ("cd_cnpj_basico", "cd_cnpj_ordem", "cd_cnpj_dv")
BEFORE, AFTER = "202511", "202512"


def activity_mix(establishments: DataFrame, sections: DataFrame) -> DataFrame:
    """Establishments per activity section and state of each month, with their share of the state.

    The section comes from the first two digits of the main activity; a division listed under
    several sections takes the least. Unknown activities are a group of their own.
    """
    division = sections.groupBy("cd_divisao").agg(F.min("cd_secao").alias("cd_secao"))
    names = sections.groupBy("cd_secao").agg(F.min("ds_secao").alias("ds_secao"))
    rows = establishments.select("anomes", "sg_uf", F.substring("cd_cnae_principal", 1, 2).alias("cd_divisao"), *ESTABLISHMENT_KEY)
    rows = rows.join(division, "cd_divisao", "left").select("anomes", "sg_uf", "cd_secao", *ESTABLISHMENT_KEY).distinct()
    groups = rows.groupBy("anomes", "sg_uf", "cd_secao").agg(F.count(F.lit(1)).alias("estabelecimentos"))
    # One whose rows differ in section counts once in the state's total.
    totals = rows.select("anomes", "sg_uf", *ESTABLISHMENT_KEY).distinct().groupBy("anomes", F.col("sg_uf").alias("uf")).agg(F.count(F.lit(1)).alias("total"))
    joined = groups.join(totals.withColumnRenamed("anomes", "mes"), (F.col("anomes") == F.col("mes")) & F.col("sg_uf").eqNullSafe(F.col("uf")))
    return joined.join(names, "cd_secao", "left").select(
        "anomes", "sg_uf", "cd_secao", "ds_secao", "estabelecimentos", (F.col("estabelecimentos") / F.col("total") * 100).alias("pct")
    )


def establishment_activity_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity_mix(extracts.read_extract(spark, base_dir, extracts.ESTABLISHMENTS), extracts.read_extract(spark, base_dir, extracts.ACTIVITY_SECTIONS))


def age_profile(partners: DataFrame) -> DataFrame:
    """Partners per age band and kind of each month, with the band's share of foreign partners."""
    rows = partners.drop(*extracts.DELIVERY_COLUMNS).distinct()
    groups = rows.groupBy("anomes", "cd_faixa_etaria", "cd_identificador_socio").agg(F.count(F.lit(1)).alias("socios"))
    band = Window.partitionBy("anomes", "cd_faixa_etaria")  # a row for each kind
    foreign = F.sum(F.when(F.col("cd_identificador_socio") == "3", F.col("socios")).otherwise(0)).over(band)
    return groups.withColumn("pct_estrangeiros", foreign / F.sum("socios").over(band) * 100)


def partner_age_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return age_profile(extracts.read_extract(spark, base_dir, extracts.PARTNERS))


def _year(date: str) -> Column:
    return F.when(is_ascii_digits(date, 8), F.year(F.try_to_timestamp(date, F.lit("yyyyMMdd"))))


def openings_and_closures(establishments: DataFrame) -> DataFrame:
    """Establishments opened and closed per state and year, and the balance up to that year.

    Each establishment counts once, by the row of its newest month, then of the latest delivery.
    """
    fields = [c for c in establishments.columns if c not in (*ESTABLISHMENT_KEY, *extracts.DELIVERY_COLUMNS, "anomes")]
    newest = establishments.groupBy(*ESTABLISHMENT_KEY).agg(F.max(F.struct("anomes", "recebido_em", *fields)).alias("r")).select("r.*")
    closed = F.when(F.col("cd_situacao_cadastral") == "08", _year("dt_situacao_cadastral"))
    events = newest.select("sg_uf", F.inline(F.array(F.struct(_year("dt_inicio_atividade").alias("ano"), F.lit(1).alias("sinal")), F.struct(closed.alias("ano"), F.lit(-1).alias("sinal")))))
    years = events.where("ano is not null").groupBy("sg_uf", "ano").agg(F.count_if(F.col("sinal") > 0).alias("aberturas"), F.count_if(F.col("sinal") < 0).alias("encerramentos"))
    so_far = Window.partitionBy("sg_uf").orderBy("ano")  # a row for each year
    return years.withColumn("saldo", F.sum(F.col("aberturas") - F.col("encerramentos")).over(so_far))


def establishment_openings_closures(spark: SparkSession, base_dir: str) -> DataFrame:
    return openings_and_closures(extracts.read_extract(spark, base_dir, extracts.ESTABLISHMENTS))


def value_drift(table: DataFrame, name: str) -> DataFrame:
    """How the values of every column moved between the two months.

    ``deslocamento`` is the total variation distance of the two distributions: 0 if equal, 1 if
    they share no value. Counts per value are combined before the shuffle.
    """
    columns = [c for c in table.columns if c not in (*extracts.DELIVERY_COLUMNS, "anomes")]
    rows = table.where(F.col("anomes").isin(BEFORE, AFTER))
    cells = rows.select("anomes", F.inline(F.array(*(F.struct(F.lit(c).alias("coluna"), F.col(c).alias("valor")) for c in columns))))
    values = cells.groupBy("coluna", "valor").agg(F.count_if(F.col("anomes") == BEFORE).alias("antes"), F.count_if(F.col("anomes") == AFTER).alias("depois"))
    totals = rows.agg(F.count_if(F.col("anomes") == BEFORE).alias("n_antes"), F.count_if(F.col("anomes") == AFTER).alias("n_depois")).first()
    share = lambda c: F.try_divide(F.col(c).cast("double"), F.lit(totals[f"n_{c}"]))
    empty, known = F.col("valor").isNull(), F.col("valor").isNotNull()
    blank = lambda c: F.when(F.lit(totals[f"n_{c}"] > 0), F.coalesce(F.sum(F.when(empty, share(c))), F.lit(0.0)) * 100)
    return values.groupBy("coluna").agg(
        blank("antes").alias("pct_nulos_antes"),
        blank("depois").alias("pct_nulos_depois"),
        F.count_if(known & (F.col("antes") == 0)).alias("novos"),
        F.count_if(known & (F.col("depois") == 0)).alias("sumidos"),
        (F.sum(F.abs(share("antes") - share("depois"))) / 2).alias("deslocamento"),
    ).select(F.lit(name).alias("tabela"), "*")


def snapshot_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    names = (extracts.COMPANIES, extracts.ESTABLISHMENTS, extracts.PARTNERS)
    return reduce(DataFrame.unionByName, (value_drift(extracts.read_extract(spark, base_dir, n), n) for n in names))


# --- reference SQL (DuckDB, raw extracts registered as views under their own names) -------------

ACTIVITY_MIX_SQL = """
WITH d AS (SELECT cd_divisao, min(cd_secao) AS cd_secao FROM atividade_secoes_raw GROUP BY 1),
n AS (SELECT cd_secao, min(ds_secao) AS ds_secao FROM atividade_secoes_raw GROUP BY 1),
e AS (SELECT anomes, sg_uf, cd_secao, cd_cnpj_basico || cd_cnpj_ordem || cd_cnpj_dv AS k
      FROM estabelecimentos_raw LEFT JOIN d ON d.cd_divisao = substr(cd_cnae_principal, 1, 2)),
t AS (SELECT anomes, sg_uf, count(DISTINCT k) AS total FROM e GROUP BY 1, 2)
SELECT e.anomes, e.sg_uf, e.cd_secao, any_value(n.ds_secao), count(DISTINCT k), count(DISTINCT k) / any_value(t.total) * 100
FROM e JOIN t ON t.anomes = e.anomes AND t.sg_uf IS NOT DISTINCT FROM e.sg_uf LEFT JOIN n ON n.cd_secao = e.cd_secao
GROUP BY 1, 2, 3
"""

AGE_PROFILE_SQL = """
WITH p AS (SELECT DISTINCT * EXCLUDE (arquivo, recebido_em) FROM socios_raw),
b AS (SELECT anomes, cd_faixa_etaria, count(*) FILTER (WHERE cd_identificador_socio = '3') / count(*) * 100 AS pct FROM p GROUP BY 1, 2)
SELECT p.anomes, p.cd_faixa_etaria, p.cd_identificador_socio, count(*), any_value(b.pct)
FROM p JOIN b ON b.anomes = p.anomes AND b.cd_faixa_etaria IS NOT DISTINCT FROM p.cd_faixa_etaria GROUP BY 1, 2, 3
"""

OPENINGS_CLOSURES_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY cd_cnpj_basico, cd_cnpj_ordem, cd_cnpj_dv ORDER BY anomes DESC, recebido_em DESC,
    cd_matriz_filial DESC, nm_fantasia DESC NULLS LAST, cd_situacao_cadastral DESC NULLS LAST, dt_situacao_cadastral DESC NULLS LAST,
    cd_motivo_situacao_cadastral DESC NULLS LAST, nm_cidade_exterior DESC NULLS LAST, cd_pais DESC NULLS LAST, dt_inicio_atividade DESC NULLS LAST) AS n
  FROM estabelecimentos_raw),
e AS (
  SELECT sg_uf, year(try_strptime(dt_inicio_atividade, '%Y%m%d')) AS ano, 1 AS s FROM r WHERE n = 1 AND regexp_full_match(dt_inicio_atividade, '[0-9]{8}')
  UNION ALL
  SELECT sg_uf, year(try_strptime(dt_situacao_cadastral, '%Y%m%d')), -1 FROM r
  WHERE n = 1 AND cd_situacao_cadastral = '08' AND regexp_full_match(dt_situacao_cadastral, '[0-9]{8}')),
y AS (SELECT sg_uf, ano, count(*) FILTER (WHERE s > 0) AS a, count(*) FILTER (WHERE s < 0) AS f FROM e WHERE ano IS NOT NULL GROUP BY 1, 2)
SELECT sg_uf, ano, a, f, sum(a - f) OVER (PARTITION BY sg_uf ORDER BY ano)::BIGINT FROM y
"""


def _drift_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS tabela, coluna, coalesce(sum(a) FILTER (WHERE valor IS NULL), 0) / any_value(na) * 100,
  coalesce(sum(d) FILTER (WHERE valor IS NULL), 0) / any_value(nd) * 100, count(*) FILTER (WHERE valor IS NOT NULL AND a = 0),
  count(*) FILTER (WHERE valor IS NOT NULL AND d = 0), sum(abs(a / na - d / nd)) / 2
FROM (SELECT coluna, valor, count(*) FILTER (WHERE anomes = '202511') AS a, count(*) FILTER (WHERE anomes = '202512') AS d
      FROM (SELECT * EXCLUDE (arquivo, recebido_em) FROM {table}) UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(* EXCLUDE (anomes))))
      GROUP BY 1, 2),
  (SELECT count(*) FILTER (WHERE anomes = '202511') AS na, count(*) FILTER (WHERE anomes = '202512') AS nd FROM {table})
GROUP BY coluna"""


SNAPSHOT_DRIFT_SQL = " UNION ALL ".join(map(_drift_sql, ("empresas_raw", "estabelecimentos_raw", "socios_raw")))
