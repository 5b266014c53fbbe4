"""Company registry reports: referential consistency, formats, snapshot changes and profiles.

The registry arrives as monthly snapshots of three extracts (companies, establishments, partners)
plus six code lists. Every report here is a DataFrame plan over the raw extracts:

* wide facts are reduced before they meet anything else (distinct keys, per-root counts), so joins
  see one row per key and a root with thousands of branches cannot skew a join;
* code lists are joined as they are -- the planner broadcasts them when its size estimate is under
  ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge join otherwise;
* reports that compare months pivot the month into columns inside one aggregation instead of
  self-joining the snapshot.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.functions import parse
from lakecheck.functions.text import is_ascii_digits, last_day_of_month_text
from lakecheck.plans.layouts import COMPANIES, ESTABLISHMENTS
from lakecheck.sources import extracts, tables

ROOT = "cd_cnpj_basico"
EST_KEY = ["cd_cnpj_basico", "cd_cnpj_ordem", "cd_cnpj_dv"]
BEFORE, AFTER = "202511", "202512"


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return extracts.read_extract(spark, base_dir, name)


def lookup_codes(lookups: DataFrame, kind: str) -> DataFrame:
    """Distinct codes of one code-list kind."""
    return lookups.where(F.col("tipo_arquivo") == kind).select("codigo").distinct()


# --- referential consistency ---------------------------------------------------------------------

# Fact column -> code-list kind it refers to, per extract.
CODE_RELATIONS = {
    extracts.ESTABLISHMENTS: [
        ("cd_municipio", "MUNICCSV"),
        ("cd_cnae_principal", "CNAECSV"),
        ("cd_motivo_situacao_cadastral", "MOTICSV"),
        ("cd_pais", "PAISCSV"),
    ],
    extracts.COMPANIES: [("cd_natureza_juridica", "NATJUCSV")],
    extracts.PARTNERS: [("cd_qualificacao_socio", "QUALSCSV"), ("cd_pais_socio_estrangeiro", "PAISCSV")],
}


def _unpivot_codes(df: DataFrame, table: str, relations) -> DataFrame:
    """One (relacao, tipo, codigo) row per non-NULL code, all relations of a table from one scan."""
    pairs = F.array(
        *[
            F.struct(F.lit(f"{table}.{col}").alias("relacao"), F.lit(kind).alias("tipo"), F.col(col).alias("codigo"))
            for col, kind in relations
        ]
    )
    return df.select(F.inline(pairs)).where(F.col("codigo").isNotNull())


def orphan_codes(facts: dict[str, DataFrame], lookups: DataFrame) -> DataFrame:
    """Codes used by facts with no entry of the matching kind in the code lists (exact text)."""
    used = reduce(
        DataFrame.unionByName,
        [_unpivot_codes(df, name, CODE_RELATIONS[name]) for name, df in facts.items()],
    )
    # Count first: the join then sees one row per distinct code, not one per fact row.
    counted = used.groupBy("relacao", "tipo", "codigo").agg(F.count(F.lit(1)).alias("linhas"))
    known = lookups.select(F.col("tipo_arquivo").alias("tipo"), "codigo").distinct()
    return counted.join(known, ["tipo", "codigo"], "left_anti").select("relacao", "codigo", "linhas")


def lookup_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    facts = {name: _read(spark, base_dir, name) for name in CODE_RELATIONS}
    return orphan_codes(facts, _read(spark, base_dir, extracts.LOOKUPS))


def secondary_activities(establishments: DataFrame, lookups: DataFrame, month: str = AFTER) -> DataFrame:
    """Use of each secondary activity code in one month, and whether the activity list has it."""
    rows = establishments.where(F.col("anomes") == month).select(
        "cd_cnae_principal",
        F.explode(F.array_distinct(F.split("cd_cnae_secundaria", ",", -1))).alias("codigo"),
    )
    usage = (
        rows.where(F.col("codigo") != "")
        .groupBy("codigo")
        .agg(
            F.count(F.lit(1)).alias("estabelecimentos"),
            F.count_if(F.col("cd_cnae_principal") == F.col("codigo")).alias("principal"),
        )
    )
    listed = lookup_codes(lookups, "CNAECSV").withColumn("no_cadastro", F.lit(True))
    return usage.join(listed, "codigo", "left").select(
        "codigo", "estabelecimentos", "principal", F.coalesce("no_cadastro", F.lit(False)).alias("no_cadastro")
    )


def secondary_activity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return secondary_activities(
        _read(spark, base_dir, extracts.ESTABLISHMENTS), _read(spark, base_dir, extracts.LOOKUPS)
    )


def cross_consistency(companies: DataFrame, establishments: DataFrame, partners: DataFrame) -> DataFrame:
    """Per month: broken links between the three extracts and head-office anomalies."""
    months = (
        companies.select("anomes")
        .union(establishments.select("anomes"))
        .union(partners.select("anomes"))
        .distinct()
    )
    company_roots = companies.select("anomes", ROOT).distinct()
    # One row per (month, root) with its number of distinct establishment keys and head offices:
    # first one row per key (is any of its rows flagged head office?), then counts per root. Two
    # hash aggregations, no distinct-count expansion.
    per_key = establishments.groupBy("anomes", *EST_KEY).agg(
        F.coalesce(F.bool_or(F.col("cd_matriz_filial") == "1"), F.lit(False)).alias("matriz")
    )
    per_root = per_key.groupBy("anomes", ROOT).agg(
        F.count(F.lit(1)).alias("chaves"), F.count_if("matriz").alias("matrizes")
    )
    partner_cols = [c for c in partners.columns if c not in extracts.DELIVERY_COLUMNS]
    partners_per_root = (
        partners.select(*partner_cols).distinct().groupBy("anomes", ROOT).agg(F.count(F.lit(1)).alias("socios"))
    )
    no_establishment = (
        company_roots.join(per_root.select("anomes", ROOT), ["anomes", ROOT], "left_anti")
        .groupBy("anomes")
        .agg(F.count(F.lit(1)).alias("empresas_sem_estabelecimento"))
    )
    orphan_establishments = (
        per_root.join(company_roots, ["anomes", ROOT], "left_anti")
        .groupBy("anomes")
        .agg(F.sum("chaves").alias("estabelecimentos_sem_empresa"))
    )
    orphan_partners = (
        partners_per_root.join(company_roots, ["anomes", ROOT], "left_anti")
        .groupBy("anomes")
        .agg(F.sum("socios").alias("socios_sem_empresa"))
    )
    head_offices = per_root.groupBy("anomes").agg(
        F.count_if(F.col("matrizes") == 0).alias("raizes_sem_matriz"),
        F.count_if(F.col("matrizes") >= 2).alias("raizes_com_varias_matrizes"),
    )
    out = months
    for part in (no_establishment, orphan_establishments, orphan_partners, head_offices):
        out = out.join(part, "anomes", "left")
    cols = [
        "empresas_sem_estabelecimento",
        "estabelecimentos_sem_empresa",
        "socios_sem_empresa",
        "raizes_sem_matriz",
        "raizes_com_varias_matrizes",
    ]
    return out.select("anomes", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def registry_cross_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return cross_consistency(
        _read(spark, base_dir, extracts.COMPANIES),
        _read(spark, base_dir, extracts.ESTABLISHMENTS),
        _read(spark, base_dir, extracts.PARTNERS),
    )


def key_uniqueness(establishments: DataFrame) -> DataFrame:
    """Per month: rows, distinct establishment keys, repeated keys and conflicting keys.

    A key conflicts when its rows differ in any file field (NULL equals NULL). Keys are counted
    first, so only the rows of repeated keys are shuffled and compared in full.
    """
    key = ["anomes", *EST_KEY]
    per_key = establishments.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    found = per_key.where("n > 1").select(*[F.col(c).alias(f"repeated_{c}") for c in key])
    same = [F.col(c).eqNullSafe(F.col(f"repeated_{c}")) for c in key]
    repeated = establishments.join(found, same, "left_semi")
    versions = repeated.select("anomes", *extracts.file_fields(establishments)).distinct()
    conflicts = versions.groupBy(*key).agg(F.count(F.lit(1)).alias("versoes")).where("versoes > 1").groupBy("anomes").agg(F.count(F.lit(1)).alias("conflitantes"))
    months = per_key.groupBy("anomes").agg(
        F.sum("n").cast("long").alias("linhas"),
        F.count(F.lit(1)).alias("chaves"),
        F.count_if(F.col("n") > 1).alias("repetidas"),
    )
    return months.join(conflicts, "anomes", "left").select(
        "anomes", "linhas", "chaves", "repetidas", F.coalesce("conflitantes", F.lit(0)).cast("long").alias("conflitantes")
    )


def establishment_key_uniqueness(spark: SparkSession, base_dir: str) -> DataFrame:
    return key_uniqueness(_read(spark, base_dir, extracts.ESTABLISHMENTS))


def masked_person_id(c: Column) -> Column:
    """Masked person id: three '*', six ASCII digits, two '*'."""
    return F.regexp_like(c, F.lit(r"^\*\*\*[0-9]{6}\*\*\z"))


def partner_documents(partners: DataFrame, companies: DataFrame) -> DataFrame:
    """Partner documents against the partner kind, per month and kind.

    Rows are counted per (month, kind, conformity, document root) before anything is joined, and
    only company partners -- the rows that have a document root -- meet the company list. Person
    and foreign partners, which have no root to look up, never enter the join, so their missing
    key cannot pile up on one task.
    """
    doc = F.col("nr_cpf_cnpj_socio")
    kind = F.col("cd_identificador_socio")
    conforms = (
        F.when(kind == "1", F.coalesce(is_ascii_digits(doc, 14), F.lit(False)))
        .when(kind == "2", F.coalesce(masked_person_id(doc), F.lit(False)))
        .when(kind == "3", doc.isNull())
        .otherwise(F.lit(False))
    )
    counted = partners.groupBy(
        "anomes",
        "cd_identificador_socio",
        conforms.alias("conforme"),
        F.when(kind == "1", F.substring(doc, 1, 8)).alias("raiz_doc"),
    ).agg(F.count(F.lit(1)).alias("n"))
    roots = companies.select("anomes", F.col(ROOT).alias("raiz_doc")).distinct().withColumn("conhecida", F.lit(True))
    with_root = counted.where(F.col("raiz_doc").isNotNull()).join(roots, ["anomes", "raiz_doc"], "left")
    without_root = counted.where(F.col("raiz_doc").isNull()).withColumn("conhecida", F.lit(None).cast("boolean"))
    tagged = with_root.unionByName(without_root)
    n = F.col("n")
    return tagged.groupBy("anomes", "cd_identificador_socio").agg(
        F.sum(n).cast("long").alias("linhas"),
        F.sum(F.when(F.col("conforme"), n).otherwise(0)).cast("long").alias("conformes"),
        F.sum(F.when(~F.col("conforme"), n).otherwise(0)).cast("long").alias("nao_conformes"),
        F.sum(
            F.when((F.col("cd_identificador_socio") == "1") & F.col("conhecida").isNull(), n).otherwise(0)
        ).cast("long").alias("raiz_desconhecida"),
    )


def partner_document_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return partner_documents(_read(spark, base_dir, extracts.PARTNERS), _read(spark, base_dir, extracts.COMPANIES))


def postcode_quality(establishments: DataFrame) -> DataFrame:
    """Per month and state: missing, eight-digit and malformed postcodes (no trimming)."""
    cep = F.col("nr_cep")
    valid = F.coalesce(is_ascii_digits(cep, 8), F.lit(False))
    return establishments.groupBy("anomes", "sg_uf").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_if(cep.isNull()).alias("nulos"),
        F.count_if(valid).alias("validos"),
        F.count_if(cep.isNotNull() & ~valid).alias("invalidos"),
    )


def postcode_format_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return postcode_quality(_read(spark, base_dir, extracts.ESTABLISHMENTS))


def date_classes(column: str) -> Column:
    """Classify one date column: NULL, zero placeholder, valid yyyyMMdd, or malformed."""
    c = F.col(column)
    eight = F.coalesce(is_ascii_digits(c, 8), F.lit(False))
    parsed = F.when(eight, F.try_to_date(c, "yyyyMMdd"))
    # A real calendar date must print back to the same text (rejects 20250231 and the like).
    valid = (
        parsed.isNotNull()
        & (F.date_format(parsed, "yyyyMMdd") == c)
        & (c >= "19000101")
        & (c <= "20251231")
    )
    zero = c.isin("0", "00000000")
    future = valid & (c > last_day_of_month_text("anomes"))
    return F.struct(
        F.lit(column).alias("coluna"),
        F.count_if(c.isNull()).alias("nulos"),
        F.count_if(zero).alias("zeradas"),
        F.count_if(F.coalesce(valid, F.lit(False))).alias("validas"),
        F.count_if(c.isNotNull() & ~zero & ~F.coalesce(valid, F.lit(False))).alias("invalidas"),
        F.count_if(F.coalesce(future, F.lit(False))).alias("futuras"),
    )


REGISTRY_DATES = {
    extracts.ESTABLISHMENTS: ["dt_situacao_cadastral", "dt_inicio_atividade", "dt_situacao_especial"],
    extracts.PARTNERS: ["dt_entrada_sociedade"],
}


def registry_date_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classes of every registry date column; each table is read once."""
    parts = []
    for name, cols in REGISTRY_DATES.items():
        classes = _read(spark, base_dir, name).agg(F.array(*map(date_classes, cols)).alias("classes"))
        parts.append(classes.select(F.lit(name).alias("tabela"), F.inline("classes")))
    return reduce(DataFrame.unionByName, parts)


def code_conflicts(lookups: DataFrame) -> DataFrame:
    """Code-list codes listed more than once, with how many different descriptions they carry."""
    per_desc = lookups.groupBy("tipo_arquivo", "codigo", "descricao").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_desc.groupBy("tipo_arquivo", "codigo")
        .agg(F.sum("n").cast("long").alias("linhas"), F.count(F.lit(1)).alias("descricoes"))
        .where(F.col("linhas") > 1)
        .withColumn("conflito", F.col("descricoes") > 1)
    )


def lookup_code_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return code_conflicts(_read(spark, base_dir, extracts.LOOKUPS))


# --- snapshot comparisons ------------------------------------------------------------------------

COMPANY_TRACKED = [
    "nm_razao_social",
    "cd_natureza_juridica",
    "cd_qualificacao_responsavel",
    "vl_capital_social",
    "cd_porte_empresa",
    "ds_ente_federativo",
]


def _sorted_set(month: str, value: Column) -> Column:
    """Sorted distinct values of ``value`` among rows of ``month``; NULL is kept as a value."""
    return F.array_sort(F.collect_set(F.when(F.col("anomes") == month, F.struct(value.alias("v")))))


def snapshot_diff(companies: DataFrame, before: str = BEFORE, after: str = AFTER) -> DataFrame:
    """Companies that appeared, disappeared or changed between two months, with the changed fields.

    Per root and month the distinct file-field tuples are compared as sets. Distinct tuples are
    formed first (one shuffle on the full tuple), so a root's group holds its distinct versions
    only, a handful of rows.
    """
    fields = [ROOT] + COMPANY_TRACKED
    versions = (
        companies.where(F.col("anomes").isin(before, after)).select("anomes", *fields).distinct()
    )
    whole = F.struct(*COMPANY_TRACKED)
    per_root = versions.groupBy(ROOT).agg(
        F.count_if(F.col("anomes") == before).alias("n_before"),
        F.count_if(F.col("anomes") == after).alias("n_after"),
        _sorted_set(before, whole).alias("t_before"),
        _sorted_set(after, whole).alias("t_after"),
        *[_sorted_set(before, F.col(c)).alias(f"b_{c}") for c in COMPANY_TRACKED],
        *[_sorted_set(after, F.col(c)).alias(f"a_{c}") for c in COMPANY_TRACKED],
    )
    changed_fields = F.concat_ws(
        ",", *[F.when(F.col(f"b_{c}") != F.col(f"a_{c}"), F.lit(c)) for c in COMPANY_TRACKED]
    )
    mudanca = (
        F.when(F.col("n_before") == 0, F.lit("nova"))
        .when(F.col("n_after") == 0, F.lit("encerrada"))
        .when(F.col("t_before") != F.col("t_after"), F.lit("alterada"))
    )
    return (
        per_root.withColumn("mudanca", mudanca)
        .where(F.col("mudanca").isNotNull())
        .select(
            ROOT,
            "mudanca",
            F.when(F.col("mudanca") == "alterada", changed_fields).otherwise(F.lit("")).alias("campos"),
        )
    )


def company_snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshot_diff(_read(spark, base_dir, extracts.COMPANIES))


def capital_changes(companies: DataFrame, before: str = BEFORE, after: str = AFTER) -> DataFrame:
    """Companies with one declared capital in each month whose capital changed."""
    capital = parse.decimal_comma(F.col("vl_capital_social"))
    values = (
        companies.where(F.col("anomes").isin(before, after))
        .select(ROOT, "anomes", capital.alias("capital"))
        .where(F.col("capital").isNotNull())
        .distinct()
    )
    per_root = values.groupBy(ROOT).agg(
        F.count_if(F.col("anomes") == before).alias("nb"),
        F.count_if(F.col("anomes") == after).alias("na"),
        F.max(F.when(F.col("anomes") == before, F.col("capital"))).alias("capital_anterior"),
        F.max(F.when(F.col("anomes") == after, F.col("capital"))).alias("capital_atual"),
    )
    return (
        per_root.where((F.col("nb") == 1) & (F.col("na") == 1) & (F.col("capital_anterior") != F.col("capital_atual")))
        .select(
            ROOT,
            "capital_anterior",
            "capital_atual",
            (F.col("capital_atual") - F.col("capital_anterior")).cast("decimal(19,2)").alias("diferenca"),
            F.when(
                F.col("capital_anterior") != 0,
                F.col("capital_atual").cast("double") / F.col("capital_anterior").cast("double"),
            ).alias("fator"),
        )
    )


def capital_change_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return capital_changes(_read(spark, base_dir, extracts.COMPANIES))


def status_transitions(establishments: DataFrame, before: str = BEFORE, after: str = AFTER) -> DataFrame:
    """Matrix of registration-status changes of establishment keys between two months."""
    status = F.col("cd_situacao_cadastral")
    per_key = (
        establishments.where(F.col("anomes").isin(before, after))
        .groupBy(*EST_KEY)
        .agg(
            F.max(F.when(F.col("anomes") == before, status)).alias("situacao_anterior"),
            F.max(F.when(F.col("anomes") == after, status)).alias("situacao_atual"),
        )
    )
    return per_key.groupBy("situacao_anterior", "situacao_atual").agg(
        F.count(F.lit(1)).alias("estabelecimentos")
    )


def establishment_status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return status_transitions(_read(spark, base_dir, extracts.ESTABLISHMENTS))


def snapshot_volumes(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct roots per extract and month, with the change from the previous month."""
    parts = [
        df.groupBy("anomes")
        .agg(F.count(F.lit(1)).alias("linhas"), F.count_distinct(ROOT).alias("raizes"))
        .select(F.lit(name).alias("tabela"), "anomes", "linhas", "raizes")
        for name, df in tables.items()
    ]
    counts = reduce(DataFrame.unionByName, parts)
    prev = F.lag("linhas").over(Window.partitionBy("tabela").orderBy("anomes"))
    return counts.withColumn("variacao_pct", (F.col("linhas") - prev).cast("double") / prev * 100)


def snapshot_volume_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshot_volumes({n: _read(spark, base_dir, n) for n in extracts.REGISTRY_EXTRACTS})


# --- current state and history --------------------------------------------------------------------


def _typed_companies(companies: DataFrame) -> DataFrame:
    typed = companies.select(
        *[f.expr() for f in COMPANIES.fields if f.name != "anomes"], "anomes", "recebido_em"
    )
    return typed


def _months(companies: DataFrame) -> list[str]:
    """The distinct snapshot months, ascending (one value per month, read to the driver)."""
    return [r[0] for r in companies.select("anomes").distinct().orderBy("anomes").collect()]


def current_state(companies: DataFrame) -> DataFrame:
    """One row per company root: its row from the greatest month where it appears.

    Among several rows of that month the latest delivery wins, then the greatest values in column
    order. The choice is a ``max`` over a struct ordered by (month, arrival, values), so it runs as
    a partial aggregation and a root with many rows cannot overload a task.
    """
    typed = _typed_companies(companies)
    value_cols = [f.name for f in COMPANIES.fields if f.name not in (ROOT, "anomes")]
    best = typed.groupBy(ROOT).agg(F.max(F.struct("anomes", "recebido_em", *value_cols)).alias("b"))
    months = _months(companies)
    newest = months[-1] if months else None
    return best.select(
        ROOT,
        *[F.col(f"b.{c}").alias(c) for c in value_cols],
        F.col("b.anomes").alias("ultimo_anomes"),
        (F.col("b.anomes") == F.lit(newest)).alias("vigente"),
    )


def tracked_versions(companies: DataFrame) -> DataFrame:
    """Versioned company history: one row per run of consecutive months with equal tracked fields.

    Per root and month the chosen row is the one :func:`current_state` would choose in that
    month. Month positions come from the table's distinct months (a short list), and a version is
    an island of consecutive positions: position minus its rank among equal tuples of the root is
    constant inside one run.
    """
    tracked = ["nm_razao_social", "vl_capital_social", "cd_porte_empresa", "cd_natureza_juridica"]
    value_cols = COMPANY_TRACKED
    # Order a month's candidate rows as current_state does: arrival, then typed values, NULL lowest.
    order_struct = F.struct(
        "recebido_em",
        F.col("nm_razao_social"),
        parse.strict_int(F.col("cd_natureza_juridica")).alias("nat"),
        parse.decimal_comma_int(F.col("cd_qualificacao_responsavel")).alias("qual"),
        parse.decimal_comma(F.col("vl_capital_social")).alias("cap"),
        F.col("cd_porte_empresa"),
        F.col("ds_ente_federativo"),
    )
    chosen = companies.groupBy(ROOT, "anomes").agg(
        F.max(F.struct(order_struct.alias("o"), *[F.col(c) for c in value_cols])).alias("b")
    )
    months = _months(companies)
    month_list = F.array(*[F.lit(m) for m in months])
    per_month = chosen.select(
        ROOT,
        F.array_position(month_list, F.col("anomes")).alias("pos"),
        F.struct(*[F.col(f"b.{c}").alias(c) for c in tracked]).alias("t"),
    )
    same_tuple = Window.partitionBy(ROOT, "t").orderBy("pos")
    islands = per_month.withColumn("ilha", F.col("pos") - F.row_number().over(same_tuple))
    versions = islands.groupBy(ROOT, "t", "ilha").agg(F.min("pos").alias("ini"), F.max("pos").alias("fim_pos"))
    last = len(months)
    return versions.select(
        ROOT,
        F.element_at(month_list, F.col("ini").cast("int")).alias("inicio"),
        F.when(F.col("fim_pos") < last, F.element_at(month_list, (F.col("fim_pos") + 1).cast("int"))).alias("fim"),
        *[F.col(f"t.{c}").cast("string").alias(c) for c in tracked],
        (F.col("fim_pos") >= last).alias("atual"),
    )


def company_history_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return tracked_versions(_read(spark, base_dir, extracts.COMPANIES))


# --- structure profiles ------------------------------------------------------------------------


def top_branch_counts(establishments: DataFrame, companies: DataFrame, month: str = AFTER, n: int = 20) -> DataFrame:
    """The ``n`` roots with the most distinct establishments in one month (ties by root).

    Municipalities and names are looked up for those roots only.
    """
    est = establishments.where(F.col("anomes") == month)
    per_root = est.groupBy(ROOT).agg(F.count_distinct("cd_cnpj_ordem", "cd_cnpj_dv").alias("filiais"))
    top = per_root.orderBy(F.col("filiais").desc(), F.col(ROOT).asc()).limit(n)
    names = (
        companies.where(F.col("anomes") == month)
        .join(top.select(ROOT), ROOT, "left_semi")
        .groupBy(ROOT)
        .agg(F.min("nm_razao_social").alias("nm_razao_social"))
    )
    places = est.join(top.select(ROOT), ROOT, "left_semi").groupBy(ROOT).agg(F.count_distinct("cd_municipio").alias("municipios"))
    ranked = top.join(places, ROOT).join(names, ROOT, "left")
    w = Window.orderBy(F.col("filiais").desc(), F.col(ROOT).asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("posicao"), ROOT, "filiais", "municipios", "nm_razao_social"
    )


def branches_per_company_top(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_branch_counts(_read(spark, base_dir, extracts.ESTABLISHMENTS), _read(spark, base_dir, extracts.COMPANIES))


def by_municipality(establishments: DataFrame, lookups: DataFrame) -> DataFrame:
    """Distinct and active establishments per month and municipality, named from the code list."""
    keys = establishments.groupBy("anomes", "cd_municipio", *EST_KEY).agg(
        F.bool_or(F.col("cd_situacao_cadastral") == "02").alias("ativo")
    )
    counts = keys.groupBy("anomes", "cd_municipio").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.coalesce("ativo", F.lit(False))).alias("ativos")
    )
    names = (
        lookups.where(F.col("tipo_arquivo") == "MUNICCSV")
        .groupBy(F.col("codigo").alias("cd_municipio"))
        .agg(F.min("descricao").alias("nome_municipio"))
    )
    return counts.join(names, "cd_municipio", "left").select(
        "anomes", "cd_municipio", "nome_municipio", "total", "ativos"
    )


def establishments_by_municipality(spark: SparkSession, base_dir: str) -> DataFrame:
    return by_municipality(_read(spark, base_dir, extracts.ESTABLISHMENTS), _read(spark, base_dir, extracts.LOOKUPS))


def capital_by_class(companies: DataFrame) -> DataFrame:
    """Companies and share capital by month, size class and legal nature (exact repeats once)."""
    fields = [c for c in companies.columns if c not in extracts.DELIVERY_COLUMNS]
    typed = companies.select(*fields).distinct().select(
        "anomes",
        "cd_porte_empresa",
        parse.strict_int(F.col("cd_natureza_juridica")).alias("cd_natureza_juridica"),
        ROOT,
        parse.decimal_comma(F.col("vl_capital_social")).alias("capital"),
    )
    return typed.groupBy("anomes", "cd_porte_empresa", "cd_natureza_juridica").agg(
        F.count_distinct(ROOT).alias("empresas"),
        F.sum("capital").cast("decimal(38,2)").alias("capital_total"),
        F.max("capital").alias("capital_maximo"),
        F.count_if(F.col("capital").isNull()).alias("sem_capital"),
    )


def capital_by_size_and_nature(spark: SparkSession, base_dir: str) -> DataFrame:
    return capital_by_class(_read(spark, base_dir, extracts.COMPANIES))


def partner_count_distribution(partners: DataFrame, companies: DataFrame, month: str = AFTER) -> DataFrame:
    """How many companies have 0, 1, 2, ... distinct partner rows in one month."""
    roots = companies.where(F.col("anomes") == month).select(ROOT).distinct()
    fields = [c for c in partners.columns if c not in extracts.DELIVERY_COLUMNS]
    counts = (
        partners.where(F.col("anomes") == month)
        .select(*fields)
        .distinct()
        .groupBy(ROOT)
        .agg(F.count(F.lit(1)).alias("socios"))
    )
    per_company = roots.join(counts, ROOT, "left").select(F.coalesce("socios", F.lit(0)).cast("long").alias("socios"))
    return per_company.groupBy("socios").agg(F.count(F.lit(1)).alias("empresas"))


def partners_per_company_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return partner_count_distribution(_read(spark, base_dir, extracts.PARTNERS), _read(spark, base_dir, extracts.COMPANIES))


def name_text_issues(companies: DataFrame) -> DataFrame:
    """Company-name text defects per month; a name may count under several issues."""
    n = F.col("nm_razao_social")
    present = n.isNotNull()
    return companies.groupBy("anomes").agg(
        F.count_if(n.isNull()).alias("nulos"),
        F.count_if(present & (n.startswith(" ") | n.endswith(" "))).alias("espacos_externos"),
        F.count_if(present & n.contains("  ")).alias("espacos_duplos"),
        F.count_if(present & (F.upper(n) != n)).alias("minusculas"),
        F.count_if(present & n.contains("\u00a0")).alias("nbsp"),
        F.count_if(present & (n.contains(";") | n.contains('"'))).alias("delimitadores"),
        F.count_if(present & n.endswith("\\")).alias("barra_final"),
        F.count_if(present & (F.length(n) > 150)).alias("longos"),
    )


def company_name_text_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    return name_text_issues(_read(spark, base_dir, extracts.COMPANIES))



# --- persistent current state ---------------------------------------------------------------------

CURRENT_STATE_TABLE = "empresas_estado_atual"
_STATE_VALUES = [f.name for f in COMPANIES.fields if f.name not in (ROOT, "anomes")]


def merge_current_state(month_rows: DataFrame, table: str = CURRENT_STATE_TABLE, database: str | None = None) -> DataFrame:
    """Merge delivered company rows into the persistent current-state table, keyed by root.

    A root's stored row is replaced only by a row of a month at least as great as the one it holds
    (then by a later delivery, then by greater values), so late deliveries of an older month never
    overwrite newer data and merging the same rows again changes nothing. The merged state is
    written as a new table version; the previous version stays readable until the swap.
    """
    spark = month_rows.sparkSession
    candidate = F.struct("anomes", "recebido_em", *_STATE_VALUES)
    incoming = _typed_companies(month_rows).select(ROOT, candidate.alias("b"))
    full = f"{database}.{table}" if database else table
    if spark.catalog.tableExists(full):
        stored = spark.table(full).select(
            ROOT,
            F.struct(
                F.col("ultimo_anomes").alias("anomes"), "recebido_em", *_STATE_VALUES
            ).alias("b"),
        )
        incoming = incoming.unionByName(stored)
    merged = incoming.groupBy(ROOT).agg(F.max("b").alias("b")).select(
        ROOT,
        *[F.col(f"b.{c}").alias(c) for c in _STATE_VALUES],
        F.col("b.anomes").alias("ultimo_anomes"),
        F.col("b.recebido_em").alias("recebido_em"),
    )
    return tables.replace_table(
        merged,
        table,
        comment="Current state of every company: its row from the newest month delivered so far.",
        column_comments={"ultimo_anomes": "Newest month in which the company appears", "recebido_em": "Arrival of that row"},
        database=database,
    )


def company_current_state_upsert(
    spark: SparkSession, base_dir: str, database: str | None = None, table: str | None = None
) -> DataFrame:
    """Merge every delivered month into the current-state table in order of arrival, then report it.

    Months are merged into whatever state ``table`` already holds; without a name a new table is
    started, so the report reflects exactly the deliveries under ``base_dir``. A month that fails
    to parse leaves the state of the months before it. ``vigente`` tells whether a company appears
    in the newest month of the whole table.
    """
    table = table or f"{CURRENT_STATE_TABLE}_{uuid.uuid4().hex}"
    companies = _read(spark, base_dir, extracts.COMPANIES)
    arrivals = (
        companies.groupBy("anomes").agg(F.min("recebido_em").alias("chegada")).orderBy("chegada").collect()
    )
    state = None
    for row in arrivals:
        state = merge_current_state(companies.where(F.col("anomes") == row["anomes"]), table, database)
    if state is None:
        return current_state(companies)
    newest = state.agg(F.max("ultimo_anomes")).first()[0]
    return state.select(
        ROOT,
        *_STATE_VALUES,
        "ultimo_anomes",
        (F.col("ultimo_anomes") == F.lit(newest)).alias("vigente"),
    )


# --- reference SQL (DuckDB, raw extracts registered as views under their own names) -------------

LOOKUP_CONSISTENCY_SQL = """
WITH used AS (
  SELECT 'estabelecimentos_raw.cd_municipio' AS relacao, 'MUNICCSV' AS tipo, cd_municipio AS codigo FROM estabelecimentos_raw
  UNION ALL SELECT 'estabelecimentos_raw.cd_cnae_principal', 'CNAECSV', cd_cnae_principal FROM estabelecimentos_raw
  UNION ALL SELECT 'estabelecimentos_raw.cd_motivo_situacao_cadastral', 'MOTICSV', cd_motivo_situacao_cadastral FROM estabelecimentos_raw
  UNION ALL SELECT 'estabelecimentos_raw.cd_pais', 'PAISCSV', cd_pais FROM estabelecimentos_raw
  UNION ALL SELECT 'empresas_raw.cd_natureza_juridica', 'NATJUCSV', cd_natureza_juridica FROM empresas_raw
  UNION ALL SELECT 'socios_raw.cd_qualificacao_socio', 'QUALSCSV', cd_qualificacao_socio FROM socios_raw
  UNION ALL SELECT 'socios_raw.cd_pais_socio_estrangeiro', 'PAISCSV', cd_pais_socio_estrangeiro FROM socios_raw
)
SELECT relacao, codigo, count(*) AS linhas FROM used u
WHERE codigo IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM lookups_raw l WHERE l.tipo_arquivo = u.tipo AND l.codigo = u.codigo)
GROUP BY relacao, codigo
"""

SECONDARY_ACTIVITY_SQL = """
WITH r AS (
  SELECT cd_cnae_principal, unnest(list_distinct(string_split(cd_cnae_secundaria, ','))) AS codigo
  FROM estabelecimentos_raw WHERE anomes = '202512'
)
SELECT codigo, count(*) AS estabelecimentos, count(*) FILTER (WHERE cd_cnae_principal = codigo) AS principal,
       codigo IN (SELECT codigo FROM lookups_raw WHERE tipo_arquivo = 'CNAECSV' AND codigo IS NOT NULL) AS no_cadastro
FROM r WHERE codigo <> '' GROUP BY codigo
"""

REGISTRY_CROSS_CONSISTENCY_SQL = """
WITH months AS (SELECT anomes FROM empresas_raw UNION SELECT anomes FROM estabelecimentos_raw UNION SELECT anomes FROM socios_raw),
er AS (SELECT DISTINCT anomes, cd_cnpj_basico FROM empresas_raw),
ek AS (SELECT DISTINCT anomes, cd_cnpj_basico, cd_cnpj_ordem, cd_cnpj_dv FROM estabelecimentos_raw),
eroots AS (SELECT DISTINCT anomes, cd_cnpj_basico FROM estabelecimentos_raw),
heads AS (SELECT anomes, cd_cnpj_basico,
                 count(DISTINCT (cd_cnpj_ordem, cd_cnpj_dv)) FILTER (WHERE cd_matriz_filial = '1') AS m
          FROM estabelecimentos_raw GROUP BY ALL),
sd AS (SELECT DISTINCT cd_cnpj_basico, cd_identificador_socio, nm_socio_razao_social, nr_cpf_cnpj_socio,
                       cd_qualificacao_socio, dt_entrada_sociedade, cd_pais_socio_estrangeiro,
                       nr_cpf_representante_legal, nm_representante_legal, cd_qualificacao_representante_legal,
                       cd_faixa_etaria, anomes FROM socios_raw),
a AS (SELECT anomes, count(*) AS n FROM er
      WHERE NOT EXISTS (SELECT 1 FROM eroots x WHERE x.anomes = er.anomes AND x.cd_cnpj_basico = er.cd_cnpj_basico) GROUP BY anomes),
b AS (SELECT anomes, count(*) AS n FROM ek
      WHERE NOT EXISTS (SELECT 1 FROM er WHERE er.anomes = ek.anomes AND er.cd_cnpj_basico = ek.cd_cnpj_basico) GROUP BY anomes),
c AS (SELECT anomes, count(*) AS n FROM sd
      WHERE NOT EXISTS (SELECT 1 FROM er WHERE er.anomes = sd.anomes AND er.cd_cnpj_basico = sd.cd_cnpj_basico) GROUP BY anomes),
h AS (SELECT anomes, count(*) FILTER (WHERE m = 0) AS sem, count(*) FILTER (WHERE m >= 2) AS varias FROM heads GROUP BY anomes)
SELECT months.anomes,
       CAST(coalesce(a.n, 0) AS BIGINT) AS empresas_sem_estabelecimento,
       CAST(coalesce(b.n, 0) AS BIGINT) AS estabelecimentos_sem_empresa,
       CAST(coalesce(c.n, 0) AS BIGINT) AS socios_sem_empresa,
       CAST(coalesce(h.sem, 0) AS BIGINT) AS raizes_sem_matriz,
       CAST(coalesce(h.varias, 0) AS BIGINT) AS raizes_com_varias_matrizes
FROM months LEFT JOIN a USING (anomes) LEFT JOIN b USING (anomes) LEFT JOIN c USING (anomes) LEFT JOIN h USING (anomes)
"""

_EST_FIELDS_SQL = ", ".join(ESTABLISHMENTS.columns[:-1])

ESTABLISHMENT_KEY_UNIQUENESS_SQL = f"""
WITH k AS (
  SELECT anomes, cd_cnpj_basico, cd_cnpj_ordem, cd_cnpj_dv, count(*) AS n,
         count(DISTINCT row({_EST_FIELDS_SQL})) AS versoes
  FROM estabelecimentos_raw GROUP BY anomes, cd_cnpj_basico, cd_cnpj_ordem, cd_cnpj_dv
)
SELECT anomes, CAST(sum(n) AS BIGINT) AS linhas, count(*) AS chaves, count(*) FILTER (WHERE n > 1) AS repetidas,
       count(*) FILTER (WHERE versoes > 1) AS conflitantes
FROM k GROUP BY anomes
"""

PARTNER_DOCUMENT_SQL = """
WITH r AS (SELECT DISTINCT anomes, cd_cnpj_basico FROM empresas_raw),
s AS (
  SELECT anomes, cd_identificador_socio, nr_cpf_cnpj_socio,
         CASE cd_identificador_socio
           WHEN '1' THEN coalesce(regexp_full_match(nr_cpf_cnpj_socio, '[0-9]{14}'), false)
           WHEN '2' THEN coalesce(regexp_full_match(nr_cpf_cnpj_socio, '\\*\\*\\*[0-9]{6}\\*\\*'), false)
           WHEN '3' THEN nr_cpf_cnpj_socio IS NULL
           ELSE false END AS conforme
  FROM socios_raw
)
SELECT s.anomes, s.cd_identificador_socio, count(*) AS linhas,
       count(*) FILTER (WHERE conforme) AS conformes, count(*) FILTER (WHERE NOT conforme) AS nao_conformes,
       count(*) FILTER (WHERE s.cd_identificador_socio = '1' AND r.cd_cnpj_basico IS NULL) AS raiz_desconhecida
FROM s LEFT JOIN r ON r.anomes = s.anomes AND r.cd_cnpj_basico = substr(s.nr_cpf_cnpj_socio, 1, 8)
GROUP BY s.anomes, s.cd_identificador_socio
"""

POSTCODE_FORMAT_SQL = """
SELECT anomes, sg_uf, count(*) AS linhas, count(*) FILTER (WHERE nr_cep IS NULL) AS nulos,
       count(*) FILTER (WHERE regexp_full_match(nr_cep, '[0-9]{8}')) AS validos,
       count(*) FILTER (WHERE nr_cep IS NOT NULL AND NOT regexp_full_match(nr_cep, '[0-9]{8}')) AS invalidos
FROM estabelecimentos_raw GROUP BY anomes, sg_uf
"""


def _date_validity_sql(table: str, column: str) -> str:
    valid = (
        f"(regexp_full_match({column}, '[0-9]{{8}}') AND try_strptime({column}, '%Y%m%d') IS NOT NULL "
        f"AND strftime(try_strptime({column}, '%Y%m%d'), '%Y%m%d') = {column} "
        f"AND {column} BETWEEN '19000101' AND '20251231')"
    )
    zero = f"{column} IN ('0', '00000000')"
    return (
        f"SELECT '{table}' AS tabela, '{column}' AS coluna, count(*) FILTER (WHERE {column} IS NULL) AS nulos, "
        f"count(*) FILTER (WHERE {zero}) AS zeradas, count(*) FILTER (WHERE coalesce({valid}, false)) AS validas, "
        f"count(*) FILTER (WHERE {column} IS NOT NULL AND NOT {zero} AND NOT coalesce({valid}, false)) AS invalidas, "
        f"count(*) FILTER (WHERE coalesce({valid}, false) AND {column} > "
        f"strftime(last_day(strptime(anomes || '01', '%Y%m%d')), '%Y%m%d')) AS futuras FROM {table}"
    )


REGISTRY_DATE_VALIDITY_SQL = "\nUNION ALL\n".join(
    _date_validity_sql(t, c) for t, cols in REGISTRY_DATES.items() for c in cols
)

LOOKUP_CODE_CONFLICTS_SQL = """
SELECT tipo_arquivo, codigo, count(*) AS linhas,
       count(DISTINCT descricao) + max(CASE WHEN descricao IS NULL THEN 1 ELSE 0 END) AS descricoes,
       count(DISTINCT descricao) + max(CASE WHEN descricao IS NULL THEN 1 ELSE 0 END) > 1 AS conflito
FROM lookups_raw GROUP BY tipo_arquivo, codigo HAVING count(*) > 1
"""

COMPANY_NAME_TEXT_ISSUES_SQL = """
SELECT anomes,
       count(*) FILTER (WHERE nm_razao_social IS NULL) AS nulos,
       count(*) FILTER (WHERE starts_with(nm_razao_social, ' ') OR ends_with(nm_razao_social, ' ')) AS espacos_externos,
       count(*) FILTER (WHERE contains(nm_razao_social, '  ')) AS espacos_duplos,
       count(*) FILTER (WHERE upper(nm_razao_social) <> nm_razao_social) AS minusculas,
       count(*) FILTER (WHERE contains(nm_razao_social, chr(160))) AS nbsp,
       count(*) FILTER (WHERE contains(nm_razao_social, ';') OR contains(nm_razao_social, '"')) AS delimitadores,
       count(*) FILTER (WHERE ends_with(nm_razao_social, '\\')) AS barra_final,
       count(*) FILTER (WHERE length(nm_razao_social) > 150) AS longos
FROM empresas_raw GROUP BY anomes
"""

SNAPSHOT_VOLUME_SQL = """
WITH c AS (
  SELECT 'empresas_raw' AS tabela, anomes, count(*) AS linhas, count(DISTINCT cd_cnpj_basico) AS raizes FROM empresas_raw GROUP BY anomes
  UNION ALL SELECT 'estabelecimentos_raw', anomes, count(*), count(DISTINCT cd_cnpj_basico) FROM estabelecimentos_raw GROUP BY anomes
  UNION ALL SELECT 'socios_raw', anomes, count(*), count(DISTINCT cd_cnpj_basico) FROM socios_raw GROUP BY anomes
)
SELECT tabela, anomes, linhas, raizes,
       CAST(linhas - lag(linhas) OVER w AS DOUBLE) / lag(linhas) OVER w * 100 AS variacao_pct
FROM c WINDOW w AS (PARTITION BY tabela ORDER BY anomes)
"""

_NUL = "chr(0) || 'NULL'"
_TRACKED_TEXT = ", ".join(f"coalesce({c}, {_NUL})" for c in COMPANY_TRACKED)

COMPANY_SNAPSHOT_DIFF_SQL = f"""
WITH v AS (
  SELECT DISTINCT anomes, cd_cnpj_basico, {", ".join(COMPANY_TRACKED)}
  FROM empresas_raw WHERE anomes IN ('202511', '202512')
), g AS (
  SELECT cd_cnpj_basico,
         count(*) FILTER (WHERE anomes = '202511') AS nb, count(*) FILTER (WHERE anomes = '202512') AS na,
         list_sort(list(concat_ws(chr(1), {_TRACKED_TEXT})) FILTER (WHERE anomes = '202511')) AS tb,
         list_sort(list(concat_ws(chr(1), {_TRACKED_TEXT})) FILTER (WHERE anomes = '202512')) AS ta,
         {", ".join(
             f"list_sort(list(DISTINCT coalesce({c}, {_NUL})) FILTER (WHERE anomes = '202511')) AS b_{c}, "
             f"list_sort(list(DISTINCT coalesce({c}, {_NUL})) FILTER (WHERE anomes = '202512')) AS a_{c}"
             for c in COMPANY_TRACKED)}
  FROM v GROUP BY cd_cnpj_basico
)
SELECT cd_cnpj_basico,
       CASE WHEN nb = 0 THEN 'nova' WHEN na = 0 THEN 'encerrada' ELSE 'alterada' END AS mudanca,
       CASE WHEN nb > 0 AND na > 0 THEN concat_ws(',', {", ".join(
           f"CASE WHEN b_{c} <> a_{c} THEN '{c}' END" for c in COMPANY_TRACKED)}) ELSE '' END AS campos
FROM g WHERE nb = 0 OR na = 0 OR tb <> ta
"""

_CAPITAL_SQL = "CAST(replace(vl_capital_social, ',', '.') AS DECIMAL(18,2))"

CAPITAL_CHANGE_SQL = f"""
WITH v AS (
  SELECT DISTINCT cd_cnpj_basico, anomes, {_CAPITAL_SQL} AS cap
  FROM empresas_raw WHERE anomes IN ('202511', '202512') AND vl_capital_social IS NOT NULL
), g AS (
  SELECT cd_cnpj_basico, count(*) FILTER (WHERE anomes = '202511') AS nb, count(*) FILTER (WHERE anomes = '202512') AS na,
         max(cap) FILTER (WHERE anomes = '202511') AS a, max(cap) FILTER (WHERE anomes = '202512') AS b
  FROM v GROUP BY cd_cnpj_basico
)
SELECT cd_cnpj_basico, a AS capital_anterior, b AS capital_atual, CAST(b - a AS DECIMAL(19,2)) AS diferenca,
       CASE WHEN a <> 0 THEN CAST(b AS DOUBLE) / CAST(a AS DOUBLE) END AS fator
FROM g WHERE nb = 1 AND na = 1 AND a <> b
"""

STATUS_TRANSITIONS_SQL = """
WITH k AS (
  SELECT cd_cnpj_basico, cd_cnpj_ordem, cd_cnpj_dv,
         max(cd_situacao_cadastral) FILTER (WHERE anomes = '202511') AS a,
         max(cd_situacao_cadastral) FILTER (WHERE anomes = '202512') AS b
  FROM estabelecimentos_raw WHERE anomes IN ('202511', '202512')
  GROUP BY cd_cnpj_basico, cd_cnpj_ordem, cd_cnpj_dv
)
SELECT a AS situacao_anterior, b AS situacao_atual, count(*) AS estabelecimentos FROM k GROUP BY a, b
"""

BRANCHES_TOP_SQL = """
WITH p AS (
  SELECT cd_cnpj_basico, count(DISTINCT (cd_cnpj_ordem, cd_cnpj_dv)) AS filiais, count(DISTINCT cd_municipio) AS municipios
  FROM estabelecimentos_raw WHERE anomes = '202512' GROUP BY cd_cnpj_basico
), t AS (SELECT *, row_number() OVER (ORDER BY filiais DESC, cd_cnpj_basico) AS posicao FROM p),
n AS (SELECT cd_cnpj_basico, min(nm_razao_social) AS nm FROM empresas_raw WHERE anomes = '202512' GROUP BY cd_cnpj_basico)
SELECT CAST(posicao AS INTEGER) AS posicao, t.cd_cnpj_basico, filiais, municipios, n.nm AS nm_razao_social
FROM t LEFT JOIN n USING (cd_cnpj_basico) WHERE posicao <= 20
"""

ESTABLISHMENTS_BY_MUNICIPALITY_SQL = """
WITH k AS (
  SELECT anomes, cd_municipio, cd_cnpj_basico, cd_cnpj_ordem, cd_cnpj_dv, bool_or(cd_situacao_cadastral = '02') AS ativo
  FROM estabelecimentos_raw GROUP BY anomes, cd_municipio, cd_cnpj_basico, cd_cnpj_ordem, cd_cnpj_dv
), n AS (SELECT codigo, min(descricao) AS nome FROM lookups_raw WHERE tipo_arquivo = 'MUNICCSV' GROUP BY codigo)
SELECT anomes, cd_municipio, n.nome AS nome_municipio, count(*) AS total,
       count(*) FILTER (WHERE coalesce(ativo, false)) AS ativos
FROM k LEFT JOIN n ON n.codigo = k.cd_municipio GROUP BY anomes, cd_municipio, n.nome
"""

CAPITAL_BY_CLASS_SQL = f"""
WITH d AS (
  SELECT DISTINCT cd_cnpj_basico, nm_razao_social, cd_natureza_juridica, cd_qualificacao_responsavel,
                  vl_capital_social, cd_porte_empresa, ds_ente_federativo, anomes FROM empresas_raw
), t AS (
  SELECT anomes, cd_porte_empresa, CAST(cd_natureza_juridica AS INTEGER) AS nat, cd_cnpj_basico, {_CAPITAL_SQL} AS cap FROM d
)
SELECT anomes, cd_porte_empresa, nat AS cd_natureza_juridica, count(DISTINCT cd_cnpj_basico) AS empresas,
       CAST(sum(cap) AS DECIMAL(38,2)) AS capital_total, max(cap) AS capital_maximo,
       count(*) FILTER (WHERE cap IS NULL) AS sem_capital
FROM t GROUP BY anomes, cd_porte_empresa, nat
"""

PARTNERS_DISTRIBUTION_SQL = """
WITH c AS (SELECT DISTINCT cd_cnpj_basico FROM empresas_raw WHERE anomes = '202512'),
s AS (
  SELECT cd_cnpj_basico, count(*) AS n FROM (
    SELECT DISTINCT cd_cnpj_basico, cd_identificador_socio, nm_socio_razao_social, nr_cpf_cnpj_socio, cd_qualificacao_socio,
           dt_entrada_sociedade, cd_pais_socio_estrangeiro, nr_cpf_representante_legal, nm_representante_legal,
           cd_qualificacao_representante_legal, cd_faixa_etaria, anomes
    FROM socios_raw WHERE anomes = '202512') GROUP BY cd_cnpj_basico
)
SELECT CAST(coalesce(s.n, 0) AS BIGINT) AS socios, count(*) AS empresas FROM c LEFT JOIN s USING (cd_cnpj_basico) GROUP BY 1
"""

_TYPED_COMPANY_SQL = f"""
  SELECT cd_cnpj_basico, nm_razao_social, CAST(cd_natureza_juridica AS INTEGER) AS cd_natureza_juridica,
         CAST(trunc(CAST(replace(cd_qualificacao_responsavel, ',', '.') AS DECIMAL(10,2))) AS INTEGER) AS cd_qualificacao_responsavel,
         {_CAPITAL_SQL} AS vl_capital_social, cd_porte_empresa, ds_ente_federativo, anomes, recebido_em
  FROM empresas_raw"""

_COMPANY_CHOICE_ORDER = (
    "recebido_em DESC, nm_razao_social DESC NULLS LAST, cd_natureza_juridica DESC NULLS LAST, "
    "cd_qualificacao_responsavel DESC NULLS LAST, vl_capital_social DESC NULLS LAST, "
    "cd_porte_empresa DESC NULLS LAST, ds_ente_federativo DESC NULLS LAST"
)

CURRENT_STATE_SQL = f"""
WITH t AS ({_TYPED_COMPANY_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY cd_cnpj_basico ORDER BY anomes DESC, {_COMPANY_CHOICE_ORDER}) AS rn FROM t)
SELECT cd_cnpj_basico, nm_razao_social, cd_natureza_juridica, cd_qualificacao_responsavel, vl_capital_social,
       cd_porte_empresa, ds_ente_federativo, anomes AS ultimo_anomes,
       anomes = (SELECT max(anomes) FROM empresas_raw) AS vigente
FROM r WHERE rn = 1
"""

HISTORY_VERSIONS_SQL = """
WITH t AS (
  SELECT cd_cnpj_basico, anomes, recebido_em, nm_razao_social, vl_capital_social, cd_porte_empresa,
         cd_natureza_juridica, cd_qualificacao_responsavel, ds_ente_federativo,
         CAST(cd_natureza_juridica AS INTEGER) AS nat,
         CAST(trunc(CAST(replace(cd_qualificacao_responsavel, ',', '.') AS DECIMAL(10,2))) AS INTEGER) AS qual,
         CAST(replace(vl_capital_social, ',', '.') AS DECIMAL(18,2)) AS cap
  FROM empresas_raw
), chosen AS (
  SELECT *, row_number() OVER (
           PARTITION BY cd_cnpj_basico, anomes
           ORDER BY recebido_em DESC, nm_razao_social DESC NULLS LAST, nat DESC NULLS LAST, qual DESC NULLS LAST,
                    cap DESC NULLS LAST, cd_porte_empresa DESC NULLS LAST, ds_ente_federativo DESC NULLS LAST,
                    cd_natureza_juridica DESC NULLS LAST, cd_qualificacao_responsavel DESC NULLS LAST,
                    vl_capital_social DESC NULLS LAST) AS rn
  FROM t
), months AS (SELECT anomes, row_number() OVER (ORDER BY anomes) AS pos FROM (SELECT DISTINCT anomes FROM empresas_raw)),
pick AS (
  SELECT c.cd_cnpj_basico, m.pos, c.nm_razao_social, c.vl_capital_social, c.cd_porte_empresa, c.cd_natureza_juridica
  FROM chosen c JOIN months m USING (anomes) WHERE c.rn = 1
), isl AS (
  SELECT *, pos - row_number() OVER (
           PARTITION BY cd_cnpj_basico, nm_razao_social, vl_capital_social, cd_porte_empresa, cd_natureza_juridica
           ORDER BY pos) AS ilha
  FROM pick
), ver AS (
  SELECT cd_cnpj_basico, nm_razao_social, vl_capital_social, cd_porte_empresa, cd_natureza_juridica,
         min(pos) AS ini, max(pos) AS fim_pos
  FROM isl GROUP BY cd_cnpj_basico, nm_razao_social, vl_capital_social, cd_porte_empresa, cd_natureza_juridica, ilha
)
SELECT v.cd_cnpj_basico, mi.anomes AS inicio, mf.anomes AS fim, v.nm_razao_social, v.vl_capital_social,
       v.cd_porte_empresa, v.cd_natureza_juridica, mf.anomes IS NULL AS atual
FROM ver v JOIN months mi ON mi.pos = v.ini LEFT JOIN months mf ON mf.pos = v.fim_pos + 1
"""
