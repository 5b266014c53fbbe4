"""Data-quality jobs: rule suites over the loaded tables, and rule checks on the raw extracts.

``run_suite`` is the monitoring job: it loads the twelve tables, reads the declared suite from the
rules extract and appends one audit verdict per rule. The other jobs apply single rule types to the
raw extracts with fixed parameters; they return verdict rows without writing the audit log.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.operators import audit, incremental, links, rules, scope, sql_rules, suggestions, suite
from lakecheck.operators.rules import CompletenessRule, SqlRule, TypeRule, UniqueRule, VolumeRule
from lakecheck.plans import layouts, loads
from lakecheck.sources import extracts, tables

#: Rules that judge the rows of their scope and nothing else.
PARTITION_KINDS = ("check_count", "check_completeness", "check_unique", "check_datatype")
VERDICT_COLUMNS = "nm_tab string, nm_prtc_tab string, vlr_prtc_tab string, regra string, vlr_regra string, passou boolean"


def _verdict_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, VERDICT_COLUMNS)


def register_extracts(spark: SparkSession, base_dir: str, names=None) -> None:
    """Expose raw extracts to SQL under their own names (temporary views)."""
    for name in names or (
        extracts.LOOKUPS, *extracts.REGISTRY_EXTRACTS, extracts.STATE_REVENUE,
        extracts.TEN_DAY_REVENUE, extracts.HOSPITAL_BEDS, extracts.RULES, extracts.HISTORY,
    ):
        extracts.read_extract(spark, base_dir, name).createOrReplaceTempView(name)


def evaluate_scope(nm_tab: str, sc: scope.Scope, rule_list) -> list[tuple]:
    """Verdict rows (nm_tab, names, values, regra, vlr_regra, passou) of rules on one scope."""
    return [
        (nm_tab, sc.nm_prtc_tab, sc.vlr_prtc_tab, v.regra, v.vlr_regra, v.passou)
        for v in rules.evaluate(sc.rows, rule_list)
    ]


# --- monitoring job -------------------------------------------------------------------------------


def run_suite(
    spark: SparkSession,
    base_dir: str,
    run_ts: datetime | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load all twelve tables, evaluate the declared suite and append the verdicts to the audit log.

    Returns the audit rows of this run. Rerunning with the same ``run_ts`` after a stop completes
    the run without writing any verdict twice.
    """
    loads.load_all(spark, base_dir, database)
    entries = suite.suite_from_rules(extracts.read_extract(spark, base_dir, extracts.RULES))
    return suite.run_suite(spark, entries, run_ts, database=database)


def run_suite_on_loaded(
    spark: SparkSession,
    base_dir: str,
    run_ts: datetime | None = None,
    tables_to_check=None,
    database: str | None = None,
) -> DataFrame:
    """Evaluate the declared suite on tables already loaded (optionally only some tables)."""
    entries = suite.suite_from_rules(extracts.read_extract(spark, base_dir, extracts.RULES))
    if tables_to_check is not None:
        entries = [e for e in entries if e.table in set(tables_to_check)]
    rows = suite.run_suite(spark, entries, run_ts, database=database)
    if tables_to_check is not None:
        rows = rows.where(F.col("nm_tab").isin(list(tables_to_check)))
    return rows


def registry_month_refresh(
    spark: SparkSession,
    base_dir: str,
    run_ts: datetime | None = None,
    database: str | None = None,
) -> DataFrame:
    """Monthly registry job: load companies, establishments and partners, then check them.

    Returns the audit rows of the three registry tables for this run; a rerun with the same
    ``run_ts`` rewrites the same tables and adds no verdict twice.
    """
    loads.load_registry(spark, base_dir, database)
    registry = [layout.table for layout in layouts.REGISTRY_FACTS]
    return run_suite_on_loaded(spark, base_dir, run_ts, registry, database)


def suite_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (id_regra, problema) that keeps a declared rule from being evaluated as written.

    Rules are checked against the columns of the twelve loaded tables (as their layouts define
    them); nothing is written.
    """
    entries = suite.suite_from_rules(extracts.read_extract(spark, base_dir, extracts.RULES))
    columns_of = {layout.table: layout.columns for layout in layouts.all_layouts()}
    return suite.problems_frame(spark, suite.validate(entries, columns_of))


def suite_after_deliveries(spark: SparkSession, base_dir: str, moments: Sequence[datetime | None], database: str, parallelism: int = 4) -> DataFrame:
    """Load what was received before each moment (None: everything) and run the suite on what that changed.

    One row per run, counted from 1, and rule that judges rows by itself; rules that can't be evaluated
    as written and SQL rules are logged only. SQL rules name tables without a database, so
    ``database`` is made the current one while they run.
    """
    entries = suite.suite_from_rules(extracts.read_extract(spark, base_dir, extracts.RULES))
    faulty = {rule for rule, _ in suite.validate(entries, {x.table: x.columns for x in layouts.all_layouts()})}
    returned = [r.rule_id for e in entries for r in e.rules if r.kind in PARTITION_KINDS and r.rule_id not in faulty]
    before = spark.catalog.currentDatabase()
    runs = []
    spark.catalog.setCurrentDatabase(database)
    try:
        for after, until in zip([None, *moments], moments):
            with ThreadPoolExecutor(max_workers=parallelism) as pool:
                list(pool.map(lambda x: loads.load_received(spark, base_dir, x, after, until, database), layouts.all_layouts()))
            rows = incremental.run_changed(spark, entries, database=database)
            runs.append(rows.where(F.col("id_regra").isin(returned)).select(F.lit(len(runs) + 1).alias("execucao"), "*"))
    finally:
        spark.catalog.setCurrentDatabase(before)
    return reduce(DataFrame.unionByName, runs)


#: Columns of the registry extracts and the code list that defines their values.
CODE_LINKS = (
    (extracts.ESTABLISHMENTS, "cd_municipio", "MUNICCSV"),
    (extracts.ESTABLISHMENTS, "cd_cnae_principal", "CNAECSV"),
    (extracts.ESTABLISHMENTS, "cd_motivo_situacao_cadastral", "MOTICSV"),
    (extracts.ESTABLISHMENTS, "cd_pais", "PAISCSV"),
    (extracts.COMPANIES, "cd_natureza_juridica", "NATJUCSV"),
    (extracts.PARTNERS, "cd_qualificacao_socio", "QUALSCSV"),
    (extracts.PARTNERS, "cd_pais_socio_estrangeiro", "PAISCSV"),
)


def consistency_check(spark: SparkSession, base_dir: str, month: str = "202512", run_ts: datetime | None = None) -> DataFrame:
    """Check that codes and company roots of a registry month exist where they are defined, and log the verdicts."""

    def link(column: str, table: str, referred: str, key: str, part: str) -> suite.RuleSpec:
        params = {"col_name": column, "tabela_ref": table, "col_ref": referred, "colunas_particao_ref": [key], "particao_ref": part}
        return suite.RuleSpec("check_consistency", params)

    root = "cd_cnpj_basico"
    declared = [(table, link(column, extracts.LOOKUPS, "codigo", "tipo_arquivo", kind)) for table, column, kind in CODE_LINKS]
    declared += [(table, link(root, extracts.COMPANIES, root, "anomes", month)) for table in (extracts.ESTABLISHMENTS, extracts.PARTNERS)]
    entries = [suite.SuiteEntry(table, ("anomes",), month, (rule,)) for table, rule in declared]
    rows = suite.run_suite(spark, entries, run_ts, lambda name: extracts.read_extract(spark, base_dir, name))
    return rows.where(F.col("regra").startswith("Consist")).select("nm_tab", "nm_prtc_tab", "vlr_prtc_tab", "regra", "vlr_regra", "passou")


def rule_suggestions(spark: SparkSession, base_dir: str, database: str | None = None, parallelism: int = 4) -> DataFrame:
    """Load the twelve tables and propose the strictest suite that they pass as they stand.

    Monthly snapshots and revenue are judged by their latest period, all other tables as a whole.
    """
    loads.load_all(spark, base_dir, database)

    def propose(layout: layouts.Layout) -> list[tuple]:
        stored = spark.table(tables.qualified(layout.table, database))
        latest = layout.partition_by if layout.extract != extracts.HOSPITAL_BEDS else ()
        fields = ("col_name", "min_esperado", "threshold_erro_max", "tipo_esperado")
        return [(layout.table, rule.kind, *map(rule.params.get, fields)) for rule in suggestions.suggest_rules(stored, latest)]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        found = [row for rows in pool.map(propose, layouts.all_layouts()) for row in rows]
    return spark.createDataFrame(
        found, "nm_tab string, tipo string, col_name string, min_esperado bigint, threshold_erro_max double, tipo_esperado string"
    )


def link_suggestions(spark: SparkSession, base_dir: str, month: str = "202512", orphan_share: float = 0.1) -> DataFrame:
    """Propose consistency rules for a registry month: columns whose values are in a code list or another table.

    ``orfaos`` counts the values that the other side lacks, at most ``orphan_share`` of them. Each kind of code is a list of its own. Rules that refer to a partition name it in ``particao_ref``.
    """
    codes = extracts.read_extract(spark, base_dir, extracts.LOOKUPS).select("tipo_arquivo", "codigo")
    kinds = [r[0] for r in codes.where("tipo_arquivo IS NOT NULL").select("tipo_arquivo").distinct().collect()]
    parts = [links.Part(extracts.LOOKUPS, scope.fixed(codes, ["tipo_arquivo"], kind).rows, ("tipo_arquivo",), kind) for kind in kinds]
    for table in extracts.REGISTRY_EXTRACTS:
        rows = scope.fixed(extracts.read_extract(spark, base_dir, table), ["anomes"], month).rows
        kept = [c for c in rows.columns if c not in extracts.DELIVERY_COLUMNS]
        parts.append(links.Part(table, rows.select(*kept), ("anomes",), month))
    found = [(x.table, *map(x.rule.params.get, ("col_name", "tabela_ref", "col_ref", "particao_ref")), x.values, x.known_values, x.orphans) for x in links.suggest_links(parts, orphan_share)]
    return spark.createDataFrame(found, "nm_tab string, col_name string, tabela_ref string, col_ref string, particao_ref string, valores bigint, valores_ref bigint, orfaos bigint")


# --- rule checks on the raw extracts -----------------------------------------------------------


def volume_check(spark: SparkSession, base_dir: str, minimum: int = 1000) -> DataFrame:
    """Minimum row count of every input extract, whole table."""
    names = (
        extracts.LOOKUPS, extracts.COMPANIES, extracts.ESTABLISHMENTS, extracts.PARTNERS,
        extracts.STATE_REVENUE, extracts.TEN_DAY_REVENUE, extracts.HOSPITAL_BEDS,
        extracts.RULES, extracts.HISTORY,
    )
    rows = []
    for name in names:
        sc = scope.full(extracts.read_extract(spark, base_dir, name))
        rows += evaluate_scope(name, sc, [VolumeRule(minimum)])
    return _verdict_frame(spark, rows)


def completeness_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of missing values against tolerances: newest establishment month and all hospital rows."""
    est = scope.fixed(extracts.read_extract(spark, base_dir, extracts.ESTABLISHMENTS), ["anomes"], "202512")
    beds = scope.full(extracts.read_extract(spark, base_dir, extracts.HOSPITAL_BEDS))
    rows = evaluate_scope(
        extracts.ESTABLISHMENTS,
        est,
        [
            CompletenessRule("nm_fantasia", 0.4),
            CompletenessRule("ds_email", 0.5),
            CompletenessRule("nr_cep", 0.0),
            CompletenessRule("cd_cnpj_basico", 0.0),
        ],
    )
    rows += evaluate_scope(
        extracts.HOSPITAL_BEDS, beds, [CompletenessRule("REGIAO", 0.0), CompletenessRule("LEITOS_SUS", 0.05)]
    )
    return _verdict_frame(spark, rows)


def uniqueness_check(spark: SparkSession, base_dir: str, month: str = "202512") -> DataFrame:
    """Key values occurring on more than one row in one monthly snapshot of each registry extract."""
    checks = {
        extracts.COMPANIES: ["cd_cnpj_basico", "nm_razao_social"],
        extracts.ESTABLISHMENTS: ["cd_cnpj_basico"],
        extracts.PARTNERS: ["cd_cnpj_basico"],
    }
    rows = []
    for name, cols in checks.items():
        sc = scope.fixed(extracts.read_extract(spark, base_dir, name), ["anomes"], month)
        rows += evaluate_scope(name, sc, [UniqueRule(c) for c in cols])
    return _verdict_frame(spark, rows)


def datatype_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared column types against expected type names; reads schemas only."""
    checks = [
        (extracts.RULES, "id_regra", "int"),
        (extracts.RULES, "colunas_particao", "array<string>"),
        (extracts.RULES, "parametros", "string"),
        (extracts.HISTORY, "timestamp", "timestamp"),
        (extracts.HISTORY, "passou", "bool"),
        (extracts.HOSPITAL_BEDS, "LEITOS_SUS", "int"),
        (extracts.HOSPITAL_BEDS, "leitos_sus", "string"),
        (extracts.COMPANIES, "vl_capital_social", "decimal(18,2)"),
    ]
    rows = []
    for name, col, expected in checks:
        v = rules.type_verdict(extracts.read_extract(spark, base_dir, name), TypeRule(col, expected))
        rows.append((name, v.regra, v.vlr_regra, v.passou))
    return spark.createDataFrame(rows, "nm_tab string, regra string, vlr_regra string, passou boolean")


def evaluate_sql_rules(spark: SparkSession, sql_rule_list: list[tuple[int, str, str]]) -> DataFrame:
    """(id, regra, vlr_regra, passou) for SQL rules run in order; failures become verdicts."""
    rows = []
    for rule_id, query, condition in sql_rule_list:
        v = sql_rules.evaluate_sql_rule(spark, SqlRule(query, condition))
        rows.append((rule_id, v.regra, v.vlr_regra, v.passou))
    return spark.createDataFrame(rows, "id int, regra string, vlr_regra string, passou boolean")


# Example SQL rules over the raw extracts: (id, query, condition).
CUSTOM_SQL_RULES = [
    (1, "SELECT COUNT(*) FROM estabelecimentos_raw WHERE cd_municipio = '7107'", "lambda x: x > 0"),
    (2, "SELECT MAX(LENGTH(nm_razao_social)) FROM empresas_raw", "lambda x: x <= 150"),
    (3, "SELECT COUNT(*) FROM arrecadacao_decendial_raw WHERE ds_tributo <> TRIM(ds_tributo)", "lambda x: x == 0"),
    (4, "SELECT COUNT(DISTINCT anomes) FROM empresas_raw", "lambda x: x >= 2"),
]

# SQL rules that fail in different ways, followed by one that passes: (id, query, condition).
FAILING_SQL_RULES = [
    (1, "SELECT SUM(vl_inexistente) FROM empresas_raw", "lambda x: x > 0"),
    (2, "SELECT cd_cnpj_basico FROM empresas_raw WHERE 1 = 0", "lambda x: x > 0"),
    (3, "SELECT MAX(nm_cidade_exterior) FROM estabelecimentos_raw WHERE cd_pais = 'none'", "lambda x: x > 0"),
    (4, "SELECT COUNT(*) FROM empresas_raw", "lambda x: x > 0"),
]


def custom_sql_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """User SQL rules over the raw extracts, first cell tested by a condition."""
    register_extracts(spark, base_dir)
    return evaluate_sql_rules(spark, CUSTOM_SQL_RULES)


def sql_error_capture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failing SQL rules (unknown column, no rows, NULL result) become failed verdicts; later rules run."""
    register_extracts(spark, base_dir)
    return evaluate_sql_rules(spark, FAILING_SQL_RULES)


# Keys that order each periodic extract's deliveries, most significant first.
LATEST_SCOPE_KEYS = {
    extracts.COMPANIES: ("anomes",),
    extracts.ESTABLISHMENTS: ("anomes",),
    extracts.PARTNERS: ("anomes",),
    extracts.STATE_REVENUE: ("nu_ano", "nu_mes"),
    extracts.TEN_DAY_REVENUE: ("nu_ano", "nu_mes", "nu_decendio"),
    extracts.HOSPITAL_BEDS: ("COMP",),
}


def latest_partition_scope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greatest key tuple of every periodic extract and the number of rows it holds."""
    rows = []
    for name, keys in LATEST_SCOPE_KEYS.items():
        sc = scope.latest(extracts.read_extract(spark, base_dir, name), keys)
        rows.append((name, sc.nm_prtc_tab, sc.vlr_prtc_tab, sc.rows.count()))
    return spark.createDataFrame(rows, "nm_tab string, nm_prtc_tab string, vlr_prtc_tab string, linhas bigint")


def fixed_partition_scope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules on a named partition, with one key (a company month) and two keys (a revenue month)."""
    companies = scope.fixed(extracts.read_extract(spark, base_dir, extracts.COMPANIES), ["anomes"], "202511")
    revenue = scope.fixed(
        extracts.read_extract(spark, base_dir, extracts.STATE_REVENUE), ["nu_ano", "nu_mes"], "2024|12"
    )
    rows = evaluate_scope(
        extracts.COMPANIES,
        companies,
        [VolumeRule(1), UniqueRule("cd_cnpj_basico"), CompletenessRule("vl_capital_social", 0.0)],
    )
    rows += evaluate_scope(
        extracts.STATE_REVENUE,
        revenue,
        [VolumeRule(1), UniqueRule("sg_uf"), CompletenessRule("vl_irpf", 0.0)],
    )
    return _verdict_frame(spark, rows)


def empty_scope_check(df: DataFrame, keys=("anomes",)) -> DataFrame:
    """Rules on the latest partition of ``df``; an empty table reports an empty scope, not a failure."""
    sc = scope.latest(df, list(keys))
    verdicts = rules.evaluate(
        sc.rows, [VolumeRule(1), CompletenessRule("nm_razao_social", 0.0), UniqueRule("cd_cnpj_basico")]
    )
    rows = [(sc.nm_prtc_tab, sc.vlr_prtc_tab, v.regra, v.vlr_regra, v.passou) for v in verdicts]
    return df.sparkSession.createDataFrame(
        rows, "nm_prtc_tab string, vlr_prtc_tab string, regra string, vlr_regra string, passou boolean"
    )


def audit_by_family(spark: SparkSession, base_dir: str, family: str = "Completude") -> DataFrame:
    """Audit history of one rule family (substring of the rule label), all columns unchanged."""
    return audit.by_family(extracts.read_extract(spark, base_dir, extracts.HISTORY), family)


# --- reference SQL (DuckDB, raw extracts registered as views under their own names) -------------

VOLUME_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS nm_tab, 'N/A' AS nm_prtc_tab, 'FULL_LOAD' AS vlr_prtc_tab, "
    f"'Volume (Min 1000)' AS regra, CAST(count(*) AS VARCHAR) AS vlr_regra, count(*) >= 1000 AS passou FROM {t}"
    for t in (
        "lookups_raw", "empresas_raw", "estabelecimentos_raw", "socios_raw", "arrecadacao_uf_raw",
        "arrecadacao_decendial_raw", "leitos_raw", "dq_rules", "dq_history",
    )
)

COMPLETENESS_CHECK_SQL = """
WITH e AS (SELECT * FROM estabelecimentos_raw WHERE anomes = '202512'),
m AS (
  SELECT 'estabelecimentos_raw' AS nm_tab, 'anomes' AS p, '202512' AS v, 'nm_fantasia' AS c, 0.4 AS tol,
         count(*) AS n, count(*) FILTER (WHERE nm_fantasia IS NULL OR nm_fantasia = '') AS miss FROM e
  UNION ALL SELECT 'estabelecimentos_raw', 'anomes', '202512', 'ds_email', 0.5,
         count(*), count(*) FILTER (WHERE ds_email IS NULL OR ds_email = '') FROM e
  UNION ALL SELECT 'estabelecimentos_raw', 'anomes', '202512', 'nr_cep', 0.0,
         count(*), count(*) FILTER (WHERE nr_cep IS NULL OR nr_cep = '') FROM e
  UNION ALL SELECT 'estabelecimentos_raw', 'anomes', '202512', 'cd_cnpj_basico', 0.0,
         count(*), count(*) FILTER (WHERE cd_cnpj_basico IS NULL OR cd_cnpj_basico = '') FROM e
  UNION ALL SELECT 'leitos_raw', 'N/A', 'FULL_LOAD', 'REGIAO', 0.0,
         count(*), count(*) FILTER (WHERE REGIAO IS NULL OR REGIAO = '') FROM leitos_raw
  UNION ALL SELECT 'leitos_raw', 'N/A', 'FULL_LOAD', 'LEITOS_SUS', 0.05,
         count(*), count(*) FILTER (WHERE LEITOS_SUS IS NULL OR LEITOS_SUS = '') FROM leitos_raw
)
SELECT nm_tab, p AS nm_prtc_tab, v AS vlr_prtc_tab, 'Completude (' || c || ')' AS regra,
       CASE WHEN n = 0 THEN 'TABELA_VAZIA'
            ELSE printf('%.2f', CAST(miss AS DOUBLE) / n * 100) || '% incompleto' END AS vlr_regra,
       CASE WHEN n = 0 THEN true ELSE CAST(miss AS DOUBLE) / n * 100 <= CAST(tol AS DOUBLE) * 100 END AS passou
FROM m
"""

UNIQUENESS_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS nm_tab, 'anomes' AS nm_prtc_tab, '202512' AS vlr_prtc_tab, 'Unicidade ({c})' AS regra, "
    f"CAST(count(*) AS VARCHAR) || ' duplicados' AS vlr_regra, count(*) = 0 AS passou "
    f"FROM (SELECT {c} FROM {t} WHERE anomes = '202512' GROUP BY {c} HAVING count(*) > 1)"
    for t, c in (
        ("empresas_raw", "cd_cnpj_basico"),
        ("empresas_raw", "nm_razao_social"),
        ("estabelecimentos_raw", "cd_cnpj_basico"),
        ("socios_raw", "cd_cnpj_basico"),
    )
)

LATEST_PARTITION_SCOPE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS nm_tab, '{' | '.join(keys)}' AS nm_prtc_tab,
       concat_ws(' | ', {', '.join(f"coalesce(w.{k}, 'None')" for k in keys)}) AS vlr_prtc_tab,
       (SELECT count(*) FROM {t} x WHERE {' AND '.join(f'x.{k} IS NOT DISTINCT FROM w.{k}' for k in keys)}) AS linhas
FROM (SELECT DISTINCT {', '.join(keys)} FROM {t}
      ORDER BY {', '.join(f'{k} DESC NULLS LAST' for k in keys)} LIMIT 1) w"""
    for t, keys in (
        ("empresas_raw", ["anomes"]),
        ("estabelecimentos_raw", ["anomes"]),
        ("socios_raw", ["anomes"]),
        ("arrecadacao_uf_raw", ["nu_ano", "nu_mes"]),
        ("arrecadacao_decendial_raw", ["nu_ano", "nu_mes", "nu_decendio"]),
        ("leitos_raw", ["COMP"]),
    )
)

FIXED_PARTITION_SCOPE_SQL = """
WITH e AS (SELECT * FROM empresas_raw WHERE anomes = '202511'),
u AS (SELECT * FROM arrecadacao_uf_raw WHERE nu_ano = '2024' AND nu_mes = '12')
SELECT 'empresas_raw' AS nm_tab, 'anomes' AS nm_prtc_tab, '202511' AS vlr_prtc_tab, 'Volume (Min 1)' AS regra,
       CAST(count(*) AS VARCHAR) AS vlr_regra, count(*) >= 1 AS passou FROM e
UNION ALL
SELECT 'empresas_raw', 'anomes', '202511', 'Unicidade (cd_cnpj_basico)', CAST(count(*) AS VARCHAR) || ' duplicados',
       count(*) = 0 FROM (SELECT cd_cnpj_basico FROM e GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'empresas_raw', 'anomes', '202511', 'Completude (vl_capital_social)',
       CASE WHEN count(*) = 0 THEN 'TABELA_VAZIA' ELSE printf('%.2f', CAST(count(*) FILTER (WHERE vl_capital_social IS NULL OR vl_capital_social = '') AS DOUBLE) / count(*) * 100) || '% incompleto' END,
       count(*) = 0 OR count(*) FILTER (WHERE vl_capital_social IS NULL OR vl_capital_social = '') = 0 FROM e
UNION ALL
SELECT 'arrecadacao_uf_raw', 'nu_ano|nu_mes', '2024|12', 'Volume (Min 1)', CAST(count(*) AS VARCHAR), count(*) >= 1 FROM u
UNION ALL
SELECT 'arrecadacao_uf_raw', 'nu_ano|nu_mes', '2024|12', 'Unicidade (sg_uf)', CAST(count(*) AS VARCHAR) || ' duplicados',
       count(*) = 0 FROM (SELECT sg_uf FROM u GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'arrecadacao_uf_raw', 'nu_ano|nu_mes', '2024|12', 'Completude (vl_irpf)',
       CASE WHEN count(*) = 0 THEN 'TABELA_VAZIA' ELSE printf('%.2f', CAST(count(*) FILTER (WHERE vl_irpf IS NULL OR vl_irpf = '') AS DOUBLE) / count(*) * 100) || '% incompleto' END,
       count(*) = 0 OR count(*) FILTER (WHERE vl_irpf IS NULL OR vl_irpf = '') = 0 FROM u
"""

AUDIT_BY_FAMILY_SQL = "SELECT * FROM dq_history WHERE strpos(regra, 'Completude') > 0"


CONSISTENCY_SQL = (
    "WITH orfaos AS ("
    + " UNION ALL ".join(
        f"SELECT '{table}' AS nm_tab, '{column}' AS coluna, (SELECT count(DISTINCT {column}) FROM {table} WHERE anomes = '202512' "
        f"AND {column} NOT IN (SELECT {key} FROM {source} WHERE {condition})) AS n"
        for table, column, key, source, condition in [
            *((t, c, "codigo", extracts.LOOKUPS, f"tipo_arquivo = '{kind}'") for t, c, kind in CODE_LINKS),
            *((t, "cd_cnpj_basico", "cd_cnpj_basico", extracts.COMPANIES, "anomes = '202512'") for t in (extracts.ESTABLISHMENTS, extracts.PARTNERS)),
        ]
    )
    + """)
SELECT nm_tab, 'anomes' AS nm_prtc_tab, '202512' AS vlr_prtc_tab, 'Consistência (' || coluna || ')' AS regra,
       n || ' órfãos' AS vlr_regra, n = 0 AS passou
FROM orfaos
"""
)
