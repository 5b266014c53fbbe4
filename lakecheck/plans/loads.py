"""Load jobs: raw extracts to typed, partitioned, documented catalog tables.

Each load is one projection over the raw extract followed by one write
(:func:`lakecheck.sources.tables.replace_table`), so Spark runs a single narrow stage per table: the
scan, the conversions and the file writer are fused in whole-stage code generation. Strict
conversions fail the job before the catalog entry changes, which keeps the previous table intact.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions import parse
from lakecheck.plans import layouts
from lakecheck.plans.layouts import Layout
from lakecheck.sources import extracts, tables


def convert(raw: DataFrame, layout: Layout) -> DataFrame:
    """Apply a layout's conversions to raw rows (no write)."""
    if layout.row_filter is not None:
        raw = raw.where(layout.row_filter())
    return raw.select(*[f.expr() for f in layout.fields])


def load_layout(raw: DataFrame, layout: Layout, database: str | None = None) -> DataFrame:
    """Convert ``raw`` with ``layout`` and replace the layout's table; return the stored table."""
    stored = tables.replace_table(
        convert(raw, layout),
        layout.table,
        partition_by=layout.partition_by,
        comment=layout.description,
        column_comments=layout.comments(),
        database=database,
        cluster=layout.cluster_on_write,
    )
    return stored.select(*layout.columns)


def load_month(raw: DataFrame, layout: Layout, month: str, database: str | None = None) -> DataFrame:
    """Add or reload one month of a monthly snapshot fact, leaving every other month as it was.

    Rerunning the same month gives the same table, and a load stopped partway leaves the previous
    contents of that month visible (see :func:`lakecheck.sources.tables.replace_partition`).
    """
    (key,) = layout.partition_by
    rows = convert(raw.where(F.col(key) == month), layout)
    stored = tables.replace_partition(
        rows,
        layout.table,
        {key: month},
        comment=layout.description,
        column_comments=layout.comments(),
        database=database,
    )
    return stored.select(*layout.columns)


def stamp_period(df: DataFrame, column: str, value: str) -> DataFrame:
    """Add a constant period column, for extracts whose period is known only from the delivery."""
    return df.withColumn(column, F.lit(value))


def append_month(raw: DataFrame, layout: Layout, month: str, database: str | None = None) -> DataFrame:
    """Append one month of raw rows (stamped with ``month``) to a monthly fact, converted by ``layout``.

    This is a plain append: running it twice stores the month twice. :func:`load_month` is the
    idempotent alternative.
    """
    (key,) = layout.partition_by
    rows = convert(stamp_period(raw, key, month), layout)
    if not tables.table_exists(raw.sparkSession, layout.table, database):
        tables.create_empty_table(
            raw.sparkSession, layout.table, rows.schema, layout.partition_by, layout.description,
            layout.comments(), database,
        )
    return tables.append_rows(rows, layout.table, database).select(*layout.columns)


def _load(spark: SparkSession, base_dir: str, layout: Layout, database: str | None) -> DataFrame:
    return load_layout(extracts.read_extract(spark, base_dir, layout.extract), layout, database)


def load_dimensions(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Replace the six code-list tables from the lookup extract.

    Returns the union of the six stored tables as (tabela, codigo, descricao), one row per input
    row: codes and descriptions are kept exactly as delivered, repeats included.
    """
    dims = [layouts.dimension_layout(kind) for kind in layouts.DIMENSIONS]
    load_layouts(spark, base_dir, dims, database)
    parts = []
    for layout in dims:
        stored = spark.table(tables.qualified(layout.table, database))
        code, desc = layout.columns
        parts.append(
            stored.select(
                F.lit(layout.table).alias("tabela"),
                F.col(code).alias("codigo"),
                F.col(desc).alias("descricao"),
            )
        )
    return reduce(DataFrame.unionAll, parts)


def load_companies(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Load every month of company snapshots into ``fato_empresas`` (partitioned by month)."""
    return _load(spark, base_dir, layouts.COMPANIES, database)


def load_establishments(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Load every month of establishment snapshots into ``fato_estabelecimentos``."""
    return _load(spark, base_dir, layouts.ESTABLISHMENTS, database)


def load_partners(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Load every month of partner snapshots into ``fato_socios``."""
    return _load(spark, base_dir, layouts.PARTNERS, database)


def load_state_revenue(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Load monthly revenue by state into ``fato_arrecadacao_uf`` (partitioned by year and month)."""
    return _load(spark, base_dir, layouts.STATE_REVENUE, database)


def load_ten_day_revenue(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Load ten-day IR and IPI revenue into ``fato_arrecadacao_ir_ipi``."""
    return _load(spark, base_dir, layouts.TEN_DAY_REVENUE, database)


def load_hospital_beds(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Load hospital beds into ``fato_leitos_hospitalares`` (partitioned by month).

    Header lines delivered as rows are kept, as the source delivers them; their counts are NULL.
    """
    return _load(spark, base_dir, layouts.HOSPITAL_BEDS, database)


def load_layouts(
    spark: SparkSession, base_dir: str, selected: list[Layout], database: str | None = None, parallelism: int = 4
) -> None:
    """Load several independent tables, submitting their Spark jobs concurrently.

    Each load is its own job writing its own table, so running them side by side keeps the
    cluster busy while small tables wait on catalog work; the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = [pool.submit(_load, spark, base_dir, layout, database) for layout in selected]
        for f in futures:
            f.result()


def load_registry(spark: SparkSession, base_dir: str, database: str | None = None, parallelism: int = 3) -> None:
    """Load the three monthly registry facts."""
    load_layouts(spark, base_dir, list(layouts.REGISTRY_FACTS), database, parallelism)


def load_all(spark: SparkSession, base_dir: str, database: str | None = None, parallelism: int = 4) -> None:
    """Load all twelve tables: six code lists and six facts."""
    load_layouts(spark, base_dir, layouts.all_layouts(), database, parallelism)


def load_received(spark: SparkSession, base_dir: str, layout: Layout, after: datetime | None, until: datetime | None, database: str | None = None) -> None:
    """Bring a table up to what was received before ``until``; rows from before ``after`` are loaded already.

    Only partitions with rows that are new since then are written, each of them whole. Without ``after``
    the table is replaced.
    """
    raw = extracts.read_extract(spark, base_dir, layout.extract)
    if until is not None:
        raw = raw.where(F.col("recebido_em") < F.lit(until))
    if after is None:
        load_layout(raw, layout, database)
        return
    new = convert(raw.where(F.col("recebido_em") >= F.lit(after)), layout)
    if not layout.partition_by:
        if not new.isEmpty():
            load_layout(raw, layout, database)
        return
    keys = F.struct(*layout.partition_by)
    touched = new.select(*layout.partition_by).distinct()
    rows = convert(raw, layout).join(F.broadcast(touched.select(keys.alias("tocada"))), keys.eqNullSafe(F.col("tocada")), "left_semi")
    tables.replace_partitions(rows, layout.table, layout.partition_by, layout.description, layout.comments(), database)


def reload_companies_month(
    spark: SparkSession, base_dir: str, month: str, database: str | None = None
) -> DataFrame:
    """Add or reload one month of ``fato_empresas``; other months are not touched."""
    raw = extracts.read_extract(spark, base_dir, extracts.COMPANIES)
    return load_month(raw, layouts.COMPANIES, month, database)


# --- reference SQL (DuckDB, raw extracts registered as views under their own names) -------------

LOAD_DIMENSIONS_SQL = (
    "SELECT CASE tipo_arquivo "
    + " ".join(f"WHEN '{kind}' THEN '{table}'" for kind, (table, _, _, _) in layouts.DIMENSIONS.items())
    + " END AS tabela, codigo, descricao FROM lookups_raw WHERE tipo_arquivo IN ("
    + ", ".join(f"'{kind}'" for kind in layouts.DIMENSIONS)
    + ")"
)

LOAD_COMPANIES_SQL = """
SELECT cd_cnpj_basico, nm_razao_social, CAST(cd_natureza_juridica AS INTEGER) AS cd_natureza_juridica,
       CAST(trunc(CAST(replace(cd_qualificacao_responsavel, ',', '.') AS DECIMAL(10,2))) AS INTEGER) AS cd_qualificacao_responsavel,
       CAST(replace(vl_capital_social, ',', '.') AS DECIMAL(18,2)) AS vl_capital_social,
       cd_porte_empresa, ds_ente_federativo, anomes
FROM empresas_raw
"""

LOAD_ESTABLISHMENTS_SQL = (
    "SELECT "
    + ", ".join("lower(ds_email) AS ds_email" if c == "ds_email" else c for c in layouts.ESTABLISHMENTS.columns)
    + " FROM estabelecimentos_raw"
)

LOAD_PARTNERS_SQL = """
SELECT cd_cnpj_basico, CAST(cd_identificador_socio AS INTEGER) AS cd_identificador_socio, nm_socio_razao_social,
       nr_cpf_cnpj_socio, CAST(cd_qualificacao_socio AS INTEGER) AS cd_qualificacao_socio, dt_entrada_sociedade,
       cd_pais_socio_estrangeiro, nr_cpf_representante_legal, nm_representante_legal,
       CAST(cd_qualificacao_representante_legal AS INTEGER) AS cd_qualificacao_representante_legal,
       CAST(cd_faixa_etaria AS INTEGER) AS cd_faixa_etaria, anomes
FROM socios_raw
"""

LOAD_STATE_REVENUE_SQL = (
    "SELECT CAST(nu_ano AS INTEGER) AS nu_ano, nu_mes, sg_uf, "
    + ", ".join(f"{parse.lenient_money_sql(c)} AS {c}" for c in layouts.STATE_REVENUE_MONEY)
    + " FROM arrecadacao_uf_raw"
)

LOAD_TEN_DAY_REVENUE_SQL = (
    "SELECT trim(ds_tributo, ' ') AS ds_tributo, CAST(nu_ano AS INTEGER) AS nu_ano, nu_mes, nu_decendio, "
    + ", ".join(f"{parse.lenient_money_sql(c)} AS {c}" for c in layouts.TEN_DAY_MONEY)
    + " FROM arrecadacao_decendial_raw"
)

LOAD_HOSPITAL_BEDS_SQL = (
    "SELECT "
    + ", ".join(n for n, _ in layouts.HOSPITAL_TEXT)
    + ", "
    + ", ".join(f"{parse.lenient_int_sql(c)} AS {c}" for c in layouts.HOSPITAL_COUNTS)
    + " FROM leitos_raw"
)
