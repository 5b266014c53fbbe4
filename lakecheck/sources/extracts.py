"""Access to the raw extracts as delivered.

An extract is one Parquet data set per source (``<base_dir>/<name>.parquet``) whose columns are the
text a headerless ``;``-delimited ISO-8859-1 reader returns, plus ``arquivo`` (the delivered file,
month folder first) and ``recebido_em`` (UTC arrival time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOOKUPS = "lookups_raw"
COMPANIES = "empresas_raw"
ESTABLISHMENTS = "estabelecimentos_raw"
PARTNERS = "socios_raw"
ACTIVITY_SECTIONS = "atividade_secoes_raw"
STATE_REVENUE = "arrecadacao_uf_raw"
TEN_DAY_REVENUE = "arrecadacao_decendial_raw"
HOSPITAL_BEDS = "leitos_raw"
RULES = "dq_rules"
HISTORY = "dq_history"

REGISTRY_EXTRACTS = (COMPANIES, ESTABLISHMENTS, PARTNERS)

# Delivery metadata carried by every extract row but not part of the file fields.
DELIVERY_COLUMNS = ("arquivo", "recebido_em")

# Partition keys of every extract that is delivered in periods.
PERIOD_KEYS = {
    COMPANIES: ("anomes",),
    ESTABLISHMENTS: ("anomes",),
    PARTNERS: ("anomes",),
    STATE_REVENUE: ("nu_ano", "nu_mes"),
    TEN_DAY_REVENUE: ("nu_ano", "nu_mes"),
    HOSPITAL_BEDS: ("COMP",),
}


def extract_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one extract; Catalyst prunes columns and pushes filters into the Parquet scan."""
    return spark.read.parquet(extract_path(base_dir, name))


def file_fields(df: DataFrame) -> list[str]:
    """The columns that come from the delivered files, without delivery metadata or month key."""
    return [c for c in df.columns if c not in DELIVERY_COLUMNS and c != "anomes"]
