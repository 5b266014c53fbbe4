"""Who stands behind a company: its partners, its partner companies' partners, and so on.

The search starts from the people and foreign partners that companies name directly. Each round hands
the owners found last, and only those, to the companies that the company they were found for is a
partner of. An owner is kept for a company when first met, so its level is the length of the
shortest chain, and circular ownership ends by itself. Rounds are written to the session's checkpoint
folder, which cuts the lineage and gives the planner their sizes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions.text import is_ascii_digits
from lakecheck.sources import extracts

OWNER = ["cd_identificador_socio", "nr_cpf_cnpj_socio", "nm_socio_razao_social"]
KEYS = ["anomes", "cd_cnpj_basico", "dono"]


def ultimate_owners(partners: DataFrame) -> DataFrame:
    """One row per month, company and end owner behind it, with the length of the shortest chain (``nivel``).

    End owners are partners of kind '2' (people) and '3' (foreign), told apart by kind, document and name
    with NULL as a value. A partner of kind '1' with a 14-digit document is the company with its first
    eight digits. Each month stands by itself; companies without an end owner have no row.
    """
    spark = partners.sparkSession
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("ultimate owners need spark.checkpoint.dir (a shared folder) to be set")
    folder = f"{base.rstrip('/')}/donos_{uuid.uuid4().hex}"

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    kind, document = F.col("cd_identificador_socio"), F.col("nr_cpf_cnpj_socio")
    # As JSON text an owner is one column in which NULL equals NULL.
    owner = F.to_json(F.array(*OWNER)).alias("dono")
    direct = partners.where(kind.isin("2", "3")).select("anomes", "cd_cnpj_basico", owner).distinct()
    company = F.substring(document, 1, 8)
    links = partners.where((kind == "1") & is_ascii_digits(document, 14) & (company != F.col("cd_cnpj_basico")))
    links = stored(links.select("anomes", F.col("cd_cnpj_basico").alias("de"), company.alias("cd_cnpj_basico")).distinct(), "elos")

    level = 1
    newest = stored(direct.withColumn("nivel", F.lit(level)), f"nivel_{level}")
    found = newest
    while not newest.isEmpty():
        level += 1
        handed_on = newest.join(links, ["anomes", "cd_cnpj_basico"]).select("anomes", F.col("de").alias("cd_cnpj_basico"), "dono")
        reached = stored(handed_on.distinct(), f"alcance_{level}")
        # What was met before is looked up from the small side, so a late round doesn't move all earlier rows.
        met = found.join(reached, KEYS, "left_semi").select(KEYS)
        newest = stored(reached.join(met, KEYS, "left_anti").withColumn("nivel", F.lit(level)), f"nivel_{level}")
        found = found.unionByName(newest)
    parts = F.from_json("dono", "array<string>")
    return found.select("anomes", "cd_cnpj_basico", *(parts[k].alias(name) for k, name in enumerate(OWNER)), "nivel")


def company_owners(spark: SparkSession, base_dir: str) -> DataFrame:
    """The end owners of every company in the partner extract."""
    return ultimate_owners(extracts.read_extract(spark, base_dir, extracts.PARTNERS))
