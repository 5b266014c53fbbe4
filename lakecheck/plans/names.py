"""Near-duplicate company names across different company roots.

Names are normalised with built-in expressions only: accents folded to their base letters
(Latin-1 letters), upper case, no-break spaces and runs of white space turned into one space,
punctuation dropped, outer spaces trimmed.

Normalised names are near-duplicates if they are equal after at most one letter is dropped from
each: a wrong, missing or surplus letter, or two neighbours swapped. Digits are never dropped, since
another number is another name, and short names match only where they are equal. Every name goes to
a bucket for each text it can become, so no pairs are compared: all names of a bucket are
near-duplicates of each other. A bucket's names differ from its text in one inserted letter, which bounds their number
by the length of the text, however many companies there are.

The result lists each root of a group once, with the group size, rather than every pair of roots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.plans.groups import connected_components
from lakecheck.sources import extracts

ROOT = "cd_cnpj_basico"

# Accented Latin-1 letters and the base letters they fold to, position by position.
ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝàáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
UNACCENTED = "AAAAAACEEEEIIIINOOOOOOUUUUYaaaaaaceeeeiiiinoooooouuuuyy"

#: Names with fewer characters only match when they are equal: "ABC" and "ABD" are two names.
LEAST_LENGTH = 8


def normalise_name(c: Column) -> Column:
    folded = F.upper(F.translate(c, ACCENTED, UNACCENTED))
    no_punct = F.regexp_replace(folded, r"[^\p{L}\p{N}\s\u00a0]", " ")
    spaced = F.regexp_replace(no_punct, "[\\s\\u00a0]+", " ")
    return F.trim(spaced)


def spelling_links(names: DataFrame) -> DataFrame:
    """(a, b), both directions, linking distinct names that are equal but for one letter in each."""
    name = F.col("nome_normalizado")

    def without(place: Column) -> Column:
        return F.concat(F.substring(name, F.lit(1), place - 1), F.substring(name, place + 1, F.length(name)))

    places = F.filter(F.sequence(F.lit(1), F.length(name)), lambda k: F.substring(name, k, F.lit(1)).rlike(r"\p{L}"))
    texts = F.array_distinct(F.concat(F.array(name), F.transform(places, without)))
    buckets = (
        names.where(F.length(name) >= LEAST_LENGTH)
        .select(name, F.explode(F.transform(texts, lambda t: F.xxhash64(t))).alias("texto"))
        .groupBy("texto")
        .agg(F.collect_set(name).alias("nomes"))
        .where(F.size("nomes") > 1)
    )
    to_least = buckets.select(F.explode("nomes").alias("a"), F.array_min("nomes").alias("b")).where("a != b").distinct()
    return to_least.union(to_least.select("b", "a"))


def near_duplicates(companies: DataFrame) -> DataFrame:
    """Roots whose normalised company name is that of another root, or nearly so.

    ``grupo`` is the least name of the chain of near-duplicates, ``raizes`` the number of its roots.
    """
    names = (
        companies.where(F.col("nm_razao_social").isNotNull())
        .select(ROOT, "nm_razao_social", normalise_name(F.col("nm_razao_social")).alias("nome_normalizado"))
        .where(F.col("nome_normalizado") != "")
        .groupBy("nome_normalizado", ROOT)
        .agg(F.min("nm_razao_social").alias("nm_razao_social"), F.count_distinct("nm_razao_social").alias("grafias"))
    )
    labels = connected_components(spelling_links(names.select("nome_normalizado").distinct()))
    grouped = names.join(labels, names["nome_normalizado"] == labels["node"], "left").withColumn("grupo", F.coalesce("label", "nome_normalizado"))
    # Group sizes come from a grouped count joined back, so a very common name is split by the
    # planner's skew handling instead of being held whole in one window partition. A root may have
    # several names of a group; it counts once.
    roots = grouped.select("grupo", ROOT).distinct()
    sizes = roots.groupBy("grupo").agg(F.count(F.lit(1)).alias("raizes")).where(F.col("raizes") > 1)
    return grouped.join(sizes, "grupo").select("nome_normalizado", ROOT, "nm_razao_social", "grafias", "raizes", "grupo")


def company_name_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return near_duplicates(extracts.read_extract(spark, base_dir, extracts.COMPANIES))
