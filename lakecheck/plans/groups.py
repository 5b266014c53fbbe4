"""Corporate groups: companies connected through company partners.

A partner row of kind '1' (a company) links the company root it belongs to with the root of the
partner's own tax id. Groups are the connected components of these undirected links, found by
distributed min-label propagation:

1. every node starts with its own root as label;
2. each round, every node takes the least label among itself and its neighbours (a join of the
   edge list with the labels and a grouped ``min``, combined map-side), then jumps to its label's
   label, which halves the remaining distance on long chains;
3. rounds stop when no label changes.

Each round's labels are checkpointed to the session's checkpoint folder, which cuts the lineage so
the plan does not grow with the number of rounds and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions.text import is_ascii_digits
from lakecheck.sources import extracts

ROOT = "cd_cnpj_basico"


def ownership_links(partners: DataFrame, month: str = "202512") -> DataFrame:
    """Undirected (a, b) links between company roots from company partners of one month."""
    doc = F.col("nr_cpf_cnpj_socio")
    links = partners.where(
        (F.col("anomes") == month) & (F.col("cd_identificador_socio") == "1") & F.coalesce(is_ascii_digits(doc, 14), F.lit(False))
    ).select(F.col(ROOT).alias("a"), F.substring(doc, 1, 8).alias("b"))
    return links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) where label is the least node of the node's component.

    ``edges`` holds both directions of every link in columns ``a`` and ``b``. Labels only ever
    decrease, so the rounds stop by themselves once no label changes; pointer jumping lets labels
    travel far along long chains in few rounds.
    """
    spark = edges.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        raise RuntimeError("connected components need spark.checkpoint.dir (a shared folder) to be set")
    edges = edges.checkpoint()
    labels = edges.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        offers = edges.join(labels, edges["b"] == labels["node"]).select(F.col("a").alias("node"), "label")
        held = labels.select("node", "label", F.col("label").alias("held"))
        best = (
            offers.unionByName(held, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("label").alias("label"), F.max("held").alias("held"))
        )
        # Pointer jumping: take the label of the label.
        hop = best.alias("x").join(
            best.select(F.col("node").alias("l"), F.col("label").alias("ll")), F.col("x.label") == F.col("l"), "left"
        )
        least = F.least(F.col("x.label"), F.coalesce(F.col("ll"), F.col("x.label")))
        new = hop.select(F.col("x.node").alias("node"), least.alias("label"), (least != F.col("held")).alias("changed")).checkpoint()
        labels = new.select("node", "label")
        if new.where("changed").isEmpty():
            break
    return labels


def group_components(partners: DataFrame, month: str = "202512") -> DataFrame:
    """One row per linked root: its group (least root of the component) and the group size."""
    labels = connected_components(ownership_links(partners, month))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("tamanho"))
    return labels.join(sizes, "label").select(
        F.col("node").alias(ROOT), F.col("label").alias("grupo"), "tamanho"
    )


def corporate_group_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return group_components(extracts.read_extract(spark, base_dir, extracts.PARTNERS))
