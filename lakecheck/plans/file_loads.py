"""Tables loaded straight from delivered files: delimited text, or zip archives of it.

The files go through the same layouts as the Parquet extracts, so both give the same tables. Lines
with a wrong number of fields stay out of the table and are kept, with their file, in a table of
their own.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakecheck.plans import layouts, loads
from lakecheck.plans.layouts import MONTH, Layout
from lakecheck.sources import delimited, tables, zipped

MALFORMED_TABLE = "linhas_malformadas"
LINE, FILE, FIELDS = "linha", "arquivo", "campos"


def file_columns(layout: Layout) -> list[str]:
    """The fields of a layout's files, in file order; the snapshot month comes from the path."""
    return [f.source or f.name for f in layout.fields if f.name != MONTH.name]


def read_files(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """The text rows of delivered files, with ``linha`` (set for malformed lines only) and ``arquivo``.

    ``path`` is a file, folder or glob; one that ends in ``.zip`` names archives. Monthly snapshots
    take their month, yyyyMM, from the folder of a file, or from the name of an archive.
    """
    zipped_files = path.lower().endswith(".zip")
    read = zipped.read_zipped if zipped_files else delimited.read_delimited
    pattern = r"([0-9]{6})[^/]*$" if zipped_files else r"([0-9]{6})/[^/]*$"
    month = MONTH.name if MONTH.name in layout.columns else None
    return read(spark, path, file_columns(layout), month, pattern, malformed_column=LINE, file_column=FILE)


def load_files(spark: SparkSession, path: str, layout: Layout, database: str | None = None) -> DataFrame:
    """Replace the layout's table, and its part of the malformed lines, with what the files hold.

    Malformed lines are counted while the table is written; only if there are any are the files
    read once more to collect them. One task unpacks a whole member of an archive, and writing partitions
    sorts what a task has, so rows from archives are first dealt to tasks of even size.
    """
    raw = read_files(spark, path, layout)
    seen = Observation()
    rows = raw.observe(seen, F.count(LINE).alias("malformed")).where(F.col(LINE).isNull())
    if path.lower().endswith(".zip") and layout.partition_by and not layout.cluster_on_write:
        rows = rows.hint("rebalance", *file_columns(layout))
    stored = loads.load_layout(rows, replace(layout, row_filter=None), database)
    malformed = raw.where(F.col(LINE).isNotNull()) if seen.get["malformed"] else spark.createDataFrame([], raw.schema)
    create_malformed_table(spark, database)
    tables.replace_partition(
        malformed.select(FILE, LINE, F.array(*file_columns(layout)).alias(FIELDS), F.lit(layout.table).alias("tabela")),
        MALFORMED_TABLE,
        {"tabela": layout.table},
        database=database,
    )
    return stored


def create_malformed_table(spark: SparkSession, database: str | None = None) -> None:
    """Create the table of malformed lines if it isn't there yet."""
    comments = {FILE: "File or archive the line came in", LINE: "The line as delivered", FIELDS: "Its fields as far as they fit the table", "tabela": "Table the file was for"}
    schema = spark.createDataFrame([], f"{FILE} string, {LINE} string, {FIELDS} array<string>, tabela string").schema
    description = "Delivered lines with a wrong number of fields, which no table holds."
    tables.create_empty_table(spark, MALFORMED_TABLE, schema, ["tabela"], description, comments, database)


def load_delivery(spark: SparkSession, paths: Mapping[str, str], database: str | None = None, parallelism: int = 4) -> DataFrame:
    """Load a whole delivery, given as a path for each table, several tables at a time.

    Returns what became of every line: the table, whether the line was rejected, and the stored
    values as text in the layout's order, or the line itself if rejected.
    """
    chosen = [layout for layout in layouts.all_layouts() if layout.table in paths]
    if unknown := set(paths) - {layout.table for layout in chosen}:
        raise ValueError(f"no layout for {sorted(unknown)}")
    create_malformed_table(spark, database)
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        stored = list(pool.map(lambda layout: load_files(spark, paths[layout.table], layout, database), chosen))
    rejected = spark.table(tables.qualified(MALFORMED_TABLE, database)).where(F.col("tabela").isin(list(paths)))
    lines = [rejected.select("tabela", F.lit(True).alias("rejeitada"), F.array(LINE).alias("campos"))]
    for layout, table in zip(chosen, stored):
        values = F.array(*(F.col(c).cast("string") for c in layout.columns))
        lines.append(table.select(F.lit(layout.table).alias("tabela"), F.lit(False).alias("rejeitada"), values.alias("campos")))
    return reduce(DataFrame.unionAll, lines)
