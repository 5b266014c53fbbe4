"""Catalog tables: safe full replacement, single-partition replacement and documentation.

Tables are external Parquet tables whose data lives in versioned folders under the table's root
(``<database location>/<table>/``). A replacement writes a complete new version first and only then
repoints the catalog entry, so a load that fails (for example on a strict cast) leaves the previous
table readable and unchanged, and the table exists throughout. All partitions of a version are switched by
one catalog call, so a load that is stopped at any point leaves only old rows or only new ones. Old
versions stay until their owner removes them; :func:`unused_versions` lists those that nothing refers
to. A partition reload writes the month to its own new folder and then repoints that one partition,
so a stopped load never exposes a partial month and a rerun is idempotent.

Column and table descriptions are carried in the DDL, which also documents partition columns.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualified(name: str, database: str | None) -> str:
    return f"{_quote_ident(database)}.{_quote_ident(name)}" if database else _quote_ident(name)


def database_location(spark: SparkSession, database: str | None = None) -> str:
    db = database or spark.catalog.currentDatabase()
    return spark.catalog.getDatabase(db).locationUri.rstrip("/")


def table_root(spark: SparkSession, name: str, database: str | None = None) -> str:
    return f"{database_location(spark, database)}/{name}"


def table_exists(spark: SparkSession, name: str, database: str | None = None) -> bool:
    return spark.catalog.tableExists(name, database) if database else spark.catalog.tableExists(name)


def _column_ddl(schema: StructType, comments: Mapping[str, str]) -> str:
    parts = []
    for f in schema.fields:
        piece = f"{_quote_ident(f.name)} {f.dataType.simpleString()}"
        text = comments.get(f.name) or f.metadata.get("comment")
        if text:
            piece += f" COMMENT {quote_text(text)}"
        parts.append(piece)
    return ", ".join(parts)


def _create_ddl(
    name: str,
    database: str | None,
    schema: StructType,
    partition_by: Sequence[str],
    location: str,
    comment: str | None,
    column_comments: Mapping[str, str],
) -> str:
    ddl = f"CREATE TABLE {qualified(name, database)} ({_column_ddl(schema, column_comments)}) USING parquet"
    if partition_by:
        ddl += " PARTITIONED BY (" + ", ".join(_quote_ident(k) for k in partition_by) + ")"
    ddl += f" LOCATION {quote_text(location)}"
    if comment:
        ddl += f" COMMENT {quote_text(comment)}"
    return ddl


def _ordered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Partition columns last, the layout Spark gives a partitioned table."""
    rest = [c for c in df.columns if c not in partition_by]
    return df.select(*rest, *partition_by)


def replace_table(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    comment: str | None = None,
    column_comments: Mapping[str, str] | None = None,
    database: str | None = None,
    cluster: bool = False,
) -> DataFrame:
    """Replace table ``name`` with the rows of ``df``; return the table as now stored.

    The new contents are written to a fresh version folder before the catalog entry changes, so a
    failing job leaves the old table untouched. Only a table whose columns, descriptions or keys change
    is dropped and defined anew. With ``cluster`` the rows are first rebalanced by
    the partition keys (adaptive execution splits large partitions into evenly sized files); use it
    for tables with many small partitions. Without it each task writes its own rows, which avoids
    shuffling a large table whose partitions are few and big.
    """
    spark = df.sparkSession
    partition_by = list(partition_by)
    df = _ordered(df, partition_by)
    version = f"{table_root(spark, name, database)}/v_{uuid.uuid4().hex}"
    writer_df = df
    if partition_by and cluster:
        writer_df = df.hint("rebalance", *partition_by)
    (writer_df.write.mode("errorifexists").partitionBy(*partition_by).parquet(version))
    full = qualified(name, database)
    if _has_definition(spark, name, database, df.schema, partition_by, column_comments or {}):
        if partition_by:
            switch_partitions(spark, name, written_partitions(spark, version, df.schema, partition_by), database, drop_others=True)
        spark.sql(f"ALTER TABLE {full} SET LOCATION {quote_text(version)}")
        if comment:
            spark.sql(f"COMMENT ON TABLE {full} IS {quote_text(comment)}")
        spark.catalog.refreshTable(full)
        return spark.table(full)
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.sql(
        _create_ddl(name, database, df.schema, partition_by, version, comment, column_comments or {})
    )
    if partition_by:
        spark.sql(f"ALTER TABLE {full} RECOVER PARTITIONS")
    return spark.table(full)


def _has_definition(
    spark: SparkSession,
    name: str,
    database: str | None,
    schema: StructType,
    partition_by: Sequence[str],
    comments: Mapping[str, str],
) -> bool:
    """Whether ``name`` is an external Parquet table with these columns, descriptions and partition keys."""
    if not table_exists(spark, name, database):
        return False
    full = qualified(name, database)
    details = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {full}").collect()}
    if details.get("Type") != "EXTERNAL" or details.get("Provider", "").lower() != "parquet":
        return False
    columns = spark.catalog.listColumns(name, database) if database else spark.catalog.listColumns(name)
    present = [(c.name, c.dataType, c.description or None) for c in columns]
    wanted = [(f.name, f.dataType.simpleString(), comments.get(f.name) or f.metadata.get("comment")) for f in schema.fields]
    return present == wanted and [c.name for c in columns if c.isPartition] == list(partition_by)


def create_empty_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    comment: str | None = None,
    column_comments: Mapping[str, str] | None = None,
    database: str | None = None,
) -> None:
    """Create ``name`` with no rows if it does not exist yet."""
    if table_exists(spark, name, database):
        return
    fields = [f for f in schema.fields if f.name not in partition_by]
    fields += [schema[k] for k in partition_by]
    ordered = StructType(fields)
    location = f"{table_root(spark, name, database)}/v_{uuid.uuid4().hex}"
    spark.sql(
        _create_ddl(name, database, ordered, partition_by, location, comment, column_comments or {})
    )


#: The partition that holds rows whose key is NULL or empty text, which Spark reads back as NULL.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def replace_partitions(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str],
    comment: str | None = None,
    column_comments: Mapping[str, str] | None = None,
    database: str | None = None,
) -> DataFrame:
    """Replace every partition of ``name`` that ``df`` has rows for; other partitions are untouched.

    The rows are written once, partitioned, to a new folder; then the touched partitions are
    pointed at their new sub-folders together (catalog operations only). A stopped load leaves the previous
    contents visible, and running the same load again gives the same table. The list of touched
    partitions is read to the driver: one small row per partition.
    """
    spark = df.sparkSession
    keys = list(partition_by)
    if not table_exists(spark, name, database):
        create_empty_table(spark, name, df.schema, keys, comment, column_comments, database)
    full = qualified(name, database)
    data_cols = [c for c in spark.table(full).columns if c not in keys]
    folder = f"{table_root(spark, name, database)}/batch_{uuid.uuid4().hex}"
    out = df.select(*data_cols, *keys)
    out.hint("rebalance", *keys).write.mode("errorifexists").partitionBy(*keys).parquet(folder)
    switch_partitions(spark, name, written_partitions(spark, folder, out.schema, keys), database)
    spark.catalog.refreshTable(full)
    return spark.table(full)


def written_partitions(spark: SparkSession, folder: str, schema: StructType, keys: Sequence[str]) -> dict[tuple[str, ...], str]:
    """The sub-folder of each partition that was written to ``folder`` (a listing, no data is read)."""
    found = {}
    for row in spark.read.schema(schema).parquet(folder).select(*keys).distinct().collect():
        values = tuple(NO_VALUE if row[k] is None or row[k] == "" else str(row[k]) for k in keys)
        found[values] = folder + "/" + "/".join(f"{k}={_escape_path(v)}" for k, v in zip(keys, values))
    return found


def switch_partitions(
    spark: SparkSession, name: str, locations: Mapping[tuple[str, ...], str], database: str | None = None, drop_others: bool = False
) -> None:
    """Point the given partitions of ``name`` at other folders, all by one catalog call.

    With ``drop_others`` the table loses all other partitions in the same call (their files stay).
    SQL can move only one partition at a time, so the new places are first set on an empty table of the
    same definition, and the catalog is then given that table's partitions. Partitions that come or go
    point at an empty folder before or after the call, where they have no rows.
    """
    full = qualified(name, database)
    keys = [c.name for c in (spark.catalog.listColumns(name, database) if database else spark.catalog.listColumns(name)) if c.isPartition]
    existing = existing_partitions(spark, name, database)
    gone = existing - set(locations) if drop_others else set()
    if not locations and not gone:
        return

    def placed(parts: Mapping[tuple[str, ...], str]) -> str:
        return " ".join(f"{_partition_spec(keys, values)} LOCATION {quote_text(folder)}" for values, folder in sorted(parts.items()))

    nothing = f"{table_root(spark, name, database)}/vazio"
    new = set(locations) - existing
    if new or gone:
        table = spark.table(full)
        table.drop(*keys).where(F.lit(False)).write.mode("ignore").parquet(nothing)
    if new:
        spark.sql(f"ALTER TABLE {full} ADD IF NOT EXISTS {placed(dict.fromkeys(new, nothing))}")
    model = f"{name}_troca_{uuid.uuid4().hex}"
    spark.sql(_create_ddl(model, database, spark.table(full).schema, keys, f"{table_root(spark, name, database)}/{model}", None, {}))
    spark.sql(f"ALTER TABLE {qualified(model, database)} ADD {placed(dict(locations) | dict.fromkeys(gone, nothing))}")
    state = spark._jsparkSession.sessionState()
    parts = state.catalog().listPartitions(state.sqlParser().parseTableIdentifier(qualified(model, database)), spark._jvm.scala.Option.empty())
    state.catalog().alterPartitions(state.sqlParser().parseTableIdentifier(full), parts)
    spark.catalog.refreshTable(full)
    spark.sql(f"DROP TABLE {qualified(model, database)}")
    drop_partitions(spark, name, gone, database)


def drop_partitions(spark: SparkSession, name: str, gone: Collection[tuple[str, ...]], database: str | None = None) -> None:
    """Take partitions out of an external table; their files stay."""
    columns = spark.catalog.listColumns(name, database) if database else spark.catalog.listColumns(name)
    keys = [c.name for c in columns if c.isPartition]
    if gone:
        parts = ", ".join(_partition_spec(keys, values) for values in sorted(gone))
        spark.sql(f"ALTER TABLE {qualified(name, database)} DROP IF EXISTS {parts}")


def _partition_spec(keys: Sequence[str], values: Sequence[str]) -> str:
    return "PARTITION (" + ", ".join(f"{_quote_ident(k)}={quote_text(v)}" for k, v in zip(keys, values)) + ")"


def existing_partitions(spark: SparkSession, name: str, database: str | None = None) -> set[tuple[str, ...]]:
    """Partition value tuples the catalog lists for ``name`` (catalog metadata only)."""
    found = set()
    for row in spark.sql(f"SHOW PARTITIONS {qualified(name, database)}").collect():
        parts = row[0].split("/")
        found.add(tuple(unquote(p.split("=", 1)[1]) for p in parts))
    return found


def text_mark(text: str) -> str:
    """A short checksum of a text."""
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:32]


def partition_marks(spark: SparkSession, name: str, database: str | None = None) -> tuple[list[str], dict[tuple, str]]:
    """The partition keys of a table, and for each partition a mark that changes whenever its files do.

    Files are listed, not read. Partition values have the types of their columns. A table without partitions
    has one, named by an empty tuple.
    """
    full = qualified(name, database)
    state = spark._jsparkSession.sessionState()
    ident = state.sqlParser().parseTableIdentifier(full)
    schema = spark.table(full).schema
    keys = [c.name for c in (spark.catalog.listColumns(name, database) if database else spark.catalog.listColumns(name)) if c.isPartition]

    def folder(location) -> str:
        return spark._jvm.org.apache.hadoop.fs.Path(location).toString()

    if keys:
        listed = state.catalog().listPartitions(ident, spark._jvm.scala.Option.empty())
        parts = [listed.apply(i) for i in range(listed.size())]
        values = [[None if (v := p.spec().apply(k)) == NO_VALUE else v for k in keys] for p in parts]
        places = [(folder(p.location()), *v) for p, v in zip(parts, values)]
    else:
        places = [(folder(state.catalog().getTableMetadata(ident).location()),)]
    if not places:
        return keys, {}
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(sorted({p[0] for p in places}))
    one = F.xxhash64("path", "length", "modificationTime")
    parent = F.regexp_replace(F.regexp_extract("path", r"^(.*)/[^/]*$", 1), "^file:/+", "file:/")
    listing = files.groupBy(parent.alias("pasta")).agg(F.count(F.lit(1)).alias("n"), F.bit_xor(one).alias("x"), F.sum(one.cast("decimal(20,0)")).alias("s"))
    content = {r["pasta"]: f"{r['n']} {r['x']} {r['s']}" for r in listing.collect()}
    typed = spark.createDataFrame(places, ", ".join(["pasta string", *(f"{_quote_ident(k)} string" for k in keys)]))
    typed = typed.select("pasta", *(F.col(_quote_ident(k)).cast(schema[k].dataType) for k in keys)).collect()
    return keys, {tuple(r[1:]): text_mark(f"{r[0]} {content.get(re.sub('^file:/+', 'file:/', r[0]))}") for r in typed}


def _escape_path(value: str) -> str:
    """Escape a partition value the way Spark names partition folders."""
    out = []
    for ch in value:
        if ch in '"#%\'*/:=?\\\x7f{[]^' or ord(ch) < 0x20:
            out.append("%{:02X}".format(ord(ch)))
        else:
            out.append(ch)
    return "".join(out)


def replace_partition(
    df: DataFrame,
    name: str,
    partition: Mapping[str, str],
    comment: str | None = None,
    column_comments: Mapping[str, str] | None = None,
    database: str | None = None,
) -> DataFrame:
    """Replace one partition of ``name`` with the rows of ``df`` (which must all belong to it).

    Other partitions are never touched. The rows are written to a new folder first and the
    partition is then pointed at it in one catalog operation: a stopped load leaves the previous
    contents visible, and running the same load again gives the same table. A partition whose
    new contents are empty is kept, empty.
    """
    spark = df.sparkSession
    keys = list(partition)
    if not table_exists(spark, name, database):
        create_empty_table(spark, name, df.schema, keys, comment, column_comments, database)
    full = qualified(name, database)
    data_cols = [c for c in spark.table(full).columns if c not in keys]
    folder = (
        f"{table_root(spark, name, database)}/part_"
        + "_".join(f"{k}={_escape_path(str(v))}" for k, v in partition.items())
        + f"_{uuid.uuid4().hex}"
    )
    df.select(*data_cols).write.mode("errorifexists").parquet(folder)
    spec = ", ".join(f"{_quote_ident(k)}={quote_text(str(v))}" for k, v in partition.items())
    spark.sql(f"ALTER TABLE {full} ADD IF NOT EXISTS PARTITION ({spec}) LOCATION {quote_text(folder)}")
    spark.sql(f"ALTER TABLE {full} PARTITION ({spec}) SET LOCATION {quote_text(folder)}")
    spark.catalog.refreshTable(full)
    return spark.table(full)


def append_rows(df: DataFrame, name: str, database: str | None = None) -> DataFrame:
    """Append rows to an existing table, matching columns by name (partition values from the rows).

    Appending the same rows twice stores them twice; use :func:`replace_partition` for a reload
    that must leave a period exactly once.
    """
    spark = df.sparkSession
    full = qualified(name, database)
    target = spark.table(full).columns
    missing = [c for c in target if c not in df.columns]
    if missing:
        raise ValueError(f"rows lack columns of {name}: {missing}")
    df.select(*target).write.insertInto(full)
    return spark.table(full)


def unused_versions(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Folders of earlier versions that the table no longer refers to: (pasta, arquivos, bytes, gravada_em).

    ``gravada_em`` is the time of the last write. Nothing is removed: queries that began before the
    last load may still read a folder, and a load that is running writes one, so its owner decides.
    """
    version = F.regexp_extract("path", rf"^(.*/{name}/[a-z]+_[^/]*[0-9a-f]{{32}})/", 1)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{table_root(spark, name, database)}/*_*")
    folders = files.groupBy(version.alias("pasta")).agg(
        F.count(F.lit(1)).alias("arquivos"), F.sum("length").alias("bytes"), F.max("modificationTime").alias("gravada_em")
    )
    used = {m[1] for f in spark.table(qualified(name, database)).inputFiles() if (m := re.search(rf"/{name}/[a-z]+_[^/]*([0-9a-f]{{32}})/", f))}
    return folders.where((F.col("pasta") != "") & ~F.right("pasta", F.lit(32)).isin(*used))


def describe_columns(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Column descriptions stored in the catalog: (coluna, descricao, particao)."""
    cols = spark.catalog.listColumns(name, database) if database else spark.catalog.listColumns(name)
    rows = [(c.name, c.description, bool(c.isPartition)) for c in cols]
    return spark.createDataFrame(rows, "coluna string, descricao string, particao boolean")


def table_description(spark: SparkSession, name: str, database: str | None = None) -> str | None:
    t = spark.catalog.getTable(f"{database}.{name}" if database else name)
    return t.description


def preview(df: DataFrame, n: int = 1000, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in the stated order (ascending, NULL first); every column unchanged.

    With an order this plans as a top-k (``TakeOrderedAndProject``): each task keeps only its best
    ``n`` rows, so no full sort or shuffle of the table happens.
    """
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return df.limit(n)
