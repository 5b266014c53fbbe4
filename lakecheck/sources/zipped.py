"""Zipped delimited extracts, unpacked and parsed in parallel across the members of all archives.

Spark lists the archives, and a short job reads the table of contents at the end of each. Every member
then gets a task of its own, so one archive with many members keeps many tasks busy. The task opens
the archive where it lies and yields the member's decoded lines in bounded batches (Python only unpacks
and decodes -- no parsing), so a member of any size needs little memory. Spark's CSV parser
(``from_csv``) then splits the lines into fields on the JVM. The period of each row is taken from
its archive's name.

A line break inside a quoted field is not supported (the extracts have none).
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator, Sequence
from itertools import islice
from urllib.parse import quote

import pandas as pd
from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.sources.delimited import ENCODING, SEPARATOR, parse_lines

BATCH_LINES = 20_000
#: Members beyond this number share tasks.
MOST_TASKS = 20_000


def open_file(path: str) -> NativeFile:
    """Open a file for reading at any place, on whatever store its path names."""
    store, inside = fs.FileSystem.from_uri(quote(path, safe=":/@"))
    return store.open_input_file(inside)


def _member_lines(path: str, place: int, encoding: str) -> Iterator[str]:
    """Every non-empty line of the member at a place in an archive's table of contents."""
    with open_file(path) as source, zipfile.ZipFile(source) as archive, archive.open(archive.infolist()[place]) as raw:
        for line in io.TextIOWrapper(raw, encoding=encoding, newline=""):
            if line := line.rstrip("\r\n"):
                yield line


def archive_members(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """(arquivo_zip, membro, posicao) of every file in every archive; places tell equal names apart."""

    def contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path in pdf["path"]:
                with open_file(path) as source, zipfile.ZipFile(source) as archive:
                    found = [(path, info.filename, k) for k, info in enumerate(archive.infolist()) if not info.is_dir()]
                yield pd.DataFrame(found, columns=["arquivo_zip", "membro", "posicao"])

    # Only the paths are selected, so Spark lists the archives without reading them.
    archives = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path")
    return archives.mapInPandas(contents, "arquivo_zip string, membro string, posicao int")


def zipped_lines(spark: SparkSession, path: str, glob: str = "*.zip", encoding: str = ENCODING) -> DataFrame:
    """(arquivo_zip, membro, linha): every non-empty line of every member of every archive."""

    def unzip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for archive, member, place in pdf.itertuples(index=False):
                lines = _member_lines(archive, place, encoding)
                while batch := list(islice(lines, BATCH_LINES)):
                    yield pd.DataFrame({"arquivo_zip": archive, "membro": member, "linha": batch})

    members = archive_members(spark, path, glob)
    # The number of tasks is given, since adaptive execution would put so few bytes into one. Ranges, unlike
    # hashes, give nearly every member its own.
    tasks = max(1, min(members.count(), MOST_TASKS))
    spread = members.repartitionByRange(tasks, "arquivo_zip", "posicao")
    return spread.mapInPandas(unzip, "arquivo_zip string, membro string, linha string")


def read_zipped(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    period_column: str | None = None,
    period_pattern: str = r"([0-9]{6})[^/]*$",
    glob: str = "*.zip",
    sep: str = SEPARATOR,
    encoding: str = ENCODING,
    malformed_column: str | None = None,
    file_column: str | None = None,
) -> DataFrame:
    """Read every zipped delimited member under ``path`` as text columns ``columns``.

    With ``period_column`` the first capture of ``period_pattern`` in the archive's file name
    becomes that column. ``malformed_column`` adds a column with the whole line where its number of
    fields is wrong, else NULL; ``file_column`` adds the path of the archive.
    """
    lines = zipped_lines(spark, path, glob, encoding)
    parsed = parse_lines(lines, columns, "linha", sep, malformed_column)
    out = [F.col(c) for c in [*columns, *([malformed_column] if malformed_column else [])]]
    if file_column:
        out.append(F.col("arquivo_zip").alias(file_column))
    if period_column:
        out.append(F.regexp_extract(F.col("arquivo_zip"), period_pattern, 1).alias(period_column))
    return parsed.select(*out)
