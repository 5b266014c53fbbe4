"""Headerless delimited extracts (``;``-separated, ISO-8859-1) read as exact text rows.

Spark's CSV reader does the splitting and decoding on the executors, one task per file split.
Options that matter for these extracts:

* every column is read as text through an explicit schema -- inference would turn a code such as
  ``0111301`` into a number and drop its leading zero;
* ``escape='"'`` so a doubled quote inside a quoted field is one quote, and a backslash is an
  ordinary character (a field may end with one);
* an unquoted empty field is NULL while a quoted empty field ``""`` is the empty string; the reader
  maps quoted empties to a private marker that is turned back into ``''``;
* a period folder (``<...>/202512/<file>``) can be turned into a column from each row's file path;
* a line with too many or too few fields can be kept whole in a column of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

ENCODING = "ISO-8859-1"
SEPARATOR = ";"
# Marker the reader substitutes for a quoted empty field; mapped back to ''.
_EMPTY_MARK = "\u0001"


def text_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(c, StringType()) for c in columns])


def reader_options(
    sep: str = SEPARATOR, encoding: str = ENCODING, mode: str = "PERMISSIVE", header: bool = False
) -> dict[str, str]:
    return {
        "sep": sep,
        "header": "true" if header else "false",
        "encoding": encoding,
        "quote": '"',
        "escape": '"',
        "emptyValue": _EMPTY_MARK,
        "mode": mode,
    }


def restore_empty(c: str) -> Column:
    return F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c)


def folder_value(path: Column, pattern: str = r"/([^/]+)/[^/]*$") -> Column:
    """The name of the folder holding a file (first capture group of ``pattern``)."""
    return F.regexp_extract(path, pattern, 1)


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Sequence[str],
    period_column: str | None = None,
    period_pattern: str = r"/([^/]+)/[^/]*$",
    sep: str = SEPARATOR,
    encoding: str = ENCODING,
    mode: str = "PERMISSIVE",
    header: bool = False,
    malformed_column: str | None = None,
    file_column: str | None = None,
) -> DataFrame:
    """Read delimited files as text columns ``columns``, in file order (headerless by default).

    With ``period_column`` the value captured from each file's path (by default its folder name)
    is added as that column. ``mode`` is Spark's handling of malformed lines (``PERMISSIVE`` pads or
    truncates, ``FAILFAST`` stops the job). ``header`` skips the first line of every file, for
    sources that deliver one. ``malformed_column`` adds a column with the whole line where its number
    of fields is wrong, else NULL; ``file_column`` adds the path of the file.
    """
    options, fields = reader_options(sep, encoding, mode, header), list(columns)
    if malformed_column:
        options["columnNameOfCorruptRecord"] = malformed_column
        fields.append(malformed_column)
    df = spark.read.options(**options).schema(text_schema(fields)).csv(paths if isinstance(paths, str) else list(paths))
    cols = [restore_empty(c) for c in columns]
    if malformed_column:
        cols.append(F.col(malformed_column))
    if file_column:
        cols.append(F.col("_metadata.file_path").alias(file_column))
    if period_column:
        cols.append(folder_value(F.col("_metadata.file_path"), period_pattern).alias(period_column))
    return df.select(*cols)


def parse_lines(
    lines: DataFrame,
    columns: Sequence[str],
    line_column: str = "linha",
    sep: str = SEPARATOR,
    malformed_column: str | None = None,
) -> DataFrame:
    """Split already-decoded delimited lines into text columns with Spark's CSV parser.

    ``malformed_column`` adds the whole line where its number of fields is wrong, else NULL.
    """
    fields = [*columns, *([malformed_column] if malformed_column else [])]
    schema = ", ".join(f"`{c}` string" for c in fields)
    opts = {k: v for k, v in reader_options(sep).items() if k in ("sep", "quote", "escape", "emptyValue", "mode")}
    if malformed_column:
        opts["columnNameOfCorruptRecord"] = malformed_column
    parsed = lines.withColumn("_r", F.from_csv(F.col(line_column), schema, opts))
    others = [c for c in lines.columns if c != line_column]
    return parsed.select(*others, *[F.col(f"_r.`{c}`").alias(c) for c in fields]).select(
        *others, *[restore_empty(c) if c != malformed_column else c for c in fields]
    )
