"""Small helpers shared by the operators: tables, UTF-8 columns and files in the shared folder."""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column without nulls, end to end, and the n + 1 offsets of its texts."""
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if not len(at):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def row_slices(offsets: np.ndarray, most: int):
    """(first, last + 1) of consecutive texts that hold about ``most`` bytes together, one text at least."""
    row = 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, end
        row = end


def new_shared_folder(spark: SparkSession, name: str) -> str:
    """An unused folder name below ``spark.checkpoint.dir``, which all executors can reach.

    Only a session without that setting gets a local folder; that suits one machine.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="lakecheck-"))
    return f"{context.getCheckpointDir().rstrip('/')}/{name}-{uuid.uuid4().hex}"


def open_for_writing(uri: str) -> pa.NativeFile:
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path, compression=None)


def open_for_reading(uri: str) -> pa.NativeFile:
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)


def spread_files(manifest: DataFrame, most: int = 20_000) -> DataFrame:
    """The rows of a manifest, a task for each up to ``most`` tasks.

    The number is given, since adaptive execution would take so few bytes for the work of one task.
    """
    return manifest.repartition(max(1, min(manifest.count(), most)))
