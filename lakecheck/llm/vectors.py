"""Embedding vectors as integers, and as matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite_vector(vector: Column) -> Column:
    """Whether a vector is there and holds neither nulls nor NaN nor infinities; never null itself."""
    whole = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return F.coalesce(whole, F.lit(False))


def integer_vectors(table: DataFrame, column: str, scale: int, offset: int = 0) -> tuple[DataFrame, int]:
    """``table`` with the vectors of ``column`` as long ``floor(scale * entry) + offset``, and their length.

    Rows whose vector is null, or has a null or non-finite entry, are left out. Vectors shorter than the
    longest are filled up with entries 0, so that all have one length.
    """
    table = table.where(is_finite_vector(F.col(column)))
    size = table.agg(F.max(F.size(column))).first()[0] or 0
    missing = F.array_repeat(F.lit(0.0), F.lit(size) - F.size(column))
    filled = F.concat(F.col(column).cast("array<double>"), missing)
    return table.withColumn(column, F.transform(filled, lambda v: F.floor(v * scale) + F.lit(offset).cast("long"))), size


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A row of ``size`` 64-bit integers for each vector of a column without nulls."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).reshape(len(column), size)
