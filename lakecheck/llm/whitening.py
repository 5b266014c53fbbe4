"""Embedding whitening with exact statistics.

Vectors are taken as whole numbers, and the scatter matrix of the distinct ones is summed exactly,
so neither a common offset of all vectors nor their number costs any precision. Its eigenvalues come
from the exact characteristic polynomial, its eigenvectors from inverse iteration (see
:mod:`lakecheck.llm.characteristic`); both are found in tasks of their own. Only the scatter matrix,
whose size is that of the vectors squared, comes to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm import characteristic
from lakecheck.llm.texts import new_shared_folder, read_table
from lakecheck.llm.vectors import integer_vectors, matrix

WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def exact_product(rows: np.ndarray) -> np.ndarray:
    """rows' * rows of small whole numbers, as Python integers."""
    if len(rows) * float(np.abs(rows).max(initial=0)) ** 2 < 2**53:
        return (rows.T.astype(float) @ rows).astype(np.int64).astype(object)
    rows = rows.astype(object)
    return rows.T @ rows


def scatter(vectors: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The number n of rows of ``vector``, their sums S, and n * sum(x x') - S S', all exact."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # An x 1 before the entries gives the number and the sums along with the products.
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                block = batch.slice(at, 4096)
                rows = matrix(block.column(0), size)
                base = rows[0]
                near = np.insert(rows - base, 0, 1, axis=1)
                own = exact_product(near)
                move = np.eye(size + 1, dtype=np.int64).astype(object)
                move[0, 1:] = base.astype(object)
                total += move.T @ own @ move
        places = np.triu_indices(size + 1)
        values = pa.array([Decimal(int(v)) for v in total[places]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)), values], names=["place", "value"])

    parts = vectors.select("vector").mapInArrow(summed, "place int, value decimal(38,0)")
    sums = dict(parts.groupBy("place").agg(F.sum("value").cast("decimal(38,0)")).collect())
    full = np.zeros((size + 1, size + 1), object)
    for place, (i, j) in enumerate(zip(*np.triu_indices(size + 1))):
        full[i, j] = full[j, i] = int(sums.get(place, 0))
    n, total = full[0, 0], full[0, 1:]
    return n, total, n * full[1:, 1:] - total[:, None] * total


def components(spark: SparkSession, exact: np.ndarray, most: int) -> tuple[list[float], np.ndarray]:
    """The greatest positive eigenvalues, descending, and their unit eigenvectors in rows."""
    chosen = characteristic.primes_needed(exact)

    def remainders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(0).to_pylist()
            found = [characteristic.polynomial_modulo(exact, chosen[k]) for k in places]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["id", "values"])

    tasks = min(len(chosen), 8 + len(exact) ** 2 // 4096)
    rows = spark.range(0, len(chosen), 1, tasks).mapInArrow(remainders, "id long, values array<long>").collect()
    polynomial = characteristic.from_remainders({chosen[r["id"]]: r["values"] for r in rows})
    guesses = np.linalg.eigvalsh(exact.astype(float))[::-1].tolist()
    roots, bits = characteristic.greatest_roots(polynomial, most, guesses)
    repeated = [(root, len(list(same))) for root, same in groupby(roots)]
    if not repeated:
        return [], np.empty((0, len(exact)))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in batch.column(0).to_pylist():
                found = [v.tolist() for v in characteristic.null_vectors(exact, repeated[k][0], bits, repeated[k][1])]
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int64()), pa.array([found], pa.list_(pa.list_(pa.float64())))], names=["id", "found"])

    rows = spark.range(0, len(repeated), 1, len(repeated)).mapInArrow(vectors, "id long, found array<array<double>>").collect()
    return [root / (1 << bits) for root in roots], np.array([v for r in sorted(rows) for v in r["found"]])


def whitened(embeddings: DataFrame, most: int = 16, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """A row for each vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    Vectors are taken as ``floor(scale * entry) + offset``; the offset makes unsigned codes of them and
    changes no result. The fit covers each distinct vector once: n vectors, whose covariance V gives the
    components, by falling eigenvalue. ``whitened`` is the centred vector along the component over the root
    of its eigenvalue, ``explained`` the eigenvalue's share of V's trace, ``deviation`` the sum of
    (n * entry - column sum) ** 2, null where a long can't hold it. ``identity_error`` is measured on the whitened
    fit: the greatest distance of their covariance from the identity.

    Directions without spread have no component, so equal vectors alone, or an empty table, give no
    rows. Rows whose vector is null or has a null or non-finite entry are left out; shorter vectors are filled
    up with entries 0. Repeated rows stay, as does a null vec_id; other columns are ignored.
    """
    spark = embeddings.sparkSession
    rows, size = integer_vectors(embeddings.select(F.col("vec_id").cast("long"), "embedding"), "embedding", scale, offset)
    rows = rows.select("vec_id", F.col("embedding").alias("vector"))
    folder = new_shared_folder(spark, "fit")
    rows.select("vector").distinct().write.parquet(folder)
    fit = spark.read.parquet(folder)
    n, sums, exact = scatter(fit, size)
    trace = int(exact.trace())
    if not trace:
        return spark.createDataFrame([], WHITENED)
    values, directions = components(spark, exact, most)
    base = np.array([int(s) // n for s in sums], np.int64)  # near the means, so that differences are small
    rest = np.array([int(s) - n * int(b) for s, b in zip(sums, base)], np.int64)
    weights = (directions / np.sqrt(np.array(values))[:, None] * n).T

    def projected(vectors: np.ndarray) -> np.ndarray:
        return ((vectors - base) - rest / n) @ weights

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(values), len(values)))
        for batch in batches:
            found = projected(matrix(batch.column(0), size))
            total += found.T @ found
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "value"])

    covariance = np.zeros(len(values) ** 2)
    for place, value in fit.mapInArrow(products, "place long, value double").groupBy("place").agg(F.sum("value")).collect():
        covariance[place] = value / n
    error = float(np.abs(covariance.reshape(len(values), -1) - np.eye(len(values))).max())
    explained = np.array([v / trace for v in values])

    def deviations(vectors: np.ndarray) -> list[int | None]:
        near = vectors - base
        if size * (float(np.abs(near).max(initial=0)) + 1) ** 2 * float(n) ** 2 < 2**62:
            return ((n * near - rest) ** 2).sum(1).tolist()
        whole = ((n * near.astype(object) - rest.astype(object)) ** 2).sum(1)
        return [int(v) if v < 2**63 else None for v in whole]

    def output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(values)
        for batch in batches:
            vectors = matrix(batch.column(1), size)
            each = np.repeat(np.arange(len(vectors)), count)
            columns = [
                batch.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(vectors))),
                pa.array(np.full(len(each), n)),
                pa.array(deviations(vectors), pa.int64()).take(pa.array(each)),
                pa.array(projected(vectors).ravel()),
                pa.array(np.tile(explained, len(vectors))),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(output, WHITENED)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whitened vectors of ``embeddings``."""
    return whitened(read_table(spark, base_dir, "embeddings"))
