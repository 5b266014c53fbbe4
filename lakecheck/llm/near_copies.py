"""Near copies by SimHash: documents whose fingerprints differ in few bits, grouped.

Two 64-bit fingerprints that differ in at most two bits differ in at most two of their eight bytes,
so they share six bytes at the same positions: the guaranteed minimum of matches. The inverted
index therefore has an entry for each way to choose six positions, with the bytes there. Lists of
single bytes would hold 1/256 of all fingerprints each and pair nearly everything with everything.
The fingerprints of one entry differ in two bytes only, so there are 65,536 of them at most,
however many documents there are; their differing bits are then counted.

Within an entry no pairs are listed: each fingerprint is linked with the least one that it reaches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.texts import new_shared_folder, read_table
from lakecheck.plans.groups import connected_components

BYTES = 8
BITS_OF = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: bytes, shingle: int = 3) -> int:
    """A bit is set where more than half of the hashes of the word shingles have it; 0 without words."""
    words = text.lower().split()  # bytes: A-Z, and the six white space characters of ASCII
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.array([*map(partial(xxhash.xxh64_intdigest, seed=42), grams)], "<u8")
    places = hashes.view(np.uint8).reshape(-1, BYTES) + np.arange(0, 256 * BYTES, 256, dtype=np.int64)
    counts = np.bincount(places.ravel(), minlength=256 * BYTES).reshape(BYTES, 256) @ BITS_OF
    return int.from_bytes(np.packbits(2 * counts > len(hashes), axis=1, bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (as a long) of every document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(text.as_buffer().to_pybytes(), shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], names=["doc_id", "fingerprint"])

    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(hashed, "doc_id long, fingerprint long")


def entry_links(values: np.ndarray, bits: int) -> np.ndarray:
    """For each of the distinct fingerprints, the least one reached by steps of at most ``bits`` bits."""
    least = np.arange(len(values))
    if len(values) <= 256:
        near = np.bitwise_count(values[:, None] ^ values[None, :]) <= bits
        while not np.array_equal(now := np.where(near, least, len(values)).min(axis=1), least):
            least = now
        return values[least]
    free = np.bitwise_or.reduce(values ^ values[0])  # all bits in which they differ, 16 at most
    single = [np.uint64(1 << k) for k in range(64) if int(free) >> k & 1]
    steps = [np.bitwise_or.reduce(x) for n in range(1, bits + 1) for x in combinations(single, n)]
    order = np.argsort(values)
    sorted_values = values[order]
    partners = []
    for step in steps:
        at = np.minimum(np.searchsorted(sorted_values, values ^ step), len(values) - 1)
        met = sorted_values[at] == values ^ step
        partners.append((np.flatnonzero(met), order[at[met]]))
    while True:
        now = least.copy()
        for a, b in partners:
            now[a] = np.minimum(now[a], now[b])
        now = now[now]
        if (now == least).all():
            return values[least]
        least = now


def near_links(distinct: DataFrame, bits: int = 2) -> DataFrame:
    """(a, b), both directions, linking fingerprints at ``bits`` bits or fewer; chains join each group."""
    if not 1 <= bits <= 2:
        raise ValueError("six shared bytes are guaranteed for a distance of 1 or 2 bits")
    masks = [~(0xFF << 8 * i | 0xFF << 8 * j) & (1 << 64) - 1 for i, j in combinations(range(BYTES), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    entries = F.array(*(F.struct(F.lit(k).cast("short").alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes")) for k, m in enumerate(signed)))
    index = distinct.select("fingerprint", F.explode(entries).alias("e")).select("e.positions", "e.bytes", "fingerprint")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, np.int64)] * 3
        for columns in _with_end(batches):
            now = [np.concatenate(x) for x in zip(rest, columns)] if columns else rest
            if not len(now[0]):
                continue
            change = np.flatnonzero((now[0][1:] != now[0][:-1]) | (now[1][1:] != now[1][:-1])) + 1
            begins = np.concatenate([[0], change])
            ends = np.append(change, len(now[0]))
            if columns:  # the last entry may go on in the next batch
                rest = [x[begins[-1] :] for x in now]
                begins, ends = begins[:-1], ends[:-1]
            value, size = now[2].view(np.uint64), ends - begins
            two = begins[size == 2]
            two = two[np.bitwise_count(value[two] ^ value[two + 1]) <= bits]
            a, b = [value[two]], [value[two + 1]]
            for k in np.flatnonzero(size > 2).tolist():
                own = value[begins[k] : ends[k]]
                least = entry_links(own, bits)
                a.append(own[own != least])
                b.append(least[own != least])
            a, b = np.concatenate(a).view(np.int64), np.concatenate(b).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([a, b])), pa.array(np.concatenate([b, a]))], names=["a", "b"])

    return index.repartition("positions", "bytes").sortWithinPartitions("positions", "bytes").mapInArrow(link, "a long, b long").distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray] | None]:
    """The columns of each batch, then None."""
    for batch in batches:
        if batch.num_rows:
            yield [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    yield None


def near_copy_groups(documents: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """doc_id, fingerprint and component_id (the least doc_id of the group) of every document.

    Texts are read whole. Null, empty and blank texts have fingerprint 0, which links like any
    other. Documents with equal fingerprints, repeated rows among them, are compared once. A null
    doc_id is kept, and never names a group unless all of its documents lack an id. An empty table
    gives an empty result; other columns are ignored.
    """
    spark = documents.sparkSession
    folder = new_shared_folder(spark, "fingerprints")
    fingerprints(documents, shingle).write.parquet(folder)
    known = spark.read.parquet(folder)
    distinct = known.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    labels = connected_components(near_links(distinct, bits))
    labelled = distinct.join(labels, distinct["fingerprint"] == labels["node"], "left").select("fingerprint", "first", F.coalesce("label", "fingerprint").alias("label"))
    groups = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    return known.join(labelled.join(groups, "label").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-copy groups of ``documents``; fingerprints are written as 16 hexadecimal digits."""
    groups = near_copy_groups(read_table(spark, base_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
