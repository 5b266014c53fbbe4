"""Near copies by min-max hashing: documents that share most of their four-word shingles, grouped.

Each of 64 permutations of the shingle hashes gives two signature values, its minimum and its
maximum, so 128 values cost 64 evaluations. Two sets agree in a value with a probability equal to
their similarity (shared shingles over all shingles). Four values, of two permutations, form a band;
sets that agree in one of the 32 bands share a bucket. At a similarity of 0.8 a pair has no bucket in
common with a chance of about 1 in 10 million.

Every link is confirmed on the full sets, inside the task that holds their bucket: a product of
matrices counts the shingles that each two sets share. Pairs are never listed; a task returns for each
set the least one that links lead to. Large buckets are cut into blocks, of which each two meet in a
task, and buckets with the same sets are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.texts import new_shared_folder, read_table
from lakecheck.plans.groups import connected_components

WORDS = 4
PERMUTATIONS = 64
BANDS = PERMUTATIONS // 2
#: Sets, and their shingles, that a block of a large bucket holds on average.
BLOCK_SETS = 1024
BLOCK_SHINGLES = 2_000_000

_random = np.random.default_rng(7)
FACTORS = _random.integers(0, 2**63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
XORS = _random.integers(0, 2**32, PERMUTATIONS, np.uint32)
ODDS = _random.integers(0, 2**31, PERMUTATIONS, np.uint32) * np.uint32(2) + np.uint32(1)
MIX = _random.integers(0, 2**63, 4, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of four words; fewer words count as one shingle."""
    words = text.lower().split()  # bytes: A-Z, and the six white space characters of ASCII
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) < WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))], np.uint64)
    last = len(words) - WORDS + 1
    grams = hashes[:last] * FACTORS[0]
    for k in range(1, WORDS):
        grams += hashes[k : k + last] * FACTORS[k]
    return np.unique(grams)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of 128 values for each set, none of which is empty: minima, then maxima."""
    found = np.empty((len(sets), 2 * PERMUTATIONS), np.uint32)
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    begins = np.cumsum([0] + [len(s) for s in sets[:-1]])
    for k in range(PERMUTATIONS):
        permuted = (values ^ XORS[k]) * ODDS[k]
        found[:, k] = np.minimum.reduceat(permuted, begins)
        found[:, PERMUTATIONS + k] = np.maximum.reduceat(permuted, begins)
    return found


def buckets_of(found: np.ndarray) -> np.ndarray:
    """A 64-bit bucket for each band of two minima and the two maxima of the same permutations."""
    wide = found.astype(np.uint64)
    low, high = wide[:, :PERMUTATIONS], wide[:, PERMUTATIONS:]
    pairs = (low << np.uint64(32) | high) * MIX[0] ^ low >> np.uint64(7)
    mixed = pairs[:, ::2] * MIX[1] + pairs[:, 1::2] * MIX[2] + np.arange(BANDS, dtype=np.uint64) * MIX[0]
    return ((mixed ^ mixed >> np.uint64(29)) * MIX[3]).view(np.int64)


def described(documents: DataFrame) -> DataFrame:
    """doc_id, set_key (equal for equal sets), n_shingles, buckets and text of every document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                sets = [shingle_set(t.as_buffer().to_pybytes()) for t in batch.column(1)]
                sizes = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(sizes)
                buckets = [None] * len(sets)
                if len(full):
                    for k, found in zip(full, buckets_of(signatures([sets[k] for k in full]))):
                        buckets[k] = found
                keys = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
                columns = [batch.column(0), pa.array(keys, pa.binary()), pa.array(sizes), pa.array(buckets, pa.list_(pa.int64())), batch.column(1)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "set_key", "n_shingles", "buckets", "text"])

    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(describe, "doc_id long, set_key binary, n_shingles long, buckets array<long>, text string")


def least_linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the place of the first one that links lead to; a link needs ``percent`` percent shared."""
    sizes = np.array([len(s) for s in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    repeated = counts[columns] > 1
    rows, columns = rows[repeated], (np.cumsum(counts > 1) - 1)[columns[repeated]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    last = int(columns[-1]) + 1 if len(columns) else 0
    width = min(last, max(1, 4_000_000 // len(sets)))
    for begin in range(0, last, width or 1):
        part = slice(*np.searchsorted(columns, [begin, begin + width]))
        held = np.zeros((len(sets), width), np.float32)
        held[rows[part], columns[part] - begin] = 1
        shared += held @ held.T
    linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared.astype(np.float64))
    np.fill_diagonal(linked, True)
    least = np.arange(len(sets))
    while True:
        now = np.where(linked, least, len(sets)).min(axis=1)
        now = now[now]
        if (now == least).all():
            return least
        least = now


def links(members: DataFrame, percent: int) -> DataFrame:
    """(a, b) of sets that links within a bucket connect; ``members`` has bucket, uid, n_shingles, shingles."""
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES))
    placed = members.join(members.groupBy("bucket").agg(blocks.alias("blocks")), "bucket")
    placed = placed.withColumn("block", F.pmod(F.xxhash64("uid"), "blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: (k != F.col("block")) | (F.col("blocks") == 1))
    meets = placed.withColumn("other", F.explode(others))
    rows = meets.select("bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "uid", "shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = _runs(batches, 3)
        while part := list(islice(runs, 100)):
            found = []
            for uid, shingles in part:
                least = least_linked([unpacked(s) for s in shingles.to_pylist()], percent)
                moved = np.flatnonzero(least != np.arange(len(least)))
                ids = uid.to_numpy()
                found.append((ids[moved], ids[least[moved]]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)) for ids in zip(*found)], names=["a", "b"])

    keys = ["bucket", "i", "j"]
    return rows.repartition(*keys).sortWithinPartitions(*keys, "uid").mapInArrow(compare, "a long, b long")


def _runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[pa.Array]]:
    """The other columns of each run of rows that are equal in the first ``keys`` columns."""
    held: list[pa.RecordBatch] = []
    key: tuple | None = None

    def joined() -> list[pa.Array]:
        return [pa.concat_arrays([part.column(k) for part in held]) for k in range(keys, held[0].num_columns)]

    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy() for k in range(keys)]
        changes = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1
        ends = [*changes.tolist(), batch.num_rows]
        for begin, end in zip([0, *ends[:-1]], ends):
            now = tuple(int(c[begin]) for c in columns)
            if now != key and held:
                yield joined()
                held = []
            key = now
            held.append(batch.slice(begin, end - begin))
    if held:
        yield joined()


def packed(hashes: np.ndarray) -> bytes:
    """The upper 48 bits of each hash, enough to tell the shingles of two texts apart."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    parts = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return np.pad(parts, ((0, 0), (2, 0))).view("<u8").ravel()


def with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(uid, n_shingles, shingles) of (uid, n_shingles, text)."""
    for batch in batches:
        found = pa.array([packed(shingle_set(t.as_buffer().to_pybytes())) for t in batch.column(2)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found], names=["uid", "n_shingles", "shingles"])


def shingle_groups(documents: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    Two documents are linked if they share at least ``percent`` (80 or more) percent of all their distinct
    shingles; component_id is the least doc_id that links lead to. Texts are read whole. Documents
    with equal sets, repeated rows among them, are compared once. Null, empty and blank texts have no
    shingle and no link. A null doc_id is kept; it names a group only if no document of it has an id, and
    is never ``kept``. An empty table gives an empty result; other columns are ignored.
    """
    if not 80 <= percent <= 100:
        raise ValueError("the bands are made for similarities of 80 to 100 percent")
    spark = documents.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        folder = new_shared_folder(spark, name)
        rows.write.parquet(folder)
        return spark.read.parquet(folder)

    known = stored(described(documents).withColumn("uid", F.monotonically_increasing_id()), "shingles")
    first = known.where("n_shingles > 0").groupBy("set_key").agg(F.min("uid").alias("uid"), F.min("doc_id").alias("least"))
    entries = known.select("uid", F.explode("buckets").alias("bucket")).join(first.select("uid"), "uid", "left_semi")
    content = [F.count(F.lit(1)).alias("sets"), F.min("uid").alias("least"), F.bit_xor(F.xxhash64("uid")).alias("mix")]
    shared = entries.groupBy("bucket").agg(*content).where("sets > 1").groupBy("sets", "least", "mix").agg(F.min("bucket").alias("bucket"))
    entries = stored(entries.join(shared.select("bucket"), "bucket"), "buckets")
    # Stored by themselves the ids are small for the planner too, which then need not move all texts.
    wanted = stored(entries.select("uid").distinct(), "candidates")
    texts = known.select("uid", "n_shingles", "text").join(wanted, "uid", "left_semi")
    members = entries.join(stored(texts.mapInArrow(with_shingles, "uid long, n_shingles long, shingles binary"), "sets"), "uid")
    found = links(members, percent)
    labels = connected_components(found.union(found.select("b", "a")).distinct())

    by_set = first.join(labels, first["uid"] == labels["node"], "left").select("set_key", "least", F.coalesce("label", "uid").alias("label"))
    groups = by_set.groupBy("label").agg(F.min("least").alias("component_id"))
    ids = known.select("doc_id", "set_key", "n_shingles")
    linked = ids.join(by_set.join(groups, "label").select("set_key", "component_id"), "set_key").select("doc_id", "n_shingles", "component_id")
    alone = ids.where("set_key is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def document_shingle_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-copy groups of ``documents`` by shared shingles."""
    return shingle_groups(read_table(spark, base_dir, "documents"))
