"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Every anchor is scored against all rows, in blocks: a task holds one block of anchors and reads one
block of rows. It passes on only what can still matter, which is the best few rows that the block has
for a positive or for a window, so the shuffle grows with the anchors and not with the pairs.

The scores that remain are keyed by (anchor, descending score, id), partitioned by anchor and sorted
within the partitions. One pass over the sorted rows then opens a window for each positive and gives
it the first negatives that fall into it; no anchor's rows are held.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakecheck.llm.texts import new_shared_folder, open_for_reading
from lakecheck.llm.vectors import integer_vectors, matrix

#: Anchors that one task scores.
ANCHORS = 8192
#: Blocks that the rows are cut into; each anchor gets candidates from every block.
ROW_BLOCKS = 32


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors; in floating point where that can't round."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    limit = np.sqrt((a.astype(float) ** 2).sum(1).max()) * np.sqrt((b.astype(float) ** 2).sum(1).max())
    if limit < 2**53:
        kind = np.float32 if limit < 2**24 else np.float64
        return a.astype(kind) @ b.astype(kind).T
    return a @ b.T


def best(anchor: np.ndarray, score: np.ndarray, other: np.ndarray, most: int) -> np.ndarray:
    """Places of the first ``most`` rows of each anchor, by descending score and then by id."""
    order = np.lexsort((other, -score, anchor))
    sorted_anchor = anchor[order]
    begins = np.flatnonzero(np.r_[True, sorted_anchor[1:] != sorted_anchor[:-1]]) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(begins, np.diff(np.r_[begins, len(order)]))
    return order[rank < most]


class Candidates:
    """The best rows so far for each slot (an anchor, or a window of one), from one block of rows to the next."""

    def __init__(self, slots: int, most: int):
        self.most = most
        self.floor = np.full(slots, -np.inf)  # scores below can't be among the best any more
        self.slot, self.score, self.other = (np.empty(0, np.int64) for _ in range(3))

    def add(self, slots: np.ndarray, found: np.ndarray, allowed: np.ndarray, others: np.ndarray) -> None:
        """Scores of the given slots (rows) with ``others`` (columns), of which those ``allowed`` count."""
        row, column = np.nonzero(allowed & (found >= self.floor[slots][:, None]))
        slot = np.concatenate([self.slot, slots[row]])
        score = np.concatenate([self.score, found[row, column].astype(np.int64)])
        other = np.concatenate([self.other, others[column]])
        kept = best(slot, score, other, self.most)
        self.slot, self.score, self.other = slot[kept], score[kept], other[kept]
        last = np.flatnonzero(np.r_[self.slot[1:] != self.slot[:-1], True]) if len(kept) else kept
        full = last[np.bincount(self.slot, minlength=len(self.floor))[self.slot[last]] >= self.most]
        self.floor[self.slot[full]] = self.score[full]


def read_blocks(files: list[str], rows: int) -> Iterator[pa.RecordBatch]:
    for file in files:
        with open_for_reading(file) as source:
            yield from pq.ParquetFile(source).iter_batches(batch_size=rows)


def positives_of(anchors: pa.Table, size: int, row_files: list[str], most: int) -> tuple[np.ndarray, ...]:
    """(anchor, score, id) of the best rows of the anchors' own labels in a block."""
    ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    vectors = matrix(anchors["vector"].combine_chunks(), size)
    found = Candidates(len(ids), most)
    for block in read_blocks(row_files, 2048):
        others, other_labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
        other_vectors = matrix(block["vector"], size)
        for label in np.intersect1d(labels, other_labels):
            right = np.flatnonzero(other_labels == label)
            own = np.flatnonzero(labels == label)
            for at in range(0, len(own), 1024):
                left = own[at : at + 1024]
                found.add(left, scores(vectors[left], other_vectors[right]), ids[left][:, None] != others[right], others[right])
    return ids[found.slot], found.score, found.other


def negatives_of(anchors: pa.Table, size: int, row_files: list[str], most: int, window: tuple[int, int]) -> tuple[np.ndarray, ...]:
    """(anchor, score, id) of the best rows of other labels in a block, for each window of each anchor."""
    ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    vectors = matrix(anchors["vector"].combine_chunks(), size)
    bounds = anchors["scores"].to_pylist()
    widest = max(map(len, bounds), default=0)
    low, high = np.full((2, widest, len(ids)), np.inf)
    for k, positive in enumerate(bounds):
        for i, p in enumerate(positive):  # whole numbers: the scores that satisfy the window
            low[i, k], high[i, k] = -(-window[0] * p // 100), window[1] * p // 100
    found = [Candidates(len(ids), most) for _ in range(widest)]
    for block in read_blocks(row_files, 2048):
        others, other_labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
        other_vectors = matrix(block["vector"], size)
        for at in range(0, len(ids), 1024):
            own = np.arange(at, min(at + 1024, len(ids)))
            score = scores(vectors[own], other_vectors)
            differs = labels[own][:, None] != other_labels
            for i in range(widest):
                within = differs & (score <= high[i, own][:, None]) & (score >= low[i, own][:, None])
                found[i].add(own, score, within, others)
    joined = np.unique(np.stack([np.concatenate([getattr(f, name) for f in found] or [np.empty(0, np.int64)]) for name in ("slot", "score", "other")]), axis=1)
    return ids[joined[0]], joined[1], joined[2]


def scored(anchors: DataFrame, rows: DataFrame, score_block: Callable[[pa.Table, list[str]], tuple[np.ndarray, ...]]) -> DataFrame:
    """(anchor_id, score, vec_id) that ``score_block`` finds for each block of anchors with each block of rows."""
    spark = anchors.sparkSession
    anchor_blocks = shares(anchors.inputFiles(), anchors.count() // ANCHORS + 1)
    row_blocks = shares(rows.inputFiles(), min(ROW_BLOCKS, rows.count() // 4096 + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell in batch.column(0).to_pylist():
                held = list(read_blocks(anchor_blocks[cell // len(row_blocks)], ANCHORS))
                if held:
                    columns = score_block(pa.Table.from_batches(held), row_blocks[cell % len(row_blocks)])
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["anchor_id", "score", "vec_id"])

    cells = len(anchor_blocks) * len(row_blocks)
    return spark.range(0, cells, 1, max(1, cells)).mapInArrow(score, "anchor_id long, score long, vec_id long")


def shares(files: list[str], count: int) -> list[list[str]]:
    """The files dealt into ``count`` lists of nearly equal length, or one list for each file if there are fewer."""
    files = sorted(files)
    return [files[k::count] for k in range(min(count, len(files)))]


def in_windows(ranked: DataFrame, negatives: int, window: tuple[int, int]) -> DataFrame:
    """The first negatives of each positive, from scores sorted by anchor and descending score."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, opened = None, []
        for batch in batches:
            found = []
            for now, score, negative, vec_id in zip(*(c.to_pylist() for c in batch.columns)):
                if now != anchor:
                    anchor, opened = now, []
                if not negative:
                    opened.append([vec_id, score, 0])
                    continue
                for entry in opened:
                    positive_id, positive, taken = entry
                    if taken < negatives and window[0] * positive <= 100 * score <= window[1] * positive:
                        entry[2] += 1
                        found.append((anchor, positive_id, entry[2], vec_id, positive, score))
            columns = zip(*found) if found else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    keyed = ranked.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "vec_id")
    return keyed.select("anchor_id", "score", "negative", "vec_id").mapInArrow(
        stream, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    )


def hard_negatives(
    embeddings: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """Hard negatives of every anchor: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``embeddings`` has vec_id, embedding and label. Scores are inner products of the vectors in whole
    numbers, ``floor(scale * entry)``. Anchors are the rows whose vec_id ``every`` divides; an anchor's
    positives are the best ``positives`` other rows of its label, and each gets the best ``negatives``
    rows of other labels whose score is within ``window``, in percent of the positive's. Ties go to the
    smaller vec_id.

    Rows without a vec_id, a label or a whole finite vector take no part; of rows with one vec_id, the
    least (by vector, then label) counts. An anchor without a positive, or a positive without a negative
    in its window, gives no row, and so does an empty table. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    rows = embeddings.where("vec_id is not null and label is not null").select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    rows, size = integer_vectors(rows, "embedding", scale)
    files = min(ROW_BLOCKS, embeddings.count() // 4096 + 1)
    one = rows.repartition(files, "vec_id").groupBy("vec_id").agg(F.min(F.struct(F.col("embedding").alias("vector"), "label")).alias("row"))
    folder = new_shared_folder(spark, "vectors")
    one.select("vec_id", "row.label", "row.vector").write.parquet(folder)
    rows = spark.read.parquet(folder)

    anchors = stored_anchors(rows.where(F.col("vec_id") % every == 0))
    found = scored(anchors, rows, lambda block, files: positives_of(block, size, files, positives))
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    folder = new_shared_folder(spark, "positives")
    found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives).drop("place").write.parquet(folder)
    positive = spark.read.parquet(folder)

    bounds = positive.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_set("score"), False).alias("scores"))
    anchors = stored_anchors(anchors.join(bounds, "vec_id"))
    negative = scored(anchors, rows, lambda block, files: negatives_of(block, size, files, negatives, window))
    ranked = positive.withColumn("negative", F.lit(False)).unionByName(negative.withColumn("negative", F.lit(True)))
    return in_windows(ranked, negatives, window)


def stored_anchors(anchors: DataFrame) -> DataFrame:
    """Anchors in files of about ``ANCHORS`` rows, one file for each task's share."""
    spark = anchors.sparkSession
    folder = new_shared_folder(spark, "anchors")
    anchors.repartition(anchors.count() // ANCHORS + 1, "vec_id").write.parquet(folder)
    return spark.read.parquet(folder)
