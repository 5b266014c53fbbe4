"""Similarity digests of texts: their least probable passages, kept in chained Bloom filters.

A feature is a window of eight bytes. Common text repeats few letters, so a window whose bytes spread
evenly, that is, of high Shannon entropy, is improbable; such windows tell texts apart. A feature
is selected if it is the rarest of several of the runs of eight neighbouring windows around it, which depends on
nothing but the text near it, so an edit changes the features next to it only. Each Bloom filter of
a digest takes 160 features; a longer text has more filters.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakecheck.llm.texts import row_slices, utf8

WINDOW = 8
RAREST_IN = 3  # of the eight runs of neighbouring windows that a window belongs to
FILTER_BITS = 2048
FILTER_FEATURES = 160
SET_BITS = 5
ROWS_AT_ONCE = 500
NOT_A_WINDOW = np.iinfo(np.int64).min

#: What a byte adds to the sum of n * log2(n) over the counts of a window that holds it n times already, in 2**-20.
_TERMS = np.arange(WINDOW + 1) * np.log2(np.maximum(np.arange(WINDOW + 1), 1))
GAIN = np.round(np.diff(_TERMS) * (1 << 20)).astype(np.int64)


def evenness(data: np.ndarray) -> np.ndarray:
    """A number for each window of ``data`` that grows with its entropy, the same wherever the window stands."""
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):
        same = (data[lag:] == data[:-lag]).view(np.uint8)
        before[lag:] += same
        after[:-lag] += same
    steps = np.empty(len(data) - WINDOW + 1, np.int64)
    steps[0] = GAIN[before[:WINDOW]].sum()
    steps[1:] = GAIN[before[WINDOW:]] - GAIN[after[:-WINDOW]]
    return -np.cumsum(steps)


def selected(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the selected windows of all texts start."""
    n = len(data) - WINDOW + 1
    inside = np.zeros(len(data) + 1, np.int32)
    sizes = np.diff(offsets)
    long = sizes >= WINDOW
    inside[offsets[:-1][long]] += 1
    inside[offsets[1:][long] - WINDOW + 1] -= 1
    valid = np.cumsum(inside[:n]) > 0
    # The rarest of each run of windows, the first of equals; runs may stand out at either end of a text.
    rank = np.full(n + 2 * (WINDOW - 1), NOT_A_WINDOW)
    rank[WINDOW - 1 : WINDOW - 1 + n][valid] = evenness(data)[valid] * (1 << 24) + ((1 << 24) - 1 - np.flatnonzero(valid))
    most, width = rank, 1
    while width < WINDOW:
        most = np.maximum(most[:-width], most[width:])
        width *= 2
    best = most[most != NOT_A_WINDOW]
    times = np.bincount((1 << 24) - 1 - (best & ((1 << 24) - 1)), minlength=n)
    return np.flatnonzero(times >= RAREST_IN)


def _mixed(words: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of 64-bit words."""
    h = np.zeros(len(words), np.uint64)
    for column in words.T:
        h = (h ^ column) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return h


def digest_texts(column: pa.Array, most: int = 1 << 18) -> list[bytes]:
    """The digest of each text: its Bloom filters end to end; nothing for an empty text."""
    data, offsets = utf8(column)
    digests: list[bytes] = []
    for a, b in row_slices(offsets, most):
        digests += _digests(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
    return digests


def _digests(data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    texts = len(offsets) - 1
    owners, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for begin in range(0, max(len(data) - WINDOW + 1, 0), 1 << 23):  # a very long text, in overlapping parts
        end = min(begin + (1 << 23) + 4 * WINDOW, len(data))
        at = begin + selected(data[begin:end], np.clip(offsets, begin, end) - begin)
        if begin:
            at = at[at >= begin + 2 * WINDOW]
        if end < len(data):
            at = at[at < begin + (1 << 23) + 2 * WINDOW]
        windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[at]
        owners.append(np.searchsorted(offsets, at, "right") - 1)
        hashes.append(_mixed(np.ascontiguousarray(windows).view("<u8")))
    short = [k for k in np.flatnonzero((np.diff(offsets) > 0) & (np.diff(offsets) < WINDOW)).tolist()]
    if short:  # one feature: the whole text
        whole = b"".join(data[offsets[k] : offsets[k + 1]].tobytes().ljust(WINDOW, b"\0") for k in short)
        owners.append(np.array(short, np.int64))
        hashes.append(_mixed(np.frombuffer(whole, "<u8").reshape(-1, WINDOW // 8)))
    owner, feature = np.concatenate(owners), np.concatenate(hashes)
    _, once = np.unique(feature ^ (owner.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)), return_index=True)
    once = once[np.argsort(owner[once] * len(owner) + once)]  # by text, then by place
    owner, feature = owner[once], feature[once]
    counts = np.bincount(owner, minlength=texts)
    place = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
    chain = -(-counts // FILTER_FEATURES)
    ends = np.cumsum(chain)
    row = (ends - chain)[owner] + place // FILTER_FEATURES
    filters = np.zeros((int(chain.sum()), FILTER_BITS), bool)
    for k in range(SET_BITS):
        filters[row, (feature >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = True
    packed = np.packbits(filters, axis=1).tobytes()
    size = FILTER_BITS // 8
    return [packed[size * a : size * b] for a, b in zip((ends - chain).tolist(), ends.tolist())]


def likeness(a: bytes, b: bytes) -> float:
    """From 0 (no more common bits than chance gives) to 1 (one is part of the other, or both are equal).

    Each filter of the shorter chain counts with its best partner, by its number of bits. Two texts
    without features are alike; one without features is unlike any other.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    x, y = sorted((np.frombuffer(t, np.uint64).reshape(-1, FILTER_BITS // 64) for t in (a, b)), key=lambda f: (len(f), int(np.bitwise_count(f).sum())))
    own, other = np.bitwise_count(x).sum(1, dtype=np.int64), np.bitwise_count(y).sum(1, dtype=np.int64)
    best = np.zeros(len(x))
    for k, row in enumerate(x):
        least = np.minimum(own[k], other)
        chance = own[k] * other / FILTER_BITS
        common = np.bitwise_count(y & row).sum(1, dtype=np.int64)
        best[k] = max(0.0, float(((common - chance) / np.maximum(least - chance, 1)).max()))
    return float(min(1.0, (best * own).sum() / own.sum()))


def compare_digests(rows: DataFrame, keep: list[str], texts: dict[str, str], pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Digests of text columns, and the likeness of pairs of them.

    ``keep`` names columns to pass on, ``texts`` gives the name of the digest of each text column,
    and ``pairs`` the two text columns that each likeness compares. A digest whose name is empty is
    compared and not returned. Null texts count as empty ones. Texts are read whole; a text that
    occurs in several columns or rows of a batch is worked on once.
    """
    names, shown = list(texts), {c: n for c, n in texts.items() if n}
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keep).schema), *(f"`{n}` string" for n in shown.values()), *(f"`{n}` double" for n in pairs)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                columns = [batch.column(len(keep) + k).fill_null("") for k in range(len(names))]
                coded = pa.chunked_array(columns).combine_chunks().dictionary_encode()
                digests = digest_texts(coded.dictionary)
                codes = dict(zip(names, coded.indices.to_numpy().reshape(len(names), -1).tolist()))
                out = list(batch.columns[: len(keep)])
                out += [pa.array([base64.b64encode(digests[i]).decode() for i in codes[c]], pa.string()) for c in shown]
                out += [pa.array([likeness(digests[i], digests[j]) for i, j in zip(codes[a], codes[b])], pa.float64()) for a, b in pairs.values()]
                yield pa.RecordBatch.from_arrays(out, names=[*keep, *shown.values(), *pairs])

    return rows.select(*keep, *names).mapInArrow(compare, schema)
