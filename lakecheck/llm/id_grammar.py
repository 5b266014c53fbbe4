"""Re-Pair compression of token-id sequences, and random access to the texts of a compressed shard.

Frequent pairs of neighbouring symbols are replaced by new symbols (nonterminals), again and again.
A pair never spans two texts, so each text stays a run of symbols of its own. Every nonterminal
keeps the length of its expansion, so a position inside a text is found without expanding it all.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

MAGIC = b"IDGRAM02"
#: Pairs are counted in a table of 2 ** PAIR_SLOTS hashes.
PAIR_SLOTS = 19
#: New nonterminals a round, so that later ones can build on the most frequent.
RULES_A_ROUND = 1 << 12


def to_planes(symbols: np.ndarray, high: int) -> bytes:
    """Two bytes for each symbol, then the ``high`` bits above them, packed."""
    above = symbols[:, None] >> np.arange(16, 16 + high, dtype=np.uint32) & np.uint32(1)
    return symbols.astype(np.uint16).tobytes() + np.packbits(above.astype(np.uint8)).tobytes()


def from_planes(raw: bytes, at: int, n: int, high: int) -> tuple[np.ndarray, int]:
    """``n`` symbols that start at ``at``, and where they end."""
    symbols = np.frombuffer(raw, np.uint16, n, at).astype(np.uint32)
    packed = np.frombuffer(raw, np.uint8, -(-n * high // 8), at + 2 * n)
    if high:
        above = np.unpackbits(packed, count=n * high).reshape(n, high)
        for k in range(high):
            symbols |= above[:, k].astype(np.uint32) << np.uint32(16 + k)
    return symbols, at + 2 * n + len(packed)


@dataclass
class Shard:
    """Texts of token ids: those of text i are the expansion of symbols[begins[i]:begins[i + 1]]."""

    keys: np.ndarray  # int64, one for each text
    begins: np.ndarray  # int64, one more than texts
    symbols: np.ndarray  # uint32
    rules: np.ndarray  # uint32, two symbols for each nonterminal
    lengths: np.ndarray  # int64, ids in the expansion of each nonterminal
    first: int  # the least nonterminal; lower symbols are ids

    def to_bytes(self) -> bytes:
        high = max(0, int(self.first + len(self.rules) - 1).bit_length() - 16)
        head = struct.pack("<8s5q", MAGIC, len(self.keys), len(self.symbols), len(self.rules), self.first, high)
        return head + b"".join(x.tobytes() for x in (self.keys, self.begins, self.lengths)) + to_planes(self.rules.ravel(), high) + to_planes(self.symbols, high)

    @classmethod
    def from_bytes(cls, raw: bytes) -> Shard:
        magic, texts, n_symbols, n_rules, first, high = struct.unpack_from("<8s5q", raw)
        if magic != MAGIC:
            raise ValueError("not a file of compressed token ids")
        at, parts = struct.calcsize("<8s5q"), []
        for n in (texts, texts + 1, n_rules):
            parts.append(np.frombuffer(raw, np.int64, n, at))
            at += parts[-1].nbytes
        rules, at = from_planes(raw, at, 2 * n_rules, high)
        symbols, at = from_planes(raw, at, n_symbols, high)
        if at != len(raw):
            raise ValueError("a file of compressed token ids was cut short")
        return cls(parts[0], parts[1], symbols, rules.reshape(-1, 2), parts[2], first)

    def expansions(self) -> tuple[np.ndarray, np.ndarray]:
        """All expansions end to end, and where each symbol's expansion starts in them."""
        lengths = np.concatenate([np.ones(self.first, np.int64), self.lengths])
        starts = np.cumsum(lengths) - lengths
        flat = np.empty(int(lengths.sum()), np.uint32)
        flat[: self.first] = np.arange(self.first)
        at, n = starts.tolist(), lengths.tolist()
        for symbol, (a, b) in enumerate(self.rules.tolist(), self.first):
            to = at[symbol]
            flat[to : to + n[a]] = flat[at[a] : at[a] + n[a]]
            flat[to + n[a] : to + n[symbol]] = flat[at[b] : at[b] + n[b]]
        return flat, starts

    def symbol_lengths(self, symbols: np.ndarray) -> np.ndarray:
        lengths = np.ones(len(symbols), np.int64)
        made = symbols >= self.first
        lengths[made] = self.lengths[symbols[made].astype(np.int64) - self.first]
        return lengths

    def decode(self, text: int, expansions: tuple[np.ndarray, np.ndarray] | None = None, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``stop`` of a text; symbols before and after them are not expanded."""
        flat, starts = expansions or self.expansions()
        symbols = self.symbols[self.begins[text] : self.begins[text + 1]]
        lengths = self.symbol_lengths(symbols)
        ends = np.cumsum(lengths)
        skipped = 0
        if start or stop is not None:
            a, b = np.searchsorted(ends, start, "right"), len(ends) if stop is None else np.searchsorted(ends, stop) + 1
            skipped = int(ends[a - 1]) if a else 0
            symbols, lengths = symbols[a:b], lengths[a:b]
        ends = np.cumsum(lengths)
        ids = flat[np.repeat(starts[symbols] - ends + lengths, lengths) + np.arange(int(lengths.sum()))]
        return ids[start - skipped : None if stop is None else max(stop - skipped, 0)]


def compress(keys: np.ndarray, ids: np.ndarray, sizes: np.ndarray, vocabulary: int, least: int = 16, gain: float = 0.04) -> Shard:
    """The shard of texts whose ids stand end to end in ``ids``, ``sizes`` of them each.

    A round counts all pairs, then replaces those met ``least`` times or more, frequent ones
    first where two overlap. Rounds go on until one saves less than ``gain`` of the symbols, so texts
    that occur many times end as one symbol each. Counting uses a table of pair hashes, another one each round;
    a pair whose slot another one holds waits for the next round.
    """
    symbols = ids.astype(np.uint32)
    last = np.zeros(len(ids), bool)
    ends = np.cumsum(sizes)
    last[ends[sizes > 0] - 1] = True
    rules, lengths, n, factor, before = [], np.ones(vocabulary, np.int64), vocabulary, 0x9E3779B97F4A7C15, np.inf
    while len(symbols) > 1 and before - len(symbols) >= gain * len(symbols):
        before = len(symbols)
        pair = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        factor = factor * 0xD1342543DE82EF95 % (1 << 64)
        slot = ((pair * np.uint64(factor)) >> np.uint64(64 - PAIR_SLOTS)).astype(np.int64)
        owner = np.zeros(1 << PAIR_SLOTS, np.uint64)
        owner[slot] = pair
        counted = (owner[slot] == pair) & ~last[:-1]  # no pair spans two texts
        counts = np.bincount(slot[counted], minlength=len(owner))
        often = np.flatnonzero(counts >= least)
        often = often[np.argsort(counts[often], kind="stable")][-RULES_A_ROUND:]
        rank = np.zeros(len(owner), np.int32)
        rank[often] = np.arange(1, len(often) + 1)
        weight = np.zeros(len(pair) + 2, np.int32)
        weight[1:-1] = rank[slot] * counted
        at = np.flatnonzero((weight[1:-1] > 0) & (weight[1:-1] >= weight[:-2]) & (weight[1:-1] >= weight[2:]))
        # Neighbours among these are one pair over and over, as in "a a a a": every other one is replaced.
        place = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, place, 0))
        at = at[(place - run) % 2 == 0]
        met = np.bincount(weight[at + 1], minlength=len(often) + 1) >= least // 2
        at = at[met[weight[at + 1]]]
        made = owner[often[np.flatnonzero(met) - 1]]
        made = np.stack([made >> np.uint64(32), made & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
        lengths = np.concatenate([lengths, lengths[made[:, 0]] + lengths[made[:, 1]]])
        rules.append(made)
        symbols[at] = (n - 1 + np.cumsum(met))[weight[at + 1]]
        last[at] = last[at + 1]
        n += len(made)
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, last = symbols[keep], last[keep]
    begins = np.zeros(len(sizes) + 1, np.int64)
    begins[1:][sizes > 0] = np.flatnonzero(last) + 1
    np.maximum.accumulate(begins, out=begins)
    return Shard(keys.astype(np.int64), begins, symbols, np.concatenate(rules) if rules else np.empty((0, 2), np.uint32), lengths[vocabulary:], vocabulary)
