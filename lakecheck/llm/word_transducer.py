"""A tokenizer compiled, on demand, into a deterministic transducer over the bytes of texts.

The state of the transducer is the part of the current word read so far. Reading a byte maps the
state ``h`` to ``h * R + byte`` (mod 2**64), so the map of any chunk is again of that form, maps
compose associatively, and one prefix scan (a cumulative sum after scaling by powers of R) gives
the states of all words of a block at once. Leaving a word emits its tokens. That last transition
is annotated the first time a state is met, by asking the tokenizer itself for the word.

A word is a run of other characters with the one space before it; other white space forms words of
its own. No token of a tokenizer that splits at white space spans two such words.

Annotations live in a table of fixed size, where a new state takes the place of an old one, so
memory stays bounded however many words there are. States are 64-bit values: two different words
share one with a chance of about 1 in 10**7 for ten million distinct words. R is drawn anew by each
process, and words of more than ``LONGEST`` bytes have no state but go to the tokenizer each time, so no
text can be made up whose words are taken for others (long words can be made to meet for every R).
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable

import numpy as np

#: Powers of a number that is 5 modulo 8 repeat as late as they can.
STEP = secrets.randbits(64) & ~7 | 5
UNSTEP = pow(STEP, -1, 1 << 64)
MIX = np.uint64(0xD6E8FEB86659FD93)
LONGEST = 256

#: Gives the token ids of each word, or None where the tokens depend on what stands around the word.
Emit = Callable[[list[str]], Iterable[list[int] | None]]


def word_starts(data: np.ndarray, texts: np.ndarray, more: bool) -> np.ndarray:
    """Where words start in ``data``; ``texts`` are the starts of texts in it.

    ``more`` says that data goes on after the last byte, whose successor is unknown then: no word
    is said to start there.
    """
    white = (data == 32) | ((data >= 9) & (data <= 13))
    before, after = np.empty_like(white), np.empty_like(white)
    before[0], before[1:] = True, white[:-1]
    after[-1], after[:-1] = True, white[1:]
    after[texts[texts > 0] - 1] = True
    last = white & ~after
    starts = last | (white & ~before)
    word = ~white & before
    word[1:] &= ~(last[:-1] & (data[:-1] == 32))
    starts |= word
    if more:
        starts[-1] = False
    starts[texts] = True
    starts[0] = True
    return np.flatnonzero(starts)


class WordTransducer:
    def __init__(self, emit: Emit, slot_bits: int = 20, pool: int = 1 << 23, block: int = 1 << 20):
        self.emit, self.block, self.shift = emit, block, np.uint64(64 - slot_bits)
        self.states = np.zeros(1 << slot_bits, np.uint64)
        self.first = np.zeros(1 << slot_bits, np.int64)
        self.count = np.zeros(1 << slot_bits, np.int32)
        self.pool, self.used = np.zeros(pool, np.uint32), 0
        self.powers = self.inverse = np.ones(1, np.uint64)

    def _scale(self, n: int) -> None:
        if len(self.powers) <= n:
            steps = np.full(n + 1, STEP, np.uint64)
            steps[0] = 1
            self.powers = np.multiply.accumulate(steps)
            steps[1:] = UNSTEP
            self.inverse = np.multiply.accumulate(steps)

    def _read(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(count, first place in the pool) of each word's tokens; count -1: they depend on the context."""
        self._scale(len(data))
        scan = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.powers[: len(data)], out=scan[1:])
        ends = np.append(starts[1:], len(data))
        state = (scan[ends] - scan[starts]) * self.inverse[starts]
        state ^= state >> np.uint64(32)
        state *= MIX
        slot = (state >> self.shift).astype(np.int64)
        count, first = self.count[slot], self.first[slot]
        long = ends - starts > LONGEST
        state[long] = np.flatnonzero(long)  # tells them apart here; they are not stored
        new = np.flatnonzero((self.states[slot] != state) | long)
        if len(new):
            _, one, which = np.unique(state[new], return_index=True, return_inverse=True)
            raw, at = data.tobytes(), new[one]
            words = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            ids = list(self.emit(words))
            counts = np.array([-1 if x is None else len(x) for x in ids], np.int32)
            flat = np.array([i for x in ids if x for i in x], np.uint32)
            if self.used + len(flat) > len(self.pool):
                self.pool = np.concatenate([self.pool[: self.used], np.empty(len(flat) + len(self.pool) // 4, np.uint32)])
            self.pool[self.used : self.used + len(flat)] = flat
            firsts = self.used + np.cumsum(np.maximum(counts, 0)) - np.maximum(counts, 0)
            self.used += len(flat)
            kept = ~long[at]
            place = slot[at[kept]]
            self.states[place], self.count[place], self.first[place] = state[at[kept]], counts[kept], firsts[kept]
            count[new], first[new] = counts[which], firsts[which]
        return count, first

    def blocks(self, data: np.ndarray, offsets: np.ndarray):
        """(word starts, token counts, first places) of consecutive blocks, which are cut between words.

        Tokens stand in ``pool`` until the next block is asked for.
        """
        begin, size = 0, self.block
        while begin < len(data):
            if self.used > len(self.pool) * 3 // 4:
                self.states[:], self.used = 0, 0
            end = min(begin + size, len(data))
            texts = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, end)] - begin
            starts = word_starts(data[begin:end], texts, end < len(data))
            if end < len(data):
                if len(starts) == 1:
                    size *= 2  # a word longer than the block
                    continue
                end, starts = begin + int(starts[-1]), starts[:-1]
            yield begin + starts, *self._read(data[begin:end], starts)
            begin, size = end, self.block

    def tokens(self, count: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The token ids of words, end to end."""
        count = np.maximum(count, 0)
        return self.pool[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
