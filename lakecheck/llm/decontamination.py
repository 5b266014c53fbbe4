"""Benchmark decontamination that also catches questions asked again with other numbers or names.

Texts become templates: numbers, units and names turn into typed placeholders. Windows of five
words are hashed and joined with those of the benchmark. A capital at the start of a sentence may be
that of a name or not, so windows with one have both forms. Along each alignment of a text with an
item, a value of the item has to stand for one value of the text throughout; where "Ann" is "Bo" in
one place and "Cy" in another, the alignment is chance. A text that has 80 % of an item's windows
contains the item.

A name of several words counts as one word, so "New York" can become "Rome"; numbers may be written
in words. Items that are short, or have few words besides names and numbers, keep all their words apart. They are
also compared word for word, since they have no window to spare; items under five words are one
window of their own size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.texts import read_table

WINDOW = 5
SHARE = 0.8
#: Items of fewer words have under five windows, so a single one that is missed hides them.
SHORT = WINDOW + 4
#: Windows with fewer words of their own say nothing about an item.
LEAST_WORDS = 2
#: Slots of the filter that spares most windows of the corpus the join. It has this size for any benchmark.
FILTER_BITS = 22

UNITS = set(
    "mm cm m km in inch inches ft foot feet yd yard yards mi mile miles mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons tonne tonnes ml cl l litre litres liter "
    "liters gallon gallons s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years cent cents dollar dollars euro euros percent degree degrees mph kmh "
    "w kw mw v volt volts watt watts j joule joules n newton newtons pa hz khz mhz ghz $ € £ % °c °f".split()
)
NUMBER_WORDS = set(
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen "
    "twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen".split()
)
NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*(?:e[+-]?\d+)?(%|[a-z°]{0,3})")
EDGES = ".,;:!?\"'()[]{}«»„“”‘’¿¡…"

# The kind of a word in the low three bits of its code.
PLAIN, NUMBERED, UNIT, CAPITAL, ENDS = 0, 1, 2, 3, 4
PLACEHOLDERS = np.array([0, 11, 23, 37], np.uint64)
FACTORS = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(WINDOW)], np.uint64)


class WordCodes(dict):
    """The code of each word: a hash of its plain form, its kind, and whether a sentence ends with it."""

    def __missing__(self, word: str) -> int:
        if len(self) > 1_000_000:
            self.clear()
        bare = word.strip(EDGES)
        plain = bare.lower()
        number = NUMBER.fullmatch(plain) or NUMBER_WORDS.issuperset(plain.split("-"))
        kind = UNIT if plain in UNITS else NUMBERED if number else CAPITAL if bare[:1].isupper() and not bare[1:2].isupper() else PLAIN
        ends = ENDS if word.rstrip("\"')»”’")[-1:] in (".", "!", "?", ":") else 0
        self[word] = code = xxhash.xxh64_intdigest(plain) & ~7 | kind | ends
        return code


def coded(words: list[str], codes: WordCodes) -> np.ndarray:
    return np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))


def names_as_words(words: list[str], code: np.ndarray, codes: WordCodes) -> tuple[list[str], np.ndarray]:
    """The words and their codes, with capitalised ones that follow each other inside a sentence or list entry put together."""
    name = (code & np.uint64(3)) == CAPITAL
    joined = name[1:] & name[:-1] & ((code[:-1] & np.uint64(ENDS)) == 0)
    for k in np.flatnonzero(joined).tolist():
        joined[k] = words[k][-1] not in ",;)"
    if not joined.any():
        return words, code
    runs = np.flatnonzero(np.diff(np.concatenate([[False], joined, [False]]).astype(np.int8))).reshape(-1, 2).tolist()
    code, named, done = code.copy(), [], 0
    for first, last in runs:
        together = " ".join(words[first : last + 1])
        code[first] = codes[together]
        named += words[done:first]
        named.append(together)
        done = last + 1
    return named + words[done:], code[np.concatenate([[True], ~joined])]


def item_words(words: list[str], codes: WordCodes) -> tuple[list[str], np.ndarray, bool]:
    """The words that an item is compared by, their codes, and whether its names are put together."""
    apart = coded(words, codes)
    named, code = names_as_words(words, apart, codes)
    if len(named) >= SHORT:
        _, _, telling, _ = next(template_windows(code, WINDOW, False))
        if telling.sum() >= SHORT - WINDOW + 1:
            return named, code, True
    return words, apart, False


def template_windows(code: np.ndarray, size: int, verbatim: bool, named: bool = False) -> Iterator[tuple[bool, np.ndarray, np.ndarray, np.ndarray]]:
    """(guessed, hash of each window of ``size`` words, whether it tells, slots).

    A capital inside a sentence makes a name. In the guessed form, one at the start of a sentence does
    too; only windows with such a word have that form. A window tells if it has words enough. The
    verbatim form, which comes last, has no slots and tells where the first one does; if that is
    nowhere, any word of its own will do, and without such a word every window tells. Windows of words
    with names put together (``named``) never have the hash of others.
    """
    kind = (code & np.uint64(3)).astype(np.int64)
    starts = np.concatenate([[True], (code[:-1] & np.uint64(ENDS)) > 0]) & (kind == CAPITAL)
    n = len(code) - size + 1
    ordinary = np.where(starts, PLAIN, kind)
    own = in_windows(ordinary == PLAIN, size)
    forms = [(False, ordinary)] + [(True, kind)] * bool(starts.any()) + [(False, np.zeros_like(kind))] * verbatim
    for place, (guessed, kinds) in enumerate(forms):
        slot = kinds != PLAIN
        value = np.where(slot, PLACEHOLDERS[kinds], code & ~np.uint64(7))
        hashed = np.full(n, 0 if named else size, np.uint64)
        for k in range(size):
            hashed = (hashed ^ value[k : k + n]) * FACTORS[k]
            hashed ^= hashed >> np.uint64(31)
        telling = in_windows(~slot, size) >= min(LEAST_WORDS, size)
        if guessed:
            telling &= in_windows(starts, size) > 0
        elif place:
            enough = own >= min(LEAST_WORDS, size)
            telling = enough if enough.any() else own > 0 if own.any() else np.ones(n, bool)
        yield guessed, hashed.view(np.int64), telling, slot


def in_windows(marked: np.ndarray, size: int) -> np.ndarray:
    """How many of the marked words each window has."""
    met = np.concatenate([[0], np.cumsum(marked)])
    return met[size:] - met[:-size]


def window_batch(key: str, made: list[tuple]) -> pa.RecordBatch:
    """The rows of :func:`template_rows` from (key, n_words, places, guessed, hashes, values) of each form of a text."""
    sizes = [len(places) for _, _, places, _, _, _ in made]
    each = lambda k, dtype: np.repeat(np.array([x[k] for x in made], dtype), sizes)
    whole = lambda k, dtype: np.concatenate([np.empty(0, dtype), *(x[k].ravel() for x in made)]).astype(dtype)
    values = pa.ListArray.from_arrays(np.arange(0, WINDOW * sum(sizes) + 1, WINDOW, dtype=np.int32), whole(5, np.int64))
    columns = [each(0, np.int64), each(1, np.int32), whole(2, np.int32), each(3, bool), whole(4, np.int64)]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), values], names=[key, "n_words", "place", "guessed", "hash", "values"])


def template_rows(texts: DataFrame, key: str, wanted: np.ndarray | None = None, short: frozenset[int] = frozenset()) -> DataFrame:
    """key, n_words, place, guessed, hash and values of every telling template window, or of those the filter lets pass.

    Without a filter the texts are items. With one they have windows of five words, names put
    together, and windows of the sizes in ``short`` with all words apart, those also verbatim. ``n_words`` is under
    ``SHORT`` for items whose words are all apart.

    ``values`` holds the code of the word in each slot of the window, and 0 for words of its own and up to ``WINDOW``.
    """
    shared = None if wanted is None else texts.sparkSession.sparkContext.broadcast(wanted)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            made = []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = text.as_py().split()
                if not words:
                    continue
                if shared is None:
                    compared, code, named = item_words(words, codes)
                    forms = [(compared, code, min(WINDOW, len(compared)), named)]
                else:
                    apart = coded(words, codes)
                    forms = [(*names_as_words(words, apart, codes), WINDOW, True), *((words, apart, size, False) for size in short)]
                for compared, code, size, named in forms:
                    if len(compared) < size:
                        continue
                    n_words = len(compared) if named else min(len(compared), SHORT - 1)
                    for guessed, hashed, telling, slot in template_windows(code, size, not named, named):
                        if shared is not None:
                            telling = (telling | (not slot.any())) & shared.value[hashed & ((1 << FILTER_BITS) - 1)]
                        at = np.flatnonzero(telling)
                        if len(at):
                            values = np.zeros((len(at), WINDOW), np.int64)
                            values[:, :size] = np.where(slot, code & ~np.uint64(7), np.uint64(0)).view(np.int64)[at[:, None] + np.arange(size)]
                            made.append((name, n_words, at, guessed, hashed[at], values))
            yield window_batch(key, made)

    rows = texts.select(F.col(key).cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(windows, f"{key} long, n_words int, place int, guessed boolean, hash long, values array<long>")


@dataclass
class Windows:
    """Template windows of one text, as arrays of the same length."""

    place: np.ndarray
    guessed: np.ndarray
    hash: np.ndarray
    values: np.ndarray

    @classmethod
    def from_cell(cls, cell: pa.ListScalar) -> Windows:
        rows = cell.values
        place, guessed, hashed, values = (rows.field(k) for k in range(4))
        return cls(place.to_numpy(), guessed.to_numpy(zero_copy_only=False), hashed.to_numpy(), values.flatten().to_numpy().reshape(-1, WINDOW))


def repeated_firsts(keys: np.ndarray, width: int) -> np.ndarray:
    """The ``a`` that stand with several ``b`` among keys ``a * width + b``."""
    firsts = np.unique(keys) // width
    return np.unique(firsts[1:][firsts[1:] == firsts[:-1]])


def places_found(item: Windows, text: Windows, shifts_at_once: int = 4096) -> int:
    """How many places of the item the text has in alignments that give each of its values one value.

    Alignments are looked at in blocks, so memory stays bounded where both repeat their windows, and only
    until every place that can be found is.
    """
    most = len(np.unique(item.place[np.isin(item.hash, text.hash)]))
    met = np.zeros(int(item.place.max()) + 1, bool)
    hashes, known = np.unique(text.hash, return_inverse=True)
    reach = int(text.place.max()) + 1
    order = np.argsort(known * reach + text.place, kind="stable")
    ordered = (known * reach + text.place)[order]
    at = np.minimum(np.searchsorted(hashes, item.hash), len(hashes) - 1)
    used = np.flatnonzero(hashes[at] == item.hash)
    own, own_id = np.unique(item.values, return_inverse=True)
    other, other_id = np.unique(text.values, return_inverse=True)
    own_id, other_id = own_id.reshape(-1, WINDOW), other_id.reshape(-1, WINDOW)
    for first in range(int(text.place.min()) - len(met) + 1, reach, shifts_at_once):
        low = np.clip(first + item.place[used], 0, reach)
        high = np.clip(first + shifts_at_once + item.place[used], 0, reach)
        begin, end = np.searchsorted(ordered, at[used] * reach + low), np.searchsorted(ordered, at[used] * reach + high)
        n = end - begin
        if not n.any():
            continue
        i = np.repeat(used, n)
        t = order[np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())]
        shift = text.place[t] - item.place[i] - first
        guessed = item.guessed[i] | text.guessed[t]
        value = shift[:, None].astype(np.int64) * len(own) + own_id[i]
        pair = value * len(other) + other_id[t]
        chance = repeated_firsts(pair[~guessed], len(other)) // len(own)
        kept = ~np.isin(shift, chance)
        # A guessed name that stands for several values was no name, so its guessed windows don't count.
        kept[guessed] &= ~np.isin(value[guessed], repeated_firsts(pair, len(other))).any(axis=1)
        met[item.place[i[kept]]] = True
        if met.sum() == most:
            break
    return int(met.sum())


def find_leaks(documents: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """doc_id, item_id and the share of the item's windows found, for every document that contains an item.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text; other columns are ignored.
    Null and empty texts are in no result. Repeated
    documents or items give the same rows once. Rows without an id are left out.

    A window of a text meets an item once, however often the item repeats it. Only texts with windows
    enough for the share are aligned, each with the item as a whole.
    """
    items = template_rows(benchmark.where("item_id is not null"), "item_id").distinct()
    slots = items.select(F.col("hash").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).alias("slot")).distinct().toPandas()["slot"]
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[slots.to_numpy(np.int64)] = True

    short = frozenset(min(WINDOW, r.n_words) for r in items.where(F.col("n_words") < SHORT).select("n_words").distinct().collect())

    found = template_rows(documents.where("doc_id is not null"), "doc_id", wanted, short)
    window = F.struct("place", "guessed", "hash", "values")
    whole = items.groupBy("item_id").agg(F.count_distinct("place").alias("n_windows"), F.collect_list(window).alias("item_windows"))
    known = items.groupBy("item_id", "hash").agg(F.count_distinct("place").alias("n_places"))
    met = found.join(known, "hash").groupBy("doc_id", "item_id").agg(F.sum("n_places").alias("most"), F.collect_list(window).alias("windows"))
    candidates = met.join(whole, "item_id").where(F.col("most") >= share * F.col("n_windows"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [places_found(Windows.from_cell(a), Windows.from_cell(b)) for a, b in zip(batch["item_windows"], batch["windows"])]
            shares = np.array(n, np.float64) / batch["n_windows"].to_numpy()
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["item_id"], pa.array(shares)], names=["doc_id", "item_id", "share"])

    aligned = candidates.select("doc_id", "item_id", "n_windows", "item_windows", "windows").mapInArrow(align, "doc_id long, item_id long, share double")
    return aligned.where(F.col("share") >= share)


def document_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` that contain items of ``benchmark``."""
    return find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
