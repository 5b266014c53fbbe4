"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are learnt by follow-the-regularised-leader with elastic-net penalties, which leaves
most of them at exactly zero; a temperature, fitted on rows kept apart, then calibrates the scores.
N-grams are hashed to a fixed number of features, so the model has the same size for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.texts import read_table

FEATURE_BITS = 15
FEATURES = 1 << FEATURE_BITS
ORDERS = (2, 3)
UNDETERMINED = "und"
AT_ONCE = 1 << 20
#: Term frequencies are small shares; in this unit they suit the penalties.
SHARE = 20.0


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The features of all character n-grams of the lower-cased texts, and the offsets of each text's.

    A text begins and ends with a mark, so even a single letter has n-grams.
    """
    lower = [f"\n{text.lower()}\n\n" for text in texts]
    offsets = np.cumsum([0, *map(len, lower)])
    codes = np.frombuffer("".join(lower).encode("utf-32-le", "replace"), np.uint32)
    found = np.empty((max(len(codes) - 2, 0), len(ORDERS)), np.uint16)
    for k, order in enumerate(ORDERS):
        mixed = np.full(len(found), order, np.uint32)
        for place in range(order):
            mixed = (mixed ^ codes[place : place + len(found)]) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
        found[:, k] = mixed >> np.uint32(32 - FEATURE_BITS)
    return found.ravel(), np.minimum(offsets * len(ORDERS), found.size)


def portions(texts: list[str]) -> Iterator[list[str]]:
    """The texts in runs of about AT_ONCE characters, which bounds the arrays made of them."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= AT_ONCE:
            yield run
            run, size = [], 0
    if run:
        yield run


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # features x languages, already times the inverse document frequency
    bias: np.ndarray
    temperature: float

    def probabilities(self, texts: list[str]) -> np.ndarray:
        parts = [np.empty((0, len(self.languages)))]
        for run in portions(texts):
            found, offsets = grams(run)
            sums = np.add.reduceat(self.weights[found], offsets[:-1], axis=0)
            logits = (sums / np.diff(offsets)[:, None] + self.bias) / self.temperature
            parts.append(softmax(logits))
        return np.concatenate(parts)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, steps: int = 15_000, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias of sparse rows (features, values) by FTRL-Proximal; every row is used equally often."""
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0) / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(42)
    for _ in range(-(-steps // max(len(rows), 1))):
        for k in order.permutation(len(rows)):
            at, value = np.append(rows[k][0], FEATURES), np.append(rows[k][1], 1.0)
            w = weights(at)
            error = softmax(value @ w)
            error[labels[k]] -= 1
            slope = value[:, None] * error
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / alpha * w
            n[at] += slope**2
    w = weights(slice(None))
    return w[:-1], w[-1]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss on rows that weights weren't learnt from."""
    if not len(labels):
        return 1.0
    tried = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def draw_sample(rows: DataFrame, counts: dict[str, int], rows_per_language: int) -> DataFrame:
    """About so many rows of each language; equal rows are drawn together and count once."""
    share = F.element_at(F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, rows_per_language / n)))), F.col("lang"))
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / (1 << 20)
    return rows.where(draw < share).distinct()


def train(labelled: DataFrame, rows_per_language: int = 600) -> LanguageModel | None:
    """A model from rows of doc_id, text and lang, or None if none has both a text and a language.

    Document frequencies come from all rows. Weights are learnt from a sample of about
    ``rows_per_language`` rows of each language, drawn by a hash of doc_id and text; a fifth of them
    only sets the temperature. Rows without doc_id take part like others.
    """
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = dict(sorted(tuple(r) for r in rows.groupBy("lang").count().collect()))
    if not counts:
        return None

    def frequencies(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, seen = np.zeros(FEATURES, np.int64), np.zeros(FEATURES, bool)
        for frame in frames:
            for run in portions(frame["text"].tolist()):
                found, offsets = grams(run)
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    seen[:] = False
                    seen[found[a:b]] = True
                    total += seen
        at = np.flatnonzero(total)
        yield pd.DataFrame({"feature": at, "n": total[at]})

    met = rows.select("text").mapInPandas(frequencies, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect()
    idf = np.zeros(FEATURES)
    for feature, n in met:
        idf[feature] = np.log((1 + sum(counts.values())) / (1 + n)) + 1

    drawn = draw_sample(rows, counts, rows_per_language).collect()
    sample = sorted(((r.doc_id, r.lang, r.text) for r in drawn), key=lambda r: (r[0] is None, r[0] or 0, *r[1:]))
    languages = list(counts)
    features, labels = [], np.array([languages.index(lang) for _, lang, _ in sample], int)
    for _, _, text in sample:
        at, n = np.unique(grams([text])[0], return_counts=True)
        features.append((at.astype(np.int64), SHARE * n / n.sum() * idf[at]))
    apart = np.arange(len(sample)) % 5 == 4
    learnt = np.flatnonzero(~apart)
    weights, bias = follow_the_leader([features[k] for k in learnt], labels[learnt], len(languages))
    logits = np.array([value @ weights[at] + bias for at, value in (features[k] for k in np.flatnonzero(apart))]).reshape(-1, len(languages))
    return LanguageModel(languages, (SHARE * weights * idf[:, None]).astype(np.float32), bias, fit_temperature(logits, labels[apart]))


def predicted(spark: SparkSession, model: LanguageModel | None, text: Column) -> Column:
    """The language of a text and its score, as a struct of lang and score.

    Null texts and texts without any letter are ``und`` with score 0, as is everything without a model.
    """
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return nothing
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        p = shared.value.probabilities(texts.fillna("").tolist())
        return pd.DataFrame({"lang": np.array(shared.value.languages, object)[p.argmax(1)], "score": p.max(1)})

    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), identify(text)).otherwise(nothing)


def held_out() -> Column:
    """A third of the documents, by a checksum of doc_id, from which no model learns."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, held_out, lang_pred and score for all ``documents``, learnt from those not held out."""
    documents = read_table(spark, base_dir, "documents")
    model = train(documents.where(~held_out()))
    found = documents.select("doc_id", held_out().alias("held_out"), predicted(spark, model, F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))
