"""Text quality by ordinal regression on graded ratings.

A cumulative-link model gives every text one score, the sum of weights shared by all grades, and
ordered thresholds between the grades: P(grade >= k) = logistic(score - threshold k). Features are
hashed runs of letters, digits or signs, each counted once a text. So "***" after any word, a word
in capitals or a word said again are features that texts with otherwise new words share.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.texts import read_table

FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
AT_ONCE = 1 << 20
#: A feature of fewer texts of the sample gets no weight: it would only tell these texts apart.
LEAST_TEXTS = 6
LETTER, DIGIT, SIGN, SPACE = 1, 2, 3, 0
STEP = np.uint64(0x9E3779B97F4A7C15)
UNSTEP = np.uint64(pow(int(STEP), -1, 1 << 64))

_KIND = np.full(256, SIGN, np.uint8)
_KIND[[*b" \t\n\v\f\r"]] = SPACE
_KIND[[*range(48, 58)]] = DIGIT
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = LETTER


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature), once for each feature of a text."""
    raw = [text.encode("utf-8", "replace") + b"\n" for text in texts]
    data = np.frombuffer(b"".join(raw), np.uint8)
    ends = np.cumsum([*map(len, raw)])
    kind = _KIND[data]
    starts = np.flatnonzero(np.concatenate([[True], kind[1:] != kind[:-1]]))
    stops = np.append(starts[1:], len(data))
    upper = (data >= 65) & (data <= 90)
    power = np.full(len(data) + 1, STEP)
    power[0] = 1
    power, back = np.multiply.accumulate(power), np.multiply.accumulate(np.where(np.arange(len(data) + 1), UNSTEP, np.uint64(1)))
    scan = np.concatenate([[np.uint64(0)], np.cumsum((data + np.where(upper, 32, 0).astype(np.uint64) + np.uint64(1)) * power[:-1])])
    state = (scan[stops] - scan[starts]) * back[starts]
    capitals = np.concatenate([[0], np.cumsum(upper)])
    used = kind[starts] != SPACE
    state, starts, stops = state[used], starts[used], stops[used]
    shouted = (stops - starts > 1) & (capitals[stops] - capitals[starts] == stops - starts)
    again = np.concatenate([[False], state[1:] == state[:-1]]) & (_KIND[data[starts]] == LETTER)
    owner = np.searchsorted(ends, starts, "right")
    hashed = ((state ^ (state >> np.uint64(32))) * STEP >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    # Features 0 and 1: a word in capitals, and a word said twice in a row.
    pairs = np.unique(np.concatenate([owner * FEATURES + np.maximum(hashed, 2), owner[shouted] * FEATURES, owner[again] * FEATURES + 1]))
    return pairs // FEATURES, pairs % FEATURES


@dataclass
class QualityModel:
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one below each grade but the lowest

    def tails(self, texts: list[str]) -> np.ndarray:
        """P(grade >= k) for each text and each k from 1."""
        scores, run, size = [np.empty(0)], [], 0
        for k, text in enumerate(texts, 1):
            run.append(text)
            size += len(text)
            if size >= AT_ONCE or k == len(texts):
                owner, feature = features(run)
                scores.append(np.bincount(owner, self.weights[feature], len(run)))
                run, size = [], 0
        return logistic(np.concatenate(scores)[:, None] - self.thresholds)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def learn(texts: list[str], grades: np.ndarray, levels: int, steps: int = 60_000, alpha: float = 5.0, l1: float = 5.0, l2: float = 0.1) -> QualityModel:
    """Ascent of the likelihood, one text at a time; thresholds stay in order.

    Each weight follows the sum of its slopes and stays at zero until that exceeds ``l1``, so the
    many words of good and bad texts alike add nothing to the score of a long text.
    """
    rows = [features([text])[1] for text in texts]
    shared = np.bincount(np.concatenate(rows), minlength=FEATURES) >= LEAST_TEXTS
    rows = [at[shared[at]] for at in rows]
    total, seen = np.zeros(FEATURES), np.zeros(FEATURES)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return np.sign(total[at]) * np.maximum(np.abs(total[at]) - l1, 0) / ((1 + np.sqrt(seen[at])) / alpha + l2)

    thresholds, order = np.arange(levels - 1) - (levels - 2) / 2, np.random.default_rng(42)
    for turn in range(-(-steps // len(rows))):
        for k in order.permutation(len(rows)):
            at, grade = rows[k], grades[k]
            now = weights(at)
            edges = np.concatenate([[1.0], logistic(now.sum() - thresholds), [0.0]])
            reached, passed = edges[grade], edges[grade + 1]  # P(>= grade), P(> grade)
            slope = 1 - reached - passed
            total[at] += slope + (np.sqrt(seen[at] + slope**2) - np.sqrt(seen[at])) / alpha * now
            seen[at] += slope**2
            likely, pace = max(reached - passed, 1e-6), 0.1 / (1 + turn / 4)
            if grade:
                thresholds[grade - 1] -= pace * min(reached * (1 - reached) / likely, 1)
            if grade < levels - 1:
                thresholds[grade] += pace * min(passed * (1 - passed) / likely, 1)
            np.maximum.accumulate(thresholds, out=thresholds)
    return QualityModel(weights(slice(None)).astype(np.float32), thresholds)


def train(rated: DataFrame, levels: int = 3, sample_rows: int = 10_000) -> QualityModel | None:
    """A model from rows of doc_id, text and grade (0 to ``levels`` - 1), or None without any.

    It learns from about ``sample_rows`` rows at most, drawn by a hash of doc_id.
    """
    rows = rated.where("text is not null and grade is not null").select("doc_id", "text", "grade")
    n = rows.count()
    if not n:
        return None
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    sample = sorted((r.doc_id, r.grade, r.text) for r in rows.where(draw < min(1.0, sample_rows / n)).collect())
    return learn([r[2] for r in sample], np.array([r[1] for r in sample], int), levels) if sample else None


def graded(spark: SparkSession, model: QualityModel | None, text: Column) -> Column:
    """The expected grade of a text and P(grade is the highest), as a struct of grade and top.

    Null texts count as empty ones. Both are null without a model.
    """
    if model is None:
        return F.struct(F.lit(None).cast("double").alias("grade"), F.lit(None).cast("double").alias("top"))
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("grade double, top double")
    def grade(texts: pd.Series) -> pd.DataFrame:
        tails = shared.value.tails(texts.fillna("").tolist())
        return pd.DataFrame({"grade": tails.sum(1), "top": tails[:, -1]})

    return grade(text)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected grade of all ``documents`` and whether to select them.

    ``labels`` gives the ratings: 0 toxic, 1 of low quality, 2 good. A document is selected if it is
    more likely good than not.
    """
    documents, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    model = train(documents.select("doc_id", "text").join(labels.select("doc_id", grade.alias("grade")), "doc_id"))
    found = documents.select("doc_id", graded(spark, model, F.col("text")).alias("p"))
    return found.select("doc_id", F.col("p.grade").alias("expected_grade"), F.col("p.top").alias("p_good"), (F.col("p.top") >= 0.5).alias("selected"))
