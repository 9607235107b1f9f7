"""Quality scores learned from preferences between documents (Bradley-Terry ranking).

A labelled good document is preferred to a labelled poor one. The model gives each document a
score that is linear in a few features of its text, and the chance that one is preferred to
another is the logistic function of their score difference; the weights minimise the logistic
loss over feature differences. The cut between good and poor is the quantile of the training
scores that leaves below it as many documents as are labelled poor.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clvforge.llm.tables import read_table

SYMBOLS = b"#*$%&|<>~^=_@{}[]\\"
DIGITS = b"0123456789"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# A score of at least this is good; the quantile cut is mapped to it.
GOOD_SCORE = 0.7
# Labelled documents the model is fitted on at most, chosen by a hash of doc_id.
TRAINING_DOCUMENTS = 20_000
PREFERENCES_PER_DOCUMENT = 8


def text_features(text: str | None) -> list[float]:
    """Shares between 0 and 1 that describe how a whole text is written."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * 7
    size, n = len(data), len(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    return [
        min(1.0, (size - len(data.translate(None, SYMBOLS))) / n),
        min(1.0, data.count(b"!") / n),
        (size - len(data.translate(None, CAPITALS))) / size,
        (size - len(data.translate(None, DIGITS))) / size,
        sum(map(operator.eq, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines),
        min(1.0, max(map(len, words)) / 500),
    ]


@dataclass(frozen=True)
class QualityRanker:
    """Weights of the features, the score at the cut, and how steeply scores turn into chances."""

    weights: tuple[float, ...]
    cut: float
    steepness: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Between 0 and 1, rising with the ranking score; the cut is at ``GOOD_SCORE``."""
        margin = self.steepness * (features @ np.array(self.weights) - self.cut)
        return 1 / (1 + np.exp(-np.clip(margin + math.log(GOOD_SCORE / (1 - GOOD_SCORE)), -30, 30)))


def preference_differences(features: np.ndarray, good: np.ndarray, per_document: int, seed: int) -> np.ndarray:
    """Feature differences good minus poor; every document takes part in ``per_document`` pairs or more."""
    rng = np.random.default_rng(seed)
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    first = np.concatenate([np.repeat(better, per_document), rng.choice(better, per_document * len(worse))])
    second = np.concatenate([rng.choice(worse, per_document * len(better)), np.repeat(worse, per_document)])
    return features[first] - features[second]


def fit_ranker(features: np.ndarray, good: np.ndarray, penalty: float = 1e-3, seed: int = 7) -> QualityRanker | None:
    """The ranker for labelled feature rows, or None unless both labels occur."""
    if good.all() or not good.any():
        return None
    differences = preference_differences(features, good, PREFERENCES_PER_DOCUMENT, seed)
    weights = np.zeros(features.shape[1])
    for _ in range(50):  # Newton's method on a convex loss
        wrong = 1 / (1 + np.exp(np.clip(differences @ weights, -30, 30)))
        slope = penalty * weights - differences.T @ wrong / len(differences)
        curve = (differences * (wrong * (1 - wrong))[:, None]).T @ differences / len(differences)
        step = np.linalg.solve(curve + penalty * np.eye(len(weights)), slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    scores = np.sort(features @ weights)
    cut = float(np.quantile(scores, min(1.0, ((~good).sum() - 0.5) / (len(scores) - 1))))
    return QualityRanker(tuple(weights.tolist()), cut, 4 / max(1e-9, float(scores[-1] - cut)))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by checksum of the id, that never teach the ranker."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_ranker(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> QualityRanker | None:
    """A ranker fitted on at most ``most`` labelled documents outside the held-out quarter."""
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = known.select("doc_id", "quality").distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"quality": batch["quality"], "features": [text_features(t) for t in batch["text"]]})

    # The chosen rows are two numbers each and bounded in number, so they can go to every task.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
    rows = labelled.mapInPandas(each, "quality int, features array<double>").toPandas()
    if rows.empty:
        return None
    return fit_ranker(np.array(rows["features"].tolist()), rows["quality"].to_numpy() == 1)


def quality_score(text: Column, ranker: QualityRanker | None) -> Column:
    """Score of a whole text; 1 for every text when there was nothing to learn from."""
    if ranker is None:
        return F.lit(1.0)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(ranker.score(np.array([text_features(t) for t in texts]).reshape(len(texts), -1)))

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, quality 1 or 0) teaches the ranker; rows with nulls there are ignored,
    and without both labels every text scores 1. A null text counts as empty. Empty texts have
    no poor trait and score like clean prose. Equal texts score the same, repeated rows stay,
    a null doc_id is not held out, and other columns are ignored.
    """
    scored = docs.select("doc_id", quality_score(F.col("text"), train_ranker(docs, labels)).alias("score"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
