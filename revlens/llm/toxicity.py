"""Toxic documents by a character n-gram classifier with naive Bayes features.

Every n-gram that a lower-cased text holds is a feature. Its value is the log
ratio of how often toxic and other training documents hold it, so that telling
n-grams weigh most from the start. Logistic regression then learns one factor
for each of the most telling n-grams. The fit uses a bounded sample of the
labelled documents and runs in one task; scoring runs over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


LENGTHS = (3, 4, 5)
BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS
#: Labelled documents that the fit reads at most.
TRAINING_ROWS = 20_000
#: N-grams that get a weight.
FEATURES = 4_096
THRESHOLD = 0.3
PENALTY = 1e-3
STEPS = 200

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(64 - BUCKET_BITS)


def ngrams(text: str) -> np.ndarray:
    """The bucket of every character n-gram of a text, with a space at both ends."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = codes.astype(np.uint64) + np.uint64(1)
    found = []
    total = np.zeros(len(codes), np.uint64)
    for length in range(1, max(LENGTHS) + 1):
        count = len(codes) - length + 1
        if count < 1:
            break
        total = total[:count] * _BASE + codes[length - 1 :]
        if length in LENGTHS:
            found.append((total * _SPREAD >> _SHIFT).astype(np.int32))
    return np.concatenate(found) if found else np.zeros(0, np.int32)


def fit(texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """The weight of every bucket, followed by the intercept."""
    weights = np.zeros(BUCKETS + 1)
    positives = int(toxic.sum())
    weights[-1] = np.log((positives + 0.5) / (len(texts) - positives + 0.5))
    if not 0 < positives < len(texts):
        return weights
    held = np.zeros((2, BUCKETS), np.int32)
    for text, label in zip(texts, toxic):
        held[int(label)][ngrams(text)] += 1  # once for each n-gram, however often it occurs
    shares = (held[1] + 1) / (positives + 2), (held[0] + 1) / (len(texts) - positives + 2)
    ratios = np.log(shares[0] / shares[1])
    telling = np.abs(ratios) * np.sqrt(held.sum(axis=0))
    chosen = np.sort(np.argpartition(-telling, FEATURES)[:FEATURES])
    place = np.full(BUCKETS, -1, np.int32)
    place[chosen] = np.arange(FEATURES)
    rows, columns = [], []
    for row, text in enumerate(texts):
        present = np.unique(place[ngrams(text)])
        present = present[present >= 0]
        rows.append(np.full(len(present), row, np.int32))
        columns.append(present)
    factors, intercept = _logistic(
        np.concatenate(rows), np.concatenate(columns), ratios[chosen], toxic.astype(float), weights[-1]
    )
    weights[chosen] = factors * ratios[chosen]
    weights[-1] = intercept
    return weights


def _logistic(rows, columns, scale, labels, intercept) -> tuple[np.ndarray, float]:
    """Penalised logistic regression on the cells (row, column), by Adam on all rows."""
    values = scale[columns]
    weights = np.zeros(len(scale) + 1)
    weights[-1] = intercept
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        margins = np.bincount(rows, values * weights[columns], len(labels)) + weights[-1]
        errors = (sigmoid(margins) - labels) / len(labels)
        slope = np.append(np.bincount(columns, values * errors[rows], len(scale)), errors.sum())
        slope[:-1] += PENALTY * weights[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        move = first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights -= 0.02 * move
    return weights[:-1], float(weights[-1])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def score(text: str, weights: np.ndarray) -> float:
    """Probability, from 0 to 1, that a text is toxic."""
    present = ngrams(text)
    present = np.unique(present[weights[present] != 0])
    return float(sigmoid(weights[present].sum() + weights[-1]))


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> np.ndarray:
    """Fit on the texts of at most ``TRAINING_ROWS`` labelled ids, drawn by a hash of the id.

    Null texts count as empty; null labels are left out. Without both kinds of
    labels all texts get the same score.
    """
    drawn = (
        labels.where(F.col(label_column).isNotNull())
        .select(F.col(id_column).alias("labelled"), F.col(label_column).cast("int").alias("label"))
        .orderBy(F.xxhash64("labelled"), "labelled")
        .limit(TRAINING_ROWS)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(drawn), F.col("id") == F.col("labelled")).select("text", "label")

    def fit_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            texts += batch.column("text").to_pylist()
            labels += batch.column("label").to_pylist()
        weights = fit(texts, np.array(labels, np.int8)).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()])], ["weights"])

    model = sample.repartition(1).mapInArrow(fit_one, "weights binary").first()
    return np.frombuffer(model["weights"], np.float32) if model else fit([], np.zeros(0, np.int8))


def toxicity_of(text: F.Column, weights: np.ndarray) -> F.Column:
    """The probability, from 0 to 1, that each text is toxic; null counts as empty."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([score(text or "", weights) for text in texts], dtype="float64")

    return scores(text)


def score_toxicity(
    docs: DataFrame, weights: np.ndarray, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The id, ``score`` and ``predicted`` (1 from ``THRESHOLD`` on) of every row.

    Only the text decides. Other columns are ignored.
    """
    scored = docs.select(id_column, toxicity_of(F.col(text_column), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
