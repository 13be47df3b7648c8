"""Document quality learned from preference pairs.

A Bradley-Terry model gives each document a strength, here a linear function of
surface features of its text. Each pair of a preferred and a rejected document
says that the first is stronger; logistic loss on the difference of their
features fits the weights. The strength at a quantile of the training documents
then becomes the threshold between keeping and rejecting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from metricboard.llm.tables import limit_batches, read_table
from metricboard.llm.training_rows import in_fold, labelled_sample

#: Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 10_000
PAIRS = 100_000
#: Scores from here on mean that a document is kept.
THRESHOLD = 0.3

_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>@^~=+_/\\{}[]", b".,;:!?'\"()-", b"\n")
_CLASS_OF = np.zeros(256, np.uint8)
for _number, _members in enumerate(_CLASSES, 1):
    _CLASS_OF[list(_members)] = _number


def features(text: str | None) -> np.ndarray:
    """Shares of character classes and of repeated words, word length and text length."""
    raw = (text or "").encode()
    words = raw.split()
    n = max(len(words), 1)
    shares = np.bincount(_CLASS_OF[np.frombuffer(raw, np.uint8)], minlength=len(_CLASSES) + 1)[1:] / max(len(raw), 1)
    stutter = sum(map(eq, words, words[1:])) / n
    single = sum(len(w) == 1 for w in words) / n
    return np.array([*shares, stutter, single, len(set(words)) / n, len(raw) / n / 10, np.log1p(len(words)) / 10])


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    cut: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; exactly THRESHOLD at the cut."""
        strength = np.clip(rows @ self.weights - self.cut, -30, 30)
        return 1 / (1 + (1 - THRESHOLD) / THRESHOLD * np.exp(-strength))


def fit_pairs(rows: np.ndarray, labels: np.ndarray, pairs: int = PAIRS, penalty: float = 1e-3) -> QualityModel:
    """Fit strengths to random pairs of a document labelled 1 and one labelled 0.

    The cut is the quantile of the strengths that errs least on the labels. If
    one label is missing there are no pairs, and every document is kept.
    """
    good, bad = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    if not len(good) or not len(bad):
        return QualityModel(np.zeros(rows.shape[1] if rows.ndim == 2 else len(features(""))), -1.0)
    rng = np.random.default_rng(7)
    scale = rows.std(0) + 1e-6
    difference = (rows[rng.choice(good, pairs)] - rows[rng.choice(bad, pairs)]) / scale
    weights = np.zeros(rows.shape[1])
    for _ in range(25):  # Newton's method
        p = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
        gradient = difference.T @ p / pairs - penalty * weights
        curvature = (difference * (p * (1 - p))[:, None]).T @ difference / pairs + penalty * np.eye(len(weights))
        weights += np.linalg.solve(curvature, gradient)
    strength = rows @ (weights / scale)
    order = np.argsort(strength)
    wrong = np.concatenate([[0], np.cumsum(np.where(labels[order] == 1, 1, -1))])  # if the first k are rejected
    best = np.flatnonzero(wrong == wrong.min())
    quantile = best[len(best) // 2] / len(order)
    return QualityModel(weights / scale, float(np.quantile(strength, quantile, method="midpoint")))


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [features(t.as_py()) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column("label")], ["x", "label"])


def fit_quality(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn from `labels` (doc_id, quality) on a bounded sample; 1 marks the preferred documents."""
    sample = limit_batches(labelled_sample(documents, labels, "quality", training_rows))
    table = sample.mapInArrow(_featured, "x array<double>, label int").toArrow()
    rows = table["x"].combine_chunks().flatten().to_numpy().reshape(len(table), -1) if len(table) else np.empty((0, len(features(""))))
    order = np.lexsort([*rows.T, table["label"].to_numpy()]) if len(table) else []  # the order of tasks must not matter
    return fit_pairs(rows[order], table["label"].to_numpy()[order])


def score_quality(documents: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col`, `score` and `predicted` (1 from THRESHOLD on) of each row; only the text decides."""
    source = limit_batches(documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = model.score(np.stack([features(t.as_py()) for t in batch.column("text")]))
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores)], ["id", "score"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(score, f"id {kind}, score double").select(
        F.col("id").alias(id_col), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_preferred(documents: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text scores THRESHOLD or more."""
    at = documents.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = model.score(np.stack([features(t.as_py()) for t in batch.column(at)]))
                yield batch.filter(pa.array(scores >= THRESHOLD))

    return limit_batches(documents).mapInArrow(keep, documents.schema)


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Quality of every document, learned from four of five folds of the labels."""
    documents, held_out = read_table(spark, location, "documents"), in_fold("doc_id", 5, 0)
    model = fit_quality(documents, read_table(spark, location, "labels").where(~held_out))
    return score_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
