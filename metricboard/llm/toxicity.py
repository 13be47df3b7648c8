"""Toxicity scores from a factorization machine over hashed terms.

Each term has a weight and a short vector. A text's logit is the sum of its
terms' weights plus the inner products of all pairs of their vectors, so a pair
can mean more than its parts, such as an insult next to the mention of a group.
Terms are words and the beginnings of words, which catches inflected forms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from metricboard.llm.tables import limit_batches, read_table
from metricboard.llm.training_rows import in_fold, labelled_sample
from metricboard.llm.words import REMEMBERED_WORDS

#: Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 10_000
BUCKETS = 1 << 18
FACTORS = 4
#: Lengths in bytes of the beginnings that count as terms.
STEMS = (4, 5, 6)
THRESHOLD = 0.3
_MARKS = b".,;:!?\"'()[]*#"


class Terms(dict):
    """Buckets of a word and its beginnings, remembered between texts."""

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        bare = word.strip(_MARKS)
        parts = {bare, *(b"^" + bare[:n] for n in STEMS if len(bare) >= n)} if bare else ()
        buckets = self[word] = tuple(xxhash.xxh3_64_intdigest(p) % BUCKETS for p in parts)
        return buckets

    def of(self, text: str | None) -> np.ndarray:
        """Sorted distinct buckets of a text."""
        found: set[int] = set().union(*map(self.__getitem__, set((text or "").lower().encode().split())))
        return np.sort(np.fromiter(found, np.int32, len(found)))


@dataclass(frozen=True)
class ToxicityModel:
    """`place` maps a bucket to its row of weights and vectors; row 0 stands for terms that don't count."""

    place: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def score(self, terms: np.ndarray) -> float:
        rows = self.place[terms]
        rows = rows[rows > 0]
        own = self.vectors[rows]
        pairs = 0.5 * ((own.sum(0) ** 2).sum() - (own**2).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[rows].sum() + pairs, -30, 30))))


def fit_terms(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 30, rate: float = 0.1,
              penalty: float = 2e-4) -> ToxicityModel:
    """Fit by AdaGrad on terms that come in three texts at least and go with either label more than chance has it."""
    share = float(np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3))
    sizes = np.array([len(t) for t in texts], np.int64)
    flat = np.concatenate(texts) if len(texts) else np.empty(0, np.int32)
    count = np.bincount(flat, minlength=BUCKETS)
    toxic = np.bincount(flat, np.repeat(labels, sizes).astype(float), minlength=BUCKETS)
    known = (count >= 3) & (np.abs(toxic - share * count) > 1.5 * np.sqrt(share * (1 - share) * count))
    place = np.where(known, np.cumsum(known), 0).astype(np.int32)
    n = int(known.sum()) + 1
    rng = np.random.default_rng(11)
    table = np.concatenate([np.zeros((n, 1)), rng.normal(0, 0.01, (n, FACTORS))], axis=1)
    squares, bias, bias_square = np.full((n, 1 + FACTORS), 1e-2), float(np.log(share / (1 - share))), 1e-2
    rows = [place[t] for t in texts]
    rows = [r[r > 0] for r in rows]
    for _ in range(epochs if n > 1 else 0):
        order = rng.permutation(len(rows))
        for batch in np.array_split(order, max(1, len(order) // 256)):
            lengths = np.array([len(rows[k]) for k in batch])
            terms, text = np.concatenate([rows[k] for k in batch]), np.repeat(np.arange(len(batch)), lengths)
            own = table[terms]
            total = np.stack([np.bincount(text, own[:, f], minlength=len(batch)) for f in range(1 + FACTORS)], axis=1)
            alone = np.bincount(text, (own[:, 1:] ** 2).sum(1), minlength=len(batch))
            logit = bias + total[:, 0] + 0.5 * ((total[:, 1:] ** 2).sum(1) - alone)
            error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[batch]
            slope = error[text][:, None] * np.concatenate([np.ones((len(terms), 1)), total[text, 1:] - own[:, 1:]], axis=1)
            used, at = np.unique(terms, return_inverse=True)
            step = np.stack([np.bincount(at, slope[:, f], minlength=len(used)) for f in range(1 + FACTORS)], axis=1) / len(batch)
            step += penalty * table[used]
            squares[used] += step**2
            table[used] -= rate * step / np.sqrt(squares[used])
            bias_square += error.mean() ** 2
            bias -= rate * error.mean() / np.sqrt(bias_square)
    return ToxicityModel(place, table[:, 0].copy(), table[:, 1:].copy(), bias)


def _termed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    terms = Terms()
    for batch in batches:
        rows = [terms.of(t.as_py()) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.int32())), batch.column("label")], ["terms", "label"])


def fit_toxicity(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from `labels` (doc_id, toxic) on a bounded sample."""
    sample = limit_batches(labelled_sample(documents, labels, "toxic", training_rows))
    table = sample.mapInArrow(_termed, "terms array<int>, label int").toArrow()
    rows = [(t.values.to_numpy(), label) for t, label in zip(
        (x for chunk in table["terms"].chunks for x in chunk), table["label"].to_pylist(), strict=True)]
    rows.sort(key=lambda row: (row[1], row[0].tobytes()))  # the order of tasks must not matter
    return fit_terms([r[0] for r in rows], np.array([r[1] for r in rows], float))


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col`, `score` and `predicted` (1 from THRESHOLD on) of each row; only the text decides."""
    source = limit_batches(documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Terms()
        for batch in batches:
            scores = [shared.value.score(terms.of(t.as_py())) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())], ["id", "score"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(score, f"id {kind}, score double").select(
        F.col("id").alias(id_col), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of every document, learned from three of four folds of the labels."""
    documents, held_out = read_table(spark, location, "documents"), in_fold("doc_id", 4, 2)
    model = fit_toxicity(documents, read_table(spark, location, "labels").where(~held_out))
    return score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
