"""Hard negatives for contrastive training, mined by a secondary sort.

For each anchor, the rows of its own label with the highest scores are its
positives. A positive's hard negatives are rows of other labels that score
nearly as high, but no higher.

1. Every task scores its share of the vectors against a group of anchors and
   keeps the best rows of the anchor's label; the best of all tasks are the positives.
2. A second pass keeps, for each positive, the best rows of other labels within its
   window of scores. What a task leaves out has enough better rows in the same task.
3. Scores are packed into keys of (anchor, descending score, id), which Spark deals
   out by anchor and sorts. One pass over the sorted keys opens a window at each
   positive and emits negatives as they come, so no anchor's rows are held in memory.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from metricboard.llm.tables import limit_batches
from metricboard.session import materialize

POSITIVES, NEGATIVES = 5, 5
#: A negative has at least this share of the positive's score.
LEAST_SHARE = Fraction(4, 5)
#: Numbers in the vectors of the anchors that all tasks get at once, at eight bytes each.
GROUP_NUMBERS = 4_000_000
#: Scores that a task computes at once.
BLOCK_SCORES = 4_000_000
_LEAST, _GREATEST = -(2**63), 2**63 - 1

_PAIRS = "anchor long, id long, score long"
_RESULT = StructType([StructField(name, LongType()) for name in (
    "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")])
_KEY = ">QQBQ"


def products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact inner products of the whole-number rows of both; beyond 64 bits they are cut to the range."""
    largest = np.abs(one).max(initial=1) * np.abs(other).max(initial=1) * max(one.shape[1], 1)
    if largest < 2**53:  # doubles hold all sums
        return (one @ other.T).astype(np.int64)
    exact = np.vectorize(int, otypes=[object])
    return np.clip(exact(one) @ exact(other).T, _LEAST, _GREATEST).astype(np.int64)


class BestRows:
    """The k best (score, id) of each slot among all that were added; ties go to the smaller id."""

    def __init__(self, slots: int, k: int) -> None:
        self.k, self.slot, self.score, self.id = k, *(np.empty(0, np.int64) for _ in range(3))
        self.least = np.full(slots, _LEAST)  # a new row needs this score

    def add(self, slot: np.ndarray, score: np.ndarray, id_: np.ndarray) -> None:
        slot, score, id_ = (np.concatenate(c) for c in ((self.slot, slot), (self.score, score), (self.id, id_)))
        order = np.lexsort((id_, ~score, slot))  # ~ turns the order around, without overflow
        slot = slot[order]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        kept = order[place < self.k]
        self.slot, self.score, self.id = slot[place < self.k], score[kept], id_[kept]
        full = place == self.k - 1
        self.least[slot[full]] = score[order[full]]


def _scored(batches: Iterator[pa.RecordBatch], anchors: dict) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(anchor rows, scores, ids, same label) for blocks of anchors and vectors; an anchor never meets itself."""
    for batch in batches:
        ids, width = batch.column("id").to_numpy(), anchors["vectors"].shape[1]
        vectors = batch.column("vector").flatten().to_numpy().reshape(len(ids), width)
        labels = np.array(batch.column("label").to_pylist(), dtype=object)
        size = max(1, BLOCK_SCORES // max(len(ids), 1))
        for first in range(0, len(anchors["ids"]), size):
            rows = np.arange(first, min(first + size, len(anchors["ids"])))
            same = (anchors["labels"][rows, None] == labels[None, :]).astype(np.int8)
            same[anchors["ids"][rows, None] == ids[None, :]] = -1
            yield rows, products(anchors["vectors"][rows], vectors), ids, same


def _best_positives(shared, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = shared.value
        best = BestRows(len(anchors["ids"]), k)
        for rows, scores, ids, same in _scored(batches, anchors):
            row, column = np.nonzero((same == 1) & (scores >= best.least[rows, None]))
            best.add(rows[row], scores[row, column], ids[column])
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors["ids"][best.slot]), pa.array(best.id), pa.array(best.score)], ["anchor", "id", "score"])
    return search


def _best_negatives(shared, k: int):
    """Rows of other labels in any window of their anchor; `highest` and `lowest` bound the windows."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = shared.value
        highest, lowest = anchors["highest"], anchors["lowest"]
        windows = [BestRows(len(anchors["ids"]), k) for _ in range(highest.shape[1])]
        for rows, scores, ids, same in _scored(batches, anchors):
            for n, best in enumerate(windows):
                least = np.maximum(best.least[rows], lowest[rows, n])[:, None]
                row, column = np.nonzero((scores >= least) & (scores <= highest[rows, n, None]) & (same == 0))
                best.add(rows[row], scores[row, column], ids[column])
        found = np.unique(np.concatenate([np.stack([b.slot, b.id, b.score], 1) for b in windows]), axis=0) if windows else np.empty((0, 3), np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors["ids"][found[:, 0]]), pa.array(found[:, 1]), pa.array(found[:, 2])], ["anchor", "id", "score"])
    return search


def packed(anchor: int, score: int, negative: bool, id_: int) -> bytes:
    """Bytes that sort by anchor, falling score, positives first, and id."""
    return struct.pack(_KEY, anchor + 2**63, 2**63 - 1 - score, negative, id_ + 2**63)


def _hardest(k: int, share: Fraction):
    """Negatives of each positive, from sorted keys of whole anchors."""
    def emit(keys: Iterator[tuple[bytes, None]]) -> Iterator[tuple]:
        current, windows = None, []  # [positive id, its score, negatives so far]
        for key, _ in keys:
            anchor, score, negative, id_ = struct.unpack(_KEY, key)
            anchor, score, id_ = anchor - 2**63, 2**63 - 1 - score, id_ - 2**63
            if anchor != current:
                current, windows = anchor, []
            if not negative:
                windows.append([id_, score, 0])
                continue
            windows = [w for w in windows if w[2] < k and score * share.denominator >= w[1] * share.numerator]
            for window in windows:
                window[2] += 1
                yield anchor, window[0], window[2], id_, window[1], score
    return emit


def _vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(id, label, vector) of the rows that take part, each id once."""
    clean = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                        F.col(vector_col).cast("array<double>").alias("vector"))
    whole = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return clean.where(F.col("id").isNotNull() & F.col("label").isNotNull() & whole).groupBy("id").agg(
        F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_share: Fraction = LEAST_SHARE) -> DataFrame:
    """Mine the hard negatives of each anchor's positives.

    `is_anchor` is a condition on the column `id`. The score of a row is its inner
    product with the anchor; components must be whole numbers. An anchor's positives are
    the `positives` other rows of its label with the highest scores. Each gets up to
    `negatives` rows of other labels whose score is at most the positive's and at least
    `least_share` of it, highest first. Ties go to the smaller id.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).
    Rows with a null id, label or vector, or with a null, NaN or infinite component, take no
    part. Rows with one id count once, with the least label and vector. Shorter vectors count
    as filled up with zeros. Scores beyond 64 bits are cut to the range. Other columns aren't read.
    """
    spark = rows.sparkSession
    clean = materialize(_vectors(rows, id_col, vector_col, label_col))
    width = max(clean.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))).alias("vector")
    # As many shares as cores: each task streams over its share, however large it is.
    table = materialize(clean.select("id", "label", filled).repartition(spark.sparkContext.defaultParallelism, "id"))
    anchors = materialize(table.where(is_anchor))
    groups = anchors.count() * width // GROUP_NUMBERS + 1
    limit_batches(table)
    found = []
    for group in range(groups):
        chosen = anchors.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).orderBy("id").toArrow()
        if chosen.num_rows:
            found.append(_group_candidates(table, chosen, width, positives, negatives, least_share))
    if not found:
        return spark.createDataFrame([], _RESULT)
    keys = reduce(DataFrame.unionByName, found).rdd.map(lambda r: (packed(r.anchor, r.score, r.negative, r.id), None))
    # The first eight bytes of a key are its anchor.
    in_order = keys.repartitionAndSortWithinPartitions(
        int(spark.conf.get("spark.sql.shuffle.partitions")), lambda key: zlib.crc32(key[:8]))
    return spark.createDataFrame(in_order.mapPartitions(_hardest(negatives, least_share)), _RESULT)


def _group_candidates(table: DataFrame, chosen: pa.Table, width: int, positives: int, negatives: int, share: Fraction) -> DataFrame:
    """(anchor, id, score, negative): positives and possible negatives of one group of anchors."""
    context = table.sparkSession.sparkContext
    ids = chosen.column("id").to_numpy()
    anchors = {"ids": ids, "labels": np.array(chosen.column("label").to_pylist(), dtype=object),
               "vectors": chosen.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), width)}
    shared = context.broadcast(anchors)
    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    top = materialize(table.mapInArrow(_best_positives(shared, positives), _PAIRS)
                      .withColumn("n", F.row_number().over(best)).where(F.col("n") <= positives))
    highest, lowest = np.full((len(ids), positives), _LEAST), np.full((len(ids), positives), _GREATEST)
    for anchor, score, n in top.select("anchor", "score", "n").collect():  # a few for each anchor of the group
        at = np.searchsorted(ids, anchor)
        highest[at, n - 1], lowest[at, n - 1] = score, -(-score * share.numerator // share.denominator)
    windows = context.broadcast(anchors | {"highest": highest, "lowest": lowest})
    near = materialize(table.mapInArrow(_best_negatives(windows, negatives), _PAIRS))
    shared.unpersist(), windows.unpersist()
    return top.select("anchor", "id", "score", F.lit(False).alias("negative")).unionByName(near.withColumn("negative", F.lit(True)))


def in_steps(vector_col: str, steps: int = 256) -> Column:
    """Components as whole numbers of 1/`steps`, rounded down; NaN and infinite ones stay what they are."""
    scaled = lambda x: x.cast("double") * steps
    return F.transform(vector_col, lambda x: F.when(F.abs(scaled(x)) < 2.0**53, F.floor(scaled(x)).cast("double")).otherwise(scaled(x)))


def hundredth_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth embedding."""
    return hard_negatives(embeddings.withColumn("embedding", in_steps("embedding")), F.col("id") % 100 == 0)
