"""Removal of word passages that an earlier document holds, too.

A window is a run of consecutive words. Every window has an anchor, the least
hash of the short runs inside it, so equal windows have equal anchors, and
neighbouring windows mostly share theirs: about one anchor comes on twenty words.

1. Each task counts the anchors of its documents in a count-min sketch; the
   sketches are added up cell by cell. Estimates are never too low.
2. Only windows whose anchor is estimated to be in several documents are hashed
   and grouped exactly, so a false estimate costs time and never changes results.

Sketch cells stay in DataFrames, so the sketch can be as wide as the input asks
for and no machine has to hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from metricboard.llm.tables import limit_batches, read_table, small_side
from metricboard.llm.words import WordHashes, mixed, window_hashes, window_minima
from metricboard.session import materialize

#: Cells in each of the two rows of the sketch, for each anchor expected at most.
CELLS_PER_ANCHOR = 4
#: Words in the short runs that anchors are taken from.
ANCHOR_WORDS = 8
_HALF = np.uint64(32)


def _anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """The anchor of each window."""
    run = min(ANCHOR_WORDS, width)
    return window_minima(mixed(window_hashes(hashes, run)), width - run + 1)


def _words(text: pa.StringScalar) -> list[bytes]:
    return (text.as_py() or "").encode().split()


def _list_anchors(width: int):
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [np.unique(_anchors(hashes.of(_words(t)), width)).view(np.int64) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("version"), pa.array(found, pa.list_(pa.int64()))],
                ["id", "version", "anchors"])
    return anchors


def _hash_windows(width: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for k in range(batch.num_rows):
                own = hashes.of(_words(batch.column("text")[k]))
                wanted = batch.column("anchors")[k].values.to_numpy().view(np.uint64)
                starts = np.flatnonzero(np.isin(_anchors(own, width), wanted))
                first = window_hashes(own, width)[starts].view(np.int64)
                second = (window_hashes(mixed(own + np.uint64(1)), width)[starts] >> _HALF).astype(np.int64)
                place = starts + (batch.column("version")[k].as_py() << 32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(first), pa.array(second), pa.repeat(batch.column("id")[k], len(starts)), pa.array(place)],
                    ["hash", "check", "id", "place"])
    return windows


def _cut(width: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for k in range(batch.num_rows):
                words = _words(batch.column("text")[k])
                total.append(len(words))
                gone = 0
                if batch.column("first")[k].is_valid:
                    keep = np.ones(len(words), bool)
                    for a, b in zip(batch.column("first")[k].values.to_numpy(),
                                    batch.column("last")[k].values.to_numpy(), strict=True):
                        keep[a : b + width] = False
                    gone = len(words) - int(keep.sum())
                    words = [words[i] for i in np.flatnonzero(keep)]
                removed.append(gone)
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["id", "n_words", "n_removed", "kept_text"])
    return cut


def _repeated_anchors(listed: DataFrame, expected: int) -> DataFrame:
    """(id, version, anchors): anchors that the sketch estimates to be in several documents."""
    cells = 1 << max(10, (CELLS_PER_ANCHOR * expected).bit_length())
    rows = listed.select("id", "version", F.explode("anchors").alias("anchor")).select(
        "*", F.col("anchor").bitwiseAND(cells - 1).alias("cell_a"),
        (F.xxhash64("anchor").bitwiseAND(cells - 1) + cells).alias("cell_b"))
    sketch = rows.select(F.explode(F.array("cell_a", "cell_b")).alias("cell")).groupBy("cell").count().where("count > 1")
    full = materialize(sketch.select("cell"))
    for name in ("cell_a", "cell_b"):
        rows = rows.join(full.select(F.col("cell").alias(name)), name).drop(name)
    return rows.groupBy("id", "version").agg(F.collect_list("anchor").alias("anchors"))


def remove_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             width: int = 50) -> DataFrame:
    """Remove each word covered by a window that also starts in a document with a smaller id.

    Windows of `width` words are judged on the input, not on what is left.
    Returns one row for each input row: `id_col`, `n_words`, `n_removed` and
    `kept_text`, the kept words joined by single spaces. A null text has no
    words. Rows with the same id don't affect each other, and a row without an
    id neither loses words nor makes others lose any. Other columns of the
    input aren't read. Ids are integers.
    """
    source = limit_batches(documents.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
        F.coalesce(F.xxhash64(text_col).bitwiseAND(0x7FFFFFFF), F.lit(0)).alias("version")))
    listed = materialize(source.where("id is not null").mapInArrow(
        _list_anchors(width), "id long, version long, anchors array<long>").where("size(anchors) > 0"))
    expected = listed.agg(F.sum(F.size("anchors"))).first()[0] or 0
    wanted = materialize(_repeated_anchors(listed, expected))
    windows = small_side(source, wanted, ["id", "version"], "inner", "anchors").select(
        "id", "version", "text", "anchors").mapInArrow(
        _hash_windows(width), "hash long, check long, id long, place long")
    first = windows.groupBy("hash", "check").agg(F.min("id").alias("earliest"), F.max("id").alias("latest"))
    late = windows.join(first.where("earliest < latest"), ["hash", "check"]).where("id > earliest")
    starts = F.array_sort(F.collect_set(F.col("place").bitwiseAND(0xFFFFFFFF)))
    runs = late.groupBy("id", F.shiftright("place", 32).alias("version")).agg(starts.alias("s")).select(
        "id", "version",
        F.expr("filter(s, (x, i) -> i = 0 or s[i - 1] < x - 1)").alias("first"),
        F.expr("filter(s, (x, i) -> i = size(s) - 1 or s[i + 1] > x + 1)").alias("last"))
    marked = small_side(source, materialize(runs), ["id", "version"], "left", "first")
    return marked.select("id", "text", "first", "last").mapInArrow(
        _cut(width), "id long, n_words long, n_removed long, kept_text string",
    ).withColumnRenamed("id", id_col)


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """What is left of each document without passages of 50 words that earlier documents hold."""
    cut = remove_repeated_passages(read_table(spark, location, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
