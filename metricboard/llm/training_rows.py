"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """True for ids whose CRC-32, taken of the id as text, leaves `fold` modulo `folds`."""
    return F.crc32(F.col(id_col).cast("string")) % folds == fold


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(text, label) of at most `rows` labelled documents, picked by a hash of the id.

    Null labels and ids don't count. The picked labels are few, so they are
    broadcast and the documents are read without a shuffle.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"))
    picked = known.orderBy(F.xxhash64("id"), "id", "label").limit(rows)
    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.join(F.broadcast(picked), "id").select("text", "label")
