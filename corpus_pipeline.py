"""From raw documents to training tokens, in five stages.

Each stage takes all documents that the one before has left and writes Parquet,
so a run that loses executors only repeats work of its current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from metricboard.llm.byte_pairs import default_ranks_path, encode_texts
from metricboard.llm.line_dedup import remove_repeated_lines
from metricboard.llm.near_duplicates import near_duplicates
from metricboard.llm.quality_ranking import fit_quality, keep_preferred
from metricboard.llm.source_mix import mixed_documents
from metricboard.llm.tables import SMALL_ROWS, read_table
from metricboard.operators.joins import broadcast_if_small
from metricboard.session import materialize, scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return keep_preferred(docs, fit_quality(docs, read_table(spark, location, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop lines that earlier lines repeat, and documents of which nothing is left."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    left = remove_repeated_lines(docs, carried=others).where(r"n_removed = 0 or text rlike '[^\\x20\\x09-\\x0D]'")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def _later_copies(texts: DataFrame) -> DataFrame:
    """Ids of the documents that a near duplicate with a lesser id stands for."""
    copies = materialize(near_duplicates(texts).where("not kept").select("doc_id").distinct())
    return broadcast_if_small(copies, SMALL_ROWS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep the document with the least id of each near-duplicate group. Rows that share this id all stay.

    Of a near copy, only the lines that differ have come this far. So documents are first compared by the
    whole texts that they had before lines were removed, or by their own if the folder doesn't have them.
    Those that stay are compared by the texts that they have now: some are only alike without the lines
    that they shared with others.
    """
    ids = docs.select("doc_id").distinct()
    whole = read_table(spark, location, "documents").select("doc_id", "text")
    compared = whole.join(broadcast_if_small(ids, SMALL_ROWS), "doc_id", "left_semi")
    others = ids.join(whole.select("doc_id"), "doc_id", "left_anti")
    if not others.isEmpty():
        compared = compared.unionByName(docs.select("doc_id", "text").join(others, "doc_id", "left_semi"))
    left = docs.join(_later_copies(compared), "doc_id", "left_anti")
    return left.join(_later_copies(left), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Take words from the sources by target weight; a document comes once for each round that takes from it."""
    mixed = mixed_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Token ids of each text and the text that they decode to."""
    return encode_texts(docs, default_ranks_path(), decoded=True).select(
        "doc_id", "n_tokens", "token_ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the documents in a folder; stage results go to the shared scratch folder."""
    docs, folder = read_table(spark, location, "documents"), scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, location).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
