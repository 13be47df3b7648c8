"""Exact top-k search by inner product, in three phases with one uniform threshold.

The components of the vectors are dealt into sections, and a score is the sum of
its sections' scores.

1. Each block of vectors lists its best entries by each section's score. Their
   full scores give a cutoff for each query: k vectors are known to reach it.
2. Blocks get the cutoffs. A vector that reaches the cutoff must reach the
   cutoff's equal share in one section at least, so other entries are left out.
3. Only the entries that are left get their full scores, and the best k stay.

Queries and vectors meet in blocks of bounded size. Each block is sent once for
each block of the other side, so large blocks keep the copies few; a task takes
the queries of a block in slices to bound its memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from metricboard.llm.tables import limit_batches, read_table
from metricboard.session import materialize

SECTIONS = 4
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 4096
#: Queries whose scores with a block of vectors are held at a time.
SLICE_QUERIES = 512
_FOUND = "query_id long, vec_id long, score long"


def _blocks(vectors: DataFrame, rows: int, size: int, name: str) -> DataFrame:
    """Rows of (`name`_block, `name`): arrays of about `size` vectors."""
    number = F.pmod(F.xxhash64("id"), F.lit(rows // size + 1))
    return vectors.groupBy(number.alias(f"{name}_block")).agg(F.collect_list(F.struct("*")).alias(name))


def _matrix(column: pa.Array, row: int) -> tuple[np.ndarray, np.ndarray, pa.StructArray]:
    members = column[row].values
    ids = members.field("id").to_numpy()
    return ids, members.field("vector").flatten().to_numpy().reshape(len(ids), -1), members


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; doubles hold them up to 2^53."""
    largest = max(np.abs(queries).max(initial=0), 1) * max(np.abs(vectors).max(initial=0), 1) * max(vectors.shape[1], 1)
    if largest < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    exact = np.vectorize(int, otypes=[object])
    return np.clip(exact(queries) @ exact(vectors).T, -(2**63), 2**63 - 1).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        bound = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, level = np.flatnonzero(scores > bound), np.flatnonzero(scores == bound)
        return np.concatenate([above, level[np.argsort(ids[level])[: k - len(above)]]])
    return np.arange(len(scores))


def _phase(k: int, with_cutoffs: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                query_ids, queries, members = _matrix(batch.column("query"), row)
                ids, vectors, _ = _matrix(batch.column("vector"), row)
                sections = np.array_split(np.arange(vectors.shape[1]), min(SECTIONS, max(vectors.shape[1], 1)))
                found = []
                for q, query_id in enumerate(query_ids):
                    place = q % SLICE_QUERIES
                    if place == 0:
                        parts = [_products(queries[q : q + SLICE_QUERIES, s], vectors[:, s]) for s in sections]
                    other = ids != query_id
                    if with_cutoffs:
                        cutoff = members.field("cutoff")[q].as_py()
                        chosen = other if cutoff is None else other & np.any(
                            [p[place] * len(parts) >= cutoff for p in parts], axis=0)
                        chosen = np.flatnonzero(chosen)
                    else:
                        places = np.flatnonzero(other)
                        chosen = np.unique(np.concatenate([places[_best(p[place][places], ids[places], k)] for p in parts]))
                    scores = _products(queries[q : q + 1], vectors[chosen])[0]
                    best = _best(scores, ids[chosen], k)
                    found.append((np.full(len(best), query_id), ids[chosen][best], scores[best]))
                columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])
    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The `k` vectors with the highest inner product for each query, itself left out.

    Components must be whole numbers, as doubles. Returns (query_id, rank,
    vec_id, score) with ranks from 1 and ties to the smaller id; fewer rows if
    there are fewer vectors. Null ids and vectors, and vectors with a null, NaN
    or infinite component take no part. Rows with one id count once, with the
    least vector. Shorter vectors count as filled up with zeros. Scores beyond
    64 bits are cut to the range.
    """
    def clean(df: DataFrame) -> DataFrame:
        vector = F.col("vector")
        return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
                .where("id is not null and vector is not null and forall(vector, x -> x is not null and abs(x) < double('Infinity'))")
                .groupBy("id").agg(F.min(vector).alias("vector")))

    table, asked = materialize(clean(vectors)), materialize(clean(queries))
    rows, width = table.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_queries, query_width = asked.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, query_width or 0, 1)
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))).alias("vector")
    table, asked = table.select("id", filled), asked.select("id", filled)

    query_blocks = n_queries // BLOCK_QUERIES + 1
    spread = materialize(_blocks(table, rows, BLOCK_VECTORS, "vector"))
    vector_blocks = rows // BLOCK_VECTORS + 1
    sent = spread.withColumn("query_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def phase(wanted: DataFrame, with_cutoffs: bool) -> DataFrame:
        packed = _blocks(wanted, n_queries, BLOCK_QUERIES, "query").withColumn("vector_block", F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(vector_blocks - 1).cast("long"))))
        # Spark judges a side by its size before the blocks are repeated, and would gather all copies on the driver to broadcast them.
        pairs = limit_batches(packed.hint("merge").join(sent, ["query_block", "vector_block"])).select("query", "vector")
        found = pairs.mapInArrow(_phase(k, with_cutoffs), _FOUND)
        return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)

    cutoffs = phase(asked, False).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("cutoff"))
    return phase(asked.join(cutoffs, "id", "left"), True).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Five nearest vectors, in steps of 1/256, of every fiftieth embedding."""
    table = read_table(spark, location, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("embedding"),
        F.expr("forall(embedding, x -> x is not null and abs(x) < float('Infinity'))").alias("whole")).where("whole")
    return top_k(table, table.where("vec_id % 50 = 0"))
