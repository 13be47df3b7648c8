"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from metricboard.session import materialize


#: Edges, at 16 bytes each, up to which a pass runs in one partition.
SMALL_EDGES = 500_000


def _large_star(edges: DataFrame, small: bool) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    near = edges.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
    least = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return near.where("v > u").join(F.broadcast(least) if small else least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame, small: bool) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))
    return edges.join(F.broadcast(least) if small else least, "u").select(F.inline(moved)).where("u > v")


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Return (node, component) for each node that an edge joins to a smaller one.

    The component is the smallest node that can be reached; that node itself
    has no row. Edges with a null end and loops are left out. Each pass halves
    distances at least, so the number of passes grows with the logarithm of
    the longest path; every pass is checkpointed. Once few edges are left, a
    pass needs no shuffle: the files of many nearly empty partitions, written
    anew in each pass, would take far more disk than the edges.
    """
    edges = edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"),
                         (F.col(left).isNotNull() & F.col(right).isNotNull()).alias("whole"))
    state = materialize(edges.where("whole and u > v").select("u", "v").distinct())
    before = None
    while True:
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return state.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = mark
        small = mark[0] <= SMALL_EDGES
        if small:
            state = state.coalesce(1)
        state = materialize(_small_star(_large_star(state, small).distinct(), small).distinct())
