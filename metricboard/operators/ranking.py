"""Ranking, top-k and paging within groups.

Bounded ranks (top-k, a page) use ``row_number`` over a window with a rank
filter, which Spark turns into a partial ``WindowGroupLimit`` before the
shuffle, so no task ever holds more than k rows per group and partition.

A full ranking of an unbounded group (every identity of a project) must not
land in one task. ``sequence_rank`` numbers rows from a range-partitioned,
sorted copy instead: each partition holds a slice of the order, and a small
table of per-partition counts gives every slice its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricboard.operators.joins import broadcast_if_small
from metricboard.session import materialize


def identity_order(count_col: str = "contributions") -> list[Column]:
    """Leaderboard order: count descending, then the identity ascending, NULLs last."""
    return [
        F.col(count_col).desc(),
        F.col("memberid").asc_nulls_last(),
        F.col("platform").asc_nulls_last(),
        F.col("username").asc_nulls_last(),
    ]


def ranked(df: DataFrame, by: Sequence[str], order: Sequence[Column],
           name: str = "row_number") -> DataFrame:
    """``row_number`` within each group of ``by`` (use with a rank filter)."""
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_k(df: DataFrame, k: int, by: Sequence[str], order: Sequence[Column],
          name: str = "row_number") -> DataFrame:
    """Rows ranked 1..k within each group."""
    if k < 1:
        raise ValueError("k must be at least 1")
    return ranked(df, by, order, name).where(F.col(name) <= F.lit(k))


def sequence_rank(df: DataFrame, by: Sequence[str], order: Sequence[Column],
                  name: str = "row_number", num_partitions: int | None = None,
                  kind: str = "int") -> DataFrame:
    """Full ``row_number`` within groups, without gathering a group in one task.

    ``kind`` is the type of the numbers; groups beyond two billion rows need ``long``.

    The frame is range-partitioned on (group, order) and sorted inside each
    partition, then checkpointed so that every later read sees exactly the
    same slices. A row's rank is its group's count in earlier partitions plus
    its position in its own partition; the positions come from
    ``monotonically_increasing_id``, which counts rows within a partition in
    stored order.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_last() for c in by] + list(order)
    sliced = materialize(df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys))
    pos = (
        sliced.withColumn("_slice", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() % F.lit(1 << 33))
    )
    group = list(by)
    stats = pos.groupBy(*group, "_slice").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    w = Window.partitionBy(*group).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1) if group else Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    stats = stats.select(*[F.col(c).alias(f"_s_{i}") for i, c in enumerate(group)],
                         F.col("_slice").alias("_s_slice"), "_first", "_before")
    join_keys = [F.col(c).eqNullSafe(F.col(f"_s_{i}")) for i, c in enumerate(group)]
    join_keys.append(F.col("_slice") == F.col("_s_slice"))
    out = pos.join(broadcast_if_small(stats, 1_000_000), join_keys, "inner")
    out = out.select(
        *df.columns,
        (F.col("_before") + (F.col("_pos") - F.col("_first")) + 1).cast(kind).alias(name),
    )
    return out
