"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricboard.operators.ranking import sequence_rank


def exact_medians(rows: DataFrame, by: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Median of ``value`` for each group of ``by``: the mean of the two middle values for an even number.

    NULL values don't count, and a group without others has no row. Values are
    numbered along a distributed sort, so no group is gathered in one task.
    Grouping columns must not be NULL.
    """
    known = rows.where(F.col(value).isNotNull()).select(*by, F.col(value).alias(name))
    placed = sequence_rank(known, by, [F.col(name).asc()], "_place", kind="long")
    sizes = placed.groupBy(*by).agg(F.count("*").alias("_n"))
    middle = placed.join(sizes, list(by)).where("_place in ((_n + 1) div 2, (_n + 2) div 2)")
    return middle.groupBy(*by).agg(F.avg(name).alias(name))
