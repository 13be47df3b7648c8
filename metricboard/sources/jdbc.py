"""Reading and writing tables of a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict | None = None) -> None:
    """Append to (or overwrite) a database table; each partition writes in parallel."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, split_on: str, slices: int,
              properties: dict | None = None) -> DataFrame:
    """Read a table in ``slices`` parallel range slices of a numeric column.

    The column's bounds are read first, so the slices cover every row once.
    """
    props = properties or {}
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({split_on}) AS lo, MAX({split_on}) AS hi FROM {table}) b",
        properties=props).first()
    if bounds is None or bounds.lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=split_on, lowerBound=int(bounds.lo),
                           upperBound=int(bounds.hi) + 1, numPartitions=slices,
                           properties=props)
