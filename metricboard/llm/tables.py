"""Reading the text tables and settings shared by the operators that use Arrow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

#: A batch handed to Python holds about this much, however long single texts are.
BATCH_BYTES = 16 * 1024 * 1024


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def limit_batches(df: DataFrame) -> DataFrame:
    """Bound Arrow batches by bytes in the session of `df`, which is returned unchanged."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


#: Array elements, at eight bytes each, up to which a side is sent to every executor.
SMALL_ELEMENTS = 4_000_000
SMALL_ROWS = 500_000


def small_side(large: DataFrame, side: DataFrame, on: list[str], how: str, arrays: str) -> DataFrame:
    """Join a materialized `side`, by broadcast if its measured size is small and by shuffle otherwise.

    `arrays` names the array column that makes up most of its size.
    """
    rows, elements = side.agg(F.count("*"), F.sum(F.size(arrays))).first()
    if rows <= SMALL_ROWS and (elements or 0) <= SMALL_ELEMENTS:
        side = F.broadcast(side)
    return large.join(side, on, how)
