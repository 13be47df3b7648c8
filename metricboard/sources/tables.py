"""Reading the activity log, its dimensions and the control tables.

Tables are Parquet datasets named ``<location>/<name>.parquet`` (a file or a
directory of files). Each is read with its declared schema; a file that lacks
a declared column or stores it with another type is rejected before any data
is processed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from metricboard.sources import schemas


class SchemaMismatch(ValueError):
    """A source does not carry the declared columns and types."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def check_schema(found: StructType, declared: StructType, name: str) -> None:
    """Fail when a declared column is missing or has another type."""
    by_name = {f.name.lower(): f for f in found.fields}
    problems = []
    for field in declared.fields:
        got = by_name.get(field.name.lower())
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got.dataType != field.dataType:
            problems.append(
                f"column {field.name} is {got.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, location: str, name: str,
               schema: StructType | None = None, validate: bool = True) -> DataFrame:
    """Read one table with its declared schema.

    Validation reads only a Parquet footer (no data), then the scan is declared
    with the schema so Catalyst can prune columns and push filters.
    """
    declared = schema if schema is not None else schemas.TABLES[name]
    path = table_path(location, name)
    if validate:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


@dataclass(frozen=True)
class Sources:
    """The fact table and the two dimensions the leaderboards join."""

    activities: DataFrame
    members: DataFrame
    projects: DataFrame


def load_sources(spark: SparkSession, location: str) -> Sources:
    return Sources(
        activities=read_table(spark, location, "activities"),
        members=read_table(spark, location, "mv_members"),
        projects=read_table(spark, location, "mv_subprojects"),
    )
