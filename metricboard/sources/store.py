"""The snapshot store: leaderboard tables kept as partitioned Parquet.

Each snapshot table is a folder ``<root>/<table>``. ``rows`` holds Parquet files,
partitioned by ``metric_name`` and ``time_range`` under the version that wrote them.
``versions`` holds a small list for each version: the partitions of the table and the
version that wrote each. Readers follow the newest list.

A change writes the partitions it touches as files of a new version, beside the old
ones, and then the new list, a single small file. A change that stops at any point
thus leaves the table as it was, and one that is done shows at once. No file is
ever replaced or removed, so frames that were read before a change stay valid.

Rows carry the envelope (context, calculation time and rank) and the metric's result
columns. Besides result rows (``row_number >= 1``) a table holds one *cell record*
per computed cell (``row_number = 0``), written in the same partition and the
same version as the cell's rows. It records that the cell was computed, also
when its result was empty, and when. Readers see result rows only.
"""

from __future__ import annotations

import json
import time
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    YearMonthIntervalType,
)

from metricboard.functions.columns import wall_clock
from metricboard.operators.joins import MAX_BROADCAST_ROWS, has_at_most
from metricboard.sources import schemas

PARTITION_COLUMNS = ("metric_name", "time_range")
CELL_KEY = ("metric_name", "time_range", "project_slug", "date_from", "date_to")
ENVELOPE_COLUMNS = tuple(f.name for f in schemas.ENVELOPE.fields)
RECORD_RANK = 0
#: A partition, by metric name and range, the version that wrote its files, and the table's schema.
VERSION_LIST = "metric_name string, time_range string, written bigint, schema string"


class UnsupportedType(TypeError):
    """A result column has a type the store does not keep."""


def stored_type(dtype: DataType, guess: bool = False) -> DataType:
    """Stored type of a result column: integers widen to bigint, floats to double,
    timestamps to timestamp without zone; text, booleans, dates, decimals and
    intervals are kept. Arrays, maps and structs only pass with ``guess``."""
    if isinstance(dtype, (ByteType, ShortType, IntegerType, LongType)):
        return LongType()
    if isinstance(dtype, (FloatType, DoubleType)):
        return DoubleType()
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return TimestampNTZType()
    if isinstance(dtype, (StringType, BooleanType, DateType, DecimalType, DayTimeIntervalType,
                          YearMonthIntervalType)):
        return dtype
    if isinstance(dtype, (ArrayType, MapType, StructType)) and guess:
        return dtype
    raise UnsupportedType(f"cannot store type {dtype.simpleString()}")


def normalize_schema(result: StructType, guess: bool = False) -> StructType:
    """Envelope columns, then the result's columns with their stored types.

    Column order is kept; two names equal ignoring case are an error.
    """
    seen: set[str] = set()
    fields = list(schemas.ENVELOPE.fields)
    for f in fields:
        seen.add(f.name.lower())
    for f in result.fields:
        low = f.name.lower()
        if low in seen:
            raise ValueError(f"duplicate column name {f.name!r}")
        seen.add(low)
        fields.append(StructField(f.name, stored_type(f.dataType, guess), True))
    return StructType(fields)


def normalize(df: DataFrame, guess: bool = False) -> DataFrame:
    """Cast a result to its stored types (the envelope is left as it is)."""
    target = normalize_schema(
        StructType([f for f in df.schema.fields if f.name not in ENVELOPE_COLUMNS]), guess)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])


def _hint(df: DataFrame, small: bool) -> DataFrame:
    """Broadcast a side whose row count was checked (``small``)."""
    return F.broadcast(df) if small else df


def _is_small(cells: DataFrame) -> bool:
    return has_at_most(cells, MAX_BROADCAST_ROWS)


def _cell_match(left: DataFrame, cells: DataFrame, how: str, small: bool) -> DataFrame:
    """Semi or anti join of rows on the cell key (NULL-safe on the slug)."""
    c = cells.select(*[F.col(k).alias(f"_k_{k}") for k in CELL_KEY]).distinct()
    cond = [left[k].eqNullSafe(c[f"_k_{k}"]) for k in CELL_KEY]
    return left.join(_hint(c, small), cond, how)


def is_missing(error: AnalysisException) -> bool:
    """True if a read failed because nothing is stored there; other errors must not pass for that."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class SnapshotStore:
    """A folder of snapshot tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._lookup: dict[str, tuple[str, ...]] = {}

    def set_lookup(self, table: str, columns) -> None:
        """Columns that lookups of ``table`` filter on besides range and project.

        Written files are ordered by them right after the project, and get a
        Parquet bloom filter, so such lookups skip row groups.
        """
        self._lookup[table] = tuple(c for c in columns if c)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # Reading -------------------------------------------------------------
    def newest(self, table: str) -> tuple[dict[tuple[str, str], int], StructType | None]:
        """Partitions of the newest version with the version that wrote each, and the schema; None when absent."""
        try:
            lists = self.spark.read.schema(f"{VERSION_LIST}, version bigint").parquet(f"{self.path(table)}/versions")
        except AnalysisException as error:
            if is_missing(error):
                self._refuse_other_data(table)
                return {}, None
            raise
        parts = lists.groupBy("version", "schema").agg(F.collect_list(F.struct("metric_name", "time_range", "written")).alias("all")).orderBy(
            F.desc("version")).first()
        if parts is None or parts.schema is None:
            return {}, None
        # A table without partitions is listed by one row without a name.
        return {(p.metric_name, p.time_range): p.written for p in parts.all if p.metric_name is not None}, StructType.fromJson(
            json.loads(parts.schema))

    def _refuse_other_data(self, table: str) -> None:
        """Fail if a folder without versions holds anything but the rows of a first write that was stopped."""
        try:
            columns = self.spark.read.parquet(self.path(table)).columns
        except AnalysisException as error:
            if is_missing(error):
                return
            raise
        if not set(ENVELOPE_COLUMNS) <= set(columns):
            raise ValueError(f"{self.path(table)} holds data that is no snapshot table")

    def finished(self, table: str) -> DataFrame:
        """Every time that a cell was computed: its key, ``calculated_at`` and the version it was stored with.

        The keys are written before the version shows, so they count exactly if the cell's rows do.
        """
        folder = self.path(table)
        kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.ENVELOPE.fields if f.name in CELL_KEY)
        kind += ", calculated_at timestamp_ntz, version bigint"
        try:
            lists = self.spark.read.schema(f"{VERSION_LIST}, version bigint").parquet(f"{folder}/versions")
            # Collected, as Spark takes two reads of one folder for the same, even if files were added in between.
            shown = [r.version for r in lists.select("version").distinct().collect()]
            return self.spark.read.schema(kind).parquet(f"{folder}/finished").where(F.col("version").isin(shown))
        except AnalysisException as error:
            if is_missing(error):
                return self.spark.createDataFrame([], kind)
            raise

    def schema(self, table: str) -> StructType | None:
        """Stored schema of ``table`` in envelope order; None when absent."""
        return self.newest(table)[1]

    def exists(self, table: str) -> bool:
        return self.schema(table) is not None

    def read_all(self, table: str, schema: StructType | None = None) -> DataFrame | None:
        """Every row of ``table`` (results and cell records)."""
        live, stored = self.newest(table)
        if stored is None:
            return None
        s = schema or stored
        if not live:
            return self.spark.createDataFrame([], s)
        rows, versions = f"{self.path(table)}/rows", {}
        for partition, written in live.items():
            versions.setdefault(written, []).append("\0".join(partition))
        files = self.spark.read.schema(s).option("basePath", rows).parquet(*[f"{rows}/version={v}" for v in sorted(versions)])
        name = F.concat_ws("\0", *PARTITION_COLUMNS)
        current = reduce(Column.__or__, [(F.col("version") == v) & name.isin(names) for v, names in versions.items()])
        return files.where(current).select(*[f.name for f in s.fields])

    def read(self, table: str) -> DataFrame | None:
        """Result rows of ``table``; None when the table is absent."""
        df = self.read_all(table)
        return None if df is None else df.where(F.col("row_number") >= 1)

    def cells(self, table: str) -> DataFrame | None:
        """Stored cells: key, latest calculation time, result rows, recorded flag."""
        df = self.read_all(table)
        if df is None:
            return None
        return df.groupBy(*CELL_KEY).agg(
            F.max("last_calculated_at").alias("calculated_at"),
            F.count(F.when(F.col("row_number") >= 1, 1)).alias("rows"),
            F.max((F.col("row_number") == RECORD_RANK).cast("int")).alias("_rec"),
        ).withColumn("recorded", F.col("_rec") == 1).drop("_rec")

    # Writing -------------------------------------------------------------
    def _records(self, cells: DataFrame, schema: StructType, calculated_at: Column) -> DataFrame:
        cols = []
        for f in schema.fields:
            if f.name in CELL_KEY:
                cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
            elif f.name == "last_calculated_at":
                cols.append(calculated_at.cast(f.dataType).alias(f.name))
            elif f.name == "row_number":
                cols.append(F.lit(RECORD_RANK).cast("int").alias(f.name))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        return cells.select(*cols)

    def _commit(self, table: str, content: DataFrame, partitions: DataFrame | None,
                schema: StructType, replace_all: bool = False, finished: DataFrame | None = None) -> None:
        """Write ``content`` as the new rows of ``partitions`` (or of the whole table); ``finished`` lists computed cells."""
        ordered = content.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        # Range partitioning on the partition columns and then the lookup order
        # keeps every task's share bounded (one metric and range may hold most
        # rows), gives each partition a few large files rather than one per
        # task, and leaves each file sorted by project, window and rank, so
        # lookups skip row groups by their min/max statistics.
        names = {f.name for f in schema.fields}
        chosen = [c for c in self._lookup.get(table, ()) if c in names and c not in ENVELOPE_COLUMNS]
        layout = [*PARTITION_COLUMNS, "project_slug", *chosen, "date_from", "date_to", "row_number"]
        writer = ordered.repartitionByRange(*layout).sortWithinPartitions(*layout).write
        for column in ["project_slug", *chosen]:
            writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
        version = time.time_ns()
        path = f"{self.path(table)}/rows/version={version}"
        live = {} if replace_all else self.newest(table)[0]
        touched = [] if replace_all else [tuple(p) for p in partitions.select(*PARTITION_COLUMNS).distinct().collect()]
        writer.partitionBy(*PARTITION_COLUMNS).parquet(path)
        written = self.spark.read.schema("metric_name string, time_range string").parquet(path).distinct().collect()
        if finished is not None:
            finished.write.parquet(f"{self.path(table)}/finished/version={version}")
        live = {p: v for p, v in live.items() if p not in touched} | {tuple(p): version for p in written}
        self._publish(table, live, schema, version)

    def _publish(self, table: str, live: dict[tuple[str, str], int], schema: StructType | None, version: int) -> None:
        """Make a version the newest one, by one file."""
        text = None if schema is None else schema.json()
        rows = [(*partition, written, text) for partition, written in sorted(live.items())] or [(None, None, None, text)]
        self.spark.createDataFrame(rows, VERSION_LIST).coalesce(1).write.parquet(f"{self.path(table)}/versions/version={version}")

    def write_cells(self, table: str, rows: DataFrame, cells: DataFrame, calculated_at,
                    mode: str = "replace", guess: bool = False, rebuild: bool = False,
                    cleanup: DataFrame | None = None) -> None:
        """Store computed cells.

        ``rows`` are enveloped result rows; ``cells`` lists every computed
        cell by its key (also the empty ones). With ``replace`` a cell holds
        exactly its new rows afterwards; with ``merge`` new ranks overwrite
        stored ones but keep their stored calculation time, new ranks are
        added and surplus stored ranks stay. ``rebuild`` replaces the whole
        table (dropping every earlier row and the old schema). ``cleanup``
        lists written cells whose superseded snapshots go in the same
        rewrite (see ``cleanup``).
        """
        if mode not in ("replace", "merge"):
            raise ValueError(f"unknown write mode {mode!r}")
        calc = wall_clock(calculated_at)
        new_rows = normalize(rows, guess)
        schema = new_rows.schema
        existing = None if rebuild else self.read_all(table)
        if existing is not None:
            stored = self.schema(table)
            if [f.name for f in stored.fields] != [f.name for f in schema.fields]:
                raise ValueError(f"table {table} has another schema; rebuild it")
            schema = stored
        records = self._records(cells, schema, calc)
        finished = cells.select(*CELL_KEY, calc.alias("calculated_at")).distinct()
        partitions = cells.select(*PARTITION_COLUMNS).distinct()
        if existing is None:
            self._commit(table, new_rows.unionByName(records), partitions, schema,
                         replace_all=True, finished=finished)
            return
        # One size check of the cell list covers every side derived from it.
        small = _is_small(cells)
        touched = existing.join(_hint(partitions, small), list(PARTITION_COLUMNS), "left_semi")
        if cleanup is not None:
            touched = self._without_superseded(touched, cleanup, calculated_at,
                                               _is_small(cleanup))
        others = _cell_match(touched, cells, "left_anti", small)
        if mode == "replace":
            content = others.unionByName(new_rows).unionByName(records)
        else:
            old = _cell_match(touched, cells, "left_semi", small).where(F.col("row_number") >= 1)
            keys = list(CELL_KEY) + ["row_number"]
            old_ts = old.select(*[F.col(k).alias(f"_o_{k}") for k in keys],
                                F.col("last_calculated_at").alias("_old_ts"))
            cond = [new_rows[k].eqNullSafe(old_ts[f"_o_{k}"]) for k in keys]
            updated = new_rows.join(old_ts, cond, "left").withColumn(
                "last_calculated_at", F.coalesce("_old_ts", "last_calculated_at")).select(
                *new_rows.columns)
            surplus = old.join(new_rows.select(*[F.col(k).alias(f"_n_{k}") for k in keys]),
                               [old[k].eqNullSafe(F.col(f"_n_{k}")) for k in keys], "left_anti")
            content = others.unionByName(updated).unionByName(surplus).unionByName(records)
        self._commit(table, content, partitions, schema, finished=finished)

    def clear(self, table: str) -> None:
        """Leave a table without rows and cell records; it then counts as absent."""
        if self.exists(table):
            self._publish(table, {}, None, time.time_ns())

    def import_rows(self, table: str, rows: DataFrame) -> None:
        """Create ``table`` from enveloped rows (no cell records): an adopted history."""
        normalized = normalize(rows)
        self._commit(table, normalized, normalized.select(*PARTITION_COLUMNS).distinct(),
                     normalized.schema, replace_all=True)

    def delete_matching(self, table: str, targets: DataFrame, keys: Sequence[str]) -> None:
        """Delete rows equal to any target row on ``keys`` (plus its metric)."""
        existing = self.read_all(table)
        if existing is None:
            return
        schema = self.schema(table)
        match_cols = ["metric_name"] + [k for k in keys if k != "metric_name"]
        t = targets.select(*[F.col(k).alias(f"_t_{k}") for k in match_cols]).distinct()
        cond = [existing[k] == t[f"_t_{k}"] for k in match_cols]
        part_targets = targets.select("metric_name").distinct()
        small = _is_small(targets)
        touched = existing.join(_hint(part_targets, small), "metric_name", "left_semi")
        keep = touched.join(_hint(t, small), cond, "left_anti")
        partitions = touched.select(*PARTITION_COLUMNS).distinct()
        self._commit(table, keep, partitions, schema)

    @staticmethod
    def _without_superseded(touched: DataFrame, computed: DataFrame, as_of,
                            small: bool) -> DataFrame:
        c = computed.select(
            F.col("metric_name").alias("_c_m"), F.col("time_range").alias("_c_tr"),
            F.col("project_slug").alias("_c_ps"), F.col("date_from").alias("_c_df"),
            F.col("date_to").alias("_c_dt")).distinct()
        day = F.to_date(wall_clock(as_of))
        cond = ((touched["metric_name"] == c["_c_m"]) & (touched["time_range"] == c["_c_tr"])
                & (touched["project_slug"] == c["_c_ps"]) & (touched["date_from"] < c["_c_df"])
                & (touched["date_to"] < c["_c_dt"])
                & (F.to_date(touched["last_calculated_at"]) < day))
        return touched.join(_hint(c, small), cond, "left_anti")

    def cleanup(self, table: str, computed: DataFrame, as_of) -> None:
        """Delete superseded snapshots of computed cells.

        A row goes when it has a computed cell's metric, range and project,
        both of its bounds are strictly earlier than the cell's, and it was
        calculated on a day before ``as_of``.
        """
        existing = self.read_all(table)
        if existing is None:
            return
        schema = self.schema(table)
        partitions = computed.select(*PARTITION_COLUMNS).distinct()
        small = _is_small(computed)
        touched = existing.join(_hint(partitions, small), list(PARTITION_COLUMNS), "left_semi")
        keep = self._without_superseded(touched, computed, as_of, small)
        self._commit(table, keep, partitions, schema)
