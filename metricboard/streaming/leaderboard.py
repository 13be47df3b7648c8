"""A leaderboard maintained while the activity log arrives as a stream.

Activity files land in a folder in arrival order. A Structured Streaming
query reads them, keeps the rows of one cell (tenant, live, counted types,
the current and comparison windows), joins the static project dimension and
reduces each micro-batch to distinct ``(identity, key, window)`` tuples.
``foreachBatch`` writes every batch's tuples to its own partition of a state
table, overwriting that partition on a retry; with the stream's checkpoint
this makes a restart after a stop count no row twice. Repeated ids and late
rows need no special handling: counts are distinct counts of keys.

The leaderboard is then read from the state table with the same steps as the
batch plan (member join and bot policy on aggregated rows, totals, rank).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metricboard.functions.columns import day_start
from metricboard.operators.filters import is_live
from metricboard.operators.joins import broadcast_if_small
from metricboard.plans.leaderboard import (
    BOARD,
    IDENTITY,
    OUTPUT_COLUMNS,
    Cell,
    bounds_of,
    cells_frame,
    counts_from_hits,
    rank_cells,
)
from metricboard.plans.metrics import all_types, metric, tag_metrics
from metricboard.sources import schemas
from metricboard.sources.tables import Sources

STATE_SCHEMA = ("batch_id long, memberid string, platform string, username string, key string, "
                "_cur int")


def start_leaderboard_stream(spark: SparkSession, source_dir: str, state_dir: str,
                             checkpoint_dir: str, sources: Sources, cell: Cell,
                             files_per_batch: int = 1,
                             available_now: bool = True) -> StreamingQuery:
    """Start the stream that folds arriving activity files into the state table."""
    m = metric(cell.metric)
    span = (cell.date_to - cell.date_from).days
    prev_from = cell.date_from - dt.timedelta(days=span)
    stream = (spark.readStream.schema(schemas.ACTIVITIES)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    rows = stream.where(
        is_live() & (F.col("tenantid") == F.lit(cell.tenant_id))
        & (F.col("timestamp") >= day_start(prev_from))
        & (F.col("timestamp") < day_start(cell.date_to))
        & F.col("type").isin(all_types([m])))
    tagged = tag_metrics(rows, [m])
    segments = sources.projects.where(F.col("project_slug") == F.lit(cell.project_slug)).select(
        F.col("id").alias("_sid"))
    tagged = tagged.join(broadcast_if_small(segments), F.col("segmentid") == F.col("_sid"),
                         "left_semi")
    tuples = tagged.select(
        *IDENTITY, "key",
        (F.col("timestamp") >= day_start(cell.date_from)).cast("int").alias("_cur"))

    def fold(batch: DataFrame, batch_id: int) -> None:
        (batch.distinct().withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(state_dir))

    writer = tuples.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def leaderboard_from_state(spark: SparkSession, state_dir: str, sources: Sources,
                           cell: Cell) -> DataFrame:
    """The cell's leaderboard from the folded stream state."""
    state = spark.read.schema(STATE_SCHEMA).parquet(state_dir)
    frame, bounds = cells_frame(spark, [cell]), bounds_of([cell])
    # One cell has two intervals: the comparison window, then the current one.
    hits = state.crossJoin(F.broadcast(frame.select(*BOARD))).select(
        *BOARD, *IDENTITY, "key", F.col("_cur").alias("interval"))
    identities, totals = counts_from_hits(sources.members, hits, frame, bounds)
    return rank_cells(identities, totals, frame, bounds).select(*OUTPUT_COLUMNS)
