"""Keeping stored snapshots correct as late and deleted rows arrive.

A stored cell is *stale* when activity rows that would take part in it (its
metric, project, tenant, current or comparison window) arrived after it was
calculated, or were soft-deleted after it. Finding them is one join of the
tagged activity log against the (size-checked, broadcast) stored contexts;
recomputing them reuses the bulk leaderboard plan with the stored windows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricboard.functions.columns import day_start, wall_clock
from metricboard.functions.periods import resolve_window
from metricboard.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small, with_projects
from metricboard.plans.leaderboard import Cell, cells_frame, leaderboards
from metricboard.plans.metrics import LABELS, METRIC_NAME_PREFIX, all_types, metric, tag_metrics
from metricboard.plans.refresh import envelope
from metricboard.session import materialize
from metricboard.sources.tables import Sources

CONTEXT = ("metric", "time_range", "project_slug", "date_from", "date_to")


def stale_cells(sources: Sources, stored: DataFrame, tenant_id: str) -> DataFrame:
    """Stored contexts with rows that arrived or were deleted after their calculation.

    ``stored`` holds result rows with ``metric`` (label), the context columns
    and ``last_calculated_at``. Member and bot filters do not apply. A row stamped
    later than a refresh counts again after it, as its board may be read before it arrives.
    """
    contexts = stored.groupBy(*CONTEXT).agg(F.max("last_calculated_at").alias("calculated_at"))
    contexts = contexts.withColumn(
        "_prev_from", F.date_sub("date_from", F.datediff("date_to", "date_from")))
    bounds = contexts.agg(F.min("_prev_from").alias("lo"), F.max("date_to").alias("hi"),
                          F.min("calculated_at").alias("c"),
                          F.collect_set("metric").alias("m")).collect()[0]
    if bounds.lo is None:
        return stored.sparkSession.createDataFrame(
            [], "metric string, time_range string, project_slug string, date_from date, "
                "date_to date, late_rows bigint")
    metrics = [metric(m) for m in sorted(bounds.m) if m in LABELS]
    acts = sources.activities.where(
        (F.col("tenantid") == tenant_id)
        & (F.col("timestamp") >= day_start(bounds.lo)) & (F.col("timestamp") < day_start(bounds.hi))
        & ((F.col("createdat") > wall_clock(bounds.c)) | (F.col("deletedat") > wall_clock(bounds.c)))
        & F.col("type").isin(all_types(metrics))
    ).select("id", "type", "timestamp", "createdat", "deletedat", "segmentid", "sourceid",
             "sourceparentid", "url", "attributes")
    tagged = with_projects(tag_metrics(acts, metrics), sources.projects)
    c = contexts.select(*[F.col(k).alias(f"_c_{k}") for k in CONTEXT], "calculated_at",
                        "_prev_from")
    arrived = F.col("createdat") > F.col("calculated_at")
    deleted = F.col("deletedat") > F.col("calculated_at")
    cond = ((F.col("metric") == F.col("_c_metric"))
            & (F.col("project_slug") == F.col("_c_project_slug"))
            & (F.col("timestamp") >= day_start(F.col("_prev_from")))
            & (F.col("timestamp") < day_start(F.col("_c_date_to")))
            & (arrived | deleted))
    hits = tagged.join(broadcast_if_small(c, MAX_BROADCAST_ROWS), cond)
    late = hits.groupBy(*[f"_c_{k}" for k in CONTEXT]).agg(
        F.count_distinct("id").cast("long").alias("late_rows"))
    return late.select(*[F.col(f"_c_{k}").alias(k) for k in CONTEXT], "late_rows")


def recompute_contexts(spark: SparkSession, sources: Sources, contexts: DataFrame,
                       tenant_id: str, bots: str, limit: int | None,
                       calculated_at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(enveloped rows, cell keys) of stored contexts recomputed with their own windows."""
    keyed = materialize(contexts.select(
        F.xxhash64(*CONTEXT).alias("cell_id"),
        F.concat(F.lit(METRIC_NAME_PREFIX), F.col("metric")).alias("metric_name"),
        "metric", "time_range", "project_slug", "date_from", "date_to"))
    cells = keyed.select(
        "cell_id", "metric", "project_slug", F.lit(tenant_id).alias("tenant_id"),
        F.lit(bots).alias("bots"), "date_from", "date_to",
        F.lit(limit).cast("long").alias("row_limit"), F.lit(0).cast("long").alias("row_offset"))
    meta = keyed.select("cell_id", "metric_name", "time_range", "project_slug", "date_from",
                        "date_to")
    if not keyed.limit(1).count():
        return None, meta.drop("cell_id")
    rows = envelope(leaderboards(sources, cells), meta, calculated_at).drop("cell_id")
    return rows, meta.drop("cell_id")


def backfill_cells(spark: SparkSession, metric_label: str, code: str, rolling: bool,
                   project_slug: str, tenant_id: str, bots: str, limit: int,
                   first_day: dt.date, last_day: dt.date) -> tuple[DataFrame, DataFrame]:
    """Cells of a snapshot history: one per distinct window over the run days.

    Each window is stamped with midnight of the first run day that gave it.
    """
    days = spark.sql(
        f"SELECT explode(sequence(DATE'{first_day}', DATE'{last_day}', INTERVAL 1 DAY)) AS day")
    family = {"7d": "week", "7dp": "week", "30d": "month", "30dp": "month", "q": "quarter",
              "qp": "quarter", "y": "year", "yp": "year", "2y": "year2", "2yp": "year2"}.get(code)
    daily = F.array(F.lit(family)) if rolling and family else F.array().cast("array<string>")
    w = resolve_window(F.lit(code), F.col("day").cast("timestamp_ntz"), daily)
    windows = days.select("day", w.date_from.alias("date_from"), w.date_to.alias("date_to")).where(
        F.col("date_from").isNotNull()).groupBy("date_from", "date_to").agg(
        F.min("day").alias("first_day")).orderBy("date_from", "date_to").collect()
    label = metric(metric_label).label
    cells = [Cell(label, project_slug, r.date_from, r.date_to, tenant_id, bots, limit, 0)
             for r in windows]
    frame = cells_frame(spark, cells)
    meta = spark.createDataFrame(
        [(i, METRIC_NAME_PREFIX + label, code, project_slug, r.date_from, r.date_to,
          dt.datetime.combine(r.first_day, dt.time()))
         for i, r in enumerate(windows)],
        "cell_id long, metric_name string, time_range string, project_slug string, "
        "date_from date, date_to date, stamp timestamp_ntz")
    return frame, meta
