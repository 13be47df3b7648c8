"""Reports that keep stored leaderboards current and cheap to produce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricboard.catalog.defaults import DEFAULTS, ReportDefaults
from metricboard.catalog.periods import standard_windows, tag_windows
from metricboard.catalog.snapshots import HISTORY_TABLE, adopted_store, stored_history
from metricboard.operators.joins import broadcast_if_small
from metricboard.plans import maintenance as M
from metricboard.plans.leaderboard import IDENTITY, contribution_rows, leaderboards
from metricboard.sources.tables import load_sources

INCREMENTAL_COLUMNS = ("metric_name", "time_range", "project_slug", "last_calculated_at",
                       "date_from", "date_to", "row_number", "memberid", "platform", "username",
                       "contributions", "prev_contributions", "all_contributions",
                       "percent_total", "change_from_previous", "all_contributors")


def stale_cells(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    sources = load_sources(spark, location)
    return M.stale_cells(sources, stored_history(spark, location), d.tenant_id)


def incremental_refresh(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """Only the stale stored cells recomputed (with their stored windows) and replaced."""
    sources = load_sources(spark, location)
    store = adopted_store(spark, location)
    stored = store.read(HISTORY_TABLE).withColumn(
        "metric", F.regexp_replace("metric_name", "^contr-lead-", ""))
    stale = M.stale_cells(sources, stored, d.tenant_id)
    rows, keys = M.recompute_contexts(spark, sources, stale, d.tenant_id, d.bots, d.limit, d.as_of)
    if rows is not None:
        store.write_cells(HISTORY_TABLE, rows, keys, d.as_of)
    return store.read(HISTORY_TABLE).select(*INCREMENTAL_COLUMNS)


def leaderboard_backfill(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS,
                         code: str = "7d", rolling: bool = False) -> DataFrame:
    """A metric's snapshot history over a span of past run days."""
    sources = load_sources(spark, location)
    frame, meta = M.backfill_cells(spark, "activities", code, rolling, d.project_slug,
                                   d.tenant_id, d.bots, d.limit, d.backfill_from, d.backfill_to)
    rows = leaderboards(sources, frame).join(broadcast_if_small(meta), "cell_id")
    return rows.select("metric_name", "time_range", "project_slug",
                       F.col("stamp").alias("last_calculated_at"), "date_from", "date_to",
                       "row_number", "memberid", "platform", "username", "contributions",
                       "prev_contributions", "all_contributions", "percent_total",
                       "change_from_previous", "all_contributors")


def identity_text(*cols: str):
    """One text per identity tuple; NULL parts are kept apart from any text."""
    return F.concat_ws("\u0001", *[F.coalesce(F.concat(F.lit("v"), F.col(c)), F.lit("n"))
                                   for c in cols])


def approx_contributor_counts(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS,
                              rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ contributor estimates per project and standard window.

    Each row is tested against the thirteen windows in generated code, and
    the sketches are merged partially before the shuffle, so the estimate
    costs one pass and a shuffle of small sketches however large a window is.
    """
    sources = load_sources(spark, location)
    windows = standard_windows(spark, d.as_of)
    lo = min(f for _, f, _t in windows)
    hi = max(t for _, _f, t in windows)
    rows = contribution_rows(sources, tenant_id=d.tenant_id, bots=d.bots, date_from=lo, date_to=hi)
    tagged = tag_windows(rows.select("timestamp", "project_slug", *IDENTITY), windows)
    return tagged.groupBy("project_slug", "time_range").agg(
        F.approx_count_distinct(identity_text(*IDENTITY), rsd).cast("double").alias("estimate"))


# Reference SQL of the stale-cell report (DuckDB dialect).
STALE_CELLS_SQL = """
WITH ctx AS (
  SELECT metric, time_range, project_slug, date_from, date_to,
         max(last_calculated_at) AS calculated_at
  FROM metric_snapshots GROUP BY metric, time_range, project_slug, date_from, date_to),
tagged AS ({tagged})
SELECT ctx.metric, ctx.time_range, ctx.project_slug, ctx.date_from, ctx.date_to,
       count(DISTINCT t.id) AS late_rows
FROM ctx JOIN tagged t ON t.metric = ctx.metric AND t.project_slug = ctx.project_slug
  AND t.timestamp >= CAST(ctx.date_from - CAST(ctx.date_to - ctx.date_from AS INTEGER) AS TIMESTAMP)
  AND t.timestamp < CAST(ctx.date_to AS TIMESTAMP)
  AND (t.createdat > ctx.calculated_at OR t.deletedat > ctx.calculated_at)
GROUP BY ctx.metric, ctx.time_range, ctx.project_slug, ctx.date_from, ctx.date_to"""

TAGGED_ROWS_SQL = """
SELECT '{label}' AS metric, a.id, p.project_slug, a.timestamp, a.createdat, a.deletedat
FROM activities a JOIN mv_subprojects p ON a.segmentid = p.id
WHERE a.tenantid = '{tenant}' AND {predicate}"""


def maintenance_reference_sql(d: ReportDefaults = DEFAULTS) -> dict[str, str]:
    from metricboard.catalog.leaderboards import METRIC_SQL
    tagged = " UNION ALL ".join(
        TAGGED_ROWS_SQL.format(label=label, tenant=d.tenant_id, predicate=pred)
        for label, (pred, _key) in METRIC_SQL.items())
    return {"stale_cells": STALE_CELLS_SQL.format(tagged=tagged)}
