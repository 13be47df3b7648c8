"""Reports built on the user-defined surface and on learned scores."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricboard.catalog.defaults import DEFAULTS, ReportDefaults
from metricboard.catalog.jobs import run_store
from metricboard.plans.bot_behaviour import balanced_accuracy, behaviour, cross_fitted_scores
from metricboard.plans.bot_inference import infer_bot_flags
from metricboard.plans.jobs import job_grid, job_settings
from metricboard.plans.refresh import refresh, target_table
from metricboard.plans.sql_metric import SqlMetric, enveloped, run_sql_metric
from metricboard.session import materialize, scratch_path
from metricboard.sources.store import CELL_KEY, SnapshotStore
from metricboard.sources.tables import load_sources, read_table

# An example user metric: pull-request comment events per identity, written
# in Spark SQL with bound parameters.
PR_COMMENT_EVENTS_SQL = """
SELECT a.memberid, a.platform, a.username, count(DISTINCT a.id) AS comments
FROM activities a
JOIN mv_members m ON a.memberid = m.id
JOIN mv_subprojects p ON a.segmentid = p.id
WHERE a.type IN ('pull_request-comment', 'pull_request-review-thread-comment')
  AND a.deletedat IS NULL AND a.tenantid = :tenant_id AND m.is_bot = false
  AND p.project_slug = :project_slug
  AND a.timestamp >= CAST(:date_from AS TIMESTAMP_NTZ)
  AND a.timestamp < CAST(:date_to AS TIMESTAMP_NTZ)
GROUP BY a.memberid, a.platform, a.username
ORDER BY comments DESC, a.memberid, a.platform, a.username
LIMIT :limit OFFSET :offset
"""

# Another user metric: on how many days each channel of a project was active.
REPO_DAYS_SQL = """
SELECT a.channel, count(DISTINCT to_date(a.timestamp)) AS active_days
FROM activities a
JOIN mv_subprojects p ON a.segmentid = p.id
WHERE a.deletedat IS NULL AND a.tenantid = :tenant_id AND p.project_slug = :project_slug
  AND a.timestamp >= CAST(:date_from AS TIMESTAMP_NTZ)
  AND a.timestamp < CAST(:date_to AS TIMESTAMP_NTZ)
GROUP BY a.channel
ORDER BY active_days DESC, a.channel NULLS LAST
LIMIT :limit OFFSET :offset
"""
REPO_DAYS = "repo-days"


def sql_metric(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """The example SQL metric run for the default context and stored."""
    sources = load_sources(spark, location)
    params = {"tenant_id": d.tenant_id, "project_slug": d.project_slug,
              "date_from": d.date_from, "date_to": d.date_to, "limit": d.limit, "offset": 0}
    order = [F.col("comments").desc(), F.col("memberid").asc_nulls_last(),
             F.col("platform").asc_nulls_last(), F.col("username").asc_nulls_last()]
    rows = run_sql_metric(spark, PR_COMMENT_EVENTS_SQL, params, order, views={
        "activities": sources.activities, "mv_members": sources.members,
        "mv_subprojects": sources.projects})
    env = enveloped(rows, "pr-comment-events", d.time_range, d.project_slug, d.date_from,
                    d.date_to, d.as_of)
    store = SnapshotStore(spark, scratch_path(spark, "store"))
    # From the parameters, so that an empty result is recorded, too.
    keys = spark.range(1).select(
        F.lit("pr-comment-events").alias("metric_name"), F.lit(d.time_range).alias("time_range"),
        F.lit(d.project_slug).alias("project_slug"), F.lit(d.date_from).alias("date_from"),
        F.lit(d.date_to).alias("date_to"))
    store.write_cells("user_metrics", env, keys, d.as_of)
    return store.read("user_metrics")


def refresh_user_metrics(spark: SparkSession, location: str, store: SnapshotStore, d: ReportDefaults = DEFAULTS,
                         projects: str | None = None, ranges: str | None = None) -> DataFrame:
    """The job file with active days by channel added to each job, run on ``store``; the stored rows of that metric by job."""
    sources = load_sources(spark, location)
    metrics = {REPO_DAYS: SqlMetric(REPO_DAYS_SQL, (F.desc("active_days"), F.asc_nulls_last("channel")), suffix="_repo_days")}
    jobs = read_table(spark, location, "metric_jobs").withColumn(
        "metrics", F.concat(F.coalesce("metrics", F.array().cast("array<string>")), F.array(F.lit(REPO_DAYS))))
    refresh(spark, sources, jobs, store, d.as_of, sql_metrics=metrics, projects=projects, ranges=ranges)
    # From the grid, as cells of an earlier run are not due again.
    grid = job_grid(spark, sources, jobs, d.as_of, projects, ranges).where(F.col("metric_name") == REPO_DAYS)
    cells = materialize(grid.join(job_settings(jobs).select("job_name", "ppt"), "job_name").select(
        "job_name", *CELL_KEY, target_table(metrics).alias("table")))
    stored = spark.createDataFrame([], "table string, last_calculated_at timestamp_ntz, row_number int, channel string, active_days long, "
                                       "metric_name string, time_range string, project_slug string, date_from date, date_to date")
    for table in sorted(r.table for r in cells.select("table").distinct().collect()):
        rows = store.read(table)
        if rows is not None:
            stored = stored.unionByName(rows.withColumn("table", F.lit(table)))
    return stored.join(cells, ["table", *CELL_KEY]).select(
        "job_name", "metric_name", "time_range", "project_slug", "last_calculated_at", "date_from", "date_to", "row_number", "channel",
        "active_days")


def user_metric_refresh(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """A user's metric beside the built-in ones for all projects and periods of every job."""
    return refresh_user_metrics(spark, location, run_store(spark, location), d)


def bot_flag_inference(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """Bot scores of members whose flag is unknown."""
    sources = load_sources(spark, location)
    return infer_bot_flags(sources.activities, sources.members)


def bot_flag_inference_labels(spark: SparkSession, location: str) -> DataFrame:
    """Bot scores of all flagged members; logs how well they agree with the flags that were held out."""
    events, members = (spark.read.parquet(f"{location}/flagged_{name}.parquet") for name in ("activities", "members"))
    scored = materialize(cross_fitted_scores(behaviour(events, members)))
    logging.getLogger(__name__).info("balanced accuracy on held-out members: %s", balanced_accuracy(scored))
    return scored
