"""The job file as tables: validated settings, the cell grid and freshness.

A job names metrics, a snapshot table, a project selector, a period
selector, a maximum refresh frequency and raw settings. All of it is
validated and expanded with column expressions, so a bad job is flagged in
its own row without stopping the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricboard.functions.columns import wall_clock
from metricboard.functions.periods import expand_selector, resolve_window
from metricboard.operators.projects import select_projects
from metricboard.sources.tables import Sources

#: Columns that the delete keys of a job stand for.
DELETE_KEYS = {"tr": "time_range", "ps": "project_slug", "df": "date_from", "dt": "date_to"}

SETTINGS_COLUMNS = ("job_name", "table_name", "metric_names", "max_frequency_s", "row_limit",
                    "row_offset", "cleanup", "force", "drop", "ppt", "dry_run", "delete_keys",
                    "error")


def _flag(col: Column) -> Column:
    return F.coalesce(F.length(col) > 0, F.lit(False))


def _count(col: Column) -> tuple[Column, Column]:
    """(value, invalid) of a non-negative integer setting; NULL when unset or blank."""
    text = F.trim(col)
    valid = text.rlike(r"^[0-9]+$") & text.try_cast("long").isNotNull()
    unset = col.isNull() | (F.length(text) == 0)
    return F.when(valid, text.try_cast("long")), ~unset & ~F.coalesce(valid, F.lit(False))


def duration_seconds(col: Column) -> tuple[Column, Column]:
    """(seconds, invalid) of a duration such as ``48h`` or ``1h30m``."""
    text = F.trim(col)
    valid = text.rlike(r"^([0-9]{1,9}[hms])+$")
    parts = F.regexp_extract_all(text, F.lit(r"([0-9]+[hms])"), 1)
    seconds = F.aggregate(
        parts, F.lit(0).cast("long"),
        lambda acc, p: acc + F.regexp_extract(p, r"^([0-9]+)", 1).try_cast("long") * (
            F.when(p.endswith("h"), F.lit(3600)).when(p.endswith("m"), F.lit(60)).otherwise(F.lit(1))))
    empty = col.isNull() | (F.length(text) == 0)
    return (F.when(~empty & valid, seconds),
            ~empty & ~F.coalesce(valid, F.lit(False)))


def job_settings(jobs: DataFrame) -> DataFrame:
    """One validated, normalized row per job (see ``SETTINGS_COLUMNS``)."""
    env = F.col("extra_env")
    metric_names = F.array_distinct(F.filter(
        F.transform(F.coalesce(F.col("metrics"), F.array().cast("array<string>")),
                    lambda m: F.trim(m)),
        lambda m: m.isNotNull() & (m != F.lit(""))))
    limit, bad_limit = _count(env.getField("limit"))
    offset, bad_offset = _count(env.getField("offset"))
    freq, bad_freq = duration_seconds(F.col("max_frequency"))
    delete = env.getField("delete")
    delete_keys = F.when(delete.isNotNull(), F.transform(F.split(delete, ","), lambda k: F.trim(k)))
    bad_delete = F.coalesce(
        F.exists(delete_keys, lambda k: ~k.isin(list(DELETE_KEYS))), F.lit(False))
    error = (
        F.when(bad_limit, F.lit("invalid limit"))
        .when(bad_offset, F.lit("invalid offset"))
        .when(bad_freq, F.lit("invalid max_frequency"))
        .when(bad_delete, F.lit("invalid delete key"))
        .when(F.size(metric_names) == 0, F.lit("empty metric list"))
    )
    return jobs.select(
        "job_name", "table_name", metric_names.alias("metric_names"),
        freq.alias("max_frequency_s"), limit.alias("row_limit"), offset.alias("row_offset"),
        _flag(env.getField("cleanup")).alias("cleanup"),
        _flag(env.getField("force_calc")).alias("force"),
        _flag(env.getField("drop")).alias("drop"),
        _flag(env.getField("ppt")).alias("ppt"),
        _flag(env.getField("dry_run")).alias("dry_run"),
        delete_keys.alias("delete_keys"),
        error.alias("error"),
    )


def daily_flags(env: Column) -> Column:
    items = [F.when(_flag(env.getField(f"calc_{fam}_daily")), F.lit(fam))
             for fam in ("week", "month", "quarter", "year", "year2")]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def job_projects(spark: SparkSession, sources: Sources, jobs: DataFrame, as_of: dt.datetime,
                 override: str | None = None) -> DataFrame:
    """(job_name, project_slug) for every job's project selector.

    Selectors are a handful of short texts, so they are read on the driver
    and each distinct selector becomes one small plan; jobs sharing a
    selector share its plan.
    """
    selectors = {}
    for row in jobs.select("job_name", "project_slugs").collect():
        text = override if override else row.project_slugs
        selectors.setdefault(text, []).append(row.job_name)
    parts = []
    for text, names in selectors.items():
        # A selector that fails to parse or run yields no projects for its jobs.
        try:
            slugs = select_projects(spark, sources.activities, sources.projects, text, as_of)
        except (ValueError, AnalysisException):
            slugs = None
        if slugs is None:
            continue
        parts.append(slugs.withColumn("job_name", F.explode(F.array(*[F.lit(n) for n in names]))))
    if not parts:
        return spark.createDataFrame([], "job_name string, project_slug string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("job_name", "project_slug").distinct()


def job_ranges(jobs: DataFrame, override: str | None = None) -> DataFrame:
    selector = F.lit(override) if override else F.col("time_ranges")
    return jobs.select("job_name", F.explode(expand_selector(selector)).alias("time_range"))


def job_grid(spark: SparkSession, sources: Sources, jobs: DataFrame, as_of: dt.datetime,
             project_override: str | None = None, range_override: str | None = None) -> DataFrame:
    """One row per job, metric, project and period code, with the resolved window."""
    settings = job_settings(jobs)
    metrics = settings.select("job_name", "table_name",
                              F.explode("metric_names").alias("metric_name"),
                              "row_limit", "row_offset")
    slugs = job_projects(spark, sources, jobs, as_of, project_override)
    codes = job_ranges(jobs, range_override)
    env = F.col("extra_env")
    params = jobs.select(
        "job_name",
        F.regexp_replace(F.col("extra_params.tenant_id"), r"^'(.*)'$", "$1").alias("tenant_id"),
        F.col("extra_params.is_bot").alias("bot_predicate"),
        daily_flags(env).alias("_daily"),
        env.getField("date_from").alias("_cf"), env.getField("date_to").alias("_ct"),
    )
    grid = metrics.join(slugs, "job_name").join(codes, "job_name").join(params, "job_name")
    w = resolve_window(F.col("time_range"), wall_clock(as_of), F.col("_daily"),
                       F.col("_cf"), F.col("_ct"))
    return grid.select(
        "job_name", "table_name", "metric_name", "project_slug", "time_range",
        w.date_from.alias("date_from"), w.date_to.alias("date_to"), "tenant_id",
        "bot_predicate", "row_limit", "row_offset")


def freshness(jobs: DataFrame, ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    """(job_name, table_name, metric_name, due) per job and distinct metric.

    Due when the job has no frequency, the group was never synced, or its
    age is strictly greater than the frequency.
    """
    settings = job_settings(jobs)
    groups = settings.select("job_name", "table_name", F.explode("metric_names").alias("metric_name"),
                             "max_frequency_s")
    groups = groups.withColumn(
        "_group", F.concat_ws(":", "job_name", "table_name", "metric_name"))
    led = ledger.select(F.col("metric_name").alias("_group"), "last_synced_at")
    joined = groups.join(led, "_group", "left")
    now = wall_clock(as_of)
    age_exceeds = now > (F.col("last_synced_at") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.col("max_frequency_s").cast("decimal(18,6)")))
    due = (F.col("max_frequency_s").isNull() | F.col("last_synced_at").isNull()
           | F.coalesce(age_exceeds, F.lit(False)))
    return joined.select("job_name", "table_name", "metric_name", due.alias("due"))
