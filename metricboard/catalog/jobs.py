"""Reports of the job file and of refresh runs.

A refresh run starts from the stored history in ``metric_snapshots`` as the
table ``board_humans`` and from the ``sync_ledger``, both adopted into a
fresh store under the session's checkpoint folder, and runs the job file at
the report run time.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricboard.catalog.defaults import DEFAULTS, ReportDefaults
from metricboard.catalog.snapshots import HISTORY_TABLE, STORE_COLUMNS, adopted_store, stored_history
from metricboard.operators.joins import broadcast_if_small
from metricboard.plans import jobs as J
from metricboard.plans.calculate import Request, calculate
from metricboard.plans.leaderboard import leaderboards
from metricboard.plans.refresh import (
    REPORT_COLUMNS,
    RefreshResult,
    bot_policy_of,
    envelope,
    ledger_read,
    ledger_write,
    refresh,
)
from metricboard.functions.columns import wall_clock
from metricboard.session import materialize
from metricboard.sources.store import CELL_KEY, SnapshotStore
from metricboard.sources.tables import load_sources, read_table


def _jobs(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "metric_jobs")


def job_settings(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    return J.job_settings(_jobs(spark, location))


def job_grid(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    sources = load_sources(spark, location)
    return J.job_grid(spark, sources, _jobs(spark, location), d.as_of)


def freshness_filter(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    ledger = read_table(spark, location, "sync_ledger")
    return J.freshness(_jobs(spark, location), ledger, d.as_of)


def pending_cells(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """Grid cells that need computing against the stored history."""
    sources = load_sources(spark, location)
    jobs = _jobs(spark, location)
    grid = J.job_grid(spark, sources, jobs, d.as_of).where(
        F.col("date_from").isNotNull() & F.col("date_to").isNotNull())
    force = J.job_settings(jobs).select("job_name", "force")
    stored = stored_history(spark, location).groupBy(*CELL_KEY).agg(
        F.max("last_calculated_at").alias("calculated_at"))
    s = stored.select(*[F.col(k).alias(f"_s_{k}") for k in CELL_KEY], "calculated_at")
    joined = grid.join(force, "job_name").join(
        s, [grid[k].eqNullSafe(s[f"_s_{k}"]) for k in CELL_KEY], "left")
    day = F.to_date(wall_clock(d.as_of))
    stale_open = F.coalesce((F.col("date_to") > day) & (F.to_date("calculated_at") < day),
                            F.lit(False))
    pending = F.col("_s_metric_name").isNull() | F.col("force") | stale_open
    return joined.where(pending).select(
        "job_name", "metric_name", "project_slug", "time_range", "date_from", "date_to")


def run_store(spark: SparkSession, location: str) -> SnapshotStore:
    """A new store with the stored history and the ledger, as a refresh finds them."""
    store = adopted_store(spark, location, HISTORY_TABLE)
    ledger_write(store, read_table(spark, location, "sync_ledger"))
    return store


def _run(spark: SparkSession, location: str, d: ReportDefaults, dry_run: bool = False,
         store: SnapshotStore | None = None, on_commit=None):
    store = store or run_store(spark, location)
    sources = load_sources(spark, location)
    result = refresh(spark, sources, _jobs(spark, location), store, d.as_of, dry_run=dry_run,
                     on_commit=on_commit)
    return store, result


def refresh_report(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    _, result = _run(spark, location, d)
    return result.report.join(_jobs(spark, location).select("job_name"), "job_name").select(
        *REPORT_COLUMNS)


def refresh_dry_run(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    _, result = _run(spark, location, d, dry_run=True)
    return result.report.where(F.col("outcome") == "pending").select(*REPORT_COLUMNS[:-2])


def _tables(store: SnapshotStore, names: list[str]) -> DataFrame:
    spark = store.spark
    out = None
    for t in names:
        rows = store.read(t)
        if rows is None:
            continue
        rows = rows.select(F.lit(t).alias("table_name"), *STORE_COLUMNS)
        out = rows if out is None else out.unionByName(rows)
    if out is None:
        schema = "table_name string, " + ", ".join(
            f"{c} {t}" for c, t in (("metric_name", "string"), ("time_range", "string"),
                                    ("project_slug", "string"),
                                    ("last_calculated_at", "timestamp_ntz"),
                                    ("date_from", "date"), ("date_to", "date"),
                                    ("row_number", "int")))
        return spark.createDataFrame([], schema)
    return out


def _all_tables(result, store: SnapshotStore) -> list[str]:
    return sorted(set(result.tables) | {HISTORY_TABLE})


SYNC_COLUMNS = ("table_name", "metric_name", "time_range", "project_slug", "last_calculated_at",
                "date_from", "date_to", "row_number", "metric", "memberid", "platform",
                "username", "contributions", "prev_contributions", "all_contributions",
                "percent_total", "change_from_previous", "all_contributors")


def sync_jobs(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """Every table after running the whole job file once."""
    store, result = _run(spark, location, d)
    return _tables(store, _all_tables(result, store)).select(*SYNC_COLUMNS)


def mark_synced(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    store, _ = _run(spark, location, d)
    return ledger_read(store)


FINISHED_SCHEMA = ("run_at timestamp_ntz, job_name string, table_name string, metric_name string, project_slug string, "
                   "time_range string, date_from date, date_to date, times_finished bigint, rows bigint")


class _Stop(RuntimeError):
    """Raised to stop a refresh part-way."""


def refresh_restart(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS,
                    stop_after: int = 1) -> DataFrame:
    """A run stopped after ``stop_after`` table commits, then run again to the end."""
    store = run_store(spark, location)
    _stopped_run(spark, location, d, store, stop_after)
    store, result = _run(spark, location, d, store=store)
    return _tables(store, _all_tables(result, store)).select(
        "table_name", "metric_name", "time_range", "project_slug", "last_calculated_at",
        "date_from", "date_to", "row_number", "memberid", "platform", "username",
        "contributions")


def _stopped_run(spark: SparkSession, location: str, d: ReportDefaults, store: SnapshotStore, stop_after: int) -> None:
    """A run that is stopped once it has written ``stop_after`` tables."""
    commits = []

    def stop(table: str) -> None:
        commits.append(table)
        if len(commits) >= stop_after:
            raise _Stop(table)

    try:
        _run(spark, location, d, store=store, on_commit=stop)
    except _Stop:
        pass


def finished_cells(store: SnapshotStore, result: RefreshResult, as_of: dt.datetime) -> DataFrame:
    """How often each cell of a run was computed at its run time, and the rows that it has."""
    stamp = wall_clock(as_of)
    counts = None
    for table in sorted(r.target_table for r in result.targets.select("target_table").distinct().collect()):
        times = store.finished(table).where(F.col("calculated_at") == stamp).groupBy(*CELL_KEY).agg(F.count("*").alias("times_finished"))
        held = store.cells(table)
        if held is None:
            continue
        rows = times.join(held.where(F.col("calculated_at") == stamp).select(*CELL_KEY, "rows"), list(CELL_KEY)).withColumn(
            "target_table", F.lit(table))
        counts = rows if counts is None else counts.unionByName(rows)
    if counts is None:
        return store.spark.createDataFrame([], FINISHED_SCHEMA)
    return result.targets.join(counts, ["target_table", *CELL_KEY]).select(
        stamp.alias("run_at"), *REPORT_COLUMNS[:-2], "times_finished", "rows")


def refresh_restart_force(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS, stop_after: int = 1,
                          later: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """The cells computed by a run that was stopped and started again, and by a later run that forces, drops and deletes anew."""
    store, out = run_store(spark, location), []
    _stopped_run(spark, location, d, store, stop_after)
    for moment in (d, replace(d, as_of=d.as_of + later)):
        _, result = _run(spark, location, moment, store=store)
        out.append(finished_cells(store, result, moment.as_of))
    return out[0].unionByName(out[1])


def calc_metric(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS,
                metric_name: str = "contr-lead-activities", code: str | None = None, cleanup: bool = True,
                **settings) -> DataFrame:
    """One metric, project and period computed and stored unless already stored; `settings` are those of ``Request``."""
    request = Request(metric_name, d.project_slug, code or d.time_range, d.tenant_id, d.bots, d.limit, cleanup=cleanup, **settings)
    outcome, rows = calculate(load_sources(spark, location), adopted_store(spark, location), HISTORY_TABLE, request, d.as_of)
    if outcome == "failed":
        raise ValueError(f"invalid request: {request}")
    return rows


def bulk_leaderboards(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """Every cell of every job at the run time, in one leaderboard plan."""
    sources = load_sources(spark, location)
    grid = J.job_grid(spark, sources, _jobs(spark, location), d.as_of)
    grid = grid.where(F.col("date_from").isNotNull() & F.col("date_to").isNotNull())
    grid = grid.withColumn("bots", bot_policy_of(F.col("bot_predicate"))).where(
        F.col("bots").isNotNull())
    grid = materialize(grid.withColumn("cell_id", F.xxhash64(
        "job_name", "metric_name", "project_slug", "time_range")))
    cells = grid.select(
        "cell_id", F.regexp_replace("metric_name", "^contr-lead-", "").alias("metric"),
        "project_slug", "tenant_id", "bots", "date_from", "date_to", "row_limit",
        F.coalesce("row_offset", F.lit(0)).cast("long").alias("row_offset"))
    rows = leaderboards(sources, cells)
    meta = grid.select("cell_id", *CELL_KEY)
    out = envelope(rows, meta, d.as_of).join(broadcast_if_small(grid.select("cell_id", "job_name")),
                                             "cell_id")
    return out.select("job_name", *STORE_COLUMNS)


# Reference SQL of the freshness decision (DuckDB dialect).
FRESHNESS_SQL = """
WITH g AS (
  SELECT DISTINCT job_name, table_name, trim(m) AS metric_name, max_frequency
  FROM (SELECT job_name, table_name, unnest(metrics) AS m, max_frequency FROM metric_jobs)
  WHERE trim(m) <> ''),
s AS (
  SELECT g.*, CASE WHEN max_frequency IS NULL OR trim(max_frequency) = '' THEN NULL
    ELSE list_sum(list_transform(regexp_extract_all(trim(max_frequency), '[0-9]+[hms]'),
      lambda p: CAST(left(p, length(p) - 1) AS BIGINT) *
        CASE right(p, 1) WHEN 'h' THEN 3600 WHEN 'm' THEN 60 ELSE 1 END)) END AS secs
  FROM g)
SELECT s.job_name, s.table_name, s.metric_name,
  (s.secs IS NULL OR l.last_synced_at IS NULL
   OR TIMESTAMP '{as_of}' > l.last_synced_at + s.secs * INTERVAL 1 SECOND) AS due
FROM s LEFT JOIN sync_ledger l
  ON l.metric_name = s.job_name || ':' || s.table_name || ':' || s.metric_name"""


# Reference SQL of the validated job settings (DuckDB dialect).
JOB_SETTINGS_SQL = """
WITH j AS (
  SELECT *, list_filter(list_transform(coalesce(metrics, []), lambda m: trim(m)),
                        lambda m: m IS NOT NULL AND m <> '') AS names,
         trim(extra_env."limit") AS lim, trim(extra_env."offset") AS off,
         trim(max_frequency) AS freq
  FROM metric_jobs),
v AS (
  SELECT *,
    list_filter(names, lambda m, i: list_position(names, m) = i) AS metric_names,
    CASE WHEN freq IS NULL OR freq = '' THEN NULL
      WHEN regexp_full_match(freq, '([0-9]+[hms])+') THEN
        list_sum(list_transform(regexp_extract_all(freq, '[0-9]+[hms]'),
          lambda p: CAST(left(p, length(p) - 1) AS BIGINT) *
            CASE right(p, 1) WHEN 'h' THEN 3600 WHEN 'm' THEN 60 ELSE 1 END)) END AS secs,
    (freq IS NOT NULL AND freq <> '' AND NOT regexp_full_match(freq, '([0-9]+[hms])+')) AS bad_freq,
    CASE WHEN regexp_full_match(lim, '[0-9]+') THEN CAST(lim AS BIGINT) END AS row_limit,
    (lim IS NOT NULL AND lim <> '' AND NOT regexp_full_match(lim, '[0-9]+')) AS bad_limit,
    CASE WHEN regexp_full_match(off, '[0-9]+') THEN CAST(off AS BIGINT) END AS row_offset,
    (off IS NOT NULL AND off <> '' AND NOT regexp_full_match(off, '[0-9]+')) AS bad_offset,
    CASE WHEN extra_env."delete" IS NOT NULL THEN
      list_transform(string_split(extra_env."delete", ','), lambda k: trim(k)) END AS delete_keys
  FROM j)
SELECT job_name, table_name, metric_names, secs AS max_frequency_s, row_limit, row_offset,
  coalesce(length(extra_env.cleanup) > 0, false) AS cleanup,
  coalesce(length(extra_env.force_calc) > 0, false) AS force,
  coalesce(length(extra_env."drop") > 0, false) AS "drop",
  coalesce(length(extra_env.ppt) > 0, false) AS ppt,
  coalesce(length(extra_env.dry_run) > 0, false) AS dry_run,
  delete_keys,
  CASE WHEN bad_limit THEN 'invalid limit' WHEN bad_offset THEN 'invalid offset'
       WHEN bad_freq THEN 'invalid max_frequency'
       WHEN coalesce(len(list_filter(delete_keys,
                     lambda k: k NOT IN ('tr', 'ps', 'df', 'dt'))) > 0, false)
         THEN 'invalid delete key'
       WHEN len(metric_names) = 0 THEN 'empty metric list' END AS error
FROM v"""


def jobs_reference_sql(d: ReportDefaults = DEFAULTS) -> dict[str, str]:
    return {"freshness_filter": FRESHNESS_SQL.format(as_of=d.as_of),
            "job_settings": JOB_SETTINGS_SQL}
