"""Incremental refresh of snapshot tables from the job file.

One refresh run at a run time ``as_of``:

1. validates the jobs and decides which ``job:table:metric`` groups are due;
2. expands the due groups to cells (metric x project x period) with windows;
3. for jobs that ask for it, drops their table or deletes matching rows;
4. keeps the pending cells (not stored, forced, dropped, or a window still
   open when last computed);
5. computes every pending cell of every job in **one** leaderboard plan;
6. writes each table once: data, cell records and the removal of superseded
   snapshots (where cleanup is on) in one rewrite of the touched partitions;
7. records the sync time of groups without failed cells.

Writing data before the ledger, and a cell's record together with its rows,
makes a stopped run safe to start again: finished cells are skipped and
unfinished groups stay due.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricboard.functions.columns import to_identifier, wall_clock
from metricboard.operators.filters import BOT_PREDICATES
from metricboard.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small, has_at_most
from metricboard.plans.jobs import DELETE_KEYS, freshness, job_grid, job_settings
from metricboard.plans.leaderboard import leaderboards
from metricboard.plans.metrics import BUILTIN, METRIC_NAME_PREFIX
from metricboard.plans.sql_metric import CELL_ID, SqlMetric, enveloped_cells, run_for_cells
from metricboard.session import materialize
from metricboard.sources.store import CELL_KEY, SnapshotStore, UnsupportedType, is_missing
from metricboard.sources.tables import Sources

LEDGER_TABLE = "_sync_ledger"
#: The highest limit that Spark SQL takes; it stands for none.
MAX_ROWS = 2**31 - 1
BUILTIN_NAMES = [METRIC_NAME_PREFIX + m for m in BUILTIN]
REPORT_COLUMNS = ("job_name", "table_name", "metric_name", "project_slug", "time_range",
                  "date_from", "date_to", "outcome", "rows")


def bot_policy_of(predicate):
    """Named bot policy of a job's predicate text (NULL when unknown)."""
    norm = F.lower(F.regexp_replace(F.trim(predicate), r"\s+", " "))
    expr = None
    for text, name in BOT_PREDICATES.items():
        expr = F.when(norm == text, F.lit(name)) if expr is None else expr.when(norm == text, F.lit(name))
    return expr


def envelope(rows: DataFrame, meta: DataFrame, calculated_at: dt.datetime,
             small: bool | None = None) -> DataFrame:
    """Leaderboard rows of cells with their context, rank and calculation time.

    ``small`` states a row-count check of ``meta`` done by the caller.
    """
    side = broadcast_if_small(meta) if small is None else (F.broadcast(meta) if small else meta)
    joined = rows.join(side, "cell_id")
    return joined.select(
        "cell_id", "metric_name", "time_range", "project_slug",
        wall_clock(calculated_at).alias("last_calculated_at"),
        "date_from", "date_to", "row_number", "metric", "logo_url", "memberid", "platform",
        "username", "is_bot", "contributions", "prev_contributions", "all_contributions",
        "percent_total", "change_from_previous", "all_contributors")


@dataclass
class RefreshResult:
    report: DataFrame
    tables: list[str]
    #: Each cell of the report with the table that stores it.
    targets: DataFrame


def ledger_read(store: SnapshotStore) -> DataFrame | None:
    """The newest version of the ledger; None if there is none."""
    try:
        versions = store.spark.read.schema(
            "metric_name string, last_synced_at timestamp_ntz, version bigint").parquet(store.path(LEDGER_TABLE))
    except AnalysisException as error:
        if is_missing(error):
            return None
        raise
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == newest).drop("version") if newest is not None else None


def ledger_write(store: SnapshotStore, ledger: DataFrame) -> None:
    """Write the ledger as a new version of one file, so a stopped write leaves the last one in force."""
    ledger.coalesce(1).write.parquet(f"{store.path(LEDGER_TABLE)}/version={time.time_ns()}")


def target_table(sql_metrics: Mapping[str, SqlMetric]) -> Column:
    """Table that stores a grid cell of a job: the job's own, one for each project with ``ppt``, or that of a SQL metric."""
    table = F.when(F.col("ppt"), F.concat("table_name", F.lit("_"), to_identifier("project_slug"))).otherwise(F.col("table_name"))
    suffix = F.lit("")
    for name, metric in sql_metrics.items():
        suffix = F.when(F.col("metric_name") == name, F.lit(metric.suffix)).otherwise(suffix)
    return F.concat(table, suffix)


def plan_cells(spark: SparkSession, sources: Sources, jobs: DataFrame, ledger: DataFrame,
               store: SnapshotStore, as_of: dt.datetime, sql_metrics: Mapping[str, SqlMetric],
               projects: str | None = None, ranges: str | None = None) -> tuple[DataFrame, list, dict]:
    """Grid of due cells with their state: failed, pending or skipped."""
    settings = job_settings(jobs)
    fresh = freshness(jobs, ledger, as_of)
    grid = job_grid(spark, sources, jobs, as_of, projects, ranges)
    grid = grid.join(settings.select("job_name", "error", "force", "drop", "ppt", "cleanup",
                                     "delete_keys"), "job_name")
    grid = grid.withColumn("target_table", target_table(sql_metrics))
    dropped_tables = {r.table_name for r in settings.where(
        F.col("drop") & F.col("error").isNull()).select("table_name").distinct().collect()}
    grid = grid.join(fresh.select("job_name", "metric_name", "due"), ["job_name", "metric_name"])
    grid = grid.withColumn("dropped", F.col("table_name").isin(sorted(dropped_tables))
                           if dropped_tables else F.lit(False))
    grid = grid.where(F.col("due") | F.col("dropped"))
    grid = grid.withColumn("bots", bot_policy_of(F.col("bot_predicate")))
    grid = grid.withColumn(
        "failed",
        F.col("error").isNotNull() | F.col("date_from").isNull() | F.col("date_to").isNull()
        | F.col("bots").isNull() | ~F.col("metric_name").isin([*BUILTIN_NAMES, *sql_metrics]))
    grid = materialize(grid)
    tables = sorted({r.target_table for r in grid.select("target_table").distinct().collect()})
    settings_rows = {r.job_name: r for r in settings.collect()}
    return grid, tables, {"dropped": dropped_tables, "settings": settings_rows}


def stored_cells(store: SnapshotStore, tables: list[str], skip: set[str]) -> DataFrame:
    spark = store.spark
    parts = []
    for t in tables:
        if t in skip:
            continue
        cells = store.cells(t)
        if cells is not None:
            parts.append(cells.withColumn("target_table", F.lit(t)))
    schema = ("metric_name string, time_range string, project_slug string, date_from date, "
              "date_to date, calculated_at timestamp_ntz, rows bigint, recorded boolean, "
              "target_table string")
    out = spark.createDataFrame([], schema)
    for p in parts:
        out = out.unionByName(p)
    return out


def pending_state(grid: DataFrame, stored: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Adds ``pending``: not stored, forced, dropped, or open when last computed."""
    s = stored.select(*[F.col(k).alias(f"_s_{k}") for k in CELL_KEY],
                      F.col("target_table").alias("_s_t"), "calculated_at")
    cond = [grid["target_table"] == s["_s_t"]] + [grid[k].eqNullSafe(s[f"_s_{k}"]) for k in CELL_KEY]
    joined = grid.join(s, cond, "left")
    day = F.to_date(wall_clock(as_of))
    stale_open = (F.col("date_to") > day) & (F.to_date("calculated_at") < day)
    of_this_run = F.coalesce(F.col("calculated_at") == wall_clock(as_of), F.lit(False))
    pending = (~F.col("failed")) & ~of_this_run & (
        F.col("_s_t").isNull() | F.col("force") | F.col("dropped") | F.coalesce(stale_open, F.lit(False)))
    return joined.select(*grid.columns, pending.alias("pending"))


def _run_sql_metrics(sources: Sources, store: SnapshotStore, jobs: DataFrame, state: DataFrame,
                     metrics: Mapping[str, SqlMetric], as_of: dt.datetime, rebuild: set[str]) -> tuple[DataFrame, set[str]]:
    """Run the pending cells of SQL metrics; returns the rows of each cell, NULL for those that failed, and the tables written.

    A job's cells of one metric are one query and one write for each table. Cells fail if
    their SQL does, or if their columns don't fit the table.
    """
    spark, written = store.spark, set()
    guesses = {r.job_name for r in jobs.select("job_name", "extra_env.guess_type").collect() if r.guess_type}
    views = {"activities": sources.activities, "mv_members": sources.members, "mv_subprojects": sources.projects}
    pending = state.where(F.col("pending") & F.col("metric_name").isin(list(metrics)))
    counts = [spark.createDataFrame([], "cell_id long, _rows long")]
    fail = lambda cells: counts.append(cells.select("cell_id", F.lit(None).cast("long").alias("_rows")))
    for job in pending.select("job_name", "metric_name", "tenant_id", "bots", "row_limit", "row_offset").distinct().orderBy(
            "job_name", "metric_name").collect():
        cells = pending.where((F.col("job_name") == job.job_name) & (F.col("metric_name") == job.metric_name))
        shared = {"tenant_id": job.tenant_id, "bots": job.bots, "limit": min(job.row_limit or MAX_ROWS, MAX_ROWS), "offset": job.row_offset or 0}
        parts, failed = run_for_cells(metrics[job.metric_name], cells, shared, views)
        for some in failed:
            fail(some)
            cells = cells.join(some, "cell_id", "left_anti")
        if not parts:
            continue
        rows = reduce(DataFrame.unionByName, parts)
        for table in sorted(r.target_table for r in cells.select("target_table").distinct().collect()):
            keys = cells.where(F.col("target_table") == table)
            try:
                store.write_cells(table, enveloped_cells(rows, keys, as_of), keys.select(*CELL_KEY), as_of, guess=job.job_name in guesses,
                                  rebuild=table in rebuild - written, cleanup=keys.where("cleanup").select(*CELL_KEY))
            except (UnsupportedType, ValueError):
                fail(keys)
                continue
            written.add(table)
            counts.append(rows.join(keys.select(F.col("cell_id").alias(CELL_ID)), CELL_ID).groupBy(F.col(CELL_ID).alias("cell_id")).agg(
                F.count("*").alias("_rows")))
            counts[-1] = keys.select("cell_id").join(counts[-1], "cell_id", "left").select("cell_id", F.coalesce("_rows", F.lit(0)).alias("_rows"))
    return materialize(reduce(DataFrame.unionByName, counts)), written


def refresh(spark: SparkSession, sources: Sources, jobs: DataFrame, store: SnapshotStore,
            as_of: dt.datetime, dry_run: bool = False,
            on_commit: Callable[[str], None] | None = None,
            sql_metrics: Mapping[str, SqlMetric] | None = None,
            projects: str | None = None, ranges: str | None = None) -> RefreshResult:
    """Run the job file at ``as_of`` and return the per-cell report.

    Jobs may also name the ``sql_metrics``. ``projects`` and ``ranges`` are
    selectors that stand in for those of every job in this run.
    """
    sql_metrics = sql_metrics or {}
    ledger = ledger_read(store)
    if ledger is None:
        ledger = spark.createDataFrame([], "metric_name string, last_synced_at timestamp_ntz")
    grid, tables, info = plan_cells(spark, sources, jobs, ledger, store, as_of, sql_metrics, projects, ranges)
    # Tables with cells of this very run time were written by a run that was stopped later:
    # they are not dropped again, and rows are not deleted from them again.
    finished = [r.target_table for r in stored_cells(store, tables, set()).where(
        F.col("calculated_at") == wall_clock(as_of)).select("target_table").distinct().collect()]
    grid = grid.withColumn("dropped", F.col("dropped") & ~F.col("target_table").isin(finished))
    dropped = {r.target_table for r in grid.where(F.col("dropped")).select(
        "target_table").distinct().collect()}

    # Row deletions asked for by jobs, before pending cells are decided.
    deletions = []
    for name, s in info["settings"].items():
        if not s.delete_keys or s.error is not None:
            continue
        chosen = ["metric_name"] + [DELETE_KEYS[k] for k in dict.fromkeys(s.delete_keys)]
        targets = grid.where((F.col("job_name") == name) & ~F.col("failed")
                             & ~F.col("target_table").isin(finished))
        deletions.append((targets.select("target_table", *chosen).distinct(), chosen))
        if not dry_run:
            for t in [r.target_table for r in targets.select("target_table").distinct().collect()]:
                if t not in dropped:
                    store.delete_matching(t, targets.where(F.col("target_table") == t), chosen[1:])

    # Lookup columns a job asks for shape the layout of the tables it writes.
    for row in jobs.select("job_name", "extra_env.indexed_columns").collect():
        if row.indexed_columns:
            cols = [c.strip() for c in row.indexed_columns.split(",")]
            for t in grid.where(F.col("job_name") == row.job_name).select(
                    "target_table").distinct().collect():
                store.set_lookup(t.target_table, cols)

    stored = stored_cells(store, tables, dropped)
    for gone, chosen in deletions if dry_run else []:
        stored = stored.join(gone, ["target_table", *chosen], "left_anti")
    state = pending_state(grid, stored, as_of).withColumn(
        "cell_id", F.xxhash64("job_name", "metric_name", "project_slug", "time_range"))
    state = materialize(state)
    pending = state.where(F.col("pending") & F.col("metric_name").isin(BUILTIN_NAMES))

    if dry_run:
        report = state.select(
            *REPORT_COLUMNS[:-2],
            F.when(F.col("failed"), F.lit("failed")).when(F.col("pending"), F.lit("pending"))
            .otherwise(F.lit("skipped")).alias("outcome"),
            F.lit(0).cast("long").alias("rows"))
        return RefreshResult(report, tables, state.select(*REPORT_COLUMNS[:-2], "target_table"))

    counts, rebuilt = None, set()
    if pending.limit(1).count():
        cells = pending.select(
            "cell_id", F.regexp_replace("metric_name", "^" + METRIC_NAME_PREFIX, "").alias("metric"),
            "project_slug", "tenant_id", "bots", "date_from", "date_to", "row_limit",
            F.coalesce("row_offset", F.lit(0)).cast("long").alias("row_offset"))
        rows = leaderboards(sources, cells)
        meta = pending.select("cell_id", *CELL_KEY)
        small = has_at_most(pending, MAX_BROADCAST_ROWS)
        result = materialize(envelope(rows, meta, as_of, small))
        counts = result.groupBy("cell_id").agg(F.count(F.lit(1)).alias("_rows"))
        write_tables = sorted({r.target_table for r in pending.select("target_table").distinct().collect()})
        targets = pending.select("cell_id", "target_table")
        tagged = result.join(F.broadcast(targets) if small else targets, "cell_id")
        for t in write_tables:
            t_pending = pending.where(F.col("target_table") == t)
            t_cells = t_pending.select(*CELL_KEY)
            t_rows = tagged.where(F.col("target_table") == t).drop("cell_id", "target_table")
            # Superseded snapshots go in the same rewrite as the new cells.
            t_clean = t_pending.where(F.col("cleanup")).select(*CELL_KEY)
            has_clean = t_clean.limit(1).count() > 0
            store.write_cells(t, t_rows, t_cells, as_of, rebuild=t in dropped,
                              cleanup=t_clean if has_clean else None)
            rebuilt.add(t)
            if on_commit is not None:
                on_commit(t)

    if counts is None:
        counts = spark.createDataFrame([], "cell_id long, _rows long")
    if sql_metrics:
        more, written = _run_sql_metrics(sources, store, jobs, state, sql_metrics, as_of, dropped - rebuilt)
        counts, rebuilt = counts.unionByName(more), rebuilt | written
        state = state.join(more.where("_rows is null").select("cell_id", F.lit(True).alias("_broken")), "cell_id", "left").withColumn(
            "failed", F.col("failed") | F.col("_broken").isNotNull()).drop("_broken")
    # A dropped table is emptied, too, if none of its cells could be computed.
    for t in sorted(dropped - rebuilt):
        store.clear(t)
    outcome = materialize(state.join(counts, "cell_id", "left").select(
        *state.columns,
        F.when(F.col("failed"), F.lit("failed"))
        .when(~F.col("pending"), F.lit("skipped"))
        .when(F.coalesce("_rows", F.lit(0)) > 0, F.lit("calculated"))
        .otherwise(F.lit("empty")).alias("outcome"),
        F.when(F.col("pending"), F.coalesce("_rows", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("rows"),
    ))

    # Ledger: groups of this run without failed cells get the run time.
    groups = outcome.groupBy("job_name", "table_name", "metric_name").agg(
        F.max(F.col("failed").cast("int")).alias("_failed"))
    done = groups.where(F.col("_failed") == 0).select(
        F.concat_ws(":", "job_name", "table_name", "metric_name").alias("metric_name"),
        wall_clock(as_of).alias("last_synced_at"))
    kept = ledger.join(done.select("metric_name"), "metric_name", "left_anti")
    ledger_write(store, kept.unionByName(done))
    report = outcome.select(*REPORT_COLUMNS)
    return RefreshResult(report, tables, outcome.select(*REPORT_COLUMNS[:-2], "target_table"))
