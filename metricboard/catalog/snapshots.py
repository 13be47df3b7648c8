"""Reports over the snapshot store: writing, merging, deleting and reading.

The store reports start from the stored history in ``metric_snapshots``
(adopted into a fresh store under the session's checkpoint folder, with the
metric name derived from the metric label), apply one store operation and
return the store read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricboard.catalog.defaults import DEFAULTS, ReportDefaults
from metricboard.functions.columns import to_identifier, wall_clock
from metricboard.functions.periods import resolve_window
from metricboard.plans.jobs import DELETE_KEYS
from metricboard.plans.leaderboard import PAYLOAD_COLUMNS, Cell, cells_frame, leaderboards
from metricboard.plans.metrics import METRIC_NAME_PREFIX, metric
from metricboard.plans.refresh import envelope
from metricboard.session import scratch_path
from metricboard.sources.store import CELL_KEY, SnapshotStore, normalize_schema
from metricboard.sources.tables import load_sources, read_table

STORE_COLUMNS = ("metric_name", "time_range", "project_slug", "last_calculated_at", "date_from",
                 "date_to", "row_number") + PAYLOAD_COLUMNS
# The cells the store reports write: two metrics, two projects, two codes.
STORE_METRICS = ("contr-lead-activities", "contr-lead-commits")
STORE_PROJECTS = ("velmar", "karen-fix")
STORE_CODES = ("y", "7d")
HISTORY_TABLE = "board_humans"


def stored_history(spark: SparkSession, location: str) -> DataFrame:
    """Stored snapshots with the metric name every stored row now carries."""
    snaps = read_table(spark, location, "metric_snapshots")
    return snaps.withColumn("metric_name", F.concat(F.lit(METRIC_NAME_PREFIX), F.col("metric")))


def adopted_store(spark: SparkSession, location: str, table: str = HISTORY_TABLE) -> SnapshotStore:
    store = SnapshotStore(spark, scratch_path(spark, "store"))
    store.import_rows(table, stored_history(spark, location).select(*STORE_COLUMNS))
    return store


def resolve_cells(spark: SparkSession, metrics, projects, codes, as_of: dt.datetime,
                  d: ReportDefaults, limit: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(cells for the leaderboard plan, cell keys) of metric x project x code at ``as_of``."""
    rows = [(m, p, c) for m in metrics for p in projects for c in codes]
    grid = spark.createDataFrame(rows, "metric_name string, project_slug string, time_range string")
    w = resolve_window(F.col("time_range"), wall_clock(as_of))
    grid = grid.select("*", w.date_from.alias("date_from"), w.date_to.alias("date_to"))
    resolved = grid.collect()
    cells = [Cell(metric(r.metric_name).label, r.project_slug, r.date_from, r.date_to,
                  d.tenant_id, d.bots, limit if limit is not None else d.limit, 0) for r in resolved]
    frame = cells_frame(spark, cells)
    keys = spark.createDataFrame(
        [(i, r.metric_name, r.time_range, r.project_slug, r.date_from, r.date_to)
         for i, r in enumerate(resolved)],
        "cell_id long, metric_name string, time_range string, project_slug string, "
        "date_from date, date_to date")
    return frame, keys


def computed_rows(spark: SparkSession, location: str, d: ReportDefaults, metrics=STORE_METRICS,
                  projects=STORE_PROJECTS, codes=STORE_CODES, as_of=None):
    sources = load_sources(spark, location)
    as_of = as_of or d.as_of
    frame, keys = resolve_cells(spark, metrics, projects, codes, as_of, d)
    rows = envelope(leaderboards(sources, frame), keys, as_of)
    return rows.drop("cell_id"), keys.drop("cell_id")


def _store_rows(store: SnapshotStore, table: str) -> DataFrame:
    df = store.read(table)
    return df.select(*STORE_COLUMNS)


def snapshot_envelope(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """One cell's leaderboard with its context, rank and calculation time."""
    sources = load_sources(spark, location)
    frame = cells_frame(spark, [Cell("activities", d.project_slug, d.date_from, d.date_to,
                                     d.tenant_id, d.bots, d.limit, 0)])
    keys = spark.createDataFrame(
        [(0, METRIC_NAME_PREFIX + "activities", d.time_range, d.project_slug, d.date_from,
          d.date_to)],
        "cell_id long, metric_name string, time_range string, project_slug string, "
        "date_from date, date_to date")
    return envelope(leaderboards(sources, frame), keys, d.as_of).select(*STORE_COLUMNS)


def schema_normalize(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """Stored column types of the activities leaderboard result."""
    from metricboard.catalog.leaderboards import lead_activities
    result = lead_activities(spark, location, d).drop("row_number")
    schema = normalize_schema(result.schema)
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, stored_type string")


def snapshot_write(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS,
                   mode: str = "replace") -> DataFrame:
    """Computed cells written over the stored history; the whole store read back."""
    store = adopted_store(spark, location)
    rows, keys = computed_rows(spark, location, d)
    store.write_cells(HISTORY_TABLE, rows, keys, d.as_of, mode=mode)
    return _store_rows(store, HISTORY_TABLE)


def snapshot_upsert(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """As ``snapshot_write`` with the row-by-row ``merge`` mode."""
    return snapshot_write(spark, location, d, mode="merge")


def drop_rebuild(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """The table rebuilt from this run's cells alone."""
    store = adopted_store(spark, location)
    rows, keys = computed_rows(spark, location, d)
    store.write_cells(HISTORY_TABLE, rows, keys, d.as_of, rebuild=True)
    return _store_rows(store, HISTORY_TABLE).select(
        "metric_name", "time_range", "project_slug", "last_calculated_at", "date_from",
        "date_to", "row_number", "memberid", "platform", "username", "contributions")


def per_project_tables(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS,
                       base: str = "board") -> DataFrame:
    """Each project's rows in its own table ``<base>_<identifier>``."""
    store = SnapshotStore(spark, scratch_path(spark, "store"))
    rows, keys = computed_rows(spark, location, d)
    targets = keys.select(F.concat(F.lit(base + "_"), to_identifier("project_slug")).alias("t"))
    out = None
    for t in sorted(r.t for r in targets.distinct().collect()):
        ident = t[len(base) + 1:]
        sel_rows = rows.where(to_identifier("project_slug") == F.lit(ident))
        sel_keys = keys.where(to_identifier("project_slug") == F.lit(ident))
        store.write_cells(t, sel_rows, sel_keys, d.as_of)
        back = store.read(t)
        if back is None:
            continue
        back = back.select(F.lit(t).alias("table_name"), "metric_name", "time_range",
                           "project_slug", "last_calculated_at", "date_from", "date_to",
                           "row_number", "memberid", "platform", "username", "contributions")
        out = back if out is None else out.unionByName(back)
    if out is None:
        return spark.createDataFrame([], "table_name string, metric_name string, time_range string, "
                                     "project_slug string, last_calculated_at timestamp_ntz, "
                                     "date_from date, date_to date, row_number int, memberid string, "
                                     "platform string, username string, contributions bigint")
    return out


def lookup_layout(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """Stored history laid out for lookups by metric, then one project's rows looked up."""
    store = SnapshotStore(spark, scratch_path(spark, "store"))
    store.set_lookup(HISTORY_TABLE, ["metric"])
    store.import_rows(HISTORY_TABLE, stored_history(spark, location).select(*STORE_COLUMNS))
    slug, code = _busiest_context(spark, location)
    rows = store.read(HISTORY_TABLE)
    return rows.where((F.col("project_slug") == slug) & (F.col("time_range") == code)).select(
        *STORE_COLUMNS)


def _busiest_context(spark: SparkSession, location: str) -> tuple[str, str]:
    """The stored (project, range) with most rows; ties to the smallest key."""
    snaps = read_table(spark, location, "metric_snapshots")
    top = snaps.groupBy("project_slug", "time_range").count().orderBy(
        F.col("count").desc(), "project_slug", "time_range").limit(1).collect()
    return (top[0].project_slug, top[0].time_range) if top else (DEFAULTS.project_slug,
                                                                 DEFAULTS.time_range)


def snapshot_lookup(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS,
                    slug: str | None = None, code: str | None = None,
                    metric_label: str | None = None) -> DataFrame:
    """Stored rows of one project and range (optionally one metric)."""
    if slug is None or code is None:
        slug, code = _busiest_context(spark, location)
    snaps = read_table(spark, location, "metric_snapshots")
    cond = (F.col("project_slug") == slug) & (F.col("time_range") == code)
    if metric_label is not None:
        cond = cond & (F.col("metric") == metric_label)
    return snaps.where(cond)


def progress_report(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS,
                    limit: int = 60) -> DataFrame:
    snaps = read_table(spark, location, "metric_snapshots")
    groups = snaps.groupBy("project_slug", "time_range", "metric").agg(
        F.min("date_from").alias("date_from"), F.max("date_to").alias("date_to"),
        F.max("row_number").alias("max_row"), F.count(F.lit(1)).alias("records"),
        F.max("last_calculated_at").alias("calculated_at"),
        F.max("all_contributions").alias("all_contributions"),
        F.max("all_contributors").alias("all_contributors"),
        F.avg("percent_total").alias("avg_percent_total"),
        F.avg("change_from_previous").alias("avg_change_from_previous"))
    # A distributed top-k (each partition keeps its best rows), not a global window.
    return groups.orderBy(F.col("calculated_at").desc(), "project_slug", "time_range",
                          "metric").limit(limit)


def snapshot_sizes(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    snaps = read_table(spark, location, "metric_snapshots")
    return snaps.groupBy("project_slug", "time_range").agg(F.max("row_number").alias("max_row"))


def _chosen_context(spark: SparkSession, location: str, older: bool) -> dict:
    """A stored context to act on: the latest window of the (metric, range,
    project) group with most windows; ties to the smallest key."""
    hist = stored_history(spark, location)
    ctx = hist.select("metric_name", "time_range", "project_slug", "date_from", "date_to").distinct()
    w = Window.partitionBy("metric_name", "time_range", "project_slug")
    ranked = ctx.withColumn("_n", F.count(F.lit(1)).over(w)).withColumn(
        "_last", F.max("date_to").over(w))
    top = ranked.where(F.col("date_to") == F.col("_last")).orderBy(
        F.col("_n").desc(), "metric_name", "time_range", "project_slug").limit(1).collect()[0]
    return top.asDict()


def delete_by_keys(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS,
                   keys: str = "tr,ps") -> DataFrame:
    """Stored rows of one cell's metric matching it on the chosen keys, removed."""
    items = list(dict.fromkeys(k.strip() for k in keys.split(",")))
    if not items or any(k not in DELETE_KEYS for k in items):
        raise ValueError(f"invalid delete keys {keys!r}")
    store = adopted_store(spark, location)
    cell = _chosen_context(spark, location, older=False)
    target = spark.createDataFrame([tuple(cell[k] for k in CELL_KEY)],
                                   "metric_name string, time_range string, project_slug string, "
                                   "date_from date, date_to date")
    store.delete_matching(HISTORY_TABLE, target, [DELETE_KEYS[k] for k in items])
    return _store_rows(store, HISTORY_TABLE).select(
        "time_range", "project_slug", "date_from", "date_to", "row_number", "metric",
        "last_calculated_at", "memberid", "contributions")


def cleanup_superseded(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """Older snapshots of a computed cell's metric, range and project, removed."""
    store = adopted_store(spark, location)
    cell = _chosen_context(spark, location, older=True)
    computed = spark.createDataFrame([tuple(cell[k] for k in CELL_KEY)],
                                     "metric_name string, time_range string, project_slug string, "
                                     "date_from date, date_to date")
    store.cleanup(HISTORY_TABLE, computed, d.as_of)
    return _store_rows(store, HISTORY_TABLE).select(
        "time_range", "project_slug", "date_from", "date_to", "row_number", "metric",
        "last_calculated_at", "memberid", "contributions")


# Reference SQL of the read-only snapshot reports (DuckDB dialect).
BUSIEST_CONTEXT_SQL = """
SELECT project_slug, time_range FROM metric_snapshots GROUP BY ALL
ORDER BY count(*) DESC, project_slug, time_range LIMIT 1"""

SNAPSHOT_LOOKUP_SQL = """
SELECT s.* FROM metric_snapshots s JOIN ({busiest}) b
  ON s.project_slug = b.project_slug AND s.time_range = b.time_range"""

PROGRESS_SQL = """
SELECT project_slug, time_range, metric, min(date_from) AS date_from, max(date_to) AS date_to,
       max(row_number) AS max_row, count(*) AS records, max(last_calculated_at) AS calculated_at,
       max(all_contributions) AS all_contributions, max(all_contributors) AS all_contributors,
       avg(percent_total) AS avg_percent_total,
       avg(change_from_previous) AS avg_change_from_previous
FROM metric_snapshots GROUP BY project_slug, time_range, metric
ORDER BY calculated_at DESC, project_slug, time_range, metric LIMIT {limit}"""

SIZES_SQL = """
SELECT project_slug, time_range, max(row_number) AS max_row FROM metric_snapshots
GROUP BY project_slug, time_range"""


ENVELOPE_SQL = """
SELECT 'contr-lead-activities' AS metric_name, '{code}' AS time_range, '{slug}' AS project_slug,
       TIMESTAMP '{as_of}' AS last_calculated_at, DATE '{date_from}' AS date_from,
       DATE '{date_to}' AS date_to, row_number, metric, logo_url, memberid, platform, username,
       is_bot, contributions, prev_contributions, all_contributions, percent_total,
       change_from_previous, all_contributors
FROM ({board})"""


def snapshots_reference_sql(d: ReportDefaults = DEFAULTS) -> dict[str, str]:
    from metricboard.catalog.leaderboards import leaderboard_sql
    return {
        "snapshot_envelope": ENVELOPE_SQL.format(
            code=d.time_range, slug=d.project_slug, as_of=d.as_of, date_from=d.date_from,
            date_to=d.date_to, board=leaderboard_sql("activities", d)),
        "snapshot_lookup": SNAPSHOT_LOOKUP_SQL.format(busiest=BUSIEST_CONTEXT_SQL),
        "progress_report": PROGRESS_SQL.format(limit=60),
        "snapshot_sizes": SIZES_SQL,
    }
