"""Per-project measures of one window, for every project at once.

These are the aggregations of the leaderboards evaluated over all projects
in a single pass: distinct keys, distinct items, events, contributors,
shares, ranks and totals. Project slugs are grouped as stored, so NULL and
blank slugs form groups of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricboard.catalog.defaults import DEFAULTS, ReportDefaults
from metricboard.catalog.rows import _QUALIFYING, _bot_sql
from metricboard.functions.columns import percent_of_total
from metricboard.operators.ranking import identity_order, sequence_rank, top_k as top_k_rows
from metricboard.plans.leaderboard import IDENTITY, Cell, cells_frame, contribution_rows, identity_counts
from metricboard.plans.metrics import BUILTIN, LABELS
from metricboard.session import materialize
from metricboard.sources.tables import load_sources

URL_TYPES = ("issues-opened", "issues-closed", "pull_request-opened", "pull_request-closed",
             "pull_request-merged", "pull_request-reviewed")


def _rows(spark: SparkSession, location: str, d: ReportDefaults, **kw) -> DataFrame:
    sources = load_sources(spark, location)
    return contribution_rows(sources, tenant_id=d.tenant_id, bots=d.bots, date_from=d.date_from,
                             date_to=d.date_to, **kw)


def _null_safe_join(left: DataFrame, right: DataFrame, by: list[str], how: str = "inner") -> DataFrame:
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in by],
                     *[c for c in right.columns if c not in by])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in by]
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in by])


def count_distinct_key(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    rows = _rows(spark, location, d)
    return rows.groupBy("project_slug").agg(
        F.count_distinct("key").cast("long").alias("contributions"))


def count_distinct_url(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    rows = _rows(spark, location, d, counted_only=False).where(F.col("type").isin(list(URL_TYPES)))
    return rows.groupBy("project_slug", "type").agg(
        F.count_distinct(F.substring_index("url", "#", 1)).cast("long").alias("items"))


def count_events(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    rows = _rows(spark, location, d, counted_only=False)
    return rows.groupBy("project_slug", "type").agg(
        F.count_distinct("id").cast("long").alias("events"))


def count_contributors(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    rows = _rows(spark, location, d).select("project_slug", *IDENTITY).distinct()
    return rows.groupBy("project_slug").agg(F.count(F.lit(1)).cast("long").alias("contributors"))


def _per_identity(spark: SparkSession, location: str, d: ReportDefaults,
                  metrics=None) -> tuple[DataFrame, DataFrame]:
    kw = {"metrics": [BUILTIN[m] for m in metrics]} if metrics else {}
    rows = _rows(spark, location, d, **kw)
    if not metrics:
        rows = rows.withColumn("metric", F.lit("activities"))
    by = ["metric", "project_slug"]
    # Read by the counts and by both totals, so the log is scanned once.
    per_key = materialize(rows.select(*by, *IDENTITY, "key").distinct())
    ident = per_key.groupBy(*by, *IDENTITY).agg(F.count("key").cast("long").alias("contributions"))
    keys = per_key.where(F.col("key").isNotNull()).groupBy(*by).agg(
        F.count_distinct("key").cast("long").alias("all_contributions"))
    people = ident.groupBy(*by).agg(F.count(F.lit(1)).cast("long").alias("all_contributors"))
    totals = _null_safe_join(people, keys, by, "left").withColumn(
        "all_contributions", F.coalesce("all_contributions", F.lit(0)).cast("long"))
    return ident, totals


def percent_total(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    ident, totals = _per_identity(spark, location, d)
    joined = _null_safe_join(ident, totals, ["metric", "project_slug"])
    return joined.select(
        "project_slug", *IDENTITY, "contributions", "all_contributions",
        percent_of_total("contributions", "all_contributions").alias("percent_total"))


def period_totals(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    _, totals = _per_identity(spark, location, d, metrics=LABELS)
    return totals.select("metric", "project_slug", "all_contributions", "all_contributors")


def row_number(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """Every identity of every project numbered 1..n, without gathering a project in one task."""
    ident, _ = _per_identity(spark, location, d)
    ranked = sequence_rank(ident.drop("metric"), ["project_slug"], identity_order())
    return ranked.select("project_slug", *IDENTITY, "contributions", "row_number")


def top_k(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    ident, _ = _per_identity(spark, location, d)
    ranked = top_k_rows(ident.drop("metric"), d.top_k, ["project_slug"], identity_order())
    return ranked.select("project_slug", *IDENTITY, "contributions",
                         F.col("row_number").cast("int").alias("row_number"))


def group_by_identity(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """Current counts per identity of all nine metrics of one project, from one scan."""
    sources = load_sources(spark, location)
    cells = [Cell(m, d.project_slug, d.date_from, d.date_to, d.tenant_id, d.bots, None, 0)
             for m in LABELS]
    frame = cells_frame(spark, cells)
    identities, _ = identity_counts(sources, frame, previous=False)
    labels = F.broadcast(frame.select("cell_id", "metric"))
    return identities.join(labels, "cell_id").select(
        "metric", *IDENTITY, "logo_url", "is_bot", "contributions")


# Reference SQL of the reports above (DuckDB dialect).
_KEYED = ("SELECT q.*, CASE WHEN type = 'authored-commit' THEN sourceid "
          "WHEN type IN ('committed-commit', 'co-authored-commit') THEN sourceparentid "
          "ELSE id END AS key FROM ({qualifying}) q")
_ANY_TYPE = """
  SELECT a.*, m.logo_url, m.is_bot, p.project_slug FROM activities a
  JOIN mv_members m ON a.memberid = m.id JOIN mv_subprojects p ON a.segmentid = p.id
  WHERE a.deletedat IS NULL AND a.tenantid = '{tenant}' AND {bots}
    AND a.timestamp >= TIMESTAMP '{lo}' AND a.timestamp < TIMESTAMP '{hi}'"""
_RANKED = ("WITH k AS (" + _KEYED + "), "
           "i AS (SELECT project_slug, memberid, platform, username, count(DISTINCT key) AS "
           "contributions FROM k GROUP BY ALL), "
           "r AS (SELECT i.*, row_number() OVER (PARTITION BY project_slug ORDER BY "
           "contributions DESC, memberid ASC NULLS LAST, platform ASC NULLS LAST, "
           "username ASC NULLS LAST) AS rn FROM i) ")

COUNTS_REFERENCE_SQL = {
    "count_distinct_key": ("WITH k AS (" + _KEYED + ") SELECT project_slug, "
                           "count(DISTINCT key) AS contributions FROM k GROUP BY project_slug"),
    "count_distinct_url": ("SELECT project_slug, type, count(DISTINCT split_part(url, '#', 1)) "
                           "AS items FROM (" + _ANY_TYPE + ") q WHERE type IN ({url_types}) "
                           "GROUP BY project_slug, type"),
    "count_events": ("SELECT project_slug, type, count(DISTINCT id) AS events FROM ("
                     + _ANY_TYPE + ") q GROUP BY project_slug, type"),
    "count_contributors": ("SELECT project_slug, count(*) AS contributors FROM (SELECT DISTINCT "
                           "project_slug, memberid, platform, username FROM ({qualifying}) q) "
                           "GROUP BY project_slug"),
    "percent_total": (
        "WITH k AS (" + _KEYED + "), "
        "i AS (SELECT project_slug, memberid, platform, username, count(DISTINCT key) AS "
        "contributions FROM k GROUP BY ALL), "
        "t AS (SELECT project_slug, count(DISTINCT key) AS all_contributions FROM k GROUP BY ALL) "
        "SELECT i.project_slug, memberid, platform, username, contributions, all_contributions, "
        "CASE WHEN all_contributions <> 0 THEN 100.0::DOUBLE * (contributions::DOUBLE / "
        "all_contributions::DOUBLE) END AS percent_total FROM i JOIN t "
        "ON i.project_slug IS NOT DISTINCT FROM t.project_slug"),
    "row_number": (_RANKED + "SELECT project_slug, memberid, platform, username, contributions, "
                   "CAST(rn AS INTEGER) AS row_number FROM r"),
    "top_k": (_RANKED + "SELECT project_slug, memberid, platform, username, contributions, "
              "CAST(rn AS INTEGER) AS row_number FROM r WHERE rn <= {k}"),
}


def _metric_rows_sql(d: ReportDefaults, slug_filter: str) -> str:
    from metricboard.catalog.leaderboards import METRIC_SQL
    parts = []
    for label in LABELS:
        predicate, key = METRIC_SQL[label]
        parts.append(
            f"SELECT '{label}' AS metric, p.project_slug, a.memberid, a.platform, a.username, "
            f"m.logo_url, m.is_bot, {key} AS key FROM activities a "
            "JOIN mv_members m ON a.memberid = m.id JOIN mv_subprojects p ON a.segmentid = p.id "
            f"WHERE a.deletedat IS NULL AND a.tenantid = '{d.tenant_id}' AND "
            f"{_bot_sql(d.bots, 'm.')} AND a.timestamp >= TIMESTAMP '{d.date_from}' AND "
            f"a.timestamp < TIMESTAMP '{d.date_to}' AND {predicate}{slug_filter}")
    return " UNION ALL ".join(parts)


def counts_reference_sql(d: ReportDefaults = DEFAULTS) -> dict[str, str]:
    qualifying = _QUALIFYING.format(tenant=d.tenant_id, bots=_bot_sql(d.bots, "m."),
                                    lo=d.date_from, hi=d.date_to)
    params = dict(qualifying=qualifying, tenant=d.tenant_id, bots=_bot_sql(d.bots, "m."),
                  lo=d.date_from, hi=d.date_to, k=d.top_k,
                  url_types=", ".join(f"'{t}'" for t in URL_TYPES))
    out = {name: sql.format(**params) for name, sql in COUNTS_REFERENCE_SQL.items()}
    out["period_totals"] = (
        "SELECT metric, project_slug, count(DISTINCT key) AS all_contributions, "
        "count(DISTINCT (memberid, platform, username)) AS all_contributors FROM ("
        + _metric_rows_sql(d, "") + ") GROUP BY metric, project_slug")
    out["group_by_identity"] = (
        "SELECT metric, memberid, platform, username, logo_url, is_bot, "
        "count(DISTINCT key) AS contributions FROM ("
        + _metric_rows_sql(d, f" AND p.project_slug = '{d.project_slug}'")
        + ") GROUP BY ALL")
    return out
