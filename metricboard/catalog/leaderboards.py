"""Standard leaderboard reports of one project and window.

Each function takes a session and the location of the tables and returns a
DataFrame. The reference SQL beside them states the same results cell by
cell in plain SQL (DuckDB dialect, tables registered as views) and is used
by the tests to check the Spark plans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricboard.catalog.defaults import DEFAULTS, ReportDefaults
from metricboard.functions.columns import percent_change, zero_if_null
from metricboard.plans.leaderboard import (
    IDENTITY,
    OUTPUT_COLUMNS,
    Cell,
    cells_frame,
    identity_counts,
    leaderboard,
    leaderboards,
    previous_count,
)
from metricboard.sources.tables import load_sources

# SQL text of each built-in metric: its row predicate and its counted key.
_MAIN = ("(CASE WHEN json_valid(a.attributes) "
         "THEN json_extract_string(a.attributes, '$.isMainBranch') END) = 'true'")
_ISSUE_PR = ("'issue-comment', 'issues-closed', 'issues-opened', 'pull_request-closed', "
             "'pull_request-comment', 'pull_request-merged', 'pull_request-opened', "
             "'pull_request-review-thread-comment', 'pull_request-reviewed'")
_COMMITS = "'committed-commit', 'co-authored-commit', 'authored-commit'"
_COMMIT_KEY = ("CASE WHEN a.type = 'authored-commit' THEN a.sourceid "
               "WHEN a.type IN ('committed-commit', 'co-authored-commit') THEN a.sourceparentid")
_URL_KEY = "split_part(a.url, '#', 1)"

METRIC_SQL = {
    "activities": (f"(a.type IN ({_ISSUE_PR}) OR (a.type IN ({_COMMITS}) AND {_MAIN}))",
                   f"{_COMMIT_KEY} ELSE a.id END"),
    "commits": (f"(a.type IN ({_COMMITS}) AND {_MAIN})", f"{_COMMIT_KEY} END"),
    "issues-opened": ("a.type = 'issues-opened'", _URL_KEY),
    "issues-closed": ("a.type = 'issues-closed'", _URL_KEY),
    "prs-opened": ("a.type = 'pull_request-opened'", _URL_KEY),
    "prs-closed": ("a.type = 'pull_request-closed'", _URL_KEY),
    "prs-merged": ("a.type = 'pull_request-merged'", _URL_KEY),
    "pr-reviews": ("a.type = 'pull_request-reviewed'", _URL_KEY),
    "pr-comments": ("a.type IN ('pull_request-comment', 'pull_request-review-thread-comment')",
                    "a.id"),
}

BOT_SQL = {"humans": "m.is_bot = false", "all": "m.is_bot IS NOT NULL"}

# Qualifying rows of one metric, project, tenant and bot policy over the
# current and previous windows, with the counted key.
QUALIFYING_ROWS_SQL = """
SELECT a.id, a.type, a.timestamp, a.memberid, a.platform, a.username, m.logo_url, m.is_bot,
       {key} AS key
FROM activities a
JOIN mv_members m ON a.memberid = m.id
JOIN mv_subprojects p ON a.segmentid = p.id
WHERE a.deletedat IS NULL AND a.tenantid = '{tenant}' AND {bots}
  AND p.project_slug = '{slug}' AND {predicate}
  AND a.timestamp >= CAST(DATE '{date_from}' - CAST(DATE '{date_to}' - DATE '{date_from}' AS INTEGER) AS TIMESTAMP)
  AND a.timestamp < TIMESTAMP '{date_to}'
"""

# Per-identity current and previous counts of one cell, with its totals.
CELL_COUNTS_SQL = """
WITH r AS ({rows}),
cur AS (SELECT * FROM r WHERE timestamp >= TIMESTAMP '{date_from}'),
prv AS (SELECT * FROM r WHERE timestamp < TIMESTAMP '{date_from}'),
tot AS (SELECT 1 AS cell, count(DISTINCT key) AS all_contributions,
               count(DISTINCT (memberid, platform, username)) AS all_contributors FROM cur),
c AS (SELECT logo_url, memberid, platform, username, is_bot,
             count(DISTINCT key) AS contributions FROM cur GROUP BY ALL),
p AS (SELECT memberid, platform, username, count(DISTINCT key) AS contributions
      FROM prv GROUP BY ALL),
j AS (
  SELECT 1 AS cell, c.*, p.contributions AS prev FROM c LEFT JOIN p
    ON c.memberid = p.memberid AND c.platform = p.platform AND c.username = p.username)
"""

# One cell's ranked leaderboard, paged by limit and offset.
LEADERBOARD_SQL = CELL_COUNTS_SQL.rstrip() + """,
ranked AS (
  SELECT j.*, row_number() OVER (ORDER BY contributions DESC, memberid ASC NULLS LAST,
                                 platform ASC NULLS LAST, username ASC NULLS LAST) AS rn
  FROM j)
SELECT '{label}' AS metric, CAST(rn - {offset} AS INTEGER) AS row_number, logo_url, memberid,
       platform, username, is_bot, CAST(contributions AS BIGINT) AS contributions,
       CAST(coalesce(prev, 0) AS BIGINT) AS prev_contributions,
       CAST(t.all_contributions AS BIGINT) AS all_contributions,
       CASE WHEN t.all_contributions <> 0
            THEN 100.0::DOUBLE * (contributions::DOUBLE / t.all_contributions::DOUBLE) END
         AS percent_total,
       CASE WHEN prev IS NULL THEN 100.0::DOUBLE
            WHEN prev <> 0 THEN 100.0::DOUBLE * ((contributions - prev)::DOUBLE / prev::DOUBLE)
       END AS change_from_previous,
       CAST(t.all_contributors AS BIGINT) AS all_contributors
FROM ranked JOIN tot t ON t.cell = ranked.cell
WHERE rn > {offset} AND rn <= {offset} + {limit}
"""


def leaderboard_sql(label: str, d: ReportDefaults = DEFAULTS, *, limit: int | None = None,
                    offset: int = 0, slug: str | None = None, date_from: dt.date | None = None,
                    date_to: dt.date | None = None) -> str:
    predicate, key = METRIC_SQL[label]
    params = dict(
        tenant=d.tenant_id, bots=BOT_SQL[d.bots], slug=slug if slug is not None else d.project_slug,
        predicate=predicate, key=key, date_from=date_from or d.date_from,
        date_to=date_to or d.date_to,
    )
    rows = QUALIFYING_ROWS_SQL.format(**params)
    return LEADERBOARD_SQL.format(rows=rows, label=label, offset=offset,
                                  limit=limit if limit is not None else d.limit, **params)


# Reports derived from one cell's counts (DuckDB dialect).
DERIVED_SQL = {
    "contributor_counts": (
        "SELECT logo_url, memberid, platform, username, is_bot, "
        "CAST(contributions AS BIGINT) AS contributions FROM c"),
    "left_join_previous": (
        "SELECT memberid, platform, username, CAST(contributions AS BIGINT) AS contributions, "
        "CAST(prev AS BIGINT) AS prev_contributions FROM j"),
    "previous_period": (
        "SELECT memberid, platform, username, CAST(prev AS BIGINT) AS prev_contributions "
        "FROM j WHERE prev IS NOT NULL"),
    "zero_if_null": (
        "SELECT memberid, platform, username, CAST(prev AS BIGINT) AS prev_raw, "
        "CAST(coalesce(prev, 0) AS BIGINT) AS prev_contributions FROM j"),
    "change_from_previous": (
        "SELECT memberid, platform, username, CAST(contributions AS BIGINT) AS contributions, "
        "CAST(prev AS BIGINT) AS prev, CASE WHEN prev IS NULL THEN 100.0::DOUBLE "
        "WHEN prev <> 0 THEN 100.0::DOUBLE * ((contributions - prev)::DOUBLE / prev::DOUBLE) "
        "END AS change_from_previous FROM j"),
    "cross_join_totals": (
        "SELECT memberid, platform, username, CAST(contributions AS BIGINT) AS contributions, "
        "CAST(t.all_contributions AS BIGINT) AS all_contributions, "
        "CAST(t.all_contributors AS BIGINT) AS all_contributors FROM j JOIN tot t ON t.cell = j.cell"),
    "contribution_total": (
        "SELECT CAST(coalesce(max(all_contributions), 0) AS BIGINT) AS contributions FROM tot"),
}


def derived_sql(name: str, d: ReportDefaults = DEFAULTS) -> str:
    predicate, key = METRIC_SQL["activities"]
    params = dict(tenant=d.tenant_id, bots=BOT_SQL[d.bots], slug=d.project_slug,
                  predicate=predicate, key=key, date_from=d.date_from, date_to=d.date_to)
    base = CELL_COUNTS_SQL.format(rows=QUALIFYING_ROWS_SQL.format(**params), **params)
    return base + DERIVED_SQL[name]


def leaderboards_reference_sql(d: ReportDefaults = DEFAULTS) -> dict[str, str]:
    """Reference SQL of the leaderboard reports, by report name."""
    out = {f"lead_{label.replace('-', '_')}": leaderboard_sql(label, d) for label in METRIC_SQL}
    out.update({name: derived_sql(name, d) for name in DERIVED_SQL})
    paged = leaderboard_sql("activities", d, limit=d.page_limit, offset=d.page_offset)
    out["page_offset"] = (
        "SELECT metric, row_number, memberid, platform, username, contributions, "
        "prev_contributions, all_contributions, percent_total, change_from_previous, "
        f"all_contributors FROM ({paged})")
    out["union_metrics"] = " UNION ALL ".join(
        f"SELECT * FROM ({leaderboard_sql(m, d)})" for m in d.metrics)
    return out


def _lead(spark: SparkSession, location: str, label: str, d: ReportDefaults) -> DataFrame:
    sources = load_sources(spark, location)
    return leaderboard(sources, label, d.project_slug, d.date_from, d.date_to, d.tenant_id,
                       d.bots, d.limit, 0)


def lead_activities(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """All contributions, commits counted once per identity."""
    return _lead(spark, location, "activities", d)


def lead_commits(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """Distinct main-branch commits."""
    return _lead(spark, location, "commits", d)


def lead_issues_opened(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    return _lead(spark, location, "issues-opened", d)


def lead_issues_closed(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    return _lead(spark, location, "issues-closed", d)


def lead_prs_opened(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    return _lead(spark, location, "prs-opened", d)


def lead_prs_closed(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    return _lead(spark, location, "prs-closed", d)


def lead_prs_merged(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    return _lead(spark, location, "prs-merged", d)


def lead_pr_reviews(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """Distinct pull requests reviewed (not review events)."""
    return _lead(spark, location, "pr-reviews", d)


def lead_pr_comments(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """Pull-request comment events."""
    return _lead(spark, location, "pr-comments", d)


def union_metrics(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """Several metrics' leaderboards of one project and window, stacked.

    All metrics come from one scan: they are cells of one bulk plan.
    """
    sources = load_sources(spark, location)
    cells = [Cell(m, d.project_slug, d.date_from, d.date_to, d.tenant_id, d.bots, d.limit, 0)
             for m in d.metrics]
    return leaderboards(sources, cells_frame(spark, cells)).select(*OUTPUT_COLUMNS)


def page_offset(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """One page of the activities leaderboard, ranks renumbered from 1."""
    sources = load_sources(spark, location)
    return leaderboard(sources, "activities", d.project_slug, d.date_from, d.date_to,
                       d.tenant_id, d.bots, d.page_limit, d.page_offset).select(
        "metric", "row_number", "memberid", "platform", "username", "contributions",
        "prev_contributions", "all_contributions", "percent_total", "change_from_previous",
        "all_contributors")


def _single_cell(spark: SparkSession, location: str, d: ReportDefaults, previous: bool = True):
    sources = load_sources(spark, location)
    cells = cells_frame(spark, [Cell("activities", d.project_slug, d.date_from, d.date_to,
                                     d.tenant_id, d.bots, None, 0)])
    return identity_counts(sources, cells, previous=previous)


def contributor_counts(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """Every identity's current count; no label, totals, comparison or limit."""
    identities, _ = _single_cell(spark, location, d, previous=False)
    return identities.select("logo_url", *IDENTITY, "is_bot", "contributions")


def left_join_previous(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """Current count with the previous-window count, NULL without a match."""
    identities, _ = _single_cell(spark, location, d)
    return identities.select(*IDENTITY, "contributions",
                             previous_count().alias("prev_contributions"))


def previous_period(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """Previous-window counts of identities that are also active now."""
    identities, _ = _single_cell(spark, location, d)
    prev = previous_count()
    return identities.where(prev.isNotNull()).select(*IDENTITY, prev.alias("prev_contributions"))


def zero_if_null_report(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """Raw previous count next to its displayed form (missing shown as 0)."""
    identities, _ = _single_cell(spark, location, d)
    prev = previous_count()
    return identities.select(*IDENTITY, prev.alias("prev_raw"),
                             zero_if_null(prev).alias("prev_contributions"))


def change_from_previous(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    identities, _ = _single_cell(spark, location, d)
    prev = previous_count()
    return identities.select(*IDENTITY, "contributions", prev.alias("prev"),
                             percent_change(F.col("contributions"), prev).alias(
                                 "change_from_previous"))


def cross_join_totals(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """Each identity's count with the window's totals attached."""
    identities, totals = _single_cell(spark, location, d, previous=False)
    return identities.join(totals, "cell_id").select(
        *IDENTITY, "contributions", "all_contributions", "all_contributors")


def contribution_total(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """The window's distinct contributions as one row, 0 without data."""
    _, totals = _single_cell(spark, location, d, previous=False)
    one = spark.range(1).select(F.lit(0).cast("long").alias("cell_id"))
    return one.join(totals, "cell_id", "left").select(
        F.coalesce("all_contributions", F.lit(0)).cast("long").alias("contributions"))
