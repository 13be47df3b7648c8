"""Row-level reports: the predicates, joins and scalar functions on their own.

Each report applies one building block of the leaderboards to a whole
table, so it can be inspected and checked in isolation. Activity reports
return one row per distinct event id (repeated ids are exact copies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricboard.catalog.defaults import DEFAULTS, ReportDefaults
from metricboard.functions import columns as C
from metricboard.operators import filters as FL
from metricboard.operators.joins import broadcast_if_small, only_active, with_members, with_projects
from metricboard.plans.leaderboard import IDENTITY, contribution_rows
from metricboard.sources.tables import load_sources, read_table


def _acts(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "activities")


def source_scan(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """The activity log exactly as stored, with its declared types."""
    load_sources(spark, location)
    return _acts(spark, location)


def filter_type(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    return _acts(spark, location).where(FL.of_type(*d.types)).select("id", "type").distinct()


def filter_contribution(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    return _acts(spark, location).where(FL.is_contribution()).select("id", "type").distinct()


def filter_tenant(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    return _acts(spark, location).where(FL.for_tenant(d.tenant_id)).select(
        "id", "tenantid").distinct()


def filter_live(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    return _acts(spark, location).where(FL.is_live()).select("id").distinct()


def filter_window(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    return _acts(spark, location).where(
        FL.in_window("timestamp", d.date_from, d.date_to)).select("id", "timestamp").distinct()


def filter_bots(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    members = read_table(spark, location, "mv_members")
    return members.where(FL.bot_policy(d.bots)).select("id", "is_bot")


def filter_project(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    projects = read_table(spark, location, "mv_subprojects").where(FL.for_projects(d.project_slug))
    acts = _acts(spark, location).select("id", "segmentid")
    return acts.join(broadcast_if_small(projects.select(F.col("id").alias("_sid"))),
                     F.col("segmentid") == F.col("_sid"), "left_semi").distinct()


def contribution_key(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS,
                     fallback: bool = True) -> DataFrame:
    return _acts(spark, location).select(
        "id", FL.contribution_key(fallback).alias("key")).distinct()


def join_members(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    acts = _acts(spark, location).select("id", "memberid")
    members = read_table(spark, location, "mv_members")
    return with_members(acts, members).select("id", "memberid", "logo_url", "is_bot").distinct()


def join_projects(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    acts = _acts(spark, location).select("id", "segmentid")
    projects = read_table(spark, location, "mv_subprojects")
    return with_projects(acts, projects).select("id", "segmentid", "project_slug").distinct()


def json_flag(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    return _acts(spark, location).select(
        "id", C.json_flag("attributes", FL.MAIN_BRANCH_FIELD).alias("is_main")).distinct()


def url_base(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    return _acts(spark, location).where(F.col("url").isNotNull()).select(
        "id", C.url_base("url").alias("url_base")).distinct()


def non_blank(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    return read_table(spark, location, "mv_subprojects").select(
        "id", C.non_blank("project_slug").alias("non_blank"))


def to_identifier(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    return read_table(spark, location, "mv_subprojects").where(
        F.col("project_slug").isNotNull()).select(
        "id", C.to_identifier("project_slug").alias("identifier"))


def period_start(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    ts = F.col("timestamp")
    return _acts(spark, location).select(
        "id",
        C.period_start(ts, "day").alias("day_start"),
        C.period_start(ts, "week").alias("week_start"),
        C.period_start(ts, "month").alias("month_start"),
        C.period_start(ts, "quarter").alias("quarter_start"),
        C.period_start(ts, "year").alias("year_start"),
    ).distinct()


def adjacent_day(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    return _acts(spark, location).select(
        "id", C.next_day_start("timestamp").alias("next_day_start"),
        C.prev_day_start("timestamp").alias("prev_day_start")).distinct()


def format_time(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    return _acts(spark, location).select(
        "id", C.to_ymdhms("timestamp").alias("ymdhms"),
        C.to_ymd("timestamp", quoted=True).alias("ymd_quoted")).distinct()


def parse_time(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    req = read_table(spark, location, "range_requests")
    return req.where(F.col("date_from").isNotNull() | F.col("date_to").isNotNull()).select(
        "request_id", C.parse_time("date_from").alias("from_ts"),
        C.parse_time("date_to").alias("to_ts"))


def shift_months(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    req = read_table(spark, location, "range_requests")
    day = F.to_date("as_of")
    return req.select("request_id", day.alias("d"), C.shift_months(day, d.shift).alias("shifted"))


def casts(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    snaps = read_table(spark, location, "metric_snapshots")
    return snaps.select(
        "time_range", "project_slug", "date_from", "date_to", "row_number",
        C.to_float8("contributions").alias("contributions_float"),
        C.day_start(F.col("date_from")).alias("date_from_ts"),
        F.col("row_number").cast("string").alias("row_number_text"))


def previous_window(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    snaps = read_table(spark, location, "metric_snapshots").select("date_from", "date_to").distinct()
    lo, hi = C.previous_window("date_from", "date_to")
    return snaps.select("date_from", "date_to", lo.alias("prev_from"), hi.alias("prev_to"))


def semi_join_current(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """Previous-window rows of identities that are active in the current window."""
    sources = load_sources(spark, location)
    prev_lo = d.date_from - (d.date_to - d.date_from)
    curr = contribution_rows(sources, tenant_id=d.tenant_id, bots=d.bots, date_from=d.date_from,
                             date_to=d.date_to).where(F.col("project_slug") == d.project_slug)
    prev = contribution_rows(sources, tenant_id=d.tenant_id, bots=d.bots, date_from=prev_lo,
                             date_to=d.date_from).where(F.col("project_slug") == d.project_slug)
    return only_active(prev.select("id", *IDENTITY), curr.select(*IDENTITY), IDENTITY).distinct()


# Reference SQL of each report above (DuckDB dialect, tables as views);
# placeholders are filled from the report defaults.
_JSON_MAIN = ("coalesce((CASE WHEN json_valid(attributes) "
              "THEN json_extract_string(attributes, '$.isMainBranch') END) = 'true', false)")
_COUNTED = ("(type IN ('issue-comment', 'issues-closed', 'issues-opened', 'pull_request-closed', "
            "'pull_request-comment', 'pull_request-merged', 'pull_request-opened', "
            "'pull_request-review-thread-comment', 'pull_request-reviewed') OR "
            "(type IN ('committed-commit', 'co-authored-commit', 'authored-commit') AND "
            + _JSON_MAIN + "))")
_QUALIFYING = """
  SELECT a.*, m.logo_url, m.is_bot, p.project_slug FROM activities a
  JOIN mv_members m ON a.memberid = m.id JOIN mv_subprojects p ON a.segmentid = p.id
  WHERE a.deletedat IS NULL AND a.tenantid = '{tenant}' AND {bots}
    AND a.timestamp >= TIMESTAMP '{lo}' AND a.timestamp < TIMESTAMP '{hi}'
    AND """ + _COUNTED.replace("type", "a.type").replace("attributes", "a.attributes")

ROWS_REFERENCE_SQL = {
    "source_scan": "SELECT * FROM activities",
    "filter_type": "SELECT DISTINCT id, type FROM activities WHERE type IN ({types})",
    "filter_contribution": "SELECT DISTINCT id, type FROM activities WHERE " + _COUNTED,
    "filter_tenant": "SELECT DISTINCT id, tenantid FROM activities WHERE tenantid = '{tenant}'",
    "filter_live": "SELECT DISTINCT id FROM activities WHERE deletedat IS NULL",
    "filter_window": ("SELECT DISTINCT id, timestamp FROM activities WHERE "
                      "timestamp >= TIMESTAMP '{date_from}' AND timestamp < TIMESTAMP '{date_to}'"),
    "filter_bots": "SELECT id, is_bot FROM mv_members WHERE {member_bots}",
    "filter_project": ("SELECT DISTINCT id, segmentid FROM activities WHERE segmentid IN "
                       "(SELECT id FROM mv_subprojects WHERE project_slug = '{slug}')"),
    "contribution_key": (
        "SELECT DISTINCT id, CASE WHEN type = 'authored-commit' THEN sourceid "
        "WHEN type IN ('committed-commit', 'co-authored-commit') THEN sourceparentid "
        "ELSE id END AS key FROM activities"),
    "join_members": ("SELECT DISTINCT a.id, a.memberid, m.logo_url, m.is_bot FROM activities a "
                     "JOIN mv_members m ON a.memberid = m.id"),
    "join_projects": ("SELECT DISTINCT a.id, a.segmentid, p.project_slug FROM activities a "
                      "JOIN mv_subprojects p ON a.segmentid = p.id"),
    "json_flag": "SELECT DISTINCT id, " + _JSON_MAIN + " AS is_main FROM activities",
    "url_base": ("SELECT DISTINCT id, split_part(url, '#', 1) AS url_base FROM activities "
                 "WHERE url IS NOT NULL"),
    "non_blank": ("SELECT id, coalesce(trim(project_slug, ' ') <> '', false) AS non_blank "
                  "FROM mv_subprojects"),
    "to_identifier": ("SELECT id, replace(lower(project_slug), '-', '_') AS identifier "
                      "FROM mv_subprojects WHERE project_slug IS NOT NULL"),
    "period_start": (
        "SELECT DISTINCT id, CAST(timestamp AS DATE) AS day_start, "
        "CAST(date_trunc('week', timestamp) AS DATE) AS week_start, "
        "CAST(date_trunc('month', timestamp) AS DATE) AS month_start, "
        "CAST(date_trunc('quarter', timestamp) AS DATE) AS quarter_start, "
        "CAST(date_trunc('year', timestamp) AS DATE) AS year_start FROM activities"),
    "adjacent_day": (
        "SELECT DISTINCT id, CAST(CAST(timestamp AS DATE) + 1 AS TIMESTAMP) AS next_day_start, "
        "CAST(CAST(timestamp AS DATE) - 1 AS TIMESTAMP) AS prev_day_start FROM activities"),
    "format_time": (
        "SELECT DISTINCT id, strftime(timestamp, '%Y-%m-%d %H:%M:%S') AS ymdhms, "
        "'''' || strftime(timestamp, '%Y-%m-%d') || '''' AS ymd_quoted FROM activities"),
    "shift_months": (
        "SELECT request_id, CAST(as_of AS DATE) AS d, "
        "CAST(date_trunc('month', CAST(as_of AS DATE)) + INTERVAL ({shift}) MONTH "
        "+ (day(as_of) - 1) * INTERVAL 1 DAY AS DATE) AS shifted FROM range_requests"),
    "casts": (
        "SELECT time_range, project_slug, date_from, date_to, row_number, "
        "CAST(contributions AS DOUBLE) AS contributions_float, "
        "CAST(date_from AS TIMESTAMP) AS date_from_ts, "
        "CAST(row_number AS VARCHAR) AS row_number_text FROM metric_snapshots"),
    "previous_window": (
        "SELECT date_from, date_to, date_from - CAST(date_to - date_from AS INTEGER) AS prev_from, "
        "date_from AS prev_to FROM (SELECT DISTINCT date_from, date_to FROM metric_snapshots)"),
    "semi_join_current": (
        "WITH q AS (" + _QUALIFYING + " AND p.project_slug = '{slug}'), "
        "cur AS (SELECT * FROM q WHERE timestamp >= TIMESTAMP '{date_from}'), "
        "prv AS (SELECT * FROM q WHERE timestamp < TIMESTAMP '{date_from}') "
        "SELECT DISTINCT prv.id, prv.memberid, prv.platform, prv.username FROM prv "
        "WHERE EXISTS (SELECT 1 FROM cur WHERE cur.memberid = prv.memberid "
        "AND cur.platform = prv.platform AND cur.username = prv.username)"),
}


def qualifying_sql(d: ReportDefaults = DEFAULTS, lo=None, hi=None) -> str:
    """Reference SQL of the rows the leaderboards count (all projects)."""
    return _QUALIFYING.format(tenant=d.tenant_id, bots=_bot_sql(d.bots, "m."),
                              lo=lo or d.date_from, hi=hi or d.date_to)


def _bot_sql(bots: str, prefix: str = "") -> str:
    return f"{prefix}is_bot = false" if bots == "humans" else f"{prefix}is_bot IS NOT NULL"


def rows_reference_sql(d: ReportDefaults = DEFAULTS) -> dict[str, str]:
    import datetime as dt
    span = (d.date_to - d.date_from).days
    params = dict(
        types=", ".join(f"'{t}'" for t in d.types), tenant=d.tenant_id, date_from=d.date_from,
        date_to=d.date_to, member_bots=_bot_sql(d.bots), slug=d.project_slug, shift=d.shift,
        bots=_bot_sql(d.bots, "m."), lo=d.date_from - dt.timedelta(days=span), hi=d.date_to,
    )
    return {name: sql.format(**params) for name, sql in ROWS_REFERENCE_SQL.items()}
