"""Reports on the people and the pace of projects, and the intake of the log behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricboard.catalog.defaults import DEFAULTS, ReportDefaults
from metricboard.catalog.periods import standard_windows, standard_windows_sql
from metricboard.operators.filters import COMMIT_TYPES, ISSUE_PR_TYPES
from metricboard.plans import dependency, intake, open_items as open_item_plans, people, pull_requests, retention
from metricboard.session import scratch_path
from metricboard.sources.tables import load_sources


def person_groups(spark: SparkSession, location: str) -> DataFrame:
    """Which member ids belong to the same person."""
    sources = load_sources(spark, location)
    return people.person_groups(sources.activities, sources.members)


def pr_turnaround(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """Waiting times of pull requests by project and month."""
    return pull_requests.pull_request_turnaround(load_sources(spark, location), d.tenant_id)


def contributor_retention(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """Monthly cohorts of new contributors and how many stay."""
    return retention.contributor_retention(load_sources(spark, location), d.tenant_id, d.bots)


def contributor_dependency(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """Projects that depend on a few people, by year."""
    return dependency.contributor_dependency(load_sources(spark, location), d.tenant_id, d.bots)


def group_totals(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """Contributions and people of groups of projects in the standard periods."""
    return dependency.group_totals(load_sources(spark, location), standard_windows(spark, d.as_of), d.tenant_id, d.bots)


def open_items(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    """Issues and pull requests left open at the end of each month."""
    return open_item_plans.open_items(load_sources(spark, location), d.tenant_id, d.as_of.date())


def activity_intake(spark: SparkSession, location: str) -> DataFrame:
    """The log loaded into a new store, twice, as after a delivery that came again."""
    sources, folder = load_sources(spark, location), scratch_path(spark, "intake")
    for _ in range(2):
        intake.load_events(sources, folder)
    return intake.loaded_events(spark, folder)


# Reference SQL (DuckDB dialect).
PR_TURNAROUND_SQL = """
WITH events AS (
  SELECT p.project_slug, split_part(a.url, '#', 1) AS item, a.type, a.timestamp
  FROM activities a JOIN mv_subprojects p ON a.segmentid = p.id
  WHERE a.tenantid = '{tenant}' AND a.deletedat IS NULL AND a.url IS NOT NULL AND p.project_slug IS NOT NULL),
opened AS (
  SELECT project_slug, item, min(timestamp) AS opened_at FROM events
  WHERE type = 'pull_request-opened' GROUP BY ALL),
requests AS (
  SELECT project_slug, item, opened_at,
         min(timestamp) FILTER (type = 'pull_request-merged' AND timestamp >= opened_at) AS merged_at,
         min(timestamp) FILTER (type = 'pull_request-reviewed' AND timestamp >= opened_at) AS reviewed_at
  FROM opened JOIN events USING (project_slug, item) GROUP BY ALL)
SELECT project_slug, CAST(date_trunc('month', opened_at) AS DATE) AS opened_month, count(*) AS opened,
       count(merged_at) AS merged, count(reviewed_at) AS reviewed,
       median(date_diff('microsecond', opened_at, merged_at) / 3.6e9) AS median_merge_hours,
       median(date_diff('microsecond', opened_at, reviewed_at) / 3.6e9) AS median_review_hours
FROM requests GROUP BY ALL"""

RETENTION_SQL = """
WITH months AS (
  SELECT DISTINCT p.project_slug, a.memberid, a.platform, a.username, CAST(date_trunc('month', a.timestamp) AS DATE) AS month
  FROM activities a JOIN mv_subprojects p ON a.segmentid = p.id JOIN mv_members m ON a.memberid = m.id
  WHERE a.tenantid = '{tenant}' AND a.deletedat IS NULL AND m.is_bot = false AND p.project_slug IS NOT NULL
    AND (a.type IN ({plain}) OR (a.type IN ({commits}) AND json_valid(a.attributes)
         AND json_extract_string(CASE WHEN json_valid(a.attributes) THEN a.attributes END, '$.isMainBranch') = 'true'))),
cohorts AS (
  SELECT project_slug, month, min(month) OVER (PARTITION BY project_slug, memberid, platform, username) AS cohort_month
  FROM months),
active AS (
  SELECT project_slug, cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_offset, count(*) AS active
  FROM cohorts GROUP BY ALL)
SELECT project_slug, cohort_month, month_offset, first.active AS cohort_size, a.active,
       100.0 * a.active / first.active AS retention
FROM active a JOIN (SELECT project_slug, cohort_month, active FROM active WHERE month_offset = 0) first
  USING (project_slug, cohort_month)"""

INTAKE_SQL = """
WITH events AS (SELECT DISTINCT * FROM activities),
checked AS (
  SELECT a.*, p.project_slug, m.id AS known_member, m.is_bot, p.id AS known_segment,
         CASE WHEN a.type = 'authored-commit' THEN a.sourceid
              WHEN a.type IN ('committed-commit', 'co-authored-commit') THEN a.sourceparentid ELSE a.id END AS contribution_key,
         json_extract_string(CASE WHEN json_valid(a.attributes) THEN a.attributes END, '$.isMainBranch') AS main
  FROM events a LEFT JOIN mv_members m ON a.memberid = m.id LEFT JOIN mv_subprojects p ON a.segmentid = p.id)
SELECT id, contribution_key, project_slug, CASE
  WHEN deletedat IS NOT NULL THEN 'deleted'
  WHEN type NOT IN ({plain}, {commits}) THEN 'type'
  WHEN type IN ({commits}) AND main IS DISTINCT FROM 'true' THEN 'branch'
  WHEN contribution_key IS NULL THEN 'key'
  WHEN known_member IS NULL THEN 'member'
  WHEN is_bot IS NULL THEN 'bot flag'
  WHEN known_segment IS NULL THEN 'segment'
  WHEN project_slug IS NULL OR trim(project_slug, ' ') = '' THEN 'project' END AS reason
FROM checked"""

# Rows that count as contributions of humans, with their counting key.
CONTRIBUTIONS_SQL = """
  SELECT p.project_slug, p.parent_slug, p.grandparent_slug, a.timestamp, a.memberid, a.platform, a.username,
         CASE WHEN a.type = 'authored-commit' THEN a.sourceid
              WHEN a.type IN ('committed-commit', 'co-authored-commit') THEN a.sourceparentid ELSE a.id END AS key
  FROM activities a JOIN mv_subprojects p ON a.segmentid = p.id
  WHERE a.tenantid = '{tenant}' AND a.deletedat IS NULL AND a.memberid IN (SELECT id FROM mv_members WHERE is_bot = false)
    AND (a.type IN ({plain}) OR (a.type IN ({commits}) AND json_valid(a.attributes)
         AND json_extract_string(CASE WHEN json_valid(a.attributes) THEN a.attributes END, '$.isMainBranch') = 'true'))"""

DEPENDENCY_SQL = """
WITH acts AS (""" + CONTRIBUTIONS_SQL + """),
each AS (
  SELECT project_slug, CAST(year(timestamp) AS INTEGER) AS year, memberid, platform, username, count(DISTINCT key) AS made
  FROM acts WHERE project_slug IS NOT NULL GROUP BY ALL),
placed AS (
  SELECT *, sum(made) OVER (PARTITION BY project_slug, year) AS total,
         sum(made) OVER (PARTITION BY project_slug, year ORDER BY made DESC, memberid, platform, username ROWS UNBOUNDED PRECEDING) AS so_far
  FROM each)
SELECT project_slug, year, count(*) AS contributors, CAST(sum(made) AS BIGINT) AS contributions,
       count(*) FILTER (2 * (so_far - made) < total) AS half_contributors, 100.0 * max(made) / nullif(sum(made), 0) AS top_share
FROM placed GROUP BY ALL"""

GROUP_TOTALS_SQL = """
WITH acts AS (""" + CONTRIBUTIONS_SQL + """),
windows AS ({windows}),
grouped AS (
  SELECT 'parent' AS level, parent_slug AS group_slug, w.time_range, a.* FROM acts a JOIN windows w ON timestamp >= w.date_from AND timestamp < w.date_to
  UNION ALL
  SELECT 'grandparent', grandparent_slug, w.time_range, a.* FROM acts a JOIN windows w ON timestamp >= w.date_from AND timestamp < w.date_to),
people AS (
  SELECT level, group_slug, time_range, memberid, platform, username, count(DISTINCT project_slug) AS n FROM grouped GROUP BY ALL)
SELECT level, group_slug, time_range, contributions, contributors, projects, shared_contributors
FROM (SELECT level, group_slug, time_range, count(DISTINCT key) AS contributions, count(DISTINCT project_slug) AS projects
      FROM grouped WHERE group_slug IS NOT NULL GROUP BY ALL)
JOIN (SELECT level, group_slug, time_range, count(*) AS contributors, count(*) FILTER (n > 1) AS shared_contributors
      FROM people GROUP BY ALL) USING (level, group_slug, time_range)"""

OPEN_ITEMS_SQL = """
WITH events AS (
  SELECT DISTINCT p.project_slug, CASE WHEN a.type LIKE 'issues-%' THEN 'issue' ELSE 'pull request' END AS kind,
         split_part(a.url, '#', 1) AS item, a.timestamp AS moment, a.type NOT LIKE '%-opened' AS closing
  FROM activities a JOIN mv_subprojects p ON a.segmentid = p.id
  WHERE a.tenantid = '{tenant}' AND a.deletedat IS NULL AND a.url IS NOT NULL AND p.project_slug IS NOT NULL
    AND a.type IN ('issues-opened', 'issues-closed', 'pull_request-opened', 'pull_request-closed', 'pull_request-merged')),
turns AS (
  SELECT * FROM events
  QUALIFY closing <> coalesce(lag(closing) OVER (PARTITION BY project_slug, kind, item ORDER BY moment, closing), true)),
spans AS (
  SELECT project_slug, kind, closing, moment, lead(moment) OVER (PARTITION BY project_slug, kind, item ORDER BY moment, closing) AS until FROM turns),
months AS (
  SELECT project_slug, kind, CAST(unnest(generate_series(date_trunc('month', min(moment)),
         date_trunc('month', DATE '{day}') - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM turns GROUP BY project_slug, kind)
SELECT m.project_slug, m.kind, m.month,
       count(*) FILTER (NOT closing AND moment >= month) AS opened, count(*) FILTER (closing AND moment >= month) AS closed,
       count(*) FILTER (NOT closing AND (until IS NULL OR until >= month + INTERVAL 1 MONTH)) AS open_items,
       avg(date_diff('microsecond', moment, month + INTERVAL 1 MONTH) / 8.64e10)
         FILTER (NOT closing AND (until IS NULL OR until >= month + INTERVAL 1 MONTH)) AS mean_open_days
FROM months m JOIN spans s ON s.project_slug = m.project_slug AND s.kind = m.kind AND moment < month + INTERVAL 1 MONTH
GROUP BY ALL"""


def community_reference_sql(d: ReportDefaults = DEFAULTS) -> dict[str, str]:
    quoted = lambda types: ", ".join(f"'{t}'" for t in types)
    values = {"tenant": d.tenant_id, "plain": quoted(ISSUE_PR_TYPES), "commits": quoted(COMMIT_TYPES),
              "windows": standard_windows_sql(d), "day": d.as_of.date()}
    return {"contributor_dependency": DEPENDENCY_SQL.format(**values), "group_totals": GROUP_TOTALS_SQL.format(**values),
            "open_items": OPEN_ITEMS_SQL.format(**values),
            "pr_turnaround": PR_TURNAROUND_SQL.format(**values), "contributor_retention": RETENTION_SQL.format(**values),
            "activity_intake": INTAKE_SQL.format(**values)}
