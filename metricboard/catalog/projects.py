"""Project selection reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricboard.catalog.defaults import DEFAULTS, ReportDefaults
from metricboard.operators import projects as P
from metricboard.plans.jobs import job_projects
from metricboard.sources.tables import load_sources, read_table


def all_projects(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    return P.all_projects(read_table(spark, location, "mv_subprojects"))


def top_projects(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS) -> DataFrame:
    sources = load_sources(spark, location)
    return P.top_projects(sources.activities, sources.projects, d.top_projects, d.as_of)


def select_projects(spark: SparkSession, location: str, d: ReportDefaults = DEFAULTS,
                    override: str | None = None) -> DataFrame:
    """Each job's project selector resolved to its slugs."""
    sources = load_sources(spark, location)
    jobs = read_table(spark, location, "metric_jobs")
    return job_projects(spark, sources, jobs, d.as_of, override)


ALL_PROJECTS_SQL = """
SELECT DISTINCT project_slug FROM mv_subprojects
WHERE project_slug IS NOT NULL AND trim(project_slug, ' ') <> ''
"""

TOP_PROJECTS_SQL = """
WITH c AS (
  SELECT p.project_slug, count(DISTINCT a.id) AS acts
  FROM activities a JOIN mv_subprojects p ON a.segmentid = p.id
  WHERE a.timestamp >= TIMESTAMP '{as_of}' - INTERVAL 3 MONTH
    AND p.project_slug IS NOT NULL AND trim(p.project_slug, ' ') <> ''
  GROUP BY p.project_slug),
r AS (SELECT c.*, row_number() OVER (ORDER BY acts DESC, project_slug) AS rank FROM c)
SELECT project_slug, acts, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= {n}
"""


def projects_reference_sql(d: ReportDefaults = DEFAULTS) -> dict[str, str]:
    return {
        "all_projects": ALL_PROJECTS_SQL,
        "top_projects": TOP_PROJECTS_SQL.format(as_of=d.as_of, n=max(d.top_projects, 1)),
    }
