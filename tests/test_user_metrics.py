"""Users' SQL metrics run for many projects and windows at once."""

from __future__ import annotations

import datetime as dt

import pytest

from metricboard.catalog.custom import refresh_user_metrics
from metricboard.catalog.defaults import DEFAULTS as d
from metricboard.catalog.jobs import job_grid, run_store
from metricboard.session import named_views
from tests.conftest import normalized

CELLS = [(2**62 + 1, "a", 1, 3), (-(2**61), "a", 2, 9), (3, "b", 1, 9), (4, "none", 1, 9), (5, None, 1, 9)]
# Made-up events: project, day of January 2025, weight.
EVENTS = [("a", 1, 5), ("a", 2, 7), ("a", 2, 7), ("a", 5, 0), ("b", 3, 1), ("c", 3, 1), (None, 3, 1)]


def day(number: int) -> dt.date:
    return dt.date(2025, 1, number)


@pytest.fixture
def cells(spark):
    return spark.createDataFrame([(i, p, day(a), day(b)) for i, p, a, b in CELLS],
                                 "cell_id long, project_slug string, date_from date, date_to date")


@pytest.fixture
def views(spark):
    return {"events": spark.createDataFrame([(p, day(a), w) for p, a, w in EVENTS], "project string, day date, weight int")}


INNER = "project = :project_slug AND day >= :date_from AND day < :date_to"
NESTED = "project IN (SELECT e.project FROM events e WHERE e.project = :project_slug) AND day >= :date_from AND day < :date_to"


def test_views_of_the_caller_come_back(spark, views):
    spark.range(3).createOrReplaceTempView("events")
    for _ in range(2):
        with named_views(spark, {**views, "short_lived": spark.range(1)}):
            assert spark.table("events").count() == len(EVENTS)
        assert spark.table("events").count() == 3 and not spark.catalog.tableExists("short_lived")
    spark.catalog.dropTempView("events")


def jobs_started(spark, run) -> int:
    """Spark jobs that `run` starts."""
    context = spark.sparkContext
    context.setJobGroup("counted", "")
    before = len(context.statusTracker().getJobIdsForGroup("counted"))
    run()
    after = len(context.statusTracker().getJobIdsForGroup("counted"))
    context.setLocalProperty("spark.jobGroup.id", None)
    return after - before


def test_stored_rows_match_sql_and_a_second_run_computes_nothing(spark, location, duck):
    store = run_store(spark, location)
    got = normalized(refresh_user_metrics(spark, location, store).collect())
    grid = job_grid(spark, location).where("date_from is not null and date_to is not null").drop("metric_name").distinct().toPandas()
    duck.register("grid", grid.astype({"row_limit": "Int64", "row_offset": "Int64"}))
    expected = duck.execute(f"""
        WITH days AS (
          SELECT g.job_name, g.time_range, g.project_slug, g.date_from, g.date_to, g.row_limit, coalesce(g.row_offset, 0) AS skipped,
                 a.channel, count(DISTINCT CAST(a.timestamp AS DATE)) AS active_days
          FROM grid g JOIN mv_subprojects p ON p.project_slug = g.project_slug JOIN activities a ON a.segmentid = p.id
          WHERE a.deletedat IS NULL AND a.tenantid = g.tenant_id AND a.timestamp >= g.date_from AND a.timestamp < g.date_to GROUP BY ALL),
        placed AS (
          SELECT *, row_number() OVER (PARTITION BY job_name, time_range, project_slug ORDER BY active_days DESC, channel NULLS LAST) AS place
          FROM days)
        SELECT job_name, 'repo-days', time_range, project_slug, TIMESTAMP '{d.as_of}', CAST(date_from AS DATE), CAST(date_to AS DATE),
               place - skipped, channel, active_days
        FROM placed WHERE place > skipped AND (row_limit IS NULL OR place <= skipped + row_limit)""").fetchall()
    assert got == normalized(expected) and got
    versions = lambda: sorted(r.version for r in store.finished("board_humans_repo_days").select("version").distinct().collect())
    before = versions()
    assert normalized(refresh_user_metrics(spark, location, store).collect()) == got and versions() == before


