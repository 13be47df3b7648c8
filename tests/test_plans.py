"""Plan checks: filters reach the scan, columns are pruned, no Python UDF, bounded ranks."""

from metricboard.catalog import leaderboards as L
from metricboard.catalog.defaults import DEFAULTS as d
from metricboard.operators.filters import for_tenant, in_window, is_live
from metricboard.plans.leaderboard import Cell, cells_frame, leaderboards
from metricboard.sources.tables import load_sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_leaderboard_plan_has_no_python_and_a_partial_rank_limit(spark, location):
    alone = L.lead_activities(spark, location)
    many = leaderboards(load_sources(spark, location), cells_frame(spark, [
        Cell(m, d.project_slug, d.date_from, d.date_to, d.tenant_id) for m in ("activities", "commits")]))
    for df, limit in ((alone, "TakeOrderedAndProject"), (many, "WindowGroupLimit")):
        df.collect()
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert limit in plan


def test_a_board_takes_few_jobs(spark, location):
    spark.sparkContext.setJobGroup("one board", "one board")
    L.lead_activities(spark, location).collect()
    spark.sparkContext.setJobGroup("others", "others")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("one board")) <= 12


def test_filters_pushed_and_columns_pruned(spark, location):
    sources = load_sources(spark, location)
    q = sources.activities.where(is_live() & for_tenant(d.tenant_id)
                                 & in_window("timestamp", d.date_from, d.date_to)).select("id")
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = q._jdf.queryExecution().explainString(mode)
    for pushed in ("IsNull(deletedat)", "EqualTo(tenantid", "GreaterThanOrEqual(timestamp",
                   "LessThan(timestamp"):
        assert pushed in text
    read_schema = text[text.index("ReadSchema:"):].split("\n")[0]
    assert "title" not in read_schema and "attributes" not in read_schema


def test_one_scan_of_the_log_for_any_number_of_cells(spark, location):
    import datetime as dt
    from metricboard.plans.leaderboard import Cell, board_hits, cells_frame
    sources = load_sources(spark, location)

    def scans(n_cells):
        cells = [Cell(m, p, dt.date(2025, 1, 1), dt.date(2025, 1, 1) + dt.timedelta(days=30 * k),
                      d.tenant_id) for m in ("activities", "commits", "pr-reviews")
                 for p in ("velmar", "zanpe") for k in range(1, n_cells + 1)]
        hits = board_hits(sources, cells_frame(spark, cells))
        plan = hits._jdf.queryExecution().executedPlan().toString()
        return plan.count("activities.parquet")

    assert scans(1) == 1
    assert scans(5) == 1


def test_aggregated_rows_do_not_grow_with_the_windows(spark, location):
    import datetime as dt
    from metricboard.plans.leaderboard import Cell, bounds_of, board_hits, cells_frame, key_intervals
    sources, last = load_sources(spark, location), dt.date(2026, 1, 1)

    def rows(spans):
        cells = [Cell("activities", "velmar", last - dt.timedelta(days=n), last, d.tenant_id) for n in spans]
        hits = board_hits(sources, cells_frame(spark, cells), bounds=bounds_of(cells))
        return key_intervals(hits, 3 * len(cells)).count()

    assert rows([700]) == rows(range(7, 701, 7)) > 0


def test_results_do_not_depend_on_the_session_time_zone(spark, location, duck):
    from metricboard.catalog import jobs, leaderboards, periods
    from tests.conftest import normalized
    sql = {**leaderboards.leaderboards_reference_sql(), **periods.periods_reference_sql(),
           **jobs.jobs_reference_sql()}
    names = {"lead_commits": leaderboards.lead_commits, "range_week": periods.range_week,
             "freshness_filter": jobs.freshness_filter}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        for name, fn in names.items():
            assert normalized(fn(spark, location).collect()) == normalized(
                duck.execute(sql[name]).fetchall()), name
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_identities_are_shuffled_once_for_ranks_and_totals(spark, location):
    import datetime as dt
    import re
    from metricboard.catalog.defaults import DEFAULTS as d
    from metricboard.plans.leaderboard import Cell, cells_frame, leaderboards
    from metricboard.sources.tables import load_sources
    cells = [Cell("activities", d.project_slug, dt.date(year, 1, 1), dt.date(year + 1, 1, 1), d.tenant_id) for year in (2024, 2025)]
    plan = leaderboards(load_sources(spark, location), cells_frame(spark, cells))._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(cell_id#\d+L?, memberid", plan)
