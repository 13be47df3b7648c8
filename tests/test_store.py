"""Snapshot store and refresh scenarios on small hand-made tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from metricboard.catalog import jobs as JR
from metricboard.catalog import snapshots as S
from metricboard.plans import jobs as J
from metricboard.plans.refresh import ledger_read, ledger_write, refresh
from metricboard.session import scratch_path
from metricboard.sources.store import SnapshotStore, normalize_schema
from metricboard.sources.tables import load_sources, read_table
from tests.conftest import data_dir

CELL = "metric_name string, time_range string, project_slug string, date_from date, date_to date"
ROW = (CELL.replace("date_to date", "date_to date, last_calculated_at timestamp_ntz, "
                    "row_number int, metric string, contributions bigint"))


def _rows(spark, rows):
    df = spark.createDataFrame(rows, ROW)
    return df.select("metric_name", "time_range", "project_slug", "last_calculated_at",
                     "date_from", "date_to", "row_number", "metric", "contributions")


D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
T0, T1 = dt.datetime(2024, 2, 2), dt.datetime(2024, 3, 1)


def test_replace_and_merge_shrinking_cell(spark):
    for mode, expected in (("replace", 2), ("merge", 3)):
        store = SnapshotStore(spark, scratch_path(spark, "t-store"))
        old = _rows(spark, [("m", "7d", "007", D1, D2, T0, r, "x", 10 - r) for r in (1, 2, 3)])
        store.import_rows("t", old)
        new = _rows(spark, [("m", "7d", "007", D1, D2, T1, r, "x", 20 - r) for r in (1, 2)])
        cells = spark.createDataFrame([("m", "7d", "007", D1, D2)], CELL)
        store.write_cells("t", new, cells, T1, mode=mode)
        back = store.read("t").orderBy("row_number").collect()
        assert len(back) == expected
        # Codes and slugs read back as the strings written.
        assert {(r.time_range, r.project_slug) for r in back} == {("7d", "007")}
        if mode == "merge":
            assert [r.last_calculated_at for r in back] == [T0, T0, T0]
            assert [r.contributions for r in back] == [19, 18, 7]
        else:
            assert [r.last_calculated_at for r in back] == [T1, T1]


def test_other_projects_in_partition_unchanged(spark):
    store = SnapshotStore(spark, scratch_path(spark, "t-store"))
    old = _rows(spark, [("m", "7d", p, D1, D2, T0, 1, "x", 5) for p in ("a", "b")])
    store.import_rows("t", old)
    new = _rows(spark, [("m", "7d", "a", D1, D2, T1, 1, "x", 9)])
    store.write_cells("t", new, spark.createDataFrame([("m", "7d", "a", D1, D2)], CELL), T1)
    back = {r.project_slug: r.contributions for r in store.read("t").collect()}
    assert back == {"a": 9, "b": 5}


def test_empty_cell_is_recorded_and_partition_can_empty(spark):
    store = SnapshotStore(spark, scratch_path(spark, "t-store"))
    old = _rows(spark, [("m", "7d", "a", D1, D2, T0, 1, "x", 5)])
    store.import_rows("t", old)
    empty = old.limit(0)
    store.write_cells("t", empty, spark.createDataFrame([("m", "7d", "a", D1, D2)], CELL), T1)
    assert store.read("t").count() == 0
    cells = store.cells("t").collect()
    assert len(cells) == 1 and cells[0].recorded and cells[0].rows == 0
    store.delete_matching("t", spark.createDataFrame([("m", "7d", "a", D1, D2)], CELL),
                          ["time_range", "project_slug"])
    assert store.read("t").count() == 0
    assert store.cells("t").count() == 0


@pytest.mark.parametrize("write", ["rows", "list"])
def test_a_stopped_write_leaves_the_old_table(spark, monkeypatch, write):
    """A stop before or after the new files are written changes nothing, and a later write goes through."""
    store = SnapshotStore(spark, scratch_path(spark, "t-store"))
    store.import_rows("t", _rows(spark, [("m", "7d", p, D1, D2, T0, 1, "x", 5) for p in ("a", "b")]))
    cells = spark.createDataFrame([("m", "7d", "a", D1, D2)], CELL)
    new = _rows(spark, [("m", "7d", "a", D1, D2, T1, 1, "x", 9)])
    before = store.read("t")

    def stop(*_):
        raise RuntimeError("stopped")

    if write == "rows":  # fails in a task, after others have written their files
        broken = new.withColumn("contributions", F.raise_error(F.lit("stopped")).cast("long"))
        with pytest.raises(Exception, match="stopped"):
            store.write_cells("t", broken, cells, T1)
    else:
        monkeypatch.setattr(SnapshotStore, "_publish", stop)
        with pytest.raises(RuntimeError):
            store.write_cells("t", new, cells, T1)
        monkeypatch.undo()
    assert {r.project_slug: r.contributions for r in store.read("t").collect()} == {"a": 5, "b": 5}
    store.write_cells("t", new, cells, T1)
    assert {r.project_slug: r.contributions for r in store.read("t").collect()} == {"a": 9, "b": 5}
    assert {r.contributions for r in before.collect()} == {5}  # what was read before stays valid


def test_cleanup_keeps_same_start_and_today(spark):
    store = SnapshotStore(spark, scratch_path(spark, "t-store"))
    early, today = dt.datetime(2024, 1, 10), dt.datetime(2024, 1, 22, 5)
    rows = [
        ("m", "7d", "a", dt.date(2024, 1, 1), dt.date(2024, 1, 8), early, 1, "x", 1),
        ("m", "7d", "a", dt.date(2024, 1, 8), dt.date(2024, 1, 15), early, 1, "x", 2),
        ("m", "ty", "a", dt.date(2024, 1, 1), dt.date(2024, 1, 8), early, 1, "x", 3),
        ("m", "7d", "b", dt.date(2024, 1, 1), dt.date(2024, 1, 8), early, 1, "x", 4),
        ("m", "7d", "a", dt.date(2024, 1, 1), dt.date(2024, 1, 8), today, 2, "x", 5),
    ]
    store.import_rows("t", _rows(spark, rows))
    computed = spark.createDataFrame(
        [("m", "7d", "a", dt.date(2024, 1, 15), dt.date(2024, 1, 22)),
         ("m", "ty", "a", dt.date(2024, 1, 1), dt.date(2024, 1, 22))], CELL)
    store.cleanup("t", computed, dt.datetime(2024, 1, 22))
    left = sorted(r.contributions for r in store.read("t").collect())
    assert left == [3, 4, 5]


def test_normalize_rejects_duplicates_and_widens(spark):
    df = spark.createDataFrame([(1, 2.0)], "a int, B float")
    s = normalize_schema(df.schema)
    assert [f.dataType.simpleString() for f in s.fields][-2:] == ["bigint", "double"]
    with pytest.raises(ValueError):
        normalize_schema(spark.createDataFrame([(1, 2)], "a int, A int").schema)


def test_freshness_boundary(spark):
    from metricboard.sources.schemas import METRIC_JOBS
    jobs = spark.createDataFrame([("j", ["m"], "t", "all", "7d", "48h", None, None)], METRIC_JOBS)
    now = dt.datetime(2024, 1, 3, 12)
    for age, due in ((dt.timedelta(hours=48), False), (dt.timedelta(hours=48, microseconds=1), True)):
        ledger = spark.createDataFrame([("j:t:m", now - age)],
                                       "metric_name string, last_synced_at timestamp_ntz")
        assert J.freshness(jobs, ledger, now).collect()[0].due is due


def test_job_settings_flags_bad_jobs(spark, location):
    rows = {r.job_name: r for r in JR.job_settings(spark, location).collect()}
    assert rows["paged_acts"].row_limit == 25 and rows["paged_acts"].row_offset == 25
    assert rows["paged_acts"].drop is True and rows["leads_bots"].drop is False
    assert rows["leads_nobots"].max_frequency_s == 48 * 3600
    assert rows["acts_custom"].max_frequency_s is None
    assert rows["second_tenant"].delete_keys == ["tr", "ps"]
    assert all(r.error is None for r in rows.values())


def test_second_refresh_writes_nothing_and_dry_run_is_pure(spark, location):
    store = S.adopted_store(spark, location)
    ledger_write(store, read_table(spark, location, "sync_ledger"))
    sources = load_sources(spark, location)
    jobs = read_table(spark, location, "metric_jobs")
    as_of = dt.datetime(2026, 12, 21)
    dry = refresh(spark, sources, jobs, store, as_of, dry_run=True).report
    pending = dry.where(F.col("outcome") == "pending").count()
    assert pending > 0
    before = ledger_read(store).collect()
    again = refresh(spark, sources, jobs, store, as_of, dry_run=True).report
    assert again.where(F.col("outcome") == "pending").count() == pending
    assert sorted(before) == sorted(ledger_read(store).collect())
    first = refresh(spark, sources, jobs, store, as_of).report
    calculated = first.where(F.col("outcome").isin("calculated", "empty")).count()
    assert calculated == pending
    second = refresh(spark, sources, jobs, store, as_of).report
    redone = second.where(F.col("outcome").isin("calculated", "empty"))
    # Only jobs that force or drop recompute on a second run.
    settings = {r.job_name: r for r in J.job_settings(jobs).collect()}
    assert all(settings[r.job_name].force or settings[r.job_name].drop for r in redone.collect())


def test_bulk_equals_cell_by_cell(spark, location):
    from metricboard.catalog.defaults import DEFAULTS as d
    from metricboard.plans.leaderboard import Cell, cells_frame, leaderboards
    sources = load_sources(spark, location)
    cells = [Cell(m, p, dt.date(2026, 7, 1), dt.date(2026, 10, 1), d.tenant_id, b, lim, off)
             for m, p, b, lim, off in (("activities", "velmar", "humans", 5, 0),
                                       ("commits", "karen-fix", "all", 3, 2),
                                       ("pr-comments", "zanpe", "humans", None, 0))]
    bulk = leaderboards(sources, cells_frame(spark, cells)).collect()
    for i, c in enumerate(cells):
        alone = leaderboards(sources, cells_frame(spark, [c])).drop("cell_id").collect()
        mine = [tuple(r)[1:] for r in bulk if r.cell_id == i]
        assert sorted(mine, key=str) == sorted((tuple(r) for r in alone), key=str)


def test_restart_after_stop_equals_one_run(spark, location):
    cols = ["table_name", "metric_name", "time_range", "project_slug", "last_calculated_at",
            "date_from", "date_to", "row_number", "memberid", "platform", "username",
            "contributions"]
    once = JR.sync_jobs(spark, location).select(*cols).collect()
    resumed = JR.refresh_restart(spark, location).select(*cols).collect()
    assert sorted(map(tuple, once), key=str) == sorted(map(tuple, resumed), key=str)


def test_a_stopped_run_forces_drops_and_deletes_once(spark):
    """Wherever the run stops, each cell is computed once for each run time, and as in runs without a stop."""
    from dataclasses import replace
    from metricboard.catalog.defaults import DEFAULTS as d
    location = data_dir("sf0.001")
    store, expected = JR.run_store(spark, location), []
    for moment in (d, replace(d, as_of=d.as_of + dt.timedelta(days=7))):
        report = JR._run(spark, location, moment, store=store)[1].report
        expected += [(moment.as_of, *r[:7], 1, r.rows) for r in report.where("outcome in ('calculated', 'empty')").collect()]
    for stop_after in (1, 3):
        got = JR.refresh_restart_force(spark, location, stop_after=stop_after).collect()
        assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in got)


def test_incremental_refresh_counts_rows_from_after_the_run(spark, location, tmp_path):
    """A row that is stamped later than the run time makes its board stale, and the new board has it."""
    from metricboard.catalog import maintenance as MR
    from metricboard.catalog.defaults import DEFAULTS as d
    from metricboard.plans.maintenance import CONTEXT, stale_cells
    for name in ("mv_members", "mv_subprojects", "metric_snapshots"):
        os.symlink(f"{location}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    sources = load_sources(spark, location)
    history = S.stored_history(spark, location)
    stale_before = {tuple(r)[:5] for r in stale_cells(sources, history, d.tenant_id).collect()}
    # An activity of a board that nothing else makes stale, made up for the test.
    board = next(r for r in history.where("metric = 'activities'").select(*CONTEXT).distinct().orderBy(*CONTEXT).collect()
                 if tuple(r) not in stale_before and r.date_to > r.date_from)
    segment = sources.projects.where(F.col("project_slug") == board.project_slug).first().id
    human = sources.members.where("not is_bot").first().id
    late = sources.activities.where("type = 'issues-opened'").limit(1).withColumns({
        "id": F.lit("late-row"), "tenantid": F.lit(d.tenant_id), "memberid": F.lit(human), "segmentid": F.lit(segment),
        "timestamp": F.lit(board.date_from).cast("timestamp_ntz"), "deletedat": F.lit(None).cast("timestamp_ntz"),
        "createdat": F.lit(d.as_of + dt.timedelta(days=3)).cast("timestamp_ntz")})
    sources.activities.unionByName(late).write.parquet(f"{tmp_path}/activities.parquet")
    after = MR.incremental_refresh(spark, str(tmp_path))
    rows = after.where((F.col("metric_name") == "contr-lead-activities") & (F.col("time_range") == board.time_range)
                       & (F.col("project_slug") == board.project_slug) & (F.col("date_from") == board.date_from)
                       & (F.col("date_to") == board.date_to)).collect()
    assert {r.last_calculated_at for r in rows} == {d.as_of} and human in {r.memberid for r in rows}
    again = stale_cells(load_sources(spark, str(tmp_path)), after.withColumn(
        "metric", F.regexp_replace("metric_name", "^contr-lead-", "")), d.tenant_id).collect()
    assert tuple(board) in {tuple(r)[:5] for r in again}


def test_laid_out_history_round_trips_exactly(spark, location):
    """Adopting the stored history with a lookup layout changes no value."""
    store = SnapshotStore(spark, scratch_path(spark, "t-store"))
    store.set_lookup("h", ["metric", "memberid"])
    history = S.stored_history(spark, location).select(*S.STORE_COLUMNS)
    store.import_rows("h", history)
    back = store.read("h").select(*S.STORE_COLUMNS)
    assert back.exceptAll(history).count() == 0 and history.exceptAll(back).count() == 0


def test_job_grid_is_the_product_of_each_jobs_selections(spark, location):
    """Every job's cells are its metrics x its projects x its codes, each once."""
    from metricboard.catalog import periods, projects
    grid = JR.job_grid(spark, location)
    per_job = {r.job_name: r["count"] for r in grid.groupBy("job_name").count().collect()}
    assert grid.count() == grid.select("job_name", "metric_name", "project_slug",
                                       "time_range").distinct().count()
    slugs = {}
    for r in projects.select_projects(spark, location).collect():
        slugs[r.job_name] = slugs.get(r.job_name, 0) + 1
    codes = {}
    for r in periods.range_sets(spark, location).collect():
        codes[r.job_name] = codes.get(r.job_name, 0) + 1
    for r in JR.job_settings(spark, location).collect():
        expected = len(r.metric_names) * slugs.get(r.job_name, 0) * codes.get(r.job_name, 0)
        assert per_job.get(r.job_name, 0) == expected, r.job_name
