"""Single requests and user SQL metrics, on stores that the tests build."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from metricboard.catalog.defaults import DEFAULTS as d
from metricboard.plans.calculate import Request, calculate
from metricboard.plans.refresh import refresh
from metricboard.session import scratch_path
from metricboard.sources.store import SnapshotStore
from metricboard.sources.tables import load_sources, read_table

AS_OF = dt.datetime(2026, 12, 21)


@pytest.fixture
def store(spark):
    return SnapshotStore(spark, scratch_path(spark, "store"))


def test_outcomes_of_single_requests(spark, location, store):
    sources = load_sources(spark, location)

    def run(code="c", slug=d.project_slug, name="contr-lead-commits", as_of=AS_OF, **settings):
        bounds = {"date_from": "2025-01-01", "date_to": "2026-01-01"} if code == "c" else {}
        return calculate(sources, store, "t", Request(name, slug, code, d.tenant_id, **bounds | settings), as_of)

    outcome, rows = run(limit=5)
    first = rows.orderBy("row_number").collect()
    assert outcome == "calculated" and [r.row_number for r in first] == [1, 2, 3, 4, 5]
    assert {(r.date_from, r.date_to) for r in first} == {(dt.date(2025, 1, 1), dt.date(2026, 1, 1))}
    assert run(limit=2)[0] == "skipped"
    outcome, rows = run(limit=2, offset=3, force=True)
    assert outcome == "calculated" and [r.memberid for r in rows.orderBy("row_number").collect()] == [r.memberid for r in first[3:]]
    assert run(limit=1, delete_keys=("tr", "ps"))[0] == "calculated"
    assert run(slug="no-such-project")[0] == "empty" and run(slug="no-such-project")[0] == "skipped"
    for bad in ({"code": "8x"}, {"name": "contr-lead-typo"}, {"date_from": "2025-02-30"}, {"delete_keys": ("xx",)}, {"offset": -1}):
        assert run(**bad) == ("failed", None)
    assert store.read("t").count() == 1


def _jobs(spark, location, metrics, **settings):
    jobs = read_table(spark, location, "metric_jobs").orderBy("job_name").limit(1).withColumns({
        "metrics": F.array(*map(F.lit, metrics)), "table_name": F.lit("t"), "max_frequency": F.lit(None).cast("string")})
    for name, value in settings.items():
        jobs = jobs.withColumn("extra_env", F.col("extra_env").withField(name, F.lit(value).cast("string")))
    return jobs


def test_a_dropped_table_is_emptied_even_if_its_cells_fail(spark, location, store):
    sources = load_sources(spark, location)
    assert calculate(sources, store, "t", Request("contr-lead-commits", d.project_slug, "y", d.tenant_id), AS_OF)[0] == "calculated"
    report = refresh(spark, sources, _jobs(spark, location, ["contr-lead-typo"], drop="1"), store, AS_OF + dt.timedelta(days=1),
                     projects=d.project_slug, ranges="y").report
    assert [r.outcome for r in report.collect()] == ["failed"]
    assert store.read("t") is None
