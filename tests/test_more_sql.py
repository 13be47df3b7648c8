"""Derived leaderboard, snapshot and freshness reports against their reference SQL."""

import pytest

from metricboard.catalog import jobs, leaderboards, maintenance, snapshots
from tests.conftest import assert_same_rows

CASES = {}
for module, sql in ((leaderboards, leaderboards.leaderboards_reference_sql()),
                    (snapshots, snapshots.snapshots_reference_sql()),
                    (jobs, jobs.jobs_reference_sql()),
                    (maintenance, maintenance.maintenance_reference_sql())):
    for name, text in sql.items():
        if not name.startswith("lead_"):
            CASES[name] = (module, text)

FUNCTIONS = {"zero_if_null": "zero_if_null_report"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, location, duck, name):
    module, sql = CASES[name]
    df = getattr(module, FUNCTIONS.get(name, name))(spark, location)
    assert_same_rows(df, duck.execute(sql).fetchall())
