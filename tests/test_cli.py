"""The command line writes a leaderboard equal to the library call."""

import datetime as dt

from metricboard.__main__ import main
from metricboard.catalog.defaults import DEFAULTS as d
from metricboard.catalog.leaderboards import lead_activities


def test_cli_leaderboard_matches_library(spark, location, tmp_path):
    out = str(tmp_path / "board")
    assert main(["leaderboard", location, "--project", d.project_slug,
                 "--date-from", str(d.date_from), "--date-to", str(d.date_to),
                 "--tenant", d.tenant_id, "--out", out]) == 0
    written = spark.read.parquet(out).collect()
    expected = lead_activities(spark, location).collect()
    assert sorted(map(tuple, written), key=str) == sorted(map(tuple, expected), key=str)
    assert isinstance(d.date_from, dt.date)
