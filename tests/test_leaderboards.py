"""Leaderboards against their reference SQL, cell by cell."""

import pytest

from metricboard.catalog import leaderboards as L
from metricboard.plans.metrics import LABELS
from tests.conftest import assert_same_rows

LEAD = {
    "activities": L.lead_activities, "commits": L.lead_commits,
    "issues-opened": L.lead_issues_opened, "issues-closed": L.lead_issues_closed,
    "prs-opened": L.lead_prs_opened, "prs-closed": L.lead_prs_closed,
    "prs-merged": L.lead_prs_merged, "pr-reviews": L.lead_pr_reviews,
    "pr-comments": L.lead_pr_comments,
}


@pytest.mark.parametrize("label", LABELS)
def test_lead_metric_matches_sql(spark, location, duck, label):
    df = LEAD[label](spark, location)
    assert_same_rows(df, duck.execute(L.leaderboard_sql(label)).fetchall())


def test_page_offset(spark, location, duck):
    from metricboard.catalog.defaults import DEFAULTS as d
    df = L.page_offset(spark, location)
    sql = L.leaderboard_sql("activities", limit=d.page_limit, offset=d.page_offset)
    expected = [r[:2] + r[3:6] + r[7:] for r in duck.execute(sql).fetchall()]
    assert_same_rows(df, expected)
    assert sorted(r.row_number for r in df.collect()) == list(range(1, d.page_limit + 1))
