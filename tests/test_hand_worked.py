"""A hand-worked leaderboard on eighteen made-up activity rows.

Project alpha (segments s1, s2), tenant t1, humans only, window
[2024-01-15, 2024-01-22). m1, m2 and m5 are human, m3 is a bot, m4 has an
unknown bot flag; m5 has no username. Each row tests one rule.
"""

import datetime as dt

import pytest

from metricboard.plans.leaderboard import leaderboard
from metricboard.sources import schemas
from metricboard.sources.tables import load_sources

MAIN = '{"isMainBranch":true}'
MAIN_TEXT = '{"isMainBranch":"true"}'
OFF = '{"isMainBranch":false}'


def _act(i, member, typ, day, seg="s1", tenant="t1", deleted=False, sid=None, parent=None,
         url=None, attrs="{}", at=(0, 0, 0)):
    ts = dt.datetime(2024, 1, day, *at)
    user = None if member == "m5" else member
    return (str(i), typ, ts, member, seg, tenant, ts if deleted else None, "github", user, sid,
            parent, url, attrs, None, None, ts)


ROWS = [
    _act(1, "m1", "authored-commit", 15, sid="c1", attrs=MAIN),        # lower bound included
    _act(2, "m1", "committed-commit", 16, parent="c1", attrs=MAIN_TEXT),  # same commit once
    _act(3, "m2", "co-authored-commit", 16, parent="c1", attrs=MAIN_TEXT),  # shared commit
    _act(4, "m1", "authored-commit", 17, sid="c2", attrs=OFF),         # off the main branch
    _act(5, "m1", "pull_request-reviewed", 17, url="p/1#r1"),          # fragment removed
    _act(6, "m1", "pull_request-reviewed", 18, seg="s2", url="p/1#r2"),  # second segment
    _act(7, "m2", "pull_request-comment", 21, at=(23, 59, 59)),        # last second
    _act(8, "m2", "pull_request-comment", 22),                         # upper bound excluded
    _act(9, "m3", "issues-opened", 16, url="i/1"),                     # bot
    _act(10, "m4", "issues-opened", 16, url="i/2"),                    # unknown bot flag
    _act(11, "m5", "issues-opened", 16, url="i/3"),                    # NULL username
    _act(12, "m5", "issues-opened", 9, url="i/4"),                     # no previous match
    _act(13, "m1", "issues-closed", 8, url="i/5"),                     # previous lower bound
    _act(14, "m1", "issue-comment", 14),                               # previous period
    _act(15, "m1", "issues-opened", 16, deleted=True),                 # soft delete
    _act(16, "m1", "issues-opened", 16, tenant="t2"),                  # other tenant
    _act(17, "m1", "issues-opened", 16, seg="s3"),                     # other project
    _act(18, "m1", "star", 16),                                        # uncounted type
]

EXPECTED = {
    "activities": [("m1", 3, 2, 5, 60.0, 50.0, 3), ("m2", 2, 0, 5, 40.0, 100.0, 3),
                   ("m5", 1, 0, 5, 20.0, 100.0, 3)],
    "commits": [("m1", 1, 0, 1, 100.0, 100.0, 2), ("m2", 1, 0, 1, 100.0, 100.0, 2)],
    "pr-reviews": [("m1", 1, 0, 1, 100.0, 100.0, 1)],
    "pr-comments": [("m2", 1, 0, 1, 100.0, 100.0, 1)],
    "issues-opened": [("m5", 1, 0, 1, 100.0, 100.0, 1)],
    "issues-closed": [], "prs-opened": [], "prs-closed": [], "prs-merged": [],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("hand"))
    spark.createDataFrame(ROWS, schemas.ACTIVITIES).write.parquet(f"{root}/activities.parquet")
    members = [(m, m, f"logo/{m}", flag, None) for m, flag in
               (("m1", False), ("m2", False), ("m3", True), ("m4", None), ("m5", False))]
    spark.createDataFrame(members, schemas.MEMBERS).write.parquet(f"{root}/mv_members.parquet")
    segs = [("s1", "alpha", None, None, None, None), ("s2", "alpha", None, None, None, None),
            ("s3", "beta", None, None, None, None)]
    spark.createDataFrame(segs, schemas.SUBPROJECTS).write.parquet(f"{root}/mv_subprojects.parquet")
    return load_sources(spark, root)


@pytest.mark.parametrize("label", sorted(EXPECTED))
def test_hand_worked_leaderboard(tables, label):
    out = leaderboard(tables, label, "alpha", dt.date(2024, 1, 15), dt.date(2024, 1, 22),
                      "t1", "humans", 200).orderBy("row_number").collect()
    got = [(r.memberid, r.contributions, r.prev_contributions, r.all_contributions,
            round(r.percent_total, 9), round(r.change_from_previous, 9), r.all_contributors)
           for r in out]
    assert got == EXPECTED[label]
    assert [r.row_number for r in out] == list(range(1, len(out) + 1))


def test_stream_of_the_rows_gives_the_same_board(spark, tables, tmp_path):
    """The made-up rows arrive as three files, with a repeat; a stop and resume in between."""
    from metricboard.plans.leaderboard import Cell
    from metricboard.streaming.leaderboard import leaderboard_from_state, start_leaderboard_stream
    acts = spark.createDataFrame(ROWS + [ROWS[0]], schemas.ACTIVITIES)
    src = str(tmp_path / "arrivals")
    for part in range(3):
        acts.where(f"CAST(id AS INT) % 3 = {part}").coalesce(1).write.mode("append").parquet(src)
    cell = Cell("activities", "alpha", dt.date(2024, 1, 15), dt.date(2024, 1, 22), "t1", "humans", 200, 0)
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    q = start_leaderboard_stream(spark, src, state, ckpt, tables, cell, available_now=False)
    while not q.recentProgress and q.isActive:
        q.awaitTermination(1)
    q.stop()
    start_leaderboard_stream(spark, src, state, ckpt, tables, cell).awaitTermination()
    streamed = leaderboard_from_state(spark, state, tables, cell).orderBy("row_number").collect()
    batch = leaderboard(tables, "activities", "alpha", cell.date_from, cell.date_to, "t1",
                        "humans", 200).orderBy("row_number").collect()
    assert streamed == batch
    assert [r.memberid for r in streamed] == ["m1", "m2", "m5"]
