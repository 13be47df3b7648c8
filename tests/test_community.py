"""People, pull requests, cohorts and the intake: against SQL, plain Python and made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from metricboard.catalog import community
from metricboard.operators.medians import exact_medians
from metricboard.plans import intake
from metricboard.plans.dependency import contributor_dependency
from metricboard.plans.open_items import open_items
from metricboard.plans.people import person_groups
from metricboard.session import scratch_path
from metricboard.sources.schemas import TABLES
from metricboard.sources.tables import Sources, load_sources
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("name", ["pr_turnaround", "contributor_retention", "activity_intake", "contributor_dependency",
                                  "group_totals", "open_items"])
def test_reports_match_sql(spark, location, duck, name):
    expected = duck.execute(community.community_reference_sql()[name])
    columns = [c[0] for c in expected.description]
    assert_same_rows(getattr(community, name)(spark, location), expected.fetchall(), columns)


def united(members: list, log: list) -> dict:
    """Union-find over ids that share a platform and a folded username."""
    parent = {m: m for m in members} | {m: m for m, _, _ in log}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    seen: dict = {}
    for member, platform, username in log:
        name = (username or "").strip(" ").lower()
        if name:
            a, b = root(seen.setdefault((platform, name), member)), root(member)
            parent[max(a, b)] = min(a, b)
    groups = {m: root(m) for m in parent}
    sizes = {g: list(groups.values()).count(g) for g in set(groups.values())}
    return {m: (g, sizes[g], m in members) for m, g in groups.items()}


def test_people_of_a_table(spark, location):
    rows = load_sources(spark, location)
    log = [tuple(r) for r in rows.activities.select("memberid", "platform", "username").distinct().collect()]
    expected = united([r.id for r in rows.members.collect()], log)
    got = {r.memberid: (r.person_id, r.group_size, r.known) for r in community.person_groups(spark, location).collect()}
    assert got == expected


def test_long_chains_and_a_common_name(spark):
    """Ids and names are made up: a chain of 200, and 3,000 ids that share one name."""
    rng = random.Random(4)
    order = rng.sample(range(200), 200)
    log = [(f"c{order[k + side]}", "git", f"n{k}") for k in range(199) for side in (0, 1)]
    log += [(f"h{k}", "github", (" Common ", "COMMON")[k % 2]) for k in range(3000)]
    log += [("x", "git", "common"), ("y", "git", None), ("z", "git", "  "), ("y", "gitlab", "é"), ("z", "gitlab", "é")]
    activities = spark.createDataFrame(log + log[:50], "memberid string, platform string, username string")
    members = spark.createDataFrame([("c0",), ("alone",)], "id string")
    got = {r.memberid: (r.person_id, r.group_size, r.known) for r in person_groups(activities, members).collect()}
    assert got == united(["c0", "alone"], log)
    assert person_groups(activities.limit(0), members.limit(0)).count() == 0


def test_medians_of_one_large_and_many_small_groups(spark):
    rng = random.Random(6)
    rows = [("large", rng.choice([0.0, 1.5, rng.random() * 100])) for _ in range(5001)]
    rows += [(f"g{k % 40}", None if k % 11 == 0 else float(rng.randrange(9))) for k in range(170)] + [("none", None)]
    values: dict = {}
    for group, value in rows:
        if value is not None:
            values.setdefault(group, []).append(value)
    got = exact_medians(spark.createDataFrame(rows, "g string, v double"), ["g"], "v").collect()
    assert {r.g: r["median"] for r in got} == {g: median(v) for g, v in values.items()}


def made_up_sources(spark) -> Sources:
    """One event for each reason and one without, as made-up rows."""
    day = dt.datetime(2024, 5, 1)
    base = {"type": "issues-opened", "timestamp": day, "createdat": day, "memberid": "m", "segmentid": "s", "tenantid": "t",
            "platform": "git", "attributes": "{}", "sourceid": "a"}
    changes = [{}, {"deletedat": day}, {"type": "star"}, {"type": "authored-commit"}, {"memberid": "?"}, {"memberid": "odd"},
               {"segmentid": "?"}, {"segmentid": "blank"},
               {"type": "committed-commit", "attributes": '{"isMainBranch": true}', "timestamp": day + dt.timedelta(days=90)}]
    fields = TABLES["activities"].fieldNames()
    rows = [tuple((base | {"id": f"e{k}"} | change).get(f) for f in fields) for k, change in enumerate(changes)]
    segment = lambda key, slug: tuple({"id": key, "project_slug": slug}.get(f) for f in TABLES["mv_subprojects"].fieldNames())
    member = lambda key, bot: tuple({"id": key, "is_bot": bot}.get(f) for f in TABLES["mv_members"].fieldNames())
    return Sources(spark.createDataFrame(rows + rows[:3], TABLES["activities"]),
                   spark.createDataFrame([member("m", False), member("odd", None)], TABLES["mv_members"]),
                   spark.createDataFrame([segment("s", "p"), segment("blank", " ")], TABLES["mv_subprojects"]))


def test_every_reason_and_repeated_loads(spark, monkeypatch):
    sources, folder = made_up_sources(spark), scratch_path(spark, "t-intake")
    reasons = [None, "deleted", "type", "branch", "member", "bot flag", "segment", "project", "key"]
    append, calls = intake._append_new, []

    def stopping(events, path):
        if calls:
            raise RuntimeError("stopped between the two writes")
        calls.append(path)
        append(events, path)

    monkeypatch.setattr(intake, "_append_new", stopping)
    with pytest.raises(RuntimeError):
        intake.load_events(sources, folder)
    monkeypatch.undo()
    for _ in range(2):
        intake.load_events(sources, folder)
        got = sorted((r.id, r.reason) for r in intake.loaded_events(spark, folder).collect())
        assert got == [(f"e{k}", reason) for k, reason in enumerate(reasons)]
    more = Sources(sources.activities.withColumn("id", F.concat("id", F.lit("-new"))), sources.members, sources.projects)
    intake.load_events(more, folder)
    assert intake.loaded_events(spark, folder).count() == 18
    assert spark.read.parquet(f"{folder}/{intake.CLEAN}").count() == 2


def test_copies_are_found_without_shuffling_whole_events(spark):
    sources = made_up_sources(spark)
    log = spark.createDataFrame(sources.activities.dropDuplicates(["id"]).collect(), sources.activities.schema)
    sources = Sources(log, sources.members, sources.projects)
    plan = intake.checked_events(sources)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan
    twice = log.unionByName(log.where("id <> 'e3'"))
    events = intake.checked_events(Sources(twice, sources.members, sources.projects))
    assert sorted(r.id for r in events.collect()) == [f"e{k}" for k in range(9)]


def sources_of(spark, events: list[dict]) -> Sources:
    """Sources with made-up events, each written twice, of one project and a few people."""
    rows = [{"tenantid": "t", "segmentid": "s", "platform": "git", "deletedat": None, **e} for e in events] * 2
    frame = lambda name, values: spark.createDataFrame([tuple(v.get(f.name) for f in TABLES[name].fields) for v in values], TABLES[name])
    people = [{"id": m, "is_bot": False} for m in {e.get("memberid") for e in events} if m]
    return Sources(frame("activities", rows), frame("mv_members", people * 2), frame("mv_subprojects", [{"id": "s", "project_slug": "p"}] * 2))


@pytest.mark.parametrize("made, half", [([5], 1), ([3, 3], 1), ([3, 2, 2], 2), ([1] * 7, 4), ([4, 2, 2, 2, 2, 1], 3), ([0, 0], 0), ([0, 1], 1)])
def test_fewest_contributors_with_half(spark, made, half):
    at = dt.datetime(2025, 5, 1)
    # A commit without a source counts nothing, but its author takes part.
    events = [{"memberid": f"m{k}", "type": "authored-commit", "sourceid": f"{k}-{i}" if n else None, "timestamp": at,
               "attributes": '{"isMainBranch": true}'} for k, n in enumerate(made) for i in range(max(n, 1))]
    row, = contributor_dependency(sources_of(spark, events), "t").collect()
    share = 100 * max(made) / sum(made) if sum(made) else None
    assert (row.contributors, row.contributions, row.half_contributors, row.top_share) == (len(made), sum(made), half, share)


def test_items_that_open_again_and_quiet_months(spark):
    moments = [("issues-closed", 1, 2), ("issues-opened", 1, 11), ("issues-opened", 1, 20), ("issues-closed", 1, 21), ("issues-closed", 1, 22),
               ("issues-opened", 3, 2), ("issues-closed", 5, 1), ("issues-opened", 5, 1)]
    events = [{"type": kind, "url": f"u#{k}", "timestamp": dt.datetime(2025, month, day)} for k, (kind, month, day) in enumerate(moments)]
    got = open_items(sources_of(spark, events), "t", dt.date(2025, 6, 30)).orderBy("month").collect()
    # In May, the item is still open when it is opened once more, and then it is closed.
    assert [(r.month.month, r.opened, r.closed, r.open_items, r.mean_open_days) for r in got] == [
        (1, 1, 1, 0, None), (2, 0, 0, 0, None), (3, 1, 0, 1, 30.0), (4, 0, 0, 1, 60.0), (5, 0, 1, 0, None)]
