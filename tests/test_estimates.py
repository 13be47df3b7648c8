"""Approximate counts, learned scores, user SQL metrics and project selection."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from metricboard.catalog import custom, maintenance, projects
from metricboard.catalog.defaults import DEFAULTS as d
from metricboard.catalog.periods import standard_windows
from metricboard.catalog.rows import qualifying_sql
from metricboard.plans.bot_behaviour import balanced_accuracy, behaviour, cross_fitted_scores
from metricboard.plans.bot_inference import fit_bot_model, member_profiles, score_members
from metricboard.session import materialize
from tests.conftest import data_dir


def test_approx_contributors_within_tolerance(spark, location, duck):
    est = {(r.project_slug, r.time_range): r.estimate
           for r in maintenance.approx_contributor_counts(spark, location).collect()}
    assert est
    for code, lo, hi in standard_windows(spark, d.as_of):
        exact = duck.execute(
            "SELECT project_slug, count(*) FROM (SELECT DISTINCT project_slug, memberid, platform, "
            f"username FROM ({qualifying_sql(d, lo, hi)}) q) GROUP BY project_slug").fetchall()
        for slug, n in exact:
            assert abs(est[(slug, code)] - n) <= max(0.05 * n, 1), (slug, code)


def test_bot_model_beats_a_constant_guess_on_held_out_members(spark, location):
    members = spark.read.parquet(f"{location}/flagged_members.parquet").withColumnRenamed("member_id", "id")
    acts = spark.read.parquet(f"{location}/flagged_activities.parquet").withColumnsRenamed({"event_id": "id", "member_id": "memberid"})
    profiles = member_profiles(acts, members).where(F.col("is_bot").isNotNull())
    # Hold out half of the known bots and a third of the known humans.
    test = profiles.sampleBy("is_bot", {True: 0.5, False: 0.34}, seed=11)
    train = profiles.join(test.select("memberid"), "memberid", "left_anti")
    assembler, model = fit_bot_model(train)
    scored = score_members(test, assembler, model)
    # Balanced accuracy on held-out members: mean of the per-class hit rates.
    rates = scored.groupBy("is_bot").agg(
        F.avg((F.col("predicted_bot") == F.col("is_bot")).cast("double")).alias("r")).collect()
    balanced = sum(r.r for r in rates) / len(rates)
    assert balanced > 0.8  # a constant guess reaches 0.5


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_bots_are_told_by_models_that_never_saw_them(spark, scale):
    scored = custom.bot_flag_inference_labels(spark, data_dir(scale)).cache()
    members = spark.read.parquet(f"{data_dir(scale)}/flagged_members.parquet")
    assert scored.count() == members.count() == scored.where("bot_score between 0 and 1 and predicted_bot = (bot_score >= 0.5)").count()
    assert balanced_accuracy(scored) >= 0.88


def test_blanked_flags_and_own_flags(spark, location):
    """A member's flag changes no score of its own, and members whose flag is gone are told nearly as well."""
    members = spark.read.parquet(f"{location}/flagged_members.parquet")
    profiles = materialize(behaviour(spark.read.parquet(f"{location}/flagged_activities.parquet"), members))
    blank = F.pmod(F.xxhash64("member_id", F.lit(5)), F.lit(10)) == 0
    blanked = cross_fitted_scores(profiles.withColumn("is_bot", F.when(~blank, F.col("is_bot"))))
    judged = blanked.drop("is_bot").join(members.where(blank), "member_id")
    assert balanced_accuracy(judged) >= 0.78
    one = members.where("is_bot").first().member_id
    turned = profiles.withColumn("is_bot", F.when(F.col("member_id") == one, False).otherwise(F.col("is_bot")))
    scores = [cross_fitted_scores(p).where(F.col("member_id") == one).first().bot_score for p in (profiles, turned)]
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)
    no_bots = cross_fitted_scores(profiles.limit(20).withColumn("is_bot", F.lit(False)))
    assert {r.bot_score for r in no_bots.collect()} == {0.0} and balanced_accuracy(no_bots) is None
    assert cross_fitted_scores(profiles.limit(0)).count() == 0


def test_bot_scores_only_unknown_members(spark, location, duck):
    out = custom.bot_flag_inference(spark, location).collect()
    unknown = {r[0] for r in duck.execute(
        "SELECT DISTINCT m.id FROM mv_members m JOIN activities a ON a.memberid = m.id "
        "WHERE m.is_bot IS NULL").fetchall()}
    assert {r.id for r in out} == unknown
    assert all(0.0 <= r.bot_score <= 1.0 for r in out)


def test_select_projects(spark, location):
    got = {}
    for r in projects.select_projects(spark, location).collect():
        got.setdefault(r.job_name, set()).add(r.project_slug)
    assert got["leads_bots"] == {"karen-fix", "zanpe"}
    assert got["acts_rolling"] == {"karen-fix", "dreos-flaky", "holqu"}
    top = {r.project_slug for r in projects.top_projects(spark, location).collect()}
    assert got["acts_top"] == top and len(top) == 5
    every = {r.project_slug for r in projects.all_projects(spark, location).collect()}
    assert got["leads_nobots"] == every


def test_backfill_one_snapshot_per_window(spark, location):
    out = maintenance.leaderboard_backfill(spark, location).collect()
    windows = {(r.date_from, r.date_to, r.last_calculated_at) for r in out}
    starts = sorted(w[0] for w in windows)
    assert all((b - a).days == 7 for a, b in zip(starts, starts[1:]))
    for f, t, stamp in windows:
        assert stamp.date() >= t and stamp.date() - t < dt.timedelta(days=7)
