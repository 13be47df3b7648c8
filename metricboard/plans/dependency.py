"""How much projects and groups of projects depend on few people."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricboard.operators.filters import bot_policy, contribution_key, for_tenant, in_window, is_contribution, is_live
from metricboard.operators.joins import MAX_PROJECT_ROWS, broadcast_if_small, with_projects
from metricboard.plans.leaderboard import IDENTITY
from metricboard.session import materialize
from metricboard.sources.tables import Sources

GROUP_LEVELS = {"parent": "parent_slug", "grandparent": "grandparent_slug"}


def _contributions(sources: Sources, tenant_id: str) -> DataFrame:
    return sources.activities.where(is_live() & for_tenant(tenant_id) & is_contribution()).withColumn("key", contribution_key(True))


def _of_policy(rows: DataFrame, sources: Sources, bots: str) -> DataFrame:
    """Rows of known members that the bot policy lets through; repeated member rows don't repeat them."""
    known = sources.members.where(bot_policy(bots)).select(F.col("id").alias("memberid"))
    return rows.join(broadcast_if_small(known), "memberid", "left_semi")


def contributor_dependency(sources: Sources, tenant_id: str, bots: str = "humans") -> DataFrame:
    """For each project and year, the fewest contributors who made half of its contributions.

    Contributors of a project are never sorted as such: they are first counted by their number
    of contributions. The running totals below go over these numbers, of which a project with
    n contributions has fewer than the square root of 2n.
    """
    group = ["project_slug", "year"]
    acts = with_projects(_contributions(sources, tenant_id), sources.projects).where("project_slug is not null")
    each = acts.select("project_slug", F.year("timestamp").alias("year"), *IDENTITY, "key").distinct().groupBy(*group, *IDENTITY).agg(
        F.count("key").alias("made"))
    sizes = _of_policy(each, sources, bots).groupBy(*group, "made").agg(F.count("*").alias("people"))
    whole = Window.partitionBy(*group)
    larger = whole.orderBy(F.desc("made")).rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.select(
        *group, "made", "people", F.sum(F.expr("made * people")).over(whole).alias("total"),
        F.coalesce(F.sum("people").over(larger), F.lit(0)).alias("people_before"),
        F.coalesce(F.sum(F.expr("made * people")).over(larger), F.lit(0)).alias("made_before"))
    # People with equal numbers are taken one by one until half is reached: rounded up, without fractions.
    missing = "(total - 2 * made_before + 2 * made - 1) div (2 * made)"
    reached = F.expr(f"2 * made_before < total and 2 * (made_before + made * people) >= total")
    return placed.groupBy(*group).agg(
        F.sum("people").alias("contributors"), F.max("total").alias("contributions"),
        F.coalesce(F.max(F.when(reached, F.col("people_before") + F.expr(missing))), F.lit(0)).alias("half_contributors"),
        F.try_divide(100.0 * F.max("made"), F.max("total")).alias("top_share"))


def group_totals(sources: Sources, windows: Sequence[tuple[str, dt.date, dt.date]], tenant_id: str, bots: str = "humans") -> DataFrame:
    """Contributions and people of each group of projects in each window, and those who work in several of its projects.

    ``windows`` are (code, first day, day after the last). What a row counts for is kept as
    one bit for each window, so the log isn't repeated for overlapping windows, and what
    occurs often is cut down to one row before it is counted.
    """
    bits = [F.when(in_window("timestamp", start, stop), F.lit(1 << k)).otherwise(0) for k, (_, start, stop) in enumerate(windows)]
    mask = sum(bits[1:], bits[0]).cast("long")
    segments = sources.projects.select(F.col("id").alias("segmentid"), "project_slug", *GROUP_LEVELS.values())
    acts = _contributions(sources, tenant_id).withColumn("seen", mask).where("seen > 0").join(
        broadcast_if_small(segments, MAX_PROJECT_ROWS), "segmentid")
    place = ["project_slug", *GROUP_LEVELS.values()]
    facts = materialize(_of_policy(acts.groupBy(*place, *IDENTITY, "key").agg(F.bit_or("seen").alias("seen")), sources, bots))
    levels = F.array(*[F.struct(F.lit(level).alias("level"), F.col(slug).alias("group_slug")) for level, slug in GROUP_LEVELS.items()])
    grouped = facts.withColumn("group", F.explode(levels)).select("group.*", "project_slug", *IDENTITY, "key", "seen").where(
        "group_slug is not null")
    codes = F.array(*[F.struct(F.lit(code).alias("time_range"), F.lit(1 << k).cast("long").alias("bit")) for k, (code, _, _) in enumerate(windows)])
    group = ["level", "group_slug", "time_range"]

    def seen_in_windows(*what: str) -> DataFrame:
        """Distinct values of some columns, with a row for each window that they occur in."""
        once = grouped.groupBy("level", "group_slug", *what).agg(F.bit_or("seen").alias("seen"))
        return once.withColumn("window", F.explode(F.filter(codes, lambda c: c.bit.bitwiseAND(F.col("seen")) != 0))).select(
            "level", "group_slug", "window.time_range", *what)

    keys = seen_in_windows("key").groupBy(*group).agg(F.count("key").alias("contributions"))
    projects = seen_in_windows("project_slug").groupBy(*group).agg(F.count("project_slug").alias("projects"))
    people = seen_in_windows(*IDENTITY, "project_slug").groupBy(*group, *IDENTITY).agg(F.count("project_slug").alias("in_projects")).groupBy(
        *group).agg(F.count("*").alias("contributors"), F.count_if(F.col("in_projects") > 1).alias("shared_contributors"))
    return keys.join(people, group).join(projects, group).select(*group, "contributions", "contributors", "projects", "shared_contributors")
