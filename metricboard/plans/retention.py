"""How many of each month's new contributors come back in later months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricboard.functions.columns import period_start
from metricboard.operators.filters import bot_policy, for_tenant, is_contribution, is_live
from metricboard.operators.joins import with_members, with_projects
from metricboard.plans.leaderboard import IDENTITY
from metricboard.sources.tables import Sources


def contributor_retention(sources: Sources, tenant_id: str, bots: str = "humans") -> DataFrame:
    """Size and later activity of each project's monthly cohorts.

    A contributor is an identity within one project and belongs to the month of its
    first contribution. One row for each project, cohort and number of months since, if
    anyone was active. Rows are cut down to one for each contributor and month before
    anything else is counted, so the windows below hold as many rows as there are months.
    """
    acts = with_projects(sources.activities.where(is_live() & for_tenant(tenant_id) & is_contribution()), sources.projects)
    months = acts.where("project_slug is not null").select(
        "project_slug", *IDENTITY, period_start("timestamp", "month").alias("month")).distinct()
    months = with_members(months, sources.members).where(bot_policy(bots))
    first = F.min("month").over(Window.partitionBy("project_slug", *IDENTITY))
    number = lambda day: F.year(day) * 12 + F.month(day)
    active = months.withColumn("cohort_month", first).groupBy(
        "project_slug", "cohort_month", (number(F.col("month")) - number(F.col("cohort_month"))).cast("int").alias("month_offset")).agg(
        F.count("*").alias("active"))
    # Everyone is active in the month of their first contribution.
    size = F.max("active").over(Window.partitionBy("project_slug", "cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "project_slug", "cohort_month", "month_offset", "cohort_size", "active",
        (100 * F.col("active") / F.col("cohort_size")).alias("retention"))
