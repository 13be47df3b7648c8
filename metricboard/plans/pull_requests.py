"""How long pull requests wait for their first review and for their merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricboard.functions.columns import period_start, url_base
from metricboard.operators.filters import for_tenant, is_live, of_type
from metricboard.operators.joins import with_projects
from metricboard.operators.medians import exact_medians
from metricboard.session import materialize
from metricboard.sources.tables import Sources

OPENED, MERGED, REVIEWED = "pull_request-opened", "pull_request-merged", "pull_request-reviewed"
PULL_REQUEST = ("project_slug", "item")
MONTH = ("project_slug", "opened_month")


def pull_request_times(sources: Sources, tenant_id: str) -> DataFrame:
    """Each pull request with ``opened_at``, ``merged_at`` and ``reviewed_at``.

    The latter two are the earliest such event that isn't before the opening, or
    NULL. A pull request is a project and an address without its fragment; one
    that the log never saw opened has no row.
    """
    acts = sources.activities.where(
        is_live() & for_tenant(tenant_id) & F.col("url").isNotNull() & of_type(OPENED, MERGED, REVIEWED))
    events = with_projects(acts, sources.projects).where("project_slug is not null").select(
        "project_slug", url_base("url").alias("item"), "type", "timestamp")
    opened = events.where(of_type(OPENED)).groupBy(*PULL_REQUEST).agg(F.min("timestamp").alias("opened_at"))
    earliest = lambda kind: F.min(F.when(of_type(kind) & (F.col("timestamp") >= F.col("opened_at")), F.col("timestamp")))
    return events.join(opened, list(PULL_REQUEST)).groupBy(*PULL_REQUEST, "opened_at").agg(
        earliest(MERGED).alias("merged_at"), earliest(REVIEWED).alias("reviewed_at"))


def pull_request_turnaround(sources: Sources, tenant_id: str) -> DataFrame:
    """Pull requests of each project and month of opening, with exact median waiting times in hours."""
    hours = lambda at: F.timestamp_diff("MICROSECOND", F.col("opened_at"), F.col(at)) / 3_600_000_000
    waits = materialize(pull_request_times(sources, tenant_id).select(
        "project_slug", period_start("opened_at", "month").alias("opened_month"),
        hours("merged_at").alias("merged"), hours("reviewed_at").alias("reviewed")))
    counts = waits.groupBy(*MONTH).agg(
        F.count("*").alias("opened"), F.count("merged").alias("merged"), F.count("reviewed").alias("reviewed"))
    each = waits.unpivot(list(MONTH), ["merged", "reviewed"], "event", "hours")
    medians = exact_medians(each, [*MONTH, "event"], "hours").groupBy(*MONTH).agg(
        F.max(F.when(F.col("event") == "merged", F.col("median"))).alias("median_merge_hours"),
        F.max(F.when(F.col("event") == "reviewed", F.col("median"))).alias("median_review_hours"))
    return counts.join(medians, list(MONTH), "left")
