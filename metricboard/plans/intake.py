"""Loading arrived activity rows into a clean log and a quarantine.

Both are Parquet tables partitioned by the month of the event. A load only appends
events whose id the table doesn't hold yet, so it can be repeated: rows that arrive
again change nothing, and a load that stopped between or within its two writes
is completed by the next one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricboard.functions.columns import non_blank
from metricboard.operators.filters import COMMIT_TYPES, ISSUE_PR_TYPES, contribution_key, of_type, on_main_branch
from metricboard.operators.joins import MAX_BROADCAST_ROWS, MAX_PROJECT_ROWS, broadcast_if_small, has_at_most
from metricboard.session import materialize
from metricboard.sources.store import is_missing
from metricboard.sources.tables import Sources

CLEAN, QUARANTINE = "clean_log", "quarantine"
MONTH = "event_month"


def rejection() -> Column:
    """The first reason for which no leaderboard can count an event, or NULL."""
    reasons = {
        "deleted": F.col("deletedat").isNotNull(),
        "type": ~of_type(*ISSUE_PR_TYPES, *COMMIT_TYPES) | F.col("type").isNull(),
        "branch": of_type(*COMMIT_TYPES) & ~on_main_branch(),
        "key": F.col("contribution_key").isNull(),
        "member": F.col("known_member").isNull(),
        "bot flag": F.col("is_bot").isNull(),
        "segment": F.col("known_segment").isNull(),
        "project": ~non_blank("project_slug"),
    }
    return F.coalesce(*(F.when(applies, reason) for reason, applies in reasons.items()))


def without_copies(events: DataFrame) -> DataFrame:
    """Each event once. Copies are found by a hash of the id, so events without any aren't shuffled."""
    mark = F.xxhash64("id")
    copied = materialize(events.groupBy(mark.alias("copied")).count().where("count > 1").select("copied"))
    if copied.isEmpty():
        return events
    if not has_at_most(copied, MAX_BROADCAST_ROWS):
        return events.dropDuplicates(["id"])
    single, several = (events.join(F.broadcast(copied), mark == F.col("copied"), how) for how in ("left_anti", "left_semi"))
    return single.unionByName(several.dropDuplicates(["id"]))


def checked_events(sources: Sources) -> DataFrame:
    """Each arrived event once, with ``contribution_key``, ``project_slug`` and ``reason``."""
    members = sources.members.select(F.col("id").alias("known_member"), "is_bot")
    segments = sources.projects.select(F.col("id").alias("known_segment"), "project_slug")
    arrived = without_copies(sources.activities).withColumn("contribution_key", contribution_key())
    joined = arrived.join(broadcast_if_small(members), F.col("memberid") == F.col("known_member"), "left").join(
        broadcast_if_small(segments, MAX_PROJECT_ROWS), F.col("segmentid") == F.col("known_segment"), "left")
    return joined.select(*arrived.columns, "project_slug", rejection().alias("reason"))


def _append_new(events: DataFrame, path: str) -> None:
    """Append the events whose id isn't in the table. Copies share their month, so only months at hand are searched."""
    dated = events.withColumn(MONTH, F.date_format("timestamp", "yyyy-MM"))
    try:
        held = dated.sparkSession.read.schema(dated.schema).parquet(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
    else:
        months = [r[0] for r in dated.select(MONTH).distinct().collect()]
        # Only ids are compared by shuffle; of a delivery that came again, no whole row is.
        new = materialize(dated.select("id").join(held.where(F.col(MONTH).isin(months)).select("id"), "id", "left_anti"))
        if new.isEmpty():
            return
        new = broadcast_if_small(new.select(F.col("id").alias("new_id")))
        dated = dated.join(new, F.col("id").eqNullSafe(F.col("new_id")), "left_semi")
    # Sorted by month, each task writes few files, and a busy month still goes to several tasks.
    dated.repartitionByRange(F.col(MONTH), F.xxhash64("id")).write.partitionBy(MONTH).mode("append").parquet(path)


def load_events(sources: Sources, folder: str) -> None:
    """Load the arrived rows into the clean log and the quarantine in ``folder``."""
    events = checked_events(sources)
    _append_new(events.where("reason is null"), f"{folder}/{CLEAN}")
    _append_new(events.where("reason is not null"), f"{folder}/{QUARANTINE}")


def loaded_events(spark: SparkSession, folder: str) -> DataFrame:
    """All events of both tables, with their key, project and reason."""
    schema = "id string, contribution_key string, project_slug string, reason string"
    clean, held_back = (spark.read.schema(schema).parquet(f"{folder}/{name}") for name in (CLEAN, QUARANTINE))
    return clean.unionByName(held_back).select("id", "contribution_key", "project_slug", "reason")
