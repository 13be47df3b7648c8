"""Joins between the activity log, its dimensions and derived tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension sides are broadcast only below these row counts; beyond them the
# join is left to a shuffle (and AQE's runtime statistics).
MAX_BROADCAST_ROWS = 2_000_000
MAX_PROJECT_ROWS = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows, so the check costs little even when
    the frame is large.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint for a side whose row count is proven to be small."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def with_members(acts: DataFrame, members: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Inner join on ``memberid = id``; activities of unknown members drop out."""
    m = members.select(F.col("id").alias("_member_id"), "logo_url", "is_bot")
    joined = acts.join(broadcast_if_small(m, max_rows), F.col("memberid") == F.col("_member_id"))
    return joined.drop("_member_id")


def with_projects(acts: DataFrame, projects: DataFrame, max_rows: int = MAX_PROJECT_ROWS) -> DataFrame:
    """Inner join on ``segmentid = id``; activities of unknown segments drop out."""
    p = projects.select(F.col("id").alias("_segment_id"), "project_slug")
    joined = acts.join(broadcast_if_small(p, max_rows), F.col("segmentid") == F.col("_segment_id"))
    return joined.drop("_segment_id")


def only_active(prev: DataFrame, curr: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Previous-window rows of identities present now (plain equality).

    A key with a NULL part never matches, as with SQL tuple ``IN``.
    """
    cond = [prev[k] == curr[k] for k in keys]
    return prev.join(curr.select(*keys).distinct(), cond, "left_semi")
