"""Declared schemas of the tables the engine reads and writes.

Every source is read with one of these schemas instead of an inferred one, so
that a drifted file fails loudly and partition values such as ``7d`` or
``007`` come back as the strings they were written as.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ACTIVITIES = _struct(
    ("id", StringType()),
    ("type", StringType()),
    ("timestamp", TimestampNTZType()),
    ("memberid", StringType()),
    ("segmentid", StringType()),
    ("tenantid", StringType()),
    ("deletedat", TimestampNTZType()),
    ("platform", StringType()),
    ("username", StringType()),
    ("sourceid", StringType()),
    ("sourceparentid", StringType()),
    ("url", StringType()),
    ("attributes", StringType()),
    ("channel", StringType()),
    ("title", StringType()),
    ("createdat", TimestampNTZType()),
)

MEMBERS = _struct(
    ("id", StringType()),
    ("display_name", StringType()),
    ("logo_url", StringType()),
    ("is_bot", BooleanType()),
    ("joined_at", TimestampNTZType()),
)

SUBPROJECTS = _struct(
    ("id", StringType()),
    ("project_slug", StringType()),
    ("name", StringType()),
    ("parent_slug", StringType()),
    ("grandparent_slug", StringType()),
    ("status", StringType()),
)

_EXTRA_ENV_KEYS = (
    "limit", "offset", "indexed_columns", "cleanup", "force_calc", "delete", "drop", "ppt",
    "dry_run", "date_from", "date_to", "calc_week_daily", "calc_month_daily",
    "calc_quarter_daily", "calc_year_daily", "calc_year2_daily", "guess_type",
)

METRIC_JOBS = _struct(
    ("job_name", StringType()),
    ("metrics", ArrayType(StringType())),
    ("table_name", StringType()),
    ("project_slugs", StringType()),
    ("time_ranges", StringType()),
    ("max_frequency", StringType()),
    ("extra_params", _struct(("tenant_id", StringType()), ("is_bot", StringType()))),
    ("extra_env", _struct(*[(k, StringType()) for k in _EXTRA_ENV_KEYS])),
)

SYNC_LEDGER = _struct(
    ("metric_name", StringType()),
    ("last_synced_at", TimestampNTZType()),
)

RANGE_REQUESTS = _struct(
    ("request_id", LongType()),
    ("time_range", StringType()),
    ("as_of", TimestampNTZType()),
    ("date_from", StringType()),
    ("date_to", StringType()),
    ("daily", ArrayType(StringType())),
)

# Envelope columns that prefix every stored leaderboard row.
ENVELOPE = _struct(
    ("metric_name", StringType()),
    ("time_range", StringType()),
    ("project_slug", StringType()),
    ("last_calculated_at", TimestampNTZType()),
    ("date_from", DateType()),
    ("date_to", DateType()),
    ("row_number", IntegerType()),
)

# Payload of the built-in leaderboards.
LEADERBOARD = _struct(
    ("metric", StringType()),
    ("logo_url", StringType()),
    ("memberid", StringType()),
    ("platform", StringType()),
    ("username", StringType()),
    ("is_bot", BooleanType()),
    ("contributions", LongType()),
    ("prev_contributions", LongType()),
    ("all_contributions", LongType()),
    ("percent_total", DoubleType()),
    ("change_from_previous", DoubleType()),
    ("all_contributors", LongType()),
)

# Stored snapshot history: the envelope without metric_name (each context
# holds one metric, named by the payload's label), then the payload.
HISTORY_SNAPSHOTS = StructType(
    [f for f in ENVELOPE.fields if f.name != "metric_name"] + list(LEADERBOARD.fields)
)

TABLES: dict[str, StructType] = {
    "activities": ACTIVITIES,
    "mv_members": MEMBERS,
    "mv_subprojects": SUBPROJECTS,
    "metric_jobs": METRIC_JOBS,
    "sync_ledger": SYNC_LEDGER,
    "metric_snapshots": HISTORY_SNAPSHOTS,
    "range_requests": RANGE_REQUESTS,
}
