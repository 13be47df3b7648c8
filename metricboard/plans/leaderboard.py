"""Contributor leaderboards: one cell, or every cell of a grid in one plan.

A *cell* is a metric, a project, a tenant, a bot policy and a half-open
window ``[date_from, date_to)``. The plan for any number of cells:

1. Scan the activity log once with literal filters (live rows, the cells'
   tenants, types and overall time bounds) that reach the Parquet reader.
2. Tag each activity with its ``(metric, key)`` pairs and its project.
3. Join the (broadcast, size-checked) boards, which are the distinct metric,
   project, tenant and bot policy of the cells. The days at which windows start
   or end cut the time into intervals, and each row gets its interval's number.
4. Group by board, identity and key, with a bit for each interval that has a
   row. The result doesn't grow with the number of windows. Partial aggregation
   collapses repeated rows before the shuffle, and the shuffle key includes the
   contribution key, so one busy identity is spread over many tasks.
5. Join the member dimension on the aggregated rows and apply the bot policy.
   Only then are rows matched with the cells, by bit masks of the windows, and
   rolled up per identity (current and previous distinct counts).
6. Totals per cell come from step 4's rows by key (a shared commit counts once),
   not from summing step 5.
7. Rank within the cell, cut the page, and derive share and change of its rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from metricboard.functions.columns import (
    day_start,
    percent_change,
    percent_of_total,
    zero_if_null,
)
from metricboard.operators.filters import bot_policy, for_tenant, in_window, is_live, policy_name
from metricboard.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small, with_projects
from metricboard.operators.ranking import identity_order, ranked, sequence_rank
from metricboard.plans.metrics import BUILTIN, Metric, all_types, metric, tag_metrics
from metricboard.session import materialize
from metricboard.sources.tables import Sources

IDENTITY = ("memberid", "platform", "username")
BOARD = ("metric", "project_slug", "tenant_id", "bots")
#: Intervals whose bits share one column; the sign bit stays free.
BITS = 63
#: Up to this rank Spark cuts each group before the shuffle; beyond it, ranks are numbered without gathering a group.
PARTIAL_RANKS = 1000

PAYLOAD_COLUMNS = (
    "metric", "logo_url", "memberid", "platform", "username", "is_bot", "contributions",
    "prev_contributions", "all_contributions", "percent_total", "change_from_previous",
    "all_contributors",
)
OUTPUT_COLUMNS = ("metric", "row_number") + PAYLOAD_COLUMNS[1:]

CELL_SCHEMA = StructType([
    StructField("cell_id", LongType(), False),
    StructField("metric", StringType(), False),
    StructField("project_slug", StringType(), True),
    StructField("tenant_id", StringType(), True),
    StructField("bots", StringType(), True),
    StructField("date_from", DateType(), False),
    StructField("date_to", DateType(), False),
    StructField("row_limit", LongType(), True),
    StructField("row_offset", LongType(), True),
])


@dataclass(frozen=True)
class Cell:
    metric: str
    project_slug: str | None
    date_from: dt.date
    date_to: dt.date
    tenant_id: str
    bots: str = "humans"
    row_limit: int | None = 200
    row_offset: int | None = 0


def cells_frame(spark: SparkSession, cells: Sequence[Cell]) -> DataFrame:
    rows = [
        (i, metric(c.metric).label, c.project_slug, c.tenant_id, policy_name(c.bots) or c.bots,
         c.date_from, c.date_to, c.row_limit, c.row_offset)
        for i, c in enumerate(cells)
    ]
    return spark.createDataFrame(rows, CELL_SCHEMA)


def contribution_rows(sources: Sources, *, tenant_id: str, bots: str, date_from: dt.date,
                      date_to: dt.date, metrics: Sequence[Metric] | None = None,
                      counted_only: bool = True) -> DataFrame:
    """Qualifying activity rows of one window, tenant and bot policy, all projects.

    Columns: the activity columns, ``project_slug``, ``logo_url``, ``is_bot``
    and, when ``metrics`` is given, ``metric`` and ``key`` (one row per
    metric the activity takes part in). With ``counted_only`` off and no
    metrics, every type is kept.
    """
    acts = sources.activities.where(
        is_live() & for_tenant(tenant_id) & in_window("timestamp", date_from, date_to))
    if metrics is not None:
        acts = acts.where(F.col("type").isin(all_types(metrics)))
        acts = tag_metrics(acts, metrics)
    elif counted_only:
        acts = acts.where(F.col("type").isin(all_types([BUILTIN["activities"]])))
        acts = tag_metrics(acts, [BUILTIN["activities"]])
    acts = with_projects(acts, sources.projects)
    members = sources.members.where(bot_policy(bots)).select(
        F.col("id").alias("_mid"), "logo_url", "is_bot")
    joined = acts.join(broadcast_if_small(members, MAX_BROADCAST_ROWS),
                       F.col("memberid") == F.col("_mid"))
    return joined.drop("_mid")


def bounds_of(cells: Sequence[Cell]) -> dict:
    """Control facts of cells known on the driver (same keys as a collected cell table)."""
    limited = [(c.row_offset or 0) + c.row_limit for c in cells if c.row_limit is not None]
    return {
        "tenants": sorted({c.tenant_id for c in cells}),
        "metrics": sorted({metric(c.metric).label for c in cells}),
        "windows": sorted({(c.date_from, c.date_to) for c in cells}),
        "max_rank": max(limited) if limited else None,
        "unlimited": int(any(c.row_limit is None for c in cells)),
        "n": len(cells),
    }


def _collect_bounds(cells: DataFrame) -> dict:
    """Control facts of a (small) cell table: tenants, metrics, distinct windows, limits."""
    agg = cells.agg(
        F.collect_set("tenant_id").alias("tenants"),
        F.collect_set("metric").alias("metrics"),
        F.collect_set(F.struct("date_from", "date_to")).alias("windows"),
        F.max(F.coalesce("row_offset", F.lit(0)) + F.col("row_limit")).alias("max_rank"),
        F.max(F.col("row_limit").isNull().cast("int")).alias("unlimited"),
        F.count(F.lit(1)).alias("n"),
    ).collect()[0]
    return agg.asDict() | {"windows": sorted(tuple(w) for w in agg.windows)}


def _cuts(windows: Sequence[tuple[dt.date, dt.date]], previous: bool) -> list[dt.date]:
    """Days at which a window, or with ``previous`` its comparison window, starts or ends."""
    return sorted({day for lo, hi in windows for day in (lo - (hi - lo) if previous else lo, lo, hi)})


def _interval(at: Column, cuts: Sequence[dt.date], first: int = 0) -> Column:
    """Number of the interval between two cuts that holds ``at``, found by halving."""
    if len(cuts) == 1:
        return F.lit(first)
    half = len(cuts) // 2
    return F.when(at < day_start(cuts[half]), _interval(at, cuts[:half], first)).otherwise(
        _interval(at, cuts[half:], first + half))


def identity_counts(sources: Sources, cells: DataFrame, *, previous: bool = True,
                    bounds: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Per-cell identity rows and per-cell totals (steps 1 to 6).

    Returns ``(identities, totals)``. ``identities`` has ``cell_id``, the
    identity, ``logo_url``, ``is_bot``, ``contributions``, ``has_prev`` and
    ``prev_n``; ``totals`` has ``cell_id``, ``all_contributions`` and
    ``all_contributors``.
    """
    b = bounds or _collect_bounds(cells)
    hits = board_hits(sources, cells, previous=previous, bounds=b)
    return counts_from_hits(sources.members, hits, cells, b, previous=previous)


def board_hits(sources: Sources, cells: DataFrame, *, previous: bool = True,
               bounds: dict | None = None) -> DataFrame:
    """Steps 1 to 3: activity rows of every board, with the number of their interval.

    Columns ``metric, project_slug, tenant_id, bots, memberid, platform,
    username, key, interval``. The log is scanned once however many cells there are.
    """
    b = bounds or _collect_bounds(cells)
    if not b["n"]:
        raise ValueError("no cells to compute")
    metrics = [metric(m) for m in sorted(b["metrics"])]
    cuts = _cuts(b["windows"], previous)
    acts = sources.activities.where(
        is_live()
        & F.col("tenantid").isin(sorted(t for t in b["tenants"] if t is not None))
        & in_window("timestamp", cuts[0], cuts[-1])
        & F.col("type").isin(all_types(metrics))
    ).select("id", "type", "timestamp", "memberid", "segmentid", "tenantid", "platform",
             "username", "sourceid", "sourceparentid", "url", "attributes")
    # Rows of other projects go before their attributes are parsed and tagged.
    wanted = sources.projects.join(cells.select("project_slug").distinct(), "project_slug", "left_semi")
    tagged = tag_metrics(with_projects(acts, wanted), metrics).withColumnRenamed("tenantid", "tenant_id")

    start = F.date_sub("date_from", F.datediff("date_to", "date_from")) if previous else F.col("date_from")
    boards = cells.groupBy(*BOARD).agg(day_start(F.min(start)).alias("_from"), day_start(F.max("date_to")).alias("_to"))
    # The cell count is known from the bounds, so no extra job checks it.
    hits = tagged.join(F.broadcast(boards) if b["n"] <= MAX_BROADCAST_ROWS else boards, list(BOARD[:3])).where(
        (F.col("timestamp") >= F.col("_from")) & (F.col("timestamp") < F.col("_to")))
    return hits.select(*BOARD, *IDENTITY, "key", _interval(F.col("timestamp"), cuts).alias("interval"))


def key_intervals(hits: DataFrame, n_intervals: int) -> DataFrame:
    """Step 4: one row per board, identity and key; the bits in ``seen0``, ``seen1``, ... tell its intervals."""
    bit = F.expr(f"shiftleft(1L, interval % {BITS})")
    return hits.groupBy(*BOARD, *IDENTITY, "key").agg(*[
        F.bit_or(F.when(F.floor(F.col("interval") / BITS) == i, bit).otherwise(F.lit(0).cast("long"))).alias(f"seen{i}")
        for i in range(n_intervals // BITS + 1)])


def _window_masks(spark: SparkSession, windows: Sequence[tuple[dt.date, dt.date]], cuts: Sequence[dt.date],
                  previous: bool) -> DataFrame:
    """The bits of the intervals of each window (``now``) and of its comparison window (``before``)."""
    def masks(lo: dt.date, hi: dt.date) -> list[int]:
        inside = [k for k, day in enumerate(cuts) if lo <= day < hi]
        return [sum(1 << k % BITS for k in inside if k // BITS == i) for i in range(len(cuts) // BITS + 1)]

    rows = [(lo, hi, masks(lo, hi), masks(lo - (hi - lo) if previous else lo, lo)) for lo, hi in windows]
    return spark.createDataFrame(rows, "date_from date, date_to date, now array<bigint>, before array<bigint>")


def counts_from_hits(members_dim: DataFrame, hits: DataFrame, cells: DataFrame, bounds: dict, *,
                     previous: bool = True) -> tuple[DataFrame, DataFrame]:
    """Steps 4 to 6 from the rows of ``board_hits``. Returns ``(identities, totals)`` as ``identity_counts``."""
    cuts = _cuts(bounds["windows"], previous)
    per_key = key_intervals(hits, len(cuts))
    seen = [c for c in per_key.columns if c.startswith("seen")]

    # Step 5: member attributes and bot policy on the aggregated rows.
    members = members_dim.select(F.col("id").alias("_mid"), "logo_url", "is_bot")
    per_key = per_key.join(broadcast_if_small(members, MAX_BROADCAST_ROWS),
                           F.col("memberid") == F.col("_mid"))
    # Both the identity roll-up and the totals read these rows. Each branch
    # prunes a different set of aggregates, so their shuffles differ and
    # Spark would scan the log once per branch; materialize the rows once
    # instead (they are far fewer than the log's rows).
    per_key = materialize(per_key.where(bot_policy(F.col("bots"))).drop("_mid"))

    windows = F.broadcast(_window_masks(cells.sparkSession, bounds["windows"], cuts, previous))
    masked = cells.join(windows, ["date_from", "date_to"]).select("cell_id", *BOARD, "now", "before")
    masked = F.broadcast(masked) if bounds["n"] <= MAX_BROADCAST_ROWS else masked

    def in_cells(rows: DataFrame) -> DataFrame:
        """The rows of each cell, with flags for its window and its comparison window."""
        def meets(side: str) -> Column:
            return reduce(Column.__or__, [F.col(c).bitwiseAND(F.col(side)[i]) != 0 for i, c in enumerate(seen)])
        return rows.join(masked, list(BOARD)).withColumns({"cur": meets("now"), "prev": meets("before")}).where("cur or prev")

    # The ranking and the totals read these rows with different columns, so each would shuffle its own.
    identities = materialize(in_cells(per_key).groupBy("cell_id", *IDENTITY, "logo_url", "is_bot").agg(
        F.max("cur").alias("_has_cur"),
        F.count(F.when(F.col("cur"), F.col("key"))).alias("contributions"),
        F.max("prev").alias("has_prev"),
        F.count(F.when(F.col("prev"), F.col("key"))).alias("prev_n"),
    ).where("_has_cur").drop("_has_cur"))

    # Step 6: totals per cell.
    keys = per_key.where("key is not null").groupBy(*BOARD, "key").agg(*[F.bit_or(c).alias(c) for c in seen])
    key_totals = in_cells(keys).where("cur").groupBy("cell_id").agg(F.count("*").alias("all_contributions"))
    people = identities.groupBy("cell_id").agg(F.count("*").alias("all_contributors"))
    totals = people.join(key_totals, "cell_id", "left").select(
        "cell_id", F.coalesce("all_contributions", F.lit(0)).cast("long").alias("all_contributions"), "all_contributors")
    return identities, totals


def previous_count(has_prev: Column | str = "has_prev", prev_n: Column | str = "prev_n") -> Column:
    """Previous-window count, NULL without a previous row or for an identity with a NULL part."""
    hp = F.col(has_prev) if isinstance(has_prev, str) else has_prev
    pn = F.col(prev_n) if isinstance(prev_n, str) else prev_n
    complete = F.col("memberid").isNotNull() & F.col("platform").isNotNull() & F.col(
        "username").isNotNull()
    return F.when(hp & complete, pn)


def leaderboards(sources: Sources, cells: DataFrame, *, bounds: dict | None = None) -> DataFrame:
    """Ranked leaderboard rows of every cell, with ``cell_id``.

    Each cell's rows are exactly those of computing that cell alone: ranks
    restart per cell, totals are per cell, and ``row_limit``/``row_offset``
    cut each cell's page (a NULL limit keeps every row).
    """
    b = bounds or _collect_bounds(cells)
    identities, totals = identity_counts(sources, cells, bounds=b)
    return rank_cells(identities, totals, cells, b)


def with_shares(counts: DataFrame, *carried: str) -> DataFrame:
    """Previous count, share of the total and change of each identity's counts."""
    prev = previous_count()
    return counts.select(
        *carried, *IDENTITY, "logo_url", "is_bot", "contributions",
        zero_if_null(prev).alias("prev_contributions"),
        "all_contributions",
        percent_of_total("contributions", "all_contributions").alias("percent_total"),
        percent_change(F.col("contributions"), prev).alias("change_from_previous"),
        "all_contributors",
    )


def rank_cells(identities: DataFrame, totals: DataFrame, cells: DataFrame, b: dict) -> DataFrame:
    """Step 7: rank and page of every cell, then shares and change."""
    limits = cells.select("cell_id", "row_limit", "row_offset")
    order = identity_order()
    if b["unlimited"] or b["max_rank"] > PARTIAL_RANKS:
        numbered = sequence_rank(identities, ["cell_id"], order, "_rank")
    else:
        numbered = ranked(identities, ["cell_id"], order, "_rank").where(
            F.col("_rank") <= F.lit(int(b["max_rank"])))
    numbered = numbered.join(F.broadcast(limits) if b["n"] <= MAX_BROADCAST_ROWS else limits,
                             "cell_id")
    offset = F.coalesce(F.col("row_offset"), F.lit(0))
    numbered = numbered.where(
        (F.col("_rank") > offset)
        & (F.col("row_limit").isNull() | (F.col("_rank") <= offset + F.col("row_limit"))))
    # Totals and shares are only joined to the rows that stay.
    numbered = with_shares(numbered.join(totals, "cell_id"), "cell_id", "_rank", "row_offset")
    metric_label = cells.select("cell_id", "metric")
    out = numbered.join(F.broadcast(metric_label) if b["n"] <= MAX_BROADCAST_ROWS else metric_label,
                        "cell_id")
    return out.select(
        "cell_id", "metric", (F.col("_rank") - offset).cast("int").alias("row_number"),
        *PAYLOAD_COLUMNS[1:])


def leaderboard(sources: Sources, metric_label: str, project_slug: str, date_from: dt.date,
                date_to: dt.date, tenant_id: str, bots: str = "humans",
                limit: int | None = 200, offset: int = 0) -> DataFrame:
    """One cell's leaderboard in result order columns (``metric``, ``row_number``, ...).

    The result is that of ``leaderboards`` for this cell. With a single window,
    two flags do for the interval bits, and the totals are two numbers, so the
    plan needs no cell table. Dimension sides are left to Spark's size estimates.
    """
    wanted = metric(metric_label)
    segments = sources.projects.where(F.col("project_slug") == project_slug).select(F.col("id").alias("segmentid"))
    acts = sources.activities.where(
        is_live() & for_tenant(tenant_id) & in_window("timestamp", date_from - (date_to - date_from), date_to)
        & F.col("type").isin(all_types([wanted]))).join(segments, "segmentid")
    current = F.col("timestamp") >= day_start(date_from)
    members = sources.members.where(bot_policy(bots)).select(F.col("id").alias("memberid"), "logo_url", "is_bot")
    per_key = materialize(
        tag_metrics(acts, [wanted]).groupBy(*IDENTITY, "key").agg(F.max(current).alias("cur"), F.max(~current).alias("prev"))
        .join(members, "memberid"))

    people, keys = per_key.where("cur").agg(F.count_distinct(F.struct(*IDENTITY)), F.count_distinct("key")).first()
    identities = per_key.groupBy(*IDENTITY, "logo_url", "is_bot").agg(
        F.max("cur").alias("_has_cur"),
        F.count(F.when(F.col("cur"), F.col("key"))).alias("contributions"),
        F.max("prev").alias("has_prev"),
        F.count(F.when(F.col("prev"), F.col("key"))).alias("prev_n")).where("_has_cur")
    rows = with_shares(identities.withColumns({
        "all_contributions": F.lit(keys).cast("long"), "all_contributors": F.lit(people).cast("long")}))
    if limit is None or offset + limit > PARTIAL_RANKS:
        numbered = sequence_rank(rows, [], identity_order(), "_rank")
    else:
        # Each task only hands on its best rows.
        numbered = ranked(rows.orderBy(*identity_order()).limit(offset + limit), [], identity_order(), "_rank")
    page = F.col("_rank") > offset
    if limit is not None:
        page &= F.col("_rank") <= offset + limit
    return numbered.where(page).select(
        F.lit(wanted.label).alias("metric"), (F.col("_rank") - offset).cast("int").alias("row_number"), *PAYLOAD_COLUMNS[1:])
