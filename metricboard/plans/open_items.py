"""Issues and pull requests that stood open at the end of each month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricboard.functions.columns import period_start, url_base
from metricboard.operators.filters import for_tenant, is_live, of_type
from metricboard.operators.joins import with_projects
from metricboard.sources.tables import Sources

#: Event types that open and that close an item, by its kind.
KINDS = {"issue": (("issues-opened",), ("issues-closed",)),
         "pull request": (("pull_request-opened",), ("pull_request-closed", "pull_request-merged"))}
MICROSECONDS_A_DAY = 86_400_000_000
PAIR = ("project_slug", "kind")


def open_close_turns(sources: Sources, tenant_id: str) -> DataFrame:
    """Each time that an item turned open or closed (``closing``), as ``at`` in microseconds; ``since`` is the turn before.

    An item is a project, a kind and an address without its fragment. Opening an open item
    and closing a closed one are no turns. At equal times, openings come first.
    """
    kind, closing = F.lit(None).cast("string"), F.lit(False)
    for name, (opens, closes) in KINDS.items():
        kind = F.when(of_type(*opens, *closes), F.lit(name)).otherwise(kind)
        closing = closing | of_type(*closes)
    types = [t for sides in KINDS.values() for side in sides for t in side]
    acts = sources.activities.where(is_live() & for_tenant(tenant_id) & F.col("url").isNotNull() & of_type(*types))
    events = with_projects(acts, sources.projects).where("project_slug is not null").select(
        "project_slug", kind.alias("kind"), url_base("url").alias("item"), "timestamp", closing.alias("closing")).distinct()
    in_time = Window.partitionBy(*PAIR, "item").orderBy("timestamp", "closing")
    # An item is open after every opening and closed after every closing, so the event before tells its state.
    turns = events.withColumn("closed", F.coalesce(F.lag("closing").over(in_time), F.lit(True))).where("closing != closed")
    at = F.unix_micros(F.col("timestamp").cast("timestamp"))
    return turns.select(*PAIR, "item", "timestamp", "closing", at.alias("at"), F.lag(at).over(in_time).alias("since"))


def open_items(sources: Sources, tenant_id: str, as_of: dt.date) -> DataFrame:
    """Openings, closings and what stood open, for each project, kind and full month before ``as_of``.

    Quiet months have a row, too. The age of open items comes from running totals: an
    opening adds its time and a closing takes it away, so no item is repeated for the
    months that it stays open.
    """
    exact = lambda column: F.col(column).cast("decimal(20,0)")
    months = open_close_turns(sources, tenant_id).groupBy(*PAIR, period_start("timestamp", "month").alias("month")).agg(
        F.count_if(~F.col("closing")).alias("opened"), F.count_if("closing").alias("closed"),
        F.sum(F.when(F.col("closing"), -exact("since")).otherwise(exact("at"))).alias("times"))
    last = F.add_months(F.trunc(F.lit(as_of).cast("date"), "month"), -1)
    calendar = months.groupBy(*PAIR).agg(F.min("month").alias("first")).where(F.col("first") <= last).select(
        *PAIR, F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy(*PAIR).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    running = calendar.join(months, [*PAIR, "month"], "left").fillna(0, ["opened", "closed"]).withColumns({
        "open_items": F.sum(F.col("opened") - F.col("closed")).over(so_far), "times": F.sum("times").over(so_far)})
    end = F.unix_micros(F.add_months("month", 1).cast("timestamp")).cast("decimal(20,0)")
    waited = (end * F.col("open_items") - F.col("times")).cast("double") / F.lit(float(MICROSECONDS_A_DAY))
    return running.select(*PAIR, "month", "opened", "closed", "open_items",
                          F.when(F.col("open_items") > 0, waited / F.col("open_items")).alias("mean_open_days"))
