"""One metric for one project and period, computed and stored unless it is stored already."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricboard.functions.columns import wall_clock
from metricboard.functions.periods import resolve_window
from metricboard.operators.filters import policy_name
from metricboard.plans.jobs import DELETE_KEYS
from metricboard.plans.leaderboard import Cell, bounds_of, cells_frame, leaderboards
from metricboard.plans.metrics import BUILTIN, METRIC_NAME_PREFIX
from metricboard.plans.refresh import envelope
from metricboard.session import materialize
from metricboard.sources.store import CELL_KEY, SnapshotStore
from metricboard.sources.tables import Sources


@dataclass(frozen=True)
class Request:
    """What to compute. `date_from` and `date_to` are texts that bound the period code ``c``."""

    metric_name: str
    project_slug: str
    time_range: str
    tenant_id: str
    bots: str = "humans"
    limit: int | None = 200
    offset: int = 0
    date_from: str | None = None
    date_to: str | None = None
    delete_keys: tuple[str, ...] = ()
    force: bool = False
    cleanup: bool = False

    def is_valid(self) -> bool:
        return (self.metric_name in {METRIC_NAME_PREFIX + m for m in BUILTIN} and policy_name(self.bots) is not None
                and min(self.limit or 0, self.offset) >= 0 and set(self.delete_keys) <= DELETE_KEYS.keys())


def calculate(sources: Sources, store: SnapshotStore, table: str, request: Request,
              as_of: dt.datetime) -> tuple[str, DataFrame | None]:
    """The outcome and the rows that the store then has for the request.

    The outcome is ``calculated``, ``empty`` (computed without rows), ``skipped``
    (stored already and not forced) or ``failed`` (unknown metric, period, bot
    policy or delete key, bad bounds or numbers), which leaves the store as it was.
    Rows that equal the request on its delete keys go first.
    """
    if not request.is_valid():
        return "failed", None
    r, spark = request, store.spark
    asked = spark.createDataFrame(
        [(0, r.metric_name, r.time_range, r.project_slug, r.date_from, r.date_to)],
        "cell_id long, metric_name string, time_range string, project_slug string, lo string, hi string")
    window = resolve_window(F.col("time_range"), wall_clock(as_of), F.array().cast("array<string>"), F.col("lo"), F.col("hi"))
    found = asked.select("*", window.date_from.alias("date_from"), window.date_to.alias("date_to")).first()
    if found.date_from is None or found.date_to is None:
        return "failed", None
    meta = spark.createDataFrame([(0, *(found[k] for k in CELL_KEY))], "cell_id long, metric_name string, time_range string, "
                                 "project_slug string, date_from date, date_to date")
    key = meta.drop("cell_id")
    of_cell = F.lit(True)
    for k in CELL_KEY:
        of_cell = of_cell & F.col(k).eqNullSafe(F.lit(found[k]))

    if r.delete_keys:
        store.delete_matching(table, key, [DELETE_KEYS[k] for k in r.delete_keys])
    stored = store.cells(table)
    if stored is not None and not r.force and not stored.where(of_cell).isEmpty():
        return "skipped", store.read(table).where(of_cell)
    cell = Cell(r.metric_name, r.project_slug, found.date_from, found.date_to, r.tenant_id, r.bots, r.limit, r.offset)
    rows = materialize(envelope(leaderboards(sources, cells_frame(spark, [cell]), bounds=bounds_of([cell])), meta, as_of))
    store.write_cells(table, rows.drop("cell_id"), key, as_of, cleanup=key if r.cleanup else None)
    return "empty" if rows.isEmpty() else "calculated", store.read(table).where(of_cell)
