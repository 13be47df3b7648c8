"""Command line: ``python -m metricboard <command> ...``.

Commands:
  leaderboard  compute one leaderboard and write it as Parquet (or show it)
  refresh      run a job file against a snapshot store at a run time
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from metricboard.plans.leaderboard import leaderboard
from metricboard.plans.refresh import ledger_read, ledger_write, refresh
from metricboard.session import build_session
from metricboard.sources.store import SnapshotStore
from metricboard.sources.tables import load_sources, read_table


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _time(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="metricboard")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    sub = parser.add_subparsers(dest="command", required=True)

    lb = sub.add_parser("leaderboard", help="compute one leaderboard")
    lb.add_argument("location", help="folder holding activities, mv_members, mv_subprojects")
    lb.add_argument("--metric", default="activities")
    lb.add_argument("--project", required=True)
    lb.add_argument("--date-from", type=_date, required=True)
    lb.add_argument("--date-to", type=_date, required=True)
    lb.add_argument("--tenant", required=True)
    lb.add_argument("--bots", default="humans", choices=("humans", "all"))
    lb.add_argument("--limit", type=int, default=200)
    lb.add_argument("--offset", type=int, default=0)
    lb.add_argument("--out", default=None, help="Parquet path to write; shown when omitted")

    rf = sub.add_parser("refresh", help="run the job file")
    rf.add_argument("location", help="folder holding the activity tables and metric_jobs")
    rf.add_argument("store", help="snapshot store folder")
    rf.add_argument("--as-of", type=_time, required=True, help="run time, ISO format")
    rf.add_argument("--dry-run", action="store_true")
    rf.add_argument("--projects", default=None, help="project selector for this run, instead of the jobs' own")
    rf.add_argument("--ranges", default=None, help="period selector for this run, instead of the jobs' own")
    rf.add_argument("--report", default=None, help="Parquet path for the per-cell report")

    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.command == "leaderboard":
        sources = load_sources(spark, args.location)
        df = leaderboard(sources, args.metric, args.project, args.date_from, args.date_to,
                         args.tenant, args.bots, args.limit, args.offset)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.orderBy("row_number").show(args.limit, truncate=False)
        return 0
    store = SnapshotStore(spark, args.store)
    if ledger_read(store) is None:
        ledger_write(store, read_table(spark, args.location, "sync_ledger"))
    result = refresh(spark, load_sources(spark, args.location),
                     read_table(spark, args.location, "metric_jobs"), store, args.as_of,
                     dry_run=args.dry_run, projects=args.projects, ranges=args.ranges)
    if args.report:
        result.report.write.mode("errorifexists").parquet(args.report)
    else:
        result.report.groupBy("outcome").count().show()
    return 0


if __name__ == "__main__":
    sys.exit(main())
