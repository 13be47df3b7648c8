"""Sessions without a checkpoint setting, plans that filter early, and stored data that must not be lost."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from metricboard.catalog.defaults import DEFAULTS
from metricboard.plans.jobs import job_settings
from metricboard.plans.leaderboard import Cell, board_hits, cells_frame
from metricboard.plans.refresh import ledger_read, ledger_write, refresh
from metricboard.session import scratch_path
from metricboard.sources.store import SnapshotStore
from metricboard.sources.tables import SchemaMismatch, load_sources, read_table

AS_OF = dt.datetime(2026, 12, 21)


def test_session_starts_without_settings(tmp_path):
    code = ("from metricboard.session import build_session, materialize\n"
            "assert materialize(build_session('local[2]').range(5)).count() == 5")
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path)}
    subprocess.run([sys.executable, "-c", code], env=env, check=True, timeout=120, capture_output=True)


def test_projects_are_filtered_before_attributes_are_parsed(spark, location):
    d = DEFAULTS
    cells = cells_frame(spark, [Cell("commits", d.project_slug, d.date_from, d.date_to, d.tenant_id)])
    plan = board_hits(load_sources(spark, location), cells)._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.split("\n")
    segments = next(k for k, line in enumerate(lines) if "Join" in line and "segmentid" in line)
    parsed = [k for k, line in enumerate(lines) if "get_json_object" in line or "from_json" in line]
    assert parsed and max(parsed) < segments


def test_only_a_missing_table_counts_as_absent(spark):
    store = SnapshotStore(spark, scratch_path(spark, "store"))
    assert store.schema("none") is None
    spark.range(7).write.parquet(store.path("other"))
    with pytest.raises(ValueError, match="no snapshot table"):
        store.schema("other")
    assert spark.read.parquet(store.path("other")).count() == 7


def test_ledger_keeps_its_last_complete_version(spark):
    store = SnapshotStore(spark, scratch_path(spark, "store"))
    assert ledger_read(store) is None
    for name in ("a", "b"):
        ledger_write(store, spark.range(1).select(F.lit(name).alias("metric_name"), F.lit(AS_OF).cast("timestamp_ntz").alias("last_synced_at")))
        assert [r.metric_name for r in ledger_read(store).collect()] == [name]


def test_schema_is_checked_on_every_read(spark):
    folder = scratch_path(spark, "tables")
    path = f"{folder}/t.parquet"
    spark.range(3).withColumn("x", F.lit(1)).write.parquet(path)
    declared = spark.read.parquet(path).schema
    assert read_table(spark, folder, "t", declared).count() == 3
    spark.range(3).write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "t", declared)


def _jobs(spark, location, **settings):
    jobs = read_table(spark, location, "metric_jobs").orderBy("job_name").limit(1)
    for name, value in {"metrics": F.array(F.lit("contr-lead-commits"), F.lit("contr-lead-typo")), "time_ranges": F.lit("7d, y"),
                        "max_frequency": F.lit(None).cast("string"), "project_slugs": F.lit(DEFAULTS.project_slug)}.items():
        jobs = jobs.withColumn(name, value)
    for name, value in settings.items():
        jobs = jobs.withColumn("extra_env", F.col("extra_env").withField(name, F.lit(value).cast("string")))
    return jobs


@pytest.mark.parametrize("settings", [{"delete": "tr,ps"}, {"drop": "1"}, {"force_calc": "1"}])
def test_unknown_metrics_fail_alone_and_repeated_runs_agree(spark, location, settings):
    sources, store = load_sources(spark, location), SnapshotStore(spark, scratch_path(spark, "store"))
    jobs = _jobs(spark, location, **settings)
    outcomes = lambda result: {(r.metric_name, r.time_range): r.outcome for r in result.report.collect()}
    first = outcomes(refresh(spark, sources, jobs, store, AS_OF))
    assert {k[0]: v == "failed" for k, v in first.items()} == {"contr-lead-commits": False, "contr-lead-typo": True}
    again = outcomes(refresh(spark, sources, jobs, store, AS_OF))
    assert {v for k, v in again.items() if k[0] == "contr-lead-commits"} == {"skipped"}
    later = AS_OF + dt.timedelta(hours=1)
    planned = outcomes(refresh(spark, sources, jobs, store, later, dry_run=True))
    done = outcomes(refresh(spark, sources, jobs, store, later))
    assert {k for k, v in planned.items() if v == "pending"} == {k for k, v in done.items() if v in ("calculated", "empty")} != set()


def test_numbers_out_of_range_are_invalid_settings(spark, location):
    rows = job_settings(_jobs(spark, location, limit="9" * 20)).collect()
    assert [r.error for r in rows] == ["invalid limit"]
