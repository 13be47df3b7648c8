"""Session settings and the shared scratch location.

Intermediate tables and stores that a job creates for itself live under the
folder the cluster names in ``spark.checkpoint.dir``; local sessions may leave
it unset.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings the engine relies on: UTC wall clock, AQE with skew handling.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions are sized at run time from the data (and coalesced);
    # file splits stay large enough that a 100 TB scan is not millions of tasks.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "metricboard",
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate data, set for the context if it has none yet.

    A cluster must name one in ``spark.checkpoint.dir`` that all machines
    share. A local session without the setting gets a new temporary folder.
    """
    context = spark.sparkContext
    named, current = spark.conf.get(CHECKPOINT_KEY, None), context.getCheckpointDir()
    if current is None:
        if not named and not context.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all machines share")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="metricboard-"))
    return named or context.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` now (reliably, in the checkpoint folder) and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the checkpoint folder for one run."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def named_views(spark: SparkSession, views: Mapping[str, DataFrame]) -> Iterator[None]:
    """Give frames names in SQL for a while; the caller's own temporary views of these names come back after it."""
    hidden = {}
    for name in views:
        try:
            if spark.catalog.getTable(name).isTemporary:
                hidden[name] = spark.table(name)
        except AnalysisException:
            pass  # no table has this name
    try:
        for name, frame in views.items():
            frame.createOrReplaceTempView(name)
        yield
    finally:
        for name in views:
            spark.catalog.dropTempView(name)
            if name in hidden:
                hidden[name].createOrReplaceTempView(name)
