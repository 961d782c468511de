"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "fleetledger", driver_memory: str | None = None,
                  checkpoint: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs rely on.

    Adaptive execution stays on so that skewed join partitions (one fleet
    invoice can carry a large share of all lines) are split at run time and
    small shuffle partitions are coalesced.  Timestamps are zone-less, so the
    session zone is pinned to UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Long sessions run many large plans; keep only recent execution records.
        "spark.sql.ui.retainedExecutions": "20",
        "spark.ui.retainedJobs": "50",
        "spark.ui.retainedStages": "50",
        "spark.ui.retainedTasks": "1000",
        "spark.sql.ansi.enabled": "true",
    }
    if driver_memory:
        conf["spark.driver.memory"] = driver_memory
    if checkpoint:
        conf[CHECKPOINT_CONF] = checkpoint
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, local_default: bool = False) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the folder already set
    on the SparkContext).  Only when neither is set, ``local_default`` is
    requested and Spark runs in local mode (one machine, as in tests) is a
    fresh private folder created and set on the context; on a cluster an unset
    folder is an error.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path
    if not local_default or not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"{CHECKPOINT_CONF} is not set; configure a shared folder for checkpoints")
    path = tempfile.mkdtemp(prefix="fleetledger-ckpt-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def ensure_checkpointing(spark: SparkSession, local_default: bool = False) -> str:
    """Point ``DataFrame.checkpoint`` at the shared checkpoint folder and return it."""
    path = checkpoint_dir(spark, local_default)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str, local_default: bool = True) -> str:
    """A new, unused sub-folder of the checkpoint folder for one job's written tables."""
    base = checkpoint_dir(spark, local_default=local_default)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared checkpoint folder and read it back.

    Later steps start from that table, also after executors are lost, and
    nothing before it runs twice.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
