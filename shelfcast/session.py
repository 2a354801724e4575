"""Session defaults and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Joins on (series keys, date) may reuse a partitioning by the series keys alone: a
    # series holds at most one row per week, so such partitions cannot be skewed.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def build_session(master: str | None = None, app_name: str = "shelfcast",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the defaults the jobs are tuned for.

    Adaptive execution is on, so small aggregates are broadcast at run time
    only after their real size is known, and skewed join partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors for checkpoints and written tables.

    It is the session's ``spark.checkpoint.dir``. Only a local session may fall
    back to a fresh folder of its own, because on a cluster a machine-local
    folder is not visible to other executors and is lost with its machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        return tempfile.mkdtemp(prefix="shelfcast-")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one written table."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Compute ``df`` once for several later uses.

    With a shared ``spark.checkpoint.dir`` this is a reliable checkpoint that
    also cuts the lineage; without one (a local session) the rows are
    persisted, and lost blocks are recomputed from the lineage.
    """
    if enable_checkpoints(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist()


def enable_checkpoints(spark: SparkSession) -> bool:
    """Point the SparkContext at the shared checkpoint folder when one is set."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return True
    return False
