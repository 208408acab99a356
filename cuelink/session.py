"""Spark session settings and the shared working folder.

Jobs that cut lineage or keep state (checkpoints, stored match tables,
streaming progress) write under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach.  Only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are planned for: adaptive execution re-plans joins by
# their real sizes (broadcasting a side only below the threshold), splits
# skewed join partitions even where that costs one more shuffle after the
# join, and merges small shuffle partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": "128MB",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "cuelink",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` and any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``.

    A local session without one gets a fresh temporary folder; on a cluster
    the setting is required, because a machine-local folder is not visible
    to other executors and would not survive their loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cuelink-checkpoints-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A folder for one job's stored tables and progress under the shared folder.

    With a ``run_id`` the same folder comes back on a rerun, which is how a
    restarted job finds its progress; without one every call gets a new folder.
    """
    return f"{checkpoint_root(spark).rstrip('/')}/cuelink/{name}/{run_id or uuid.uuid4().hex}"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries run within it delete their shuffle files when they end, not when the driver next collects garbage.

    Meant for tables that are written and read back: nothing needs the
    shuffles any more, and a job of many steps would fill the executors' disks.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
