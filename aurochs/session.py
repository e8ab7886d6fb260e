"""Session construction and shared scratch locations.

Jobs that cut lineage or keep streaming state need a folder every executor can
reach.  On a cluster that folder is named by ``spark.checkpoint.dir``; the
helpers here read it from the session and only invent a local one when the
session runs in local mode and nothing is configured (tests, notebooks).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# Settings for large inputs (tens of terabytes): many initial shuffle
# partitions that AQE coalesces to ~256 MB each, 256 MB scan splits, skewed
# partitions split at run time, and a broadcast limit well below executor
# memory.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "16000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def build_session(app: str = "aurochs", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict | None = None, cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume (UTC, AQE).
    ``cluster=True`` adds the large-input sizing of :data:`CLUSTER_CONF`."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if cluster:
        settings.update(CLUSTER_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and intermediate tables.

    Reads ``spark.checkpoint.dir``.  Only a local-mode session with no setting
    gets a fresh temporary folder; a cluster session without one is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    root = _configured_checkpoint_dir(spark)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="aurochs-ckpt-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique path under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return os.path.join(root, "aurochs", *parts, uuid.uuid4().hex)
