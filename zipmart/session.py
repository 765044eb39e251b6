"""Session construction and the shared work folder.

Jobs that materialise data (dense IDs, snapshots, staged exports) write under
the session's checkpoint directory, which on a cluster is a shared filesystem
named by ``spark.checkpoint.dir``.  Only a local-mode session without one
gets a temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit the warehouse jobs on any cluster size.  Adaptive execution
# re-plans joins from measured shuffle sizes (a broadcast only below the
# threshold, sort-merge above it), coalesces small partitions and splits skewed ones.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A join whose partitions are all small is run as a shuffled hash join (no sort).
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": str(64 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "zipmart",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the warehouse defaults.

    ``checkpoint_dir`` is applied only when the session has none yet, so a
    cluster-provided ``spark.checkpoint.dir`` always wins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint directory.

    On a cluster it must be configured (``spark.checkpoint.dir``) because only
    a shared filesystem survives the loss of an executor.  A local-mode
    session without one gets a fresh temporary folder, since driver and
    executors then share one machine.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "No checkpoint directory: set spark.checkpoint.dir to a folder every executor can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="zipmart-checkpoints-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def lasting_root(spark: SparkSession) -> str:
    """The shared folder itself, which later sessions find again (each session's checkpoints have a subfolder)."""
    return checkpoint_root(spark).rpartition("/")[0]


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint directory for one run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
