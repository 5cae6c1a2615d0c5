"""Session settings and work folders.

Jobs that write outputs, streaming checkpoints or snapshots put them under the
folder the cluster names in ``spark.checkpoint.dir`` (a shared file system such as
HDFS or an object store), one fresh subfolder per run. Only a local session with no
such setting gets a temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Settings that suit these jobs at scale: adaptive execution (runtime join choice,
# partition coalescing toward ~256 MB per task, skew splitting) and input splits
# of the same size; set spark.sql.shuffle.partitions to about the largest job's
# shuffle bytes / 256 MB and let adaptive execution coalesce down from it. Call-site
# capture for DataFrame errors costs a JVM round trip per function call while a
# plan is built, so production jobs turn it off.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def apply_recommended(builder):
    """Add :data:`RECOMMENDED_CONF` to a ``SparkSession.builder``."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def work_root(spark: SparkSession) -> str:
    """The shared folder for outputs and checkpoints.

    Read from ``spark.checkpoint.dir`` (session or Spark conf) or the context's
    checkpoint folder. A local session without one gets a temporary folder, which
    is then recorded as its checkpoint folder; any other session must set it.
    """
    root = spark.conf.get(CHECKPOINT_DIR, None)
    if root:
        return root.rstrip("/")
    try:
        context = spark.sparkContext
    except Exception:
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder on a shared file system") from None
    root = context.getConf().get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder on a shared file system")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="airtime-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work root for one run of job ``name``."""
    return f"{work_root(spark)}/airtime/{name}-{uuid.uuid4().hex[:12]}"
