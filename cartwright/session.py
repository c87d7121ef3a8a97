"""Session settings and the shared work folder.

Jobs that write intermediate or output tables (checkpoints, streaming sinks,
snapshots) put them under the shared folder named by ``spark.checkpoint.dir``,
which a cluster points at storage every executor can reach.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution to coalesce small
# shuffles, split skewed join partitions and turn small measured sides into
# broadcasts; UTC for timestamp text.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Target bytes per task for file splits and for shuffle partitions: large
# enough that task overhead stays small, small enough to sort and aggregate
# in executor memory without heavy spilling.
TARGET_PARTITION_BYTES = 256 << 20


def sizing_conf(input_bytes: int, total_cores: int,
                target_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Partition settings for reading ``input_bytes`` on ``total_cores``.

    The initial shuffle partition count covers the input at ``target_bytes``
    each, and is at least three waves of tasks over all cores. Adaptive
    execution then coalesces small partitions toward the same target and
    splits skewed ones, so a generous start costs little.
    """
    waves = 3 * total_cores
    by_size = -(-input_bytes // target_bytes)
    partitions = max(waves, by_size)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
    }


def build_session(master: str | None = None, app_name: str = "cartwright",
                  **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf`` (for example
    the output of :func:`sizing_conf`)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the setting is missing: jobs never fall back to a folder that
    only one machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage"
        )
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, previously absent folder name under the shared folder."""
    return os.path.join(checkpoint_root(spark), "cartwright", f"{label}-{uuid.uuid4().hex}")
