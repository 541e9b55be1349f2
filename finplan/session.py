"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  AQE re-plans joins and coalesces shuffle
# partitions from runtime sizes and splits skewed join partitions; ANSI mode
# stays on so bad casts and overflows fail loudly instead of yielding NULLs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Target size of a post-shuffle partition after AQE coalescing; splits
    # larger than this are what skew-join splitting breaks up.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def shuffle_partitions_for(shuffled_bytes: int, partition_bytes: int = 256 * 1024**2, minimum: int = 8) -> int:
    """Initial shuffle partition count for a job that shuffles ``shuffled_bytes``.

    Jobs that move whole rows (keyed merges, deduplication) shuffle about
    their input; reports combine map-side and shuffle only their cells.  One
    partition per ``partition_bytes`` keeps every task's share within
    executor memory, and AQE coalesces the partitions that turn out small.
    """
    return max(minimum, math.ceil(shuffled_bytes / partition_bytes))


def apply_recommended(spark: SparkSession) -> SparkSession:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def work_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the checkpoint folder set on the
    context); there is deliberately no local fallback, because a folder on one
    machine is invisible to executors on others.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")
