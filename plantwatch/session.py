"""Spark session and checkpoint helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(shuffle_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Shuffle partitions so each holds about ``target_bytes`` of the largest shuffle;
    adaptive execution merges the small ones of lighter stages."""
    return max(1, -(-shuffle_bytes // target_bytes))


def build_session(master: str | None = None, app_name: str = "plantwatch",
                  shuffle_partitions: int | None = None,
                  max_partition_bytes: int = 128 * 1024 * 1024) -> SparkSession:
    """Return a session configured for these jobs.

    UTC session time zone (all tables hold zone-less timestamps), adaptive query
    execution with partition coalescing and skew-join splitting, file splits of
    ``max_partition_bytes``, and no web UI. Locally the shuffle partitions default
    to the core count; on a cluster pass ``shuffle_partitions`` sized with
    :func:`shuffle_partitions_for` from the largest shuffle (the cleaning step
    shuffles every reading once), otherwise the cluster's own setting is kept.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions is None and (master or "").startswith("local"):
        shuffle_partitions = os.cpu_count() or 8
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.files.maxPartitionBytes", str(max_partition_bytes))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(max_partition_bytes))
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Raises when the setting is missing: jobs that cut lineage must write to
    storage every executor can reach, never to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` use the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, purpose: str):
    """Write ``df`` once as Parquet in a fresh folder under the checkpoint root and
    return it read back: lineage is cut and the plan above is computed once."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
