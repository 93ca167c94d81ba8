"""Parallelism helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Deal rows evenly over the cluster before CPU-heavy per-row work.

    The number of splits doesn't tell how rows lie in them: a file has no more splits with
    rows than it has row groups, and one group can hold a million rows. So rows are always
    dealt anew, into as many tasks as there are splits, rounded up to keep every core busy.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(-(-max(df.rdd.getNumPartitions(), 1) // cores) * cores)
