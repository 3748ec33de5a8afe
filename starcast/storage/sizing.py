"""Size estimates for broadcast, caching and partitioning decisions."""

from __future__ import annotations

import math

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Smaller inputs do not justify the overhead of a separate task.
_MIN_BYTES_PER_TASK = 128 * 1024


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: on-disk size for scans, an overestimate for joins."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = _get_sql_conf(rows.sparkSession).autoBroadcastJoinThreshold()
    return not rows.isStreaming and estimate_size_bytes(rows) <= threshold


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a large shuffle."""
    return max(
        _get_sql_conf(spark).numShufflePartitions(),
        spark.sparkContext.defaultParallelism,
    )


def cache_bytes(spark: SparkSession) -> int:
    """Return the total on-heap storage memory across the driver and executors."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    return sum(executor.totalOnHeapStorageMemory() for executor in executors)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    Scanning a few compact files yields only a few tasks. An input with at least one full split
    per core is returned unchanged, so this never shuffles a large table.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    size = estimate_size_bytes(rows)
    num_partitions = min(num_cores, math.ceil(size / _MIN_BYTES_PER_TASK))
    if (
        num_partitions <= 1
        or size >= num_cores * _get_sql_conf(spark).filesMaxPartitionBytes()
    ):
        return rows
    return rows.repartition(num_partitions, *keys)


def _get_sql_conf(spark: SparkSession) -> JavaObject:
    return spark._jsparkSession.sessionState().conf()
