"""Weighted statistics over rows of ``feature``, ``value`` and ``weight``.

Each row represents ``weight`` observations. A business that appears in a million rows of a feature
matrix needs only one row per feature here, so the matrix never has to be materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    expr,
    get,
    lit,
    pmod,
    posexplode,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from starcast.operators.tables import with_null_row
from starcast.storage.sizing import get_shuffle_parallelism

# A decile's rank error is at most 1 / _RESOLUTION of the feature's total weight.
_RESOLUTION = 1000


def sum_weights_by_value(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sum ``weight`` per distinct value, including null, for each of ``columns``."""
    exploded = posexplode(
        expr(f"array({', '.join(f'double(`{name}`)' for name in columns)})")
    )
    return (
        with_null_row(df.select("weight", *columns))
        .select(exploded.alias("position", "value"), "weight")
        .groupBy("position", "value")
        .agg(zeroifnull(F.sum("weight")).alias("weight"))
        .select(get(lit(list(columns)), "position").alias("feature"), "value", "weight")
    )


def profile_features(values: DataFrame) -> DataFrame:
    """Compute per-feature counts and the range, mean and population stddev of non-null values."""
    value, weight = col("value"), col("weight")
    non_null_weight = F.sum(when(value.isNotNull(), weight))
    mean = try_divide(F.sum(weight * value), non_null_weight)
    means = values.groupBy("feature").agg(mean.alias("mean"))
    squared_deviations = F.sum(weight * (value - col("mean")) ** 2)
    is_constant = F.min(value) == F.max(value)
    # Safe to broadcast: the means have one row per feature regardless of input size.
    return (
        values.join(broadcast(means), "feature")
        .groupBy("feature", "mean")
        .agg(
            F.sum(weight).alias("row_count"),
            (F.sum(weight) - zeroifnull(non_null_weight)).alias("null_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            col("mean").alias("mean_value"),
            when(is_constant, 0.0)
            .otherwise(sqrt(try_divide(squared_deviations, non_null_weight)))
            .alias("stddev_value"),
        )
        .drop("mean")
    )


def estimate_deciles(values: DataFrame) -> DataFrame:
    """Return nine rows per feature with the approximate deciles and count of its non-null values.

    Spark's quantile sketches do not support weights. Instead, each feature's values are hashed into
    buckets, each bucket is compressed to a bounded summary, and deciles come from the summaries.
    """
    bucket = pmod(xxhash64("value"), lit(get_shuffle_parallelism(values.sparkSession)))
    non_null_weight = when(col("value").isNotNull(), col("weight")).otherwise(0)
    bucketed = values.withColumns({"share": bucket, "weight": non_null_weight})
    # Only the smallest value in a rank bin can have a large weight, so it represents the bin.
    summaries = (
        _with_cumulative_share(bucketed, "feature", "share")
        .groupBy("feature", "share", ceil(col("rank") * _RESOLUTION))
        .agg(F.min("value").alias("value"), F.sum("weight").alias("weight"))
    )
    deciles = [F.min(when(col("rank") >= i / 10, col("value"))) for i in range(1, 10)]
    return (
        _with_cumulative_share(summaries, "feature")
        .groupBy("feature")
        .agg(F.sum("weight").alias("value_count"), array(*deciles).alias("cuts"))
        .select("*", posexplode("cuts").alias("position", "cut_value"))
        .select(
            "feature", (col("position") + 1).alias("decile"), "value_count", "cut_value"
        )
    )


def _with_cumulative_share(values: DataFrame, *partition_columns: str) -> DataFrame:
    """Add ``rank``: the fraction of the group's total weight at or below the row's value."""
    window = Window.partitionBy(*partition_columns)
    cumulative = F.sum("weight").over(window.orderBy("value"))
    total = F.sum("weight").over(window)
    return values.withColumn("rank", try_divide(cumulative, total))
