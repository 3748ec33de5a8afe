"""Statistics updated incrementally from a stream of ratings.

Each micro-batch uses the same joins as the batch jobs, which salt hot keys, and is reduced to
partial aggregates that can be merged across batches. The streaming queries are stateless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt
from pyspark.sql.streaming import StreamingQuery

from starcast.features.rating_stats import user_rating_stats
from starcast.functions.ratings import (
    ERROR_BANDS,
    error_band_counts,
    prediction_error,
    root_mean_squared_error,
)
from starcast.functions.values import is_finite
from starcast.storage.keyed_table import KeyedTable
from starcast.streaming.runtime import keep_current

_BAND_COLUMNS = tuple(f"errors_{bucket}" for bucket in range(len(ERROR_BANDS)))


def user_stats_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of per-user rating statistics, with the schema of ``user_rating_stats``."""

    def merge_stats(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id").agg(
            F.sum("rating_count").alias("rating_count"),
            F.sum("sum_sq_dev").alias("sum_sq_dev"),
            (F.sum("sum_sq_dev") / F.sum("rating_count")).alias("mean_sq_dev"),
            F.min("min_stars").alias("min_stars"),
            F.max("max_stars").alias("max_stars"),
        )

    return KeyedTable(spark, path, ["user_id"], merge_stats)


def start_user_stats_stream(
    ratings: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Update per-user statistics as ratings arrive. The user and business tables are static."""

    def compute_batch_stats(batch_df: DataFrame, _: int) -> DataFrame:
        return user_rating_stats(batch_df, users, businesses)

    table = user_stats_table(ratings.sparkSession, path)
    return keep_current(table, ratings, compute_batch_stats, interval)


def error_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of labelled pair counts, RMSE and error band counts per business."""

    def merge_error_metrics(df: DataFrame) -> DataFrame:
        sum_squared_errors = F.sum(col("pairs") * col("rmse") * col("rmse"))
        return df.groupBy("business_id").agg(
            F.sum("pairs").alias("pairs"),
            sqrt(sum_squared_errors / F.sum("pairs")).alias("rmse"),
            *(F.sum(name).alias(name) for name in _BAND_COLUMNS),
        )

    return KeyedTable(spark, path, ["business_id"], merge_error_metrics)


def start_prediction_errors_stream(
    pairs: DataFrame,
    score: Callable[[DataFrame], DataFrame],
    path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Monitor prediction error as actual ratings arrive. ``score`` adds a ``prediction`` column."""

    def compute_batch_errors(batch_df: DataFrame, _: int) -> DataFrame:
        error = prediction_error()
        bands = (
            n.alias(name)
            for name, n in zip(_BAND_COLUMNS, error_band_counts(error), strict=True)
        )
        return (
            score(batch_df.dropna(subset=["business_id", "stars"]))
            .where(is_finite(error))
            .groupBy("business_id")
            .agg(
                count("*").alias("pairs"),
                root_mean_squared_error(error).alias("rmse"),
                *bands,
            )
        )

    return keep_current(
        error_table(pairs.sparkSession, path), pairs, compute_batch_errors, interval
    )
