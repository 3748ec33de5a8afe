"""Overall accuracy metrics for scored pairs: rows with a ``prediction`` and a ``stars`` label."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnan, lit, try_divide, when

from starcast.functions.ratings import (
    error_band_counts,
    mean_absolute_error,
    nudge,
    prediction_error,
    root_mean_squared_error,
)
from starcast.operators.tables import aggregate_report_rows


def filter_labelled(pairs: DataFrame) -> DataFrame:
    """Return the pairs with a non-null ``stars`` label."""
    return pairs.where(col("stars").isNotNull())


def rmse(scored_pairs: DataFrame) -> DataFrame:
    """Return one row with the total pair count, the count with a valid error, and the RMSE."""
    error = _error_or_null()
    return scored_pairs.agg(
        count("*").alias("pairs"),
        count(error).alias("labelled_pairs"),
        root_mean_squared_error(error).alias("rmse"),
    )


def accuracy_report(scored_pairs: DataFrame) -> DataFrame:
    """Return all five absolute error buckets, each with its count, share and the overall RMSE."""
    error = _error_or_null()
    bucket_counts = error_band_counts(error)
    total_pairs = reduce(operator.add, bucket_counts)

    def build_row(bucket: int, pair_count: Column) -> dict[str, Column]:
        return {
            "bucket": lit(bucket),
            "pairs": pair_count,
            "total_pairs": total_pairs,
            "share": try_divide(pair_count, total_pairs),
            "rmse": root_mean_squared_error(error),
        }

    return aggregate_report_rows(
        scored_pairs, (build_row(*item) for item in enumerate(bucket_counts))
    )


def error_distribution(scored_pairs: DataFrame) -> DataFrame:
    """Return the count and share of pairs in each of the five absolute error buckets."""
    return accuracy_report(scored_pairs).select("bucket", "pairs", "share")


def nudge_sweep(scored_pairs: DataFrame, steps: Sequence[float]) -> DataFrame:
    """Compute RMSE and MAE per step size after moving predictions towards the nearest integer."""

    def build_row(step_index: int, step: float) -> dict[str, Column]:
        error = nudge(col("prediction"), step) - col("stars")
        return {
            "step_no": lit(step_index),
            "step": lit(float(step)),
            "pairs": count("*"),
            "rmse": root_mean_squared_error(error),
            "mae": mean_absolute_error(error),
        }

    return aggregate_report_rows(
        filter_labelled(scored_pairs), (build_row(*item) for item in enumerate(steps))
    )


def _error_or_null() -> Column:
    error = prediction_error()
    return when(~isnan(error), error)
