"""Evaluation queries over a directory of Parquet tables.

These evaluate the profile blend baseline on the holdout set. To evaluate a model instead, pass its
scored pairs to the functions in ``metrics`` and ``breakdowns``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.evaluation import breakdowns, metrics
from starcast.evaluation.yardsticks import (
    RatingHistory,
    compare_baselines,
    predict_profile_blend,
)
from starcast.functions.ratings import nudge
from starcast.operators.joins import KeySkew
from starcast.sources.dataset import Dataset

# Step sizes from 0 (no adjustment) to 0.5 stars (equivalent to rounding).
NUDGE_STEPS = tuple(step_index / 20 for step_index in range(11))


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the root mean squared error over labelled pairs."""
    return metrics.rmse(_score_holdout(Dataset(spark, data_dir)))


def error_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs per absolute error bucket: [0, 1), [1, 2), [2, 3), [3, 4) and 4+ stars."""
    return metrics.error_distribution(_score_holdout(Dataset(spark, data_dir)))


def prediction_nudge(
    spark: SparkSession, data_dir: str, step: float = 0.05
) -> DataFrame:
    """Move each prediction a small step towards the nearest integer rating."""
    nudged = nudge(col("prediction"), step).alias("nudged")
    return _score_holdout(Dataset(spark, data_dir)).select(
        "line_no", "prediction", nudged
    )


def nudge_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate eleven nudge step sizes to check whether nudging reduces the error."""
    return metrics.nudge_sweep(_score_holdout(Dataset(spark, data_dir)), NUDGE_STEPS)


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout error metrics for six baseline predictors."""
    dataset = Dataset(spark, data_dir)
    return compare_baselines(dataset.holdout, _load_rating_history(dataset))


def cold_start_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy by user and business cold-start state: unknown, unrated or rated."""
    dataset = Dataset(spark, data_dir)
    return breakdowns.cold_start_errors(
        _score_holdout(dataset), _load_rating_history(dataset), KeySkew(dataset.holdout)
    )


def errors_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per business category to find where predictions are least accurate."""
    dataset = Dataset(spark, data_dir)
    return breakdowns.errors_by_category(_score_holdout(dataset), dataset.businesses)


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual ratings in half-star bands to reveal prediction bias."""
    return breakdowns.calibration_table(_score_holdout(Dataset(spark, data_dir)))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p50, p90 and p99 absolute error, grouped by actual rating."""
    return breakdowns.error_quantiles(
        _score_holdout(Dataset(spark, data_dir)), (50, 90, 99)
    )


def _score_holdout(dataset: Dataset) -> DataFrame:
    return predict_profile_blend(dataset.holdout, dataset.users, dataset.businesses)


def _load_rating_history(dataset: Dataset) -> RatingHistory:
    return RatingHistory.of(dataset.ratings, dataset.users, dataset.businesses)
