"""Prediction error analysis by segment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    when,
)

from starcast.evaluation.metrics import filter_labelled
from starcast.evaluation.yardsticks import RatingHistory
from starcast.functions.categories import distinct_categories
from starcast.functions.ratings import prediction_error, root_mean_squared_error
from starcast.operators.joins import KeySkew, join_dimensions

# Minimum absolute error, in stars, that counts as large.
LARGE_ERROR_THRESHOLD = 2
# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000


def cold_start_errors(
    scored_pairs: DataFrame, history: RatingHistory, skew: KeySkew | None = None
) -> DataFrame:
    """Compute accuracy by user and business state in training: "unknown", "unrated" or "rated"."""

    def classify_profiles(profiles: DataFrame, entity: str) -> DataFrame:
        state = when(col(f"{entity}_mean").isNull(), "unrated").otherwise("rated")
        return profiles.select(f"{entity}_id", state.alias(f"{entity}_state"))

    dimensions = {
        "user_id": classify_profiles(history.users, "user"),
        "business_id": classify_profiles(history.businesses, "business"),
    }
    return (
        join_dimensions(scored_pairs, dimensions, skew=skew)
        .fillna("unknown", ["user_state", "business_state"])
        .groupBy("user_state", "business_state")
        .agg(
            count("*").alias("pairs"),
            count("stars").alias("labelled_pairs"),
            *_mean_aggregates(),
        )
    )


def errors_by_category(scored_pairs: DataFrame, businesses: DataFrame) -> DataFrame:
    """Compute error metrics per business category.

    Pairs are pre-aggregated per business, so exploding the categories replicates only the totals.
    """
    error = prediction_error()
    business_totals = (
        filter_labelled(scored_pairs)
        .groupBy("business_id")
        .agg(
            count("*").alias("pairs"),
            F.sum("stars").alias("stars"),
            F.sum("prediction").alias("predictions"),
            F.sum(error * error).alias("squared_errors"),
            count_if(F.abs(error) >= LARGE_ERROR_THRESHOLD).alias("large_errors"),
        )
    )
    pair_count = F.sum("pairs")
    return (
        business_totals.join(
            businesses.select("business_id", "categories"), "business_id"
        )
        .withColumn("category", explode(distinct_categories(col("categories"))))
        .groupBy("category")
        .agg(
            pair_count.alias("pairs"),
            count("*").alias("business_count"),
            (F.sum("stars") / pair_count).alias("mean_stars"),
            (F.sum("predictions") / pair_count).alias("mean_prediction"),
            sqrt(F.sum("squared_errors") / pair_count).alias("rmse"),
            F.sum("large_errors").alias("large_errors"),
        )
    )


def calibration_table(scored_pairs: DataFrame) -> DataFrame:
    """Compare predicted and actual ratings per half-star prediction band (band 7 is [3.5, 4))."""
    prediction = col("prediction")
    stars = col("stars")
    return (
        filter_labelled(scored_pairs)
        .groupBy(floor(2 * prediction).cast("int").alias("band"))
        .agg(
            count("*").alias("pairs"),
            *_mean_aggregates(),
            count_if(prediction > stars).alias("too_high"),
            count_if(prediction < stars).alias("too_low"),
        )
        .select(
            "band",
            "pairs",
            "mean_prediction",
            "mean_stars",
            "rmse",
            "too_high",
            "too_low",
        )
    )


def error_quantiles(scored_pairs: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute approximate percentiles of the absolute error, grouped by actual rating."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        F.abs(prediction_error()), probabilities, _QUANTILE_ACCURACY
    )
    return (
        filter_labelled(scored_pairs)
        .groupBy("stars")
        .agg(count("*").alias("pairs"), quantiles.alias("cuts"))
        .select("*", posexplode("cuts").alias("pos", "abs_error"))
        .withColumn("percentile_no", get(lit(list(percentiles)), "pos"))
        .select("stars", "percentile_no", "pairs", "abs_error")
    )


def _mean_aggregates() -> list[Column]:
    """Return aggregates for the mean rating, mean prediction and RMSE of labelled rows."""
    return [
        avg("stars").alias("mean_stars"),
        avg(when(col("stars").isNotNull(), col("prediction"))).alias("mean_prediction"),
        root_mean_squared_error(prediction_error()).alias("rmse"),
    ]
