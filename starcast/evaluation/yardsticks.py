"""Baseline predictors for model comparison."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, count_if, lit

from starcast.evaluation.metrics import filter_labelled
from starcast.features.rating_stats import usable_ratings
from starcast.functions.ratings import (
    NEUTRAL_STARS,
    mean_absolute_error,
    root_mean_squared_error,
)
from starcast.operators.joins import join_dimensions
from starcast.operators.tables import aggregate_report_rows
from starcast.storage.workspace import materialize


def predict_profile_blend(
    pairs: DataFrame, users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Add a ``prediction`` column that averages the user and business profile ratings.

    This baseline needs no training and has an exact formula, so reports use it in place of a model.
    """
    dimensions = {
        "user_id": users.select("user_id", "average_stars"),
        "business_id": _select_business_stars(businesses),
    }
    neutral_stars = lit(NEUTRAL_STARS)
    prediction = (
        coalesce("average_stars", neutral_stars)
        + coalesce("business_stars", neutral_stars)
    ) / 2
    return join_dimensions(pairs, dimensions).select(
        *pairs.columns, prediction.alias("prediction")
    )


@dataclass(frozen=True)
class RatingHistory:
    """User and business profile ratings, with the mean of their usable training ratings, if any.

    ``users`` has ``average_stars`` and ``user_mean``, ``businesses`` has ``business_stars`` and
    ``business_mean``, and ``overall_mean`` is a scalar subquery.
    """

    users: DataFrame
    businesses: DataFrame
    overall_mean: Column

    @classmethod
    def of(
        cls, ratings: DataFrame, users: DataFrame, businesses: DataFrame
    ) -> RatingHistory:
        """Compute the per-user, per-business and overall means in one pass over the ratings."""
        user_id = F.col("user_id")
        business_id = F.col("business_id")
        means = materialize(
            usable_ratings(ratings, users, businesses)
            .groupingSets([[user_id], [business_id], []], user_id, business_id)
            .agg(avg("stars").alias("mean"))
        )

        def join_mean_rating(profiles: DataFrame, entity: str) -> DataFrame:
            join_key = f"{entity}_id"
            entity_means = means.where(F.col(join_key).isNotNull()).select(
                join_key, "mean"
            )
            return profiles.join(
                entity_means.withColumnRenamed("mean", f"{entity}_mean"),
                join_key,
                "left",
            )

        overall_mean = (
            means.where(user_id.isNull() & business_id.isNull()).select("mean").scalar()
        )
        return cls(
            join_mean_rating(users.select("user_id", "average_stars"), "user"),
            join_mean_rating(_select_business_stars(businesses), "business"),
            coalesce(overall_mean, lit(NEUTRAL_STARS)),
        )


def compare_baselines(pairs: DataFrame, history: RatingHistory) -> DataFrame:
    """Compute RMSE and MAE for six baselines, falling back to the overall mean for null inputs."""
    dimensions = {"user_id": history.users, "business_id": history.businesses}
    enriched_pairs = join_dimensions(filter_labelled(pairs), dimensions).withColumn(
        "overall_mean", history.overall_mean
    )
    # Each baseline predicts the mean of its input columns.
    baselines = {
        "training_mean": ["overall_mean"],
        "user_mean": ["user_mean"],
        "business_mean": ["business_mean"],
        "user_profile": ["average_stars"],
        "business_profile": ["business_stars"],
        "profile_blend": ["average_stars", "business_stars"],
    }

    def build_row(name: str, input_cols: list[str]) -> dict[str, Column]:
        prediction = sum(coalesce(col, "overall_mean") for col in input_cols) / len(
            input_cols
        )
        error = prediction - F.col("stars")
        return {
            "predictor": lit(name),
            "pairs": count("*"),
            "fallback_pairs": count_if(sum(map(F.col, input_cols)).isNull()),
            "rmse": root_mean_squared_error(error),
            "mae": mean_absolute_error(error),
        }

    return aggregate_report_rows(
        enriched_pairs, (build_row(*baseline) for baseline in baselines.items())
    )


def _select_business_stars(businesses: DataFrame) -> DataFrame:
    return businesses.select("business_id", F.col("stars").alias("business_stars"))
