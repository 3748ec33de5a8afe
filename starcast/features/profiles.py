"""Features selected directly from user and business profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, expr, size, when

from starcast.features.columns import FEATURE_GROUPS
from starcast.functions.values import fill_missing_sql


def user_features(users: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``user_id``, ``passthrough_cols`` and the model's eight user profile features."""
    renamed = users.withColumnRenamed("review_count", "user_review_count")
    return renamed.select("user_id", *passthrough_cols, *FEATURE_GROUPS["user"])


def business_profile_columns() -> list[Column]:
    """Return stars, review count and open status, aliased to avoid clashes with rating columns."""
    return [
        col("stars").alias("business_stars"),
        col("review_count").alias("business_review_count"),
        col("is_open"),
    ]


def location_columns() -> list[Column]:
    """Return the latitude and longitude columns, with missing values filled with 0.0."""
    return [
        expr(fill_missing_sql(name, 0.0)).alias(name)
        for name in ("latitude", "longitude")
    ]


def list_populated_fields(businesses: DataFrame) -> DataFrame:
    """Return one row per business and non-empty field, checking ``hours`` and ``categories``."""
    populated_fields = array(
        when(size("hours") > 0, "hours"), when(col("categories") != "", "categories")
    )
    field_names = explode(array_compact(populated_fields))
    return businesses.select("business_id", field_names.alias("field_name"))
