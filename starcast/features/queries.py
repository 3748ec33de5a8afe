"""Feature queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starcast.features import activity, attributes, categories, hours, profiles
from starcast.features.columns import CATEGORY_FLAGS
from starcast.features.encoding import Encoding
from starcast.features.matrix import FeatureTables
from starcast.functions.attributes import alcohol as alcohol_offer
from starcast.functions.ratings import NEUTRAL_STARS
from starcast.operators import distributions, frequencies, moments
from starcast.operators.tables import union_by_name
from starcast.sources.dataset import Dataset


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's eight profile features for each user, preserving nulls."""
    return profiles.user_features(Dataset(spark, data_dir).users)


def business_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's stars, review count, open status and coordinates (0 if missing)."""
    columns = [*profiles.business_profile_columns(), *profiles.location_columns()]
    return Dataset(spark, data_dir).businesses.select("business_id", *columns)


def non_empty_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per business and non-empty field, checking ``hours`` and ``categories``."""
    return profiles.list_populated_fields(Dataset(spark, data_dir).businesses)


def attribute_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's boolean attributes and WiFi availability as 0/1 flags."""
    return Dataset(spark, data_dir).businesses.select(
        "business_id", *attributes.flag_columns()
    )


def meal_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's ``GoodForMeal`` values as 0/1 flags."""
    return Dataset(spark, data_dir).businesses.select(
        "business_id", *attributes.meal_columns()
    )


def price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's price level, both imputed with a default and raw."""
    return Dataset(spark, data_dir).businesses.select(
        "business_id", *attributes.price_columns()
    )


def alcohol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's ``Alcohol`` attribute, a candidate categorical feature."""
    alcohol_col = alcohol_offer(col("attributes")).alias("alcohol")
    return Dataset(spark, data_dir).businesses.select("business_id", alcohol_col)


def attribute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the coverage and values of every attribute key to identify candidate features."""
    return attributes.attribute_coverage(Dataset(spark, data_dir).businesses)


def hours_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per business and listed day, with numeric opening and closing times."""
    return hours.hours_table(Dataset(spark, data_dir).businesses)


def opening_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's mean opening time, before and after imputation."""
    return _load_imputed_hours(spark, data_dir).select(
        "business_id", "opening_mean", "opening_time"
    )


def closing_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's most frequent closing time under both tie-breaking rules."""
    parsed_hours = hours.with_parsed_hours(Dataset(spark, data_dir).businesses)
    return parsed_hours.select("business_id", "closing_mode", "closing_first_seen")


def closing_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's modal closing time, imputed with the global non-midnight mode."""
    is_imputed = col("usual_closing").isNull().alias("filled")
    return _load_imputed_hours(spark, data_dir).select(
        "business_id", "closing_time", is_imputed
    )


def days_open_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's number of listed days, imputed with the mean of non-zero counts."""
    return _load_imputed_hours(spark, data_dir).select(
        "business_id", "days_listed", "days_open"
    )


def true_hours_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute schedule features in fractional hours, handling closing times after midnight."""
    return hours.true_hours_features(Dataset(spark, data_dir).businesses)


def category_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per business and listed category."""
    return categories.category_tokens(Dataset(spark, data_dir).businesses)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each category across all businesses."""
    return categories.category_counts(Dataset(spark, data_dir).businesses)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent categories, which form the model's category vocabulary."""
    return categories.top_categories(Dataset(spark, data_dir).businesses)


def category_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's ten category flags. A space after a comma prevents a match."""
    encoded = categories.with_category_flags(Dataset(spark, data_dir).businesses)
    return encoded.select("business_id", *CATEGORY_FLAGS)


def category_multi_hot_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten category flags, trimming whitespace so categories match at any position."""
    businesses = Dataset(spark, data_dir).businesses
    encoded = categories.with_category_flags(businesses, Encoding(trim_categories=True))
    return encoded.select("business_id", *CATEGORY_FLAGS)


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct raters per category to find those with enough support for a feature."""
    data = Dataset(spark, data_dir)
    return categories.category_reach(data.ratings, data.businesses)


def last_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's latest check-in record and its number of record versions."""
    return activity.latest_checkins(Dataset(spark, data_dir).checkins)


def tip_and_photo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tips and photos per business, including businesses that have no profile yet."""
    data = Dataset(spark, data_dir)
    return activity.post_counts(data.tips, data.photos)


def activity_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return check-in slot, tip and photo counts for every business, defaulting to zero."""
    data = Dataset(spark, data_dir)
    totals = activity.activity_totals(data.checkins, data.tips, data.photos)
    return activity.with_activity(data.businesses.select("business_id"), totals)


def checkin_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's active days, total check-ins, busiest day and weekend share."""
    data = Dataset(spark, data_dir)
    return activity.weekday_profile(data.businesses, data.checkins)


def scoring_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 45 model features per holdout pair. Features of a missing profile are null."""
    data = Dataset(spark, data_dir)
    return FeatureTables.build(data).scoring_matrix(data.holdout)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the training and scoring matrices to detect empty, constant or drifting features."""
    data = Dataset(spark, data_dir)
    features = FeatureTables.build(data)
    value_counts = {
        "training": features.training_values(data.ratings),
        "scoring": features.scoring_values(data.holdout),
    }
    return union_by_name(
        distributions.profile_features(df).select(lit(name).alias("matrix"), "*")
        for name, df in value_counts.items()
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among features and the label to find useful and redundant features."""
    data = Dataset(spark, data_dir)
    features = FeatureTables.build(data)
    matrix = features.training_matrix(features.spread(data.ratings))
    return moments.compute_correlations(
        matrix, {**features.typical_values(), "stars": NEUTRAL_STARS}
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the deciles of every training feature, for binning and detecting heavy tails."""
    data = Dataset(spark, data_dir)
    return distributions.estimate_deciles(
        FeatureTables.build(data).training_values(data.ratings)
    )


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit join keys for skew and for rows the feature joins would drop or leave unmatched."""
    data = Dataset(spark, data_dir)
    pair_tables = {"train_ratings": data.ratings, "holdout_pairs": data.holdout}
    activity_tables = {
        "checkins": data.checkins,
        "tips": data.tips,
        "photos": data.photos,
    }
    user_audit = frequencies.audit_foreign_key(data.users, pair_tables, "user_id")
    return user_audit.unionByName(
        frequencies.audit_foreign_key(
            data.businesses, pair_tables | activity_tables, "business_id"
        )
    )


def frequent_rating_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find hot user and business keys in the training ratings, which skew joins and model fits."""
    ratings = Dataset(spark, data_dir).ratings
    hot_keys = frequencies.find_frequent_values(
        ratings, ["user_id", "business_id"], min_share
    )
    return hot_keys.withColumnRenamed("key_rows", "approx_rows")


def _load_imputed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return hours.with_imputed_hours(
        hours.with_parsed_hours(Dataset(spark, data_dir).businesses)
    )
