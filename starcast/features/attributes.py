"""Features derived from the business ``attributes`` map column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, struct, when, zeroifnull

from starcast.functions import attributes

# Maps flag column names to boolean attribute keys. The model uses two of the attributes twice.
BOOLEAN_ATTRIBUTES = {
    "accepts_cards": "BusinessAcceptsCreditCards",
    "takeout": "RestaurantsTakeOut",
    "reservations": "RestaurantsReservations",
    "delivery": "RestaurantsDelivery",
    "wheelchair": "WheelchairAccessible",
    "good_for_kids": "GoodForKids",
    "good_for_groups": "RestaurantsGoodForGroups",
    "outdoor_seating": "OutdoorSeating",
    "has_tv": "HasTV",
    "delivery_2": "RestaurantsDelivery",
    "takeout_2": "RestaurantsTakeOut",
    "by_appointment": "ByAppointmentOnly",
}
# Meal types encoded as flag columns.
MEALS = ("breakfast", "lunch", "dinner", "brunch")


def flag_columns(
    attribute_keys: Mapping[str, str] = BOOLEAN_ATTRIBUTES,
) -> list[Column]:
    """Return a flag column for each boolean attribute in ``attribute_keys``, plus a Wi-Fi flag."""
    attributes_col = col("attributes")
    boolean_flags = [
        attributes.boolean_attribute_flag(attributes_col, key).alias(name)
        for name, key in attribute_keys.items()
    ]
    return [*boolean_flags, attributes.wifi_flag(attributes_col).alias("wifi")]


def meal_columns(meals: Sequence[str] = MEALS) -> list[Column]:
    """Return a flag column per meal, indicating whether the business is listed as good for it."""
    return [attributes.meal_flag(col("attributes"), meal).alias(meal) for meal in meals]


def price_columns() -> list[Column]:
    """Return two price range columns: one imputes a default, the other marks missing values."""
    attributes_col = col("attributes")
    return [
        attributes.price_range(attributes_col).alias("price_range"),
        attributes.price_range_raw(attributes_col).alias("price_range_raw"),
    ]


def attribute_coverage(businesses: DataFrame) -> DataFrame:
    """Compute business coverage and value statistics for each attribute key in the data."""
    value = col("value")
    value_count = col("count")
    frequency_sort_key = when(value.isNotNull(), struct(-value_count, value))
    total_businesses = businesses.agg(count("*")).scalar()
    return (
        businesses.select(explode("attributes").alias("attribute_key", "value"))
        .groupBy("attribute_key", "value")
        .count()
        .groupBy("attribute_key")
        .agg(
            F.sum(value_count).alias("business_count"),
            F.sum(when(attributes.is_true_string(value), value_count)).alias(
                "true_count"
            ),
            count(value).alias("distinct_values"),
            F.min(frequency_sort_key)["value"].alias("top_value"),
        )
        .select(
            "attribute_key",
            "business_count",
            (col("business_count") / total_businesses).alias("coverage"),
            zeroifnull("true_count").alias("true_count"),
            "distinct_values",
            "top_value",
        )
    )
