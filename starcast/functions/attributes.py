"""Parsers for a business's attribute map. Keys are case-sensitive, and the map may be null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, trim, when

from starcast.functions.text import plain_decimal
from starcast.functions.values import flag

# Fill value for a missing price level.
DEFAULT_PRICE = 2.0
# Values of the WiFi attribute that mean WiFi is available.
WIFI_OFFERS = ("free", "paid")


def is_true_string(value: Column) -> Column:
    """Check whether ``value`` is exactly "true", ignoring case."""
    return value.rlike(r"(?i)\Atrue\z")


def boolean_attribute_flag(attributes: Column, key: str) -> Column:
    """Return 1.0 if the attribute ``key`` is "true", ignoring case, else 0.0."""
    return flag(is_true_string(attributes[key]))


def meal_flag(attributes: Column, meal: str) -> Column:
    """Return 1.0 if ``meal`` is true in the stringified ``GoodForMeal`` dict, else 0.0."""
    return flag(attributes["GoodForMeal"].contains(f"'{meal}': True"))


def wifi_flag(attributes: Column) -> Column:
    """Return 1.0 if free or paid WiFi is available, else 0.0."""
    return flag(attributes["WiFi"].isin(*WIFI_OFFERS))


def parse_price_level(attributes: Column) -> Column:
    """Parse the price level, returning null if it is missing or non-numeric."""
    return plain_decimal(trim(attributes["RestaurantsPriceRange2"]))


def price_range(attributes: Column) -> Column:
    """Return the price level, falling back to ``DEFAULT_PRICE``."""
    return coalesce(parse_price_level(attributes), lit(DEFAULT_PRICE))


def price_range_raw(attributes: Column) -> Column:
    """Return the price level, 0.0 if the map is null, or null if the map has no valid price."""
    return when(attributes.isNull(), 0.0).otherwise(parse_price_level(attributes))


def alcohol(attributes: Column) -> Column:
    """Return the raw ``Alcohol`` value, "false" if it is missing, or null if the map is null."""
    return when(attributes.isNotNull(), coalesce(attributes["Alcohol"], lit("false")))
