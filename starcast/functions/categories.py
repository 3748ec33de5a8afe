"""Parsers for a comma-separated category list. A null or empty string yields a null array."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, array_remove, split, transform, when

from starcast.functions.text import strip_space


def pieces(categories: Column) -> Column:
    """Split on commas, preserving whitespace."""
    return when(categories != "", split(categories, ","))


def tokens(categories: Column) -> Column:
    """Split on commas and trim whitespace, keeping duplicate and empty tokens."""
    return transform(pieces(categories), strip_space)


def distinct_categories(categories: Column) -> Column:
    """Return a business's distinct, non-empty categories."""
    return array_distinct(array_remove(tokens(categories), ""))
