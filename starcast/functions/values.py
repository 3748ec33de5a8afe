"""Expression helpers whose null and NaN handling does not depend on session settings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, size, when


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often the body references it.

    Without this binding, a lambda re-evaluates any outer expression it uses for each element.
    """
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def flag(condition: Column) -> Column:
    """Return 1.0 where ``condition`` is true and 0.0 where it is false or null."""
    return when(condition, 1.0).otherwise(0.0)


def is_finite(value: Column) -> Column:
    """Check whether ``value`` is finite. NaN fails because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def nan_to_null_sql(column: str) -> str:
    """Build SQL that casts a column to double and replaces NaN with null.

    Returns a string because parsing one expression over dozens of columns is much faster than
    building the same expression through the Column API.
    """
    return f"nanvl(double(`{column}`), NULL)"


def fill_missing_sql(column: str, fill_value: float) -> str:
    """Build SQL that casts a column to double and replaces null or NaN with ``fill_value``."""
    return f"coalesce({nan_to_null_sql(column)}, double('{fill_value!r}'))"


def entry_count(collection: Column) -> Column:
    """Return the size of a map or array, or null for null input."""
    return when(collection.isNotNull(), size(collection)).cast("bigint")
