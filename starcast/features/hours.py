"""Features from the weekly ``hours`` map of a business.

Per-business values are computed row-wise. Fill values for businesses without hours come from
scalar subqueries, so the business rows are never shuffled.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_min,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    map_values,
    max_by,
    posexplode,
    size,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from starcast.features.encoding import DEFAULT_ENCODING, Encoding
from starcast.functions.hours import (
    clock_decimal,
    clock_hours,
    closing_text,
    most_frequent,
    opening_text,
    break_closing_tie,
    parse_valid_spans,
)

HOURS_PER_DAY = 24


def hours_table(
    businesses: DataFrame, encoding: Encoding = DEFAULT_ENCODING
) -> DataFrame:
    """Explode hours into one row per business and day, with numeric times (null if unparseable)."""
    parse_time = _get_time_parser(encoding)
    span = col("span")
    days = businesses.select(
        "business_id", posexplode("hours").alias("pos", "day_name", "span")
    )
    times = {
        "opens": parse_time(opening_text(span)),
        "closes": parse_time(closing_text(span)),
    }
    return days.withColumns(times).drop("span")


def with_parsed_hours(
    businesses: DataFrame, encoding: Encoding = DEFAULT_ENCODING
) -> DataFrame:
    """Add summary columns parsed from each business's hours, null if missing or unparseable.

    ``opening_mean`` is the mean opening time and ``days_listed`` the number of entries.
    ``closing_mode`` and ``closing_first_seen`` are the most frequent closing time under the two
    tie-breaking rules, and ``usual_closing`` is the one selected by ``encoding``.
    """
    parse_time = _get_time_parser(encoding)

    def extract_times(get_text: Callable[[Column], Column]) -> Column:
        times = transform(map_values("hours"), lambda span: parse_time(get_text(span)))
        return array_compact(times)

    closing_col = (
        "closing_first_seen" if encoding.first_closing_wins else "closing_mode"
    )
    parsed_times = {
        "_opens": extract_times(opening_text),
        "_closes": extract_times(closing_text),
    }
    return (
        businesses.withColumns(parsed_times)
        .withColumn("_modes", most_frequent(col("_closes")))
        .withColumns(
            {
                "opening_mean": _array_mean(col("_opens")),
                "closing_mode": break_closing_tie(
                    array_min("_modes"), array_max("_modes")
                ),
                "closing_first_seen": get("_modes", 0),
                "days_listed": when(size("hours") > 0, size("hours")).cast("bigint"),
            }
        )
        .withColumn("usual_closing", col(closing_col))
        .drop("_opens", "_closes", "_modes")
    )


def with_imputed_hours(
    parsed_hours: DataFrame,
    encoding: Encoding = DEFAULT_ENCODING,
    basis: DataFrame | None = None,
) -> DataFrame:
    """Add ``opening_time``, ``closing_time`` and ``days_open``, imputing missing values.

    ``parsed_hours`` must have the columns added by :func:`with_parsed_hours`. Fill values are
    computed from ``basis`` if given, otherwise from ``parsed_hours``, which should then cover
    all businesses.
    """
    basis = parsed_hours if basis is None else basis
    return parsed_hours.withColumns(
        {
            "opening_time": coalesce(
                "opening_mean", _opening_fill_value(basis, encoding)
            ),
            "closing_time": coalesce("usual_closing", _closing_fill_value(basis)),
            "days_open": coalesce(
                "days_listed", basis.agg(avg("days_listed")).scalar()
            ),
        }
    )


def true_hours_features(businesses: DataFrame) -> DataFrame:
    """Compute schedule features in fractional hours from entries where both times are valid.

    A closing time at or before the opening time wraps past midnight, so ``0:0-0:0`` is 24 hours.
    """

    def is_overnight(day: Column) -> Column:
        return day["closes"] <= day["opens"]

    def duration(day: Column) -> Column:
        return (
            day["closes"]
            - day["opens"]
            + when(is_overnight(day), HOURS_PER_DAY).otherwise(0)
        )

    features = businesses.withColumn(
        "days", parse_valid_spans(map_values("hours"))
    ).select(
        "business_id",
        zeroifnull(array_size("days")).cast("bigint").alias("valid_days"),
        zeroifnull(array_size(F.filter("days", is_overnight)))
        .cast("bigint")
        .alias("wrapping_days"),
        when(array_size("days") > 0, _array_sum(transform("days", duration))).alias(
            "weekly_hours"
        ),
        _array_mean(col("days.opens")).alias("opening_hour"),
    )
    fill_value = features.agg(avg("opening_hour")).scalar()
    return features.withColumn("opening_hour", coalesce("opening_hour", fill_value))


def _opening_fill_value(parsed_hours: DataFrame, encoding: Encoding) -> Column:
    denominator = count("opening_mean" if encoding.unbiased_opening_fill else "*")
    return parsed_hours.agg(try_divide(F.sum("opening_mean"), denominator)).scalar()


def _closing_fill_value(parsed_hours: DataFrame) -> Column:
    """Return the mode of ``usual_closing``, excluding midnight (0)."""
    time = col("usual_closing")
    counts = (
        parsed_hours.groupBy(time)
        .agg(count_if(time != 0).alias("votes"))
        .where(col("votes") > 0)
    )
    min_mode = max_by(time, struct("votes", -time))
    max_mode = max_by(time, struct("votes", time))
    return counts.agg(break_closing_tie(min_mode, max_mode)).scalar()


def _get_time_parser(encoding: Encoding) -> Callable[[Column], Column]:
    return clock_hours if encoding.real_hours else clock_decimal


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), operator.add)


def _array_mean(values: Column) -> Column:
    return try_divide(_array_sum(values), array_size(values))
