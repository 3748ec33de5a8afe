"""Column expressions for parsing daily opening hours, formatted like ``8:30-22:0``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    concat,
    get,
    lit,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from starcast.functions.text import plain_decimal

# Closing times up to and including this hour count as part of the previous night.
LAST_NIGHT_HOUR = 6

_CLOCK_TIME_PATTERN = r" *(?:(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]|24:0?0) *"


def opening_text(span: Column) -> Column:
    """Extract the opening time: the text before the first dash."""
    return substring_index(span, "-", 1)


def closing_text(span: Column) -> Column:
    """Extract the closing time: the second dash-separated field, or null if there is no dash."""
    return get(split(span, "-"), 1)


def clock_decimal(time: Column) -> Column:
    """Parse a time with the colon as a decimal point (8:30 becomes 8.3); null if unparseable.

    This is the model's default encoding. It is not a true time scale: 8:5 equals 8:50.
    """
    return plain_decimal(replace(trim(time), lit(":"), lit(".")))


def clock_hours(time: Column) -> Column:
    """Parse a time from 0:0 to 24:0 as fractional hours (8:30 becomes 8.5); null otherwise."""
    return when(time.rlike(rf"\A{_CLOCK_TIME_PATTERN}\z"), _time_to_hours(time))


def parse_valid_spans(spans: Column) -> Column:
    """Parse an array of daily hours into ``opens``/``closes`` structs, dropping invalid spans."""

    def parse_span(span: Column) -> Column:
        opens, closes = (
            _time_to_hours(substring_index(span, "-", side)) for side in (1, -1)
        )
        return struct(opens.alias("opens"), closes.alias("closes"))

    valid_spans = F.filter(
        spans,
        lambda span: span.rlike(rf"\A{_CLOCK_TIME_PATTERN}-{_CLOCK_TIME_PATTERN}\z"),
    )
    return transform(valid_spans, parse_span)


def most_frequent(values: Column) -> Column:
    """Return the modes of an array, in order of first occurrence.

    Pass a plain column reference: ``values`` is re-evaluated for each distinct element.
    """

    def make_state(count: Column, modes: Column) -> Column:
        return struct(count.alias("count"), modes.alias("leaders"))

    def update_modes(acc: Column, value: Column) -> Column:
        count = size(values) - size(array_remove(values, value))
        return (
            when(count > acc["count"], make_state(count, array(value)))
            .when(
                count == acc["count"],
                make_state(count, concat(acc["leaders"], array(value))),
            )
            .otherwise(acc)
        )

    initial_state = make_state(lit(0), array().cast("array<double>"))
    return aggregate(array_distinct(values), initial_state, update_modes)["leaders"]


def break_closing_tie(earliest: Column, latest: Column) -> Column:
    """Break a tie between closing times: use the earliest if it is overnight, else the latest."""
    return when(earliest > LAST_NIGHT_HOUR, latest).otherwise(earliest)


def _time_to_hours(valid_time: Column) -> Column:
    hour, minute = (
        substring_index(valid_time, ":", side).try_cast("int") for side in (1, -1)
    )
    return hour + minute / 60
