"""Check-in, tip and photo features. All inputs are aggregated per business before any join."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    lit,
    map_filter,
    map_values,
    max_by,
    try_divide,
    when,
    zeroifnull,
)

from starcast.features.columns import FEATURE_GROUPS
from starcast.functions.values import entry_count
from starcast.operators.tables import latest_per_key, alias_columns, union_by_name

# Day prefixes used in check-in map keys, such as "Fri-18".
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def slot_count() -> Column:
    """Count the hour-of-week slots in a check-in record, regardless of their check-in counts."""
    return zeroifnull(entry_count(col("time_slots"))).alias("checkin_slots")


def latest_checkins(checkins: DataFrame) -> DataFrame:
    """Return each business's latest check-in line number and slot count, plus its version count."""
    return (
        _drop_null_business_ids(checkins)
        .select("business_id", "line_no", slot_count())
        .groupBy("business_id")
        .agg(
            F.max("line_no").alias("line_no"),
            max_by("checkin_slots", "line_no").alias("checkin_slots"),
            F.count("*").alias("versions"),
        )
    )


def post_counts(tips: DataFrame, photos: DataFrame) -> DataFrame:
    """Count tips and photos per business, including unknown IDs. Supports batch and streaming."""
    return (
        _union_posts(tips, photos)
        .groupBy("business_id")
        .agg(*alias_columns(_post_aggregates()))
    )


def activity_totals(
    checkins: DataFrame, tips: DataFrame, photos: DataFrame
) -> DataFrame:
    """Count check-in slots, tips and photos per business in one shuffle, including unknown IDs."""
    line_no = col("line_no").alias("checkin_line_no")
    slot_counts = _drop_null_business_ids(checkins).select(
        "business_id", line_no, slot_count()
    )
    by_business = union_by_name([slot_counts, _union_posts(tips, photos)]).groupBy(
        "business_id"
    )
    return by_business.agg(*alias_columns(activity_aggregates()))


def activity_aggregates() -> dict[str, Column]:
    """Return the aggregates used by :func:`activity_totals`. They can also merge partial totals."""
    return {
        "checkin_line_no": F.max("checkin_line_no"),
        "checkin_slots": max_by("checkin_slots", "checkin_line_no"),
        **_post_aggregates(),
    }


def with_activity(businesses: DataFrame, totals: DataFrame) -> DataFrame:
    """Left-join the three activity counts to businesses. Both inputs have one row per join key."""
    counts = totals.select("business_id", *FEATURE_GROUPS["activity"])
    return businesses.join(counts, "business_id", "left").fillna(
        0, FEATURE_GROUPS["activity"]
    )


def weekday_profile(businesses: DataFrame, checkins: DataFrame) -> DataFrame:
    """Compute active days, total check-ins, busiest day and weekend share per business.

    Only the latest check-in record of each business is used.
    """
    records = _drop_null_business_ids(checkins).select(
        "business_id", "line_no", *map(_visits_on_day, WEEKDAYS)
    )
    latest_records = latest_per_key(records, "business_id", col("line_no"))
    business_checkins = (
        businesses.select("business_id")
        .join(latest_records, "business_id", "left")
        .fillna(0)
    )

    daily_counts = array(*WEEKDAYS)
    total = reduce(operator.add, map(col, WEEKDAYS))
    busiest_day_pos = array_position(daily_counts, array_max(daily_counts)).cast("int")
    return business_checkins.select(
        "business_id",
        entry_count(F.filter(daily_counts, lambda count: count > 0)).alias(
            "active_days"
        ),
        total.alias("total_checkins"),
        when(total > 0, element_at(lit(list(WEEKDAYS)), busiest_day_pos)).alias(
            "busiest_day"
        ),
        try_divide(col("Sat") + col("Sun"), total).alias("weekend_share"),
    )


def _visits_on_day(day: str) -> Column:
    def is_active_slot_on_day(slot: Column, count: Column) -> Column:
        return (slot.startswith(f"{day}-") | (slot == day)) & (count > 0)

    counts = map_values(map_filter("time_slots", is_active_slot_on_day))
    return aggregate(counts, lit(0).cast("bigint"), operator.add).alias(day)


def _union_posts(tips: DataFrame, photos: DataFrame) -> DataFrame:
    sources = {"tip_count": tips, "photo_count": photos}
    return union_by_name(
        _drop_null_business_ids(df).select("business_id", lit(1).alias(count_col))
        for count_col, df in sources.items()
    )


def _post_aggregates() -> dict[str, Column]:
    return {
        name: F.sum(coalesce(name, lit(0))) for name in ("tip_count", "photo_count")
    }


def _drop_null_business_ids(df: DataFrame) -> DataFrame:
    return df.where(col("business_id").isNotNull())
