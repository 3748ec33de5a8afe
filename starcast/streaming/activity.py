"""Activity tables updated from streams of tips, photos and check-ins.

Each job has one function to start the query and one to open its output table. None of the jobs
use a watermark, because late data must never be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, trunc
from pyspark.sql.streaming import StreamingQuery

from starcast.features.activity import post_counts
from starcast.operators.tables import latest_per_key
from starcast.storage.keyed_table import KeyedTable
from starcast.streaming.runtime import keep_current

_BUSINESS_MONTH_KEYS = ("business_id", "month_start")


def post_count_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of tip and photo counts per business, with the last update's ``batch_id``."""

    def get_latest_counts(rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, "business_id", col("batch_id"))

    return KeyedTable(spark, path, ["business_id"], get_latest_counts)


def start_post_counts_stream(
    tips: DataFrame, photos: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Count tips and photos as they arrive. The state store holds two counters per business."""

    def add_batch_id(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))

    table = post_count_table(tips.sparkSession, path)
    return keep_current(table, post_counts(tips, photos), add_batch_id, interval)


def monthly_tip_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of tip counts per business and calendar month of posting."""
    return KeyedTable(spark, path, _BUSINESS_MONTH_KEYS, _sum_monthly_tips)


def start_monthly_tips_stream(
    tips: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Count tips per business and event-time month, including arbitrarily late arrivals.

    Monthly windows are never finalized, so streaming state would grow without bound. Instead,
    the query is stateless and each micro-batch's counts are added to the table.
    """
    month = trunc(col("posted_at").cast("date"), "month").alias("month_start")
    monthly_tips = tips.select("business_id", month, lit(1).alias("tip_count")).dropna()
    table = monthly_tip_table(tips.sparkSession, path)
    return keep_current(
        table, monthly_tips, lambda df, _: _sum_monthly_tips(df), interval
    )


def checkin_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table holding the latest check-in record for each business.

    Records with no slots are retained as tombstones: their line number prevents an older,
    late-arriving record from restoring deleted slots.
    """
    return KeyedTable(spark, path, ["business_id"], _get_latest_records)


def start_checkins_stream(
    checkins: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert check-in records, keeping the highest ``line_no`` regardless of arrival order."""
    valid_checkins = checkins.where(col("business_id").isNotNull())
    table = checkin_table(checkins.sparkSession, path)
    return keep_current(
        table, valid_checkins, lambda df, _: _get_latest_records(df), interval
    )


def explode_checkin_slots(checkins: DataFrame) -> DataFrame:
    """Explode check-in records into one row per time slot."""
    slots = explode("time_slots").alias("slot", "checkin_count")
    return checkins.select("business_id", slots, "line_no")


def _sum_monthly_tips(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_BUSINESS_MONTH_KEYS).agg(
        F.sum("tip_count").alias("tip_count")
    )


def _get_latest_records(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, "business_id", col("line_no"))
