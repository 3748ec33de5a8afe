"""Key frequency analysis and foreign key audits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from starcast.operators.tables import aggregate_report_rows, union_by_name


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find each column's non-null values with a relative frequency of at least ``min_support``.

    A fixed-size sketch finds at most ``2 / min_support`` candidates per column, with no false
    negatives. A second pass counts only those, giving exact counts without shuffling the many rare
    values. Returns ``key_column``, ``key_value``, ``key_rows`` and ``total_rows``.
    """
    frequent_items = df.freqItems(list(columns), min_support / 2).first()
    candidates = df.select(
        [
            when(col(name).isin([v for v in values if v is not None]), col(name)).alias(
                name
            )
            for name, values in zip(columns, frequent_items, strict=True)
        ]
    )
    return (
        candidates.unpivot([], list(columns), "key_column", "key_value")
        .where(col("key_value").isNotNull())
        .groupBy("key_column", "key_value")
        .agg(count("*").alias("key_rows"))
        .withColumn("total_rows", df.agg(count("*")).scalar())
        .where(try_divide("key_rows", "total_rows") >= min_support)
    )


def audit_foreign_key(
    profiles: DataFrame, tables: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Report the referential integrity of each table's ``key`` column against ``profiles``.

    All tables are counted in a single aggregation by key, without a join.
    """
    profile_tag = "_profiles"
    sources = {profile_tag: profiles, **tables}
    key_counts = (
        union_by_name(
            df.select(key, lit(name).alias("source")) for name, df in sources.items()
        )
        .groupBy(key)
        .agg(*(count_if(col("source") == name).alias(name) for name in sources))
    )
    has_key = col(key).isNotNull()
    is_matched = has_key & (col(profile_tag) > 0)
    is_orphan = has_key & ~is_matched

    def build_audit_row(name: str) -> dict[str, Column]:
        row_count = col(name)
        return {
            "table_name": lit(name),
            "key_column": lit(key),
            "total_rows": zeroifnull(F.sum(row_count)),
            "null_rows": zeroifnull(F.sum(when(~has_key, row_count))),
            "unknown_rows": zeroifnull(F.sum(when(is_orphan, row_count))),
            "known_keys": count_if(is_matched & (row_count > 0)),
            "unknown_keys": count_if(is_orphan & (row_count > 0)),
            "unused_profiles": count_if(is_matched & (row_count == 0)),
            "max_rows_per_key": zeroifnull(F.max(when(has_key, row_count))),
        }

    return aggregate_report_rows(key_counts, map(build_audit_row, tables))
