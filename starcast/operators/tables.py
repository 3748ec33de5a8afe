"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, max_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid a Python worker job."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union ``tables`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column expression with its key in the mapping."""
    return [expr.alias(name) for name, expr in columns.items()]


def with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so per-column reports list every column even for empty input."""
    return df.union(
        df.sparkSession.sql(f"SELECT {', '.join(['NULL'] * len(df.columns))}")
    )


def aggregate_report_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Compute one row per mapping of column names to aggregates, in a single pass over ``df``.

    Unlike ``groupBy``, this returns every report row even when no input row contributes to it.
    """
    structs = [struct(*alias_columns(spec)) for spec in row_specs]
    return df.agg(array(*structs).alias("lines")).select(inline("lines"))


def latest_per_key(
    df: DataFrame, key: str, order_by: Column, *aggregates: Column
) -> DataFrame:
    """Return each key's row with the greatest ``order_by``, plus ``aggregates`` over all its rows.

    Partial aggregation runs before the shuffle, so a key can have any number of duplicates.
    """
    values = struct(*(name for name in df.columns if name != key))
    latest = df.groupBy(key).agg(max_by(values, order_by).alias("_latest"), *aggregates)
    return latest.select(key, "_latest.*", *latest.columns[2:])


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column without letting downstream filters re-evaluate it.

    The optimizer inlines a projected expression into every filter that references it, but does
    not inline a generator.
    """
    return df.select("*", explode(array(expr)).alias(name))
