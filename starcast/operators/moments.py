"""Pairwise column moments (sums and cross products) for correlations and linear models."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, signum, sqrt, try_divide, when

from starcast.functions.values import nan_to_null_sql
from starcast.operators.tables import with_null_row

_SUM_COLUMNS = ("row_count", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")
_RANGE_COLUMNS = ("min_a", "min_b", "max_a", "max_b")


def compute_column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return each column's mean, ignoring nulls and NaNs, or 0.0 if no values remain."""
    means = df.selectExpr(
        *(f"zeroifnull(avg({nan_to_null_sql(name)}))" for name in columns)
    )
    return dict(zip(columns, means.first(), strict=True))


def compute_correlations(df: DataFrame, centres: Mapping[str, float]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both are present.

    The result is null if either column is constant over those rows. See
    :func:`compute_pair_moments` for ``centres``.
    """

    def compute_comoment(left: str, right: str) -> Column:
        product_of_sums = col(f"sum_{left}") * col(f"sum_{right}")
        return col(f"sum_{left}{right}") - try_divide(product_of_sums, "row_count")

    both_vary = col("a_varies") & col("b_varies")
    denominator = sqrt(compute_comoment("a", "a") * compute_comoment("b", "b"))
    correlation = try_divide(compute_comoment("a", "b"), denominator)
    clamped = when(F.abs(correlation) > 1, signum(correlation)).otherwise(correlation)
    return (
        compute_pair_moments(df, centres)
        .where(col("column_a") < col("column_b"))
        .select(
            "column_a",
            "column_b",
            col("row_count").cast("bigint"),
            when(both_vary, clamped).alias("correlation"),
        )
    )


def compute_pair_moments(df: DataFrame, centres: Mapping[str, float]) -> DataFrame:
    """Compute sums and non-constant flags per ordered column pair, over pairwise-complete rows.

    ``centres`` maps each column to a typical value that is subtracted before summing. This
    preserves precision for columns with a large mean and a small variance.

    Runs in a single pass in which each task reduces its partition to a few matrices. Matrix
    multiplication is far cheaper than the equivalent thousands of SQL aggregates.
    """
    names = list(centres)
    stat_columns = (*_SUM_COLUMNS, *_RANGE_COLUMNS)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = (len(names), len(names))
        count, total, squares, products = (np.zeros(shape) for _ in range(4))
        low = np.full(shape, np.inf)
        high = np.full(shape, -np.inf)
        for batch in batches:
            raw = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            present = ~np.isnan(raw)
            values = np.where(present, raw, 0.0)
            weights = present.astype(float)
            count += weights @ weights.T
            total += values @ weights.T
            squares += (values * values) @ weights.T
            products += values @ values.T
            # The bounds only detect constant columns, so skip pairs already known to vary.
            for a, b in np.argwhere(low >= high):
                valid = raw[a, present[a] & present[b]]
                low[a, b], high[a, b] = valid.min(initial=low[a, b]), valid.max(
                    initial=high[a, b]
                )
        matrices = (
            count,
            total,
            total.T,
            squares,
            squares.T,
            products,
            low,
            low.T,
            high,
            high.T,
        )
        yield pa.record_batch(
            [
                np.repeat(names, len(names)),
                names * len(names),
                *(m.ravel() for m in matrices),
            ],
            names=["column_a", "column_b", *stat_columns],
        )

    deviations = [
        f"double(`{name}`) - {centre!r}D AS `{name}`"
        for name, centre in centres.items()
    ]
    schema = ", ".join(
        ["column_a string", "column_b string", *(f"{c} double" for c in stat_columns)]
    )
    return (
        with_null_row(df.selectExpr(*deviations))
        .mapInArrow(reduce_partition, schema)
        .groupBy("column_a", "column_b")
        .agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
            (F.min("min_a") < F.max("max_a")).alias("a_varies"),
            (F.min("min_b") < F.max("max_b")).alias("b_varies"),
        )
    )
