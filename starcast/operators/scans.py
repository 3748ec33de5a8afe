"""Parallel prefix scans (running sums and maxima) over arbitrarily long sequences."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, greatest, lit


def prefix_scan(
    df: DataFrame,
    order_column: str,
    sums: Mapping[str, str],
    maxima: Mapping[str, str] | None = None,
    per: Sequence[str] = (),
    stretch: float = 4096,
) -> DataFrame:
    """Add exclusive running sums and maxima, partitioned by ``per`` and sorted by ``order_column``.

    ``sums`` and ``maxima`` map output columns to non-negative integer input columns; the first row
    of each group gets 0. ``order_column`` must be unique within a group, and the ``per`` columns
    must be non-null. Rows are scanned in range buckets of width ``stretch``, and a second scan over
    the bucket totals gives each bucket's offset, so no task processes all rows of a long sequence.
    """
    maxima = maxima or {}
    sources = {**sums, **maxima}
    keys = [*per, "_stretch"]

    def aggregate(name: str, column: str) -> Column:
        return F.sum(column) if name in sums else F.max(column)

    def scan_preceding(
        agg_expr: Column, order_by: str, partition_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        return coalesce(
            agg_expr.over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    bucketed = df.withColumn("_stretch", floor(col(order_column) / stretch))
    totals = bucketed.groupBy(keys).agg(
        *(aggregate(name, src).alias(name) for name, src in sources.items())
    )
    offsets = totals.withColumns(
        {n: scan_preceding(aggregate(n, n), "_stretch", per) for n in sources}
    )
    local_scans = {
        name: scan_preceding(aggregate(name, src), order_column, keys)
        for name, src in sources.items()
    }
    results = {name: col(name) + local_scans[name] for name in sums}
    results |= {name: greatest(name, local_scans[name]) for name in maxima}
    return bucketed.join(offsets, keys).withColumns(results).drop("_stretch")
