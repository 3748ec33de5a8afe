"""Size-balanced sharding by histogram sort (Kale and Krishnan, 1993), using only the DataFrame API.

Rows are range-partitioned on a 64-bit sort key. Each round computes exact byte and row counts below
a set of candidate boundaries (probes) and adds probes wherever a boundary is still too far from its
target. The rows themselves are shuffled only once, after the final round.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from starcast.llm.corpus import unique_column_name, drop_null_ids, sanitized_text
from starcast.llm.expressions import count_at_most, array_literal
from starcast.llm.steps import materialize_and_clean_shuffles
from starcast.storage.sizing import get_shuffle_parallelism

# Per-document overhead in a shard: the ID and length fields.
RECORD_HEADER_BYTES = 16

# Number of subranges a key range is split into in each refinement round.
_FANOUT = 64
_MIN_KEY, _MAX_KEY = -(2**63), 2**63 - 1


class _HistogramBin(NamedTuple):
    """Key range, total size and count of the rows between two adjacent probes."""

    low: int
    high: int
    size: int
    rows: int


class Splitter(NamedTuple):
    """A range boundary, with exact byte and row counts for the keys below ``key``."""

    key: int
    size_below: int
    rows_below: int


def find_splitters(
    key_sizes: DataFrame, num_ranges: int, tolerance: float
) -> list[Splitter]:
    """Find boundaries that split rows with ``key`` and ``size`` columns into equal-sized ranges.

    Each boundary is within ``tolerance`` times the ideal range size of its target, unless a single
    oversized key prevents it, in which case the closest boundary is used. Only the counts for a
    few probes per boundary are collected to the driver, regardless of the number of rows.
    """
    bins = _build_histogram(
        key_sizes, _probe_keys(_MIN_KEY, _MAX_KEY, num_ranges * _FANOUT)
    )
    total_size = sum(hist_bin.size for hist_bin in bins)
    targets = [total_size * i / num_ranges for i in range(1, num_ranges)]
    while True:
        edges = _bin_edges(bins)
        cumulative_sizes = [edge.size_below for edge in edges]
        splitters, probes, converged = [], set(), True
        for target in targets:
            upper_idx = bisect_left(cumulative_sizes, target)
            candidates = edges[max(upper_idx - 1, 0) : upper_idx + 1]
            error, nearest = min(
                (abs(edge.size_below - target), edge) for edge in candidates
            )
            splitters.append(nearest)
            probes.update(edge.key for edge in candidates if edge.key <= _MAX_KEY)
            if (
                error > tolerance * total_size / num_ranges
                and (hist_bin := bins[upper_idx - 1]).low < hist_bin.high
            ):
                probes.update(_probe_keys(hist_bin.low, hist_bin.high, _FANOUT))
                converged = False
        if converged:
            return splitters
        bins = _build_histogram(key_sizes, sorted(probes))


def shard_by_key(
    df: DataFrame,
    key: Column,
    size: Column,
    num_shards: int,
    tolerance: float,
    *tiebreakers: Column,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (position within the shard, in key order) columns.

    Large shards are split into several ranges, each sorted by a separate task. Exact row counts
    below each boundary let the tasks number their rows independently. Rows with equal keys stay
    together, ordered by ``tiebreakers``. Some shards are empty if there are fewer keys than
    shards. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    ranges_per_shard = -(-get_shuffle_parallelism(df.sparkSession) // num_shards)
    key_sizes = materialize_and_clean_shuffles(
        df.select(key.alias("key"), size.alias("size"))
    )
    splitters = find_splitters(key_sizes, num_shards * ranges_per_shard, tolerance)

    row_offsets = [0, *(splitter.rows_below for splitter in splitters)]
    slot_offsets = [
        offset - row_offsets[i - i % ranges_per_shard]
        for i, offset in enumerate(row_offsets)
    ]
    bounds = [splitter.key for splitter in splitters if splitter.key <= _MAX_KEY]
    key_col = unique_column_name(df, "key")
    range_col = unique_column_name(df, "range")
    partitioned = (
        df.withColumn(key_col, key)
        .withColumn(range_col, count_at_most(bounds, col(key_col)))
        .repartitionById(num_shards * ranges_per_shard, range_col)
    )
    row_idx = (
        row_number().over(Window.partitionBy(range_col).orderBy(key_col, *tiebreakers))
        - 1
    )
    shard_columns = {
        "shard": floor(col(range_col) / ranges_per_shard).cast("int"),
        "slot": array_literal(slot_offsets, "array<bigint>")[col(range_col)] + row_idx,
    }
    return partitioned.withColumns(shard_columns).drop(key_col, range_col)


def shard_documents(
    docs: DataFrame, num_shards: int, tolerance: float = 0.001
) -> DataFrame:
    """Assign documents to shards of equal byte size, adding ``size``, ``shard`` and ``slot``.

    Documents are ordered by text hash, so sources and languages are well mixed. Identical texts
    are adjacent and share a shard, unless they must be split to balance shard sizes. A null or
    empty text counts only the record header size. Duplicate rows get consecutive slots. Existing
    columns with these three names are overwritten.
    """
    size = octet_length(sanitized_text()).cast("long") + RECORD_HEADER_BYTES
    text_hash_bits = shiftleft(xxhash64(sanitized_text()), 24)
    id_hash_bits = shiftrightunsigned(xxhash64(col("doc_id").cast("long")), 40)
    key = text_hash_bits.bitwiseOR(id_hash_bits)
    docs_with_size = drop_null_ids(docs).withColumn("size", size)
    return shard_by_key(
        docs_with_size, key, col("size"), num_shards, tolerance, col("doc_id")
    )


def write_shards(
    docs: DataFrame, path: str, num_shards: int, tolerance: float = 0.001
) -> None:
    """Write documents as Parquet, partitioned by shard, to ``path``, which must not exist yet.

    Reading a shard's files in filename order yields its documents in slot order.
    """
    sharded = shard_documents(docs, num_shards, tolerance)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _probe_keys(low: int, high: int, num_bins: int) -> list[int]:
    """Return keys that split the inclusive range ``[low, high]`` into equal-width bins."""
    return sorted({low + (high - low + 1) * i // num_bins for i in range(1, num_bins)})


def _build_histogram(key_sizes: DataFrame, probes: list[int]) -> list[_HistogramBin]:
    """Return the non-empty bins in key order. Rows are partially aggregated before the shuffle."""
    grouped = key_sizes.groupBy(count_at_most(probes, col("key")).alias("cell"))
    bin_stats = grouped.agg(F.min("key"), F.max("key"), F.sum("size"), count("*")).drop(
        "cell"
    )
    return sorted(_HistogramBin(*row) for row in bin_stats.collect())


def _bin_edges(bins: Sequence[_HistogramBin]) -> list[Splitter]:
    """Return the lower edge of each bin, plus a final edge above the last bin."""
    keys = [*(hist_bin.low for hist_bin in bins), _MAX_KEY + 1]
    cumulative_sizes = accumulate((hist_bin.size for hist_bin in bins), initial=0)
    cumulative_rows = accumulate((hist_bin.rows for hist_bin in bins), initial=0)
    return [
        Splitter(*edge)
        for edge in zip(keys, cumulative_sizes, cumulative_rows, strict=True)
    ]
