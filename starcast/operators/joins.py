"""Skew-aware many-to-one joins."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starcast.operators.tables import create_local_df
from starcast.storage.sizing import fits_broadcast, get_shuffle_parallelism

JoinKeys = tuple[str, ...]
JoinType = Literal["inner", "left"]

# Each salt bucket holds about 1/8 of an average task's rows, so hashing balances the tasks.
_SALT_BUCKETS_PER_TASK = 8
# Bounds the list of hot keys, which is collected and broadcast, to about a megabyte.
_MAX_SALT_BUCKETS = 100_000
# Target number of sampled rows per salt bucket when estimating key frequencies.
_SAMPLE_ROWS_PER_BUCKET = 200


class KeySkew:
    """Lazily detects and caches a table's hot keys: those too frequent for a single task.

    The estimate affects only partitioning, never the join result.
    """

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows
        self._row_count: int | None = None
        self._measured: dict[JoinKeys, dict[int, int]] = {}

    def slices(self, keys: JoinKeys) -> dict[int, int]:
        """Return the salt bucket count for each hot key, by key hash. Null can be a hot key."""
        if keys not in self._measured:
            self._measured[keys] = self._measure(keys)
        return self._measured[keys]

    def _measure(self, keys: JoinKeys) -> dict[int, int]:
        if fits_broadcast(self._rows):
            return {}
        if self._row_count is None:
            self._row_count = max(self._rows.count(), 1)
        total_buckets = min(
            get_shuffle_parallelism(self._rows.sparkSession) * _SALT_BUCKETS_PER_TASK,
            _MAX_SALT_BUCKETS,
        )
        sample_size = min(self._row_count, total_buckets * _SAMPLE_ROWS_PER_BUCKET)
        bucket_size = max(sample_size / total_buckets, 1)
        hot_keys = (
            self._rows.select(xxhash64(*keys).alias("key_hash"))
            .sample(fraction=sample_size / self._row_count, seed=0)
            .groupBy("key_hash")
            .count()
            .where(col("count") > bucket_size)
        )
        return {
            key_hash: math.ceil(count / bucket_size)
            for key_hash, count in hot_keys.collect()
        }


def join_dimensions(
    facts: DataFrame,
    dimensions: Mapping[str | JoinKeys, DataFrame],
    how: JoinType = "left",
    *,
    row_id: Sequence[str] = ("line_no",),
    skew: KeySkew | None = None,
) -> DataFrame:
    """Join ``facts`` to dimension tables that each have at most one row per join key.

    A dimension within the session's broadcast threshold is broadcast. Otherwise both sides are
    shuffled, and each hot key is salted across as many tasks as it needs.

    Args:
        facts: The fact table to enrich.
        dimensions: Dimension tables by join key column or columns. Put the widest last to avoid
            shuffling its columns again.
        how: Whether to keep ("left") or drop ("inner") unmatched facts. Null keys never match.
        row_id: Columns that distinguish facts with the same key. The salt is derived from them,
            so partitioning is deterministic across task retries.
        skew: A skew estimate to reuse when the same facts are joined repeatedly.
    """
    skew = skew or KeySkew(facts)
    joined = facts
    for key, dimension in dimensions.items():
        keys = (key,) if isinstance(key, str) else key
        columns = [
            *joined.columns,
            *(name for name in dimension.columns if name not in keys),
        ]
        if fits_broadcast(dimension):
            joined = joined.join(broadcast(dimension), list(keys), how)
        elif how == "left" and fits_broadcast(facts):
            # A left join cannot broadcast its left side, so prefilter the dimension to avoid
            # shuffling all of it.
            filtered = dimension.join(
                broadcast(facts.select(*keys)), list(keys), "left_semi"
            )
            joined = joined.join(filtered, list(keys), how)
        elif bucket_counts := skew.slices(keys):
            joined = _salted_join(joined, dimension, keys, how, row_id, bucket_counts)
        else:
            joined = joined.join(dimension, list(keys), how)
        joined = joined.select(columns)
    return joined


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: JoinKeys,
    how: JoinType,
    row_id: Sequence[str],
    bucket_counts: dict[int, int],
) -> DataFrame:
    hot_keys = broadcast(
        create_local_df(
            dimension.sparkSession, bucket_counts.items(), "_hot long, _slices int"
        )
    )

    def with_bucket_count(rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("_hot", xxhash64(*keys))
            .join(hot_keys, "_hot", "left")
            .drop("_hot")
        )

    num_buckets = coalesce("_slices", lit(1))
    row_salt = pmod(xxhash64(*row_id), num_buckets).cast("int")
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    salted = with_bucket_count(facts).withColumn("_salt", row_salt).drop("_slices")
    replicated = (
        with_bucket_count(dimension).withColumn("_salt", all_salts).drop("_slices")
    )
    return salted.join(replicated, [*keys, "_salt"], how)
