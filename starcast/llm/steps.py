"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod

from starcast.operators.joins import join_dimensions
from starcast.storage.workspace import materialize

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and delete its shuffle files to free disk space."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def with_salt_slices(
    df: DataFrame, key: str, row_id: Sequence[str], slice_limit: int
) -> DataFrame:
    """Salt each ``key`` to split its rows into slices of up to roughly ``slice_limit`` rows.

    Adds ``slices``, the number of slices for the key, and ``slice``, the row's zero-based salt.
    """
    slice_counts = df.groupBy(key).agg(
        ceil(count("*") / slice_limit).cast("int").alias("slices")
    )
    skewed_keys = materialize_and_clean_shuffles(slice_counts.where(col("slices") > 1))
    joined = join_dimensions(df, {key: skewed_keys}, row_id=row_id).fillna(
        {"slices": 1}
    )
    return joined.withColumn("slice", pmod(F.hash(*row_id), col("slices")))
