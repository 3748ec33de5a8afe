"""Labelled training data and the precomputed statistics needed to fit models on it."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Container, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64

from starcast.evaluation import metrics
from starcast.features.columns import MODEL_FEATURES
from starcast.functions.values import is_finite, nan_to_null_sql
from starcast.storage.sizing import cache_bytes
from starcast.storage.workspace import checkpoint

# Name of the MLlib feature vector column.
VECTOR = "_features"

# Sentinels for features whose missingness is informative. Trees can split on an out-of-range value.
MISSING_MARKERS = {"price_range_raw": -1.0}

# MLlib runs one job per tree level, and each task adds overhead. Task count and rows per task
# therefore both scale with the square root of the row count, starting from one task of this size.
_ROWS_FOR_ONE_TASK = 5_000
# Above this row count, a task's cached block exceeds the memory available per core.
_MAX_ROWS_PER_TASK = 1_000_000
# Approximate bytes that MLlib caches during training, per row and per feature value.
_CACHED_ROW_BYTES, _CACHED_FEATURE_BYTES = 200, 4
# Fraction of cache memory available to concurrent fits.
_CACHE_SHARE = 0.5


@dataclass
class TrainingSet:
    """Training rows with ``line_no``, ``stars`` and feature columns.

    Attributes:
        fills: Ordered mapping of feature name to imputation value, since MLlib's trees do not
            support missing values. Uses the feature's mean unless it has a sentinel.
        fingerprint: Checksum of the rows, used to check whether a saved model was fitted on them.
    """

    rows: DataFrame
    row_count: int
    mean_stars: float
    fills: dict[str, float]
    fingerprint: int
    _vectors: DataFrame | None = field(default=None, init=False, repr=False)
    _ordered: DataFrame | None = field(default=None, init=False, repr=False)
    _borrow: Callable[[], DataFrame] | None = field(
        default=None, init=False, repr=False
    )
    _lock: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False
    )

    @classmethod
    def of(
        cls, matrix: DataFrame, features: Sequence[str] = MODEL_FEATURES
    ) -> TrainingSet:
        """Build from the labelled rows of ``matrix``. It is read repeatedly, so materialize it."""
        rows = filter_labelled(matrix)
        # Single precision masks the rounding noise from parallel sums in imputed features.
        columns_sql = ", ".join(f"`{name}`" for name in ("stars", *features))
        row_count, mean_stars, fingerprint, *means = rows.selectExpr(
            "count(*)",
            "avg(stars)",
            f"bit_xor(xxhash64(line_no, CAST(array({columns_sql}) AS array<float>)))",
            *(f"zeroifnull(avg({nan_to_null_sql(name)}))" for name in features),
        ).first()
        if not row_count:
            raise ValueError("there are no ratings to learn from")
        fills = dict(zip(features, means, strict=True))
        fills.update(
            {
                name: sentinel
                for name, sentinel in MISSING_MARKERS.items()
                if name in fills
            }
        )
        return cls(rows, row_count, mean_stars, fills, fingerprint)

    @property
    def features(self) -> list[str]:
        """The feature columns, in order."""
        return list(self.fills)

    def vectors(self) -> DataFrame:
        """Return labels and feature vectors, checkpointed on first use and shared by all fits.

        MLlib samples rows by position. Balanced, sorted partitions make training deterministic for
        a given seed, and the checkpoint restores identical partitions after executor loss.
        """
        if self._borrow:
            return with_feature_vector(self._borrow(), self.fills).select(
                "stars", VECTOR
            )
        with self._lock:
            if self._vectors is None:
                rows = with_feature_vector(self.rows, self.fills).select(
                    "line_no", "stars", VECTOR
                )
                self._vectors = checkpoint(
                    self._sorted(rows, xxhash64(VECTOR)).drop("line_no")
                )
            return self._vectors

    def narrowed(self, features: Iterable[str]) -> TrainingSet:
        """Return a copy restricted to ``features`` that creates its own checkpoint."""
        return replace(self, fills={name: self.fills[name] for name in features})

    def using(self, features: Iterable[str]) -> TrainingSet:
        """Return a copy restricted to ``features`` that reuses this set's checkpoint."""
        subset = self.narrowed(features)
        subset._borrow = self._in_order
        return subset

    def where(self, condition: Column) -> TrainingSet:
        """Filter the rows and recompute imputation values to avoid leakage from excluded rows."""
        return TrainingSet.of(self.rows.where(condition), self.features)

    def without_lines(self, first: int, last: int) -> TrainingSet:
        """Exclude a ``line_no`` range, reusing the checkpoint unless fewer partitions are needed."""
        outside_range = ~col("line_no").between(first, last)
        subset = self.where(outside_range)
        if get_num_partitions(subset.row_count) == get_num_partitions(self.row_count):
            subset._borrow = lambda: self._in_order().where(outside_range)
        return subset

    def fits_at_once(self, max_parallelism: int) -> int:
        """Return how many concurrent fits can cache these rows, capped at ``max_parallelism``."""
        row_bytes = _CACHED_ROW_BYTES + _CACHED_FEATURE_BYTES * len(self.fills)
        cache_budget = _CACHE_SHARE * cache_bytes(self.rows.sparkSession)
        return min(
            max_parallelism, max(int(cache_budget / (self.row_count * row_bytes)), 1)
        )

    def rmse_of_mean(self, pairs: DataFrame) -> float:
        """Return the baseline RMSE on labelled ``pairs`` of always predicting the training mean."""
        return compute_rmse(pairs.withColumn("prediction", lit(self.mean_stars)))

    def _in_order(self) -> DataFrame:
        """Return unimputed features in :meth:`vectors` order, for reuse by derived training sets."""
        if self._borrow:
            return self._borrow()
        with self._lock:
            if self._ordered is None:
                feature_hash = xxhash64(
                    array_to_vector(build_feature_array(self.fills))
                ).alias("_content")
                rows = self.rows.select(
                    "line_no", "stars", feature_hash, *self.features
                )
                self._ordered = checkpoint(
                    self._sorted(rows, col("_content")).drop("_content")
                )
            return self._ordered

    def _sorted(self, rows: DataFrame, feature_hash: Column) -> DataFrame:
        repartitioned_df = rows.repartition(
            get_num_partitions(self.row_count), "line_no"
        )
        # Tiebreakers are needed because ratings from different sources may share a line number.
        return repartitioned_df.sortWithinPartitions("line_no", "stars", feature_hash)


def get_num_partitions(rows: int) -> int:
    """Return the number of training partitions for a row count.

    Partitioning affects MLlib's sampling, so it must not depend on the cluster configuration.
    """
    balanced_partitions = 2 ** max(round(math.log2(rows / _ROWS_FOR_ONE_TASK) / 2), 0)
    return max(balanced_partitions, math.ceil(rows / _MAX_ROWS_PER_TASK))


def filter_labelled(pairs: DataFrame) -> DataFrame:
    """Keep pairs with a finite ``stars`` label, as required for training and evaluation."""
    return pairs.where(is_finite(col("stars")))


def build_feature_array(
    fills: Mapping[str, float], masked_features: Container[str] = ()
) -> Column:
    """Assemble the features in ``fills`` into an array column, imputing missing values.

    Features in ``masked_features`` are always treated as missing. This expression keeps the
    generated code small enough for the JVM to compile with 45 features.
    """
    values = (
        (
            f"double('{fill!r}')"
            if name in masked_features
            else f"nanvl(coalesce(double(`{name}`), double('{fill!r}')), double('{fill!r}'))"
        )
        for name, fill in fills.items()
    )
    return expr(f"array({', '.join(values)})")


def with_feature_vector(
    matrix: DataFrame, fills: Mapping[str, float], masked_features: Container[str] = ()
) -> DataFrame:
    """Add the result of :func:`build_feature_array` as a dense vector column."""
    return matrix.withColumn(
        VECTOR, array_to_vector(build_feature_array(fills, masked_features))
    )


def compute_rmse(scored_df: DataFrame) -> float:
    """Return the RMSE of scored pairs. Raise ``ValueError`` if none are labelled."""
    rmse = metrics.rmse(scored_df).first().rmse
    if rmse is None:
        raise ValueError("there are no pairs with stars to measure an error on")
    return rmse
