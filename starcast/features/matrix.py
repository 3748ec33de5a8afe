"""Feature matrices: user-business pairs joined with user and business features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from starcast.features.business import BusinessFacts, business_features
from starcast.features.columns import MODEL_FEATURES
from starcast.features.encoding import DEFAULT_ENCODING, Encoding
from starcast.features.profiles import user_features
from starcast.operators.distributions import sum_weights_by_value
from starcast.operators.joins import JoinType, join_dimensions
from starcast.operators.moments import compute_column_means
from starcast.operators.tables import union_by_name
from starcast.sources.dataset import SiteTables
from starcast.storage import files
from starcast.storage.sizing import fits_broadcast, spread
from starcast.storage.workspace import materialize, overwrite_table


@dataclass(frozen=True)
class FeatureTables:
    """The user and business feature tables. No feature is derived from the ratings table."""

    users: DataFrame
    businesses: DataFrame

    @classmethod
    def build(
        cls,
        tables: SiteTables,
        encoding: Encoding = DEFAULT_ENCODING,
        facts: BusinessFacts | None = None,
    ) -> FeatureTables:
        """Build both tables, materializing the business table so the join planner knows its size.

        Pass ``facts`` built from the same tables and encoding to avoid rescanning the business
        and activity tables.
        """
        businesses = (
            facts.features(encoding) if facts else business_features(tables, encoding)
        )
        return cls(user_features(tables.users), materialize(businesses))

    @classmethod
    def write(
        cls, tables: SiteTables, directory: str, encoding: Encoding = DEFAULT_ENCODING
    ) -> FeatureTables:
        """Build both tables and write them to ``directory``, overwriting existing ones."""
        return cls(
            user_features(tables.users), business_features(tables, encoding)
        ).save(directory)

    @classmethod
    def read(cls, spark: SparkSession, directory: str) -> FeatureTables:
        """Read the tables that :meth:`save` wrote to ``directory``."""
        return cls(
            *(
                spark.read.parquet(files.join_path(directory, n))
                for n in ("users", "businesses")
            )
        )

    def save(self, directory: str) -> FeatureTables:
        """Write both tables to ``directory``, overwriting existing ones, and read them back."""
        return FeatureTables(
            overwrite_table(self.users, files.join_path(directory, "users")),
            overwrite_table(self.businesses, files.join_path(directory, "businesses")),
        )

    def spread(self, pairs: DataFrame) -> DataFrame:
        """Repartition ``pairs`` across cores, unless the feature joins will shuffle them anyway."""
        can_broadcast = all(map(fits_broadcast, self._sides.values()))
        return spread(pairs, "line_no") if can_broadcast else pairs

    def attach(self, pairs: DataFrame, how: JoinType) -> DataFrame:
        """Join all columns of both feature tables onto ``pairs``."""
        return join_dimensions(pairs, self._sides, how)

    def training_matrix(self, ratings: DataFrame) -> DataFrame:
        """Inner join the 45 features onto ``ratings``, dropping rows that lack either profile."""
        return self._matrix(ratings, "inner")

    def scoring_matrix(self, pairs: DataFrame) -> DataFrame:
        """Left join the 45 features onto ``pairs``. Features of a missing profile are null."""
        return self._matrix(pairs, "left")

    def training_values(self, ratings: DataFrame) -> DataFrame:
        """Compute per-feature value counts for the training matrix without building it."""

        def count_values(key: str, other_key: str) -> DataFrame:
            matched = join_dimensions(
                ratings, {other_key: self._sides[other_key].select(other_key)}, "inner"
            )
            return self._values(matched, key, "inner")

        return count_values("user_id", "business_id").unionByName(
            count_values("business_id", "user_id")
        )

    def scoring_values(self, pairs: DataFrame) -> DataFrame:
        """Compute per-feature value counts for the scoring matrix without building it."""
        return union_by_name(self._values(pairs, key, "left") for key in self._sides)

    def typical_values(self) -> dict[str, float]:
        """Return each model feature's mean over profiles, a cheap estimate of its matrix mean."""
        return compute_column_means(union_by_name(self._sides.values()), MODEL_FEATURES)

    @property
    def _sides(self) -> dict[str, DataFrame]:
        return {"user_id": self.users, "business_id": self.businesses}

    def _values(self, pairs: DataFrame, key: str, how: JoinType) -> DataFrame:
        profiles = self._sides[key]
        weighted = (
            pairs.groupBy(key).agg(count("*").alias("weight")).join(profiles, key, how)
        )
        return sum_weights_by_value(
            weighted, [n for n in MODEL_FEATURES if n in profiles.columns]
        )

    def _matrix(self, pairs: DataFrame, how: JoinType) -> DataFrame:
        return to_feature_matrix(self.attach(pairs, how), *pairs.columns)


def to_feature_matrix(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols``, followed by the model features in order, cast to double."""
    return df.selectExpr(
        *passthrough_cols, *(f"CAST({n} AS DOUBLE) AS {n}" for n in MODEL_FEATURES)
    )
