"""Model inputs derived from a dataset, built lazily and reused."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.features.business import BusinessFacts
from starcast.features.columns import MODEL_FEATURES
from starcast.features.encoding import DEFAULT_ENCODING, Encoding
from starcast.features.matrix import FeatureTables
from starcast.models.boosting import RatingModel
from starcast.models.linear import CrossProducts
from starcast.models.model_store import fit_in_stages, load_model
from starcast.models.settings import BoostingSettings
from starcast.models.training_set import TrainingSet
from starcast.sources.dataset import Dataset
from starcast.storage.workspace import materialize, new_output_path


class ModelInputs:
    """A dataset and its feature tables."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        encoding: Encoding = DEFAULT_ENCODING,
        facts: BusinessFacts | None = None,
    ) -> None:
        self.data = Dataset(spark, data_dir)
        self.features = FeatureTables.build(self.data, encoding, facts)
        self._training: TrainingSet | None = None
        self._holdout: DataFrame | None = None

    @property
    def training(self) -> TrainingSet:
        """The labelled training rows."""
        if self._training is None:
            self._training = TrainingSet.of(
                _materialize_features(self._training_matrix())
            )
        return self._training

    @property
    def holdout(self) -> DataFrame:
        """The hold-out feature matrix, materialized for repeated scoring."""
        if self._holdout is None:
            self._holdout = _materialize_features(self.holdout_matrix())
        return self._holdout

    def holdout_matrix(self) -> DataFrame:
        """Build the hold-out feature matrix without materializing it, for single-pass jobs."""
        return self.features.scoring_matrix(self.features.spread(self.data.holdout))

    def saved_model(
        self, settings: BoostingSettings, path: str | None = None
    ) -> RatingModel:
        """Fit, save and reload a model. ``path`` defaults to a new directory."""
        path = path or new_output_path(self.data.spark, "model")
        fit_in_stages(self.training, settings, path)
        return load_model(self.data.spark, path)

    def products(self) -> CrossProducts:
        """Compute sufficient statistics for linear models in one pass over the training rows."""
        return CrossProducts.about_means(
            self._training_matrix(), self.features.typical_values()
        )

    def _training_matrix(self) -> DataFrame:
        return self.features.training_matrix(self.features.spread(self.data.ratings))


def _materialize_features(matrix: DataFrame) -> DataFrame:
    return materialize(matrix.select("line_no", "stars", *MODEL_FEATURES))
