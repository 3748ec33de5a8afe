"""Gradient-boosted regression trees for rating prediction, with distributed training in MLlib.

A model is a sum of stages. Each stage is an MLlib ensemble fitted to the residuals of the previous
stages, which allows long training runs to be checkpointed and resumed. Stage boundaries are the
same with or without checkpointing, so a resumed run produces an identical model.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit, try_divide

from starcast.models.settings import PRODUCTION_SETTINGS, BoostingSettings
from starcast.models.training_set import (
    VECTOR,
    TrainingSet,
    build_feature_array,
    compute_rmse,
    filter_labelled,
    with_feature_vector,
)
from starcast.models.trees import Tree, tested_by, extract_trees

# MLlib fits every tree after the first to the squared-error gradient, which is twice the residual.
_GRADIENT_SCALE = 2

_STAGE_PREDICTION_COL = "_term"


@dataclass(frozen=True)
class RatingModel:
    """A fully or partly fitted model. ``fills`` and ``fingerprint`` come from its training set."""

    settings: BoostingSettings
    fills: dict[str, float]
    fingerprint: int
    stages: tuple[GBTRegressionModel, ...] = ()

    @classmethod
    def untrained(
        cls, training: TrainingSet, settings: BoostingSettings
    ) -> RatingModel:
        """Create a model with no fitted stages."""
        return cls(settings, training.fills, training.fingerprint)

    @property
    def rounds(self) -> int:
        """The number of trees fitted so far."""
        return sum(stage.getNumTrees for stage in self.stages)

    @cached_property
    def unused(self) -> frozenset[str]:
        """The features not used in any split. Scoring does not read, join or shuffle them."""
        used_indices = set().union(*map(tested_by, self.stages))
        return frozenset(
            name for i, name in enumerate(self.fills) if i not in used_indices
        )

    def trees(self) -> list[Tree]:
        """Return the trees of all stages in order. A prediction is the sum of their outputs."""
        return [tree for stage in self.stages for tree in extract_trees(stage)]

    def predict(
        self, features_df: DataFrame, output_col: str = "prediction"
    ) -> DataFrame:
        """Add an unclipped prediction column to a batch or streaming DataFrame of features."""
        vectors_df = with_feature_vector(features_df, self.fills, self.unused)
        return _sum_stage_predictions(vectors_df, self.stages, output_col).drop(VECTOR)

    def predict_beside(
        self, base_model: RatingModel, features_df: DataFrame, output_col: str
    ) -> DataFrame:
        """Add this model's ``prediction`` and, as ``output_col``, that of the model it extends.

        Feature vectors are built once, and trees shared by both models are evaluated once.
        """
        num_shared = len(base_model.stages)
        if [stage.uid for stage in self.stages[:num_shared]] != [
            s.uid for s in base_model.stages
        ]:
            raise ValueError("this model has not grown from the earlier one")
        base_df = _sum_stage_predictions(
            with_feature_vector(features_df, self.fills, self.unused),
            base_model.stages,
            output_col,
        )
        return _sum_stage_predictions(
            base_df, self.stages[num_shared:], "prediction", col(output_col)
        ).drop(VECTOR)

    def rmse(self, features_df: DataFrame) -> float:
        """Return the root mean squared error over the labelled rows of ``features_df``."""
        return compute_rmse(self.predict(features_df))

    def mse_by_round(self, features_df: DataFrame) -> list[float]:
        """Return the mean squared error after each boosting round, computed in one pass."""
        return self.mse_from_guess(features_df, 0.0)[1:]

    def mse_from_guess(self, features_df: DataFrame, baseline: float) -> list[float]:
        """Return the MSE of a constant ``baseline``, then :meth:`mse_by_round`, in one pass."""
        trees = self.trees()
        used_fills = {
            name: fill for name, fill in self.fills.items() if name not in self.unused
        }
        used_indices = [i for i, name in enumerate(self.fills) if name in used_fills]

        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            row_count, sse = 0, np.zeros(len(trees) + 1)
            for batch in batches:
                values = (
                    batch[0]
                    .flatten()
                    .to_numpy()
                    .reshape(len(batch), len(used_indices) + 1)
                )
                labels, *columns = values.T.copy()
                features = dict(zip(used_indices, columns, strict=True))
                predictions = np.zeros(len(batch))
                row_count += len(batch)
                sse[0] += np.square(labels - baseline).sum()
                for round_idx, tree in enumerate(trees, start=1):
                    predictions += tree.of_rows(features)
                    sse[round_idx] += np.square(labels - predictions).sum()
            partial_sums = np.arange(len(sse)), sse, np.full(len(sse), row_count)
            yield pa.record_batch(
                list(partial_sums), names=["round", "squares", "pairs"]
            )

        # Arrow transfers a single array column much faster than one column per feature.
        row_array = concat(
            array(col("stars").cast("double")), build_feature_array(used_fills)
        )
        mse_rows = (
            filter_labelled(features_df)
            .select(row_array.alias("row"))
            .mapInArrow(reduce_partition, "round long, squares double, pairs long")
            .groupBy("round")
            .agg(try_divide(F.sum("squares"), F.sum("pairs")))
            .dropna()
            .collect()
        )
        if not mse_rows:
            raise ValueError("there are no pairs with stars to measure an error on")
        return [mse for _, mse in sorted(mse_rows)]

    def grow(self, training: TrainingSet, rounds: int) -> Iterator[RatingModel]:
        """Add stages until there are ``rounds`` trees, yielding the model after each stage.

        Each stage recomputes residuals by applying the earlier trees to the persisted training
        data, which avoids persisting a new copy per stage.
        """
        model = self
        stage_rounds = self.settings.stage_rounds
        while (completed := model.rounds) < rounds:
            estimator = model._learner(
                training.row_count,
                min(stage_rounds - completed % stage_rounds, rounds - completed),
            )
            stage = estimator.fit(_compute_residuals(training.vectors(), model.stages))
            model = replace(model, stages=(*model.stages, stage))
            yield model

    def _learner(self, row_count: int, rounds: int) -> GBTRegressor:
        settings = self.settings
        return GBTRegressor(
            featuresCol=VECTOR,
            labelCol="stars",
            predictionCol=_STAGE_PREDICTION_COL,
            maxIter=rounds,
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            stepSize=settings.learning_rate / _GRADIENT_SCALE,
            minInstancesPerNode=settings.min_leaf_rows,
            minInfoGain=settings.min_split_gain * _GRADIENT_SCALE**2 / row_count,
            subsamplingRate=settings.row_share,
            # Without the decimal point, "1" would mean one feature instead of all features.
            featureSubsetStrategy=str(float(settings.feature_share)),
            seed=settings.seed + self.rounds,
        )


def fit(
    training: TrainingSet, settings: BoostingSettings = PRODUCTION_SETTINGS
) -> RatingModel:
    """Fit the same model as ``model_store.fit_in_stages``, without checkpointing."""
    *_, model = RatingModel.untrained(training, settings).grow(
        training, settings.rounds
    )
    return model


def _sum_stage_predictions(
    vectors_df: DataFrame,
    stages: Sequence[GBTRegressionModel],
    output_col: str,
    initial_prediction: Column | float = 0.0,
) -> DataFrame:
    df = vectors_df.withColumn(output_col, lit(initial_prediction))
    for stage in stages:
        df = (
            stage.transform(df)
            .withColumn(output_col, col(output_col) + col(_STAGE_PREDICTION_COL))
            .drop(_STAGE_PREDICTION_COL)
        )
    return df


def _compute_residuals(
    vectors_df: DataFrame, stages: Sequence[GBTRegressionModel]
) -> DataFrame:
    """Return the feature vectors with ``stars`` replaced by the residual after ``stages``."""
    residual = (col("stars") - col("_so_far")).alias("stars")
    return _sum_stage_predictions(vectors_df, stages, "_so_far").select(
        VECTOR, residual
    )
