"""Model queries over a directory of Parquet tables.

Each query fits its models with ``settings``, unless a saved model is supplied via ``model_path``.
``parallelism`` is the maximum number of concurrent fits, and is reduced if their cached rows would
not fit in memory. Artifacts are written to ``output``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from starcast.evaluation import metrics
from starcast.evaluation.ranking import concordance_by_user
from starcast.features.columns import FEATURE_GROUPS, MODEL_FEATURES
from starcast.features.encoding import VARIANTS
from starcast.functions.ratings import NEUTRAL_STARS
from starcast.functions.values import fill_missing_sql
from starcast.models import linear
from starcast.models.boosting import RatingModel, fit
from starcast.models.explanations import explain
from starcast.models.inputs import ModelInputs
from starcast.models.model_store import fit_in_stages, load_model
from starcast.models.settings import (
    DEPTH_LEARNING_RATE_GRID,
    PRODUCTION_SETTINGS,
    WIDE_GRID,
    BoostingSettings,
    Grid,
)
from starcast.models.similarity import MIN_RATERS, find_similar_businesses
from starcast.operators.concurrency import DEFAULT_PARALLELISM
from starcast.operators.tables import create_local_df
from starcast.sources.dataset import Dataset
from starcast.storage import files
from starcast.storage.workspace import materialize, new_output_path, overwrite_table

# Default candidate features for forward selection.
SHORTLIST = (
    "average_stars",
    "business_stars",
    "user_review_count",
    "price_range",
    "tip_count",
)


def train_model(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = PRODUCTION_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Fit and save the boosted model, then score the training rows with the reloaded model."""
    inputs = ModelInputs(spark, data_dir)
    model = inputs.saved_model(settings, output)
    fitted_df = model.predict(inputs.training.rows, "fitted")
    return fitted_df.select(
        "line_no", "stars", "fitted", lit(model.rounds).alias("rounds")
    )


def resume_training(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = PRODUCTION_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Stop training halfway, resume from the saved trees, and score the hold-out with both models."""
    inputs = ModelInputs(spark, data_dir)
    path = output or new_output_path(spark, "model")
    partial_model = fit_in_stages(
        inputs.training, settings, path, stop_after=settings.rounds // 2
    )
    final_model = fit_in_stages(inputs.training, settings, path)
    scored_df = final_model.predict_beside(
        partial_model, inputs.holdout_matrix(), "prediction_at_stop"
    )
    return scored_df.select("line_no", "stars", "prediction_at_stop", "prediction")


def forward_selection_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen all 45 features with a linear model, to shortlist them for the boosted search."""
    inputs = ModelInputs(spark, data_dir)
    holdout = inputs.features.scoring_matrix(inputs.data.holdout)
    return linear.select_forward(inputs.products(), holdout)


def linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the hold-out with ridge regression on all 45 features, as a baseline for boosting."""
    inputs = ModelInputs(spark, data_dir)
    model = linear.fit_ridge(inputs.products())
    scored_df = model.predict(inputs.features, inputs.data.holdout)
    return scored_df.select("line_no", "stars", "prediction")


def ranking_quality(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = PRODUCTION_SETTINGS,
    model_path: str | None = None,
) -> DataFrame:
    """Compute per-user pairwise concordance for model predictions and listed business stars."""
    inputs = ModelInputs(spark, data_dir)
    matrix = inputs.features.scoring_matrix(inputs.features.spread(inputs.data.holdout))
    listed_stars = expr(fill_missing_sql("business_stars", NEUTRAL_STARS)).alias(
        "listed"
    )
    scored_df = _load_or_fit_model(inputs, settings, model_path).predict(
        matrix, "model"
    )
    comparison_df = scored_df.select(
        "line_no", "user_id", "stars", listed_stars, "model"
    )
    return concordance_by_user(comparison_df, ["listed", "model"])


def prediction_explanations(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = PRODUCTION_SETTINGS,
    model_path: str | None = None,
) -> DataFrame:
    """Decompose each hold-out prediction into per-feature contributions."""
    inputs = ModelInputs(spark, data_dir)
    if not model_path:
        model_path = new_output_path(spark, "model")
        fit_in_stages(inputs.training, settings, model_path)
    matrix = inputs.features.scoring_matrix(inputs.features.spread(inputs.data.holdout))
    return explain(matrix, model_path).drop(*MODEL_FEATURES)


def _load_or_fit_model(
    inputs: ModelInputs, settings: BoostingSettings, path: str | None
) -> RatingModel:
    return (
        load_model(inputs.data.spark, path) if path else fit(inputs.training, settings)
    )


def _write_report(
    spark: SparkSession, output: str | None, label: str, report: dict
) -> None:
    output_dir = output or new_output_path(spark, label)
    files.write_json(spark, files.join_path(output_dir, f"{label}.json"), report)
