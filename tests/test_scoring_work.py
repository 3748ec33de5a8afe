"""Test that scoring and error reports avoid redundant scans, materialization and computation."""

import pytest
from pyspark.sql.functions import expr
from starcast.models import inputs, queries
from starcast.models.boosting import RatingModel, fit
from starcast.models.settings import BoostingSettings
from starcast.models.training_set import VECTOR, TrainingSet, with_feature_vector
from tests.support import capture_return_values

STUMP_SETTINGS = BoostingSettings(rounds=2, max_depth=1)


@pytest.fixture(scope="module")
def training(spark):
    """Return a training set where stars depend on ``a`` and nullable ``b``, but not ``idle``."""
    df = spark.range(90, numPartitions=2).selectExpr(
        "id AS line_no",
        "id % 5 / 3 + id % 3 AS stars",
        "1D AS idle",
        "id % 5 / 7 AS a",
        "nullif(id % 3, 0) AS b",
    )
    return TrainingSet.of(df, ["idle", "a", "b"])


@pytest.fixture(scope="module")
def growth(training):
    """Return model snapshots after the first and second boosting stages."""
    settings = BoostingSettings(rounds=4, max_depth=2, feature_share=1, stage_rounds=2)
    return list(
        RatingModel.untrained(training, settings).grow(training, settings.rounds)
    )


def test_joint_prediction_with_earlier_model_matches_separate_predictions(
    training, growth
):
    base_model, final_model = growth
    expected_df = final_model.predict(base_model.predict(training.rows, "early"))
    assert (
        final_model.predict_beside(base_model, training.rows, "early").collect()
        == expected_df.collect()
    )
    with pytest.raises(ValueError, match="not grown"):
        base_model.predict_beside(final_model, training.rows, "late")


def test_resume_training_materializes_only_training_rows(spark, edge_dir, monkeypatch):
    materialized_dfs = capture_return_values(monkeypatch, inputs, "materialize")
    assert queries.resume_training(spark, edge_dir, STUMP_SETTINGS).collect()
    assert len(materialized_dfs) == 1


def test_mse_by_round_evaluates_all_stages_in_one_pass(spark, training, growth):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    base_model, final_model = growth
    errors = final_model.mse_by_round(
        training.rows.mapInArrow(count_rows, training.rows.schema)
    )
    assert rows_read.value == training.row_count

    residual_df = base_model.predict(training.rows).withColumn(
        "stars", expr("stars - prediction")
    )
    expected = [
        error
        for stage, df in zip(
            final_model.stages, (training.rows, residual_df), strict=True
        )
        for error in stage.evaluateEachIteration(
            with_feature_vector(df, training.fills), "squared"
        )
    ]
    assert errors == pytest.approx(expected, rel=1e-12)


def test_model_without_splits_matches_mean_baseline_error(training):
    model = fit(training.narrowed(["idle"]), STUMP_SETTINGS)
    variance = training.rmse_of_mean(training.rows) ** 2
    assert model.mse_by_round(training.rows) == pytest.approx([variance] * 2)
    assert model.rmse(training.rows) ** 2 == pytest.approx(variance)
    with pytest.raises(ValueError, match="no pairs with stars"):
        model.mse_by_round(training.rows.where("line_no < 0"))
