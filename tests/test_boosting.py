"""Tests for fitting, saving and resuming the gradient-boosted model on data with known results."""

import math
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit
from starcast.models.boosting import fit
from starcast.models.explanations import explain
from starcast.models.model_store import (
    fit_in_stages,
    load_model,
    read_manifest,
    save_model,
)
from starcast.models.settings import BoostingSettings
from starcast.models.training_set import TrainingSet, get_num_partitions
from starcast.operators.tables import create_local_df
from tests.support import collect_by_key

STUMP_SETTINGS = BoostingSettings(rounds=2, max_depth=1, feature_share=1)


@pytest.fixture(scope="module")
def additive(spark):
    """Training set with stars = 1 + 2a + b for independent binary a and b, plus an all-null feature."""
    rows = [
        (n, 1.0 + 2 * (n % 2) + n // 2 % 2, n % 2, n // 2 % 2, None) for n in range(40)
    ]
    df = create_local_df(
        spark, rows, "line_no long, stars double, a double, b double, void double"
    )
    return TrainingSet.of(df, ["a", "b", "void"])


def collect_predictions(model, df):
    return collect_by_key(model.predict(df).select("line_no", "prediction"), "line_no")


@pytest.mark.parametrize("rate", [0.1, 0.5, 1.0])
def test_learning_rate_scales_tree_correction(additive, rate):
    predictions = collect_predictions(
        fit(additive, replace(STUMP_SETTINGS, learning_rate=rate)), additive.rows
    )
    assert predictions[1] - predictions[0] == pytest.approx(2)
    assert predictions[2] - predictions[0] == pytest.approx(rate)


def test_two_stage_fit_is_as_accurate_as_single_stage_fit(additive):
    single_stage = fit(additive, replace(STUMP_SETTINGS, rounds=20))
    two_stage = fit(additive, replace(STUMP_SETTINGS, rounds=20, stage_rounds=10))
    assert two_stage.rmse(additive.rows) <= 1.03 * single_stage.rmse(additive.rows)
    errors = two_stage.mse_by_round(additive.rows)
    assert errors[:10] == pytest.approx(single_stage.mse_by_round(additive.rows)[:10])
    assert errors[-1] == pytest.approx(two_stage.rmse(additive.rows) ** 2)


def test_resumed_fit_matches_uninterrupted_fit(small, tmp_path):
    settings = replace(STUMP_SETTINGS, rounds=104, row_share=0.8)
    path = str(tmp_path)
    assert fit_in_stages(small.training, settings, path, stop_after=100).rounds == 100
    resumed = fit_in_stages(small.training, settings, path)
    uninterrupted = fit(small.training, settings)
    assert [stage.getNumTrees for stage in uninterrupted.stages] == [100, 4]
    assert collect_predictions(resumed, small.holdout) == collect_predictions(
        uninterrupted, small.holdout
    )


def test_training_partition_count_depends_only_on_row_count(small):
    assert [
        get_num_partitions(row_count) for row_count in (1, 20_000, 600_000, 10**10)
    ] == [1, 2, 8, 10_000]
    assert small.training.vectors().rdd.getNumPartitions() == 1


def test_explain_attributes_each_split_to_its_feature(spark, additive, tmp_path):
    settings = replace(STUMP_SETTINGS, rounds=3, stage_rounds=2)
    fit_in_stages(additive, settings, str(tmp_path))
    for row in explain(additive.rows, str(tmp_path)).collect():
        contributions = row.base_value, row.effect_a, row.effect_b, row.effect_void
        assert contributions == pytest.approx((2.5, 2 * row.a - 1, row.b - 0.5, 0))
        assert sum(contributions) == pytest.approx(row.prediction)


@pytest.mark.parametrize(("least_gain", "step"), [(9.9, 0.1), (10.1, 0.0)])
def test_split_requires_min_split_gain(additive, least_gain, step):
    predictions = collect_predictions(
        fit(additive, replace(STUMP_SETTINGS, min_split_gain=least_gain)), additive.rows
    )
    assert predictions[2] - predictions[0] == pytest.approx(step)


def test_missing_values_are_imputed_from_training_rows_only(spark):
    rows = [
        (1, 1.0, 1.0),
        (2, 2.0, 3.0),
        (3, 3.0, math.nan),
        (4, None, 99.0),
        (5, math.nan, 99.0),
    ]
    df = create_local_df(spark, rows, "line_no long, stars double, x double")
    training = TrainingSet.of(df, ["x"])
    assert (training.row_count, training.mean_stars, training.fills) == (
        3,
        2.0,
        {"x": 2.0},
    )
    assert training.where(col("line_no") > 1).fills == {"x": 3.0}
    with pytest.raises(ValueError, match="no ratings"):
        training.where(lit(False))


@pytest.mark.parametrize(
    "wrong", [{"rounds": 0}, {"learning_rate": 0}, {"l2_penalty": -1}]
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        BoostingSettings(**wrong)


def test_fit_is_independent_of_input_partitioning(small, small_model):
    repartitioned = replace(small.training, rows=small.training.rows.repartition(5))
    refitted = fit(repartitioned, small_model.settings)
    assert collect_predictions(refitted, small.holdout) == collect_predictions(
        small_model, small.holdout
    )


def test_fit_is_deterministic_under_repeated_cache_eviction(spark, small):
    settings = BoostingSettings(rounds=4, row_share=0.7)
    baseline = fit(small.training, settings)
    evictions = 0
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(fit, small.training, settings)
        while wait([future], timeout=0.05).not_done:
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist()
                evictions += 1
    assert evictions
    assert collect_predictions(future.result(), small.holdout) == collect_predictions(
        baseline, small.holdout
    )


def test_saved_model_round_trips_and_lists_unsupported_settings(
    spark, small, small_model, tmp_path
):
    save_model(spark, small_model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert collect_predictions(loaded, small.holdout) == collect_predictions(
        small_model, small.holdout
    )
    assert loaded.settings == small_model.settings
    assert read_manifest(spark, str(tmp_path))["not_honoured"] == ["l2_penalty"]


def test_resumed_fit_reuses_saved_trees_and_trains_only_remaining_rounds(
    spark, additive, tmp_path
):
    settings = replace(STUMP_SETTINGS, rounds=5, stage_rounds=2)
    path = str(tmp_path)
    stopped = fit_in_stages(additive, settings, path, stop_after=2)
    finished = fit_in_stages(additive, settings, path)
    rerun = fit_in_stages(additive, settings, path)

    assert [stage.getNumTrees for stage in finished.stages] == [2, 2, 1]
    assert finished.stages[0].uid == stopped.stages[0].uid
    assert [s.uid for s in rerun.stages] == [s.uid for s in finished.stages]
    assert collect_predictions(rerun, additive.rows) == collect_predictions(
        finished, additive.rows
    )


def test_fit_restarts_when_data_or_settings_change(spark, additive, tmp_path):
    path = str(tmp_path)
    doubled_df = additive.rows.withColumn("stars", 2 * col("stars"))
    doubled = TrainingSet.of(doubled_df, additive.features)
    fit_args = [
        (additive, STUMP_SETTINGS),
        (doubled, STUMP_SETTINGS),
        (doubled, replace(STUMP_SETTINGS, max_depth=2)),
    ]
    uids = [fit_in_stages(*args, path).stages[0].uid for args in fit_args]
    assert len(set(uids)) == 3
    assert [stage.uid for stage in load_model(spark, path).stages] == uids[-1:]
