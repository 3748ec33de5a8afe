"""Test the model's training fit and holdout ranking quality on the sample tables."""

import pytest
from starcast.models import queries
from starcast.models.settings import BoostingSettings
from tests.support import (
    HoldoutEvaluator,
    read_json,
    root_mean_square,
)

SHORT_FIT_SETTINGS = BoostingSettings(rounds=20)


@pytest.fixture(scope="module")
def check(medium_dir):
    return HoldoutEvaluator(medium_dir)


@pytest.fixture(scope="module")
def model_path(tmp_path_factory):
    return str(tmp_path_factory.mktemp("model"))


@pytest.fixture(scope="module")
def trained(spark, medium_dir, model_path):
    return queries.train_model(
        spark, medium_dir, SHORT_FIT_SETTINGS, output=model_path
    ).toPandas()


def test_training_uses_all_valid_ratings_and_beats_mean_baseline(trained, check):
    assert sorted(trained.line_no) == sorted(check.training.index)
    assert set(trained.rounds) == {20}
    assert trained.fitted.mean() == pytest.approx(trained.stars.mean(), abs=0.05)
    assert root_mean_square(trained.fitted - trained.stars) < 0.85 * trained.stars.std(
        ddof=0
    )


@pytest.mark.usefixtures("trained")
def test_model_concordance_is_comparable_to_listed_stars_baseline(
    spark, medium_dir, model_path
):
    user_metrics = queries.ranking_quality(
        spark, medium_dir, model_path=model_path
    ).toPandas()
    assert (
        user_metrics.model_concordance.mean()
        > user_metrics.listed_concordance.mean() - 0.05
        > 0.5
    )
