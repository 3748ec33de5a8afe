"""Test linear models fitted from the Gram matrix against in-memory NumPy least squares."""

import numpy as np
import pytest

from starcast.features.columns import MODEL_FEATURES
from starcast.features.duckdb_sql import SCORING_MATRIX, TRAINING_MATRIX
from starcast.models import queries
from tests.support import assert_same_rows, collect_by_key, root_mean_square, run_sql


@pytest.fixture(params=["medium_dir", "edge_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_standardised_matrices(data_dir):
    """Return the training matrix, scoring matrix and names of non-constant training features.

    These features are mean-imputed and standardised in both matrices using training statistics.
    """
    training = run_sql(TRAINING_MATRIX, data_dir).to_pandas().dropna(subset="stars")
    scoring = run_sql(SCORING_MATRIX, data_dir).to_pandas()
    features = sorted(name for name in MODEL_FEATURES if training[name].nunique() > 1)
    means = training[features].mean()
    stddevs = training[features].fillna(means).std(ddof=0)
    for matrix in (training, scoring):
        matrix[features] = (matrix[features].fillna(means) - means) / stddevs
        matrix["intercept"] = 1.0
    return training, scoring, features


def test_ridge_predictions_match_numpy(spark, data_dir):
    training, scoring, features = load_standardised_matrices(data_dir)
    columns = ["intercept", *features]
    design = np.vstack([training[columns], np.sqrt(2) * np.eye(len(columns))[1:]])
    weights = np.linalg.lstsq(
        design, np.append(training.stars, np.zeros(len(features)))
    )[0]
    expected = dict(zip(scoring.line_no, scoring[columns] @ weights, strict=True))

    scored_df = queries.linear_baseline(spark, data_dir).drop("stars")
    assert collect_by_key(scored_df, "line_no") == pytest.approx(expected, rel=1e-9)


def test_forward_selection_steps_match_numpy(spark, data_dir):
    training, scoring, features = load_standardised_matrices(data_dir)
    scoring = scoring.dropna(subset="stars")

    def compute_rmses(feature_subset):
        columns = ["intercept", *feature_subset]
        weights, _, rank, _ = np.linalg.lstsq(
            training[columns], training.stars, rcond=1e-9
        )
        rmses = [
            root_mean_square(m[columns] @ weights - m.stars)
            for m in (training, scoring)
        ]
        return rmses if rank == len(columns) else [np.inf, np.inf]

    selected = []
    steps = [(0, None, *compute_rmses([]))]
    while True:
        errors = {name: compute_rmses([*selected, name]) for name in features}
        best_rmse = min(holdout_rmse for _, holdout_rmse in errors.values())
        if steps[-1][-1] - best_rmse < 1e-4:
            break
        selected.append(
            next(name for name in features if errors[name][1] <= best_rmse + 1e-9)
        )
        steps.append((len(selected), selected[-1], *errors[selected[-1]]))

    assert_same_rows(queries.forward_selection_linear(spark, data_dir).collect(), steps)
