"""Linear regression models for star ratings.

Spark aggregates the rows into one sum of cross products per column pair. These sufficient
statistics give the fit and exact error for any feature subset without rescanning the data.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, zeroifnull

from starcast.features.matrix import FeatureTables
from starcast.functions.ratings import NEUTRAL_STARS
from starcast.functions.values import nan_to_null_sql
from starcast.models.training_set import filter_labelled
from starcast.operators.joins import join_dimensions
from starcast.operators.moments import compute_pair_moments
from starcast.operators.tables import create_local_df

LABEL_COL = "stars"

# RMSE values within this tolerance are treated as tied.
_TIE_TOLERANCE = 1e-9
# A feature is collinear with others if they leave at most this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-10


@dataclass(frozen=True)
class CrossProducts:
    """Sums of cross products of centred columns over the labelled rows of a feature matrix.

    Missing values are imputed with the column's centre. ``varying`` lists the features that are
    not constant in the training data.
    """

    centres: dict[str, float]
    row_count: int
    sums: dict[tuple[str, str], float]
    varying: list[str]

    @classmethod
    def about_means(
        cls, matrix: DataFrame, approx_means: Mapping[str, float]
    ) -> CrossProducts:
        """Compute mean-centred cross products of the label and features in a single pass.

        ``approx_means`` maps each feature to a typical value. The sums are accumulated around
        those values and then corrected to the true means.
        """
        shifts = {**approx_means, LABEL_COL: NEUTRAL_STARS}
        moments = _collect_pair_moments(matrix, shifts)
        offsets = {
            name: moments[name, name].sum_a / (moments[name, name].row_count or 1)
            for name in shifts
        }
        sums = {
            (a, b): row.sum_ab
            - offsets[a] * row.sum_b
            - offsets[b] * (row.sum_a - row.row_count * offsets[a])
            for (a, b), row in moments.items()
        }
        means = {name: shifts[name] + offsets[name] for name in shifts}
        varying = [name for name in approx_means if moments[name, name].a_varies]
        return cls(means, int(moments[LABEL_COL, LABEL_COL].row_count), sums, varying)

    def over(self, matrix: DataFrame) -> CrossProducts:
        """Compute cross products for other rows, such as the hold-out, using the same centres."""
        moments = _collect_pair_moments(matrix, self.centres)
        sums = {names: row.sum_ab for names, row in moments.items()}
        return replace(
            self, row_count=int(moments[LABEL_COL, LABEL_COL].row_count), sums=sums
        )

    def regress(
        self, features: Sequence[str], target: str = LABEL_COL, penalty: float = 0.0
    ) -> dict[str, float]:
        """Solve for least-squares weights, with a ridge ``penalty`` on the standardised scale."""
        gram = self._block(features, features)
        stddev = np.sqrt(np.diag(gram) / self.row_count)
        standardised = gram / np.outer(stddev, stddev) + penalty * np.eye(len(features))
        weights = np.linalg.solve(
            standardised, self._block(features, [target])[:, 0] / stddev
        )
        return dict(zip(features, (weights / stddev).tolist(), strict=True))

    def rmse(self, weights: Mapping[str, float], target: str = LABEL_COL) -> float:
        """Return the RMSE of predicting ``target`` with ``weights`` on these rows."""
        columns = [*weights, target]
        coefficients = np.array([*weights.values(), -1.0])
        squared_error = coefficients @ self._block(columns, columns) @ coefficients
        return math.sqrt(max(squared_error, 0.0) / self.row_count)

    def is_explained(self, feature: str, predictors: Sequence[str]) -> bool:
        """Return whether ``feature`` is a linear combination of ``predictors`` and a constant."""
        residual_rmse = self.rmse(self.regress(predictors, feature), feature)
        return residual_rmse**2 <= _COLLINEARITY_TOLERANCE * self.rmse({}, feature) ** 2

    def _block(self, rows: Sequence[str], columns: Sequence[str]) -> np.ndarray:
        values = [self.sums[row, column] for row in rows for column in columns]
        return np.array(values, dtype=float).reshape(len(rows), len(columns))


@dataclass(frozen=True)
class LinearModel:
    """Predicts the mean rating plus a weighted sum of the mean-centred features."""

    means: dict[str, float]
    weights: dict[str, float]

    def predict(self, features: FeatureTables, pairs: DataFrame) -> DataFrame:
        """Add the unclipped ``prediction``. Missing features and profiles contribute zero.

        Each profile is reduced to a partial sum first, so each join adds only one column.
        """
        partial_sums = {
            "user_id": self._part(features.users, "user_id", "user_part"),
            "business_id": self._part(
                features.businesses, "business_id", "business_part"
            ),
        }
        prediction = (
            self.means[LABEL_COL]
            + zeroifnull("user_part")
            + zeroifnull("business_part")
        )
        return join_dimensions(pairs, partial_sums).select(
            *pairs.columns, prediction.alias("prediction")
        )

    def _part(self, profiles: DataFrame, join_key: str, output_col: str) -> DataFrame:
        terms = [
            f"zeroifnull({nan_to_null_sql(name)} - {self.means[name]!r}D) * {weight!r}D"
            for name, weight in self.weights.items()
            if name in profiles.columns
        ]
        return profiles.select(
            join_key, expr(" + ".join(["0D", *terms])).alias(output_col)
        )


def fit_ridge(train_stats: CrossProducts, penalty: float = 2.0) -> LinearModel:
    """Fit ridge regression on standardised non-constant features, with an unpenalised intercept."""
    return LinearModel(
        train_stats.centres, train_stats.regress(train_stats.varying, penalty=penalty)
    )


def select_forward(
    train_stats: CrossProducts, holdout: DataFrame, min_gain: float = 1e-4
) -> DataFrame:
    """Run greedy forward selection until hold-out RMSE improves by less than ``min_gain``.

    Step 0 is the intercept-only model. Features collinear with those already selected are skipped,
    and ties are broken by name.
    """
    holdout_stats = train_stats.over(holdout)
    selected: list[str] = []
    current_rmse = holdout_stats.rmse({})
    steps = [(0, None, train_stats.rmse({}), current_rmse)]
    while True:
        errors = {
            name: holdout_stats.rmse(train_stats.regress([*selected, name]))
            for name in train_stats.varying
            if name not in selected and not train_stats.is_explained(name, selected)
        }
        min_rmse = min(errors.values(), default=math.inf)
        if current_rmse - min_rmse < min_gain:
            break
        best_feature = min(
            name for name, error in errors.items() if error <= min_rmse + _TIE_TOLERANCE
        )
        selected.append(best_feature)
        current_rmse = errors[best_feature]
        steps.append(
            (
                len(selected),
                best_feature,
                train_stats.rmse(train_stats.regress(selected)),
                current_rmse,
            )
        )
    schema = "step int, feature string, train_rmse double, holdout_rmse double"
    return create_local_df(holdout.sparkSession, steps, schema)


def _collect_pair_moments(
    matrix: DataFrame, centres: Mapping[str, float]
) -> dict[tuple[str, str], Row]:
    rows = compute_pair_moments(filter_labelled(matrix), centres).collect()
    moments = {(row.column_a, row.column_b): row for row in rows}
    if not moments[LABEL_COL, LABEL_COL].row_count:
        raise ValueError("there are no rows with stars")
    return moments
