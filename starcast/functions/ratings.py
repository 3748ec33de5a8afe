"""Column expressions for rating predictions and error metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, count_if, greatest, least, sqrt, when

from starcast.functions.values import is_finite

# Midpoint of the star scale, used as the fallback rating.
NEUTRAL_STARS = 3.0
# Absolute error bands, as half-open [lower, upper) intervals.
ERROR_BANDS = ((0, 1), (1, 2), (2, 3), (3, 4), (4, float("inf")))


def prediction_error() -> Column:
    """Return the signed error of a scored pair: ``prediction`` minus ``stars``."""
    return col("prediction") - col("stars")


def root_mean_squared_error(error: Column) -> Column:
    """Return an aggregate expression for the RMSE, ignoring nulls."""
    return sqrt(avg(error * error))


def mean_absolute_error(error: Column) -> Column:
    """Return an aggregate expression for the MAE, ignoring nulls."""
    return avg(F.abs(error))


def error_band_counts(error: Column) -> list[Column]:
    """Return one count aggregate per error band, excluding null, NaN and infinite errors."""
    abs_error = F.abs(error)
    return [
        count_if((abs_error >= lower) & (abs_error < upper))
        for lower, upper in ERROR_BANDS
    ]


def nudge(prediction: Column, step: Column | float) -> Column:
    """Move a prediction up to ``step`` towards the nearest whole star, rounding half up."""
    floor = F.floor(prediction)
    ceiling = ceil(prediction)
    return (
        when(~is_finite(prediction), prediction)
        .when(prediction - floor < 0.5, greatest(prediction - step, floor))
        .otherwise(least(prediction + step, ceiling))
    )
