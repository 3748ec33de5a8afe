"""Gradient boosting hyperparameters and their level of support in MLlib."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, fields, replace
from typing import Any

Grid = Mapping[str, Sequence[float]]

# Hyperparameters with no MLlib equivalent. They are accepted and reported but have no effect.
UNSUPPORTED_PARAMS = ("l1_penalty", "l2_penalty")


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for squared-error gradient boosting. Defaults match the production model.

    Attributes:
        rounds: Number of trees.
        max_depth: Maximum tree depth.
        learning_rate: Shrinkage applied to each tree's contribution.
        min_leaf_rows: Minimum number of training rows per leaf.
        min_split_gain: Minimum reduction in the sum of squared errors required to split.
        row_share: Fraction of rows sampled for each tree.
        feature_share: Fraction of features available to each tree.
        l1_penalty: L1 regularisation on leaf values.
        l2_penalty: L2 regularisation on leaf values.
        seed: Random seed for sampling rows, features and split points.
        max_bins: Maximum number of bins per feature.
        stage_rounds: Trees per stage. Each stage is saved, so an interruption loses at most one.
    """

    rounds: int = 800
    max_depth: int = 5
    learning_rate: float = 0.1
    min_leaf_rows: int = 2
    min_split_gain: float = 0.05
    row_share: float = 1.0
    feature_share: float = 0.9
    l1_penalty: float = 0.0
    l2_penalty: float = 2.0
    seed: int = 1
    max_bins: int = 64
    stage_rounds: int = 100

    def __post_init__(self) -> None:
        for name in ("rounds", "max_depth", "min_leaf_rows", "stage_rounds"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        for name in ("learning_rate", "row_share", "feature_share"):
            if not 0 < getattr(self, name) <= 1:
                raise ValueError(f"{name} must be above 0 and at most 1")
        for name in ("min_split_gain", *UNSUPPORTED_PARAMS):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")

    def not_honoured(self) -> list[str]:
        """Return the names of unsupported settings that have a non-zero value."""
        return [name for name in UNSUPPORTED_PARAMS if getattr(self, name)]

    def approximated(self) -> dict[str, str]:
        """Map each setting that MLlib only approximates to a note on how it differs."""
        notes = {"learning_rate": "the first tree of each stage is applied in full"}
        if self.feature_share < 1:
            notes["feature_share"] = (
                "features are drawn for each split, not for each tree"
            )
        if self.min_split_gain:
            notes["min_split_gain"] = (
                "four times as strict in the first tree of each stage; in the others exact at "
                "the root, and lower in proportion for smaller nodes"
            )
        return notes

    def effective(self) -> BoostingSettings:
        """Return a copy with unsupported settings zeroed. Equal copies train identical models."""
        return replace(self, **dict.fromkeys(UNSUPPORTED_PARAMS, 0.0))

    def record(self) -> dict[str, Any]:
        """Return the settings and their caveats as a dict for a model manifest or report."""
        return {
            "settings": asdict(self),
            "not_honoured": self.not_honoured(),
            "approximated": self.approximated(),
        }


# DDL schema with one column per setting.
SETTINGS_SCHEMA = ", ".join(
    f"{field.name} {'int' if isinstance(field.default, int) else 'double'}"
    for field in fields(BoostingSettings)
)

PRODUCTION_SETTINGS = BoostingSettings()

# Full hyperparameter grid (11,664 combinations).
WIDE_GRID: Grid = {
    "rounds": (600, 700, 800, 900),
    "max_depth": (5, 6, 7),
    "learning_rate": (0.01, 0.1, 0.5),
    "min_leaf_rows": (1, 3, 5),
    "min_split_gain": (0.0, 0.1, 0.2),
    "row_share": (0.8, 1.0),
    "feature_share": (0.8, 1.0),
    "l1_penalty": (0.0, 0.1, 0.5),
    "l2_penalty": (0.0, 1.0, 2.0),
    "seed": (42,),
}
# The most influential hyperparameters, which should be tuned first.
DEPTH_LEARNING_RATE_GRID: Grid = {
    name: WIDE_GRID[name] for name in ("max_depth", "learning_rate", "seed")
}
