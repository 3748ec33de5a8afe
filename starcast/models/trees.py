"""Array representation of fitted trees for vectorized batch scoring within a task."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.regression import GBTRegressionModel

# Pickle by value so tasks can run on executors that do not have this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches a split or a leaf in MLlib's debug string, which prints numbers at full precision.
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")

# Either a leaf index or a (feature index, threshold, left child, right child) split.
Node = int | tuple


@dataclass(frozen=True)
class Tree:
    """A decision tree as arrays with one row per leaf and one column per split on its path.

    Attributes:
        values: Each leaf's contribution to the prediction.
        tested: Index of the feature that each split tests.
        low: Exclusive lower bound on the feature, or NaN if the split sets none.
        high: Inclusive upper bound on the feature, or NaN if the split sets none.
        root: Root node of the same tree in nested form.
    """

    values: np.ndarray
    tested: np.ndarray
    low: np.ndarray
    high: np.ndarray
    root: Node

    def of_rows(self, features: Mapping[int, np.ndarray]) -> np.ndarray:
        """Score each row from features keyed by index. A tree with no splits returns a scalar."""
        index_type = np.min_scalar_type(-len(self.values)).type

        def find_leaf_indices(node: Node) -> np.ndarray:
            if isinstance(node, int):
                return index_type(node)
            feature, threshold, *children = node
            left, right = map(find_leaf_indices, children)
            # Small-integer arithmetic is several times faster than element-wise selection.
            return left + (right - left) * (features[feature] > threshold)

        return self.values.take(find_leaf_indices(self.root))

    def open_leaves(self, features: np.ndarray) -> np.ndarray:
        """Return a mask of reachable leaves per column of ``features``. NaN excludes no leaves."""
        inputs = features[self.tested]
        return ~((inputs <= self.low[..., None]) | (inputs > self.high[..., None])).any(
            axis=1
        )

    def of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Score every combination of a column of ``left`` and a column of ``right``.

        Each side holds NaN for the other side's features. Exactly one leaf is reachable from both,
        so the matrix product equals that leaf's value with no rounding error.
        """
        return (self.open_leaves(left).T * self.values) @ self.open_leaves(
            right
        ).astype(float)


def extract_trees(stage: GBTRegressionModel) -> list[Tree]:
    """Return the ensemble's trees in order, with leaf values scaled by the tree weights."""
    nodes = _NODE_PATTERN.finditer(stage.toDebugString)
    return [_parse_next_tree(nodes, weight) for weight in stage.treeWeights]


def tested_by(stage: GBTRegressionModel) -> set[int]:
    """Return the indices of the features used by any split in the ensemble."""
    return {
        int(feature)
        for feature, _, _ in _NODE_PATTERN.findall(stage.toDebugString)
        if feature
    }


def _parse_next_tree(nodes: Iterator[re.Match], weight: float) -> Tree:
    values, paths = [], []

    def parse_node(path: tuple) -> Node:
        feature, threshold, value = next(nodes).groups()
        if value:
            values.append(float(value) * weight)
            paths.append(path)
            return len(values) - 1
        feature_index = int(feature)
        bound = float(threshold)
        left = parse_node((*path, (feature_index, np.nan, bound)))
        return (
            feature_index,
            bound,
            left,
            parse_node((*path, (feature_index, bound, np.nan))),
        )

    root = parse_node(())
    depth = max(1, *map(len, paths))
    splits = np.array(
        [[*path, *[(0, np.nan, np.nan)] * (depth - len(path))] for path in paths]
    )
    feature_indices, low, high = np.moveaxis(splits, -1, 0)
    return Tree(np.array(values), feature_indices.astype(int), low, high, root)
