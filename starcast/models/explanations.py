"""Decompose predictions into per-feature contributions.

Each tree node's value is the mean over its training rows. Along a row's decision path, the change
in value at each split is attributed to the split feature. Summed over all trees, the contributions
equal the prediction minus the base value, which is the sum of the root values.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pandas_udf

from starcast.models.boosting import RatingModel
from starcast.models.model_store import load_model, read_manifest, get_stage_paths
from starcast.models.training_set import build_feature_array
from starcast.storage import files


def explain(matrix: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's ``prediction``, ``base_value`` and ``effect_<feature>`` columns."""
    model = load_model(matrix.sparkSession, model_path)
    nodes = _load_tree_nodes(matrix.sparkSession, model, model_path)
    value, feature, threshold, left, right = (
        nodes[name].to_numpy()
        for name in ("value", "feature", "threshold", "left", "right")
    )
    roots = np.flatnonzero(nodes.id == 0)
    depth = model.settings.max_depth

    @pandas_udf("array<double>")
    def compute_effects(features: pd.Series) -> pd.Series:
        inputs = np.stack(features)
        rows = np.arange(len(features))
        effects = np.zeros_like(inputs)
        for root in roots:
            node = np.full(len(rows), root)
            for _ in range(depth):
                split_feature = feature[node]
                child = np.where(
                    inputs[rows, split_feature] <= threshold[node],
                    left[node],
                    right[node],
                )
                effects[rows, split_feature] += value[child] - value[node]
                node = child
        return pd.Series(list(effects))

    effect_cols = {
        f"effect_{name}": col("_effects")[i] for i, name in enumerate(model.fills)
    }
    return (
        model.predict(matrix)
        .withColumn("_effects", compute_effects(build_feature_array(model.fills)))
        .withColumns({"base_value": lit(float(value[roots].sum())), **effect_cols})
        .drop("_effects")
    )


def _load_tree_nodes(
    spark: SparkSession, model: RatingModel, path: str
) -> pd.DataFrame:
    """Load the nodes of all trees, with children as row indices. Leaves point to themselves."""
    stages = []
    stage_paths = get_stage_paths(read_manifest(spark, path), path)
    for stage, stage_path in zip(model.stages, stage_paths, strict=True):
        raw_df = spark.read.parquet(files.join_path(stage_path, "data")).select(
            "treeID", "nodeData.*"
        )
        stage_nodes = raw_df.selectExpr(
            "treeID",
            "id",
            "prediction",
            "greatest(split.featureIndex, 0) AS feature",
            "zeroifnull(get(split.leftCategoriesOrThreshold, 0)) AS threshold",
            "greatest(leftChild - id, 0) AS to_left",
            "greatest(rightChild - id, 0) AS to_right",
        )
        stage_nodes = stage_nodes.toArrow().to_pandas().sort_values(["treeID", "id"])
        stages.append(
            stage_nodes.assign(
                value=stage_nodes.prediction
                * np.take(stage.treeWeights, stage_nodes.treeID)
            )
        )
    nodes = pd.concat(stages, ignore_index=True)
    return nodes.assign(
        left=nodes.index + nodes.to_left, right=nodes.index + nodes.to_right
    )
