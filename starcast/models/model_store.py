"""Persistence and resumable training for boosted models.

A model directory holds each stage in MLlib's native format, plus versioned manifests that list the
stages. The latest manifest defines the current model. It is written only after its stages are
complete, so an interrupted save leaves the previous model intact.
"""

from __future__ import annotations

import logging
import uuid
from typing import Any

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from starcast.models.boosting import RatingModel
from starcast.models.settings import BoostingSettings
from starcast.models.training_set import TrainingSet
from starcast.operators.concurrency import run_concurrently
from starcast.storage import files

logger = logging.getLogger(__name__)

_MANIFEST_PREFIX = "manifest-"


def save_model(spark: SparkSession, model: RatingModel, path: str) -> None:
    """Save ``model`` as the latest version in ``path``, skipping stages that are already saved."""
    previous = read_manifest(spark, path)
    saved_stages = (
        {entry["uid"]: entry for entry in previous["stages"]} if previous else {}
    )
    stages = [
        saved_stages.get(stage.uid) or _save_stage(stage, path)
        for stage in model.stages
    ]
    version = previous["number"] + 1 if previous else 0
    manifest = {
        "number": version,
        **model.settings.record(),
        "rounds_fitted": model.rounds,
        "training_fingerprint": model.fingerprint,
        "features": [
            {"name": name, "if_missing": fill} for name, fill in model.fills.items()
        ],
        "stages": stages,
    }
    files.write_json_atomic(
        spark, path, f"{_MANIFEST_PREFIX}{version:06d}.json", manifest
    )


def load_model(spark: SparkSession, path: str) -> RatingModel:
    """Load the latest model saved to ``path``, which may be partially trained."""
    manifest = read_manifest(spark, path)
    if manifest is None:
        raise FileNotFoundError(f"no model has been saved to {path}")

    stage_paths = get_stage_paths(manifest, path)
    return RatingModel(
        settings=BoostingSettings(**manifest["settings"]),
        fills={
            feature["name"]: feature["if_missing"] for feature in manifest["features"]
        },
        fingerprint=manifest["training_fingerprint"],
        stages=tuple(run_concurrently(spark, GBTRegressionModel.load, stage_paths)),
    )


def get_stage_paths(manifest: dict[str, Any], path: str) -> list[str]:
    """Return the MLlib directory for each stage of the model in ``path``."""
    return [files.join_path(path, entry["folder"]) for entry in manifest["stages"]]


def read_manifest(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Return the latest manifest (settings, caveats, features and stages), or None if absent."""
    names = [
        name
        for name in files.list_names(spark, path)
        if name.startswith(_MANIFEST_PREFIX)
    ]
    return files.read_json(spark, files.join_path(path, names[-1])) if names else None


def fit_in_stages(
    training: TrainingSet,
    settings: BoostingSettings,
    path: str,
    *,
    stop_after: int | None = None,
) -> RatingModel:
    """Fit a model and save it to ``path`` after every stage.

    Training resumes from a saved model if its rows, features and settings match; otherwise that
    model is superseded. ``stop_after`` ends the run once that many rounds are saved.
    """
    spark = training.rows.sparkSession
    if ignored := settings.not_honoured():
        logger.warning("MLlib's trees cannot honour: %s", ", ".join(ignored))
    if _can_resume_fit(read_manifest(spark, path), training, settings):
        model = load_model(spark, path)
        logger.info("continuing from %d saved rounds in %s", model.rounds, path)
    else:
        model = RatingModel.untrained(training, settings)

    target_rounds = (
        settings.rounds if stop_after is None else min(stop_after, settings.rounds)
    )
    for updated_model in model.grow(training, target_rounds):
        model = updated_model
        save_model(spark, model, path)
        logger.info("saved %d of %d rounds to %s", model.rounds, settings.rounds, path)
    return model


def _save_stage(stage: GBTRegressionModel, path: str) -> dict[str, Any]:
    folder = f"trees-{uuid.uuid4().hex}"
    stage.save(files.join_path(path, folder))
    return {"uid": stage.uid, "folder": folder}


def _can_resume_fit(
    manifest: dict[str, Any] | None, training: TrainingSet, settings: BoostingSettings
) -> bool:
    return (
        manifest is not None
        and BoostingSettings(**manifest["settings"]) == settings
        and manifest["training_fingerprint"] == training.fingerprint
        and [feature["name"] for feature in manifest["features"]] == training.features
    )
