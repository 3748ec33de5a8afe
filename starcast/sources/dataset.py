"""Readers for the input tables in a Parquet data directory."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from starcast.sources import schemas
from starcast.storage import files


class SiteTables(Protocol):
    """Source-agnostic interface to a rating site's tables. Profile keys are unique."""

    users: DataFrame
    businesses: DataFrame
    checkins: DataFrame
    tips: DataFrame
    photos: DataFrame
    ratings: DataFrame


@dataclass(frozen=True)
class Dataset:
    """A directory with one ``<table>.parquet`` per table. Only the tables in use need to exist."""

    spark: SparkSession
    folder: str

    @property
    def users(self) -> DataFrame:
        """One profile per user."""
        return self._read("user_profiles", schemas.USERS)

    @property
    def businesses(self) -> DataFrame:
        """One profile per business."""
        return self._read("businesses", schemas.BUSINESSES)

    @property
    def checkins(self) -> DataFrame:
        """Weekly check-in counts. A business's latest record supersedes its earlier ones."""
        return self._read("checkins", schemas.CHECKINS)

    @property
    def tips(self) -> DataFrame:
        """Short notes that users left on businesses."""
        return self._read("tips", schemas.TIPS)

    @property
    def photos(self) -> DataFrame:
        """Photos of businesses."""
        return self._read("photos", schemas.PHOTOS)

    @property
    def ratings(self) -> DataFrame:
        """Training ratings."""
        return self._read("train_ratings", schemas.RATINGS)

    @property
    def holdout(self) -> DataFrame:
        """Holdout user-business pairs to score, with ground-truth ratings where available."""
        return self._read("holdout_pairs", schemas.RATINGS)

    @property
    def delivery_lines(self) -> DataFrame:
        """Subsequent deliveries of the export files, one raw text line per row."""
        return self._read("delivery_lines", schemas.DELIVERY_LINES)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            files.join_path(self.folder, f"{table}.parquet")
        )
