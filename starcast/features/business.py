"""The business feature table.

It is built in two stages so that a refresh can reuse the first: per-record features, followed by
features fitted on all businesses (imputed values and top-category flags).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from starcast.features import activity, attributes, categories, hours, profiles
from starcast.features.columns import BUSINESS_FEATURES
from starcast.features.encoding import DEFAULT_ENCODING, Encoding
from starcast.sources.dataset import SiteTables
from starcast.storage.workspace import materialize


def extract_record_features(
    businesses: DataFrame, encoding: Encoding, *passthrough_cols: str
) -> DataFrame:
    """Extract the features that depend on a single business record, plus ``passthrough_cols``."""
    return hours.with_parsed_hours(businesses, encoding).select(
        "business_id",
        *passthrough_cols,
        *profiles.business_profile_columns(),
        *profiles.location_columns(),
        *attributes.price_columns(),
        *attributes.flag_columns(),
        *attributes.meal_columns(),
        "opening_mean",
        "usual_closing",
        "days_listed",
        "categories",
    )


def with_fitted_features(
    record_features: DataFrame, encoding: Encoding, basis: DataFrame | None = None
) -> DataFrame:
    """Add the imputed hours and the category flags.

    Fill values and top categories are fitted on ``basis``, which defaults to ``record_features``.
    It is scanned four times, so pass a materialized table.
    """
    imputed = hours.with_imputed_hours(record_features, encoding, basis)
    return categories.with_category_flags(imputed, encoding, basis=basis)


class BusinessFacts(NamedTuple):
    """Materialized per-record features (``own``) and activity totals for each business."""

    own: DataFrame
    totals: DataFrame

    @classmethod
    def stored(
        cls, tables: SiteTables, encoding: Encoding = DEFAULT_ENCODING
    ) -> BusinessFacts:
        """Build and materialize both DataFrames, for jobs that derive several tables from them."""
        record_features, totals = _build_business_facts(tables, encoding)
        return cls(record_features, materialize(totals))

    def features(self, encoding: Encoding) -> DataFrame:
        """Return one row per business with its 39 features."""
        enriched = activity.with_activity(
            with_fitted_features(self.own, encoding), self.totals
        )
        return enriched.select("business_id", *BUSINESS_FEATURES)


def business_features(
    tables: SiteTables, encoding: Encoding = DEFAULT_ENCODING
) -> DataFrame:
    """Return one row per business with its 39 features. Each record is parsed once."""
    return _build_business_facts(tables, encoding).features(encoding)


def _build_business_facts(tables: SiteTables, encoding: Encoding) -> BusinessFacts:
    totals = activity.activity_totals(tables.checkins, tables.tips, tables.photos)
    return BusinessFacts(
        materialize(extract_record_features(tables.businesses, encoding)), totals
    )
