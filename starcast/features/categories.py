"""Features from the ``categories`` list of a business."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starcast.features.columns import CATEGORY_COUNT
from starcast.features.encoding import DEFAULT_ENCODING, Encoding
from starcast.functions.categories import distinct_categories, pieces, tokens

# The HyperLogLog sketch of distinct users has 2 ** 14 registers (standard error of about 0.8%).
_SKETCH_BITS = 14


def category_tokens(businesses: DataFrame) -> DataFrame:
    """Explode categories into one row per business and list entry, with its position."""
    exploded = posexplode(tokens(col("categories"))).alias("pos", "category")
    return businesses.select("business_id", exploded)


def category_counts(businesses: DataFrame) -> DataFrame:
    """Count the occurrences of each category, including duplicates within a business."""
    return (
        category_tokens(businesses)
        .groupBy("category")
        .agg(count("*").alias("occurrences"))
    )


def top_categories(businesses: DataFrame, top_n: int = CATEGORY_COUNT) -> DataFrame:
    """Return the ``top_n`` most frequent categories, ranked from 1, with ties broken by name."""
    ranked = _build_vocabulary(businesses, top_n).select(
        posexplode("entries").alias("pos", "entry")
    )
    rank = (col("pos") + 1).alias("category_rank")
    return ranked.select(rank, "entry.category", "entry.occurrences")


def with_category_flags(
    businesses: DataFrame,
    encoding: Encoding = DEFAULT_ENCODING,
    top_n: int = CATEGORY_COUNT,
    basis: DataFrame | None = None,
) -> DataFrame:
    """Multi-hot encode the top categories by rank as ``category_1``, ``category_2`` and so on.

    Ranks are computed from ``basis``, which defaults to ``businesses``.
    """
    basis = businesses if basis is None else basis
    tokenize = tokens if encoding.trim_categories else pieces
    vocabulary = _build_vocabulary(basis, top_n).select("entries.category").scalar()
    flags = {
        f"category_{pos + 1}": when(
            array_contains("_own", get("_top", pos)), 1
        ).otherwise(0)
        for pos in range(top_n)
    }
    staged = businesses.withColumns(
        {"_own": tokenize(col("categories")), "_top": vocabulary}
    )
    return staged.withColumns(flags).drop("_own", "_top")


def category_reach(ratings: DataFrame, businesses: DataFrame) -> DataFrame:
    """Compute each category's exact rating count and approximate distinct user count.

    Ratings are pre-aggregated into one bounded-size HyperLogLog sketch per business, so
    individual ratings are never joined or exploded.
    """
    per_business = (
        ratings.where(col("user_id").isNotNull())
        .groupBy("business_id")
        .agg(
            count("*").alias("ratings"),
            # Hash the ID first, because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("user_id"), _SKETCH_BITS).alias("raters"),
        )
    )
    return (
        per_business.join(businesses.select("business_id", "categories"), "business_id")
        .withColumn("category", explode(distinct_categories(col("categories"))))
        .groupBy("category")
        .agg(
            F.sum("ratings").alias("rating_count"),
            hll_sketch_estimate(hll_union_agg("raters")).alias("approx_users"),
        )
    )


def _build_vocabulary(businesses: DataFrame, top_n: int) -> DataFrame:
    """Return a single row whose ``entries`` array holds the top categories in rank order."""
    entry = struct((-col("occurrences")).alias("order"), "category", "occurrences")
    top_counts = (
        category_counts(businesses)
        .orderBy(desc("occurrences"), "category")
        .limit(top_n)
    )
    return top_counts.agg(sort_array(collect_list(entry)).alias("entries"))
