"""Item-item similarity between businesses, using the Pearson correlation of user scores.

A naive self-join on user is quadratic in the most active user's rating count. Since a pair needs
``min_raters`` common raters, each business's ``min_raters - 2`` most active raters (its top raters)
can be excluded from candidate generation. A candidate pair must then share two of the remaining
raters, which prunes most pairs, and the excluded scores are looked up only for the candidates.
This is prefix filtering with an extended prefix (Wang, Li and Feng, 2012), and the result is exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    inline,
    isnan,
    lit,
    pmod,
    row_number,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starcast.functions.ratings import NEUTRAL_STARS
from starcast.operators.joins import join_dimensions
from starcast.operators.numbering import number_by
from starcast.operators.tables import alias_columns
from starcast.storage.sizing import get_shuffle_parallelism
from starcast.storage.workspace import materialize

MIN_RATERS = 5
NEIGHBOURS = 10
# Each user's business pairs are generated in tiles of about TILE_SIDE x TILE_SIDE.
TILE_SIDE = 1024

_PAIR = ["first_id", "second_id"]
# Target pairs per task, sized so that the in-memory aggregation should not spill.
_PAIRS_PER_TASK = 500_000
# Correlations that are equal when rounded to this many decimal places are treated as tied.
_DECIMALS = 9


def find_similar_businesses(
    ratings: DataFrame,
    min_raters: int = MIN_RATERS,
    top_k: int = NEIGHBOURS,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return each business's ``top_k`` neighbours, ranked from 1, from ratings with keys and stars.

    A user's score for a business is their mean rating of it. A pair qualifies if at least
    ``min_raters`` users rated both, and those scores are non-constant and positively correlated.
    Ties are broken by common rater count (descending), then by neighbour ID.
    """
    scores, business_index = _build_indexed_scores(ratings, min_raters)
    num_top_raters = max(min_raters - 2, 1)
    top_raters = _select_top_raters(scores, num_top_raters)
    partial_totals = _aggregate_pair_terms(
        _compute_other_rater_terms(scores, top_raters, tile_side)
    )
    candidates = materialize(
        partial_totals.where(col("n") >= min_raters - num_top_raters)
    )
    totals = _aggregate_pair_terms(
        candidates.unionByName(_compute_top_rater_terms(candidates, scores, top_raters))
    )

    n, x, y, xx, yy, xy = map(col, ("n", "x", "y", "xx", "yy", "xy"))
    similarity = try_divide(n * xy - x * y, sqrt((n * xx - x * x) * (n * yy - y * y)))
    has_variance = (col("min_x") < col("max_x")) & (col("min_y") < col("max_y"))
    rounded_similarity = F.round("similarity", _DECIMALS)
    directed_pairs = (
        struct(col(source).alias("business_id"), col(target).alias("neighbour_id"))
        for source, target in (("first", "second"), ("second", "first"))
    )
    valid_pairs = materialize(
        totals.where((n >= min_raters) & has_variance)
        .select(*_PAIR, n.alias("common_raters"), similarity.alias("similarity"))
        .where((rounded_similarity > 0) & ~isnan("similarity"))
    )
    dimensions = {
        f"{side}_id": business_index.toDF(side, f"{side}_id")
        for side in ("first", "second")
    }
    symmetric_pairs = join_dimensions(
        valid_pairs, dimensions, "inner", row_id=_PAIR
    ).select("common_raters", "similarity", inline(array(*directed_pairs)))
    sort_keys = rounded_similarity.desc(), desc("common_raters"), "neighbour_id"
    rank = row_number().over(Window.partitionBy("business_id").orderBy(*sort_keys))
    return (
        symmetric_pairs.withColumn("neighbour_rank", rank)
        .where(col("neighbour_rank") <= top_k)
        .select(
            "business_id",
            "neighbour_rank",
            "neighbour_id",
            "common_raters",
            "similarity",
        )
    )


def _build_indexed_scores(
    ratings: DataFrame, min_raters: int
) -> tuple[DataFrame, DataFrame]:
    """Return user-business scores keyed by integer indices, and the business index lookup table.

    Users and businesses with more scores get higher indices.
    """
    centred_score = (avg("stars") - NEUTRAL_STARS).alias("score")
    scores = materialize(ratings.groupBy("user_id", "business_id").agg(centred_score))

    def build_index(key: str, index_col: str, min_count: int) -> DataFrame:
        counts = materialize(
            scores.groupBy(key).count().where(col("count") >= min_count).dropna()
        )
        return materialize(
            number_by(counts, ["count", key], index_col).select(key, index_col)
        )

    user_index = build_index("user_id", "rater", 2)
    business_index = build_index("business_id", "place", min_raters)
    dimensions = {"business_id": business_index, "user_id": user_index}
    joined_df = join_dimensions(scores, dimensions, "inner", row_id=list(dimensions))
    indexed_scores = joined_df.selectExpr(
        "rater AS user_id", "place AS business_id", "score"
    )
    return materialize(indexed_scores), business_index


def _select_top_raters(scores: DataFrame, num_raters: int) -> DataFrame:
    """Collect each business's top raters' scores (``set_aside``) and lowest user index (``cut``)."""
    rank = row_number().over(Window.partitionBy("business_id").orderBy(desc("user_id")))
    return materialize(
        scores.withColumn("place", rank)
        .where(col("place") <= num_raters)
        .groupBy("business_id")
        .agg(
            F.min("user_id").alias("cut"),
            collect_list(struct("user_id", col("score").alias("own"))).alias(
                "set_aside"
            ),
        )
    )


def _compute_other_rater_terms(
    scores: DataFrame, top_raters: DataFrame, tile_side: int
) -> DataFrame:
    """Compute correlation terms for users who are not top raters of either business in a pair.

    Scores are repartitioned by business, each with an array of the same user's scores for more
    popular businesses. Pairs are generated and aggregated within each partition, so they are never
    shuffled, and the most popular businesses get the fewest.
    """
    cutoffs = {"business_id": top_raters.select("business_id", "cut")}
    prefix_scores = join_dimensions(scores, cutoffs, "inner", row_id=["user_id"]).where(
        "user_id < cut"
    )
    prefix_scores = materialize(prefix_scores.drop("cut"))
    user_counts = materialize(
        prefix_scores.groupBy("user_id").count().where("count > 1")
    )
    num_pairs = user_counts.selectExpr(
        "zeroifnull(sum(count * (count - 1) / 2))"
    ).first()[0]
    num_partitions = max(
        get_shuffle_parallelism(scores.sparkSession),
        math.ceil(num_pairs / _PAIRS_PER_TASK),
    )

    block_id = pmod(xxhash64("business_id"), ceil(col("count") / tile_side))
    blocks = materialize(
        join_dimensions(
            prefix_scores, {"user_id": user_counts}, "inner", row_id=["business_id"]
        )
        .groupBy("user_id", block_id.alias("block"))
        .agg(collect_list(struct("business_id", "score")).alias("own"))
        .select("user_id", "own")
    )
    tiles = blocks.join(blocks.withColumnRenamed("own", "others"), "user_id").drop(
        "user_id"
    )
    more_popular = F.filter("others", lambda other: other.business_id > col("first_id"))
    adjacency_lists = (
        tiles.repartition(num_partitions, xxhash64("own", "others"))
        .select(inline("own").alias("first_id", "x"), "others")
        .select("first_id", "x", explode(array(more_popular)).alias("busier"))
        .where(size("busier") > 0)
        .select("first_id", "x", "busier.business_id", "busier.score")
    )
    neighbour_cols = inline(arrays_zip("business_id", "score")).alias("second_id", "y")
    paired_scores = adjacency_lists.repartition(num_partitions, "first_id").select(
        "first_id", "x", neighbour_cols
    )
    return _compute_pair_terms(paired_scores, col("x"), col("y"))


def _compute_top_rater_terms(
    candidates: DataFrame, scores: DataFrame, top_raters: DataFrame
) -> DataFrame:
    """Compute the remaining terms, all from top raters of the business with the lower cutoff."""
    dimensions = {
        f"{s}_id": top_raters.toDF(f"{s}_id", f"{s}_cut", s)
        for s in ("first", "second")
    }
    enriched_df = join_dimensions(
        candidates.select(_PAIR), dimensions, "inner", row_id=_PAIR
    )
    use_first = col("by_first")
    probe_df = enriched_df.withColumn(
        "by_first", col("first_cut") <= col("second_cut")
    ).select(
        *_PAIR,
        use_first,
        when(use_first, col("second_id"))
        .otherwise(col("first_id"))
        .alias("business_id"),
        inline(when(use_first, col("first")).otherwise(col("second"))),
    )
    matched_df = join_dimensions(
        probe_df, {("user_id", "business_id"): scores}, "inner", row_id=_PAIR
    )
    probe_score = col("own")
    matched_score = col("score")
    x = when(use_first, probe_score).otherwise(matched_score)
    y = when(use_first, matched_score).otherwise(probe_score)
    return _compute_pair_terms(matched_df, x, y)


def _compute_pair_terms(pairs: DataFrame, x: Column, y: Column) -> DataFrame:
    """Compute each common rater's contribution to a pair's totals from scores ``x`` and ``y``."""
    sums = {
        "n": lit(1).cast("bigint"),
        "x": x,
        "y": y,
        "xx": x * x,
        "yy": y * y,
        "xy": x * y,
    }
    return pairs.select(
        *_PAIR, *alias_columns({**sums, "min_x": x, "max_x": x, "min_y": y, "max_y": y})
    )


def _aggregate_pair_terms(terms: DataFrame) -> DataFrame:
    min_max_aggs = {"min_x": F.min, "max_x": F.max, "min_y": F.min, "max_y": F.max}
    totals = {
        name: min_max_aggs.get(name, F.sum)(name)
        for name in terms.columns
        if name not in _PAIR
    }
    return terms.groupBy(_PAIR).agg(*alias_columns(totals))
