"""Per-user pairwise ranking concordance between scores and actual ratings.

Pairs are counted without a self-join. Distinct ratings are ranked in ascending order, and any two
ranks have exactly one most significant differing bit. Each pair therefore belongs to one comparison
group: a user's rows that share all higher bits, split by whether that bit is 0 or 1. A running
count ordered by score evaluates the whole group. The cost is the row count times the bit count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    try_divide,
    when,
)

from starcast.operators.joins import join_dimensions
from starcast.operators.numbering import number_by
from starcast.operators.scans import prefix_scan
from starcast.operators.tables import alias_columns
from starcast.storage.sizing import get_shuffle_parallelism
from starcast.storage.workspace import materialize

# Users with more rows than this are treated as skewed keys. Any other user is handled by one task.
BUSY_ROWS = 1000
# Target rows per task, sized to avoid spills given that each row expands to several sort entries.
_ROWS_PER_TASK = 100_000
# Width of the score ranges used to split a skewed user's prefix scan across tasks.
_SCORE_RANGE = 1 / 1024
_CONTEST = ["user_id", "scorer", "digit", "higher_digits"]


def concordance_by_user(
    scored_pairs: DataFrame, score_cols: Sequence[str], busy_rows: int = BUSY_ROWS
) -> DataFrame:
    """Compute the concordance of each score column per user with at least two distinct ratings.

    ``comparisons`` counts the pairs of the user's rows with different ``stars``. For each column in
    ``score_cols``, ``<col>_right`` counts concordant pairs (the higher rating scores strictly
    higher) and ``<col>_tied`` counts pairs with equal scores. ``<col>_concordance`` is
    ``(right + tied / 2) / comparisons``. Rows with a null ``user_id`` or ``stars`` are dropped.
    Scores must not be null.
    """
    valid_rows = materialize(
        scored_pairs.where("user_id IS NOT NULL AND stars IS NOT NULL")
    )
    rating_ranks = number_by(valid_rows.select("stars").distinct(), "stars", "level")
    num_bits = max(rating_ranks.count() - 1, 1).bit_length()
    ranked_rows = join_dimensions(
        valid_rows, {"stars": materialize(rating_ranks)}, "inner"
    )
    skewed_users = materialize(
        valid_rows.groupBy("user_id").count().where(col("count") > busy_rows)
    )

    num_partitions = max(
        get_shuffle_parallelism(valid_rows.sparkSession),
        math.ceil(valid_rows.count() / _ROWS_PER_TASK),
    )
    unskewed_rows = ranked_rows.join(skewed_users, "user_id", "left_anti").repartition(
        num_partitions, "user_id"
    )
    lower_score_window = (
        Window.partitionBy(_CONTEST)
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_count = coalesce(F.sum("fewer").over(lower_score_window), lit(0))
    unskewed_cumulative = _count_comparison_sides(
        unskewed_rows, score_cols, num_bits
    ).withColumn("below", running_count)

    skewed_counts = materialize(
        _count_comparison_sides(
            ranked_rows.join(skewed_users, "user_id", "left_semi"), score_cols, num_bits
        )
    )
    skewed_cumulative = prefix_scan(
        skewed_counts, "score", {"below": "fewer"}, per=_CONTEST, stretch=_SCORE_RANGE
    )
    return _concordance(unskewed_cumulative, score_cols).unionByName(
        _concordance(skewed_cumulative, score_cols)
    )


def _count_comparison_sides(
    ranked_rows: DataFrame, score_cols: Sequence[str], num_bits: int
) -> DataFrame:
    """Count higher-rated (``more``) and lower-rated (``fewer``) rows per group and score."""
    exploded_rows = (
        ranked_rows.select("user_id", "level", *score_cols)
        .withColumn("digit", explode(sequence(lit(0), lit(num_bits - 1))))
        .select(
            "user_id",
            posexplode(array(*score_cols)).alias("scorer", "score"),
            "digit",
            expr("shiftright(level - 1, digit + 1)").alias("higher_digits"),
            (bit_get(col("level") - 1, "digit") == 1).alias("has_more"),
        )
    )
    aggregates = {"more": count_if("has_more"), "fewer": count_if(~col("has_more"))}
    return exploded_rows.groupBy(*_CONTEST, "score").agg(*alias_columns(aggregates))


def _concordance(cumulative_counts: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Aggregate per-user metrics, where ``below`` counts lower-rated rows with a lower score."""
    higher_rated = col("more")
    lower_rated = col("fewer")
    group_totals = cumulative_counts.groupBy(_CONTEST).agg(
        F.sum(when(col("digit") == 0, higher_rated + lower_rated)).alias(
            "rating_count"
        ),
        (F.sum(higher_rated) * F.sum(lower_rated)).alias("comparisons"),
        F.sum(higher_rated * col("below")).alias("right"),
        F.sum(higher_rated * lower_rated).alias("tied"),
    )

    def sum_for_scorer(name: str, scorer_index: int = 0) -> Column:
        return F.sum(when(col("scorer") == scorer_index, col(name)))

    metrics = {name: sum_for_scorer(name) for name in ("rating_count", "comparisons")}
    for scorer_index, name in enumerate(score_cols):
        concordant = sum_for_scorer("right", scorer_index)
        tied = sum_for_scorer("tied", scorer_index)
        concordance = try_divide(concordant + tied / 2, sum_for_scorer("comparisons"))
        metrics |= {
            f"{name}_right": concordant,
            f"{name}_tied": tied,
            f"{name}_concordance": concordance,
        }
    return (
        group_totals.groupBy("user_id")
        .agg(*alias_columns(metrics))
        .where("comparisons > 0")
    )
