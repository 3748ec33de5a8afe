"""Test that skew handling for the most active raters preserves all nearest neighbours."""

import random

import pytest

from starcast.models import similarity
from starcast.models.duckdb_sql import SIMILAR_BUSINESSES
from starcast.models.similarity import find_similar_businesses
from starcast.sources.dataset import Dataset
from tests.support import assert_matches_sql, capture_return_values, write_tables


def test_skewed_raters_and_small_tiles_match_brute_force(spark, tmp_path, no_broadcast):
    rng = random.Random(0)
    rating_probs = [1.0, 1.0, 0.9, *(rng.random() ** 2 for _ in range(30))]
    pairs = [
        (u, b)
        for u, p in enumerate(rating_probs)
        for b in range(40)
        if rng.random() < p
    ]
    ratings = [
        (line_no, f"u{u}", f"b{b}", 4.0 if b == 0 else float(rng.randint(1, 5)))
        for line_no, (u, b) in enumerate(pairs + rng.sample(pairs, 60))
    ]
    data_dir = write_tables(
        tmp_path,
        user_profiles=[{"user_id": f"u{u}"} for u in range(len(rating_probs))],
        businesses=[{"business_id": f"b{b}"} for b in range(40)],
        train_ratings=ratings,
    )
    similar_df = find_similar_businesses(Dataset(spark, data_dir).ratings, tile_side=4)
    assert_matches_sql(similar_df, SIMILAR_BUSINESSES, data_dir)


@pytest.mark.parametrize("min_raters", [2, 3, 7])
def test_custom_min_common_raters_matches_brute_force(spark, tmp_path, min_raters):
    rng = random.Random(1)
    pairs = [
        (u, b) for u in range(20) for b in range(15) if rng.random() < (b + 1) / 15
    ]
    data_dir = write_tables(
        tmp_path,
        user_profiles=[{"user_id": f"u{u}"} for u in range(20)],
        businesses=[{"business_id": f"b{b}"} for b in range(15)],
        train_ratings=[
            (line_no, f"u{u}", f"b{b}", float(rng.randint(1, 5)))
            for line_no, (u, b) in enumerate(pairs)
        ],
    )
    similar_df = find_similar_businesses(Dataset(spark, data_dir).ratings, min_raters)
    assert_matches_sql(
        similar_df, SIMILAR_BUSINESSES.replace(">= 5", f">= {min_raters}"), data_dir
    )


def test_pairs_with_one_common_rater_are_not_materialized(spark, monkeypatch):
    ratings_df = spark.range(4000).selectExpr(
        "concat('u', id DIV 20) AS user_id",
        "concat('b', pmod(hash(id), 500)) AS business_id",
        "double(id % 5 + 1) AS stars",
    )
    materialized_dfs = capture_return_values(monkeypatch, similarity, "materialize")
    find_similar_businesses(ratings_df)
    assert max(df.count() for df in materialized_dfs) <= 4000
