"""Test per-user concordance against brute-force pairwise comparison and on skewed data."""

import random
from itertools import combinations

from starcast.evaluation import ranking
from starcast.evaluation.ranking import concordance_by_user
from starcast.operators.tables import create_local_df
from tests.support import assert_same_rows, capture_return_values


def test_concordance_matches_brute_force(spark, no_broadcast):
    rng = random.Random(0)
    users = [None, *["busy"] * 10, *"abcdefghijklmnopqrst"]
    stars = [None, -1.0, 1.0, 2.0, 2.5, 3.0, 4.0, 4.25, 5.0, 7.0]
    rows = [
        (
            line_no,
            rng.choice(users),
            rng.choice(stars),
            rng.randint(-1, 3) / 2,
            rng.random() / 9,
        )
        for line_no in range(500)
    ]
    rows += [(500, "content", 5.0, 1.0, 1.0), (501, "content", 5.0, 2.0, 2.0)]

    expected = []
    for user in set(users) - {None}:
        user_rows = sorted(
            row[2:] for row in rows if row[1] == user and row[2] is not None
        )
        pairs = [
            (low, high) for low, high in combinations(user_rows, 2) if low[0] < high[0]
        ]
        expected_row = [user, len(user_rows), len(pairs)]
        for score_idx in (1, 2):
            concordant = sum(low[score_idx] < high[score_idx] for low, high in pairs)
            tied = sum(low[score_idx] == high[score_idx] for low, high in pairs)
            expected_row += [concordant, tied, (concordant + tied / 2) / len(pairs)]
        expected.append(expected_row)
    schema = "line_no long, user_id string, stars double, a double, b double"
    scored_df = create_local_df(spark, rows, schema)
    assert_same_rows(concordance_by_user(scored_df, ["a", "b"]).collect(), expected)


def test_only_skewed_users_use_distributed_prefix_scan(spark, monkeypatch):
    scored_df = spark.range(300).selectExpr(
        "id AS line_no",
        "if(id < 100, 'busy', string(id % 20)) AS user_id",
        "double(pmod(hash(id), 5)) AS stars",
        "id % 7 / 2 AS a",
    )
    scan_dfs = capture_return_values(monkeypatch, ranking, "prefix_scan")
    expected = concordance_by_user(scored_df, ["a"]).collect()
    assert scan_dfs[0].isEmpty()
    assert_same_rows(
        concordance_by_user(scored_df, ["a"], busy_rows=50).collect(), expected
    )
    assert {row.user_id for row in scan_dfs[1].collect()} == {"busy"}
