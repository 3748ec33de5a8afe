"""Shards are balanced by byte size, ordered by key and have contiguous slot numbers."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from starcast.llm import queries
from starcast.llm.sharding import shard_by_key, shard_documents, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import get_physical_plan


def assert_contiguous_slots(assignments):
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_skewed_keys_are_balanced_within_tolerance(spark, shards):
    key_expr = (
        f"CASE id WHEN 0 THEN {-(2**63)} WHEN 1 THEN {2**63 - 1} ELSE id * id END"
    )
    df = spark.range(40_000).selectExpr(f"{key_expr} AS key", "1 + id % 7 AS weight")
    sharded_df = shard_by_key(df, col("key"), col("weight"), shards, tolerance=0.002)
    plan = get_physical_plan(sharded_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan

    assignments = sharded_df.toPandas().sort_values(["shard", "slot"])
    sizes = assignments.groupby("shard").weight.sum()
    assert len(assignments) == 40_000 and assignments.key.is_monotonic_increasing
    assert list(sizes.index) == list(range(shards))
    assert np.abs(sizes / sizes.mean() - 1).max() <= 0.004
    assert_contiguous_slots(assignments)


def test_shards_stay_balanced_with_many_duplicates(spark):
    texts = [
        *(generate_prose(seed, 20) for seed in range(4000)),
        *[generate_prose("copy", 20)] * 2000,
    ]
    assignments = shard_documents(documents(spark, texts), 10).toPandas()
    sizes = assignments.groupby("shard")["size"].sum()
    assert sizes.max() < 1.01 * sizes.min()
    assert_contiguous_slots(assignments)


def test_handles_more_shards_than_documents(spark):
    assignments = shard_documents(
        documents(spark, [*EDGE_CASE_TEXTS, "x" * 10**6]), 40
    ).toPandas()
    assert sorted(assignments.doc_id) == list(range(len(EDGE_CASE_TEXTS) + 1))
    assert assignments.shard.between(0, 39).all()
    assert list(assignments["size"]) == [
        len((text or "").encode()) + 16 for text in assignments.text
    ]
    assert_contiguous_slots(assignments)


def test_written_shards_contain_all_documents_in_slot_order(spark, tmp_path):
    texts = [generate_prose(seed, 10) for seed in range(500)]
    write_shards(documents(spark, texts), str(tmp_path / "shards"), 2)
    written_rows = []
    for shard in range(2):
        part_files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        rows = [
            row
            for path in part_files
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert len(part_files) > 1 and [row["slot"] for row in rows] == list(
            range(len(rows))
        )
        written_rows += rows
    assert {row["doc_id"]: row["text"] for row in written_rows} == dict(
        enumerate(texts)
    )


def test_shard_imbalance_is_bounded_by_largest_document(spark, medium_dir):
    assignments = queries.balanced_shards(spark, medium_dir).toPandas()
    sizes = assignments.groupby("shard")["size"].sum()
    assert (
        len(sizes) == 40
        and np.abs(sizes - sizes.mean()).max() <= assignments["size"].max()
    )
    assert_contiguous_slots(assignments)
