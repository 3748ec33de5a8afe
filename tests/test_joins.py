"""Dimension joins return the same rows as a plain join and salt hot keys when a shuffle is needed."""

import pytest
from pyspark.sql.functions import col, concat, count, lit, spark_partition_id, when

from starcast.operators.joins import KeySkew, join_dimensions
from tests.support import assert_same_rows, get_physical_plan

NUM_ROWS = 30_000


@pytest.fixture
def facts(spark):
    """Skewed fact table: a third of the rows share one hot join key and a third have a null key."""
    bucket = col("id") % 3
    key = when(bucket == 0, "k7").when(bucket == 1, concat(lit("k"), col("id") % 1000))
    return spark.range(NUM_ROWS).select(col("id").alias("line_no"), key.alias("key"))


@pytest.fixture
def dimension(spark):
    return spark.range(900).select(
        concat(lit("k"), "id").alias("key"), col("id").alias("v")
    )


def max_partition_fraction(df):
    partition_counts = df.groupBy(spark_partition_id()).count().collect()
    return max(row["count"] for row in partition_counts) / NUM_ROWS


def test_small_dimension_is_broadcast(facts, dimension):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        join_dimensions(facts, {"key": dimension})
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(facts, dimension, no_broadcast, how):
    joined_df = join_dimensions(facts, {"key": dimension}, how)
    assert "_salt" in get_physical_plan(joined_df)
    expected_df = facts.join(dimension, "key", how).select("line_no", "key", "v")
    assert_same_rows(joined_df.collect(), expected_df.collect())


def test_hot_and_null_keys_are_spread_across_partitions(
    facts, dimension, no_broadcast, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    assert max_partition_fraction(facts.join(dimension, "key", "left")) > 1 / 3
    assert max_partition_fraction(join_dimensions(facts, {"key": dimension})) < 3 / 32


def test_inaccurate_skew_statistics_do_not_change_result(
    facts, dimension, no_broadcast
):
    other_facts_df = facts.withColumn("key", lit("k8"))
    joined_df = join_dimensions(facts, {"key": dimension}, skew=KeySkew(other_facts_df))
    assert_same_rows(
        joined_df.collect(), join_dimensions(facts, {"key": dimension}).collect()
    )


def test_small_fact_table_prefilters_large_dimension_with_semi_join(spark, facts):
    large_dimension_df = spark.range(3_000_000).selectExpr(
        "concat('k', id) AS key", "id AS v"
    )
    joined_df = join_dimensions(facts, {"key": large_dimension_df})
    assert "LeftSemi" in get_physical_plan(joined_df)
    assert joined_df.agg(count("*"), count("v")).first() == (
        NUM_ROWS,
        NUM_ROWS * 2 // 3,
    )
