"""SimHash fingerprints and near-duplicate groups match a brute-force all-pairs reference."""

import random

import numpy as np
import pytest

from starcast.llm import queries
from starcast.llm.components import connected_components
from starcast.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    group_fingerprints,
)
from starcast.operators.tables import create_local_df
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import collect_by_key


def test_fingerprints_match_reference_simhash(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", "a b c " * 50, generate_prose(0, 45_000)]
    actual = collect_by_key(compute_fingerprints(documents(spark, texts)), "doc_id")
    assert [actual[i] % 2**64 for i in range(len(texts))] == list(
        map(brute_force.simhash, texts)
    )


@pytest.mark.parametrize(
    ("distance", "slice_limit"), [(3, 2048), (3, 16), (0, 16), (6, 64)]
)
def test_groups_match_all_pairs_comparison(spark, distance, slice_limit):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(8))]
    for _ in range(600):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randrange(distance + 3))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints += fingerprints[:1] * 300
    rng.shuffle(fingerprints)
    signed_rows = enumerate(np.array(fingerprints, np.uint64).view(np.int64).tolist())
    fingerprints_df = create_local_df(
        spark, signed_rows, "doc_id long, fingerprint long"
    )
    groups_df = group_fingerprints(fingerprints_df, distance, slice_limit).drop(
        "fingerprint"
    )
    expected = brute_force.fingerprint_components(
        dict(enumerate(fingerprints)), distance
    )
    assert collect_by_key(groups_df, "doc_id") == expected


def test_connected_components_handles_long_chains_and_large_star_graphs(
    spark, no_broadcast
):
    rng = random.Random(0)
    chain = rng.sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((900, leaf) for leaf in range(100, 900)),
    ]
    edges_df = create_local_df(
        spark, [(max(edge), min(edge)) for edge in edges * 2], "node long, parent long"
    )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    actual = collect_by_key(connected_components(edges_df), "node")
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_drop_near_duplicates_keeps_lowest_doc_id_per_group(spark):
    text = generate_prose(0, 3000)
    docs_df = documents(
        spark, {5: text, 2: f"{text} more", 9: text.replace(" ", "\n"), 7: "other"}
    )
    assert sorted(collect_by_key(drop_near_duplicates(docs_df), "doc_id")) == [2, 7]


def test_repeated_doc_ids_are_deduplicated_regardless_of_partitioning(spark):
    text = generate_prose(0, 80)
    rows = [(1, text, "web")] * 50 + [
        (1, text, "news"),
        (1, None, "web"),
        (1, "cut", "web"),
    ]
    rows += [
        (2, text, "web"),
        (3, generate_prose(1, 80), None),
        (3, generate_prose(1, 80), None),
    ]
    docs_df = create_local_df(spark, rows, "doc_id long, text string, source string")
    docs_df = docs_df.selectExpr("doc_id", "text", "map('source', source) AS details")
    single_partition_rows, multi_partition_rows = (
        drop_near_duplicates(docs_df.repartition(num_partitions))
        .orderBy("doc_id")
        .collect()
        for num_partitions in (1, 7)
    )
    assert [(row.doc_id, row.text) for row in single_partition_rows] == [
        (1, text),
        (3, generate_prose(1, 80)),
    ]
    assert multi_partition_rows == single_partition_rows


def test_simhash_report_matches_brute_force(spark, small_dir, sample_texts):
    fingerprints = {
        doc_id: brute_force.simhash(text) for doc_id, text in sample_texts.items()
    }
    groups = brute_force.fingerprint_components(fingerprints, 3)
    expected = {
        doc_id: (f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    }
    assert (
        collect_by_key(queries.simhash_groups(spark, small_dir), "doc_id") == expected
    )
