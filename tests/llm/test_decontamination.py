"""Tests that spaced-seed matching finds exactly the same overlaps as brute-force alignment."""

import random

import pytest

from starcast.llm import queries
from starcast.llm.corpus import BENCHMARK_SCHEMA, Corpus
from starcast.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    drop_contaminated,
)
from starcast.operators.tables import create_local_df
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import collect_by_key


@pytest.mark.parametrize("block_bytes", [10**6, 400])
def test_overlaps_match_brute_force(spark, block_bytes):
    rng = random.Random(0)
    items = [
        None,
        "",
        *(generate_prose(f"item {n}", n) for n in (7, 8, 12, 13, 14, 16, 17, 40)),
    ]
    texts = list(EDGE_CASE_TEXTS)
    for seed in range(250):
        words = rng.choice(items[2:]).split()[rng.choice([0, 0, 2]) :]
        for index in rng.sample(range(len(words)), rng.randrange(len(words) // 3 + 1)):
            words[index] = "other"
        texts.append(
            " ".join(
                [
                    generate_prose(seed, seed % 3),
                    *words,
                    generate_prose(-seed, seed % 2),
                ]
            )
        )
    benchmark = create_local_df(spark, enumerate(items * 2), BENCHMARK_SCHEMA)
    overlaps = find_benchmark_overlaps(
        documents(spark, texts), benchmark, block_bytes=block_bytes
    )

    expected = {}
    for doc_id, text in enumerate(texts):
        if item_ids := [
            n for n, item in enumerate(items) if brute_force.contains_item(text, item)
        ]:
            expected[doc_id] = min(item_ids)
    assert 50 < len(expected) < 200
    assert collect_by_key(overlaps.select("doc_id", "item_id"), "doc_id") == expected


def test_locates_modified_item_at_end_of_long_document(spark):
    words = [f"w{n}" for n in range(16)]
    benchmark = create_local_df(spark, [(None, " ".join(words))], BENCHMARK_SCHEMA)
    words[4] = words[9] = "other"
    docs = documents(
        spark, [f"{'filler ' * 200_000}{', '.join(words).upper()}!", "clean"]
    )
    assert find_benchmark_overlaps(docs, benchmark).collect() == [
        (0, None, 200_000, 200_016, 2)
    ]
    assert drop_contaminated(docs, benchmark).collect() == [(1, "clean")]
    assert find_benchmark_overlaps(docs, benchmark.limit(0)).isEmpty()


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("111111",))


def test_finds_verbatim_matches_in_sample_without_false_positives(spark, medium_dir):
    corpus = Corpus(spark, medium_dir)
    items = [" ".join(row.text.split()) for row in corpus.benchmark.collect()]
    texts = {
        row.doc_id: " ".join(row.text.split()) for row in corpus.documents.collect()
    }
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.contaminated_documents(spark, medium_dir).collect()
    }
    assert verbatim_ids and verbatim_ids <= flagged_ids
    for doc_id in flagged_ids - verbatim_ids:
        assert any(brute_force.contains_item(texts[doc_id], item) for item in items)
