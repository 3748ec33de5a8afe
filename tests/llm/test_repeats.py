"""Byte-level and word-level exact deduplication match a brute-force sliding-window comparison."""

import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import queries
from starcast.llm.corpus import Corpus
from starcast.llm.deep_shallow import sort_suffixes
from starcast.llm.duckdb_sql import REPEATED_WORD_REMOVAL
from starcast.llm.substring_dedup import remove_repeated_words, repeated_words
from starcast.llm.suffix_dedup import remove_repeated_bytes, repeated_bytes
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    rows_by_id,
    run_sql,
)
from tests.support import assert_same_rows, collect_by_key


def make_repetitive_texts():
    """Generate duplicates, shared passages of varying length, periodic texts and two-symbol texts."""
    rng = random.Random(1)
    passage = generate_prose("passage", 90).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 900,
        "ab " * 400,
        generate_prose("twice", 70) * 2,
        generate_prose("long", 60_000),
    ]
    texts += [generate_prose("copied", 80)] * 40
    for seed in range(150):
        start = rng.randrange(4) if seed % 2 else rng.randrange(60)
        shared = passage[start : start + rng.choice([9, 12, 19, 20, 21, 30, 62, 90])]
        texts.append(
            " ".join(
                [
                    generate_prose(seed, rng.randrange(25)),
                    *shared,
                    generate_prose(-seed - 1, 12),
                ]
            )
        )
    texts += [" ".join(rng.choices("xy", k=300)) for _ in range(12)]
    rng.shuffle(texts)
    return {7 * index - 50: text for index, text in enumerate(texts)}


@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=200),
    st.integers(1, 60),
    st.integers(0, 24),
)
@settings(deadline=None)
def test_sort_suffixes_returns_order_and_common_prefix_lengths(
    symbols, depth, shallow_depth
):
    data = bytes(symbols * 2)
    suffixes = [data[start:].ljust(depth, b"\0")[:depth] for start in range(len(data))]
    result = sort_suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(data)), depth, shallow_depth
    )
    sorted_suffixes = [suffixes[index] for index in result.order]
    assert sorted(result.order) == list(range(len(data)))
    assert sorted_suffixes == sorted(suffixes)
    for previous, current, lcp in zip(
        sorted_suffixes, sorted_suffixes[1:], result.common[1:], strict=False
    ):
        assert previous[:lcp] == current[:lcp]
        assert lcp == depth or previous[lcp] != current[lcp]


@pytest.mark.parametrize(
    ("min_bytes", "group_limit"), [(400, 1024), (400, 8), (25, 16), (1, 64)]
)
def test_repeated_bytes_match_brute_force(spark, min_bytes, group_limit):
    texts = make_repetitive_texts()
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    actual = rows_by_id(
        repeated_bytes(documents(spark, texts, 12), min_bytes, group_limit)
    )
    assert actual.keys() == texts.keys()
    for doc_id, mask in brute_force.mark_repeated_tokens(
        encoded_texts, min_bytes, keep_first=False
    ).items():
        retained_bytes = bytes(
            byte
            for byte, removed in zip(encoded_texts[doc_id], mask, strict=True)
            if not removed
        )
        assert [tuple(span) for span in actual[doc_id].spans] == brute_force.runs(mask)
        assert (actual[doc_id].n_bytes, actual[doc_id].kept) == (
            len(mask),
            retained_bytes,
        )


@pytest.mark.parametrize(
    ("min_words", "group_limit"), [(20, 1024), (20, 8), (7, 16), (50, 8)]
)
def test_repeated_words_match_brute_force(spark, no_broadcast, min_words, group_limit):
    texts = make_repetitive_texts()
    words = {
        doc_id: tuple(brute_force.split_words(text)) for doc_id, text in texts.items()
    }
    actual = rows_by_id(
        repeated_words(documents(spark, texts, 12), min_words, group_limit)
    )
    assert actual.keys() == texts.keys()
    for doc_id, mask in brute_force.mark_repeated_tokens(
        words, min_words, keep_first=True
    ).items():
        retained_words = [
            word
            for word, removed in zip(words[doc_id], mask, strict=True)
            if not removed
        ]
        assert [tuple(span) for span in actual[doc_id].spans] == brute_force.runs(mask)
        assert (actual[doc_id].n_words, actual[doc_id].kept) == (
            len(mask),
            retained_words,
        )


@pytest.mark.parametrize("keep_first", [False, True])
def test_byte_removal_respects_utf8_character_boundaries(spark, keep_first):
    # The characters around the shared text differ, but their UTF-8 bytes adjacent to it match.
    docs_df = documents(spark, ["1é shared text €2", "3© shared text ₭4", None])
    deduplicated_df = remove_repeated_bytes(
        docs_df.selectExpr("*", "-1L AS n_chars"), 10, keep_first
    )
    expected_first = ("1é shared text €2", -1) if keep_first else ("12", 2)
    assert collect_by_key(deduplicated_df, "doc_id") == {
        0: expected_first,
        1: ("34", 2),
        2: (None, -1),
    }


def test_word_removal_preserves_first_occurrence_and_line_breaks(spark):
    docs_df = documents(spark, ["a b c d", " x\na  b\tc y\nz\n"])
    assert collect_by_key(remove_repeated_words(docs_df, 3), "doc_id") == {
        0: "a b c d",
        1: " x\ny\nz\n",
    }


def test_byte_removal_report_matches_brute_force(spark, small_dir, sample_texts):
    encoded_texts = {doc_id: text.encode() for doc_id, text in sample_texts.items()}
    words = {
        doc_id: tuple(brute_force.split_words(text))
        for doc_id, text in sample_texts.items()
    }
    passage_masks = brute_force.mark_repeated_tokens(words, 51, keep_first=True)
    expected = []
    for doc_id, mask in brute_force.mark_repeated_tokens(
        encoded_texts, 400, keep_first=False
    ).items():
        retained_bytes = bytes(
            byte
            for byte, removed in zip(encoded_texts[doc_id], mask, strict=True)
            if not removed
        )
        counts = len(mask), sum(mask), len(brute_force.runs(mask))
        expected.append(
            (
                doc_id,
                *counts,
                sha256(retained_bytes).hexdigest(),
                sum(passage_masks[doc_id]),
            )
        )
    assert_same_rows(
        queries.repeated_byte_removal(spark, small_dir).collect(), expected
    )


def test_byte_removal_report_counts_passages_below_removal_threshold(spark, tmp_path):
    # Synthetic passage: 51 numbers fit in under 200 bytes.
    passage, shorter_passage = (" ".join(map(str, range(count))) for count in (51, 50))
    texts = [f"a {passage} b", f"c {passage} d", f"e {shorter_passage} f", None]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.repeated_byte_removal(spark, str(tmp_path))
    actual = collect_by_key(
        report_df.select("doc_id", "n_removed", "n_passage_words"), "doc_id"
    )
    assert actual == {0: (0, 0), 1: (0, 51), 2: (0, 0), 3: (0, 0)}


def test_word_removal_report_matches_sql(spark, medium_dir):
    expected = run_sql(REPEATED_WORD_REMOVAL, Corpus(spark, medium_dir).documents)
    assert_same_rows(
        queries.repeated_word_removal(spark, medium_dir).collect(), expected
    )
