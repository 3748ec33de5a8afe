"""Tests that BPE encoding matches tiktoken and round-trips through decoding."""

import random
from hashlib import sha256

import pytest
import tiktoken
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from starcast.llm import bpe, queries
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import assert_same_rows, collect_by_key, get_physical_plan


def test_edge_cases_match_tiktoken_and_round_trip(
    spark, configure, vocabulary, tiktoken_encode
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    rng = random.Random(0)
    characters = [
        chr(code) for code in [*range(0x250), *range(0x2000, 0x2070), 0x3000, 0x4E2D]
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 42,
        "a" * 43,
        "a" * 20_001,
        " " * 999 + "x",
        generate_prose(0, 90_000),
    ]
    texts.append("".join(rng.choices("etaoinshré", k=30_000)))
    texts += ["".join(rng.choices(characters, k=80)) for _ in range(100)]
    texts += [
        "".join(rng.choices("   \n\t\xa0\u2003\u3000’'sa1.", k=20)) for _ in range(200)
    ]
    encoded = bpe.encode(documents(spark, texts, 2), vocabulary, memo_bytes=3000)
    round_tripped = encoded.withColumn("decoded", bpe.decode(col("ids"), vocabulary))
    expected = {
        i: (tiktoken_encode(text), (text or "").encode())
        for i, text in enumerate(texts)
    }
    assert collect_by_key(round_tripped, "doc_id") == expected


def test_shuffled_merge_ranks_match_tiktoken(spark):
    rng = random.Random(0)
    merges = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(40)}
    )
    rng.shuffle(merges)
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([b]) for b in range(256)), *merges])
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    texts = ["".join(rng.choices("ab", k=length)) for length in range(1, 200)]
    encoded = bpe.encode(documents(spark, texts), bpe.Vocabulary(ranks, ".+"))
    assert collect_by_key(encoded, "doc_id") == dict(
        enumerate(map(encoding.encode_ordinary, texts))
    )


def test_decode_preserves_partial_utf8_and_rejects_unknown_ids(spark, vocabulary):
    def decode_ids(ids):
        return spark.range(1).select(bpe.decode(lit(ids), vocabulary)).first()[0]

    assert (
        decode_ids([vocabulary.ranks[b"\xe2"], vocabulary.ranks[b"\xff"]])
        == b"\xe2\xff"
    )
    with pytest.raises(PySparkException, match="not in the vocabulary"):
        decode_ids([5, 60_000])


def test_vocabulary_requires_rank_for_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_encode_does_not_shuffle(spark, vocabulary):
    docs = spark.range(3).selectExpr("id AS doc_id", "'some words' AS text")
    assert "Exchange" not in get_physical_plan(bpe.encode(docs, vocabulary))


def test_round_trip_report_matches_tiktoken(
    spark, small_dir, sample_texts, tiktoken_encode
):
    expected = []
    for doc_id, text in sample_texts.items():
        ids = tiktoken_encode(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, small_dir).collect(), expected)
