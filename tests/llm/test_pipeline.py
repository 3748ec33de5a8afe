"""Tests that every pipeline stage is applied and clean documents pass through unchanged."""

from hashlib import sha256

import corpus_pipeline
from starcast.llm import corpus
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose
from tests.support import assert_same_rows, write_parquet


def write_corpus(path, documents, benchmark):
    schema = f"{corpus.DOCUMENTS_SCHEMA}, ids string, spans string"
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in documents]
    write_parquet(path / "documents.parquet", rows, schema)
    write_parquet(path / "benchmark.parquet", benchmark, corpus.BENCHMARK_SCHEMA)
    return str(path)


def test_removes_duplicate_contaminated_and_low_quality_text(
    spark, tmp_path, tiktoken_encode
):
    original = generate_prose("original", 3000)
    passage = generate_prose("passage", 90)
    item = generate_prose("item", 30)
    clean = generate_prose("clean", 200)
    prefix = generate_prose("before", 150)
    suffix = generate_prose("after", 150)
    documents = [
        *[(1, clean)] * 2,
        (2, original),
        (3, original),
        (4, f"{original} more"),
        (5, f"{prefix} {passage}"),
        (6, f"{passage}\n{suffix}"),
        (7, f"{generate_prose('leak', 100)} {item}"),
        (8, generate_prose("junk", 100).replace(" ", "### ")),
        (None, generate_prose("nameless", 100)),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    encoded = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents, [(1, item), (2, None)])
    )
    retained_docs = [(1, clean), (2, original), (5, f"{prefix} "), (6, f"\n{suffix}")]
    expected = [
        (
            doc_id,
            ids := tiktoken_encode(text),
            len(ids),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in retained_docs
    ]
    assert_same_rows(encoded.collect(), expected)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    encoded = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert encoded.columns == ["doc_id", "ids", "n_tokens", "decoded_sha256"]
    assert encoded.isEmpty()


def test_deduplicates_passages_over_fifty_words_regardless_of_byte_length(spark):
    over_limit, at_limit = (
        " ".join(f"{w}{n}" for n in range(size)) for w, size in (("a", 51), ("b", 50))
    )
    assert len(over_limit.encode()) < 400
    texts = [
        f"one {over_limit} two",
        f"three {over_limit} four",
        f"five {at_limit} six",
        f"seven {at_limit} eight",
    ]
    cleaned = corpus_pipeline.cut_repeated_passages(
        spark, support.documents(spark, texts), ""
    )
    assert_same_rows(cleaned.collect(), enumerate([texts[0], "three four", *texts[2:]]))
