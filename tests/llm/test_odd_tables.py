"""Tests that all operators handle empty tables, nulls, duplicates and column name collisions."""

import pytest

from starcast.catalog import collect_queries
from starcast.llm import corpus, queries
from starcast.llm.corpus import Corpus
from starcast.llm.decontamination import drop_contaminated
from starcast.llm.quality import drop_low_quality
from starcast.llm.simhash import drop_near_duplicates
from starcast.llm.substring_dedup import remove_repeated_words
from starcast.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose
from tests.support import write_parquet

REPORT_QUERIES = collect_queries(queries)
CLEANERS = {
    "quality": lambda tables: drop_low_quality(tables.documents),
    "near duplicates": lambda tables: drop_near_duplicates(tables.documents),
    "repeated bytes": lambda tables: remove_repeated_bytes(tables.documents),
    "repeated words": lambda tables: remove_repeated_words(tables.documents),
    "benchmark": lambda tables: drop_contaminated(tables.documents, tables.benchmark),
}
CONFLICTING_COLUMNS = """
    key _key range size shard slot spans Edit edited_id rejected_id kept votes score toxic group
    fingerprint component_id item_id words ids start count place a.b
""".split()
DUPLICATE_DOC = (-7, generate_prose("repeated", 120), "en", "web", 3)
CONTAMINATED_DOC = (2**62, generate_prose("item", 20), None, None, None)
ROWS = [
    *((doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    *[DUPLICATE_DOC] * 3,
    CONTAMINATED_DOC,
]


def write_corpus(path, documents=(), labels=(), benchmark=()):
    schema = ", ".join(
        [corpus.DOCUMENTS_SCHEMA, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]
    )
    write_parquet(
        path / "documents.parquet",
        [(*row, *CONFLICTING_COLUMNS) for row in documents],
        schema,
    )
    write_parquet(
        path / "labels.parquet",
        labels,
        f"{corpus.LABELS_SCHEMA}, text string, size int",
    )
    write_parquet(
        path / "benchmark.parquet", benchmark, f"{corpus.BENCHMARK_SCHEMA}, doc_id long"
    )
    return str(path)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[*ROWS, (None, DUPLICATE_DOC[1], "en", "web", 0), (None,) * 5],
        labels=[
            {"doc_id": 0, "toxic": 1},
            *[{"doc_id": -7, "toxic": 0}] * 2,
            {"doc_id": 3},
            {},
        ],
        benchmark=[
            *[{"item_id": 1, "text": CONTAMINATED_DOC[1]}] * 2,
            {"item_id": 2},
            {},
        ],
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_report_has_one_row_per_input_row_with_id(
    spark, odd_corpus, empty_corpus, name
):
    report, empty_report = (
        REPORT_QUERIES[name](spark, path) for path in (odd_corpus, empty_corpus)
    )
    expected = [CONTAMINATED_DOC] if name == "contaminated_documents" else ROWS
    assert sorted(row.doc_id for row in report.collect()) == sorted(
        row[0] for row in expected
    )
    assert empty_report.collect() == [] and empty_report.dtypes == report.dtypes


@pytest.mark.parametrize("name", CLEANERS)
def test_cleaner_preserves_schema_and_handles_duplicate_rows(
    spark, odd_corpus, empty_corpus, name
):
    tables = Corpus(spark, odd_corpus)
    cleaned = CLEANERS[name](tables)
    rows = cleaned.collect()
    assert cleaned.dtypes == tables.documents.dtypes
    assert rows.count((*DUPLICATE_DOC, *CONFLICTING_COLUMNS)) == (
        1 if name == "near duplicates" else 3
    )
    assert None not in [row.doc_id for row in rows]
    assert CLEANERS[name](Corpus(spark, empty_corpus)).collect() == []


def test_replaces_invalid_utf8_bytes(spark):
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert corpus.prepare_texts(docs).collect() == [(1, "a�b")]
