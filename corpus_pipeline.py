"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the Spark session, the output of the previous stage, and the data directory.
All stages but the last preserve the input schema. Null texts fail the quality rules, rows
without a ``doc_id`` are dropped, and the near-duplicate stage also deduplicates identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from starcast.llm import bpe
from starcast.llm.corpus import Corpus
from starcast.llm.decontamination import drop_contaminated
from starcast.llm.quality import drop_low_quality
from starcast.llm.queries import BYTE_RANKS
from starcast.llm.simhash import drop_near_duplicates
from starcast.llm.steps import materialize_and_clean_shuffles
from starcast.llm.substring_dedup import PASSAGE_WORDS, remove_repeated_words
from starcast.llm.suffix_dedup import remove_repeated_bytes
from starcast.llm.tokenizing import resolve_tokenizer_file


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty documents."""
    return drop_low_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, once. Blank texts are a group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated passages of at least 400 bytes, keeping rows that become empty.

    A passage of over 50 short words can fall below that threshold. Such passages are
    deduplicated by keeping only the first occurrence.
    """
    return remove_repeated_words(
        materialize_and_clean_shuffles(remove_repeated_bytes(docs)), PASSAGE_WORDS
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as token ``ids`` and checksum the decoded text. Null texts have no ids."""
    vocabulary = bpe.Vocabulary.load(resolve_tokenizer_file(BYTE_RANKS))
    return bpe.encode(docs, vocabulary).withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "decoded_sha256": sha2(bpe.decode(col("ids"), vocabulary), 256),
        }
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffles(stage(spark, docs, sf_dir))
    return docs
