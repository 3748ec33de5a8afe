"""Predefined report queries, each applying one operator to the full corpus in a directory.

Reports return checksums instead of text and token IDs so that runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    to_json,
    zeroifnull,
)

from starcast.llm import bpe
from starcast.llm.corpus import Corpus, sanitized_text
from starcast.llm.decontamination import find_benchmark_overlaps
from starcast.llm.quality import QualityScorer
from starcast.llm.sharding import shard_documents
from starcast.llm.simhash import near_duplicate_groups
from starcast.llm.steps import materialize_and_clean_shuffles
from starcast.llm.substring_dedup import (
    PASSAGE_WORDS,
    count_repeated_words,
    repeated_words,
)
from starcast.llm.suffix_dedup import repeated_bytes
from starcast.llm.token_files import read_token_files, write_token_files
from starcast.llm.tokenizing import DocumentEncoder, resolve_tokenizer_file
from starcast.llm.toxicity import DEFAULT_THRESHOLD, flag_toxic
from starcast.storage.workspace import make_scratch_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    output_dir = output or make_scratch_dir(spark)
    tokenizer_file = resolve_tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    encoder = DocumentEncoder(spark, tokenizer_file, end_id, by_word=True)
    write_token_files(Corpus(spark, data_dir).documents, output_dir, encoder)
    tokenized_docs = read_token_files(spark, output_dir, packed=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality signals, filter decision and quality score."""
    verdicts = QualityScorer.hold(Corpus(spark, data_dir).documents).verdicts()
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return verdicts.select("doc_id", *signal_cols, "base_failed", "kept", "quality")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on an 80% split of the labels.

    ``predicted`` uses a global threshold, while ``flagged`` uses the per-language threshold.
    """
    corpus = Corpus(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    return flag_toxic(corpus.documents, corpus.labels.where(~held_out)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 400-byte substrings.

    A passage of over 50 short words can be under 400 bytes and escape removal. ``n_passage_words``
    therefore counts words in previously seen passages of over 50 words, regardless of byte length.
    """
    docs = Corpus(spark, data_dir).documents
    passage_counts = materialize_and_clean_shuffles(
        count_repeated_words(docs, PASSAGE_WORDS)
    )
    report = repeated_bytes(docs).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    n_passage_words = zeroifnull("n_repeated").alias("n_passage_words")
    return report.join(passage_counts, "doc_id", "left").select(
        *report.columns, n_passage_words
    )


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by word 20-grams seen earlier in the corpus."""
    return repeated_words(Corpus(spark, data_dir).documents).select(
        "doc_id",
        "n_words",
        (col("n_words") - size("kept")).alias("n_removed"),
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning token counts and checksums."""
    vocabulary = bpe.Vocabulary.load(resolve_tokenizer_file(BYTE_RANKS, tokenizer_dir))
    ids = col("ids")
    return bpe.encode(Corpus(spark, data_dir).documents, vocabulary).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(btrim(to_json(ids), lit("[]")), 256).alias("ids_sha256"),
        sha2(bpe.decode(ids, vocabulary), 256).alias("decoded_sha256"),
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 40
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by size in bytes."""
    checksum = crc32(sanitized_text().cast("binary"))
    docs = Corpus(spark, data_dir).documents.withColumn("text_crc32", checksum)
    return shard_documents(docs, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the overlapping word range."""
    corpus = Corpus(spark, data_dir)
    return find_benchmark_overlaps(corpus.documents, corpus.benchmark)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint, and its group of near duplicates."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    groups = near_duplicate_groups(Corpus(spark, data_dir).documents)
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")
