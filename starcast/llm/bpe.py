"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Merging is a fold over a word's bytes that repeatedly merges the lowest-ranked pair of adjacent
tokens, with the ranks embedded in the query plan as a literal. It runs once per distinct word in a
task. Three steps are pipelined within that task, so there is no shuffle:

1. Python pre-tokenizes a batch of texts, assigns each word an index and lists the uncached words.
2. Spark applies the merges to these new words.
3. Python caches their token ids and assembles each text's ids from its word indices.
"""

from __future__ import annotations

import base64
import heapq
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_remove,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    concat,
    crc32,
    get,
    length,
    lit,
    map_from_arrays,
    raise_error,
    shiftleft,
    shiftright,
    substring,
    transform,
    when,
)

from starcast.functions.values import let
from starcast.llm.arrays import concat_lists, to_list_array
from starcast.llm.corpus import prepare_texts
from starcast.llm.expressions import concat_bytes, array_literal
from starcast.llm.tasks import Batches, Columns, rebatch_by_text_size, map_partitions
from starcast.llm.units import split_before_spaces
from starcast.llm.word_memo import WordCache
from starcast.storage.sizing import estimate_size_bytes

# Standard byte-level pre-tokenization pattern: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Each task caches the first words it sees, up to roughly this memory limit.
WORD_CACHE_BYTES = 32 * 1024 * 1024
# The fold uses one bit per byte of a word. Longer words are split into tokens beforehand.
MAX_WORD_BYTES = 42

# A task runs two Python workers, each using about 20 times a batch's text size in memory.
_BATCH_BYTES = 3 * 1024 * 1024
# Smaller input splits are coalesced, since every task has to re-encode the common words.
_INPUT_BYTES_PER_TASK = 64 * 1024 * 1024
# A merge candidate packs a rank followed by a span bitmask: one bit per byte, plus one for padding.
_SPAN_BITS = MAX_WORD_BYTES + 1
_SPAN_MASK = 2**_SPAN_BITS - 1
_UNRANKED = 2**63 - 1 - _SPAN_MASK
# Prepended to each word. This byte never occurs in UTF-8, so nothing merges with it.
_PADDING = b"\xff"
_INDEXED_WORDS_SCHEMA = (
    "known int, new_words array<binary>, doc_ids array<long>, numbers array<array<int>>"
)


@dataclass(frozen=True)
class Vocabulary:
    """A mapping of token bytes to ranks, which are also token ids. Every single byte is a token."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if not all(bytes([byte]) in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must rank all 256 bytes")
        if max(self.ranks.values()) << _SPAN_BITS >= _UNRANKED:
            raise ValueError(f"ranks must be below {_UNRANKED >> _SPAN_BITS}")

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, memo_bytes: int = WORD_CACHE_BYTES
) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and token ``ids``, with no special tokens.

    Each match of the vocabulary's pattern is encoded independently, and rank ties merge leftmost
    first. Null or empty text yields no ids. Duplicate rows each get an output row.
    """
    sc = docs.sparkSession.sparkContext
    texts_df = prepare_texts(docs)
    num_tasks = max(
        sc.defaultParallelism, estimate_size_bytes(texts_df) // _INPUT_BYTES_PER_TASK
    )
    index_words = partial(_index_words, sc.broadcast(vocabulary), memo_bytes)
    indexed_df = map_partitions(
        texts_df.coalesce(min(num_tasks, 2**31 - 1)), index_words, _INDEXED_WORDS_SCHEMA
    )
    encoded_df = indexed_df.withColumn(
        "new_ids", _encode_words(col("new_words"), vocabulary)
    )
    return map_partitions(
        encoded_df.drop("new_words"), _assemble_token_ids, "doc_id long, ids array<int>"
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Null returns null; an unknown id raises an error."""
    tokens_by_rank = {
        rank: _encode_base64(token) for token, rank in vocabulary.ranks.items()
    }
    binary_tokens = array_literal(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
        "array<binary>",
    )
    # Cast once here so that concat_bytes does not have to cast every token.
    tokens = binary_tokens.cast("array<string>")
    unknown_id_error = raise_error("a token id is not in the vocabulary")
    return concat_bytes(
        transform(
            token_ids,
            lambda token_id: coalesce(get(tokens, token_id), unknown_id_error),
        )
    )


def _encode_words(words: Column, vocabulary: Vocabulary) -> Column:
    """Encode each word as token ids. Ranks are bucketed by CRC, as Spark map lookups are linear."""
    buckets: list[list[dict]] = [[] for _ in range(len(vocabulary.ranks) // 2)]
    for token, rank in vocabulary.ranks.items():
        if _PADDING not in token:
            buckets[zlib.crc32(token) % len(buckets)].append(
                {"p": _encode_base64(token), "r": rank}
            )
    buckets_literal = array_literal(buckets, "array<array<struct<p: binary, r: long>>>")

    def build_rank_map(bucket: Column) -> Column:
        shifted_ranks = transform(bucket["r"], lambda rank: shiftleft(rank, _SPAN_BITS))
        return map_from_arrays(bucket["p"], shifted_ranks)

    def encode_with_ranks(rank_maps: Column) -> Column:
        def rank_of(token: Column) -> Column:
            return rank_maps[crc32(token) % len(buckets)][token]

        def encode_word(word: Column) -> Column:
            merged_ids = let(
                concat(lit(_PADDING), word), partial(_fold_merges, rank_of)
            )
            return when(rank_of(word).isNull(), merged_ids).otherwise(
                array(_rank_to_token_id(rank_of(word)))
            )

        return transform(words, encode_word)

    return let(transform(buckets_literal, build_rank_map), encode_with_ranks)


def _fold_merges(rank_of: Callable[[Column], Column], padded: Column) -> Column:
    """Apply BPE merges to one word and return its token ids.

    The accumulator holds one candidate per token, for merging it with the previous token. Each
    packs the merge's rank and a bitmask of the bytes it spans, so the minimum is the next merge,
    leftmost on ties. Applying it extends the two overlapping candidates and leaves the rest as is.
    """

    def get_span_rank(span: Column) -> Column:
        first_byte = bit_count(span.bitwiseXOR(span - 1))
        return let(substring(padded, first_byte, bit_count(span)), rank_of)

    def make_candidate(span: Column) -> Column:
        return coalesce(get_span_rank(span), lit(_UNRANKED)).bitwiseOR(span)

    def merge_best(candidates: Column, _: Column) -> Column:
        def merge(best: Column, span: Column) -> Column:
            def extend_if_overlapping(candidate: Column) -> Column:
                extended = let(
                    candidate.bitwiseOR(span).bitwiseAND(_SPAN_MASK), make_candidate
                )
                return when(candidate.bitwiseAND(span) == 0, candidate).otherwise(
                    extended
                )

            return transform(array_remove(candidates, best), extend_if_overlapping)

        def merge_if_ranked(best: Column) -> Column:
            merged = let(best.bitwiseAND(_SPAN_MASK), partial(merge, best))
            return when(best < _UNRANKED, merged).otherwise(candidates)

        return let(array_min(candidates), merge_if_ranked)

    def to_token_ids(candidates: Column) -> Column:
        def get_token_id(candidate: Column, index: Column) -> Column:
            exclude_previous = bitwise_not(coalesce(get(candidates, index - 1), lit(1)))
            return _rank_to_token_id(
                let(
                    candidate.bitwiseAND(exclude_previous).bitwiseAND(_SPAN_MASK),
                    get_span_rank,
                )
            )

        return transform(candidates, get_token_id)

    all_pair_spans = array_literal(
        [0b11 << offset for offset in range(MAX_WORD_BYTES)], "array<bigint>"
    )
    pair_spans = F.slice(all_pair_spans, 1, length(padded) - 1)
    return aggregate(
        pair_spans, transform(pair_spans, make_candidate), merge_best, to_token_ids
    )


def _rank_to_token_id(shifted_rank: Column) -> Column:
    return shiftright(shifted_rank, _SPAN_BITS).cast("int")


def _index_words(
    shared: Broadcast, memo_bytes: int, batches: Batches
) -> Iterator[Columns]:
    """Yield one row per batch. Indices refer to the ``known`` cached words, then the new words."""
    cache = WordCache(memo_bytes)
    for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
        words, sequences = _pretokenize(batch["text"], shared.value)
        num_cached = len(cache)
        word_indices, new_words = cache.number(words)
        reindexed = to_list_array(
            sequences.offsets, word_indices.take(sequences.values)
        )
        columns = new_words, batch["doc_id"], reindexed
        yield [num_cached], *(
            to_list_array([0, len(column)], column) for column in columns
        )


def _assemble_token_ids(batches: Batches) -> Iterator[Columns]:
    ids_by_word = pa.array([], pa.list_(pa.int32()))
    for batch in batches:
        for num_cached, doc_ids, word_indices, new_ids in zip(
            *batch.columns, strict=True
        ):
            new_entries = new_ids.values.cast(ids_by_word.type)
            ids_by_word = pa.concat_arrays(
                [ids_by_word[: num_cached.as_py()], new_entries]
            )
            yield doc_ids.values, concat_lists(ids_by_word, word_indices.values)


def _pretokenize(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.Array, pa.ListArray]:
    """Split texts into words, returning the words and each text's sequence of word indices.

    No match of the default pattern crosses the start of a space-prefixed word, so texts can be
    split there cheaply and the regex run once per distinct chunk.
    """
    if vocabulary.pattern == SPLIT_PATTERN:
        segments = split_before_spaces(texts)
        chunks = segments.to_arrow().cast(pa.large_string()).dictionary_encode()
        offsets = segments.offsets
    else:
        chunks = texts.dictionary_encode()
        offsets = np.arange(len(texts) + 1)
    find_words = regex.compile(vocabulary.pattern).findall
    words = []
    word_offsets = [0]
    long_chunk_mask = pc.binary_length(chunks.dictionary).to_numpy() > MAX_WORD_BYTES
    for chunk, is_long in zip(
        np.asarray(chunks.dictionary), long_chunk_mask.tolist(), strict=True
    ):
        chunk_words = find_words(chunk)
        if is_long:
            chunk_words = chain(
                *(
                    _split_long_word(word.encode(), vocabulary.ranks)
                    for word in chunk_words
                )
            )
        words += chunk_words
        word_offsets.append(len(words))
    word_indices = to_list_array(word_offsets, np.arange(len(words), dtype=np.int32))
    return pa.array(words, pa.binary()), concat_lists(
        word_indices, to_list_array(offsets, chunks.indices)
    )


def _split_long_word(word: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Apply the same merges as the fold, using a heap. Spark then only looks up each token."""
    if len(word) <= MAX_WORD_BYTES or word in ranks:
        return [word]
    end_by_start = dict(enumerate(range(1, len(word) + 1)))
    start_by_end = {end: start for start, end in end_by_start.items()}
    merge_heap: list[tuple[int, int, int]] = []

    def push_candidate(boundary: int) -> None:
        if boundary in start_by_end and boundary in end_by_start:
            start = start_by_end[boundary]
            end = end_by_start[boundary]
            if (rank := ranks.get(word[start:end])) is not None:
                heapq.heappush(merge_heap, (rank, start, end))

    for boundary in range(1, len(word)):
        push_candidate(boundary)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        if end_by_start.get(boundary := end_by_start.get(start)) == end:
            del end_by_start[boundary], start_by_end[boundary]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [word[start:end] for start, end in end_by_start.items()]


def _encode_base64(token: bytes) -> str:
    return base64.b64encode(token).decode()
