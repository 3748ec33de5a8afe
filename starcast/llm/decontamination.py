"""Benchmark contamination detection using spaced seeds, tolerant of word substitutions.

A spaced seed hashes the words at the 1 positions of a fixed mask and ignores the 0 positions
(Ma, Tromp and Li, 2002). Documents are joined to the benchmark on seed hash, and each hit is
verified by comparing the surrounding words. Words are lowercased and stripped of ASCII
punctuation. Alignment is ungapped: segments between insertions or deletions match independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from starcast.llm.arrays import (
    GOLDEN,
    bounded_slices,
    expand_runs,
    find_in_sorted,
    mix64,
    run_offsets,
)
from starcast.llm.corpus import prepare_texts, sanitized_text, exclude_documents
from starcast.llm.steps import materialize_and_clean_shuffles
from starcast.llm.tasks import Columns, map_texts
from starcast.llm.units import split_terms, hash_words
from starcast.operators.tables import union_by_name

# Bytes of benchmark text to index and broadcast per block. The index is about 10x this size.
BLOCK_BYTES = 16 * 1024 * 1024

_OVERLAPS_SCHEMA = (
    "doc_id long, item_id long, first_word long, end_word long, substitutions int"
)
_HIT_BATCH_SIZE = 50_000
_FILTER_BITS = 22
# Padding sentinels for items and documents. They differ so that padding never matches.
_BEYOND_ITEM, _BEYOND_DOCUMENT = 0, 1


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria, with seed masks guaranteed to detect every qualifying overlap.

    A document contains an item if ``span`` consecutive aligned words have at most ``substitutions``
    mismatches. Items shorter than the required number of matching words must match in full. Items
    with fewer than ``min_item_words`` words are skipped because they would match by chance.
    """

    span: int = 16
    substitutions: int = 3
    min_item_words: int = 8
    masks: tuple[str, ...] = ("1110111", "110100000111")

    def __post_init__(self) -> None:
        replacements = combinations(range(self.span), self.substitutions)
        match_patterns = [
            set(range(self.span)).difference(replaced) for replaced in replacements
        ]
        if not all(
            map(self._is_hit, [*match_patterns, set(range(self.min_item_words))])
        ):
            raise ValueError(
                "these masks would miss some of the overlaps that the rule describes"
            )

    @property
    def seeds(self) -> list[list[int]]:
        """The word offsets hashed by each mask, relative to its first set bit."""
        return [
            [i for i, bit in enumerate(mask.strip("0")) if bit == "1"]
            for mask in self.masks
        ]

    def _is_hit(self, matched: set[int]) -> bool:
        return any(
            {pos + i for i in seed} <= matched for seed in self.seeds for pos in matched
        )


DEFAULT_RULE = OverlapRule()


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = DEFAULT_RULE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document that contains an item of ``benchmark`` (``item_id``, ``text``).

    ``item_id`` is the smallest matching item ID, or null if no matching item has one. All overlaps
    fall in the zero-based word range [``first_word``, ``end_word``). ``substitutions`` is the
    minimum substitution count across overlaps. Null and empty texts never match, and duplicate
    documents or items produce no extra rows.

    Uses a map-side hash join, so document text is not shuffled. A benchmark larger than
    ``block_bytes`` is split into blocks, with one pass over the documents per block.
    """
    items = benchmark.groupBy(sanitized_text().alias("text")).agg(
        F.min(col("item_id").cast("long")).alias("item_id")
    )
    total_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    item_block = pmod(xxhash64("text"), lit(n_blocks))
    overlaps = (
        _search_benchmark_block(docs, items.where(item_block == block), rule)
        for block in range(n_blocks)
    )
    return (
        union_by_name(overlaps)
        .groupBy("doc_id")
        .agg(
            F.min("item_id").alias("item_id"),
            F.min("first_word").alias("first_word"),
            F.max("end_word").alias("end_word"),
            F.min("substitutions").alias("substitutions"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Drop documents that contain an item of ``benchmark``, preserving all columns."""
    return exclude_documents(docs, find_benchmark_overlaps(docs, benchmark, rule))


def _search_benchmark_block(
    docs: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    index = docs.sparkSession.sparkContext.broadcast(_SeedIndex(items.toArrow(), rule))
    try:
        return materialize_and_clean_shuffles(
            map_texts(
                prepare_texts(docs),
                lambda batch: index.value.search(batch),
                _OVERLAPS_SCHEMA,
            )
        )
    finally:
        index.destroy()


class _PaddedWordHashes:
    """Concatenated word hashes, with ``padding`` sentinels before, between and after the texts."""

    def __init__(self, texts: pa.Array, padding: int, pad_value: int) -> None:
        terms = split_terms(texts)
        self.hashes = np.insert(
            hash_words(terms), np.repeat(terms.offsets, padding), pad_value
        )
        self.starts = terms.offsets[:-1] + padding * np.arange(1, len(texts) + 1)
        self.lengths = np.diff(terms.offsets)
        self._margin = padding

    def seed_hashes(self, seed: list[int]) -> np.ndarray:
        """Hash the words selected by ``seed`` at every start position."""
        n_positions = len(self.hashes) - seed[-1]
        hashes = np.zeros(n_positions, np.uint64)
        for offset in seed:
            hashes += self.hashes[offset : offset + n_positions]
            hashes *= GOLDEN
        return hashes

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1

    def around(self, positions: np.ndarray) -> np.ndarray:
        """Return the word hashes within ``_margin - 1`` words of each position."""
        radius = self._margin - 1
        return sliding_window_view(self.hashes, 2 * radius + 1)[positions - radius]


class _SeedTable:
    """Lookup table from seed hash to benchmark positions for a single mask."""

    def __init__(
        self, items: _PaddedWordHashes, seed: list[int], min_item_words: int
    ) -> None:
        seed_counts = np.maximum(items.lengths - seed[-1], 0) * (
            items.lengths >= min_item_words
        )
        item_idx, word_idx = expand_runs(seed_counts)
        positions = items.starts[item_idx] + word_idx
        hashes = items.seed_hashes(seed)[positions]
        order = np.argsort(hashes)
        self._seed = seed
        self._places = positions[order]
        self._offsets = run_offsets(hashes[order])
        self._hashes = hashes[order][self._offsets[:-1]]
        self._maybe_present = np.zeros(2**_FILTER_BITS, bool)
        self._maybe_present[self._slots(hashes)] = True

    def join(
        self, documents: _PaddedWordHashes
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of document and benchmark positions with equal seed hashes."""
        hashes = documents.seed_hashes(self._seed)
        candidates = np.flatnonzero(self._maybe_present[self._slots(hashes)])
        found, entries = find_in_sorted(self._hashes, hashes[candidates])
        positions = candidates[found]
        starts = self._offsets[entries]
        match_counts = self._offsets[entries + 1] - starts
        for batch in bounded_slices(match_counts, _HIT_BATCH_SIZE):
            hit_idx, match_idx = expand_runs(match_counts[batch])
            yield positions[batch][hit_idx], self._places[
                starts[batch][hit_idx] + match_idx
            ]

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return (mix64(hashes) >> (64 - _FILTER_BITS)).view(np.int64)


class _SeedIndex:
    """Spaced-seed index over one block of the benchmark."""

    def __init__(self, items: pa.Table, rule: OverlapRule) -> None:
        items = items.sort_by("item_id")
        self._rule = rule
        self._item_ids = items["item_id"].combine_chunks()
        self._items = _PaddedWordHashes(
            items["text"].combine_chunks(), rule.span, _BEYOND_ITEM
        )
        self._tables = [
            _SeedTable(self._items, seed, rule.min_item_words) for seed in rule.seeds
        ]

    def search(self, batch: pa.RecordBatch) -> Columns:
        """Return the ``_OVERLAPS_SCHEMA`` columns, with one row per contaminated document."""
        documents = _PaddedWordHashes(batch["text"], self._rule.span, _BEYOND_DOCUMENT)
        no_match = np.iinfo(np.int64).max
        min_stats = np.full((len(batch), 4), no_match)
        for table in self._tables:
            for doc_positions, item_positions in table.join(documents):
                hit_idx, start, end, substitutions = self._verify(
                    documents.around(doc_positions), item_positions
                )
                doc_idx = documents.text_of(doc_positions[hit_idx])
                word_idx = doc_positions[hit_idx] - documents.starts[doc_idx]
                item_idx = self._items.text_of(item_positions[hit_idx])
                stats = np.column_stack(
                    [item_idx, word_idx + start, -(word_idx + end), substitutions]
                )
                np.minimum.at(min_stats, doc_idx, stats)
        matched_rows = np.flatnonzero(min_stats[:, 0] != no_match)
        item_idx, start, negated_end, substitutions = min_stats[matched_rows].T
        return (
            batch["doc_id"].take(matched_rows),
            self._item_ids.take(item_idx),
            start,
            -negated_end,
            substitutions,
        )

    def _verify(
        self, doc_context: np.ndarray, item_positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find the windows around seed hits that satisfy the overlap rule.

        For each window, return the hit index, the match's start and exclusive end offsets
        relative to the hit, and the number of mismatched words in that range.
        """
        span = self._rule.span
        item_lengths = self._items.lengths[self._items.text_of(item_positions)]
        min_matches = np.minimum(item_lengths, span - self._rule.substitutions)
        windows = sliding_window_view(
            doc_context == self._items.around(item_positions), span, axis=1
        )
        hit_idx, shift = np.nonzero(windows.sum(axis=2) >= min_matches[:, None])
        match_mask = windows[hit_idx, shift]
        start = match_mask.argmax(axis=1)
        end = span - match_mask[:, ::-1].argmax(axis=1)
        window_start = shift - (span - 1)
        return (
            hit_idx,
            window_start + start,
            window_start + end,
            end - start - match_mask.sum(axis=1),
        )
