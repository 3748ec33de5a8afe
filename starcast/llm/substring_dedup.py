"""Word-level exact substring deduplication using fixed-block anchors.

Each document is split into non-overlapping blocks of half a window, and only these are indexed.
Every window contains a full block, so probing the index with every block-sized word n-gram finds
all duplicates. Each hit is then extended word by word in both directions, for all occurrences of
its block at once, and matching windows are merged into maximal duplicate spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    flatten,
    inline,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
)

from starcast.functions.values import let
from starcast.llm.arrays import factorize, expand_runs, rolling_hashes
from starcast.llm.corpus import apply_text_edits
from starcast.llm.expressions import words
from starcast.llm.repeats import (
    GROUP_LIMIT,
    DedupStrategy,
    complement_spans,
    find_repeated_spans,
    with_repeated_spans,
)
from starcast.llm.units import TokenizedTexts, split_words, hash_words

MIN_WORDS = 20
# Minimum number of words that counts as a passage, regardless of byte length.
PASSAGE_WORDS = 51

_BYTES_PER_WORD = 5


def repeated_words(
    docs: DataFrame, min_words: int = MIN_WORDS, group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """Deduplicate sequences of at least ``min_words`` words, keeping the first occurrence.

    Occurrences are ordered by ``doc_id``, then by word position. Words must match exactly, but
    whitespace between them is ignored. Returns ``doc_id``, ``n_words``, the ``kept`` words and
    the removed word ``spans``. Nothing is removed from null, empty or short texts, and rows that
    share a ``doc_id`` do not count as duplicates of each other.
    """

    def build_result(tokens: Column) -> Column:
        n_words = size(tokens).cast("long").alias("n_words")
        return array(
            struct(n_words, _remove_word_spans(tokens, col("spans")).alias("kept"))
        )

    docs_with_spans = with_repeated_spans(
        docs, _FixedBlockStrategy(min_words), group_limit
    )
    return docs_with_spans.select(
        "doc_id", inline(let(words(col("text")), build_result)), "spans"
    )


def count_repeated_words(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Count the words :func:`repeated_words` removes, as ``n_repeated`` per affected ``doc_id``."""
    n_repeated = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return find_repeated_spans(docs, _FixedBlockStrategy(min_words)).select(
        "doc_id", n_repeated.alias("n_repeated")
    )


def remove_repeated_words(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove the spans found by :func:`repeated_words`, preserving all documents and columns.

    Words are removed with their trailing whitespace, so the remaining text keeps its line breaks.
    """

    def remove_spans(text: Column, spans: Column) -> Column:
        words_with_whitespace = regexp_extract_all(text, lit(r"\s*+\S++\s*+"), 0)
        return array_join(
            let(
                words_with_whitespace, lambda tokens: _remove_word_spans(tokens, spans)
            ),
            "",
        )

    return apply_text_edits(
        docs, find_repeated_spans(docs, _FixedBlockStrategy(min_words)), remove_spans
    )


@dataclass(frozen=True)
class _FixedBlockStrategy(DedupStrategy):
    window: int
    keep_first: bool = True

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("a repeat must have at least one word")

    @property
    def anchor(self) -> int:
        return (self.window + 1) // 2

    @property
    def entries_per_byte(self) -> float:
        return 1 / (_BYTES_PER_WORD * self.anchor)

    def split(self, column: pa.Array) -> TokenizedTexts:
        return split_words(column)

    def probes(
        self, tokens: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text_idx, word_idx = expand_runs(
            np.maximum(np.diff(tokens.offsets) - self.anchor + 1, 0)
        )
        positions = tokens.offsets[text_idx] + word_idx
        hashes = rolling_hashes(hash_words(tokens), self.anchor)
        return positions, hashes[positions], word_idx % self.anchor == 0

    def classes(
        self, segments: TokenizedTexts, anchors: np.ndarray
    ) -> Iterator[np.ndarray]:
        word_ids = factorize(segments.to_arrow())

        def extend_matches(offsets: range) -> list[np.ndarray]:
            """Return class IDs per match length. Hits share an ID while all their words match."""
            class_ids = [np.zeros(len(anchors), np.int64)]
            for offset in offsets:
                next_words = word_ids.take(anchors + offset, mode="clip")
                class_ids.append(factorize(class_ids[-1] * len(segments) + next_words))
            return class_ids

        right_classes = extend_matches(range(self.window))
        left_classes = extend_matches(range(-1, -self.reach, -1))
        for lookback, left_ids in enumerate(left_classes):
            yield left_ids * len(anchors) + right_classes[self.window - lookback]


def _remove_word_spans(tokens: Column, spans: Column) -> Column:
    def slice_words(gap: Column) -> Column:
        return F.slice(tokens, gap["start"] + 1, gap["end"] - gap["start"])

    return flatten(transform(complement_spans(spans, size(tokens)), slice_words))
