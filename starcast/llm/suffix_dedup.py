"""Byte-level exact deduplication of long substrings using sparse suffix arrays.

Only suffixes that start at minimizers are sorted. A window's minimizer is the position of its
lowest-hash substring (Roberts et al., 2004), so identical windows have it at the same offset. One
suffix array sorts the text after these anchors, and another sorts the reversed text before them.
Two windows are equal if and only if their anchors share a long enough prefix in both arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, substring, transform, when

from starcast.functions.values import let
from starcast.llm.arrays import rolling_hashes
from starcast.llm.corpus import apply_text_edits
from starcast.llm.deep_shallow import sort_suffixes
from starcast.llm.expressions import concat_bytes
from starcast.llm.repeats import (
    GROUP_LIMIT,
    DedupStrategy,
    complement_spans,
    find_repeated_spans,
    with_repeated_spans,
)
from starcast.llm.units import TokenizedTexts, split_bytes

MIN_BYTES = 400


def repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """Return each document's bytes with duplicate substrings of at least ``min_bytes`` removed.

    All occurrences are removed, including the first, even if they overlap or are in the same
    document. Matches never cross document boundaries. The result has ``doc_id``, ``n_bytes``, the
    removed ``spans`` and the ``kept`` bytes, which may start or end mid-character. Nothing is
    removed from null, empty or short texts, and rows that share a ``doc_id`` do not count as
    duplicates of each other.
    """
    content = col("text").cast("binary")
    return with_repeated_spans(
        docs, _SuffixArrayStrategy(min_bytes), group_limit
    ).select(
        "doc_id",
        length(content).cast("long").alias("n_bytes"),
        "spans",
        let(
            content,
            lambda data: _remove_byte_spans(data, col("spans"), whole_characters=False),
        ).alias("kept"),
    )


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, keep_first: bool = False
) -> DataFrame:
    """Remove the spans found by :func:`repeated_bytes`, preserving all documents and columns.

    A UTF-8 character is removed entirely if any of its bytes is in a span. With ``keep_first``,
    the occurrence with the smallest ``doc_id`` and offset is kept.
    """

    def remove_spans(text: Column, spans: Column) -> Column:
        remaining_bytes = let(
            text.cast("binary"),
            lambda data: _remove_byte_spans(data, spans, whole_characters=True),
        )
        return remaining_bytes.cast("string")

    return apply_text_edits(
        docs,
        find_repeated_spans(docs, _SuffixArrayStrategy(min_bytes, keep_first)),
        remove_spans,
    )


@dataclass(frozen=True)
class _SuffixArrayStrategy(DedupStrategy):
    window: int
    keep_first: bool = False

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("a repeat must have at least one byte")

    @property
    def anchor(self) -> int:
        return self.window * 3 // 8 + 1

    @property
    def entries_per_byte(self) -> float:
        return 2 / (self.reach + 1)

    def split(self, column: pa.Array) -> TokenizedTexts:
        return split_bytes(column)

    def probes(
        self, tokens: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = rolling_hashes(tokens.data, self.anchor)
        minimizers = self.runs(tokens, tokens.bounds[:-1], hashes).anchors
        return minimizers, hashes[minimizers], np.ones(len(minimizers), bool)

    def classes(
        self, segments: TokenizedTexts, anchors: np.ndarray
    ) -> Iterator[np.ndarray]:
        forward_suffixes = sort_suffixes(segments.data, anchors, self.window)
        reverse_suffixes = sort_suffixes(
            segments.data[::-1], len(segments) - anchors, self.reach
        )
        for lookback in range(self.reach):
            yield reverse_suffixes.classes(lookback) * (
                len(anchors) + 1
            ) + forward_suffixes.classes(self.window - lookback)


def _remove_byte_spans(
    content: Column, spans: Column, whole_characters: bool
) -> Column:
    def align_to_char_boundary(offset: Column, direction: int) -> Column:
        def is_continuation_byte(distance: int) -> Column:
            return substring(content, offset + distance * direction + 1, 1).between(
                b"\x80", b"\xbf"
            )

        distance = (
            when(~is_continuation_byte(0), 0)
            .when(~is_continuation_byte(1), 1)
            .when(~is_continuation_byte(2), 2)
            .otherwise(3)
        )
        return offset + distance * direction if whole_characters else offset

    def slice_bytes(gap: Column) -> Column:
        start = align_to_char_boundary(gap["start"], 1)
        end = align_to_char_boundary(gap["end"], -1)
        return substring(content, start + 1, end - start)

    return concat_bytes(
        transform(complement_spans(spans, length(content)), slice_bytes)
    )
