"""Exact detection of duplicate text windows in a corpus, without an all-pairs comparison.

A window is a fixed number of tokens (bytes or words). Identical windows must reach the same task,
so they are partitioned by anchor: a shorter substring determined only by the window's content.

1. Index and probe the anchor hashes. This filters out most of the text, which is unique.
2. Extract adjacent windows that share an anchor as a single text segment.
3. Shuffle segments by anchor and compare them token by token. Equality never relies on a hash.
4. Salt anchors that have too many segments into slices. Each slice forwards its distinct windows,
   rekeyed on a longer part of the window, and step 3 repeats until no key is skewed.

A :class:`DedupStrategy` defines how anchors are selected and windows are compared.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)
from xxhash import xxh64_intdigest

from starcast.llm.anchor_index import AnchorIndex, Probes
from starcast.llm.arrays import (
    factorize,
    expand_runs,
    find_in_sorted,
    lengths_to_offsets,
    run_offsets,
)
from starcast.llm.corpus import prepare_texts
from starcast.llm.steps import materialize_and_clean_shuffles, with_salt_slices
from starcast.llm.tasks import (
    Batches,
    Columns,
    rebatch_by_text_size,
    map_groups,
    map_partitions,
)
from starcast.llm.units import TokenizedTexts
from starcast.operators.tables import union_by_name

# Maximum number of segments per key to compare in one group.
GROUP_LIMIT = 1024

# Rows with null content mark a duplicate span to remove, [start, end). All other rows are segments,
# where lead is the anchor's token offset from the segment start.
_ROW_SCHEMA = "doc_id long, start long, end long, key long, lead int, content binary"
_SEGMENT_BATCH_SIZE = 8192
# Each round narrows the range of anchor offsets that share a key by this factor.
_NARROWING_FACTOR = 16
_NO_ANCHOR = np.iinfo(np.uint64).max


class AnchorRuns(NamedTuple):
    """Token ranges ``[starts, ends)``, each covering consecutive windows that share an anchor."""

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


class DedupStrategy(ABC):
    """Strategy for selecting anchors and comparing windows.

    Attributes:
        window: Window length in tokens.
        keep_first: Whether to keep the first occurrence of a duplicate window.
    """

    window: int
    keep_first: bool

    @property
    @abstractmethod
    def anchor(self) -> int:
        """Anchor length in tokens."""

    @property
    @abstractmethod
    def entries_per_byte(self) -> float:
        """Estimated number of indexed anchors per byte of text. Used only to size the index."""

    @abstractmethod
    def split(self, column: pa.Array) -> TokenizedTexts:
        """Tokenize a column of texts or segments."""

    @abstractmethod
    def probes(
        self, tokens: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return candidate anchor positions, their hashes, and a mask of those to index."""

    @abstractmethod
    def classes(
        self, segments: TokenizedTexts, anchors: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield a class ID per segment for windows starting 0, 1, ... tokens before the anchors.

        Among segments that contain the full window, IDs must match if and only if the windows do.
        """

    @property
    def reach(self) -> int:
        """Number of possible anchor positions within a window."""
        return self.window - self.anchor + 1

    def runs(
        self, tokens: TokenizedTexts, positions: np.ndarray, hashes: np.ndarray
    ) -> AnchorRuns:
        """Anchor each window at the leftmost of its ``positions`` with the minimum hash, if any."""
        minima = np.full(len(tokens), _NO_ANCHOR)
        minima[positions] = hashes >> 32 << 32 | positions.view(np.uint64)
        covered = 1
        while covered < self.reach:
            step = min(covered, self.reach - covered)
            np.minimum(minima[:-step], minima[step:], out=minima[:-step])
            covered += step
        minima[~tokens.fits(self.window)] = _NO_ANCHOR
        boundaries = run_offsets(minima)
        has_anchor = minima[boundaries[:-1]] != _NO_ANCHOR
        starts = boundaries[:-1][has_anchor]
        ends = boundaries[1:][has_anchor] + self.window - 1
        return AnchorRuns(starts, ends, (minima[starts] & 0xFFFFFFFF).view(np.int64))


def find_repeated_spans(
    docs: DataFrame, method: DedupStrategy, group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each document that has duplicate text to remove.

    Spans are the sorted, maximal token ranges covered by duplicate windows, with a ``start`` and
    an exclusive ``end``. Rows that share a ``doc_id`` do not count as duplicates of each other,
    and their spans are merged.
    """
    if group_limit < 8:
        raise ValueError("groups must be allowed at least 8 pieces")
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    index = AnchorIndex.sized_for(
        docs.sparkSession, total_bytes * method.entries_per_byte
    )
    hits = index.hits(prepare_texts(docs), partial(_build_probes, method))
    keys_by_doc = (
        hits.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("key").alias("keys"))
    )
    extracted = map_partitions(
        prepare_texts(docs).join(keys_by_doc, "doc_id"),
        partial(_extract_segments, method, index),
        _ROW_SCHEMA,
    )

    round_results = [materialize_and_clean_shuffles(extracted)]
    band = method.reach
    while not (segments := round_results[-1].where(col("key").isNotNull())).isEmpty():
        band = -(-band // _NARROWING_FACTOR)
        salted = with_salt_slices(segments, "key", ["doc_id", "start"], group_limit)
        grouped = salted.withColumn("group", xxhash64("key", "slice")).drop(
            "key", "slice", "end"
        )
        compare = partial(_compare_segments, method, band)
        round_results.append(
            materialize_and_clean_shuffles(
                map_groups(grouped, compare, _ROW_SCHEMA, _SEGMENT_BATCH_SIZE)
            )
        )
    return _merge_spans(
        union_by_name(round_results)
        .where(col("key").isNull())
        .select("doc_id", "start", "end")
    )


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the ``start`` and ``end`` of each range of ``[0, length)`` outside ``spans``."""
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], length.cast("long"))

    def build_gap(start: Column, end: Column) -> Column:
        end = greatest(start, end)
        return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))

    return zip_with(starts, ends, build_gap)


def with_repeated_spans(
    docs: DataFrame, method: DedupStrategy, group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a possibly empty ``spans`` array for every document."""
    joined = prepare_texts(docs).join(
        find_repeated_spans(docs, method, group_limit), "doc_id", "left"
    )
    return joined.withColumn("spans", coalesce("spans", array()))


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document.

    Starts and ends are sorted independently; a span closes where the next start exceeds its end.
    """
    starts, ends = col("start"), col("end")
    agg_exprs = (
        sort_array(collect_list(name)).alias(name) for name in ("start", "end")
    )
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: (i == size(ends) - 1) | (get(starts, i + 1) > end)
    )
    spans = zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    bounds_by_doc = spans_df.repartition("doc_id").groupBy("doc_id").agg(*agg_exprs)
    return bounds_by_doc.select("doc_id", spans.alias("spans"))


def _build_probes(method: DedupStrategy, batch: pa.RecordBatch) -> Probes:
    tokens = method.split(batch["text"])
    positions, hashes, is_indexed = method.probes(tokens)
    probes_per_text = np.diff(np.searchsorted(positions, tokens.offsets))
    return Probes(
        np.repeat(batch["doc_id"].to_numpy(), probes_per_text), hashes, is_indexed
    )


def _extract_segments(
    method: DedupStrategy, index: AnchorIndex, batches: Batches
) -> Iterator[Columns]:
    """Extract the segments around index hits, forwarding only the first copy of each per batch."""
    for batch in rebatch_by_text_size(batches):
        batch = batch.sort_by("doc_id")
        tokens = method.split(batch["text"])
        positions, hashes, _ = method.probes(tokens)
        hits, _ = find_in_sorted(
            np.sort(batch["keys"].flatten().to_numpy()), index.keys(hashes)
        )
        starts, ends, anchors = method.runs(tokens, positions[hits], hashes[hits])
        text_idx = tokens.text_of(starts)
        doc_ids = batch["doc_id"].to_numpy()[text_idx]
        text_offsets = tokens.offsets[text_idx]

        ids_by_content: dict[bytes, int] = {}
        class_ids = [
            ids_by_content.setdefault(content, len(ids_by_content))
            for content in tokens.stretches(starts, ends)
        ]
        is_duplicate, is_first = _classify_occurrences(
            method, np.array(class_ids, np.int64), doc_ids, starts - text_offsets
        )
        spans = doc_ids, starts - text_offsets, ends - text_offsets
        yield _build_span_rows(*(column[is_duplicate] for column in spans))
        keys = hashes[np.searchsorted(positions, anchors)].view(np.int64)
        yield *(column[is_first] for column in (*spans, keys, anchors - starts)), list(
            ids_by_content
        )


def _compare_segments(
    method: DedupStrategy, band: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield a batch's duplicate spans, then rekeyed segments of skewed keys for the next round."""
    doc_ids, starts, anchor_offsets = (
        batch[name].to_numpy() for name in ("doc_id", "start", "lead")
    )
    order = np.lexsort([starts + anchor_offsets, doc_ids])
    batch, doc_ids, starts, anchor_offsets = (
        batch.take(order),
        doc_ids[order],
        starts[order],
        anchor_offsets[order],
    )
    segments = method.split(batch["content"])
    window_counts = np.diff(segments.offsets) - method.window + 1
    window_offsets = lengths_to_offsets(window_counts)
    positions = starts + anchor_offsets
    is_duplicate, is_first = np.zeros((2, window_offsets[-1]), bool)
    for lookback, class_ids in enumerate(
        method.classes(segments, segments.offsets[:-1] + anchor_offsets)
    ):
        valid_idx = np.flatnonzero(
            (lookback <= anchor_offsets) & (anchor_offsets - lookback < window_counts)
        )
        window_idx = window_offsets[valid_idx] + anchor_offsets[valid_idx] - lookback
        masks = _classify_occurrences(
            method,
            factorize(class_ids[valid_idx]),
            doc_ids[valid_idx],
            positions[valid_idx],
        )
        is_duplicate[window_idx], is_first[window_idx] = masks

    segment_idx, window_starts = expand_runs(window_counts)
    duplicate_idx = segment_idx[is_duplicate]
    duplicate_starts = starts[duplicate_idx] + window_starts[is_duplicate]
    yield _build_span_rows(
        doc_ids[duplicate_idx], duplicate_starts, duplicate_starts + method.window
    )

    should_forward = is_first & np.repeat(batch["slices"].to_numpy() > 1, window_counts)
    segment_idx = segment_idx[should_forward]
    window_starts = window_starts[should_forward]
    min_lookback = (anchor_offsets[segment_idx] - window_starts) // band * band
    boundaries = run_offsets(
        segment_idx, min_lookback, window_starts - np.arange(len(window_starts))
    )
    segment_idx = segment_idx[boundaries[:-1]]
    min_lookback = min_lookback[boundaries[:-1]]
    run_starts = window_starts[boundaries[:-1]]
    run_ends = run_starts + np.diff(boundaries) + method.window - 1
    segment_offsets = segments.offsets[segment_idx]
    # Rekey on the tokens shared by all windows whose anchor offset falls in this band.
    anchors = segment_offsets + anchor_offsets[segment_idx]
    max_lookback = np.minimum(min_lookback + band, method.reach) - 1
    overlaps = segments.stretches(
        anchors - min_lookback, anchors - max_lookback + method.window
    )
    keys = np.fromiter(
        map(xxh64_intdigest, overlaps, min_lookback.tolist()), np.uint64
    ).view(np.int64)
    contents = list(
        segments.stretches(segment_offsets + run_starts, segment_offsets + run_ends)
    )
    spans = (
        doc_ids[segment_idx],
        starts[segment_idx] + run_starts,
        starts[segment_idx] + run_ends,
    )
    yield *spans, keys, anchor_offsets[segment_idx] - run_starts, contents


def _classify_occurrences(
    method: DedupStrategy,
    class_ids: np.ndarray,
    doc_ids: np.ndarray,
    positions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the duplicates to remove and for the first occurrence of each class.

    The inputs must be in corpus order.
    """
    row_idx = np.arange(len(class_ids))
    first_by_class = np.full(len(class_ids), len(class_ids))
    np.minimum.at(first_by_class, class_ids, row_idx)
    first_idx = first_by_class[class_ids]
    is_later = (doc_ids != doc_ids[first_idx]) | (positions != positions[first_idx])
    is_duplicate = (
        is_later
        if method.keep_first
        else np.bincount(class_ids, is_later)[class_ids] > 0
    )
    return is_duplicate, first_idx == row_idx


def _build_span_rows(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    """Build rows for the spans to remove, merging each into the previous span if it extends it."""
    extends_previous = (
        (starts[:-1] <= starts[1:])
        & (starts[1:] <= ends[:-1])
        & (ends[:-1] <= ends[1:])
    )
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = ~extends_previous | (doc_ids[:-1] != doc_ids[1:])
    boundaries = np.flatnonzero(is_boundary)
    nulls = pa.nulls(len(boundaries) - 1)
    return (
        doc_ids[boundaries[:-1]],
        starts[boundaries[:-1]],
        ends[boundaries[1:] - 1],
        nulls,
        nulls,
        nulls,
    )
