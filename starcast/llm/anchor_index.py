"""Build and probe a distributed index of anchor hashes.

The index is hash-partitioned into buckets, and only four bytes of each hash are shuffled, packed
into arrays. A task holds one bucket of the index at a time and streams the probes against it.
Hits are only candidates: truncated hashes can collide, but there are no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starcast.llm.arrays import (
    bounded_slices,
    find_in_sorted,
    to_list_array,
    mix64,
    run_offsets,
)
from starcast.llm.steps import materialize_and_clean_shuffles
from starcast.llm.tasks import Batches, Columns, rebatch_by_text_size, map_partitions
from starcast.storage.sizing import get_shuffle_parallelism

_ENTRIES_PER_BUCKET = 6_000_000
_PROBE_BATCH_SIZE = 1_000_000
# A key that occurs at least this many times in one batch is a hit without an index lookup.
_LOCAL_REPEATS = 8

# Chunk kinds, in the order a bucket must process them.
_ENTRIES, _PROBES, _INDEXED_PROBES, _KNOWN_HITS = range(4)
_PROBE_CHUNK_SCHEMA = (
    "task int, bucket int, kind int, hashes array<int>, doc_ids array<long>"
)
_HITS_SCHEMA = "doc_id long, key long"


class Probes(NamedTuple):
    """Hashes of the content at document positions. ``indexed`` marks those to add to the index."""

    doc_ids: np.ndarray
    hashes: np.ndarray
    indexed: np.ndarray


class _ProbeChunk(NamedTuple):
    bucket: int
    kind: int
    hashes: np.ndarray
    doc_ids: np.ndarray


@dataclass(frozen=True)
class AnchorIndex:
    """Index partitioning: the number of buckets and the number of tasks that process them."""

    tasks: int
    buckets: int

    @classmethod
    def sized_for(cls, spark: SparkSession, estimated_entries: float) -> AnchorIndex:
        """Choose a partitioning that keeps buckets small for the estimated entry count."""
        num_tasks = get_shuffle_parallelism(spark)
        return cls(
            num_tasks,
            num_tasks
            * max(math.ceil(estimated_entries / _ENTRIES_PER_BUCKET / num_tasks), 1),
        )

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Convert 64-bit hashes to index keys: the bucket id followed by 32 hash bits."""
        mixed = mix64(hashes)
        bucket = (mixed >> 32) * self.buckets >> 32
        return (bucket << 32 | mixed & 0xFFFFFFFF).view(np.int64)

    def hits(
        self, df: DataFrame, extract_probes: Callable[[pa.RecordBatch], Probes]
    ) -> DataFrame:
        """Return ``doc_id`` and ``key`` for probes whose key is indexed and probed at least twice.

        A few other repeated keys may also be returned, but always with all of their probes.
        """

        def emit_chunks(batches: Batches) -> Iterator[Columns]:
            for probes in _coalesce_probes(
                map(extract_probes, rebatch_by_text_size(batches))
            ):
                yield from self._parcels(probes)

        chunks_df = map_partitions(
            df, emit_chunks, _PROBE_CHUNK_SCHEMA
        ).repartitionById(self.tasks, "task")
        return materialize_and_clean_shuffles(
            map_partitions(
                chunks_df.sortWithinPartitions("bucket", "kind"),
                _probe_buckets,
                _HITS_SCHEMA,
            )
        )

    def _parcels(self, probes: Probes) -> Iterator[Columns]:
        """Yield shuffle chunks. Hot keys are indexed, but routed by document to avoid skew."""
        keys = self.keys(probes.hashes)
        doc_ids = probes.doc_ids
        sorted_keys = np.sort(keys)
        shifted_keys = sorted_keys[_LOCAL_REPEATS - 1 :]
        hot_keys = np.unique(
            shifted_keys[shifted_keys == sorted_keys[: len(shifted_keys)]]
        )
        hot_indices, _ = find_in_sorted(hot_keys, keys)
        is_rare = np.ones(len(keys), bool)
        is_rare[hot_indices] = False
        indexed_mask = is_rare & probes.indexed
        unindexed_mask = is_rare & ~probes.indexed

        entries = np.concatenate([keys[indexed_mask], hot_keys, hot_keys])
        yield self._pack(_ENTRIES, entries, np.zeros_like(entries))
        yield self._pack(_PROBES, keys[unindexed_mask], doc_ids[unindexed_mask])
        yield self._pack(_INDEXED_PROBES, keys[indexed_mask], doc_ids[indexed_mask])
        hot_indices = hot_indices[np.argsort(keys[hot_indices], kind="stable")]
        hot_indices = hot_indices[
            run_offsets(keys[hot_indices], doc_ids[hot_indices])[:-1]
        ]
        yield self._pack(_KNOWN_HITS, keys[hot_indices], doc_ids[hot_indices])

    def _pack(self, kind: int, keys: np.ndarray, doc_ids: np.ndarray) -> Columns:
        order = np.argsort(
            (keys >> 32).astype(np.min_scalar_type(self.buckets)), kind="stable"
        )
        keys, doc_ids = keys[order], doc_ids[order]
        buckets = keys >> 32
        partition_keys = (
            mix64(doc_ids.view(np.uint64)) if kind == _KNOWN_HITS else buckets
        )
        offsets = run_offsets(buckets, partition_keys)
        starts = offsets[:-1]
        payload = to_list_array(offsets, keys.astype(np.int32)), to_list_array(
            offsets, doc_ids
        )
        return (
            partition_keys[starts] % self.tasks,
            buckets[starts],
            np.full(len(starts), kind),
            *payload,
        )


def _coalesce_probes(batches: Iterator[Probes]) -> Iterator[Probes]:
    buffer, count = [], 0
    for probes in batches:
        buffer.append(probes)
        count += len(probes.hashes)
        if count >= _PROBE_BATCH_SIZE:
            yield Probes(*map(np.concatenate, zip(*buffer, strict=True)))
            buffer, count = [], 0
    if buffer:
        yield Probes(*map(np.concatenate, zip(*buffer, strict=True)))


def _unpack_chunks(batches: Batches) -> Iterator[_ProbeChunk]:
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        kinds = batch["kind"].to_numpy()
        for start, end in pairwise(run_offsets(buckets, kinds)):
            group = batch[start:end]
            for row_slice in bounded_slices(
                group["hashes"].value_lengths().to_numpy(), _PROBE_BATCH_SIZE
            ):
                payload = (
                    group[row_slice][name].flatten().to_numpy()
                    for name in ("hashes", "doc_ids")
                )
                yield _ProbeChunk(int(buckets[start]), kinds[start], *payload)


def _probe_buckets(batches: Batches) -> Iterator[Columns]:
    for bucket, chunks in groupby(_unpack_chunks(batches), lambda chunk: chunk.bucket):
        index = np.empty(0, np.int32)
        is_repeated = np.empty(0, bool)
        for kind, group in groupby(chunks, lambda chunk: chunk.kind):
            if kind == _ENTRIES:
                entries = np.concatenate([chunk.hashes.copy() for chunk in group])
                index, counts = np.unique(entries, return_counts=True)
                is_repeated = counts > 1
                continue
            for _, _, hashes, doc_ids in group:
                matches, positions = find_in_sorted(index, hashes)
                if kind == _PROBES:
                    is_repeated[positions] = True
                elif kind == _INDEXED_PROBES:
                    matches = matches[is_repeated[positions]]
                else:
                    matches = slice(None)
                yield doc_ids[matches], bucket << 32 | hashes[matches].astype(
                    np.int64
                ) & 0xFFFFFFFF
