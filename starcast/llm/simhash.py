"""Near-duplicate detection using SimHash (Charikar, 2002) and a byte-level inverted index.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The
index maps each byte position and value to a posting list of fingerprints. Scanning these lists
counts the matching bytes per pair; pairs that meet the threshold are verified by exact distance.

In a single global index, each posting list would hold 1/256 of the corpus. The index is therefore
sharded on subsets of byte positions, chosen so that every pair meeting the threshold shares a shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    xxhash64,
)
from xxhash import xxh64_intdigest

from starcast.llm.arrays import bounded_slices, factorize, expand_runs, run_offsets
from starcast.llm.components import connected_components, union_roots
from starcast.llm.corpus import (
    has_duplicate_ids,
    deduplicate_by_id,
    prepare_texts,
    exclude_documents,
)
from starcast.llm.steps import materialize_and_clean_shuffles, with_salt_slices
from starcast.llm.tasks import Columns, map_groups, map_texts
from starcast.llm.units import split_words
from starcast.operators.joins import join_dimensions

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Shards with more fingerprints are salted into slices of this size, which are indexed pairwise.
SLICE_LIMIT = 2048

_FINGERPRINT_BATCH_SIZE = 65_536
_POSTING_BATCH_SIZE = 1_000_000
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each document's ``doc_id`` and 64-bit SimHash ``fingerprint``, stored as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. A
    shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. A
    shorter text forms a single shingle, and a null or blank text has fingerprint 0.
    """
    fingerprint_batch = partial(_fingerprint_batch, shingle_words)
    return map_texts(
        prepare_texts(docs), fingerprint_batch, "doc_id long, fingerprint long"
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    slice_limit: int = SLICE_LIMIT,
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each row's connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. They are
    deduplicated before indexing, and tasks emit a spanning forest instead of all matching pairs,
    so the cost of a large group of duplicates is roughly linear in its row count.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("the distance must be between 0 and 6 bits")
    fingerprints = materialize_and_clean_shuffles(
        fingerprints.select("doc_id", "fingerprint")
    )
    distinct_fingerprints = materialize_and_clean_shuffles(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    roots = connected_components(
        _find_near_duplicate_links(distinct_fingerprints, max_distance, slice_limit)
    )
    components = distinct_fingerprints.join(roots, "node", "left").select(
        "fingerprint", coalesce("root", "node").alias("component_id")
    )
    return join_dimensions(
        fingerprints, {"fingerprint": components}, "inner", row_id=["doc_id"]
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``.

    All null and blank texts share one group. Duplicate rows are preserved and share a group.
    """
    return group_fingerprints(compute_fingerprints(docs, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the document with the smallest ``doc_id`` in each group, preserving all columns.

    If several rows share that ID, the one with the longest text is kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_docs = exclude_documents(
        docs, groups.where(col("doc_id") != col("component_id"))
    )
    # Avoid shuffling the texts when IDs are already unique.
    return (
        deduplicate_by_id(canonical_docs) if has_duplicate_ids(docs) else canonical_docs
    )


def _fingerprint_batch(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    words = split_words(pc.ascii_lower(batch["text"]))
    word_counts = np.diff(words.offsets)
    shingle_counts = np.minimum(
        word_counts, np.maximum(word_counts - shingle_words + 1, 1)
    )
    text_idx, word_idx = expand_runs(shingle_counts)
    starts = words.offsets[text_idx] + word_idx
    shingles = words.stretches(
        starts, starts + np.minimum(word_counts, shingle_words)[text_idx], trim=1
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(starts)
    )
    bit_counts = [
        np.bincount(256 * text_idx + byte, minlength=256 * len(batch)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in _to_byte_matrix(hashes).T
    ]
    majority_bits = np.packbits(
        2 * np.hstack(bit_counts) > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return batch["doc_id"], majority_bits.view("<i8").ravel()


def _shard_positions(max_distance: int) -> list[tuple[int, ...]]:
    """Return the combinations of byte positions to use as shard keys.

    Of the bytes that must match, at least half fall in the same half of the fingerprint.
    """
    num_key_bytes = (8 - max_distance + 1) // 2
    return [
        *combinations(range(4), num_key_bytes),
        *combinations(range(4, 8), num_key_bytes),
    ]


def _find_near_duplicate_links(
    distinct_fingerprints: DataFrame, max_distance: int, slice_limit: int
) -> DataFrame:
    masks = [
        sum(0xFF << 8 * position for position in positions)
        for positions in _shard_positions(max_distance)
    ]
    mask = explode(lit(np.array(masks, np.uint64).view(np.int64)))
    shard_key = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    sharded = distinct_fingerprints.withColumn("mask", mask).withColumn(
        "shard", shard_key
    )
    salted = with_salt_slices(sharded, "shard", ["fingerprint"], slice_limit)
    slice_pairs = salted.withColumn(
        "partner", explode(sequence(lit(0), col("slices") - 1))
    )
    required_pairs = slice_pairs.where(
        (col("partner") != col("slice")) | (col("slices") == 1)
    )
    group_key = xxhash64(
        "shard", least("slice", "partner"), greatest("slice", "partner")
    )
    grouped = required_pairs.select(
        group_key.alias("group"), "mask", "fingerprint", "node"
    )
    link_shards = partial(_link_shards, max_distance)
    return map_groups(
        grouped, link_shards, "node long, parent long", _FINGERPRINT_BATCH_SIZE
    )


def _link_shards(max_distance: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    nodes, node_idx = np.unique(batch["node"].to_numpy(), return_inverse=True)
    is_non_key_byte = _to_byte_matrix(batch["mask"].to_numpy()) == 0
    terms = (
        factorize(batch["group"])[:, None] * 8 + np.arange(8)
    ) * 256 + _to_byte_matrix(fingerprints)
    terms = terms[is_non_key_byte].reshape(len(batch), -1)
    num_key_bytes = 8 - terms.shape[1]

    roots = np.arange(len(nodes))
    for left, right, match_counts in _count_shared_terms(terms):
        is_candidate = num_key_bytes + match_counts >= 8 - max_distance
        left = left[is_candidate]
        right = right[is_candidate]
        is_near_duplicate = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        roots = union_roots(
            roots, node_idx[left[is_near_duplicate]], node_idx[right[is_near_duplicate]]
        )
    has_parent = roots != np.arange(len(nodes))
    yield nodes[has_parent], nodes[roots[has_parent]]


def _count_shared_terms(
    terms: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield pairs of rows that share terms, with their match counts, in bounded-size batches."""
    num_rows, terms_per_row = terms.shape
    order = np.argsort(terms.ravel(), kind="stable")
    postings = order // terms_per_row
    _, num_preceding = expand_runs(np.diff(run_offsets(terms.ravel()[order])))
    positions = np.argsort(order).reshape(terms.shape)
    for row_slice in bounded_slices(
        num_preceding[positions].sum(axis=1), _POSTING_BATCH_SIZE
    ):
        batch_positions = positions[row_slice].ravel()
        entry_idx, lookback = expand_runs(num_preceding[batch_positions])
        encoded_pairs = (
            postings[batch_positions[entry_idx]] * num_rows
            + postings[batch_positions[entry_idx] - lookback - 1]
        )
        pairs, match_counts = np.unique(encoded_pairs, return_counts=True)
        yield pairs // num_rows, pairs % num_rows, match_counts


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(-1, 8)
