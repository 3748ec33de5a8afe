"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004).

Multikey quicksort orders suffixes by a short prefix, which is enough for most of them. The
remaining ties share long prefixes that quicksort would scan repeatedly, so each tied group is
sorted with a blind trie, which inspects only the bytes where suffixes branch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starcast.llm.arrays import uint64_windows, expand_runs, lengths_to_offsets

SHALLOW_DEPTH = 32


class SuffixArray(NamedTuple):
    """Sorted suffix indexes and the corresponding longest common prefix (LCP) array."""

    order: np.ndarray
    common: np.ndarray

    def classes(self, length: int) -> np.ndarray:
        """Return an equivalence class ID for each suffix, based on its first ``length`` bytes."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = np.cumsum(self.common < length)
        return class_ids


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int, shallow_depth: int = SHALLOW_DEPTH
) -> SuffixArray:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(depth, np.uint8)])
    order, tied_groups = _multikey_quicksort(padded, starts, min(shallow_depth, depth))
    text = padded.tobytes()
    for group_start, size in tied_groups:
        members = order[group_start : group_start + size]
        suffixes = [text[start : start + depth] for start in starts[members].tolist()]
        members[:] = members[_blind_sort(suffixes)]

    prefixes = sliding_window_view(padded, depth)[starts[order]]
    mismatches = np.ones((len(prefixes), depth + 1), bool)
    mismatches[1:, :depth] = prefixes[1:] != prefixes[:-1]
    return SuffixArray(order, mismatches.argmax(axis=1))


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Sort by at least ``depth`` bytes, returning the order and each tied group's start and size.

    Keys are eight bytes wide. All unsorted groups are partitioned at once, each around its own
    pivot, and suffixes equal to the pivot advance to their next key.
    """
    keys_by_offset = uint64_windows(data)
    rng = np.random.default_rng(0)
    order, tied_groups = np.arange(len(starts)), []
    group_starts = np.array([0])
    sizes = np.array([len(starts)])
    depths = np.array([0])
    while True:
        is_deep = (sizes > 1) & (depths >= depth)
        tied_groups += zip(
            group_starts[is_deep].tolist(), sizes[is_deep].tolist(), strict=True
        )
        is_shallow = (sizes > 1) & ~is_deep
        if not is_shallow.any():
            return order, tied_groups
        group_starts = group_starts[is_shallow]
        sizes = sizes[is_shallow]
        depths = depths[is_shallow]

        group_idx, member_idx = expand_runs(sizes)
        positions = group_starts[group_idx] + member_idx
        keys = keys_by_offset[starts[order[positions]] + depths[group_idx]].astype(
            np.uint64
        )
        pivots = keys[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)][group_idx]
        partition_ids = 3 * group_idx + (keys >= pivots) + (keys > pivots)
        order[positions] = order[positions[np.argsort(partition_ids, kind="stable")]]

        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        group_starts = (
            group_starts[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + [0, 8, 0]).ravel()


@dataclass(slots=True)
class _TrieNode:
    """Blind trie node for strings with prefix ``sample[:depth]``. Leaves store their indexes."""

    depth: int
    sample: bytes
    children: dict[int, _TrieNode]
    members: list[int]


def _blind_sort(strings: Sequence[bytes]) -> list[int]:
    """Return the indexes that sort equal-length strings, using one full comparison per string."""
    length = len(strings[0])
    root = _TrieNode(length, strings[0], {}, [])
    for index, string in enumerate(strings):
        path = [node := root]
        while node.children and (child := node.children.get(string[node.depth])):
            path.append(node := child)
        if string == node.sample:
            node.members.append(index)
            continue
        diff_bits = int.from_bytes(string, "big") ^ int.from_bytes(node.sample, "big")
        lcp = length - (diff_bits.bit_length() + 7) // 8
        branch = next(ancestor for ancestor in path if ancestor.depth >= lcp)
        if branch.depth > lcp:
            subtree = _TrieNode(
                branch.depth, branch.sample, branch.children, branch.members
            )
            branch.depth, branch.children, branch.members = (
                lcp,
                {branch.sample[lcp]: subtree},
                [],
            )
        branch.children[string[lcp]] = _TrieNode(length, string, {}, [index])

    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order += node.members
        stack += [node.children[byte] for byte in sorted(node.children, reverse=True)]
    return order
