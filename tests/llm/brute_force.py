"""Brute-force reference implementations of the operators."""

import re
from collections import Counter
from itertools import combinations, groupby

from xxhash import xxh64_intdigest


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(tokens, width):
    return [tokens[start : start + width] for start in range(len(tokens) - width + 1)]


def mark_repeated_tokens(sequences, width, keep_first):
    """Map each document ID to a boolean mask of the tokens covered by a repeated window."""
    counts = Counter(
        window
        for tokens in sequences.values()
        for window in sliding_windows(tokens, width)
    )
    seen, masks = set(), {}
    for doc_id, tokens in sorted(sequences.items()):
        masks[doc_id] = [False] * len(tokens)
        for start, window in enumerate(sliding_windows(tokens, width)):
            if window in seen if keep_first else counts[window] > 1:
                masks[doc_id][start : start + width] = [True] * width
            seen.add(window)
    return masks


def runs(mask):
    """Return the half-open ``(start, end)`` range of each run of true values."""
    groups = (
        list(group)
        for flag, group in groupby(range(len(mask)), mask.__getitem__)
        if flag
    )
    return [(group[0], group[-1] + 1) for group in groups]


def simhash(text):
    words = split_words((text or "").encode().lower().decode())
    shingles = sliding_windows(words, 3) or [words] * bool(words)
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return {node: min(group) for node, group in groups.items()}


def fingerprint_components(hashes, max_distance):
    pairs = combinations(hashes, 2)
    edges = [
        (a, b) for a, b in pairs if (hashes[a] ^ hashes[b]).bit_count() <= max_distance
    ]
    return components(hashes, edges)


def contains_item(text, item, span=16, substitutions=3, min_item_words=8):
    words, item_words = (
        re.findall(r"[0-9a-z\x80-\U0010ffff]+", (t or "").lower()) for t in (text, item)
    )
    if len(item_words) < min_item_words:
        return False
    for offset in range(-len(item_words), len(words)):
        matches = [
            0 <= offset + i < len(words) and words[offset + i] == w
            for i, w in enumerate(item_words)
        ]
        max_matches = max(
            sum(matches[start : start + span]) for start in range(len(matches))
        )
        if max_matches >= min(len(item_words), span - substitutions):
            return True
    return False
