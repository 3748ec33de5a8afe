"""Flatten a batch of texts into byte or word tokens for vectorized processing within a task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.arrays import (
    GOLDEN,
    uint64_windows,
    expand_runs,
    mix64,
    lengths_to_offsets,
)

_SPACE_BYTE = np.uint8(ord(" "))
_IS_NON_WHITESPACE = np.array([not bytes([code]).isspace() for code in range(256)])
_IS_TERM_BYTE = np.array([code > 127 or bytes([code]).isalnum() for code in range(256)])
# Possible leading bytes of a UTF-8 whitespace character.
_MAY_START_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split into tokens, which are indexed consecutively across the batch.

    Attributes:
        data: Concatenated bytes of all tokens. Each word is followed by one space.
        bounds: Start byte offset of each token, plus the end offset of the last token.
        offsets: First token index of each text, plus the end index of the last text.
    """

    data: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text_of(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given token."""
        return np.searchsorted(self.offsets, token_indices, "right") - 1

    def fits(self, width: int) -> np.ndarray:
        """Return a mask of start positions where a ``width``-token window fits within the text."""
        lengths = np.diff(self.offsets)
        num_windows = np.maximum(lengths - width + 1, 0)
        run_lengths = np.column_stack([num_windows, lengths - num_windows]).ravel()
        return np.repeat(np.tile([True, False], len(lengths)), run_lengths)

    def stretches(
        self, starts: np.ndarray, ends: np.ndarray, trim: int = 0
    ) -> Iterator[bytes]:
        """Yield the bytes of each token span ``[start, end)``, minus the last ``trim`` bytes."""
        slices = map(
            slice, self.bounds[starts].tolist(), (self.bounds[ends] - trim).tolist()
        )
        return map(self.data.tobytes().__getitem__, slices)

    def to_arrow(self) -> pa.Array:
        """Return all tokens as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def split_bytes(texts: pa.Array) -> TokenizedTexts:
    """Split texts into single-byte tokens."""
    data, offsets = _flatten(texts)
    return TokenizedTexts(data, np.arange(len(data) + 1), offsets)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace."""
    return _split(texts, _IS_NON_WHITESPACE)


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words on ASCII whitespace and punctuation."""
    return _split(pc.utf8_lower(texts), _IS_TERM_BYTE)


def split_before_spaces(texts: pa.Array) -> TokenizedTexts:
    """Split texts losslessly before each space whose next byte cannot start more whitespace."""
    data, offsets = _flatten(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    spaces = np.flatnonzero(data[:-1] == _SPACE_BYTE)
    is_boundary[
        spaces[~_MAY_START_WHITESPACE[data[spaces + 1]] & ~is_boundary[spaces + 1]]
    ] = True
    bounds = np.flatnonzero(is_boundary)
    return TokenizedTexts(data, bounds, np.searchsorted(bounds, offsets))


def hash_words(words: TokenizedTexts) -> np.ndarray:
    """Return a 64-bit hash of each full word."""
    lengths = np.diff(words.bounds) - 1
    windows = uint64_windows(words.data)
    hashes = _hash_short_spans(windows, words.bounds[:-1], lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    num_extra_chunks = (lengths[long_word_idx] - 1) // 8
    word_idx, chunk_idx = expand_runs(num_extra_chunks)
    word_idx = long_word_idx[word_idx]
    chunk_offsets = 8 * (chunk_idx + 1)
    chunk_hashes = _hash_short_spans(
        windows,
        words.bounds[word_idx] + chunk_offsets,
        lengths[word_idx] - chunk_offsets,
    )
    hashes[long_word_idx] += np.add.reduceat(
        mix64(chunk_hashes + chunk_offsets.view(np.uint64)),
        lengths_to_offsets(num_extra_chunks)[:-1],
    )
    return hashes


def hash_word_prefixes(words: TokenizedTexts, length: int) -> np.ndarray:
    """Return a 64-bit hash of each word's first ``length`` bytes. ``length`` must be at most 8."""
    lengths = np.minimum(np.diff(words.bounds) - 1, length)
    return mix64(
        _hash_short_spans(uint64_windows(words.data), words.bounds[:-1], lengths)
        + length
    )


def _hash_short_spans(
    windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    unused_bits = (8 * (8 - np.minimum(lengths, 8))).view(np.uint64)
    return mix64((windows[starts] >> unused_bits) + (unused_bits + 1) * GOLDEN)


def _split(texts: pa.Array, is_word_byte: np.ndarray) -> TokenizedTexts:
    data, offsets = _flatten(texts)
    padded = np.insert(data, offsets[1:], _SPACE_BYTE)
    word_mask = is_word_byte.take(padded)
    word_ends = np.flatnonzero(word_mask[:-1] > word_mask[1:]) + 1
    padded[word_ends] = _SPACE_BYTE
    word_mask[word_ends] = True
    word_bytes = padded[word_mask]
    bounds = np.concatenate([[0], np.flatnonzero(word_bytes == _SPACE_BYTE) + 1])
    return TokenizedTexts(
        word_bytes,
        bounds,
        np.searchsorted(word_ends, offsets + np.arange(len(offsets))),
    )


def _flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of an array, which must have no nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
