"""Elias-Fano encoding of sorted integers, within about two bits per value of the optimal size.

The low bits of each value are stored verbatim. The high bits are stored in unary: value ``i``
sets bit ``high + i`` of a bit vector. The select operation (finding the ``i``-th set bit)
provides random access to any value without decoding its neighbours.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

from starcast.llm.arrays import lengths_to_offsets

# The select directory holds one 32-bit count for each block of the bit vector.
_BLOCK_BYTES = 64
# Header fields: value count, low bits per value, block count.
_HEADER = struct.Struct("<IBI")
# _SET_BIT_POSITIONS[byte, n] is the position of the byte's n-th set bit.
_SET_BIT_POSITIONS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
)


@dataclass(frozen=True)
class EliasFano:
    """A compressed, non-decreasing sequence of unsigned 64-bit integers."""

    count: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    ones_before_block: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing array of fewer than 2**32 values."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the values must not descend")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_width = max((max_value // max(count, 1)).bit_length() - 1, 0)
        low = np.empty((count, low_width), np.uint8)
        for bit in range(low_width):
            low[:, bit] = values >> bit & 1
        n_blocks = ((max_value >> low_width) + count) // (8 * _BLOCK_BYTES) + 1
        unary = np.zeros(8 * _BLOCK_BYTES * n_blocks, bool)
        unary[(values >> low_width).view(np.int64) + np.arange(count)] = True
        high = np.packbits(unary, bitorder="little").reshape(n_blocks, _BLOCK_BYTES)
        directory = lengths_to_offsets(
            np.bitwise_count(high).sum(axis=1, dtype=np.int64)
        )[:-1]
        return cls(
            count, low_width, np.packbits(low, bitorder="little"), high, directory
        )

    @classmethod
    def read(cls, source: BinaryIO) -> EliasFano:
        """Deserialize the output of :meth:`to_bytes`, leaving ``source`` positioned after it."""
        count, low_width, n_blocks = _HEADER.unpack(source.read(_HEADER.size))
        low = np.frombuffer(source.read((count * low_width + 7) // 8), np.uint8)
        high = np.frombuffer(source.read(n_blocks * _BLOCK_BYTES), np.uint8)
        directory = np.frombuffer(source.read(n_blocks * 4), "<u4", n_blocks)
        return cls(
            count, low_width, low, high.reshape(n_blocks, _BLOCK_BYTES), directory
        )

    def to_bytes(self) -> bytes:
        """Serialize the header, low bits, high bit vector and select directory, in that order."""
        header = _HEADER.pack(self.count, self.low_width, len(self.high))
        parts = (self.low, self.high, self.ones_before_block.astype("<u4"))
        return header + b"".join(part.tobytes() for part in parts)

    def select(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at ``indexes``. Each costs one directory search and one block scan."""
        indexes = np.asarray(indexes, np.int64)
        if ((indexes < 0) | (indexes >= self.count)).any():
            raise IndexError(f"there are only {self.count} values")
        values = (self._set_bit(indexes) - indexes).astype(np.uint64) << self.low_width
        for bit in range(self.low_width):
            positions = indexes * self.low_width + bit
            values |= (self.low[positions >> 3] >> (positions & 7) & 1).astype(
                np.uint64
            ) << bit
        return values

    def _set_bit(self, indexes: np.ndarray) -> np.ndarray:
        block = np.searchsorted(self.ones_before_block, indexes, "right") - 1
        rank = indexes - self.ones_before_block[block]
        popcounts = np.bitwise_count(self.high[block])
        before_target = popcounts.cumsum(axis=1, dtype=np.int16) <= rank[:, None]
        byte = before_target.sum(axis=1)
        rank -= popcounts.sum(axis=1, where=before_target, dtype=np.int64)
        return (
            8 * (block * _BLOCK_BYTES + byte)
            + _SET_BIT_POSITIONS[self.high[block, byte], rank]
        )
