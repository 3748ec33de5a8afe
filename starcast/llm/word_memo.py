"""Dictionary-encode words across batches so expensive work runs once per distinct word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Memory overhead per word: its offset plus its share of the hash table.
_ENTRY_OVERHEAD_BYTES = 20


class WordCache:
    """Cache of the first words seen, up to ``max_bytes``. Frequent words tend to appear early."""

    def __init__(self, max_bytes: int) -> None:
        self._limit = max_bytes
        self._words = pa.array([], pa.binary())

    def __len__(self) -> int:
        return len(self._words)

    def number(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each word's dictionary index and the new words, indexed after the cached ones.

        New words that exceed the size limit are not cached, and later calls reuse their indices.
        """
        num_cached = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, words.cast(pa.binary())]
        ).dictionary_encode()
        sizes = pc.binary_length(encoded.dictionary).to_numpy() + _ENTRY_OVERHEAD_BYTES
        self._words = encoded.dictionary[
            : int(np.searchsorted(sizes.cumsum(), self._limit))
        ]
        return encoded.indices[num_cached:], encoded.dictionary[num_cached:].cast(
            words.type
        )
