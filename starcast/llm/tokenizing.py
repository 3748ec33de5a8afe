"""Encode texts as token ids on executors using the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Iterator
from copy import copy
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starcast.llm.arrays import concat_lists, to_list_array
from starcast.llm.tasks import Batches, rebatch_by_text_size
from starcast.llm.word_memo import WordCache

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Each Python worker caches token ids for the first words it sees, up to this memory limit.
_WORD_CACHE_BYTES = 48 * 1024 * 1024
# Each batch lookup scans the whole cache, so use large batches to amortize the cost.
_WORDWISE_BATCH_BYTES = 10 * 1024 * 1024
_WORDS_PER_CALL = 500
_WORD_SEPARATOR = "~"
_PROBE_TEXT = "It's 42,  isn't\tit?\n\nÉté (x) "


def resolve_tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(f"name the folder of {name}, or set {TOKENIZER_DIR_ENV_VAR}")
    return os.path.join(folder, name)


class EncodedBatch(NamedTuple):
    """A batch of documents with their token ids concatenated in ``ids``."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray


class DocumentEncoder:
    """Encode documents with a broadcast tokenizer, appending an end-of-document id to each.

    Special token strings are treated as plain text, so documents cannot inject special tokens.

    Args:
        spark: Session used to broadcast the tokenizer.
        path: Local path to the tokenizer's JSON file.
        end_id: Token id appended to every document.
        by_word: Encode each distinct word once, which is several times faster. Only valid for
            tokenizers that split on whitespace and discard it.
    """

    def __init__(
        self, spark: SparkSession, path: str, end_id: int, by_word: bool = False
    ) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _LoadedTokenizer(definition)
        probe = pa.array([_PROBE_TEXT])
        if by_word and tokenizer.encode_by_word(probe) != tokenizer.encode(probe):
            raise ValueError(
                f"{path} keeps white space, so it cannot encode word by word"
            )
        self.end_id = end_id
        self.id_bytes = 2 if max(tokenizer.largest_id, end_id) < 2**16 else 4
        self._by_word = by_word
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, batches: Batches) -> Iterator[EncodedBatch]:
        """Encode batches of ``doc_id`` and ``text`` as little-endian unsigned token ids."""
        tokenizer = _load_tokenizer(self._definition.value)
        if self._by_word:
            encode = tokenizer.encode_by_word
            text_batches = rebatch_by_text_size(batches, _WORDWISE_BATCH_BYTES)
        else:
            encode = tokenizer.encode
            text_batches = rebatch_by_text_size(batches)
        for batch in text_batches:
            encoded = encode(batch["text"])
            lengths = encoded.value_lengths().to_numpy().astype(np.int64)
            ids = encoded.flatten().to_numpy().astype(f"<u{self.id_bytes}")
            terminated_ids = np.insert(ids, lengths.cumsum(), self.end_id)
            yield EncodedBatch(
                batch["doc_id"].to_numpy().copy(), lengths + 1, terminated_ids
            )


class _LoadedTokenizer:
    _IDS = pa.list_(pa.uint32())

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._mark_ids = self.encode(pa.array([_WORD_SEPARATOR])).values.to_numpy()
        self._known = WordCache(_WORD_CACHE_BYTES), pa.array([], self._IDS)

    @property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], self._IDS)

    def encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        # Update a copy so the cached words and ids stay consistent if the task is cancelled.
        cache = copy(self._known[0])
        cached_ids = self._known[1]
        word_indices, new_words = cache.number(word_lists.flatten())
        starts = range(0, len(new_words), _WORDS_PER_CALL)
        new_ids = (
            self._encode_words(new_words.slice(start, _WORDS_PER_CALL))
            for start in starts
        )
        ids = pa.concat_arrays([cached_ids, *new_ids])
        self._known = cache, ids[: len(cache)]
        return concat_lists(ids, to_list_array(word_lists.offsets, word_indices))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words as one delimited string if possible, which is faster than one by one."""
        delimited_text = f" {_WORD_SEPARATOR} ".join([*words.to_pylist(), ""])
        ids = self.encode(pa.array([delimited_text])).values.to_numpy()
        sep_indices = np.flatnonzero(np.isin(ids, self._mark_ids))
        if len(self._mark_ids) != 1 or len(sep_indices) != len(words):
            return self.encode(words)
        return to_list_array(
            np.append(0, sep_indices - np.arange(len(sep_indices))),
            np.delete(ids, sep_indices),
        )


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> _LoadedTokenizer:
    # Each task is allocated one core, so prevent the library from starting a thread per host core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _LoadedTokenizer(definition)
