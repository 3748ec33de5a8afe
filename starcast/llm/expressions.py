"""Column expressions for text and arrays. All of them run in the JVM."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat_ws,
    from_json,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    size,
    transform,
    when,
)

from starcast.functions.values import let

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def array_literal(values: list, array_type: str) -> Column:
    """Build a large constant array as one plan node; ``lit`` would create a node per element."""
    return from_json(lit(json.dumps(values, separators=(",", ":"))), array_type)


def words(text: Column) -> Column:
    """Split text into an array of words, preserving order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def shingles(text_words: Column, length: int) -> Column:
    """Return all space-joined n-grams of ``length`` words.

    An array shorter than ``length`` yields one shingle, or none if it is empty.
    """

    def build_shingles(word_array: Column) -> Column:
        def build_shingle(word: Column, i: Column) -> Column:
            return concat_ws(
                " ", word, *(get(word_array, i + offset) for offset in range(1, length))
            )

        count = least(size(word_array), greatest(size(word_array) - length + 1, lit(1)))
        return transform(F.slice(word_array, 1, count), build_shingle)

    return let(text_words, build_shingles)


def concat_bytes(chunks: Column) -> Column:
    """Concatenate an array of binary values. The casts preserve arbitrary bytes unchanged."""
    return array_join(chunks.cast("array<string>"), "").cast("binary")


def count_at_most(bounds: list[int], value: Column) -> Column:
    """Count the ascending ``bounds`` that are at most ``value``, using binary search."""
    bounds_array = array_literal(bounds, "array<bigint>")
    steps = array_literal(
        [2**bit for bit in reversed(range(len(bounds).bit_length()))], "array<int>"
    )

    def advance(acc: Column, step: Column) -> Column:
        return when(get(bounds_array, acc + step - 1) <= value, acc + step).otherwise(
            acc
        )

    return aggregate(steps, lit(0), advance)
