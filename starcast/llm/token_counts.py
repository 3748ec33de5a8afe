"""Count tokens per document in flat, unindexed token files.

Each file contains only little-endian token ids, with a separator id after each document. Files
are split into blocks that tasks scan independently. A prefix scan then gives each block the number
of preceding documents and the last end offset, which resolves documents that span blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    col,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    size,
)

from starcast.llm.binary_files import open_input_file
from starcast.llm.steps import materialize_and_clean_shuffles
from starcast.llm.tasks import Batches, Columns, map_partitions
from starcast.operators.scans import prefix_scan
from starcast.storage.sizing import get_shuffle_parallelism

BLOCK_TOKENS = 2 * 1024 * 1024

_BLOCKS_SCHEMA = "path string, block long, ends array<long>, count long, last_end long, cut_off boolean"


def list_token_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Return the ``path`` and byte ``length`` of matching files without reading their contents."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", pattern)
    return reader.load(folder).select("path", "length")


def count_tokens(
    files_df: DataFrame,
    end_id: int,
    id_bytes: int = 2,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in the files listed in ``files_df`` (``path``, ``length``).

    ``ordinal`` is the zero-based document index within ``path``, and ``start`` is the offset of
    its first token. ``n_tokens`` excludes the separator, so it is 0 for an empty document. Tokens
    after a file's last separator form a document with ``terminated`` set to false. A document may
    span any number of blocks. Empty files and null entries are skipped, duplicate entries are
    read once, and a file that ends with a partial id raises an error.
    """
    valid_df = (
        files_df.select("path", "length").dropna().where(col("length") > 0).distinct()
    )
    last_block = expr(f"(length - 1) div {block_tokens * id_bytes}")
    blocks_df = valid_df.withColumn("block", explode(sequence(lit(0), last_block)))
    partitioned_df = blocks_df.repartition(
        get_shuffle_parallelism(files_df.sparkSession), "path", "block"
    )
    scan_partition = partial(_scan_blocks, end_id, id_bytes, block_tokens)
    offsets_df = prefix_scan(
        materialize_and_clean_shuffles(
            map_partitions(partitioned_df, scan_partition, _BLOCKS_SCHEMA)
        ),
        "block",
        sums={"documents_before": "count"},
        maxima={"end_before": "last_end"},
        per=["path"],
    )
    starts = F.slice(array_prepend("ends", col("end_before")), 1, size("ends"))
    spans = arrays_zip(starts.alias("start"), col("ends").alias("end"))
    docs_df = offsets_df.select("*", posexplode(spans).alias("place", "span"))
    is_terminated = ~(col("cut_off") & (col("span.end") == col("last_end")))
    return docs_df.select(
        "path",
        (col("documents_before") + col("place")).alias("ordinal"),
        "span.start",
        (col("span.end") - col("span.start") - is_terminated.cast("long")).alias(
            "n_tokens"
        ),
        is_terminated.alias("terminated"),
    )


def _scan_blocks(
    end_id: int, id_bytes: int, block_tokens: int, batches: Batches
) -> Iterator[Columns]:
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        path = row["path"]
        block_start = row["block"] * block_tokens
        total_tokens, trailing_bytes = divmod(row["length"], id_bytes)
        if trailing_bytes:
            raise ValueError(
                f"{path} does not hold a whole number of {id_bytes}-byte ids"
            )
        num_tokens = min(block_tokens, total_tokens - block_start)
        with open_input_file(path) as token_file:
            content = token_file.read_at(num_tokens * id_bytes, block_start * id_bytes)
        is_end = np.frombuffer(content, f"<u{id_bytes}", num_tokens) == end_id
        is_unterminated = block_start + num_tokens == total_tokens and not is_end[-1]
        is_end[-1] |= is_unterminated
        ends = block_start + np.flatnonzero(is_end) + 1
        if len(ends):
            yield [path], [row["block"]], [ends], [len(ends)], ends[-1:], [
                is_unterminated
            ]
