"""Store a corpus as one array of token ids, with Elias-Fano encoded document boundaries.

The array is sorted by ``doc_id`` and split into parts. The output folder contains:

* ``<part>.ids``: raw little-endian ids of 2 or 4 bytes, suitable for memory mapping.
* ``<part>.index``: ``MAGIC``, the id width (1 byte) and the first ``doc_id`` (8 bytes), followed by
  two Elias-Fano sequences: document boundaries, and document ids relative to the first.
* ``manifest/``: a Parquet table of the parts and their start offsets in the global array.

Each task attempt writes to a unique file name. The manifest is written last and lists only
successful attempts, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import io
import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from starcast.llm.arrays import bounded_slices, to_list_array, lengths_to_offsets
from starcast.llm.binary_files import open_input_file, open_output_file
from starcast.llm.corpus import prepare_texts
from starcast.llm.elias_fano import EliasFano
from starcast.llm.steps import materialize_and_clean_shuffles
from starcast.llm.tasks import Batches, Columns, map_partitions
from starcast.llm.tokenizing import DocumentEncoder
from starcast.operators.scans import prefix_scan
from starcast.storage import files
from starcast.storage.sizing import get_shuffle_parallelism

MAGIC = b"EFINDEX1"

_HEADER = struct.Struct("<8sBq")
_PARTS_SCHEMA = "number int, part string, first_doc_id long, last_doc_id long, documents long, tokens long"
_DOCUMENT_BATCH_SIZE = 16_384
_TOKEN_BATCH_SIZE = 1_000_000


def write_token_files(
    docs_df: DataFrame, folder: str, encoder: DocumentEncoder
) -> None:
    """Tokenize all documents and write the token ids and index to a new or empty ``folder``.

    A null or empty text is encoded as just the end id. Rows with a duplicate ``doc_id`` are all
    written, sorted by text. An empty input produces an empty manifest.
    """
    spark = docs_df.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    partitioned_df = prepare_texts(docs_df).repartitionByRange(
        get_shuffle_parallelism(spark), "doc_id"
    )
    write_partition = partial(_write_part, files.qualify_path(spark, folder), encoder)
    parts_df = materialize_and_clean_shuffles(
        map_partitions(
            partitioned_df.sortWithinPartitions("doc_id", "text"),
            write_partition,
            _PARTS_SCHEMA,
        )
    )
    prefix_scan(parts_df, "number", {"start": "tokens"}).write.parquet(
        files.join_path(folder, "manifest")
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, which lists each part with its document and token ranges."""
    return spark.read.parquet(files.join_path(folder, "manifest"))


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is an array, or a binary value of little-endian 32-bit integers if ``packed`` is true.
    """
    parts_df = read_manifest(spark, folder).repartitionById(
        get_shuffle_parallelism(spark), "number"
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    read_partition = partial(_read_parts, files.qualify_path(spark, folder), packed)
    return map_partitions(parts_df.select("part", "start"), read_partition, schema)


class TokenPart:
    """Random-access reader for one part, given its full path without an extension."""

    def __init__(self, path: str) -> None:
        with open_input_file(f"{path}.index") as index_file:
            index = io.BytesIO(index_file.read())
        magic, self._id_bytes, self._first_doc_id = _HEADER.unpack(
            index.read(_HEADER.size)
        )
        if magic != MAGIC:
            raise ValueError(f"{path}.index is not an index of token ids")
        self._path = path
        self._boundaries = EliasFano.read(index)
        self._doc_ids = EliasFano.read(index)

    def __len__(self) -> int:
        return self._doc_ids.count

    def __getitem__(self, ordinal: int) -> np.ndarray:
        """Return the token ids of the document at zero-based index ``ordinal``."""
        return self.read(*self.starts([ordinal, ordinal + 1]))

    def starts(self, ordinals: np.ndarray) -> np.ndarray:
        """Return document start offsets in the part. Index ``len(self)`` gives its token count."""
        return self._boundaries.select(ordinals).view(np.int64)

    def doc_ids(self, ordinals: np.ndarray) -> np.ndarray:
        """Return the ``doc_id`` for each ordinal."""
        return self._doc_ids.select(ordinals).view(np.int64) + self._first_doc_id

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids from offset ``start`` (inclusive) to ``end`` (exclusive)."""
        with open_input_file(f"{self._path}.ids") as token_file:
            content = token_file.read_at(
                (end - start) * self._id_bytes, start * self._id_bytes
            )
        return np.frombuffer(content, f"<u{self._id_bytes}", end - start)


def _write_part(
    folder: str, encoder: DocumentEncoder, batches: Batches
) -> Iterator[Columns]:
    encoded_batches = encoder.encode(batches)
    if (first_batch := next(encoded_batches, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    part_name = f"part-{partition_id:06d}-{uuid.uuid4().hex}"
    index_entries = []
    with open_output_file(files.join_path(folder, f"{part_name}.ids")) as output:
        for batch in chain([first_batch], encoded_batches):
            output.write(batch.ids.tobytes())
            index_entries.append(np.stack([batch.doc_ids, batch.lengths]))
    doc_ids, lengths = np.concatenate(index_entries, axis=1)
    with open_output_file(files.join_path(folder, f"{part_name}.index")) as output:
        output.write(_HEADER.pack(MAGIC, encoder.id_bytes, doc_ids[0]))
        output.write(EliasFano.encode(lengths_to_offsets(lengths)).to_bytes())
        output.write(
            EliasFano.encode((doc_ids - doc_ids[0]).view(np.uint64)).to_bytes()
        )
    yield [partition_id], [part_name], doc_ids[:1], doc_ids[-1:], [len(doc_ids)], [
        lengths.sum()
    ]


def _read_parts(folder: str, packed: bool, batches: Batches) -> Iterator[Columns]:
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        part = TokenPart(files.join_path(folder, row["part"]))
        for doc_ids, bounds in _iter_read_ranges(part):
            ids = part.read(bounds[0], bounds[-1]).astype("<i4")
            offsets = bounds - bounds[0]
            if packed:
                buffers = [
                    None,
                    pa.py_buffer(4 * offsets.astype(np.int32)),
                    pa.py_buffer(ids),
                ]
                ids_column = pa.Array.from_buffers(pa.binary(), len(doc_ids), buffers)
            else:
                ids_column = to_list_array(offsets, ids)
            yield doc_ids, row["start"] + bounds[:-1], np.diff(bounds), ids_column


def _iter_read_ranges(part: TokenPart) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield document ids and boundaries in batches sized for a single read."""
    for start in range(0, len(part), _DOCUMENT_BATCH_SIZE):
        ordinals = np.arange(start, min(start + _DOCUMENT_BATCH_SIZE, len(part)) + 1)
        doc_ids = part.doc_ids(ordinals[:-1])
        bounds = part.starts(ordinals)
        for batch_slice in bounded_slices(np.diff(bounds), _TOKEN_BATCH_SIZE):
            yield doc_ids[batch_slice], bounds[batch_slice.start : batch_slice.stop + 1]
