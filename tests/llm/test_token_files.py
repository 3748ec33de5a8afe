"""Token IDs round-trip through indexed and unindexed token files."""

import io
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from starcast.llm import queries
from starcast.llm.elias_fano import EliasFano
from starcast.llm.token_counts import count_tokens, list_token_files
from starcast.llm.token_files import (
    TokenPart,
    read_manifest,
    read_token_files,
    write_token_files,
)
from starcast.llm.tokenizing import DocumentEncoder, resolve_tokenizer_file
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import assert_same_rows, collect_by_key


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 40), max_size=700))
@settings(deadline=None)
def test_elias_fano_round_trip(values):
    values.sort()
    serialized = EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    reversed_indices = np.arange(len(values))[::-1]
    assert (
        EliasFano.read(io.BytesIO(serialized)).select(reversed_indices).tolist()
        == values[::-1]
    )


def test_elias_fano_encodes_offsets_in_near_optimal_space():
    end_offsets = np.random.default_rng(0).integers(1, 2000, 100_000).cumsum()
    encoded = EliasFano.encode(end_offsets)
    assert (
        8 * len(encoded.to_bytes()) / len(end_offsets)
        < np.log2(end_offsets[-1] / len(end_offsets)) + 2.25
    )
    assert (encoded.select(np.arange(len(end_offsets))) == end_offsets).all()
    with pytest.raises(IndexError):
        encoded.select([len(end_offsets)])
    with pytest.raises(ValueError, match="descend"):
        EliasFano.encode(end_offsets[::-1])


@pytest.mark.parametrize(
    ("name", "end_id", "by_word"),
    [("word_bpe_49k.json", 1, True), ("byte_bpe_50k.json", 70_000, False)],
)
def test_token_files_contain_all_ids_in_order(
    spark, tmp_path, whole_text_encoder, name, end_id, by_word
):
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *(generate_prose(seed, seed) for seed in range(60))], -20
        )
    )
    texts |= {-(2**63): "least ~ a~", 2**63 - 1: generate_prose(0, 50_000)}
    output_dir = tmp_path / "token files"
    encoder = DocumentEncoder(spark, resolve_tokenizer_file(name), end_id, by_word)
    write_token_files(documents(spark, texts), str(output_dir), encoder)
    (output_dir / "part-000000-left-by-a-lost-task.ids").write_bytes(b"\1\2\3")

    encode = whole_text_encoder(name)
    expected = {}
    all_ids = []
    for doc_id, text in sorted(texts.items()):
        ids = [*encode(text), end_id]
        expected[doc_id] = (len(all_ids), len(ids), ids)
        all_ids += ids
    assert (
        collect_by_key(read_token_files(spark, str(output_dir)), "doc_id") == expected
    )

    parts = [
        row.part
        for row in read_manifest(spark, str(output_dir)).orderBy("start").collect()
    ]
    stored_ids = [
        np.fromfile(output_dir / f"{part}.ids", f"<u{encoder.id_bytes}")
        for part in parts
    ]
    assert len(parts) > 1
    assert np.concatenate(stored_ids).tolist() == all_ids
    assert TokenPart(f"file:{output_dir}/{parts[0]}")[4].tolist() == expected[-17][2]
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, texts), str(output_dir), encoder)


def test_by_word_encoding_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        DocumentEncoder(
            spark, resolve_tokenizer_file("byte_bpe_50k.json"), 1, by_word=True
        )


def test_token_file_report_matches_reference_encoding(
    spark, small_dir, sample_texts, whole_text_encoder
):
    encode = whole_text_encoder("word_bpe_49k.json")
    expected = []
    offset = 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = np.array([*encode(text), 1], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_same_rows(queries.token_id_files(spark, small_dir).collect(), expected)


@pytest.mark.parametrize(("id_bytes", "block_tokens"), [(2, 1), (2, 7), (4, 100_000)])
def test_count_tokens_handles_documents_spanning_blocks(
    spark, tmp_path, id_bytes, block_tokens
):
    rng = random.Random(0)
    end_id = 0x0101
    expected = []
    file_specs = {
        "mixed.bin": ([0, 0, 6, 7, 300, *(rng.randrange(20) for _ in range(60))], 0),
        "cut off.bin": ([3, 13], 9),
        "endless.bin": ([], 14),
        "empty.bin": ([], 0),
    }
    for name, (lengths, tail_length) in file_specs.items():
        ids = []
        for ordinal, length in enumerate(
            [*lengths, tail_length] if tail_length else lengths
        ):
            terminated = ordinal < len(lengths)
            expected.append(
                (f"file:{tmp_path / name}", ordinal, len(ids), length, terminated)
            )
            # When adjacent, these IDs contain the separator's bytes at an unaligned offset.
            ids += rng.choices([0x0100, 0x0001], k=length) + [end_id] * terminated
        np.array(ids, f"<u{id_bytes}").tofile(tmp_path / name)
    (tmp_path / "notes.txt").write_text("not tokens")

    files_df = list_token_files(spark, str(tmp_path), "*.bin")
    edge_case_df = (
        files_df.union(files_df)
        .union(spark.sql("SELECT NULL, NULL"))
        .selectExpr("*", "0 block")
    )
    assert_same_rows(
        count_tokens(edge_case_df, end_id, id_bytes, block_tokens).collect(), expected
    )


def test_count_tokens_accepts_empty_directory_and_rejects_truncated_id(spark, tmp_path):
    assert count_tokens(list_token_files(spark, str(tmp_path)), 1).count() == 0
    (tmp_path / "torn.bin").write_bytes(b"\1\0\1")
    with pytest.raises(PySparkException, match="whole number"):
        count_tokens(list_token_files(spark, str(tmp_path)), 1)
