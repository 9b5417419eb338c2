"""Tests for storing token IDs in seekable files. All file corruption is synthetic."""

import io
import os
import zlib

import numpy as np
import pytest
import zstandard
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    create_documents_df,
    create_edge_case_df,
    edge_case_rows,
    create_padded_df,
)
from tests.support import column, rows
from watchfloor.llm import queries
from watchfloor.llm.kernels.seekable import FrameReader, FrameWriter
from watchfloor.llm.token_files import TextEncoder, read_token_files, write_token_files


@pytest.fixture(scope="module")
def encoder(tokenizer_dir):
    return TextEncoder.load(tokenizer_dir / "word_bpe_49k.json", word_by_word=True)


def reference_token_ids(path, texts):
    tokenizer = Tokenizer.from_file(str(path))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_token_files_query_matches_reference_tokenizer(
    spark, data_dir, documents, tokenizer_dir
):
    expected = reference_token_ids(
        tokenizer_dir / "word_bpe_49k.json", [row["text"] for row in documents]
    )
    actual = rows(queries.token_files(spark, data_dir), "doc_id")
    offset = 0
    for ids, row in zip(expected, actual, strict=True):
        checksum = zlib.crc32(np.array([*ids, 1], "<u4"))
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (
            offset,
            len(ids) + 1,
            checksum,
        )
        offset += len(ids) + 1


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_edge_case_texts_match_reference_tokenizer_after_round_trip(
    spark, tmp_path, tokenizer_dir, name, by_word
):
    path = tokenizer_dir / f"{name}.json"
    texts = [" ΟΔΟΣ  İ é ́x", "it's\xa0a b\x1cc\x0b", "\xa0 　", "a<|endoftext|>1"]
    write_token_files(
        create_documents_df(spark, texts),
        str(tmp_path),
        TextEncoder.load(path, by_word),
        70_000,
    )
    actual = column(read_token_files(spark, str(tmp_path)), "token_ids", "doc_id")
    assert actual == [[*ids, 70_000] for ids in reference_token_ids(path, texts)]


def test_word_by_word_mode_rejects_tokenizer_that_encodes_whitespace(tokenizer_dir):
    with pytest.raises(ValueError, match="white space"):
        TextEncoder.load(tokenizer_dir / "byte_bpe_50k.json", word_by_word=True)


def test_shards_are_valid_zstandard_and_only_requested_frames_are_read(
    spark, tmp_path, encoder
):
    output_dir = str(tmp_path)
    write_token_files(
        create_documents_df(spark, [f"text {n} " * 9 for n in range(60)]),
        output_dir,
        encoder,
        1,
    )
    all_rows = rows(read_token_files(spark, output_dir), "doc_id")
    shards = sorted(tmp_path.glob("frames/*.zst"))
    concatenated = io.BytesIO(b"".join(path.read_bytes() for path in shards))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(concatenated, read_across_frames=True)
        .read()
    )
    all_ids = [token_id for row in all_rows for token_id in row["token_ids"]]
    assert np.frombuffer(decompressed, "<u2").tolist() == all_ids

    shards[0].write_bytes(b"\x00" + shards[0].read_bytes()[1:])
    (tmp_path / "frames/0000000-0.zst").write_bytes(b"left by a lost executor")
    requested_ids_df = create_padded_df(
        spark, "doc_id long", [(1,), (1,), (59,), (77,), (None,)]
    )
    assert (
        rows(read_token_files(spark, output_dir, requested_ids_df), "doc_id")
        == all_rows[1::58]
    )
    with pytest.raises(PythonException, match="Frame 0 is damaged"):
        read_token_files(spark, output_dir).collect()


def test_worker_crash_mid_shard_causes_no_data_loss_or_duplicates(
    spark, tmp_path, tokenizer_dir, encoder
):
    class CrashingEncoder(TextEncoder):
        def encode(self, batches):
            for ids in TextEncoder.encode(self, batches):
                yield ids
                if TaskContext.get().attemptNumber() == 0:
                    os._exit(1)

    texts = [f"text {n} " * n for n in range(40)]
    write_token_files(
        create_documents_df(spark, texts),
        str(tmp_path),
        CrashingEncoder(encoder.tokenizer),
        1,
    )
    actual = rows(read_token_files(spark, str(tmp_path)), "doc_id")
    expected = [
        [*ids, 1]
        for ids in reference_token_ids(tokenizer_dir / "word_bpe_49k.json", texts)
    ]
    assert [row["token_ids"] for row in actual] == expected
    assert [row["start"] for row in actual] == np.cumsum(
        [0, *map(len, expected[:-1])]
    ).tolist()
    committed_count = spark.read.parquet(f"{tmp_path}/shards").count()
    assert len(list(tmp_path.glob("frames/*.zst"))) == 2 * committed_count


def test_frame_reader_detects_corruption_and_truncation():
    content, sink = bytes(range(40)), io.BytesIO()
    writer = FrameWriter(sink, level=3)
    writer.write(content)
    frame_size = sink.tell()
    writer.finish()
    intact = sink.getvalue()
    assert FrameReader(io.BytesIO(intact)).read(0) == content
    bit_flipped = [
        intact[:i] + bytes([intact[i] ^ 1]) + intact[i + 1 :] for i in range(frame_size)
    ]
    for corrupted in (
        *bit_flipped,
        *(intact[:size] for size in range(len(intact))),
        intact[1:],
    ):
        with pytest.raises(ValueError):
            FrameReader(io.BytesIO(corrupted)).read(0)


def test_handles_edge_case_rows(spark, tmp_path, tokenizer_dir, encoder):
    write_token_files(create_edge_case_df(spark), f"{tmp_path}/odd", encoder, 1)
    actual = rows(read_token_files(spark, f"{tmp_path}/odd"), "start")
    assert [row["doc_id"] for row in actual] == [
        -(2**63),
        1,
        2,
        3,
        4,
        4,
        4,
        5,
        None,
        None,
    ]
    expected = reference_token_ids(
        tokenizer_dir / "word_bpe_49k.json", [row[1] for row in edge_case_rows()]
    )
    assert sorted(row["token_ids"][:-1] for row in actual) == sorted(expected)
    write_token_files(create_documents_df(spark, []), f"{tmp_path}/empty", encoder, 1)
    assert rows(read_token_files(spark, f"{tmp_path}/empty")) == []
