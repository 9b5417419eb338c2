"""Tests for byte-level BPE, using tiktoken as the reference."""

from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tests.llm.corpus import (
    create_documents_df,
    keeps_clashing_columns,
    create_edge_case_df,
    create_padded_df,
)
from tests.support import column, rows
from watchfloor.llm import queries
from watchfloor.llm.byte_bpe import (
    PRETOKENIZE_PATTERN,
    Vocabulary,
    decode,
    encode,
    encode_and_verify,
)
from watchfloor.llm.kernels import memo
from watchfloor.llm.kernels.merges import BpeMerger


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_byte_vocabulary()


def build_reference_encoder(tokens, pattern=PRETOKENIZE_PATTERN.pattern):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_query_matches_tiktoken(spark, data_dir, documents, vocabulary):
    reference_encode = build_reference_encoder(vocabulary.tokens)
    actual = rows(queries.byte_bpe(spark, data_dir), "doc_id")
    for document, row in zip(documents, actual, strict=True):
        text = document["text"] or ""
        expected_ids = np.array(reference_encode(text), "<u4")
        assert (row["n_tokens"], row["ids_sha256"]) == (
            len(expected_ids),
            sha256(expected_ids).hexdigest(),
        )
        assert row["decoded_sha256"] == sha256(text.encode()).hexdigest()


def test_merge_ties_resolve_to_leftmost_pair_for_any_piece_length():
    rng = Random(6)
    merged_tokens = {
        bytes(rng.choices(b"ab", k=rng.randint(2, 7))): None for _ in range(90)
    }
    tokens = [*(bytes([value]) for value in range(256)), *merged_tokens]
    pieces = [
        "".join(rng.choices(alphabet, k=size))
        for size in range(1, 200)
        for alphabet in ("a", "ab")
    ]
    actual = BpeMerger(tokens).encode(pa.array(pieces, pa.binary())).to_pylist()
    assert actual == list(map(build_reference_encoder(tokens, ".+"), pieces))


def test_round_trips_unicode_whitespace_and_long_words(spark, vocabulary):
    rng = Random(7)
    spaces = [
        *filter(str.isspace, map(chr, range(0x3001))),
        "​",
        "﻿",
        "\x00",
        *" " * 20,
    ]
    pieces = [
        *spaces,
        "'s",
        "'S",
        "'",
        "the",
        "é",
        "—",
        "«",
        "日本",
        "あ",
        "🙂",
        "12",
        "½",
        "!?",
    ] * 2
    texts = ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(3000)]
    texts += ["<|endoftext|>", "x  ", "y", "a" * 30_001, "ab" * 9000, " " * 5000 + "z"]
    actual = create_documents_df(spark, texts).withColumn(
        "ids", encode("text", vocabulary)
    )
    actual = rows(actual.withColumn("bytes", decode("ids", vocabulary)), "doc_id")
    assert [row["ids"] for row in actual] == list(
        map(build_reference_encoder(vocabulary.tokens), texts)
    )
    assert [row["bytes"].decode() for row in actual] == texts


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    id_lists = [[], None, [0, None], [-1], [len(vocabulary.tokens)], [0, 1]]
    ids_df = create_padded_df(
        spark, "key long, ids array<int>", enumerate(id_lists)
    ).coalesce(1)
    decoded = column(
        ids_df.withColumn("bytes", decode("ids", vocabulary)), "bytes", "key"
    )
    assert decoded == [b"", None, None, None, None, b'!"']


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(memo, "REMEMBERED_BYTES", 400)
    cache = memo.WordTokenCache(
        lambda words: pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )
    )
    for step in range(1, 12):
        texts = [[str(number * step) for number in range(9)], [], ["0"]]
        expected = [list("".join(text).encode()) for text in texts]
        assert pa.chunked_array(cache.encode(pa.array(texts))).to_pylist() == expected


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary((b"a", b"b"))


def test_handles_edge_case_rows(spark, vocabulary):
    actual = rows(encode_and_verify(create_edge_case_df(spark), vocabulary))
    reference_encode = build_reference_encoder(vocabulary.tokens)
    assert len(actual) == 10 and keeps_clashing_columns(actual)
    for row in actual:
        text = row["text"] or ""
        assert (row["token_ids"], row["decoded"]) == (
            reference_encode(text),
            text.encode(),
        )
    assert rows(encode_and_verify(create_documents_df(spark, []), vocabulary)) == []
