"""Byte-level byte-pair encoding (BPE) and decoding using a token rank file. Requires no shuffle."""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, size

from watchfloor.functions.columns import with_pushdown_barrier
from watchfloor.llm.documents import pack_columns, sanitize_text, unpack_columns
from watchfloor.llm.kernels.arrays import (
    to_bytes_and_offsets,
    lengths_to_offsets,
    concat_lists_by_offsets,
    slice_by_bytes,
)
from watchfloor.llm.kernels.memo import TEXT_BYTES_PER_BATCH, WordTokenCache
from watchfloor.llm.kernels.merges import BpeMerger

# The GPT-2 pre-tokenization pattern. Tokens never cross a match boundary.
PRETOKENIZE_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# The vocabulary size is capped because every task receives a full copy.
MAX_TOKENS = 1_000_000


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens ordered by rank. A token's rank is also its id."""

    tokens: tuple[bytes, ...]

    def __post_init__(self) -> None:
        if len(self.tokens) > MAX_TOKENS:
            raise ValueError(
                f"There are {len(self.tokens)} tokens; the limit is {MAX_TOKENS}."
            )
        if len({token for token in self.tokens if len(token) == 1}) < 256:
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Read a local ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        if sorted(tokens_by_rank) != list(range(len(tokens_by_rank))):
            raise ValueError(f"The ranks in {path} must count from 0 without gaps.")
        return cls(tuple(tokens_by_rank[rank] for rank in range(len(tokens_by_rank))))


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode the full text as token ids, without special tokens; empty for null or empty text."""
    merger = BpeMerger(vocabulary.tokens)

    @arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, merger)

    return bpe_encode(sanitize_text(text))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes; null if the array is null or contains a null or unknown id."""
    tokens = pa.array(vocabulary.tokens, pa.binary())

    @arrow_udf("binary")
    def bpe_decode(id_lists: pa.Array) -> pa.Array:
        return pc.if_else(
            id_lists.is_valid(), _decode_token_ids(id_lists, tokens), None
        )

    return bpe_decode(ids)


def encode_and_verify(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each ``text`` and decode the result in a single pass, for round-trip verification.

    Adds ``token_ids``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian 32-bit integers)
    and ``decoded``, the bytes decoded from the ids. Null text is treated as empty. Rows are
    processed independently, so document ids and duplicate rows have no effect, and texts and words
    may have any length. Other columns pass through unless an output column has the same name.
    """
    merger = BpeMerger(vocabulary.tokens)
    tokens = pa.array(vocabulary.tokens, pa.binary())

    def hash_and_decode(ids: pa.ListArray) -> pa.StructArray:
        digests = [
            sha256(row.values.to_numpy().astype("<u4")).hexdigest() for row in ids
        ]
        fields = [ids, pa.array(digests, pa.string()), _decode_token_ids(ids, tokens)]
        return pa.StructArray.from_arrays(fields, ["ids", "digest", "decoded"])

    @arrow_udf("struct<ids: array<int>, digest: string, decoded: binary>")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(hash_and_decode, _encode_batches(batches, merger))

    return unpack_columns(
        pack_columns(
            docs, trip=with_pushdown_barrier(bpe_round_trip(sanitize_text("text")))
        ),
        token_ids=col("trip.ids"),
        n_tokens=size("trip.ids").cast("long"),
        ids_sha256=col("trip.digest"),
        decoded=col("trip.decoded"),
    )


def _encode_batches(
    batches: Iterator[pa.Array], merger: BpeMerger
) -> Iterator[pa.ListArray]:
    """Encode a task's texts, yielding their token ids in small batches in input order."""
    token_cache = WordTokenCache(partial(_encode_words, merger=merger))
    for texts in batches:
        for chunk in slice_by_bytes(texts, TEXT_BYTES_PER_BATCH):
            yield from token_cache.encode(_split_before_spaces(chunk))


def _split_before_spaces(texts: pa.Array) -> pa.ListArray:
    """Split each text before every space that is guaranteed to be followed by non-whitespace.

    A ``PRETOKENIZE_PATTERN`` match starts at each such space, and the preceding matches are the
    same as if the text ended there. The pattern therefore only has to run once per distinct word.
    """
    data, offsets = to_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    next_bytes = data[spaces + 1]
    precedes_word = (next_bytes > ord(" ")) & ~np.isin(
        next_bytes, UNICODE_SPACE_LEAD_BYTES
    )
    is_boundary[spaces[precedes_word & ~is_boundary[spaces + 1]]] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(np.searchsorted(boundaries, offsets), words)


def _encode_words(words: pa.Array, merger: BpeMerger) -> pa.ListArray:
    matches = list(map(PRETOKENIZE_PATTERN.findall, words.to_pylist()))
    pretokens = pa.array(
        list(chain.from_iterable(matches)), pa.binary()
    ).dictionary_encode()
    ids = merger.encode(pretokens.dictionary).take(pretokens.indices)
    return concat_lists_by_offsets(ids, lengths_to_offsets(map(len, matches)))


def _decode_token_ids(id_lists: pa.ListArray, tokens: pa.BinaryArray) -> pa.BinaryArray:
    ids = id_lists.values
    is_known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    token_bytes = pa.ListArray.from_arrays(
        id_lists.offsets, tokens.take(pc.if_else(is_known, ids, None))
    )
    return pc.binary_join(token_bytes, b"")
