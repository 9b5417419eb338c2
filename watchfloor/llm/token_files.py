"""On-disk storage for a tokenised corpus, with random access to individual documents.

Directory layout:

- ``frames/*.zst``: shards in the Zstandard seekable format, with one frame of little-endian token
  ids per document. Read in file name order, the documents are sorted by ascending ``doc_id``.
- ``index``: Parquet table mapping each document to its shard and frame.
- ``shards``: Parquet table with each shard's global token offset. It is written last.

Every task attempt writes a uniquely named shard, and Spark commits the index rows of only one
attempt, so orphaned files from a lost executor are never read. Tasks open the shards with
PyArrow, so the directory must be on a shared file system that it supports.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from watchfloor.functions.columns import named
from watchfloor.llm.documents import key_columns, sanitize_text
from watchfloor.llm.kernels.arrays import (
    lengths_to_offsets,
    slice_by_bytes,
    split_words,
)
from watchfloor.llm.kernels.memo import TEXT_BYTES_PER_BATCH, WordTokenCache
from watchfloor.llm.kernels.seekable import FrameReader, FrameWriter
from watchfloor.operators.skew import skew_aware_join
from watchfloor.sources import files

INDEX_SCHEMA = "doc_id long, shard string, frame long, n_tokens long"
SHARDS_SCHEMA = "shard string, shard_start long, id_bytes int"
# The tokenizers library uses a few hundred bytes of memory per input byte in a single call.
BYTES_PER_CALL = 4096
DOCUMENTS_PER_BATCH = 256
WRITE_BUFFER_BYTES = 1024 * 1024


@dataclass(frozen=True)
class TextEncoder:
    """Wrapper around a ``tokenizers.Tokenizer`` that adds no special tokens and never truncates.

    Set ``word_by_word`` only if the tokenizer drops whitespace and no token spans two words. Each
    distinct word is then tokenised once per task, which gives the same ids several times faster.
    """

    tokenizer: Tokenizer
    word_by_word: bool = False

    @classmethod
    def load(cls, path: str | Path, word_by_word: bool = False) -> "TextEncoder":
        """Load an encoder from a local ``tokenizer.json``."""
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encoder = cls(tokenizer, word_by_word)
        text_ids, *per_word_ids = encoder._encode_each(
            pa.array(["one \n two", "one", "two"])
        ).to_pylist()
        if word_by_word and text_ids != sum(per_word_ids, []):
            raise ValueError(
                f"{path} encodes white space, so it cannot work word by word."
            )
        return encoder

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
        """Yield the token ids of each text in a partition, in input order."""
        # Spark has already allocated the other cores to other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        cache = WordTokenCache(self._encode_each)
        for texts in batches:
            for chunk in slice_by_bytes(texts, TEXT_BYTES_PER_BATCH):
                if self.word_by_word:
                    ids = chain.from_iterable(cache.encode(split_words(chunk)))
                else:
                    ids = self._encode_each(chunk)
                yield from (row.values.to_numpy() for row in ids)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        ids, lengths = [], []
        for chunk in slice_by_bytes(texts, BYTES_PER_CALL):
            encoded = self.tokenizer.encode(
                chunk.to_pylist(), is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.int32))
            lengths.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(chunk))
            )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.concatenate(lengths)), np.concatenate(ids)
        )


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    encoder: TextEncoder,
    eos_token_id: int,
    documents_per_shard: int = 50_000,
    compression_level: int = 3,
) -> None:
    """Tokenise each ``text`` in full, append ``eos_token_id`` and write in ``doc_id`` order.

    A null or empty text produces only the EOS token. Rows are not deduplicated; null ids sort last,
    and rows sharing an id are ordered by a hash of their text. Other columns are ignored. Empty
    input produces a valid directory with no shards. ``output_dir`` must not contain an index yet.
    """
    spark = docs.sparkSession
    id_bytes = (
        2 if max(eos_token_id, *encoder.tokenizer.get_vocab().values()) < 2**16 else 4
    )
    base_uri = files.qualify_path(spark, output_dir)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        task_context = TaskContext.get()
        doc_ids = [first_batch["doc_id"]]
        lengths = []
        shard = (
            f"frames/{task_context.partitionId():07}-{task_context.taskAttemptId()}.zst"
        )

        def iter_texts() -> Iterator[pa.Array]:
            yield first_batch["text"]
            for batch in batches:
                doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
                yield batch["text"]

        fs = _get_file_system(base_uri)
        fs.create_dir("frames")
        with fs.open_output_stream(shard, None, WRITE_BUFFER_BYTES) as sink:
            writer = FrameWriter(sink, compression_level)
            for ids in encoder.encode(iter_texts()):
                writer.write(
                    np.append(ids, eos_token_id).astype(f"<u{id_bytes}").tobytes()
                )
                lengths.append(len(ids) + 1)
            writer.finish()
        columns = [
            pa.concat_arrays(doc_ids),
            [shard] * len(writer),
            range(len(writer)),
            lengths,
        ]
        yield pa.record_batch(columns, ["doc_id", "shard", "frame", "n_tokens"])

    shard_count = max(
        spark.sparkContext.defaultParallelism, docs.count() // documents_per_shard
    )
    (
        docs.select(col("doc_id").cast("long"), "text", *named(key_columns()))
        .repartitionByRange(shard_count, "doc_rank", "doc_hash")
        .sortWithinPartitions("doc_rank", "doc_hash")
        .select("doc_id", sanitize_text("text").alias("text"))
        .mapInArrow(write_shard, INDEX_SCHEMA)
        .write.parquet(f"{output_dir}/index")
    )
    # This unpartitioned window has only one row per shard, not one per document.
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    (
        spark.read.schema(INDEX_SCHEMA)
        .parquet(f"{output_dir}/index")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select(
            "shard", shard_start.alias("shard_start"), lit(id_bytes).alias("id_bytes")
        )
        .write.parquet(f"{output_dir}/shards")
    )


def read_token_files(
    spark: SparkSession,
    input_dir: str,
    doc_ids: DataFrame | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    If ``doc_ids`` is given, only the frames matching its ``doc_id`` column are read and
    decompressed; unknown and null ids are ignored. ``as_bytes`` returns the token ids as
    little-endian 32-bit integers in one binary value instead of an array. A corrupt frame fails
    the job only if it is read.
    """
    base_uri = files.qualify_path(spark, input_dir)
    ids_type = pa.binary() if as_bytes else pa.list_(pa.int32())
    int_fields = dict.fromkeys(["doc_id", "start", "n_tokens"], pa.int64())
    schema = pa.schema({**int_fields, "token_ids": ids_type})

    def iter_documents(entries: Iterator[dict]) -> Iterator[dict]:
        for shard, shard_entries in groupby(entries, itemgetter("shard")):
            with _get_file_system(base_uri).open_input_file(shard) as source:
                reader = FrameReader(source)
                for entry in shard_entries:
                    frame, id_bytes = entry["frame"], entry["id_bytes"]
                    ids = np.frombuffer(reader.read(frame), f"<u{id_bytes}").astype(
                        "<i4"
                    )
                    yield {
                        "doc_id": entry["doc_id"],
                        "start": entry["shard_start"]
                        + reader.content_offsets[frame] // id_bytes,
                        "n_tokens": len(ids),
                        "token_ids": ids.tobytes() if as_bytes else ids,
                    }

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for chunk in batched(iter_documents(entries), DOCUMENTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), schema)

    shards = spark.read.schema(SHARDS_SCHEMA).parquet(f"{input_dir}/shards")
    index = (
        spark.read.schema(INDEX_SCHEMA).parquet(f"{input_dir}/index").drop("n_tokens")
    )
    if doc_ids is not None:
        index = index.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")
    shard_count = shards.count()
    ids_ddl = f"token_ids {'binary' if as_bytes else 'array<int>'}"
    return (
        skew_aware_join(
            index, shards, ["shard"], spread_by="frame", table_rows=shard_count
        )
        .repartitionByRange(max(1, shard_count), "shard", "frame")
        .sortWithinPartitions("shard", "frame")
        .mapInArrow(read_frames, f"doc_id long, start long, n_tokens long, {ids_ddl}")
    )


def _get_file_system(base_uri: str) -> FileSystem:
    """Return a PyArrow file system rooted at a Hadoop URI."""
    fs, path = FileSystem.from_uri(base_uri.replace("s3a://", "s3://", 1))
    return SubTreeFileSystem(path, fs)
