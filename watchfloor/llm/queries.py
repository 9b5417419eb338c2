"""Queries that run each operator on a full table in a data directory, with production settings.

The directory holds ``documents``, ``labels`` and ``embeddings`` as ``<name>.parquet``. Vocabularies
are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from itertools import cycle
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, crc32, sha2

from watchfloor.llm.byte_bpe import Vocabulary, encode_and_verify
from watchfloor.llm.embedding_dedup import find_near_duplicate_vectors
from watchfloor.llm.language import train_language_model
from watchfloor.llm.licenses import scan_licenses
from watchfloor.llm.line_dedup import remove_repeated_lines
from watchfloor.llm.mixing import MixPlan, plan_mix
from watchfloor.llm.quality import SIGNAL_COLUMNS, calibrate
from watchfloor.llm.simhash import find_near_duplicates
from watchfloor.llm.substring_dedup import (
    CLAUSE_PATTERN,
    LINE_PATTERN,
    remove_repeated_passages,
)
from watchfloor.llm.token_files import TextEncoder, read_token_files, write_token_files
from watchfloor.sources.scratch import create_scratch_folder
from watchfloor.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
END_OF_DOCUMENT_ID = 1
MIN_PASSAGE_WORDS = 20
MIN_COSINE = 0.93
NUM_FOLDS = 5


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table))


def load_byte_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level BPE vocabulary of 50,256 ranks."""
    return Vocabulary.load(_tokenizer_file(tokenizer_dir, "byte_bpe_50k.tiktoken"))


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a corpus-sized mix with source weights cycling through 5, 2 and 1."""
    return plan_mix(
        docs, weights=lambda sources: cycle(SOURCE_WEIGHTS), share=1.0, max_repeats=3
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows and report the lines removed from each text."""
    return remove_repeated_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and filter result, calibrated per language."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    evaluated_df = calibrate(docs, read(spark, data_dir, "labels")).judge(docs)
    return evaluated_df.select(
        "doc_id", *SIGNAL_COLUMNS, "base_failed", "kept", "failed_rules"
    )


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all token ids to seekable files and read back each document's offset and checksum."""
    output_dir = create_scratch_folder(spark, "tokens")
    tokenizer_path = _tokenizer_file(tokenizer_dir, "word_bpe_49k.json")
    encoder = TextEncoder.load(tokenizer_path, word_by_word=True)
    write_token_files(
        read(spark, data_dir, "documents"), output_dir, encoder, END_OF_DOCUMENT_ID
    )
    tokens_df = read_token_files(spark, output_dir, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the known licences that match each document's full text or one of its lines."""
    return scan_licenses(read(spark, data_dir, "documents"))


def byte_bpe(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning digests of its token ids and decoded bytes."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return encode_and_verify(docs, load_byte_vocabulary(tokenizer_dir)).select(
        "doc_id", "n_tokens", "ids_sha256", sha2("decoded", 256).alias("decoded_sha256")
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and component, at a Hamming distance of at most 2."""
    return find_near_duplicates(read(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, with its source's target."""
    mix_plan = plan_standard_mix(read(spark, data_dir, "documents"))
    targets_df = mix_plan.sources.withColumn("sources", array("source"))
    return mix_plan.documents.join(broadcast(targets_df), "sources").select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language, holding out one fifth of the documents from training."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    is_held_out = (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)
    predictions_df = train_language_model(docs.filter(~is_held_out)).predict(
        docs.drop("lang")
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of duplicate lines or clauses that span at least 20 words."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(
        docs, units=(LINE_PATTERN, CLAUSE_PATTERN), min_words=MIN_PASSAGE_WORDS
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count and component within its label, at cosine >= 0.93."""
    return find_near_duplicate_vectors(read(spark, data_dir, "embeddings"), MIN_COSINE)


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
