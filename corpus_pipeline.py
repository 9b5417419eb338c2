"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``documents.parquet`` and
``labels.parquet``. Each stage consumes the full output of the previous one, and all but the last
preserve the input schema. Nulls, duplicate rows and extra columns are handled as documented by
the stage's operator, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

After an interruption, rerun the same command to resume from the first incomplete stage.
"""

import argparse
import json
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, sha2, when, xxhash64

from watchfloor.llm.byte_bpe import encode_and_verify
from watchfloor.llm.documents import WORD_PATTERN, pack_columns, unpack_columns
from watchfloor.llm.line_dedup import remove_repeated_lines
from watchfloor.llm.quality import calibrate
from watchfloor.llm.queries import load_byte_vocabulary, read, plan_standard_mix
from watchfloor.llm.simhash import drop_near_duplicates
from watchfloor.session import build_session
from watchfloor.sources import files
from watchfloor.sources.scratch import create_scratch_folder, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


@dataclass(frozen=True)
class StageCheckpoint:
    """Metadata for a completed stage: its input identifier, Parquet folder and row count."""

    name: str
    made_from: str
    folder: str
    rows: int


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    rules = calibrate(docs, read(spark, sf_dir, "labels"))
    evaluated_df = rules.judge(
        pack_columns(docs, **{name: col(name) for name in ("doc_id", "text", "lang")})
    )
    return unpack_columns(evaluated_df.filter("kept"))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows and update ``n_chars``.

    A document is dropped if the removal leaves it with no words.
    """
    # Pack the row to avoid column name collisions, and blank its text so it is cheap to carry.
    packed_df = pack_columns(docs, doc_id=col("doc_id"), text=col("text"))
    packed_df = packed_df.withColumn("row", col("row").withField("text", lit("")))
    has_removed_lines = col("n_removed_lines") > 0
    cleaned_df = remove_repeated_lines(packed_df).filter(
        ~has_removed_lines | col("text").rlike(WORD_PATTERN)
    )
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_columns["n_chars"] = when(has_removed_lines, length).otherwise(
            col("row.n_chars")
        )
    return unpack_columns(cleaned_df, **updated_columns)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight; a document may appear up to three times with the same id."""
    return plan_standard_mix(docs).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, with digests of the ids and of the decoded bytes."""
    encoded_df = encode_and_verify(
        docs.select("doc_id", "text"), load_byte_vocabulary()
    )
    decoded_digest = sha2("decoded", 256).alias("decoded_sha256")
    return encoded_df.select(
        "doc_id", "n_tokens", "ids_sha256", decoded_digest, "token_ids"
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_dedup", dedup_documents),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared scratch folder.

    A stage's output is deleted once the next one is written, so at most two copies of the corpus
    are stored at a time.
    """
    docs = read(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        docs = _write_stage(stage, docs, sf_dir, f"{folder}/rows")
        if previous_folder:
            files.remove_managed_folder(spark, previous_folder)
        previous_folder = folder
    return docs


def run_resumable(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> list[StageCheckpoint]:
    """Like ``run``, but checkpoint every stage under ``output_dir`` and skip completed stages.

    Each attempt writes to a new folder, which is recorded in ``<stage>.json`` only after the write
    completes, so partial output is never read. If an input file has changed, all stages rerun.
    To rerun a stage and those downstream, for example with new settings, delete its JSON marker.
    """
    docs = read(spark, sf_dir, "documents")
    input_id = _input_fingerprint(spark, sf_dir)
    checkpoints = []
    for name, stage in STAGES:
        marker = f"{output_dir}/{name}.json"
        checkpoint = _read_marker(spark, marker)
        if checkpoint is None or checkpoint.made_from != input_id:
            folder = files.new_managed_path(output_dir, name)
            row_count = _write_stage(stage, docs, sf_dir, folder).count()
            checkpoint = StageCheckpoint(name, input_id, folder, row_count)
            files.write_text(spark, marker, json.dumps(asdict(checkpoint)))
        checkpoints.append(checkpoint)
        docs = spark.read.parquet(checkpoint.folder)
        input_id = checkpoint.folder
    return checkpoints


def main() -> None:
    """Run or resume the pipeline, and print each stage's row count and output folder."""
    parser = argparse.ArgumentParser(
        description="Turn documents into a tokenised training mix."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder for all stages; the last one is the result"
    )
    args = parser.parse_args()
    for checkpoint in run_resumable(
        build_session("corpus-pipeline"), args.data, args.output
    ):
        print(f"{checkpoint.name:14} {checkpoint.rows:>15,} rows  {checkpoint.folder}")


def _write_stage(stage: Stage, docs: DataFrame, sf_dir: str, folder: str) -> DataFrame:
    """Write a stage's output to a new folder, delete its scratch tables and read the output back."""
    spark = docs.sparkSession
    with scratch_scope(spark):
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(folder)
    return spark.read.schema(result_df.schema).parquet(folder)


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Hash the input files' paths, sizes and modification times without reading data columns."""
    file_hash = xxhash64(
        *[f"_metadata.file_{field}" for field in ("path", "size", "modification_time")]
    )
    documents, labels = (
        read(spark, sf_dir, table).select(file_hash.alias("stamp"))
        for table in ("documents", "labels")
    )
    return str(documents.union(labels).distinct().agg(bit_xor("stamp")).first()[0])


def _read_marker(spark: SparkSession, marker: str) -> StageCheckpoint | None:
    """Load a checkpoint; return None if its marker is missing or truncated or its folder is gone."""
    if not files.exists(spark, marker):
        return None
    try:
        checkpoint = StageCheckpoint(**json.loads(files.read_text(spark, marker)))
    except ValueError:
        return None
    return checkpoint if files.exists(spark, checkpoint.folder) else None


if __name__ == "__main__":
    main()
