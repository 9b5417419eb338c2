"""Ingestion jobs that turn raw lines into parsed, normalised or triaged records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from watchfloor.operators.analysis import to_documents
from watchfloor.operators.parse import parse_lines
from watchfloor.plans.settings import Settings
from watchfloor.schemas import RECORD_FIELDS
from watchfloor.sources.json_logs import read_json_logs, write_json_logs
from watchfloor.sources.log_files import (
    Source,
    damaged_files,
    read_first_lines,
    read_numbered_lines,
)
from watchfloor.sources.tables import overwrite_table

PREVIEW_LINES = 5


def parse_files(
    spark: SparkSession, input_path: str, output_dir: str | None = None
) -> DataFrame:
    """Parse every non-blank line of a log file or directory, with its file name and line number.

    If ``output_dir`` is set, files that cannot be fully read are reported there.
    """
    if output_dir:
        report_corrupt_files(spark, input_path, output_dir)
    return parse_lines(read_numbered_lines(spark, input_path).drop("path", "file_no"))


def report_corrupt_files(
    spark: SparkSession, source: Source, output_dir: str
) -> DataFrame:
    """Overwrite the ``damaged_files`` quarantine table under ``output_dir``."""
    corrupt_files_df = damaged_files(spark, source).hint("rebalance")
    return overwrite_table(corrupt_files_df, f"{output_dir}/damaged_files")


def preview_files(
    spark: SparkSession, input_path: str, count: int = PREVIEW_LINES
) -> DataFrame:
    """Parse the first ``count`` lines of each file to check a new source before loading it."""
    return parse_lines(read_first_lines(spark, input_path, count)).drop("parsed_at")


def triage_files(
    spark: SparkSession, input_path: str, settings: Settings = Settings()
) -> DataFrame:
    """Analyse each raw log line independently and return nested documents with source locations."""
    analyzed_df = settings.analyzer(spark)(
        settings.records(read_numbered_lines(spark, input_path))
    )
    with_source_df = analyzed_df.withColumn("source", struct("file_name", "line_no"))
    return to_documents(with_source_df, "source", RECORD_FIELDS.names)


def ingest_to_json(
    lines: DataFrame, output_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Parse and normalise raw lines into ``json`` under ``output_dir``, for ``plans.etl`` to load.

    Records are not cleaned, and ``line_id`` is preserved if present. Returns the records read back
    from the written files.
    """
    json_dir = f"{output_dir}/json"
    id_cols = [name for name in lines.columns if name == "line_id"]
    write_json_logs(
        settings.records(lines).select(*id_cols, *RECORD_FIELDS.names), json_dir
    )
    return read_json_logs(lines.sparkSession, json_dir, id_cols).drop("file_name")
