"""Queries for log parsing, normalization and cleaning, with related data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from watchfloor.operators import coverage
from watchfloor.operators.clean import clean, get_rejected_records
from watchfloor.operators.normalize import normalize
from watchfloor.operators.parse import parse_lines
from watchfloor.plans.ingest import ingest_to_json
from watchfloor.schemas import PARSED_FIELDS
from watchfloor.sources.scratch import create_scratch_folder
from watchfloor.sources.tables import read_table


def parse_syslog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse non-blank raw lines into fields. Lines that match no format are kept as UNKNOWN."""
    return parse_lines(_lines(spark, data_dir)).select("line_id", *PARSED_FIELDS.names)


def normalize_parsed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize parsed lines to the common schema: ISO time string, IP, user, tags and defaults."""
    return normalize(read_table(spark, data_dir, "parsed_logs"))


def ingest_syslog_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and normalize raw lines, write them as JSON for the batch job, and read them back."""
    return ingest_to_json(
        _lines(spark, data_dir), create_scratch_folder(spark, "ingest")
    )


def clean_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a message and a valid ``event_time``, parsed to a timestamp."""
    return clean(read_table(spark, data_dir, "log_records"))


def rejected_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records rejected during cleaning, with the reason, to identify faulty sources."""
    return get_rejected_records(read_table(spark, data_dir, "log_records")).select(
        "record_id", "hostname", "event_time", "raw_line", "reason"
    )


def parse_coverage_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by format per source host, to identify sources with unsupported formats."""
    return coverage.count_formats_by_source(_lines(spark, data_dir))


def unparsed_line_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparsed lines by pattern, to prioritize which format to support next."""
    return coverage.count_unparsed_patterns(_lines(spark, data_dir))


def facility_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and distinct hosts per syslog facility and severity."""
    return coverage.count_by_priority(parse_lines(_lines(spark, data_dir)))


def tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parsed records and distinct hosts for each of the six tags."""
    return coverage.count_by_tag(read_table(spark, data_dir, "parsed_logs"))


def ingest_line_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily received line counts by ingestion outcome."""
    return coverage.reconcile_line_counts(_lines(spark, data_dir))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "syslog_lines")
