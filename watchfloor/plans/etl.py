"""Batch ETL job that builds a feature table and per-IP profiles from JSON logs."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from watchfloor.operators.clean import clean
from watchfloor.operators.flags import with_flags
from watchfloor.operators.profiles import profiles
from watchfloor.operators.trailing import with_window_features
from watchfloor.plans.ingest import report_corrupt_files
from watchfloor.sources.json_logs import read_json_logs, read_rejected_lines
from watchfloor.sources.scratch import materialize_if_large
from watchfloor.sources.tables import overwrite_table


class FeatureOutputs(NamedTuple):
    """The two tables written by an ETL run."""

    features: DataFrame
    ip_aggregates: DataFrame


def run_etl(spark: SparkSession, input_dir: str, output_dir: str) -> FeatureOutputs:
    """Load and clean a directory of JSON logs, then overwrite both output tables."""
    events = clean(read_json_logs(spark, input_dir).drop("file_name"))
    features = overwrite_table(build_features(events), f"{output_dir}/features")
    aggregates = overwrite_table(profiles(features), f"{output_dir}/ip_aggregates")
    return FeatureOutputs(features, aggregates)


def quarantine(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the lines that ``run_etl`` rejects, with reasons, to ``quarantine`` in ``output_dir``.

    Files that cannot be fully read are listed in ``damaged_files`` in the same directory.
    """
    report_corrupt_files(spark, input_dir, output_dir)
    return overwrite_table(
        read_rejected_lines(spark, input_dir), f"{output_dir}/quarantine"
    )


def build_features(events: DataFrame) -> DataFrame:
    """Add all nine features to newly parsed and cleaned events.

    The window step scans large inputs more than once, so they are materialized to avoid reparsing.
    """
    return with_flags(with_window_features(materialize_if_large(events, "events")))
