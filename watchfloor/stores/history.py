"""Per-IP history, persisted across runs and micro-batches."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, zeroifnull

from watchfloor.operators.history import (
    compute_history_updates,
    enrich,
    with_stored_history,
)
from watchfloor.schemas import TABLE_SCHEMAS
from watchfloor.sources import files
from watchfloor.sources.tables import empty_table
from watchfloor.stores.tables import KeyedTable

logger = logging.getLogger(__name__)

HISTORY_SCHEMA = TABLE_SCHEMAS["ip_history"]

# Substrings of Spark and Parquet errors that indicate missing or corrupt files, as opposed to a
# cluster or network failure, which must fail the job.
_CORRUPTION_ERROR_MARKERS = (
    "PATH_NOT_FOUND",
    "FILE_NOT_EXIST",
    "is not a Parquet file",
    "ChecksumException",
    "ParquetDecodingException",
    "can not read class org.apache.parquet",
    "FAILED_TO_UNCOMPRESS",
)


class HistoryStore:
    """Stores failed-login counts and recent event times per IP, in hash buckets.

    Opening the store reads no data and modifies nothing. A missing store is treated as empty. So is
    a bucket whose files are missing or differ from their recorded size, until they are restored or
    a batch replaces the bucket; other buckets are unaffected. Any other corruption fails the job
    that encounters it and can be repaired with ``rebuild``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._table = KeyedTable(
            spark, path, HISTORY_SCHEMA, "ip", damaged_is_empty=True
        )

    def start_from(self, table_path: str) -> "HistoryStore":
        """Bootstrap a store with no batches from an exported ``ip_history`` table, if readable."""
        if self._table.versions.state.batches or not files.exists(
            self._spark, table_path
        ):
            return self
        defaults = {
            "brute_force_count": zeroifnull("brute_force_count"),
            "event_times": coalesce("event_times", array()),
        }
        try:
            exported_df = self._spark.read.schema(HISTORY_SCHEMA).parquet(table_path)
            self._table.overwrite(exported_df.withColumns(defaults), "import")
        except (Py4JJavaError, PySparkException) as error:
            if not any(marker in str(error) for marker in _CORRUPTION_ERROR_MARKERS):
                raise
            logger.warning(
                "The history at %s is damaged and counts as empty.", table_path
            )
        return self

    def read(self) -> DataFrame:
        """Return one row per IP, with no null values."""
        return self._table.read()

    def describe(self, ip: str) -> DataFrame:
        """Return the failed-login count and event frequency of one IP, reading only its bucket."""
        lookup_df = self._spark.range(1, numPartitions=1).select(lit(ip).alias("ip"))
        return with_stored_history(
            lookup_df, self._table.read(lookup_df).filter(col("ip") == ip), "ip"
        )

    def enrich(
        self, records: DataFrame, order_by: str, batch: str | None = None
    ) -> DataFrame:
        """Enrich records with their running history, using the store's state before ``batch``."""
        return enrich(
            records,
            self._table.read(_filter_records_with_ip(records), before=batch),
            order_by,
        )

    def fold(self, records: DataFrame, order_by: str, batch: str) -> None:
        """Merge normalised records into the store in arrival order. Idempotent per ``batch`` ID."""
        ip_records = _filter_records_with_ip(records)
        self._table.update(
            ip_records,
            batch,
            lambda stored_df: compute_history_updates(stored_df, ip_records, order_by),
        )

    def rebuild(self, records: DataFrame, order_by: str) -> None:
        """Overwrite the store, even if it is corrupt, with history computed from ``records``."""
        history = compute_history_updates(
            empty_table(self._spark, HISTORY_SCHEMA), records, order_by
        )
        self._table.overwrite(history, f"rebuild#{self._table.versions.state.number}")


def _filter_records_with_ip(records: DataFrame) -> DataFrame:
    return records.filter("ip != ''")
