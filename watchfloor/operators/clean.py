"""Cleaning of normalised records. Supports batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from watchfloor.functions.columns import with_pushdown_barrier
from watchfloor.functions.syslog import DEFAULT_SEVERITY
from watchfloor.functions.times import parse_iso_timestamp

MALFORMED = "malformed"
NO_MESSAGE = "no_message"
BAD_TIMESTAMP = "bad_timestamp"


def clean(records: DataFrame) -> DataFrame:
    """Parse ``event_time`` as a timestamp, default null severities and drop invalid records.

    A record is invalid if its message is null or its time is not a valid ISO 8601 timestamp.
    """
    return (
        records.filter(col("message").isNotNull())
        .withColumns(
            {
                "event_time": with_pushdown_barrier(
                    parse_iso_timestamp(col("event_time"))
                ),
                "severity": coalesce("severity", lit(DEFAULT_SEVERITY)),
            }
        )
        .filter(col("event_time").isNotNull())
    )


def rejection_reason() -> Column:
    """Return the reason ``clean`` would drop a record, or null if the record is valid."""
    return when(col("message").isNull(), NO_MESSAGE).when(
        parse_iso_timestamp(col("event_time")).isNull(), BAD_TIMESTAMP
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return exactly the records that ``clean`` drops, unchanged except for an added ``reason``."""
    return records.withColumn("reason", rejection_reason()).filter(
        col("reason").isNotNull()
    )
