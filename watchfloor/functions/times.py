"""Timestamp parsing and formatting. Everything is in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_size,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    get,
    greatest,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    struct,
    substring,
    timestamp_seconds,
    to_csv,
    unix_seconds,
    when,
)

from watchfloor.functions.text import unicode_aware

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Spark's cast also accepts bare dates, bare times and zone names, so validate the format first.
ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?\z"
)

# Month abbreviations as defined in RFC 3164.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; null if invalid.

    As everywhere in Spark, an offset may be at most 18 hours.
    """
    has_zone = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    text_with_zone = when(has_zone, text).otherwise(concat(text, lit("Z")))
    return when(text.rlike(ISO_TIMESTAMP_PATTERN), text_with_zone.try_cast("timestamp"))


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format ``timestamp`` as ``YYYY-MM-DDThh:mm:ss.ffffff``; null for null input."""
    # Unlike date_format, the CSV writer accepts the time zone as an option.
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return when(timestamp.isNotNull(), to_csv(struct(timestamp), options))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return floor(
        pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    ).cast("int")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of the hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def time_tokens(time_text: Column) -> Column:
    """Split a yearless timestamp on whitespace; null if the string looks like ISO 8601."""
    looks_iso = time_text.contains("T") | time_text.contains("-")
    return when(
        ~looks_iso, regexp_extract_all(time_text, lit(unicode_aware(r"\S+")), 0)
    )


def to_iso_string(
    time_text: Column, tokens: Column, parsed_at: Column, year: int | None = None
) -> Column:
    """Convert a log timestamp to an unvalidated ISO 8601 string, given its ``time_tokens``.

    A timestamp like ``Dec 24 10:00:00`` uses ``year``, falling back to the year of ``parsed_at``.
    A month not in ``MONTHS`` defaults to January. A missing timestamp defaults to ``parsed_at``;
    any other string is returned unchanged.
    """
    month_name, day, time_of_day = (get(tokens, index) for index in range(3))
    month = greatest(array_position(lit(list(MONTHS)), month_name), lit(1))
    date = concat_ws(
        "-",
        substring(parsed_at, 1, 4) if year is None else lit(f"{year:04d}"),
        lpad(month.cast("string"), 2, "0"),
        when(length(day) < 2, lpad(day, 2, "0")).otherwise(day),
    )
    return (
        when(time_text.isNull() | (time_text == ""), parsed_at)
        .when(array_size(tokens) == 3, concat(date, lit("T"), time_of_day, lit("Z")))
        .otherwise(time_text)
    )
