"""Normalise parsed lines to the common 13-field schema. Supports batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif

from watchfloor.functions.messages import extract_username, extract_ip, extract_tags
from watchfloor.functions.syslog import DEFAULT_SEVERITY
from watchfloor.functions.text import fold_case
from watchfloor.functions.times import time_tokens, to_iso_string
from watchfloor.operators.parse import parse_lines
from watchfloor.schemas import PARSED_FIELDS, RECORD_FIELDS

# Default values for fields missing from the log line.
DEFAULTS = {
    "hostname": "unknown",
    "process": "unknown",
    "message": "",
    "severity": DEFAULT_SEVERITY,
}


def normalize(parsed: DataFrame, year: int | None = None) -> DataFrame:
    """Derive the ISO timestamp string, source IP, username and tags, and fill in defaults.

    Timestamps without a year use ``year``, which defaults to the year of ``parsed_at``. Columns not
    produced by the parser, such as an ID, pass through and come first in the output.
    """
    schema_columns = {*PARSED_FIELDS.names, *RECORD_FIELDS.names}
    passthrough_columns = [
        name for name in parsed.columns if name not in schema_columns
    ]
    message = col("message")
    time_text = col("time_text")
    empty = lit("")
    # Use a separate projection so each expensive string extraction runs only once per row.
    extracted = parsed.withColumns(
        {
            "ip": extract_ip(message),
            "username": extract_username(message),
            "_folded": fold_case(message),
            "_tokens": time_tokens(time_text),
        }
    )
    return extracted.withColumns(
        {
            "event_time": to_iso_string(
                time_text, col("_tokens"), col("parsed_at"), year
            ),
            "ip": nullif("ip", empty),
            "username": nullif("username", empty),
            "tags": extract_tags(col("_folded")),
            **{name: coalesce(name, lit(value)) for name, value in DEFAULTS.items()},
        }
    ).select(*passthrough_columns, *RECORD_FIELDS.names)


def parse_and_normalize(
    lines: DataFrame, parsed_at: Column | None = None, year: int | None = None
) -> DataFrame:
    """Parse and normalise raw lines, returning one record per non-null, non-blank line."""
    return normalize(parse_lines(lines, parsed_at), year)
