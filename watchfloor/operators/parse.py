"""Parse raw log lines into fields without a shuffle. Supports batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, current_timestamp, when

from watchfloor.functions import syslog
from watchfloor.functions.text import is_non_blank, strip
from watchfloor.functions.times import format_utc_timestamp
from watchfloor.schemas import PARSED_FIELDS


def parse_lines(
    lines: DataFrame, parsed_at: Column | None = None, keep_blank: bool = False
) -> DataFrame:
    """Replace the ``line`` column with the parsed fields; other columns pass through.

    Lines that match no format are kept as UNKNOWN. Null and blank lines are dropped, or kept with a
    null ``log_format`` if ``keep_blank`` is set. ``parsed_at`` defaults to the ``received_at``
    column if present, which makes reruns deterministic, and otherwise to the current timestamp.
    """
    if parsed_at is None:
        parsed_at = (
            col("received_at")
            if "received_at" in lines.columns
            else current_timestamp()
        )
    passthrough_columns = [
        name for name in lines.columns if name not in ("line", *PARSED_FIELDS.names)
    ]

    line = col("line")
    if keep_blank:
        stripped = lines.withColumn("raw_line", when(is_non_blank(line), strip(line)))
    else:
        stripped = lines.filter(is_non_blank(line)).withColumn("raw_line", strip(line))

    fields = syslog.line_fields(col("_parts"))
    fields["_priority"] = fields.pop("priority")
    priority = col("_priority")
    fallback_severity = when(
        col("log_format") == syslog.AUTH_LOG, syslog.DEFAULT_SEVERITY
    )
    severity = coalesce(syslog.severity(priority), fallback_severity)
    return (
        stripped.withColumn("_parts", syslog.split_line(col("raw_line")))
        .withColumns(fields)
        .withColumns(
            {
                "facility": syslog.facility(priority),
                "severity": severity,
                "severity_label": syslog.severity_label(severity),
                "parsed_at": format_utc_timestamp(parsed_at),
            }
        )
        .select(*passthrough_columns, *PARSED_FIELDS.names)
    )
