"""Parse RFC 5424, RFC 3164 and auth.log lines, and decode the syslog priority."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    length,
    lit,
    regexp_replace,
    right,
    shiftright,
    split,
    when,
)

from watchfloor.functions.text import to_ascii_digits, unicode_aware

RFC5424 = "RFC5424"
RFC3164 = "RFC3164"
AUTH_LOG = "AUTH_LOG"
UNKNOWN = "UNKNOWN"

# Labels for syslog severities 0 (most severe) to 7.
SEVERITY_LABELS = (
    "EMERGENCY",
    "ALERT",
    "CRITICAL",
    "ERROR",
    "WARNING",
    "NOTICE",
    "INFO",
    "DEBUG",
)
DEFAULT_SEVERITY = 6

# A longer priority may overflow a 64-bit integer, so its facility is null.
MAX_PRIORITY_DIGITS = 18

# Each line pattern has six capture groups: priority, timestamp, host, process, pid and message.
# In RFC 5424, the message id and the first structured-data element are skipped.
RFC5424_PATTERN = (
    r"<(\d+)>1\s+(\S+)\s+(\S+)\s+(\S+)\s+(\S+)\s+\S+\s+(?:\[.*?\]|-)\s*(.*)"
)
# A BSD line is RFC 3164 if it has a priority, and an auth.log line otherwise.
BSD_PATTERN = (
    r"(?:<(\d+)>)?(\w{3}\s+\d+\s+\d+:\d+:\d+)\s+(\S+)\s+(\S+?)(?:\[(\d+)\])?:\s+(.+)"
)

# Matches any line in full. With the d flag (UNIX_LINES), a dot matches everything but a line feed.
_LINE_PATTERN = unicode_aware(rf"(?d)\A(?:{RFC5424_PATTERN}|{BSD_PATTERN}|)(?s:.*)")

# Capture groups for each field. Only the BSD timestamp can contain a line feed, so it comes last.
_FIELD_GROUPS = {
    "priority": "$1$7",
    "hostname": "$3$9",
    "process": "$4$10",
    "pid": "$5$11",
    "message": "$6$12",
    "iso_time": "$2",
    "bsd_time": "$8",
}


def split_line(stripped_line: Column) -> Column:
    """Split a line into an array of fields for ``line_fields``; all empty if no format matches.

    The line is rewritten as newline-delimited fields and then split. This needs one regex match,
    whereas ``regexp_extract`` would need one per field and format.
    """
    delimited = regexp_replace(
        stripped_line, _LINE_PATTERN, "\n".join(_FIELD_GROUPS.values())
    )
    return split(delimited, "\n", len(_FIELD_GROUPS))


def line_fields(parts: Column) -> dict[str, Column]:
    """Extract the log format, raw fields and priority digits from a ``split_line`` result."""
    fields = {name: parts[index] for index, name in enumerate(_FIELD_GROUPS)}
    has_field = {name: text != "" for name, text in fields.items()}
    is_parsed = has_field["hostname"]
    return {
        "log_format": when(~is_parsed, UNKNOWN)
        .when(has_field["iso_time"], RFC5424)
        .when(has_field["priority"], RFC3164)
        .when(is_parsed, AUTH_LOG),
        "time_text": when(is_parsed, concat(fields["iso_time"], fields["bsd_time"])),
        "hostname": when(is_parsed, fields["hostname"]),
        "process": when(is_parsed, fields["process"]),
        "pid": when(has_field["pid"], fields["pid"]),
        "message": when(is_parsed, fields["message"]),
        "priority": when(has_field["priority"], to_ascii_digits(fields["priority"])),
    }


def facility(priority: Column) -> Column:
    """Return the facility code: the priority (a digit string) divided by 8, rounded down."""
    fits_bigint = length(priority) <= MAX_PRIORITY_DIGITS
    return when(fits_bigint, shiftright(priority.try_cast("bigint"), 3))


def severity(priority: Column) -> Column:
    """Return the priority modulo 8. Since 8 divides 1000, only the last three digits are needed."""
    return right(priority, lit(3)).try_cast("int") % 8


def severity_label(level: Column) -> Column:
    """Return the label for a severity, or UNKNOWN if it is null or outside 0 to 7."""
    return coalesce(get(lit(list(SEVERITY_LABELS)), level), lit(UNKNOWN))
