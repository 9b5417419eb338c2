"""DuckDB SQL equivalents of the queries in ``ingest``, plus stages reused by downstream queries."""

from functools import partial

from watchfloor.functions.text import unicode_aware

# Unicode character classes in DuckDB's RE2 syntax.
_RE2_CLASSES = {
    r"\s": r"[\t-\r\x1c-\x1f\x85\pZ]",
    r"\S": r"[^\t-\r\x1c-\x1f\x85\pZ]",
    r"\d": r"\p{Nd}",
    r"\w": r"[\pL\pN_]",
    r"\W": r"[^\pL\pN_]",
}
_to_re2_pattern = partial(unicode_aware, classes=_RE2_CLASSES)

# Log format patterns, defined independently of the parser's so that changes there are detected.
_RFC5424 = _to_re2_pattern(
    r"^<(\d+)>1\s+(\S+)\s+(\S+)\s+(\S+)\s+(\S+)\s+\S+\s+(?:\[.*?\]|-)\s*(.*)"
)
_BSD = _to_re2_pattern(
    r"^(?:<(\d+)>)?(\w{3}\s+\d+\s+\d+:\d+:\d+)\s+(\S+)\s+(\S+?)(?:\[(\d+)\])?:\s+(.+)"
)
_PADDING = _to_re2_pattern(r"^\s+|\s+$")
_TOKEN = _to_re2_pattern(r"\S+")
# Patterns that extract the IP and username from a message.
_IP_PATTERN = _to_re2_pattern(r"(?:^|\W)((?:\d{1,3}\.){3}\d{1,3})(?:$|\W)")
_USERNAME_PATTERN = _to_re2_pattern(r"(?i:for|user|by)\s+(\w+)")
_CAPTURE_GROUPS = "['priority', 'time_text', 'hostname', 'process', 'pid', 'message']"

# Lookup table of each tag's sort order, name and matching phrases.
_TAGS = """(VALUES
    (1, 'brute_force', 'failed password|authentication failure|invalid user'),
    (2, 'privilege_esc', 'sudo|su root|su -'),
    (3, 'login_success', 'accepted password|session opened'),
    (4, 'logout', 'session closed|logged out'),
    (5, 'port_scan', 'port scan|nmap'),
    (6, 'malware', 'malware|trojan|virus|ransomware')
) known_tags(place, tag, phrases)"""


def parse_timestamp_sql(column: str) -> str:
    """Build SQL that parses a string column to a timezone-naive UTC timestamp, or null if invalid."""
    offset_pattern = r"[+-]((0\d|1[0-7]):[0-5]\d|18:00)"
    iso_pattern = rf"\d{{4}}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?(Z|{offset_pattern})?"
    with_timezone = rf"if(regexp_matches({column}, '(Z|[+-]\d\d:\d\d)$'), {column}, {column} || 'Z')"
    utc_timestamp = f"timezone('UTC', try_cast({with_timezone} AS TIMESTAMPTZ))"
    return f"CASE WHEN regexp_full_match({column}, '{iso_pattern}') THEN {utc_timestamp} END"


def normalize_sql(parsed_logs: str, passthrough_cols: str) -> str:
    """Build SQL that normalizes the ``parsed_logs`` relation and retains ``passthrough_cols``."""
    return f"""
SELECT {passthrough_cols},
    CASE WHEN coalesce(time_text, '') = '' THEN parsed_at
         WHEN regexp_matches(time_text, '[T-]') OR len(tokens) != 3 THEN time_text
         ELSE printf('%s-%02d-%sT%sZ', parsed_at[:4], coalesce(month_no, 1),
                     if(length(tokens[2]) = 1, '0', '') || tokens[2], tokens[3])
    END AS event_time,
    coalesce(hostname, 'unknown') AS hostname,
    nullif(regexp_extract(message, '{_IP_PATTERN}', 1), '') AS ip,
    nullif(regexp_extract(message, '{_USERNAME_PATTERN}', 1), '') AS username,
    coalesce(process, 'unknown') AS process, pid, coalesce(message, '') AS message,
    coalesce(severity, 6) AS severity, severity_label, log_format, raw_line, parsed_at, tags
FROM (
    SELECT *, regexp_extract_all(time_text, '{_TOKEN}') AS tokens,
        list_position([strftime(make_date(2000, m, 1), '%b') FOR m IN range(1, 13)], tokens[1])
            AS month_no,
        (SELECT coalesce(list(tag ORDER BY place), []) FROM {_TAGS}
         WHERE regexp_matches(message, phrases, 'i')) AS tags
    FROM {parsed_logs})"""


def clean_sql(records: str) -> str:
    """Build SQL that cleans ``records``, dropping rows without a message or a valid timestamp."""
    return f"""
SELECT * FROM (
    SELECT * REPLACE ({parse_timestamp_sql("event_time")} AS event_time, coalesce(severity, 6) AS severity)
    FROM {records})
WHERE message IS NOT NULL AND event_time IS NOT NULL"""


PARSED_LINES = f"""
WITH stripped AS (
    SELECT line_id, received_at, regexp_replace(line, '{_PADDING}', '', 'g') AS raw_line
    FROM syslog_lines),
matched AS (
    SELECT *,
        CASE WHEN regexp_matches(raw_line, '{_RFC5424}') THEN 'RFC5424'
             WHEN NOT regexp_matches(raw_line, '{_BSD}') THEN 'UNKNOWN'
             WHEN raw_line LIKE '<%' THEN 'RFC3164'
             ELSE 'AUTH_LOG'
        END AS log_format,
        CASE WHEN log_format = 'RFC5424' THEN regexp_extract(raw_line, '{_RFC5424}', {_CAPTURE_GROUPS})
             WHEN log_format != 'UNKNOWN' THEN regexp_extract(raw_line, '{_BSD}', {_CAPTURE_GROUPS})
        END AS part
    FROM stripped WHERE raw_line != '')
SELECT line_id, raw_line, log_format, part.time_text, part.hostname, part.process,
    nullif(part.pid, '') AS pid, part.message,
    if(length(part.priority) <= 18, try_cast(part.priority AS BIGINT) // 8, NULL) AS facility,
    if(log_format = 'AUTH_LOG', 6, try_cast(right(part.priority, 9) AS INT) % 8) AS severity,
    coalesce(['EMERGENCY', 'ALERT', 'CRITICAL', 'ERROR', 'WARNING', 'NOTICE', 'INFO', 'DEBUG']
        [severity + 1], 'UNKNOWN') AS severity_label,
    strftime(timezone('UTC', received_at), '%Y-%m-%dT%H:%M:%S.%f') AS parsed_at
FROM matched"""

NORMALIZED_LOGS = normalize_sql("parsed_logs", "parsed_id")

NORMALIZED_LINES = normalize_sql(f"({PARSED_LINES})", "line_id")

CLEAN_LINES = clean_sql(f"({NORMALIZED_LINES})")

CLEAN_RECORDS = clean_sql("log_records")

REJECTED_RECORDS = f"""
SELECT record_id, hostname, event_time, raw_line,
    if(message IS NULL, 'no_message', 'bad_timestamp') AS reason
FROM log_records ANTI JOIN ({CLEAN_RECORDS}) USING (record_id)"""

FORMATS_BY_SOURCE = f"""
SELECT source_host, count(*) AS line_count,
    count(*) FILTER (log_format IS NULL) AS blank_lines,
    count(*) FILTER (log_format = 'RFC5424') AS rfc5424_lines,
    count(*) FILTER (log_format = 'RFC3164') AS rfc3164_lines,
    count(*) FILTER (log_format = 'AUTH_LOG') AS auth_log_lines,
    count(*) FILTER (log_format = 'UNKNOWN') AS unknown_lines,
    count(*) FILTER (log_format != 'UNKNOWN') / nullif(count(log_format), 0) AS parsed_share
FROM syslog_lines LEFT JOIN ({PARSED_LINES}) USING (line_id)
GROUP BY source_host"""

UNPARSED_PATTERNS = rf"""
SELECT regexp_replace(regexp_replace(raw_line, '\pL+', 'a', 'g'), '\p{{Nd}}+', '9', 'g') AS shape,
    count(*) AS line_count, count(DISTINCT source_host) AS source_count,
    min(line_id) AS first_line_id
FROM syslog_lines JOIN ({PARSED_LINES}) USING (line_id) WHERE log_format = 'UNKNOWN'
GROUP BY shape"""

PRIORITY_COUNTS = f"""
SELECT facility, severity, severity_label,
    count(*) AS line_count, count(DISTINCT hostname) AS host_count
FROM ({PARSED_LINES}) WHERE log_format IN ('RFC5424', 'RFC3164')
GROUP BY ALL"""

TAG_COUNTS = f"""
SELECT tag, count(parsed_id) AS record_count, count(DISTINCT hostname) AS host_count,
    count(parsed_id) / (SELECT count(*) FROM parsed_logs) AS record_share
FROM {_TAGS} LEFT JOIN parsed_logs ON regexp_matches(message, phrases, 'i')
GROUP BY tag"""

LINE_RECONCILIATION = f"""
SELECT timezone('UTC', received_at)::DATE AS received_date, count(*) AS line_count,
    count(*) FILTER (parsed.line_id IS NULL) AS blank_lines,
    count(*) FILTER (kept.log_format = 'UNKNOWN') AS kept_unparsed,
    count(parsed.line_id) - count(kept.line_id) AS dropped_bad_time,
    count(*) FILTER (kept.log_format != 'UNKNOWN') AS kept_parsed
FROM syslog_lines
    LEFT JOIN ({PARSED_LINES}) parsed ON parsed.line_id = syslog_lines.line_id
    LEFT JOIN ({CLEAN_LINES}) kept ON kept.line_id = syslog_lines.line_id
GROUP BY ALL"""
