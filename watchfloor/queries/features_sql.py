"""DuckDB SQL equivalents of the queries in ``features``."""

from watchfloor.queries.ingest_sql import CLEAN_LINES, CLEAN_RECORDS

FIVE_MINUTE_WINDOW = """(
    PARTITION BY ip ORDER BY epoch(date_trunc('second', event_time))::BIGINT
    RANGE BETWEEN 300 PRECEDING AND CURRENT ROW)"""


def tagged(tag: str) -> str:
    """Build a SQL predicate that checks whether ``tags`` contains ``tag`` and is never null."""
    return f"coalesce(list_contains(tags, '{tag}'), false)"


def add_features_sql(events: str) -> str:
    """Build SQL that adds window features and flags to the cleaned ``events`` relation."""
    return f"""
SELECT *,
    count(*) OVER recent AS attempts_5min,
    count(DISTINCT username) OVER recent AS distinct_users_5min,
    avg(severity) OVER recent AS avg_severity_5min,
    {tagged("brute_force")}::INT AS brute_force_flag,
    {tagged("privilege_esc")}::INT AS privilege_flag,
    hour(event_time)::INT AS hour_of_day,
    (hour(event_time) NOT BETWEEN 7 AND 21)::INT AS is_night,
    (ip IS NOT NULL)::INT AS has_ip
FROM {events} WINDOW recent AS {FIVE_MINUTE_WINDOW}"""


def ip_profiles_sql(events: str) -> str:
    """Build SQL that aggregates the ``events`` relation into one profile per IP."""
    return f"""
SELECT ip, count(*) AS total_events,
    count(*) FILTER ({tagged("brute_force")}) AS brute_force_count,
    count(*) FILTER ({tagged("privilege_esc")}) AS privilege_count,
    avg(severity) AS avg_severity, min(event_time) AS first_seen, max(event_time) AS last_seen,
    list_sort(list_distinct(list(username))) AS users_seen,
    list_sort(list_distinct(list(hostname))) AS hosts_seen
FROM {events} GROUP BY ip"""


RECORDS_WITH_FEATURES = add_features_sql(f"({CLEAN_RECORDS})")

LINES_WITH_FEATURES = add_features_sql(f"({CLEAN_LINES})")

WINDOW_FEATURES = f"""
SELECT record_id, ip, event_time, attempts_5min, distinct_users_5min, avg_severity_5min
FROM ({RECORDS_WITH_FEATURES})"""

EVENT_FLAGS = f"""
SELECT record_id, brute_force_flag, privilege_flag, hour_of_day, is_night, has_ip
FROM ({RECORDS_WITH_FEATURES})"""

DATED_WINDOW_FEATURES = f"""
SELECT record_id, ip, event_time::DATE AS event_date,
    attempts_5min, distinct_users_5min, avg_severity_5min
FROM ({RECORDS_WITH_FEATURES})"""

BACKFILLED_WINDOWS = f"""
SELECT record_id, ip, event_time,
    event_time < parsed_at::TIMESTAMP - INTERVAL 600 SECOND AS was_late,
    attempts_5min, distinct_users_5min, avg_severity_5min
FROM ({RECORDS_WITH_FEATURES}) QUALIFY bool_or(was_late) OVER {FIVE_MINUTE_WINDOW}"""

IP_PROFILES = ip_profiles_sql(f"({CLEAN_RECORDS})")
