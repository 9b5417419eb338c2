"""DuckDB SQL equivalents of the queries in ``history``."""

from watchfloor.queries.features_sql import tagged
from watchfloor.queries.ingest_sql import CLEAN_RECORDS, NORMALIZED_LINES

_IS_FAILED_LOGIN = tagged("brute_force")


def enrich_with_history_sql(records: str, order_by: str) -> str:
    """Build SQL that enriches ``records`` with per-IP counts from ``ip_history`` and prior rows."""
    return f"""
SELECT records.*,
    CASE WHEN ip != '' THEN coalesce(failures, 0) + count(nullif({_IS_FAILED_LOGIN}, false)) OVER earlier
    END AS brute_force_store_count,
    CASE WHEN ip != '' THEN
        least(100, coalesce(times, 0) + count(nullif(event_time::VARCHAR, '')) OVER earlier)
    END AS total_events_seen
FROM {records} records LEFT JOIN (
    SELECT ip, brute_force_count AS failures, len(event_times) AS times FROM ip_history) USING (ip)
WINDOW earlier AS (
    PARTITION BY ip ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def _rarity_sql(occurrences: str, total: str) -> str:
    """Build SQL for ``1 - occurrences / total``, rounded half up to four decimal places.

    Integer arithmetic avoids floating-point rounding errors on ties.
    """
    rounded = f"(20000 * ({total} - {occurrences}) + {total}) // nullif(2 * {total}, 0)"
    return f"coalesce({rounded} / 10000, 1)"


def _entropy_sql(
    relation: str,
    group_cols: str,
    value_col: str,
    total_alias: str,
    distinct_alias: str,
) -> str:
    return f"""
SELECT {group_cols}, sum(n)::BIGINT AS {total_alias}, count({value_col}) AS {distinct_alias},
    abs(round(coalesce(sum(share * log2(nullif(share, 0))), 0), 4)) AS entropy
FROM (
    SELECT {group_cols}, {value_col}, count({value_col}) AS n,
        n / nullif(sum(n) OVER (PARTITION BY {group_cols}), 0) AS share
    FROM {relation} GROUP BY {group_cols}, {value_col})
GROUP BY {group_cols}"""


_MERGED = f"""
SELECT ip, stored.ip IS NOT NULL AS was_stored,
    coalesce(brute_force_count, 0) AS stored_count, coalesce(failures, 0) AS new_count,
    (coalesce(event_times, []) || coalesce(times, []))[-100:] AS event_times
FROM ip_history stored FULL JOIN (
    SELECT ip, count(*) FILTER ({_IS_FAILED_LOGIN}) AS failures,
        list(event_time ORDER BY record_id) FILTER (event_time != '') AS times
    FROM log_records WHERE ip != '' GROUP BY ip) USING (ip)"""

_FREQUENCY_COLUMNS = "event_times[1] AS first_seen, event_times[-1] AS last_seen"

RUNNING_HISTORY = f"""
SELECT record_id, ip, brute_force_store_count, total_events_seen
FROM ({enrich_with_history_sql("log_records", "record_id")})"""

MERGED_HISTORY = f"""
SELECT ip, stored_count + new_count AS brute_force_count, event_times
FROM ({_MERGED}) WHERE was_stored OR new_count > 0 OR len(event_times) > 0"""

REBUILT_HISTORY = f"""
SELECT ip, count(*) FILTER ({_IS_FAILED_LOGIN}) AS brute_force_count,
    list(event_time ORDER BY line_id)[-100:] AS event_times
FROM ({NORMALIZED_LINES}) WHERE ip IS NOT NULL GROUP BY ip"""

FAILURE_TOTALS = f"""
SELECT ip, stored_count, new_count, stored_count + new_count AS total_count
FROM ({_MERGED}) WHERE total_count > 0"""

EVENTS_WITH_STORED_HISTORY = f"""
SELECT event_id, events.ip,
    CASE WHEN events.ip != '' THEN coalesce(brute_force_count, 0) END AS brute_force_count,
    CASE WHEN events.ip != '' THEN coalesce(len(event_times), 0) END AS total_events, {_FREQUENCY_COLUMNS}
FROM feature_rows events LEFT JOIN ip_history stored ON nullif(events.ip, '') = stored.ip"""

EVENT_FREQUENCY = f"""
SELECT ip, len(event_times) AS total_events, {_FREQUENCY_COLUMNS} FROM ({_MERGED}) WHERE ip != ''"""

MESSAGE_ENTROPY = _entropy_sql(
    "log_records", "ip", "message", "message_count", "distinct_messages"
)

_HOURLY_FAILURES = f"""(
    SELECT *, date_trunc('hour', event_time) AS hour_start FROM ({CLEAN_RECORDS})
    WHERE {_IS_FAILED_LOGIN} AND ip IS NOT NULL AND username IS NOT NULL)"""

USERNAME_ENTROPY = _entropy_sql(
    _HOURLY_FAILURES, "ip, hour_start", "username", "failures", "distinct_users"
)

MESSAGE_RARITY = f"""
SELECT record_id, count(*) OVER (PARTITION BY message) AS occurrences, count(*) OVER () AS total,
    {_rarity_sql("occurrences", "total")} AS rarity
FROM log_records WHERE message IS NOT NULL"""

PROCESS_RARITY = f"""
SELECT hostname, process, count(*) AS occurrences,
    (sum(occurrences) OVER (PARTITION BY hostname))::BIGINT AS host_total,
    {_rarity_sql("occurrences", "host_total")} AS rarity
FROM log_records WHERE hostname IS NOT NULL AND process IS NOT NULL
GROUP BY hostname, process"""

LOGIN_SOURCE_RARITY = f"""
SELECT event_id, logins.username, logins.ip,
    count(*) FILTER (baseline.ip = logins.ip) AS occurrences, count(baseline.ip) AS baseline_total,
    {_rarity_sql("occurrences", "baseline_total")} AS rarity
FROM (FROM feature_rows WHERE {tagged("login_success")}) logins
    LEFT JOIN log_records baseline USING (username)
WHERE logins.ip IS NOT NULL AND logins.username IS NOT NULL
GROUP BY event_id, logins.username, logins.ip"""
