"""DuckDB SQL equivalents of the queries in ``dashboard``."""

from watchfloor.queries.ingest_sql import CLEAN_RECORDS
from watchfloor.queries.rules_sql import analyzed, default_scores_sql

ALERTS = "(SELECT DISTINCT * FROM stored_alerts)"
ORDER_BY_LATEST = "ORDER BY alert_time::TIMESTAMP DESC NULLS LAST, alert_id"

_HIGH_RISK_ALERTS = f"(FROM {ALERTS} WHERE risk_level IN ('CRITICAL', 'HIGH'))"
_STORED_COLUMNS = "ip, username, message, risk_level, final_score, mitre_tags"
_LEVEL_COUNTS = """count(*) AS total,
    count(*) FILTER (risk_level = 'CRITICAL') AS critical,
    count(*) FILTER (risk_level = 'HIGH') AS high,
    count(*) FILTER (risk_level = 'MEDIUM') AS medium,
    count(*) FILTER (risk_level = 'LOW') AS low"""


def _top_ten_sql(column: str) -> str:
    return f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, {column}))::INT AS place,
    {column}, count(*) AS alerts
FROM {ALERTS} WHERE {column} IS NOT NULL GROUP BY {column} QUALIFY place <= 10"""


APPENDED_STORE = f"""
SELECT 'stored' AS origin, alert_id AS source_id, alert_time, {_STORED_COLUMNS} FROM {ALERTS}
UNION ALL
SELECT 'new', event_id, '2026-01-07T00:00:00', {_STORED_COLUMNS}
FROM ({analyzed(default_scores_sql("feature_rows"))})"""

TOP_IPS = _top_ten_sql("ip")

TOP_USERS = _top_ten_sql("username")

TECHNIQUE_COVERAGE = f"""
SELECT technique, count(*) AS occurrences,
    count(DISTINCT alert_id) AS alerts, count(DISTINCT ip) AS ip_count
FROM (SELECT alert_id, ip, unnest(mitre_tags) AS technique FROM {ALERTS})
GROUP BY technique"""

STATISTICS = f"""
SELECT {_LEVEL_COUNTS},
    (SELECT coalesce(list(struct_pack(ip, alerts) ORDER BY place), []) FROM ({TOP_IPS})) AS top_ips,
    (SELECT coalesce(list(struct_pack(username, alerts) ORDER BY place), []) FROM ({TOP_USERS}))
        AS top_users,
    (SELECT coalesce(list(struct_pack(technique, occurrences) ORDER BY -occurrences, technique), [])
     FROM ({TECHNIQUE_COVERAGE})) AS mitre_coverage
FROM {ALERTS}"""

FORMATTED_FEED = f"""
SELECT (row_number() OVER ({ORDER_BY_LATEST}))::INT AS place, alert_id,
    coalesce(risk_level, 'INFO') AS risk_level,
    coalesce(final_score, 0)::VARCHAR::DECIMAL(3, 2)::VARCHAR AS score_text,
    coalesce(ip, 'N/A') AS ip, coalesce(username, 'N/A') AS username,
    coalesce(alert_time[:19], '') AS time_text, coalesce(message[:50], '') AS message_start,
    coalesce(array_to_string(mitre_tags, ', '), '') AS mitre_text
FROM {ALERTS} QUALIFY place <= 20"""

HIGH_ALERTS = f"SELECT * FROM {ALERTS} WHERE risk_level = 'HIGH'"

LATEST_HIGH_RISK_ALERTS = f"""
SELECT risk_level, (row_number() OVER (PARTITION BY risk_level {ORDER_BY_LATEST}))::INT AS place,
    * EXCLUDE (risk_level)
FROM {_HIGH_RISK_ALERTS} QUALIFY place <= 20"""

DAILY_TOTALS = f"""
SELECT alert_time[:10]::DATE AS alert_date, {_LEVEL_COUNTS},
    total - critical - high - medium - low AS other_levels, avg(final_score) AS avg_score
FROM {ALERTS} GROUP BY alert_date"""

ALERT_SESSIONS = f"""
SELECT ip, episode, min(instant) AS first_alert, max(instant) AS last_alert,
    count(*) AS alerts, max(final_score) AS max_score
FROM (
    SELECT *, 1 + count(*) FILTER (after_pause) OVER (PARTITION BY ip ORDER BY instant) AS episode
    FROM (
        SELECT ip, final_score, alert_time::TIMESTAMP AS instant,
            instant - INTERVAL 30 MINUTE > lag(instant) OVER (PARTITION BY ip ORDER BY instant)
                AS after_pause
        FROM {_HIGH_RISK_ALERTS} WHERE ip IS NOT NULL AND alert_time IS NOT NULL))
GROUP BY ip, episode"""

HIGH_RISK_IP_SUMMARIES = f"""
SELECT suspects.*, coalesce(brute_force_count, 0) AS stored_failures,
    coalesce(events, 0) AS logged_events, coalesce(users, 0) AS logged_users, last_seen
FROM (
    SELECT ip, count(*) AS serious_alerts, max(final_score) AS max_score,
        list_sort(list_distinct(flatten(list(mitre_tags)))) AS techniques
    FROM {_HIGH_RISK_ALERTS} WHERE ip IS NOT NULL GROUP BY ip) suspects
LEFT JOIN ip_history USING (ip)
LEFT JOIN (
    SELECT ip, count(*) AS events, count(DISTINCT username) AS users, max(event_time) AS last_seen
    FROM ({CLEAN_RECORDS}) GROUP BY ip) USING (ip)"""

IP_CLUSTERS = f"""
WITH RECURSIVE pairs AS (
    SELECT DISTINCT ip, username FROM {_HIGH_RISK_ALERTS} WHERE ip IS NOT NULL AND username IS NOT NULL),
links AS (SELECT DISTINCT ip, min(ip) OVER (PARTITION BY username) AS other FROM pairs),
both_ways AS (FROM links UNION SELECT other, ip FROM links),
reached AS (
    SELECT ip AS start, ip FROM both_ways GROUP BY ip HAVING ip <= min(other)
    UNION
    SELECT start, other FROM reached JOIN both_ways USING (ip) WHERE start < other),
members AS (SELECT ip, min(start) AS group_ip FROM reached GROUP BY ip)
SELECT * FROM members JOIN (
    SELECT group_ip, count(DISTINCT ip) AS group_ips, count(DISTINCT username) AS group_users
    FROM members JOIN pairs USING (ip) GROUP BY group_ip) USING (group_ip)"""
