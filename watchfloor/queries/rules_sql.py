"""DuckDB SQL equivalents of the queries in ``rules``."""

from watchfloor.queries.features_sql import (
    LINES_WITH_FEATURES,
    RECORDS_WITH_FEATURES,
    FIVE_MINUTE_WINDOW,
    tagged,
)
from watchfloor.queries.ingest_sql import CLEAN_RECORDS, NORMALIZED_LINES
from watchfloor.schemas import FEATURES

_FAILED, _RAISED, _LOGIN = map(
    tagged, ("brute_force", "privilege_esc", "login_success")
)

# Metadata reported for each built-in rule.
_RULES = """(VALUES
    ('SIGMA-001', 'Brute Force SSH', 'HIGH', 'T1110'),
    ('SIGMA-002', 'Privilege Escalation', 'CRITICAL', 'T1548'),
    ('SIGMA-003', 'Off-Hours Login', 'MEDIUM', 'T1078'),
    ('SIGMA-004', 'Multiple Users Same IP', 'HIGH', 'T1110.003'),
    ('SIGMA-005', 'Critical Severity Event', 'CRITICAL', 'T1499')
) rules(rule_id, rule_name, severity, mitre)"""

_RULE_CONDITION = f"""CASE rule_id
    WHEN 'SIGMA-001' THEN {_FAILED} AND attempts_5min >= 5
    WHEN 'SIGMA-002' THEN {_RAISED}
    WHEN 'SIGMA-003' THEN {_LOGIN} AND is_night = 1
    WHEN 'SIGMA-004' THEN distinct_users_5min >= 3
    WHEN 'SIGMA-005' THEN events.severity <= 2
END"""

_FEATURE_CASES = " ".join(f"WHEN '{name}' THEN events.{name}" for name in FEATURES)
_SITE_RULE_CONDITION = f"""(required_tag IS NULL OR list_contains(tags, required_tag))
AND (feature IS NULL OR CASE comparison
    WHEN '>=' THEN CASE feature {_FEATURE_CASES} END >= threshold
    WHEN '<=' THEN CASE feature {_FEATURE_CASES} END <= threshold
    WHEN '=' THEN CASE feature {_FEATURE_CASES} END = threshold
END)"""

_REPORTED_COLUMNS = "rule_id, rule_name, rules.severity, mitre"
_FIRED_BUILT_IN_RULES = (
    f"SELECT {_REPORTED_COLUMNS} FROM {_RULES} WHERE {_RULE_CONDITION}"
)
_FIRED_SITE_RULES = (
    f"SELECT {_REPORTED_COLUMNS} FROM site_rules rules WHERE {_SITE_RULE_CONDITION}"
)
ALL_FIRED_RULES = f"{_FIRED_BUILT_IN_RULES} UNION ALL {_FIRED_SITE_RULES}"


def default_scores_sql(events: str) -> str:
    """Build SQL that adds neutral anomaly scores to ``events`` for use when there is no model."""
    return f"(SELECT *, 0::DOUBLE AS anomaly_score, false AS is_anomaly FROM {events})"


def analyzed(scored_events: str, fired_rules_sql: str = _FIRED_BUILT_IN_RULES) -> str:
    """Build SQL that adds fired rules and a combined risk score to a relation with anomaly scores."""
    return f"""
SELECT *,
    [hit.rule_id FOR hit IN sigma_alerts] AS rule_ids,
    [hit.mitre FOR hit IN sigma_alerts IF hit.mitre IS NOT NULL] AS mitre_tags,
    coalesce(list_max([
        CASE hit.severity WHEN 'CRITICAL' THEN 1.0 WHEN 'HIGH' THEN 0.75
                          WHEN 'MEDIUM' THEN 0.5 ELSE 0.25 END
        FOR hit IN sigma_alerts]), 0)::DOUBLE AS sigma_score,
    round(greatest(0, least(1, 0.5 - anomaly_score)), 4) AS ml_score,
    round(0.6 * sigma_score + 0.4 * ml_score, 4) AS final_score,
    CASE WHEN final_score >= 0.8 THEN 'CRITICAL' WHEN final_score >= 0.6 THEN 'HIGH'
         WHEN final_score >= 0.4 THEN 'MEDIUM' WHEN final_score >= 0.2 THEN 'LOW' ELSE 'INFO'
    END AS risk_level,
    final_score >= 0.4 AS alert
FROM (
    SELECT *,
        (SELECT coalesce(list(fired ORDER BY rule_id), []) FROM ({fired_rules_sql}) fired) AS sigma_alerts
    FROM {scored_events} events)"""


ANALYSIS_COLUMNS = """event_id, sigma_alerts, anomaly_score, is_anomaly,
    sigma_score, ml_score, final_score, risk_level, alert"""

RULES_ONLY_ANALYSIS = (
    f"SELECT {ANALYSIS_COLUMNS} FROM ({analyzed(default_scores_sql('feature_rows'))})"
)

_LINES_WITH_NULL_FEATURES = f"""(
    SELECT *, NULL::INT AS attempts_5min, NULL::INT AS distinct_users_5min, NULL::INT AS is_night
    FROM ({NORMALIZED_LINES}))"""

LINE_TRIAGE = f"""
SELECT line_id, ip, username, severity, tags, rule_ids, mitre_tags, final_score, risk_level, alert
FROM ({analyzed(default_scores_sql(_LINES_WITH_NULL_FEATURES))})"""

RISK_COUNTS = f"""
SELECT risk_level, count(*) AS event_count, count(DISTINCT ip) AS ip_count
FROM ({analyzed(default_scores_sql(f"({LINES_WITH_FEATURES})"))}) GROUP BY risk_level"""

RULE_HITS = f"""
SELECT event_id, {_REPORTED_COLUMNS}, ip, username
FROM feature_rows events JOIN {_RULES} ON {_RULE_CONDITION}"""

RULE_HIT_COUNTS = f"""
SELECT rules.*, count(event_id) AS hits, count(*) FILTER (fired = 1) AS sole_hits,
    count(DISTINCT ip) AS ip_count
FROM {_RULES} LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY event_id) AS fired FROM ({RULE_HITS})) USING (rule_id)
GROUP BY ALL"""

SITE_RULE_HITS = f"""
SELECT event_id, {_REPORTED_COLUMNS} FROM feature_rows events JOIN site_rules rules ON {_SITE_RULE_CONDITION}"""

SITE_RULE_SCORES = f"""
SELECT event_id, rule_ids, sigma_score, final_score, risk_level, alert
FROM ({analyzed(default_scores_sql("feature_rows"), ALL_FIRED_RULES)})"""

BRUTE_FORCE_SOURCES = f"""
SELECT ip, count(*) AS hits, min(event_time) AS first_hit, max(event_time) AS last_hit,
    max(attempts_5min) AS peak_attempts,
    count(DISTINCT username) AS user_count, count(DISTINCT hostname) AS host_count
FROM ({RECORDS_WITH_FEATURES}) WHERE ip IS NOT NULL AND {_FAILED} AND attempts_5min >= 5
GROUP BY ip"""

PASSWORD_SPRAY_SOURCES = f"""
SELECT ip, count(*) AS hits, count(*) FILTER ({_FAILED}) AS failed_hits,
    max(distinct_users_5min) AS peak_users,
    first(event_time ORDER BY distinct_users_5min DESC, event_time) AS peak_time
FROM ({RECORDS_WITH_FEATURES}) WHERE ip IS NOT NULL AND distinct_users_5min >= 3
GROUP BY ip"""

NIGHT_LOGINS = f"""
SELECT username, count(*) FILTER (is_night = 1) AS night_logins, count(*) AS all_logins,
    night_logins / all_logins AS night_share,
    list_sort(list_distinct(list(ip) FILTER (is_night = 1))) AS night_ips,
    max(event_time) FILTER (is_night = 1) AS last_night_login
FROM ({RECORDS_WITH_FEATURES}) WHERE {_LOGIN}
GROUP BY username HAVING night_logins > 0"""

CRITICAL_EVENTS = f"""
SELECT hostname, event_time::DATE AS event_date,
    count(*) FILTER ({_RAISED}) AS privilege_events,
    count(*) FILTER (severity <= 2) AS grave_events,
    count(*) AS critical_events, count(DISTINCT username) FILTER ({_RAISED}) AS privilege_users
FROM ({CLEAN_RECORDS}) WHERE {_RAISED} OR severity <= 2
GROUP BY ALL"""

LOGINS_AFTER_FAILURES = f"""
SELECT record_id, ip, username, hostname, event_time,
    count(*) FILTER ({_FAILED}) OVER {FIVE_MINUTE_WINDOW} AS failures_5min
FROM ({CLEAN_RECORDS}) WHERE ip IS NOT NULL
QUALIFY {_LOGIN} AND failures_5min >= 5"""
