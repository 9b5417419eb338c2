"""Compare every query that is expressible in SQL against its DuckDB reference query."""

import pytest

from tests.support import assert_same_rows, run_sql
from watchfloor.queries import (
    anomalies,
    anomalies_sql,
    dashboard,
    dashboard_sql,
    features,
    features_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    rules,
    rules_sql,
)

SQL_BY_QUERY = {
    ingest.parse_syslog_lines: ingest_sql.PARSED_LINES,
    ingest.normalize_parsed_logs: ingest_sql.NORMALIZED_LOGS,
    ingest.ingest_syslog_to_json: ingest_sql.NORMALIZED_LINES,
    ingest.clean_log_records: ingest_sql.CLEAN_RECORDS,
    ingest.rejected_log_records: ingest_sql.REJECTED_RECORDS,
    ingest.parse_coverage_by_source: ingest_sql.FORMATS_BY_SOURCE,
    ingest.unparsed_line_shapes: ingest_sql.UNPARSED_PATTERNS,
    ingest.facility_severity_counts: ingest_sql.PRIORITY_COUNTS,
    ingest.tag_frequency: ingest_sql.TAG_COUNTS,
    ingest.ingest_line_accounting: ingest_sql.LINE_RECONCILIATION,
    features.trailing_window_features: features_sql.WINDOW_FEATURES,
    features.event_flags: features_sql.EVENT_FLAGS,
    features.feature_table_daily_refresh: features_sql.DATED_WINDOW_FEATURES,
    features.late_records_backfill: features_sql.BACKFILLED_WINDOWS,
    features.ip_profiles_incremental: features_sql.IP_PROFILES,
    history.enrich_with_history: history_sql.RUNNING_HISTORY,
    history.history_store_upsert: history_sql.MERGED_HISTORY,
    history.history_store_rebuild: history_sql.REBUILT_HISTORY,
    history.brute_force_totals: history_sql.FAILURE_TOTALS,
    history.history_lookup: history_sql.EVENTS_WITH_STORED_HISTORY,
    history.ip_event_frequency: history_sql.EVENT_FREQUENCY,
    history.message_entropy_by_ip: history_sql.MESSAGE_ENTROPY,
    history.username_entropy_by_ip_hour: history_sql.USERNAME_ENTROPY,
    history.message_rarity: history_sql.MESSAGE_RARITY,
    history.process_rarity_by_host: history_sql.PROCESS_RARITY,
    history.login_source_rarity: history_sql.LOGIN_SOURCE_RARITY,
    rules.analyze_without_model: rules_sql.RULES_ONLY_ANALYSIS,
    rules.analyze_raw_lines: rules_sql.LINE_TRIAGE,
    rules.syslog_risk_counts: rules_sql.RISK_COUNTS,
    rules.rule_hits: rules_sql.RULE_HITS,
    rules.rule_hit_counts: rules_sql.RULE_HIT_COUNTS,
    rules.site_rule_hits: rules_sql.SITE_RULE_HITS,
    rules.site_rule_scores: rules_sql.SITE_RULE_SCORES,
    rules.brute_force_sources: rules_sql.BRUTE_FORCE_SOURCES,
    rules.password_spray_sources: rules_sql.PASSWORD_SPRAY_SOURCES,
    rules.off_hours_logins_by_user: rules_sql.NIGHT_LOGINS,
    rules.critical_events_by_host: rules_sql.CRITICAL_EVENTS,
    rules.login_after_brute_force: rules_sql.LOGINS_AFTER_FAILURES,
    anomalies.feature_scaler_fit: anomalies_sql.FITTED_SCALER,
    anomalies.standardized_features: anomalies_sql.STANDARDIZED_FEATURES,
    anomalies.saved_model_scores: anomalies_sql.MODEL_SCORES,
    anomalies.analyze_with_saved_model: anomalies_sql.HYBRID_ANALYSIS,
    anomalies.anomaly_threshold: anomalies_sql.RECALIBRATED_THRESHOLD,
    anomalies.anomalies_missed_by_rules: anomalies_sql.UNEXPLAINED_ANOMALIES,
    anomalies.anomaly_explanations: anomalies_sql.EXPLAINED_ANOMALIES,
    anomalies.feature_drift_by_day: anomalies_sql.FEATURE_DRIFT,
    anomalies.model_effect_on_risk: anomalies_sql.MODEL_IMPACT,
    anomalies.syslog_to_alert_store: anomalies_sql.ALERTS_FROM_LINES,
    dashboard.alert_store_append: dashboard_sql.APPENDED_STORE,
    dashboard.dashboard_statistics: dashboard_sql.STATISTICS,
    dashboard.alert_feed: dashboard_sql.FORMATTED_FEED,
    dashboard.top_alert_ips: dashboard_sql.TOP_IPS,
    dashboard.top_alert_users: dashboard_sql.TOP_USERS,
    dashboard.mitre_coverage: dashboard_sql.TECHNIQUE_COVERAGE,
    dashboard.alerts_by_risk: dashboard_sql.HIGH_ALERTS,
    dashboard.recent_alerts_by_risk: dashboard_sql.LATEST_HIGH_RISK_ALERTS,
    dashboard.daily_risk_totals: dashboard_sql.DAILY_TOTALS,
    dashboard.alert_episodes: dashboard_sql.ALERT_SESSIONS,
    dashboard.suspect_ip_dossier: dashboard_sql.HIGH_RISK_IP_SUMMARIES,
    dashboard.linked_alert_sources: dashboard_sql.IP_CLUSTERS,
}

# Queries that use a different plan for skewed keys or large tables.
SIZE_DEPENDENT_QUERIES = [
    features.trailing_window_features,
    history.enrich_with_history,
    history.history_lookup,
    history.message_rarity,
    history.process_rarity_by_host,
    history.login_source_rarity,
    rules.brute_force_sources,
    rules.password_spray_sources,
    rules.login_after_brute_force,
    anomalies.syslog_to_alert_store,
    dashboard.linked_alert_sources,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, any_tables, query):
    assert_same_rows(query(spark, any_tables), run_sql(SQL_BY_QUERY[query], any_tables))


@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES)
def test_large_scale_plan_matches_reference_sql(spark, data_dir, large_scale, query):
    assert_same_rows(query(spark, data_dir), run_sql(SQL_BY_QUERY[query], data_dir))
