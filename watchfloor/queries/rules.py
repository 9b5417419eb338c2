"""Rule-based detection and threat hunting queries."""

from pyspark.sql import DataFrame, SparkSession

from watchfloor.operators import hunting, rules
from watchfloor.operators.analysis import RESULT_COLUMNS, analyze, count_by_risk_level
from watchfloor.operators.clean import clean
from watchfloor.operators.normalize import parse_and_normalize
from watchfloor.plans.detection import analyze_events
from watchfloor.plans.etl import build_features
from watchfloor.queries.ingest import clean_log_records
from watchfloor.sources.tables import read_table


def analyze_without_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor event's fired rules, scores, risk level and alert flag without a model."""
    analyzed = analyze_events(_events(spark, data_dir), model_dir=None)
    return analyzed.select("event_id", *RESULT_COLUMNS)


def analyze_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triage each raw line independently. Rules that need window or hour features do not fire."""
    records = parse_and_normalize(read_table(spark, data_dir, "syslog_lines"))
    return analyze(records).select(
        "line_id",
        "ip",
        "username",
        "severity",
        "tags",
        "rule_ids",
        "mitre_tags",
        "final_score",
        "risk_level",
        "alert",
    )


def syslog_risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyze raw lines end to end and count events and distinct IPs per risk level."""
    records = parse_and_normalize(read_table(spark, data_dir, "syslog_lines"))
    events = clean(records).select("event_time", "ip", "username", "severity", "tags")
    return count_by_risk_level(analyze(build_features(events)))


def rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per built-in rule hit, with the event's IP and username."""
    events_with_rules = rules.with_fired_rules(_events(spark, data_dir))
    return rules.explode_rule_hits(
        events_with_rules, "event_id", "ip", "username"
    ).select("event_id", *rules.REPORTED_FIELDS, "ip", "username")


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits and distinct IPs per built-in rule, to assess rule noise and overlap."""
    return rules.count_hits_by_rule(_events(spark, data_dir))


def site_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per site-specific rule hit."""
    site_rules = rules.collect_site_rules(read_table(spark, data_dir, "site_rules"))
    return rules.explode_rule_hits(
        rules.with_fired_rules(_events(spark, data_dir), (), site_rules), "event_id"
    )


def site_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each event using both built-in and site-specific rules."""
    site_rules = read_table(spark, data_dir, "site_rules")
    return analyze_events(
        _events(spark, data_dir), model_dir=None, site_rules=site_rules
    ).select(
        "event_id", "rule_ids", "sigma_score", "final_score", "risk_level", "alert"
    )


def brute_force_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs that trigger the brute-force rule."""
    return hunting.find_brute_force_sources(clean_log_records(spark, data_dir))


def password_spray_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs that use three or more distinct usernames within five minutes."""
    return hunting.find_password_spray_sources(clean_log_records(spark, data_dir))


def off_hours_logins_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare night logins with total logins per user."""
    return hunting.summarize_night_logins(clean_log_records(spark, data_dir))


def critical_events_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events that trigger either critical rule, per host and day."""
    return hunting.summarize_critical_events(clean_log_records(spark, data_dir))


def login_after_brute_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful logins from IPs with at least five failures in the preceding five minutes."""
    return hunting.find_logins_after_failures(
        clean_log_records(spark, data_dir)
    ).select("record_id", "ip", "username", "hostname", "event_time", "failures_5min")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_rows")
