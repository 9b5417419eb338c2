"""Threat-hunting queries that follow up on the detection rules. All expect cleaned events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    max_by,
    posexplode_outer,
    sort_array,
    when,
    zeroifnull,
)

from watchfloor.functions.messages import BRUTE_FORCE, LOGIN_SUCCESS, has_tag
from watchfloor.functions.times import utc_date
from watchfloor.operators import rules
from watchfloor.operators.alerts import deduplicate_alerts, filter_high_risk
from watchfloor.operators.flags import with_flags
from watchfloor.operators.trailing import with_window_features


def find_brute_force_sources(events: DataFrame) -> DataFrame:
    """Summarise brute-force rule hits per IP: time range, peak attempts and target counts."""
    windowed = with_window_features(events.filter("ip IS NOT NULL"))
    return (
        windowed.filter(rules.BRUTE_FORCE_RULE.fires(windowed))
        .groupBy("ip")
        .agg(
            count("*").alias("hits"),
            F.min("event_time").alias("first_hit"),
            F.max("event_time").alias("last_hit"),
            F.max("attempts_5min").alias("peak_attempts"),
            count_distinct("username").alias("user_count"),
            count_distinct("hostname").alias("host_count"),
        )
    )


def find_password_spray_sources(events: DataFrame) -> DataFrame:
    """Summarise password-spray hits per IP, with the peak user count and when it first occurred."""
    windowed = with_window_features(events.filter("ip IS NOT NULL"))
    hits_by_user_count = (
        windowed.filter(rules.PASSWORD_SPRAY_RULE.fires(windowed))
        .groupBy("ip", "distinct_users_5min")
        .agg(
            count("*").alias("hits"),
            count_if(has_tag(BRUTE_FORCE)).alias("failed_hits"),
            F.min("event_time").alias("first_reached"),
        )
    )
    return hits_by_user_count.groupBy("ip").agg(
        F.sum("hits").alias("hits"),
        F.sum("failed_hits").alias("failed_hits"),
        F.max("distinct_users_5min").alias("peak_users"),
        max_by("first_reached", "distinct_users_5min").alias("peak_time"),
    )


def find_logins_after_failures(events: DataFrame, min_failures: int = 5) -> DataFrame:
    """Find likely compromises: successful logins whose IP has ``failures_5min >= min_failures``."""
    is_failure = has_tag(BRUTE_FORCE)
    is_success = has_tag(LOGIN_SUCCESS)
    attempts = events.filter(col("ip").isNotNull() & (is_failure | is_success))
    windowed = with_window_features(
        attempts, extra_sums={"failures_5min": is_failure.cast("int")}
    )
    return windowed.filter(is_success & (col("failures_5min") >= min_failures))


def summarize_night_logins(events: DataFrame) -> DataFrame:
    """Summarise night logins per user: count, share of their logins, source IPs and latest time."""
    is_night = col("is_night") == 1
    # Pre-aggregating by IP reduces skew from high-volume users and deduplicates their IPs.
    per_user_ip = (
        with_flags(events.filter(has_tag(LOGIN_SUCCESS)))
        .groupBy("username", when(is_night, col("ip")).alias("night_ip"))
        .agg(
            count_if(is_night).alias("night"),
            count("*").alias("logins"),
            F.max(when(is_night, col("event_time"))).alias("latest"),
        )
    )
    return (
        per_user_ip.groupBy("username")
        .agg(
            F.sum("night").alias("night_logins"),
            F.sum("logins").alias("all_logins"),
            (F.sum("night") / F.sum("logins")).alias("night_share"),
            sort_array(collect_list("night_ip")).alias("night_ips"),
            F.max("latest").alias("last_night_login"),
        )
        .filter("night_logins > 0")
    )


def summarize_critical_events(events: DataFrame) -> DataFrame:
    """Count events matching the privilege-escalation or critical-severity rule per host and day."""
    is_escalation = rules.PRIVILEGE_ESCALATION_RULE.fires(events)
    is_critical_severity = rules.CRITICAL_SEVERITY_RULE.fires(events)
    return (
        events.filter(is_escalation | is_critical_severity)
        .groupBy("hostname", utc_date(col("event_time")).alias("event_date"))
        .agg(
            count_if(is_escalation).alias("privilege_events"),
            count_if(is_critical_severity).alias("grave_events"),
            count("*").alias("critical_events"),
            count_distinct(when(is_escalation, col("username"))).alias(
                "privilege_users"
            ),
        )
    )


def summarize_high_risk_ips(
    alerts: DataFrame, history: DataFrame, events: DataFrame
) -> DataFrame:
    """Summarise alerts, stored history and log activity for each IP with a HIGH or CRITICAL alert.

    Each side is reduced to one row per IP before the joins to avoid skew.
    """
    high_risk_alerts = deduplicate_alerts(
        filter_high_risk(alerts).filter("ip IS NOT NULL"),
        "ip",
        "final_score",
        "mitre_tags",
    )
    alert_stats = (
        high_risk_alerts.select(
            "*", posexplode_outer("mitre_tags").alias("position", "technique")
        )
        .groupBy("ip", "technique")
        .agg(
            count_if(zeroifnull("position") == 0).alias("alerts"),
            F.max("final_score").alias("max_score"),
        )
        .groupBy("ip")
        .agg(
            F.sum("alerts").alias("serious_alerts"),
            F.max("max_score").alias("max_score"),
            sort_array(collect_list("technique")).alias("techniques"),
        )
    )
    stored_failures = history.selectExpr("ip", "brute_force_count AS stored_failures")
    event_stats = events.groupBy("ip").agg(
        count("*").alias("logged_events"),
        count_distinct("username").alias("logged_users"),
        F.max("event_time").alias("last_seen"),
    )
    return (
        alert_stats.join(stored_failures, "ip", "left")
        .join(event_stats, "ip", "left")
        .fillna(0, ["stored_failures", "logged_events", "logged_users"])
    )
