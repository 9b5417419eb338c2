"""Queries for the alert store and the dashboard."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from watchfloor.functions.scores import HIGH
from watchfloor.operators import alerts
from watchfloor.operators.analysis import analyze
from watchfloor.operators.hunting import summarize_high_risk_ips
from watchfloor.operators.linking import cluster_ips_by_username
from watchfloor.plans.report import export_report
from watchfloor.queries.ingest import clean_log_records
from watchfloor.schemas import ALERT_FIELDS
from watchfloor.sources.scratch import create_scratch_folder
from watchfloor.sources.tables import read_table
from watchfloor.stores.alerts import AlertStore


def alert_store_append(
    spark: SparkSession, data_dir: str, analyzed_at: str = "2026-01-07T00:00:00"
) -> DataFrame:
    """The store of earlier alerts after the sensor events have been scored by rule and added."""
    store = AlertStore(spark, create_scratch_folder(spark, "alerts"))
    store.add_exported(_alerts(spark, data_dir), origin="stored")
    events = read_table(spark, data_dir, "feature_rows")
    store.add(events, "new", "event_id", partial(analyze, analyzed_at=analyzed_at))
    return store.read().select("origin", "source_id", *ALERT_FIELDS.names)


def dashboard_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert totals by risk level, top IPs, top users and MITRE technique coverage."""
    return alerts.compute_statistics(_alerts(spark, data_dir))


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest alerts, truncated and formatted for display."""
    return alerts.format_for_display(alerts.get_latest_alerts(_alerts(spark, data_dir)))


def export_alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the statistics and the 1000 latest alerts as a JSON report and read it back."""
    path = f"{create_scratch_folder(spark, 'report')}/report.json"
    return export_report(_alerts(spark, data_dir), path).select(
        "generated_at", "stats.*", "alerts"
    )


def top_alert_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten IPs by alert count."""
    return alerts.get_top_by_alert_count(_alerts(spark, data_dir), "ip")


def top_alert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by alert count."""
    return alerts.get_top_by_alert_count(_alerts(spark, data_dir), "username")


def mitre_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences, alerts and distinct IPs per MITRE ATT&CK technique."""
    return alerts.compute_technique_coverage(_alerts(spark, data_dir))


def alerts_by_risk(
    spark: SparkSession, data_dir: str, risk_level: str | None = HIGH
) -> DataFrame:
    """Return deduplicated alerts at ``risk_level``, or at all levels if it is None."""
    return alerts.deduplicate_alerts(
        alerts.filter_by_risk_level(_alerts(spark, data_dir), risk_level)
    )


def recent_alerts_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest CRITICAL alerts and the 20 latest HIGH alerts."""
    return alerts.get_latest_alerts(
        alerts.filter_high_risk(_alerts(spark, data_dir)), per=["risk_level"]
    )


def daily_risk_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily alert totals by risk level for trend analysis."""
    return alerts.compute_daily_totals(_alerts(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize high-risk alerts per IP so that a burst can be triaged as one item."""
    return alerts.sessionize_alerts(alerts.filter_high_risk(_alerts(spark, data_dir)))


def heavy_alert_ips_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate heavy-hitter IPs in the alert store without counting every IP."""
    return alerts.find_heavy_hitter_ips(_alerts(spark, data_dir))


def suspect_ip_dossier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize alerts, stored history and log activity for each IP with a high-risk alert."""
    history = read_table(spark, data_dir, "ip_history")
    return summarize_high_risk_ips(
        _alerts(spark, data_dir), history, clean_log_records(spark, data_dir)
    )


def linked_alert_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster IPs with high-risk alerts into incidents by shared usernames."""
    return cluster_ips_by_username(alerts.filter_high_risk(_alerts(spark, data_dir)))


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_alerts")
