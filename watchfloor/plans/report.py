"""Export alert store statistics and the latest alerts as a single JSON report."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    current_timestamp,
    sort_array,
    struct,
    to_json,
)

from watchfloor.functions.times import format_utc_timestamp
from watchfloor.operators.alerts import get_latest_alerts, compute_statistics
from watchfloor.sources import files
from watchfloor.stores.alerts import AlertStore

MAX_REPORT_ALERTS = 1000


def export_store_report(store: AlertStore, report_path: str) -> DataFrame:
    """Run ``export_report`` on a store, scanning only the most recent days for the latest alerts."""
    recent = store.for_dashboard(newest=MAX_REPORT_ALERTS)
    return export_report(store.for_dashboard(), report_path, recent=recent)


def export_report(
    alerts: DataFrame,
    report_path: str,
    max_alerts: int = MAX_REPORT_ALERTS,
    recent: DataFrame | None = None,
) -> DataFrame:
    """Write ``generated_at``, ``stats`` and ``alerts`` to one file, overwriting any existing report.

    Document size is bounded by ``max_alerts``, regardless of store size. ``recent`` is an optional
    subset of ``alerts`` known to contain the latest ones. Returns the report read back from the file.
    """
    ranked_alert = struct("place", struct(*alerts.columns).alias("alert"))
    sorted_alerts = sort_array(collect_list(ranked_alert))
    candidates = alerts if recent is None else recent
    report = compute_statistics(alerts).select(
        format_utc_timestamp(current_timestamp()).alias("generated_at"),
        struct("*").alias("stats"),
        get_latest_alerts(candidates, max_alerts)
        .agg(sorted_alerts["alert"])
        .scalar()
        .alias("alerts"),
    )
    report_json = report.select(
        to_json(struct("*"), {"ignoreNullFields": "false"})
    ).first()[0]
    files.write_text(alerts.sparkSession, report_path, f"{report_json}\n")
    return alerts.sparkSession.read.json(report_path, report.schema, multiLine=True)
