"""Tests for dashboard feeds, statistics and report export over stored alerts."""

import json

import pytest
from pyspark.sql.functions import col

from tests import samples
from tests.support import (
    assert_same_rows,
    column,
    create_df,
    rows,
    run_sql,
    write_parquet_file,
)
from watchfloor.operators import alerts
from watchfloor.plans.report import export_report
from watchfloor.queries import dashboard, dashboard_sql

SQL_BY_QUERY = {
    dashboard.dashboard_statistics: dashboard_sql.STATISTICS,
    dashboard.alert_feed: dashboard_sql.FORMATTED_FEED,
    dashboard.top_alert_users: dashboard_sql.TOP_USERS,
    dashboard.mitre_coverage: dashboard_sql.TECHNIQUE_COVERAGE,
    dashboard.recent_alerts_by_risk: dashboard_sql.LATEST_HIGH_RISK_ALERTS,
    dashboard.daily_risk_totals: dashboard_sql.DAILY_TOTALS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_empty_table_returns_zeros_or_no_rows(spark, tmp_path, query):
    write_parquet_file(tmp_path / "stored_alerts.parquet", "stored_alerts", [])
    assert_same_rows(
        query(spark, str(tmp_path)), run_sql(SQL_BY_QUERY[query], tmp_path)
    )


@pytest.mark.parametrize("count", [1, 10, 190])
def test_latest_alerts_handle_ties_duplicates_and_null_timestamps(
    spark, sample_dir, any_scale, count
):
    latest_df = alerts.get_latest_alerts(
        create_df(spark, "stored_alerts", samples.alerts()), count
    )
    expected_sql = (
        f"FROM {dashboard_sql.ALERTS} {dashboard_sql.ORDER_BY_LATEST} LIMIT {count}"
    )
    assert rows(latest_df.orderBy("place").drop("place")) == rows(
        run_sql(expected_sql, sample_dir)
    )


def test_timestamps_with_offsets_are_ordered_by_utc_time(spark, any_scale):
    timestamps = [
        "2026-01-02T10:00:00",
        "2026-01-01T23:00:00-12:00",
        "2026-01-03 01:00:00+16:00",
    ]
    records = [
        {"alert_id": i, "alert_time": timestamp}
        for i, timestamp in enumerate(timestamps)
    ]
    latest_df = alerts.get_latest_alerts(create_df(spark, "stored_alerts", records), 1)
    assert column(latest_df, "alert_id", "place") == [1]


def test_session_ends_only_when_gap_exceeds_30_minutes(spark):
    times = ["10:00:00", "10:30:00", "10:59:00", "11:29:00.000001", "11:29:01"]
    records = [
        {"alert_id": i, "ip": samples.HOT_IP, "alert_time": f"2026-01-01T{time}"}
        for i, time in enumerate(times)
    ]
    sessions_df = alerts.sessionize_alerts(
        create_df(spark, "stored_alerts", records * 2)
    )
    assert column(sessions_df, "alerts", "episode") == [3, 2]


def test_no_risk_level_filter_returns_all_alerts(spark, data_dir):
    result_df = dashboard.alerts_by_risk(spark, data_dir, risk_level=None)
    assert_same_rows(result_df, run_sql(dashboard_sql.ALERTS, data_dir))


def test_report_is_single_json_document_overwritten_on_rerun(spark, tmp_path):
    path = tmp_path / "report.json"
    alerts_df = create_df(spark, "stored_alerts", samples.alerts())
    for input_df, expected_total in ((alerts_df, 200), (alerts_df.limit(0), 0)):
        report_df = export_report(input_df, str(path))
        document = json.loads(path.read_text(encoding="utf-8"))
        assert list(document) == ["generated_at", "stats", "alerts"]
        assert document["stats"]["total"] == len(document["alerts"]) == expected_total
        assert rows(report_df) == [document]


def test_report_contains_statistics_and_latest_1000_alerts(spark, data_dir):
    (report,) = rows(
        dashboard.export_alert_report(spark, data_dir).drop("generated_at")
    )
    latest_sql = (
        f"FROM {dashboard_sql.ALERTS} {dashboard_sql.ORDER_BY_LATEST} LIMIT 1000"
    )
    assert report.pop("alerts") == rows(run_sql(latest_sql, data_dir))
    assert [report] == rows(run_sql(dashboard_sql.STATISTICS, data_dir))


def test_finds_heavy_hitter_ips_in_high_cardinality_data(spark, data_dir):
    long_tail_df = spark.range(400_000).selectExpr(
        "string(if(id % 2 = 0, -id, 100000 div (1 + pmod(hash(id), 100000)))) AS ip"
    )
    alerts_df = spark.read.parquet(f"{data_dir}/stored_alerts.parquet")
    for input_df, result_df in (
        (long_tail_df, alerts.find_heavy_hitter_ips(long_tail_df)),
        (alerts_df, dashboard.heavy_alert_ips_approx(spark, data_dir)),
    ):
        count_rows = rows(input_df.filter(col("ip").isNotNull()).groupBy("ip").count())
        exact_counts = {row["ip"]: row["count"] for row in count_rows}
        total, heavy_hitters = sum(exact_counts.values()), {
            row["ip"]: row for row in rows(result_df)
        }
        assert {
            ip for ip, count in exact_counts.items() if count > 0.002 * total
        } <= heavy_hitters.keys()
        for ip, row in heavy_hitters.items():
            assert exact_counts[ip] >= 0.001 * total and row["total_rows"] == total
            assert abs(row["estimated_rows"] - exact_counts[ip]) <= 0.001 * total


def test_no_heavy_hitters_when_all_ips_are_null(spark):
    assert (
        rows(
            alerts.find_heavy_hitter_ips(
                create_df(spark, "stored_alerts", [{"alert_id": 1}])
            )
        )
        == []
    )
