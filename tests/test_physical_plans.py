"""Physical plan tests for pruning, predicate pushdown and shuffle-free, single-pass scoring."""

import os
import re

import pytest

from tests import samples
from tests.support import create_df, physical_plan
from watchfloor.operators import alerts
from watchfloor.operators.clean import clean
from watchfloor.plans.ingest import parse_files
from watchfloor.queries import anomalies, dashboard, features, history, ingest, rules
from watchfloor.stores.alerts import AlertStore
from watchfloor.stores.features import FeatureTable

EXPECTED_SCAN_COLUMNS = {
    ingest.tag_frequency: "hostname message",
    features.event_flags: "record_id event_time ip message tags",
    features.trailing_window_features: "record_id event_time ip username message severity",
    history.message_entropy_by_ip: "ip message",
    history.process_rarity_by_host: "hostname process",
    rules.password_spray_sources: "event_time ip username message tags",
    dashboard.top_alert_ips: "alert_id ip",
    dashboard.dashboard_statistics: "alert_id ip username risk_level mitre_tags",
}

# Expected number of Python UDF evaluation nodes in each per-event query plan.
EXPECTED_PYTHON_NODES = {
    ingest.parse_syslog_lines: 0,
    ingest.normalize_parsed_logs: 0,
    rules.analyze_raw_lines: 0,
    rules.site_rule_scores: 0,
    anomalies.analyze_with_saved_model: 1,
    anomalies.anomalies_missed_by_rules: 1,
}


@pytest.fixture
def plan_of(configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    return lambda df: physical_plan(df, capsys)


@pytest.mark.parametrize("query", EXPECTED_SCAN_COLUMNS)
def test_scan_prunes_unused_columns(spark, sample_dir, any_scale, plan_of, query):
    schemas = "".join(
        re.findall(r"ReadSchema: (.*)", plan_of(query(spark, sample_dir)))
    )
    assert set(re.findall(r"(\w+):", schemas)) == set(
        EXPECTED_SCAN_COLUMNS[query].split()
    )


@pytest.mark.parametrize("query", EXPECTED_PYTHON_NODES)
def test_per_event_queries_run_in_single_pass(spark, plan_of, query):
    plan = plan_of(query(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1"))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 0)
    assert (
        plan.count("EvalPython")
        == plan.count("ArrowEvalPython")
        == EXPECTED_PYTHON_NODES[query]
    )


def test_risk_filter_is_pushed_down(spark, sample_dir, plan_of):
    assert "EqualTo(risk_level,HIGH)" in plan_of(
        dashboard.alerts_by_risk(spark, sample_dir)
    )


def test_alert_feed_time_filter_is_pushed_down(spark, sample_dir, large_scale, plan_of):
    assert "GreaterThanOrEqual(alert_time," in plan_of(
        dashboard.alert_feed(spark, sample_dir)
    )


def test_date_filter_prunes_feature_table_partitions(spark, plan_of, tmp_path):
    table = FeatureTable(spark, str(tmp_path))
    for batch_id in range(2):
        table.add(
            clean(create_df(spark, "log_records", samples.records(40)[batch_id::2])),
            str(batch_id),
        )
    plan = plan_of(table.read().filter("event_date = DATE '2024-01-01'"))
    assert re.search(r"PartitionFilters: \[[^\]]*2024-01-01", plan)
    assert "Exchange" not in plan


def test_alert_store_feed_prunes_older_date_partitions(spark, plan_of, tmp_path):
    input_rows = [
        {"alert_id": day, "alert_time": f"2026-01-0{day}T12:00:00"}
        for day in range(1, 10)
    ]
    store = AlertStore(spark, str(tmp_path))
    store.add_exported(create_df(spark, "stored_alerts", input_rows), "stored")
    plan = plan_of(alerts.get_latest_alerts(store.for_dashboard(newest=2), 2))
    assert re.search(r"PartitionFilters: \[[^\]]*>= 2026-01-08", plan)


@pytest.mark.parametrize("query", [history.enrich_with_history, history.message_rarity])
def test_hot_key_plans_scan_materialized_projection_instead_of_source(
    spark, sample_dir, large_scale, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert "log_records.parquet" not in plan
    assert len(re.findall(r"FileScan .*/rows\]", plan)) == 3


def test_line_numbers_are_assigned_in_single_pass_without_shuffle(
    spark, plan_of, tmp_path
):
    (tmp_path / "auth.log").write_text("one")
    plan = plan_of(parse_files(spark, str(tmp_path)))
    assert [plan.count(node) for node in ("MapInArrow", "FileScan", "Exchange")] == [
        1,
        0,
        0,
    ]
