"""Tests for trailing five-minute window features, flags and profiles."""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from tests import naive, samples
from tests.support import assert_same_rows, column, create_df, physical_plan, rows
from watchfloor.operators.clean import clean
from watchfloor.operators.flags import with_flags
from watchfloor.operators.profiles import build_approx_profiles, profiles
from watchfloor.operators.trailing import with_window_features
from watchfloor.queries import features
from watchfloor.schemas import WINDOW_FIELDS
from watchfloor.session import BROADCAST_ROWS, HOT_KEY_ROWS

WINDOW_COLUMNS = ("record_id", *WINDOW_FIELDS.names)


def create_events_at(spark, event_times):
    records = [
        {"record_id": i, "event_time": str(ts), "message": ""}
        for i, ts in enumerate(event_times)
    ]
    return clean(create_df(spark, "log_records", records))


def create_hot_key_events(spark, num_events):
    """Create events from a single IP at 100 per second, each with a distinct username."""
    return spark.range(num_events).selectExpr(
        "id AS record_id",
        "timestamp_seconds(3500 + id div 100) AS event_time",
        "'203.0.113.9' AS ip",
        "string(id) AS username",
        "string(id div 7) AS hostname",
        "6 AS severity",
    )


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.15 * exact) and (estimate == 0) == (
        exact == 0
    )


@pytest.mark.parametrize(
    "start", [datetime(2026, 1, 1, 0, 55), datetime(1969, 12, 31, 23, 55)]
)
def test_window_bounds_are_inclusive_at_second_precision(spark, start):
    events_df = create_events_at(
        spark, [start + timedelta(seconds=s) for s in (0.9, 300.99, 301, 301.5)]
    )
    assert column(with_window_features(events_df), "attempts_5min", "record_id") == [
        1,
        2,
        3,
        3,
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_window_features_match_naive_scan(spark, any_scale, seed):
    records = samples.records(seed=seed)
    features_df = with_window_features(clean(create_df(spark, "log_records", records)))
    assert_same_rows(
        features_df.select(*WINDOW_COLUMNS),
        naive.window_features(samples.clean_records(records)),
    )


@pytest.mark.parametrize("broadcast_rows", [0, 10**6], ids=["shuffled", "broadcast"])
def test_skewed_hour_is_pre_aggregated(
    spark, large_scale, configure, capsys, broadcast_rows
):
    configure({BROADCAST_ROWS.key: broadcast_rows})
    features_df = with_window_features(create_hot_key_events(spark, 60_000))
    assert ("BroadcastHashJoin" in physical_plan(features_df, capsys)) == bool(
        broadcast_rows
    )
    expected = expr("100 * least(301, record_id div 100 + 1)")
    is_correct = (col("attempts_5min") == expected) & (
        col("distinct_users_5min") == expected
    )
    assert features_df.agg(count("*"), count_if(is_correct)).first() == (60_000, 60_000)


def test_join_splits_skewed_second_across_partitions(spark, large_scale, configure):
    configure({HOT_KEY_ROWS.key: 1000, "spark.sql.adaptive.enabled": False})
    in_hot_second = expr("record_id % 3 = 0")
    event_time = when(in_hot_second, timestamp_seconds(lit(0))).otherwise(
        col("event_time")
    )
    features_df = with_window_features(
        create_hot_key_events(spark, 60_000).withColumn("event_time", event_time)
    )
    results = features_df.select(
        in_hot_second, "attempts_5min", spark_partition_id()
    ).collect()
    assert {attempts for is_hot, attempts, _ in results if is_hot} == {20_000}
    assert (
        max(
            Counter(
                partition_id for is_hot, _, partition_id in results if is_hot
            ).values()
        )
        <= 20_000 / 2
    )


def test_unskewed_hours_use_one_shuffle_and_prune_unused_features(spark, capsys):
    features_df = with_window_features(
        clean(create_df(spark, "log_records", samples.records()))
    )
    plan = physical_plan(features_df, capsys)
    assert (plan.count("Exchange"), plan.count("Window [")) == (1, 2)
    assert (
        physical_plan(features_df.select("attempts_5min"), capsys).count("Window [")
        == 1
    )


def test_approx_distinct_users_within_tolerance_across_cardinalities(
    spark, large_scale
):
    features_df = with_window_features(
        create_hot_key_events(spark, 40_000), relative_error=0.05
    )
    per_second_rows = rows(
        features_df.select(
            "event_time", "attempts_5min", "distinct_users_5min"
        ).distinct()
    )
    assert len(per_second_rows) == 400
    assert all(
        is_close(row["distinct_users_5min"], row["attempts_5min"])
        for row in per_second_rows
    )


def test_approx_distinct_users_query_within_tolerance(spark, any_tables):
    exact_rows = rows(features.trailing_window_features(spark, any_tables), "record_id")
    approx_rows = rows(
        features.trailing_distinct_users_approx(spark, any_tables), "record_id"
    )
    for approx, exact in zip(approx_rows, exact_rows, strict=True):
        assert approx["attempts_5min"] == exact["attempts_5min"]
        assert is_close(approx["distinct_users_5min"], exact["distinct_users_5min"])


def test_is_night_covers_hours_22_through_6(spark):
    times_of_day = ("06:59:59", "07:00:00", "21:59:59", "22:00:00", "23:30:00+02:00")
    events_df = create_events_at(
        spark, [f"2026-01-01T{time_of_day}" for time_of_day in times_of_day]
    )
    assert column(with_flags(events_df), "is_night", "record_id") == [1, 0, 0, 1, 0]


def test_profiles_list_sorted_distinct_users_and_hosts(spark):
    records = samples.records()
    for profile in rows(profiles(clean(create_df(spark, "log_records", records)))):
        ip_events = [
            event
            for event in samples.clean_records(records)
            if event["ip"] == profile["ip"]
        ]
        assert profile["total_events"] == len(ip_events)
        assert profile["users_seen"] == sorted(
            {event["username"] for event in ip_events} - {None}
        )
        assert profile["hosts_seen"] == sorted(
            {event["hostname"] for event in ip_events} - {None}
        )


def test_approx_profiles_within_tolerance(spark, any_tables):
    (hot_profile,) = rows(build_approx_profiles(create_hot_key_events(spark, 70_000)))
    assert is_close(hot_profile["user_count"], 70_000) and is_close(
        hot_profile["host_count"], 10_000
    )

    exact_rows = rows(profiles(features.clean_log_records(spark, any_tables)), "ip")
    approx_rows = rows(features.ip_profiles_approx(spark, any_tables), "ip")
    for approx, exact in zip(approx_rows, exact_rows, strict=True):
        assert is_close(approx.pop("user_count"), len(exact["users_seen"]))
        assert is_close(approx.pop("host_count"), len(exact["hosts_seen"]))
        assert approx.items() <= exact.items()
