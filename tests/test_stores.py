"""Store tests: incremental results match a full run, and writes are crash-safe and idempotent."""

from datetime import date, datetime
from itertools import batched

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, count, count_distinct

from tests import naive, samples
from tests.support import assert_same_rows, column, create_df, rows, write_parquet_file
from watchfloor.operators import alerts
from watchfloor.operators.analysis import analyze
from watchfloor.operators.clean import clean
from watchfloor.operators.profiles import profiles
from watchfloor.plans.daily import backfill_days, load_day
from watchfloor.schemas import LONG, STRING, WINDOW_FIELDS, build_schema
from watchfloor.session import STORE_BUCKETS
from watchfloor.stores.alerts import AlertStore, with_alert_key
from watchfloor.stores.features import FeatureTable
from watchfloor.stores.history import HistoryStore
from watchfloor.stores.profiles import ProfileStore
from watchfloor.stores.tables import KeyedTable, VersionedTable

PAIRS_SCHEMA = build_schema(name=STRING, value=LONG)
HISTORY_COUNT_COLUMNS = ("record_id", "brute_force_store_count", "total_events_seen")


def create_pairs_df(spark, values):
    return create_df(
        spark,
        PAIRS_SCHEMA,
        [{"name": name, "value": value} for name, value in values.items()],
    )


@pytest.fixture
def broadcasts_fail(configure):
    """Make a job fail if Spark chooses a broadcast, either during planning or at runtime."""
    configure({"spark.sql.maxBroadcastTableSize": 1})


def test_keyed_table_upserts_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAIRS_SCHEMA, "name")
    batches = [{"a": 1, None: 1}, {"b": 2}, {None: 3, "c": 3}, {"a": 4}]
    for batch_index, values in enumerate(batches):
        updates_df = create_pairs_df(spark, values)
        table.update(
            updates_df, f"day {batch_index}/x: [*]", lambda existing_df: updates_df
        )

    reopened = KeyedTable(spark, str(tmp_path), PAIRS_SCHEMA, "name")
    assert dict(reopened.read().collect()) == {"a": 4, "b": 2, "c": 3, None: 3}
    previous_df = reopened.read(before="day 3/x: [*]")
    assert dict(previous_df.collect()) == {"a": 1, "b": 2, "c": 3, None: 3}
    assert len(reopened.read(create_pairs_df(spark, {"a": 0})).inputFiles()) == 1


def test_rejects_concurrent_writer(spark, tmp_path):
    first_writer, second_writer = (
        VersionedTable(spark, str(tmp_path), PAIRS_SCHEMA) for _ in range(2)
    )
    first_writer.write(create_pairs_df(spark, {"a": 1}), "first")
    with pytest.raises(RuntimeError, match="Another writer"):
        second_writer.write(create_pairs_df(spark, {"b": 2}), "second")


def test_interrupted_state_write_falls_back_to_previous_state(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), PAIRS_SCHEMA)
    for batch_id in ("first", "second"):
        table.overwrite(create_pairs_df(spark, {batch_id: 1}), batch_id)
    # Simulate a truncated state file.
    (tmp_path / "_state-0.json").write_text('{"number": 2, "pie')
    reopened = VersionedTable(spark, str(tmp_path), PAIRS_SCHEMA)
    assert dict(reopened.read().collect()) == {"first": 1} and not reopened.has(
        "second"
    )


def test_failed_write_preserves_previous_state_and_can_be_retried(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), PAIRS_SCHEMA)
    table.write(create_pairs_df(spark, {"a": 1}), "first")
    failing_df = spark.range(4).selectExpr(
        "'x' AS name", "if(id < 3, id, raise_error('')) AS value"
    )
    with pytest.raises(PySparkException):
        table.write(failing_df, "second")

    reopened = VersionedTable(spark, str(tmp_path), PAIRS_SCHEMA)
    assert dict(reopened.read().collect()) == {"a": 1}
    for _ in range(2):
        reopened.write(create_pairs_df(spark, {"b": 2}), "second")
    assert sorted(reopened.read().collect()) == [("a", 1), ("b", 2)]


def test_batched_history_matches_sequential_replay(spark, any_scale, tmp_path):
    records = samples.records()
    write_parquet_file(tmp_path / "export.parquet", "ip_history", samples.HISTORY)
    enriched_rows = []
    for batch_index, batch in enumerate(batched(records, 220)):
        store = HistoryStore(spark, f"{tmp_path}/store").start_from(
            f"{tmp_path}/export.parquet"
        )
        batch_df = create_df(spark, "log_records", reversed(batch))
        for _ in range(2):
            store.fold(batch_df, "record_id", str(batch_index))
        enriched_rows += rows(
            store.enrich(batch_df, "record_id", str(batch_index)).select(
                *HISTORY_COUNT_COLUMNS
            )
        )

    expected_enriched, expected_history = naive.replay_history(samples.HISTORY, records)
    assert_same_rows(enriched_rows, expected_enriched)
    assert_same_rows(store.read(), expected_history)


def test_missing_or_corrupt_history_is_treated_as_empty(spark, tmp_path):
    records = samples.records(30)
    records_df = create_df(spark, "log_records", records)
    store_path = f"{tmp_path}/store"
    HistoryStore(spark, store_path).start_from(f"{tmp_path}/absent").fold(
        records_df, "record_id", "day"
    )
    # Simulate corrupt Parquet files.
    for path in [*tmp_path.rglob("*.parquet"), tmp_path / "export.parquet"]:
        path.write_bytes(b"not a table")

    store = HistoryStore(spark, store_path).start_from(f"{tmp_path}/export.parquet")
    assert store.read().isEmpty()
    store.fold(records_df, "record_id", "day")
    assert_same_rows(
        HistoryStore(spark, store_path).read(), naive.replay_history([], records)[1]
    )


def test_opening_corrupt_history_does_not_modify_store(spark, tmp_path):
    records = samples.records(60)
    records_df = create_df(spark, "log_records", records)
    HistoryStore(spark, str(tmp_path)).fold(records_df, "record_id", "day")
    expected = naive.replay_history([], records)[1]
    path = next(tmp_path.rglob("*.parquet"))
    original_bytes = path.read_bytes()
    # Simulate a corrupt Parquet file.
    path.write_bytes(b"")
    assert 0 < HistoryStore(spark, str(tmp_path)).read().count() < len(expected)
    path.write_bytes(original_bytes)
    assert_same_rows(HistoryStore(spark, str(tmp_path)).read(), expected)


def test_ip_lookup_reads_single_bucket(spark, tmp_path):
    write_parquet_file(tmp_path / "export.parquet", "ip_history", samples.HISTORY)
    store = HistoryStore(spark, f"{tmp_path}/store").start_from(
        f"{tmp_path}/export.parquet"
    )
    ip_history_df = store.describe(samples.HOT_IP)
    assert ip_history_df.collect() == [(samples.HOT_IP, 7, 3, "b", "not a time")]
    assert len(ip_history_df.inputFiles()) == 1
    assert store.describe("unknown").collect() == [("unknown", 0, 0, None, None)]


def test_backfill_picks_up_records_appended_to_loaded_day(spark, tmp_path):
    records_df = create_df(spark, "log_records", samples.records(30))
    store = ProfileStore(spark, str(tmp_path))
    for snapshot_df in (records_df.filter("record_id < 40"), records_df):
        backfill_days(snapshot_df, store)
    assert_same_rows(store.read(), profiles(clean(records_df)))
    with pytest.raises(ValueError, match="below the last id"):
        backfill_days(
            records_df.union(records_df.withColumn("record_id", col("record_id") - 1)),
            store,
        )


def test_daily_profile_merges_match_full_run(spark, tmp_path):
    records_df = create_df(spark, "log_records", samples.records())
    load_day(records_df, ProfileStore(spark, str(tmp_path)), date(2023, 12, 31))
    for _ in range(2):
        store = ProfileStore(spark, str(tmp_path))
        backfill_days(records_df, store)
    assert_same_rows(store.read(), profiles(clean(records_df)))


def test_profile_merge_avoids_broadcast(spark, configure, broadcasts_fail, tmp_path):
    # With a single bucket, each day's merge also rewrites the IPs absent from that day.
    configure({STORE_BUCKETS.key: 1})
    # The IPs and usernames are synthetic.
    logins_by_day = {
        "2026-01-01": [
            (None, "cy"),
            ("", "bo"),
            ("192.0.2.1", "bo"),
            ("192.0.2.2", None),
        ],
        "2026-01-02": [
            ("", "al"),
            ("192.0.2.1", "bo"),
            ("192.0.2.1", "al"),
            ("192.0.2.3", "cy"),
        ],
        "2026-01-03": [(None, "al"), (None, "al"), ("192.0.2.3", None)],
    }
    input_rows = [
        {
            "parsed_at": f"{day}T12:00:00",
            "event_time": f"{day}T11:00:00",
            "ip": ip,
            "username": username,
        }
        for day, logins in logins_by_day.items()
        for ip, username in logins
    ]
    records = [
        {**row, "record_id": record_id, "message": ""}
        for record_id, row in enumerate(input_rows)
    ]
    records_df = create_df(spark, "log_records", records)
    store = ProfileStore(spark, str(tmp_path))
    backfill_days(records_df, store)

    assert {
        row.ip: (row.total_events, row.users_seen) for row in store.read().collect()
    } == {
        None: (3, ["al", "cy"]),
        "": (2, ["al", "bo"]),
        "192.0.2.1": (3, ["al", "bo"]),
        "192.0.2.2": (1, []),
        "192.0.2.3": (2, ["cy"]),
    }
    assert_same_rows(store.read(), profiles(clean(records_df)))


def test_history_merge_avoids_broadcast(spark, broadcasts_fail, tmp_path):
    records = samples.records(60)
    store = HistoryStore(spark, str(tmp_path))
    for batch_index, batch in enumerate(batched(records, 40)):
        store.fold(
            create_df(spark, "log_records", batch), "record_id", str(batch_index)
        )
    assert_same_rows(store.read(), naive.replay_history([], records)[1])


def test_late_events_update_stored_windows(spark, any_scale, tmp_path):
    records = samples.records()
    table = FeatureTable(spark, str(tmp_path))
    for batch_index in (0, 1, 1, 2):
        table.add(
            clean(create_df(spark, "log_records", records[batch_index::3])),
            str(batch_index),
        )
    expected = naive.window_features(samples.clean_records(records))
    assert_same_rows(table.read().select("record_id", *WINDOW_FIELDS.names), expected)


def test_windows_span_midnight_at_min_and_max_dates(spark, tmp_path):
    table = FeatureTable(spark, str(tmp_path))
    batches = [
        {1: "0001-01-02T00:00:00", 2: "9999-12-31T23:59:59"},
        {3: "0001-01-01T23:55:00", 4: "9999-12-31T23:54:58"},
    ]
    for batch_index, event_times in enumerate(batches):
        records = [
            {"record_id": i, "event_time": ts, "message": ""}
            for i, ts in event_times.items()
        ]
        table.add(clean(create_df(spark, "log_records", records)), str(batch_index))
    changes_df = table.last_changes().select("record_id", "attempts_5min")
    assert dict(changes_df.collect()) == {1: 2, 3: 1, 4: 1}


def test_alert_store_deduplicates_alerts(spark, tmp_path):
    exported_df = create_df(spark, "stored_alerts", samples.alerts(50))
    events_df = create_df(spark, "feature_rows", samples.feature_rows(40))
    for batch_df in (events_df.filter("event_id < 100"), events_df, events_df.limit(0)):
        store = AlertStore(spark, str(tmp_path))
        store.add_exported(exported_df, "earlier")
        store.add(batch_df, "sensors", "event_id", analyze)

    counts_df = (
        store.read().groupBy("origin").agg(count("*"), count_distinct("source_id"))
    )
    assert sorted(counts_df.collect()) == [("earlier", 50, 50), ("sensors", 40, 40)]


def test_dashboard_uses_analysis_time_for_future_or_null_event_times(spark, tmp_path):
    event_times = [datetime(2026, 1, 1), datetime(2026, 12, 31), None]
    events = [{"event_id": i, "event_time": ts} for i, ts in enumerate(event_times)]
    analyzed_df = analyze(
        create_df(spark, "feature_rows", events), analyzed_at="2026-01-02T00:00:00"
    )
    store = AlertStore(spark, str(tmp_path))
    store.put(with_alert_key(analyzed_df, "sensors", "event_id"), "only")
    alert_times = column(
        store.for_dashboard().select("alert_id.*", "*"), "alert_time", "source_id"
    )
    assert [ts[:10] for ts in alert_times] == ["2026-01-01", "2026-01-02", "2026-01-02"]


def test_feed_from_latest_partitions_matches_full_scan(spark, tmp_path):
    event_times = [
        datetime(2026, month, day) for month in (1, 12) for day in range(1, 7)
    ] + [None]
    events = [{"event_id": i, "event_time": ts} for i, ts in enumerate(event_times * 2)]
    analyzed_df = analyze(
        create_df(spark, "feature_rows", events),
        analyzed_at="2026-01-05T01:00:00+09:00",
    )
    store = AlertStore(spark, str(tmp_path))
    store.put(with_alert_key(analyzed_df, "sensors", "event_id"), "only")
    for limit in (3, 21):
        recent_df = store.for_dashboard(newest=limit)
        full_df = store.for_dashboard()
        assert_same_rows(
            alerts.get_latest_alerts(recent_df, limit),
            alerts.get_latest_alerts(full_df, limit),
        )
