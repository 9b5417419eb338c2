"""Test that streaming jobs match the batch operators across restarts and replayed batches."""

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import batched
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from tests import naive, samples
from tests.support import assert_same_rows, create_df, rows, write_parquet_file
from watchfloor.operators import alerts
from watchfloor.operators.clean import clean
from watchfloor.operators.normalize import parse_and_normalize
from watchfloor.operators.profiles import profiles
from watchfloor.plans.detection import analyze_events
from watchfloor.plans.etl import build_features
from watchfloor.plans.settings import Settings
from watchfloor.schemas import RECORD_FIELDS, WINDOW_FIELDS
from watchfloor.session import RETENTION_SECONDS
from watchfloor.sources.tables import watch_table
from watchfloor.sources.watchers import LogFolderSource, watch_log_files
from watchfloor.stores import arrivals
from watchfloor.streaming import windows
from watchfloor.streaming.addresses import LiveHistory, LiveProfiles
from watchfloor.streaming.dashboard import LiveFeeds, LiveStatistics
from watchfloor.streaming.folders import FolderIngest
from watchfloor.streaming.ingest import BrokerIngest, CleanIngest
from watchfloor.streaming.job import StreamJob
from watchfloor.streaming.lateness import LatenessMonitor
from watchfloor.streaming.scoring import LiveScoring, RetrainableScoring
from watchfloor.streaming.windows import LiveAlerts, LiveFeatures

WINDOW_COLUMNS = ("record_id", *WINDOW_FIELDS.names)


def simulate_crash_before_commit(output_dir) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between sink write and commit."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def run_with_stops(spark, tmp_path) -> Callable[..., StreamJob]:
    """Return a runner that restarts the job for each batch, crashing and replaying the second."""

    def run(job_class, table, batches, **options):
        input_dir = tmp_path / "inbox"
        output_dir = tmp_path / "output"
        for batch_index, batch in enumerate(batches):
            write_parquet_file(input_dir / f"{batch_index}.parquet", table, batch)
            stream_df = watch_table(spark, str(input_dir), table)
            if batch_index == 1:
                job_class(spark, str(output_dir), **options).catch_up(stream_df)
                simulate_crash_before_commit(output_dir)
            job_class(spark, str(output_dir), **options).catch_up(stream_df)
        return job_class(spark, str(output_dir), **options)

    return run


def test_streaming_ingestion_matches_batch(spark, run_with_stops):
    lines = samples.generate_syslog_lines()
    job = run_with_stops(CleanIngest, "syslog_lines", batched(lines, 100))
    assert_same_rows(
        job.read(), clean(parse_and_normalize(create_df(spark, "syslog_lines", lines)))
    )


def test_files_are_ingested_once_despite_unusual_names_and_corruption(spark, tmp_path):
    logs_dir = tmp_path / "logs"
    output_dir = tmp_path / "output"
    logs_dir.mkdir()
    # The invalid UTF-8 byte is deliberate test data.
    initial_files = {"a.log": b"one\r\none\r\r", "b.log": b"", "c.log": b"tw\xff"}
    for new_files in (initial_files, samples.EDGE_CASE_FILES):
        simulate_crash_before_commit(output_dir)
        for name, content in new_files.items():
            (logs_dir / name).write_bytes(content)
        job = FolderIngest(spark, str(output_dir))
        job.catch_up(watch_log_files(spark, str(logs_dir)))
    expected = [("a.log", "one"), ("a.log", "one"), ("c.log", "tw�")]
    expected += [
        (name, line) for name in samples.EDGE_CASE_FILES for line in ("one", "two")
    ]
    assert sorted(job.read().select("file_name", "raw_line").collect()) == sorted(
        expected
    )
    assert (
        sorted(row.path for row in job.damaged_files().collect())
        == samples.CORRUPT_FILES
    )


def test_broker_ingestion_preserves_offsets(spark, tmp_path):
    lines_df = create_df(spark, "syslog_lines", samples.generate_syslog_lines(60))
    messages_df = lines_df.selectExpr(
        "binary(source_host) AS key",
        "binary(line) AS value",
        "received_at AS timestamp",
        "'syslog' AS topic",
        "0 AS partition",
        "line_id AS offset",
    )
    for offset_filter in ("offset < 90", "offset >= 90"):
        messages_df.filter(offset_filter).write.mode("append").parquet(
            f"{tmp_path}/topic"
        )
        job = BrokerIngest(spark, f"{tmp_path}/output")
        job.catch_up(
            spark.readStream.schema(messages_df.schema).parquet(f"{tmp_path}/topic")
        )
    assert_same_rows(
        job.read().selectExpr("offset AS line_id", *RECORD_FIELDS.names),
        parse_and_normalize(lines_df).select("line_id", *RECORD_FIELDS.names),
    )


def test_streaming_history_matches_sequential_replay(run_with_stops):
    records = samples.records()
    job = run_with_stops(LiveHistory, "log_records", batched(records, 150))
    expected_enriched, expected_history = naive.replay_history([], records)
    assert_same_rows(job.read().select(*expected_enriched[0]), expected_enriched)
    assert_same_rows(job.history.read(), expected_history)


def test_streaming_profiles_match_batch(spark, run_with_stops):
    records = samples.records()
    job = run_with_stops(LiveProfiles, "log_records", batched(reversed(records), 150))
    assert_same_rows(
        job.read(), profiles(clean(create_df(spark, "log_records", records)))
    )


def test_windows_are_emitted_when_final_and_exclude_late_records(run_with_stops):
    records = samples.records()
    invalid_records = [records[0] | {"record_id": -1, "message": None}]
    batches = [invalid_records, records[:3], *batched(records[3:], 70), []]
    job = run_with_stops(LiveFeatures, "log_records", batches)

    events = samples.clean_records(records)
    expected = naive.window_features(
        [event for event in events if not samples.is_late(event)]
    )
    emitted_rows = rows(job.read().select(*WINDOW_COLUMNS))
    assert len(expected) / 2 < len(emitted_rows) < len(expected)
    assert all(row in expected for row in emitted_rows)

    for _ in range(2):
        job.finish()
    assert_same_rows(job.read().select(*WINDOW_COLUMNS), expected)
    late_count = len(events) - len(expected)
    assert job.arrivals.late_count() == job.arrivals.late_events().count() == late_count


def make_on_time_record(record_id, event_time):
    timestamp = event_time.isoformat()
    return {
        "record_id": record_id,
        "event_time": timestamp,
        "parsed_at": timestamp,
        "message": "",
    }


def test_out_of_order_records_are_not_late_and_update_closed_windows(run_with_stops):
    records = samples.records()
    records[0] |= make_on_time_record(0, datetime(2999, 1, 1))
    job = run_with_stops(
        LiveFeatures, "log_records", [records[1::2], records[:1], records[2::2]]
    )
    job.finish()
    events = samples.clean_records(records)
    expected = naive.window_features(
        [event for event in events if not samples.is_late(event)]
    )
    assert_same_rows(job.read().select(*WINDOW_COLUMNS), expected)
    assert job.arrivals.late_count() == len(events) - len(expected)


@pytest.mark.parametrize(("disorder_seconds", "written"), [(0, 1), (3600, 0)])
def test_windows_stay_open_within_out_of_order_tolerance(
    run_with_stops, disorder_seconds, written
):
    batch = [make_on_time_record(hour, datetime(2026, 1, 1, hour)) for hour in (11, 10)]
    job = run_with_stops(
        LiveFeatures, "log_records", [batch], disorder_seconds=disorder_seconds
    )
    assert (job.arrivals.late_count(), job.read().count()) == (0, written)


def test_idle_stream_closes_windows(spark, tmp_path, monkeypatch):
    write_parquet_file(
        tmp_path / "inbox/0.parquet",
        "log_records",
        [make_on_time_record(1, datetime(2024, 1, 1))],
    )
    monkeypatch.setattr(windows, "QUIET_SECONDS", 4)
    job = LiveFeatures(spark, f"{tmp_path}/output")
    stream_df = watch_table(spark, f"{tmp_path}/inbox", "log_records")
    with job.running(stream_df, "0 seconds") as queries:
        queries[0].processAllAvailable()
        assert job.read().isEmpty()
        for module in (windows, arrivals):
            monkeypatch.setattr(
                module, "time", SimpleNamespace(time=lambda: time.time() + 700)
            )
        deadline = time.monotonic() + 60
        while job.read().isEmpty() and time.monotonic() < deadline:
            time.sleep(0.5)
    assert job.read().count() == 1


def test_expired_partitions_are_removed_and_future_records_are_written_once(
    configure, tmp_path, run_with_stops
):
    configure({RETENTION_SECONDS.key: 0})
    batches = [
        [make_on_time_record(month, datetime(2024, month, 1))] for month in range(1, 5)
    ]
    batches[0].append(
        batches[0][0] | {"record_id": 0, "event_time": "2024-12-31T00:00:00"}
    )
    job = run_with_stops(LiveFeatures, "log_records", batches)
    retained_partitions = sorted(
        tmp_path.glob("output/arrivals/version=*/event_date=*")
    )
    assert [path.name[-5:] for path in retained_partitions] == [
        "12-31",
        "02-01",
        "03-01",
        "04-01",
    ]
    job.finish()
    assert job.read().count() == 5


def test_streaming_alerts_include_events_from_delayed_collector(
    spark, data_dir, run_with_stops
):
    lines = samples.generate_syslog_lines()
    batches = [*batched(lines[::2], 80), lines[1::2]]
    job = run_with_stops(
        LiveAlerts, "syslog_lines", batches, settings=Settings(data_dir)
    )
    job.finish()

    events_df = clean(parse_and_normalize(create_df(spark, "syslog_lines", lines)))
    on_time_df = events_df.filter(
        "unix_micros(received_at) - unix_micros(event_time) <= 600e6"
    )
    expected_df = analyze_events(build_features(on_time_df), data_dir).filter("alert")
    compared_columns = (
        "event_time",
        "message",
        "mitre_tags",
        "anomaly_score",
        "final_score",
    )
    actual_df = job.read().selectExpr("source_id AS line_id", *compared_columns)
    assert_same_rows(actual_df, expected_df.select("line_id", *compared_columns))


def test_late_records_are_counted_and_stored(run_with_stops):
    records = samples.records()
    job = run_with_stops(
        LatenessMonitor, "log_records", batched(reversed(records), 150)
    )

    events = samples.clean_records(records)
    late_ids = {event["record_id"] for event in events if samples.is_late(event)}
    totals = (
        job.read()
        .groupBy()
        .sum("record_count", "invalid_records", "late_records")
        .first()
    )
    assert totals == (len(records), len(records) - len(events), len(late_ids))
    late_records = [record for record in records if record["record_id"] in late_ids]
    assert_same_rows(job.late_records().select(*late_records[0]), late_records)


@pytest.mark.parametrize("has_model", [True, False])
def test_streaming_scoring_matches_batch(
    spark, data_dir, tmp_path, run_with_stops, has_model
):
    events = samples.feature_rows()
    model_dir = data_dir if has_model else f"{tmp_path}/absent"
    batches = batched(events, 300)
    job = run_with_stops(
        LiveScoring, "feature_rows", batches, settings=Settings(model_dir)
    )
    actual_df = job.read().drop("analyzed_at")
    expected_df = analyze_events(create_df(spark, "feature_rows", events), model_dir)
    assert_same_rows(actual_df, expected_df.select(*actual_df.columns))


def test_running_stream_reloads_retrained_model(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    model_dir = f"{tmp_path}/model"
    input_dir.mkdir()
    job = RetrainableScoring(spark, f"{tmp_path}/output", Settings(model_dir))
    batches = zip([None, "model-1", "model-2"], batched(samples.feature_rows(), 200))
    with job.running(
        watch_table(spark, str(input_dir), "feature_rows"), "0 seconds"
    ) as (query,):
        for version, batch in batches:
            if version:
                job.retrain()
            write_parquet_file(tmp_path / "next.parquet", "feature_rows", batch)
            (tmp_path / "next.parquet").rename(input_dir / f"{version}.parquet")
            query.processAllAvailable()

            actual_df = job.read().filter(col("model_version").eqNullSafe(version))
            expected_df = analyze_events(
                create_df(spark, "feature_rows", batch), model_dir
            )
            compared_columns = ("event_id", "anomaly_score", "final_score")
            assert_same_rows(
                actual_df.select(*compared_columns),
                expected_df.select(*compared_columns),
            )


def test_statistics_deduplicate_alerts_across_batches(spark, run_with_stops):
    stored_alerts = samples.alerts()
    job = run_with_stops(LiveStatistics, "stored_alerts", batched(stored_alerts, 150))
    assert_same_rows(
        job.read(),
        alerts.compute_statistics(create_df(spark, "stored_alerts", stored_alerts)),
    )


def test_feeds_order_late_arrivals_by_alert_time(spark, run_with_stops):
    stored_alerts = samples.alerts()
    job = run_with_stops(LiveFeeds, "stored_alerts", batched(stored_alerts, 150))
    for feed, level in (("ALL", None), ("CRITICAL", "CRITICAL"), ("HIGH", "HIGH")):
        expected_df = alerts.get_latest_alerts(
            alerts.filter_by_risk_level(
                create_df(spark, "stored_alerts", stored_alerts), level
            )
        )
        assert_same_rows(
            job.read().filter(col("feed") == feed).drop("feed"), expected_df
        )


@pytest.mark.parametrize("attempt", range(3))
def test_watch_log_files_is_thread_safe(spark, tmp_path, monkeypatch, attempt):
    # Only the first registration of a source name can race, and only in threads with an active session.
    monkeypatch.setattr(
        LogFolderSource, "name", classmethod(lambda cls: f"unseen{attempt}")
    )
    barrier = Barrier(6)

    def start_watcher(_):
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        barrier.wait(60)
        return watch_log_files(spark, str(tmp_path)).isStreaming

    with ThreadPoolExecutor(barrier.parties) as pool:
        assert all(pool.map(start_watcher, range(barrier.parties)))
