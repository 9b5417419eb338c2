"""End-to-end pipeline tests covering the CLI and recovery from interrupted runs."""

import json
import re
from datetime import datetime
from pathlib import Path

import pytest

from tests import samples
from tests.support import assert_same_rows, write_parquet_file
from watchfloor import cli
from watchfloor.operators import alerts
from watchfloor.plans.detection import Detector, run_detection
from watchfloor.plans.settings import Settings
from watchfloor.queries.catalog import QUERIES
from watchfloor.stores.alerts import AlertStore
from watchfloor.stores.history import HistoryStore
from watchfloor.stores.profiles import ProfileStore
from watchfloor.streaming.dashboard import LiveFeeds, LiveStatistics

# Synthetic log lines: eight failed logins in eight seconds.
FAILED_LOGIN_LINES = [
    f"Oct 11 22:14:1{second} gate sshd[7]: Failed password for kim from {samples.HOT_IP} port 22"
    for second in range(8)
]


@pytest.fixture
def command(spark, monkeypatch, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda line: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in line.split()]
    )


def test_resumed_detection_matches_uninterrupted_run(
    spark, data_dir, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    write_parquet_file(
        tmp_path / "syslog_lines.parquet",
        "syslog_lines",
        samples.generate_syslog_lines(),
    )
    expected = run_detection(
        spark, str(tmp_path), f"{tmp_path}/once", Settings(data_dir)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HistoryStore, "fold", raise_interrupted)
        run_detection(spark, str(tmp_path), f"{tmp_path}/resumed", Settings(data_dir))
    for _ in range(2):
        resumed = run_detection(
            spark, str(tmp_path), f"{tmp_path}/resumed", Settings(data_dir)
        )

    assert_same_rows(
        resumed.read().drop("alert_time"), expected.read().drop("alert_time")
    )
    history_stores = [
        HistoryStore(spark, f"{tmp_path}/{run}/history") for run in ("resumed", "once")
    ]
    assert_same_rows(*[store.read() for store in history_stores])


def test_windows_span_runs_and_ids_are_scoped_by_origin(spark, tmp_path):
    common_fields = {"received_at": datetime(2025, 10, 12)}
    for origin, lines in (
        ("east", FAILED_LOGIN_LINES[4:]),
        ("west", FAILED_LOGIN_LINES[:4]),
    ):
        input_rows = [
            {"line_id": i, "line": line, **common_fields}
            for i, line in enumerate(lines)
        ]
        write_parquet_file(
            tmp_path / origin / "syslog_lines.parquet", "syslog_lines", input_rows
        )
        store = run_detection(
            spark, f"{tmp_path}/{origin}", f"{tmp_path}/out", origin=origin
        )

    actual = (
        store.read()
        .orderBy("event_time")
        .select("alert", "brute_force_store_count")
        .collect()
    )
    assert actual == [(False, 4 + n) for n in range(4)] + [(True, n) for n in range(4)]
    detector = Detector(spark, f"{tmp_path}/out")
    assert detector.profiles.read().first().brute_force_count == 8
    assert (
        detector.history.describe(samples.HOT_IP).first().last_seen
        == "2025-10-11T22:14:13Z"
    )
    incoming_df = spark.range(6).selectExpr("'west' AS origin", "id AS source_id")
    assert sorted(detector.features.unseen(incoming_df).collect()) == [
        ("west", 4),
        ("west", 5),
    ]


@pytest.mark.parametrize("detect", ["detect-files", "detect-live"])
def test_log_file_detection_produces_feed_and_report(
    spark, command, tmp_path, capsys, detect
):
    (tmp_path / "logs").mkdir()
    condition = {"feature": "attempts_5min", "comparison": "<=", "threshold": 1.0}
    rule = {
        "rule_id": "LONE",
        "rule_name": "Lone event",
        "severity": "CRITICAL",
        **condition,
    }
    write_parquet_file(tmp_path / "rules.parquet", "site_rules", [rule])
    ids = set()
    for filename, lines in (
        ("auth.log", FAILED_LOGIN_LINES[4:]),
        ("_auth.log", FAILED_LOGIN_LINES[:4]),
    ):
        (tmp_path / "logs" / filename).write_text("\n".join(lines))
        command(f"{detect} @logs @out --year 2021 --rules @rules.parquet")
        alert_rows = (
            AlertStore(spark, f"{tmp_path}/out/alerts")
            .read()
            .orderBy("event_time")
            .collect()
        )
        assert ids < (ids := {(row.origin, row.source_id) for row in alert_rows})
    assert [row.risk_level for row in alert_rows] == [
        "CRITICAL",
        *["LOW"] * 3,
        *["HIGH"] * 4,
    ]

    command("compact @out/alerts")
    command("feed @out/alerts --limit 1")
    assert "2021-10-11T22:14:17" in capsys.readouterr().out
    command("report @out/alerts @report.json")
    assert json.loads((tmp_path / "report.json").read_text())["stats"]["high"] == 4


def test_ip_lookup_reflects_history_rebuilt_in_place(command, tmp_path, capsys):
    input_rows = [
        {"line_id": i, "line": line} for i, line in enumerate(FAILED_LOGIN_LINES)
    ]
    write_parquet_file(tmp_path / "syslog_lines.parquet", "syslog_lines", input_rows)
    for year in (2020, 2021):
        command(f"rebuild @ @history --year {year}")
    command(f"address @history {samples.HOT_IP}")
    output = " ".join(capsys.readouterr().out.split())
    assert (
        "brute_force_count | 8 " in output
        and "first_seen | 2021-10-11T22:14:10Z" in output
    )


def test_ingests_and_analyzes_log_files_end_to_end(spark, command, tmp_path, capsys):
    lines = [
        row["line"]
        for row in samples.generate_syslog_lines()
        if row["line"] and row["line"].strip()
    ]
    (tmp_path / "auth.log").write_text("\n".join(lines), encoding="utf-8")
    write_parquet_file(
        tmp_path / "rules.parquet",
        "site_rules",
        [{"rule_id": "ALL", "rule_name": "Any"}],
    )

    command("preview @auth.log --limit 2")
    assert lines[1] in capsys.readouterr().out
    command("triage @auth.log @out")
    triaged_df = spark.read.json(f"{tmp_path}/out/triage").select(
        "source.line_no", "log.raw_line"
    )
    assert sorted(triaged_df.collect()) == list(enumerate(lines, 1))

    command("ingest @auth.log @out")
    command("etl @out/json @out")
    command("train @out/features @model")
    command("analyze @out/features @out --model @model --rules @rules.parquet")

    analysis_df = spark.read.parquet(f"{tmp_path}/out/analysis")
    assert analysis_df.filter("rule_ids[0] = 'ALL'").count() == len(lines)
    assert 0 < analysis_df.filter("is_anomaly").count() <= 0.05 * len(lines) + 1


def test_report_covers_initial_and_incremental_runs(spark, command, tmp_path, capsys):
    lines = samples.generate_syslog_lines()
    write_parquet_file(
        tmp_path / "syslog_lines.parquet/1.parquet", "syslog_lines", lines[:150]
    )
    command("first-run @ @out")
    write_parquet_file(
        tmp_path / "syslog_lines.parquet/2.parquet", "syslog_lines", lines[150:]
    )
    command("detect @ @out --model @out/model")
    command("report @out/alerts @report.json")

    report = json.loads((tmp_path / "report.json").read_text(encoding="utf-8"))
    assert report["stats"]["total"] == sum(
        bool((row["line"] or "").strip()) for row in lines
    )
    command("stats @out/alerts")
    assert samples.HOT_IP in capsys.readouterr().out
    command("feed @out/alerts --risk CRITICAL --limit 3")
    assert capsys.readouterr().out.count("CRITICAL") == 3
    command("export @out/alerts @out --risk HIGH")
    exported_df = spark.read.parquet(f"{tmp_path}/out/exported_alerts")
    assert exported_df.count() == report["stats"]["high"] > 0


def test_streaming_dashboard_matches_alert_store(spark, command, tmp_path):
    lines = samples.generate_syslog_lines()
    for batch_id, batch in enumerate((lines[:150], lines[150:])):
        write_parquet_file(
            tmp_path / f"inbox/{batch_id}.parquet", "syslog_lines", batch
        )
        command(
            "stream alerts @inbox @live --disorder-seconds 60" + " --finish" * batch_id
        )
        command("dashboard @live/alerts @board")

    alerts_df = AlertStore(spark, f"{tmp_path}/live/alerts").for_dashboard()
    assert_same_rows(
        LiveStatistics(spark, f"{tmp_path}/board").read(),
        alerts.compute_statistics(alerts_df),
    )
    feed_df = LiveFeeds(spark, f"{tmp_path}/board").read().filter("feed = 'ALL'")
    latest_df = alerts.get_latest_alerts(alerts_df).selectExpr(
        "place", "alert_id.source_id AS alert_id"
    )
    assert latest_df.count() == alerts.FEED_LIMIT
    assert_same_rows(feed_df.select("place", "alert_id"), latest_df)


def test_batch_and_streaming_profiles_match(spark, command, tmp_path):
    write_parquet_file(
        tmp_path / "log_records.parquet/1.parquet", "log_records", samples.records()
    )
    command("refresh @ @daily --day 2023-12-31")
    command("refresh @ @daily")
    command("stream profiles @log_records.parquet @live")
    stores = [
        ProfileStore(spark, f"{tmp_path}/{run}/profiles") for run in ("daily", "live")
    ]
    assert_same_rows(*[store.read() for store in stores])


def test_query_command_writes_full_result(spark, command, sample_dir, tmp_path):
    command(f"query rule_hits {sample_dir} --output @")
    output_df = spark.read.parquet(f"{tmp_path}/rule_hits")
    assert_same_rows(output_df, QUERIES["rule_hits"](spark, sample_dir))


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs/queries.md").read_text(encoding="utf-8")
    assert re.findall(r"(?m)^\| `(\w+)`", docs) == list(QUERIES)


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("stats @absent", "no alert store"),
        ("query nonesuch @", "Unknown query"),
        ("stream nonesuch @ @", "Unknown job"),
        ("stream feeds @ @ --model @", "uses no model"),
        ("stream feeds @ @ --finish", "has no windows"),
        ("address @absent 192.0.2.1", "no history store"),
    ],
)
def test_invalid_command_exits_with_error_message(command, line, message):
    with pytest.raises(SystemExit, match=message):
        command(line)
