"""Command-line interface. Each command is a function whose parameters define its arguments.

A ``settings`` parameter expands to the options ``--model``, ``--rules``, ``--year`` and
``--clock``.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from watchfloor.operators import alerts
from watchfloor.plans import daily, detection
from watchfloor.plans.etl import quarantine, run_etl
from watchfloor.plans.history import rebuild_history
from watchfloor.plans.ingest import (
    ingest_to_json,
    preview_files,
    report_corrupt_files,
    triage_files,
)
from watchfloor.plans.report import export_store_report
from watchfloor.plans.settings import Settings
from watchfloor.plans.training import train_and_save
from watchfloor.queries.catalog import QUERIES
from watchfloor.session import build_session
from watchfloor.sources import files
from watchfloor.sources.broker import read_topic
from watchfloor.sources.log_files import read_lines
from watchfloor.sources.scratch import with_row_ids
from watchfloor.sources.tables import overwrite_table, read_table, watch_table
from watchfloor.sources.watchers import watch_log_files
from watchfloor.stores.alerts import AlertStore
from watchfloor.stores.features import FeatureTable
from watchfloor.stores.history import HistoryStore
from watchfloor.stores.profiles import ProfileStore
from watchfloor.streaming.addresses import LiveHistory, LiveProfiles
from watchfloor.streaming.dashboard import LiveFeeds, LiveStatistics
from watchfloor.streaming.folders import FolderDetection, FolderIngest
from watchfloor.streaming.ingest import BrokerIngest, CleanIngest
from watchfloor.streaming.job import StreamJob
from watchfloor.streaming.lateness import LatenessMonitor
from watchfloor.streaming.scoring import LiveScoring, RetrainableScoring
from watchfloor.streaming.windows import LiveAlerts, LiveFeatures, WindowedJob

# Maps each ``Settings`` field to its CLI flag, type and help text.
SETTING_OPTIONS = {
    "model_dir": ("--model", str, "the folder of a saved anomaly model"),
    "rules_path": ("--rules", str, "a Parquet table of the site's own rules"),
    "year": ("--year", int, "the year of times that name none"),
    "clock": (
        "--clock",
        str,
        "an ISO time to use as the time of arrival and of the analysis",
    ),
}

# Maps each job name accepted by the ``stream`` command to its job class and input table.
STREAM_JOBS: dict[str, tuple[type[StreamJob], str]] = {
    "ingest": (CleanIngest, "syslog_lines"),
    "alerts": (LiveAlerts, "syslog_lines"),
    "features": (LiveFeatures, "log_records"),
    "history": (LiveHistory, "log_records"),
    "profiles": (LiveProfiles, "log_records"),
    "lateness": (LatenessMonitor, "log_records"),
    "scoring": (LiveScoring, "feature_rows"),
    "retrainable-scoring": (RetrainableScoring, "feature_rows"),
    "statistics": (LiveStatistics, "stored_alerts"),
    "feeds": (LiveFeeds, "stored_alerts"),
}


def preview(spark: SparkSession, logs: str, *, limit: int = 20) -> None:
    """Parse and show the first five lines of raw log files."""
    preview_df = preview_files(spark, logs).orderBy("file_name", "place")
    preview_df.show(limit, truncate=False, vertical=True)


def triage(spark: SparkSession, logs: str, output: str, *, settings: Settings) -> None:
    """Score each raw log line independently and write JSON results to <output>/triage."""
    triage_files(spark, logs, settings).write.json(f"{output}/triage", mode="overwrite")
    report_corrupt_files(spark, logs, output)


def ingest(
    spark: SparkSession, logs: str, output: str, *, year: int | None = None
) -> None:
    """Parse and normalize raw log files into <output>/json."""
    ingest_to_json(read_lines(spark, logs), output, Settings(year=year))
    report_corrupt_files(spark, logs, output)


def etl(spark: SparkSession, json_logs: str, output: str) -> None:
    """Build the features and ip_aggregates tables from JSON logs and quarantine rejected lines."""
    run_etl(spark, json_logs, output)
    quarantine(spark, json_logs, output)


def train(
    spark: SparkSession, features: str, model: str, *, id_column: str = "event_id"
) -> None:
    """Train the anomaly model on a Parquet feature table and save it."""
    events_df = with_row_ids(spark.read.parquet(features), id_column)
    if train_and_save(events_df, model, id_column) is None:
        raise SystemExit(f"There are no events to train on in {features}.")


def analyze(
    spark: SparkSession, features: str, output: str, *, settings: Settings
) -> None:
    """Score a Parquet feature table with the rules and model, and write to <output>/analysis."""
    overwrite_table(
        settings.analyzer(spark)(spark.read.parquet(features)), f"{output}/analysis"
    )


def detect_files(
    spark: SparkSession,
    logs: str,
    output: str,
    *,
    settings: Settings,
    history: str | None = None,
    origin: str = detection.FILES,
) -> None:
    """Run the full pipeline from raw log files to the alert store. Safe to rerun."""
    detection.detect_log_files(spark, logs, output, settings, history, origin)


def detect_json(
    spark: SparkSession,
    json_logs: str,
    output: str,
    *,
    settings: Settings,
    origin: str = detection.FILES,
) -> None:
    """Run the full pipeline from JSON logs to the alert store and its report. Safe to rerun."""
    detection.report_json_logs(spark, json_logs, output, settings, origin)


def first_run(
    spark: SparkSession,
    data: str,
    output: str,
    *,
    rules: str | None = None,
    year: int | None = None,
    origin: str = detection.SYSLOG,
) -> None:
    """Train a model on a new site's syslog_lines, then run detection and store the alerts."""
    settings = Settings(rules_path=rules, year=year)
    detection.train_and_run_detection(spark, data, output, settings, origin)


def detect(
    spark: SparkSession,
    data: str,
    output: str,
    *,
    settings: Settings,
    origin: str = detection.SYSLOG,
) -> None:
    """Run the full pipeline from a collector's syslog_lines to the alert store. Safe to rerun."""
    detection.run_detection(spark, data, output, settings, origin)


def refresh(
    spark: SparkSession, data: str, output: str, *, day: str | None = None
) -> None:
    """Incrementally load log_records into the feature and profile tables, for one day or all."""
    records_df = read_table(spark, data, "log_records")
    feature_table = FeatureTable(spark, f"{output}/daily_features")
    for table in (feature_table, ProfileStore(spark, f"{output}/profiles")):
        if day:
            daily.load_day(records_df, table, date.fromisoformat(day))
        else:
            daily.backfill_days(records_df, table)


def address(spark: SparkSession, store: str, ip: str) -> None:
    """Look up an IP address in a history store."""
    history = HistoryStore(spark, _require_path(spark, store, "history store"))
    history.describe(ip).show(truncate=False, vertical=True)


def rebuild(
    spark: SparkSession, data: str, store: str, *, year: int | None = None
) -> None:
    """Rebuild a missing or corrupt history store from syslog_lines."""
    rebuild_history(spark, data, store, Settings(year=year))


def stats(spark: SparkSession, store: str) -> None:
    """Show an alert store's totals, top IPs, top users and techniques."""
    stats_df = alerts.compute_statistics(
        _open_alert_store(spark, store).for_dashboard()
    )
    stats_df.show(truncate=False, vertical=True)


def feed(
    spark: SparkSession,
    store: str,
    *,
    risk: str | None = None,
    limit: int = alerts.FEED_LIMIT,
) -> None:
    """Show the latest stored alerts, optionally filtered by risk level."""
    recent_df = _open_alert_store(spark, store).for_dashboard(risk, newest=limit)
    alerts.format_for_display(alerts.get_latest_alerts(recent_df, limit)).orderBy(
        "place"
    ).show(limit, truncate=False)


def export(
    spark: SparkSession, store: str, output: str, *, risk: str | None = None
) -> None:
    """Export stored alerts to <output>/exported_alerts, optionally filtered by risk level."""
    overwrite_table(
        _open_alert_store(spark, store).for_dashboard(risk), f"{output}/exported_alerts"
    )


def report(spark: SparkSession, store: str, file: str) -> None:
    """Export an alert store's statistics and latest 1000 alerts as a single JSON file."""
    export_store_report(_open_alert_store(spark, store), file)


def compact(spark: SparkSession, store: str) -> None:
    """Compact each daily partition of an alert store and list the directories no longer in use."""
    for unused_dir in _open_alert_store(spark, store).compact():
        print(unused_dir)


def query(
    spark: SparkSession,
    name: str,
    data: str,
    *,
    output: str | None = None,
    limit: int = 20,
) -> None:
    """Run a predefined query and show its first rows, or write the full result under --output."""
    if name not in QUERIES:
        raise SystemExit(f"Unknown query {name}; choose from {', '.join(QUERIES)}.")
    result_df = QUERIES[name](spark, data)
    if output:
        overwrite_table(result_df, f"{output}/{name}")
    else:
        result_df.show(limit, truncate=False)


def watch(
    spark: SparkSession,
    logs: str,
    output: str,
    *,
    year: int | None = None,
    every: str | None = None,
) -> None:
    """Parse and normalize raw log files as they arrive in a directory."""
    _run_streaming_jobs(
        [FolderIngest(spark, output, Settings(year=year))],
        watch_log_files(spark, logs),
        every,
    )


def detect_live(
    spark: SparkSession,
    logs: str,
    output: str,
    *,
    settings: Settings,
    origin: str = detection.FILES,
    every: str | None = None,
) -> None:
    """Score raw log files as they arrive in a directory and write to an alert store."""
    _run_streaming_jobs(
        [FolderDetection(spark, output, settings, origin)],
        watch_log_files(spark, logs),
        every,
    )


def consume(
    spark: SparkSession,
    servers: str,
    topic: str,
    output: str,
    *,
    every: str | None = None,
) -> None:
    """Parse and normalize log lines from a Kafka topic."""
    _run_streaming_jobs(
        [BrokerIngest(spark, output)], read_topic(spark, servers, topic), every
    )


def stream(
    spark: SparkSession,
    job: str,
    inbox: str,
    output: str,
    *,
    settings: Settings,
    disorder_seconds: int = 0,
    finish: bool = False,
    every: str | None = None,
) -> None:
    """Run a streaming job on Parquet files arriving in a directory; --finish closes its windows."""
    if job not in STREAM_JOBS:
        raise SystemExit(f"Unknown job {job}; choose from {', '.join(STREAM_JOBS)}.")
    job_class, table = STREAM_JOBS[job]
    options = {}
    if "settings" in inspect.signature(job_class).parameters:
        options["settings"] = settings
    elif settings != Settings():
        raise SystemExit(f"The job {job} uses no model, rules, year or clock.")
    if issubclass(job_class, WindowedJob):
        options["disorder_seconds"] = disorder_seconds
    elif disorder_seconds or finish:
        raise SystemExit(f"The job {job} has no windows.")
    streaming_job = job_class(spark, output, **options)
    _run_streaming_jobs([streaming_job], watch_table(spark, inbox, table), every)
    if finish:
        streaming_job.finish()


def dashboard(
    spark: SparkSession,
    store: str,
    output: str,
    *,
    origin: str = LiveAlerts.ORIGIN,
    every: str | None = None,
) -> None:
    """Update the dashboard statistics and feeds as alerts are added to a store."""
    jobs = [LiveStatistics(spark, output), LiveFeeds(spark, output)]
    _run_streaming_jobs(jobs, AlertStore(spark, store).watch(origin), every)


COMMANDS = (
    preview,
    triage,
    ingest,
    etl,
    train,
    analyze,
    detect_files,
    detect_json,
    first_run,
    detect,
    refresh,
    address,
    rebuild,
    stats,
    feed,
    export,
    report,
    compact,
    query,
    watch,
    detect_live,
    consume,
    stream,
    dashboard,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    parser = argparse.ArgumentParser(
        prog="watchfloor",
        description="Security-log analytics on Spark.",
        epilog='Live commands stop when they have caught up, unless given --every "1 minute".',
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name, summary = command.__name__.replace("_", "-"), command.__doc__
        _add_command_arguments(
            command, subparsers.add_parser(name, help=summary, description=summary)
        )
    options = vars(parser.parse_args(argv))
    if SETTING_OPTIONS.keys() <= options.keys():
        options["settings"] = Settings(
            **{name: options.pop(name) for name in SETTING_OPTIONS}
        )
    options.pop("command")(build_session(), **options)


def _add_command_arguments(
    command: Callable[..., None], parser: argparse.ArgumentParser
) -> None:
    parser.set_defaults(command=command)
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        flag = f"--{parameter.name.replace('_', '-')}"
        arg_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
        if parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(parameter.name)
        elif arg_type is Settings:
            for name, (option, option_type, help_text) in SETTING_OPTIONS.items():
                parser.add_argument(option, dest=name, type=option_type, help=help_text)
        elif arg_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            parser.add_argument(flag, type=arg_type, default=parameter.default)


def _open_alert_store(spark: SparkSession, path: str) -> AlertStore:
    return AlertStore(spark, _require_path(spark, path, "alert store"))


def _require_path(spark: SparkSession, path: str, what: str) -> str:
    if not files.exists(spark, path):
        raise SystemExit(f"There is no {what} at {path}.")
    return path


def _run_streaming_jobs(
    jobs: Sequence[StreamJob], source_df: DataFrame, every: str | None
) -> None:
    if every is None:
        for job in jobs:
            job.catch_up(source_df)
        return
    with ExitStack() as stack:
        for job in jobs:
            stack.enter_context(job.running(source_df, every))
        source_df.sparkSession.streams.awaitAnyTermination()
