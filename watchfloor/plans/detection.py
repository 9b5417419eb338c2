"""End-to-end detection pipeline from raw lines, log files or JSON logs to an alert store.

Each run incrementally updates ``features``, ``alerts``, ``history`` and ``ip_aggregates`` in the
output directory. It parses only lines that no earlier run stored, and recomputes stored events
whose windows include them. Features and scores therefore match a single run over all lines,
regardless of how the input was batched, and a run can be retried after an interruption at any point.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, unix_date

from watchfloor.operators.analysis import analyze
from watchfloor.operators.clean import clean
from watchfloor.operators.flags import with_flags
from watchfloor.operators.history import HISTORY_COUNT_COLUMNS
from watchfloor.operators.rules import collect_site_rules
from watchfloor.plans.ingest import report_corrupt_files
from watchfloor.plans.report import export_store_report
from watchfloor.plans.settings import Analyzer, Settings
from watchfloor.plans.training import train_and_save
from watchfloor.schemas import (
    FLAG_FIELDS,
    LONG,
    STRING,
    STRING_ARRAY,
    WINDOW_INPUTS,
    build_schema,
)
from watchfloor.sources.json_logs import decode_json_lines
from watchfloor.sources.log_files import Source, list_log_files, read_numbered_lines
from watchfloor.sources.scratch import materialize, scratch_scope
from watchfloor.sources.tables import read_table, table_path
from watchfloor.stores.alerts import ALERT_KEY, AlertStore, with_alert_key
from watchfloor.stores.features import FeatureTable
from watchfloor.stores.history import HistoryStore
from watchfloor.stores.models import load_model
from watchfloor.stores.profiles import ProfileStore

SYSLOG, FILES = "syslog", "files"

# The history store orders a run's events by ``arrival`` and keeps the original ``time_text``.
_EVENT_SCHEMA = build_schema(
    ALERT_KEY,
    WINDOW_INPUTS,
    FLAG_FIELDS,
    file_name=STRING,
    line_no=LONG,
    arrival=LONG,
    time_text=STRING,
    hostname=STRING,
    process=STRING,
    message=STRING,
    tags=STRING_ARRAY,
)


class Detector:
    """Runs detection and keeps the stores in one output directory consistent.

    Each run writes one batch to the feature table. Its changes are then applied to the other stores
    under the same batch name, so the next run can first complete an interrupted one. History and
    profiles are maintained only when ``per_address`` is true.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, per_address: bool = True
    ) -> None:
        self._spark = spark
        self._per_address = per_address
        self.features = FeatureTable(
            spark, f"{output_dir}/features", _EVENT_SCHEMA, ALERT_KEY.names
        )
        self.alerts = AlertStore(spark, f"{output_dir}/alerts")
        self.history = HistoryStore(spark, f"{output_dir}/history")
        self.profiles = ProfileStore(spark, f"{output_dir}/ip_aggregates")

    def run(
        self,
        lines: DataFrame,
        to_records: Callable[[DataFrame], DataFrame],
        analyzer: Analyzer,
    ) -> AlertStore:
        """Process unseen ``lines``, which must have the ``ALERT_KEY`` and ``arrival`` columns."""
        with scratch_scope(self._spark):
            self._complete_last_batch(analyzer)
            records = to_records(self.features.unseen(lines))
            events = with_flags(
                clean(records.withColumn("time_text", col("event_time")))
            )
            events = materialize(events.to(_EVENT_SCHEMA), "events")
            if not events.isEmpty():
                self.features.add(events)
                self._complete_last_batch(analyzer)
        return self.alerts

    def _complete_last_batch(self, analyzer: Analyzer) -> None:
        batch = self.features.versions.state.last_batch
        last_store = self.profiles if self._per_address else self.alerts
        if batch is None or last_store.versions.has(batch):
            return
        changes_df = self.features.last_changes()
        inserted_df = changes_df.filter("is_new")
        if not self.alerts.versions.has(batch):
            is_first_batch = not self.features.versions.state.earlier
            updated_df = None if is_first_batch else changes_df.filter("NOT is_new")
            if self._per_address:
                changes_df = self._with_history(inserted_df, updated_df)
            self.alerts.put(analyzer(changes_df), batch, stale=updated_df)
        if self._per_address:
            self.history.fold(
                inserted_df.withColumn("event_time", col("time_text")), "arrival", batch
            )
            self.profiles.add(inserted_df, batch)

    def _with_history(
        self, inserted_df: DataFrame, updated_df: DataFrame | None
    ) -> DataFrame:
        """Enrich new events with running history counts; updated events keep their stored counts."""
        enriched_df = self.history.enrich(inserted_df, "arrival")
        if updated_df is None:
            return enriched_df
        days = {
            row[0]
            for row in updated_df.select(unix_date("event_date")).distinct().collect()
        }
        counts_df = self.alerts.read(days).select(
            *ALERT_KEY.names, *HISTORY_COUNT_COLUMNS
        )
        return enriched_df.unionByName(
            updated_df.join(counts_df, ALERT_KEY.names, "left")
        )


def run_detection(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: Settings = Settings(),
    origin: str = SYSLOG,
) -> AlertStore:
    """Run detection on a collector's ``syslog_lines`` table. Use a unique ``origin`` per collector.

    A new history store is seeded from the ``ip_history`` table in ``input_dir``, if it exists.
    """
    detector = Detector(spark, output_dir)
    detector.history.start_from(table_path(input_dir, "ip_history"))
    lines = _read_collector_lines(spark, input_dir, origin)
    return detector.run(lines, settings.records, settings.analyzer(spark))


def train_and_run_detection(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: Settings = Settings(),
    origin: str = SYSLOG,
) -> AlertStore:
    """Like ``run_detection``, for a site with no model: train one on the site's own lines first.

    The model is saved to ``model`` under ``output_dir`` for use in later runs.
    """
    detector = Detector(spark, output_dir)
    detector.history.start_from(table_path(input_dir, "ip_history"))

    def train_and_analyze(events: DataFrame) -> DataFrame:
        model = train_and_save(
            detector.features.read(), f"{output_dir}/model", "source_id"
        )
        return settings.analyzer(spark)(events, model=model)

    lines = _read_collector_lines(spark, input_dir, origin)
    return detector.run(lines, settings.records, train_and_analyze)


def detect_log_files(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings = Settings(),
    history_table: str | None = None,
    origin: str = FILES,
) -> AlertStore:
    """Run detection on a raw log file or directory, ordered by file name and then line number.

    A new history store is seeded from the exported ``history_table``, if provided. Files that cannot
    be fully read are listed in ``damaged_files``.
    """
    detector = Detector(spark, output_dir)
    log_files = list_log_files(spark, input_path)
    if history_table:
        detector.history.start_from(history_table)
    report_corrupt_files(spark, log_files, output_dir)
    lines = read_keyed_file_lines(spark, log_files, origin)
    return detector.run(lines, settings.records, settings.analyzer(spark))


def report_json_logs(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings = Settings(),
    origin: str = FILES,
) -> DataFrame:
    """Run detection on a directory of JSON logs, export ``report.json`` and read it back."""
    detector = Detector(spark, output_dir)
    log_files = list_log_files(spark, input_path)
    report_corrupt_files(spark, log_files, output_dir)
    lines = read_keyed_file_lines(spark, log_files, origin)
    store = detector.run(lines, decode_json_lines, settings.analyzer(spark))
    return export_store_report(store, f"{output_dir}/report.json")


def read_keyed_file_lines(
    spark: SparkSession, source: Source, origin: str = FILES
) -> DataFrame:
    """Read log file lines and assign keys that are deterministic across runs.

    A line's origin combines ``origin`` with its file path. Its id is the line number followed by 31
    bits of its hash, so only appended lines are new in a grown file, and all are in a replaced one.
    """
    return read_numbered_lines(spark, source).select(
        concat(lit(f"{origin}/"), "path").alias("origin"),
        expr(f"shiftleft(line_no, 31) + pmod(xxhash64(line), {2**31}) AS source_id"),
        expr("shiftleft(file_no, 32) + line_no AS arrival"),
        "file_name",
        "line_no",
        "line",
    )


def analyze_events(
    events: DataFrame, model_dir: str | None, site_rules: DataFrame | None = None
) -> DataFrame:
    """Analyse events with precomputed features, using the built-in rules and any ``site_rules``.

    Falls back to rules only if the model or its scaler is missing from ``model_dir``. The result
    keeps all event columns and records the analysis timestamp in ``analyzed_at``.
    """
    custom_rules = () if site_rules is None else collect_site_rules(site_rules)
    return analyze(
        events, load_model(events.sparkSession, model_dir), site_rules=custom_rules
    )


def _read_collector_lines(
    spark: SparkSession, input_dir: str, origin: str
) -> DataFrame:
    lines = read_table(spark, input_dir, "syslog_lines").withColumn(
        "arrival", col("line_id")
    )
    return with_alert_key(lines, origin, "line_id")
