"""Queries for the per-IP history store and for entropy and rarity scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from watchfloor.functions.messages import BRUTE_FORCE, LOGIN_SUCCESS, has_tag
from watchfloor.functions.times import truncate_to_hour
from watchfloor.operators import diversity, history
from watchfloor.plans.history import rebuild_history
from watchfloor.queries.ingest import clean_log_records
from watchfloor.sources.scratch import materialize_if_large, create_scratch_folder
from watchfloor.sources.tables import read_table, table_path
from watchfloor.stores.history import HistoryStore


def enrich_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each record with its IP's history just before arrival, then update the store."""
    projected = _records(spark, data_dir).select(
        "record_id", "ip", "event_time", "tags"
    )
    store = _init_history_store(spark, data_dir)
    records = materialize_if_large(projected, "records")
    enriched = store.enrich(records, "record_id")
    store.fold(records, "record_id", batch="log_records")
    return enriched.select(
        "record_id", "ip", "brute_force_store_count", "total_events_seen"
    )


def history_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new records into the history store and return its contents."""
    store = _init_history_store(spark, data_dir)
    store.fold(_records(spark, data_dir), "record_id", batch="log_records")
    return store.read()


def history_store_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history store from raw lines, for recovery when the saved store is lost."""
    return rebuild_history(
        spark, data_dir, create_scratch_folder(spark, "history")
    ).read()


def brute_force_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running total of failed logins per IP: the stored count plus new failures."""
    return history.compute_failure_totals(
        _read_ip_history(spark, data_dir), _records(spark, data_dir)
    )


def history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sensor event to the stored history of its IP."""
    events = read_table(spark, data_dir, "feature_rows")
    return history.with_stored_history(
        events, _read_ip_history(spark, data_dir), "event_id"
    ).select(
        "event_id", "ip", "brute_force_count", "total_events", "first_seen", "last_seen"
    )


def ip_event_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each IP's recent activity from its last 100 event times, stored and new."""
    return history.compute_event_frequency(
        _read_ip_history(spark, data_dir), _records(spark, data_dir), "record_id"
    )


def message_entropy_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message entropy per IP. Low entropy suggests scripted activity."""
    return diversity.compute_entropy(
        _records(spark, data_dir), ["ip"], "message"
    ).withColumnsRenamed(
        {"value_count": "message_count", "distinct_values": "distinct_messages"}
    )


def username_entropy_by_ip_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the username entropy of failed logins per IP and hour.

    This distinguishes password spraying from password guessing against a single account.
    """
    failures = (
        clean_log_records(spark, data_dir)
        .filter(
            has_tag(BRUTE_FORCE) & col("ip").isNotNull() & col("username").isNotNull()
        )
        .withColumn("hour_start", truncate_to_hour(col("event_time")))
    )
    return diversity.compute_entropy(
        failures, ["ip", "hour_start"], "username"
    ).withColumnsRenamed(
        {"value_count": "failures", "distinct_values": "distinct_users"}
    )


def message_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the rarity of each record's message across the whole log."""
    return diversity.score_row_rarity(_records(spark, data_dir), "record_id", "message")


def process_rarity_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the rarity of each process per host."""
    scores = diversity.score_rarity_within_groups(
        _records(spark, data_dir), "hostname", "process"
    )
    return scores.withColumnRenamed("group_total", "host_total")


def login_source_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the rarity of each new login's source IP against the user's baseline activity."""
    logins = read_table(spark, data_dir, "feature_rows").filter(
        has_tag(LOGIN_SUCCESS) & col("ip").isNotNull() & col("username").isNotNull()
    )
    baseline = _records(spark, data_dir)
    scores = diversity.score_rarity_against_baseline(
        logins, baseline, "event_id", "username", "ip"
    )
    return scores.selectExpr(
        "event_id",
        "username",
        "ip",
        "occurrences",
        "group_total AS baseline_total",
        "rarity",
    )


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_records")


def _read_ip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ip_history")


def _init_history_store(spark: SparkSession, data_dir: str) -> HistoryStore:
    store = HistoryStore(spark, create_scratch_folder(spark, "history"))
    return store.start_from(table_path(data_dir, "ip_history"))
