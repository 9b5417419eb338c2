"""Window features, event flags and per-IP profiles computed from normalized records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from watchfloor.functions.lateness import delay_micros, is_late
from watchfloor.functions.times import parse_iso_timestamp
from watchfloor.operators.flags import with_flags
from watchfloor.operators.profiles import build_approx_profiles
from watchfloor.operators.trailing import with_window_features
from watchfloor.plans.daily import backfill_days
from watchfloor.queries.ingest import clean_log_records
from watchfloor.schemas import FLAG_FIELDS, WINDOW_FIELDS
from watchfloor.sources.scratch import create_scratch_folder
from watchfloor.sources.tables import read_table
from watchfloor.stores.features import FeatureTable
from watchfloor.stores.profiles import ProfileStore


def trailing_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its IP's trailing 5-minute event count, user count and mean severity."""
    features = with_window_features(clean_log_records(spark, data_dir))
    return features.select("record_id", "ip", "event_time", *WINDOW_FIELDS.names)


def trailing_distinct_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each event, estimate its IP's trailing 5-minute distinct user count to within about 5%."""
    features = with_window_features(
        clean_log_records(spark, data_dir), relative_error=0.05
    )
    return features.select("record_id", "ip", "attempts_5min", "distinct_users_5min")


def event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row-level features of each event."""
    return with_flags(clean_log_records(spark, data_dir)).select(
        "record_id", *FLAG_FIELDS.names
    )


def feature_table_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the window feature table incrementally by arrival date, including late events."""
    table = FeatureTable(spark, create_scratch_folder(spark, "feature-table"))
    backfill_days(read_table(spark, data_dir, "log_records"), table)
    return table.read().select("record_id", "ip", "event_date", *WINDOW_FIELDS.names)


def late_records_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows inserted or updated by backfilling late-arriving records."""
    events = clean_log_records(spark, data_dir)
    is_late_event = is_late(
        delay_micros(col("event_time"), parse_iso_timestamp(col("parsed_at")))
    )
    table = FeatureTable(spark, create_scratch_folder(spark, "feature-table"))
    table.add(events.filter(~is_late_event), batch="punctual")
    table.add(events.filter(is_late_event), batch="backfill")
    return table.last_changes().selectExpr(
        "record_id", "ip", "event_time", "is_new AS was_late", *WINDOW_FIELDS.names
    )


def ip_profiles_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored IP profiles after merging records incrementally by arrival date."""
    store = ProfileStore(spark, create_scratch_folder(spark, "profiles"))
    backfill_days(read_table(spark, data_dir, "log_records"), store)
    return store.read()


def ip_profiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build IP profiles with approximate user and host counts, for high-cardinality sources."""
    return build_approx_profiles(clean_log_records(spark, data_dir))
