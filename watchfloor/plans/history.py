"""Recovery job for a lost or corrupt history store."""

from pyspark.sql import SparkSession

from watchfloor.plans.settings import Settings
from watchfloor.sources.scratch import materialize, scratch_scope
from watchfloor.sources.tables import read_table
from watchfloor.stores.history import HistoryStore


def rebuild_history(
    spark: SparkSession, input_dir: str, store_dir: str, settings: Settings = Settings()
) -> HistoryStore:
    """Rebuild the store in ``store_dir`` from ``syslog_lines``, replacing any existing history."""
    store = HistoryStore(spark, store_dir)
    records = settings.records(read_table(spark, input_dir, "syslog_lines"))
    with scratch_scope(spark):
        materialized_df = materialize(
            records.select("line_id", "ip", "event_time", "tags"), "records"
        )
        store.rebuild(materialized_df, "line_id")
    return store
