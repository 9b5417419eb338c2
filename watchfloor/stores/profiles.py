"""Persisted per-IP profiles, updated incrementally with each batch of events."""

from pyspark.sql import DataFrame, SparkSession

from watchfloor.operators import profiles
from watchfloor.stores.tables import KeyedTable


class ProfileStore:
    """Profiles that always match a full recompute over all merged events, however batched."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, profiles.SUMMARY_SCHEMA, "ip")
        self.versions = self._table.versions

    def read(self) -> DataFrame:
        """Return one profile per IP."""
        return profiles.finish(self._table.read())

    def add(self, events: DataFrame, batch: str) -> None:
        """Upsert the profile of each IP in the cleaned events. Idempotent per ``batch`` ID."""
        self._table.update(
            events,
            batch,
            lambda stored_df: profiles.merge_summaries(
                stored_df, profiles.summarize_by_ip(events)
            ),
            keeps_unchanged=True,
        )
