"""A persisted table of window features that stays exact when events arrive late."""

from collections.abc import Callable, Container, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_seconds
from pyspark.sql.types import StructType

from watchfloor.functions.times import SECONDS_PER_DAY, utc_date
from watchfloor.operators.trailing import WINDOW_SECONDS, with_window_features
from watchfloor.schemas import (
    BOOLEAN,
    DATE,
    LONG,
    STRING,
    WINDOW_FIELDS,
    WINDOW_INPUTS,
    build_schema,
)
from watchfloor.sources.scratch import materialize_if_large, materialize, scratch_scope
from watchfloor.stores.tables import VersionedTable

# Time buckets of a stored event. Files are partitioned by date and sorted by second.
TIME_BUCKET_FIELDS = build_schema(second=LONG, event_date=DATE)

# Reads the stored events for the given epoch days, including the ``TIME_BUCKET_FIELDS`` columns.
SavedEventsReader = Callable[[Container[int]], DataFrame]


class FeatureTable:
    """Events with window features that always match a full recompute over all events added so far.

    Each event has the ``carried`` columns, which include its unique ``key``. A batch reads only the
    stored events close in time to its own, and rewrites only the segments with affected windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        carried: StructType = build_schema(record_id=LONG),
        key: Sequence[str] = ("record_id",),
    ) -> None:
        self._events = build_schema(carried, WINDOW_INPUTS)
        # ``batch`` is the last batch to write a row; ``is_new`` distinguishes inserts from updates.
        table_schema = build_schema(
            self._events,
            WINDOW_FIELDS,
            TIME_BUCKET_FIELDS,
            batch=STRING,
            is_new=BOOLEAN,
        )
        self._table = VersionedTable(
            spark, path, table_schema, key, "event_date", ["second"]
        )
        self.versions = self._table.versions

    def read(self) -> DataFrame:
        """Return one row per event, with no shuffle. Filters on ``event_date`` prune partitions."""
        return self._table.read().drop("second", "batch", "is_new")

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        return self._table.unseen(df)

    def last_changes(self) -> DataFrame:
        """Return the rows inserted (``is_new``) or updated by the last batch, for rescoring."""
        written_df = self._table.read_last_written()
        return written_df.filter(col("batch") == self.versions.state.last_batch)

    def add(self, events: DataFrame, batch: str | None = None) -> None:
        """Insert cleaned events and update the rows they affect. Idempotent per ``batch`` ID."""
        batch = batch or self._table.next_batch("run")
        if self._table.has(batch):
            return
        events = events.to(self._events)

        def with_storage_columns(features_df: DataFrame) -> DataFrame:
            return with_time_buckets(features_df).withColumn("batch", lit(batch))

        if not self._table.pieces():
            initial_df = with_window_features(events).withColumn("is_new", lit(True))
            self._table.write(with_storage_columns(initial_df), batch)
            return
        with scratch_scope(events.sparkSession):
            changed_df = materialize(
                with_storage_columns(
                    recompute_affected_windows(events, self._saved_on)
                ),
                "changed",
            )
            self._table.amend(changed_df, batch, stale=changed_df.filter("NOT is_new"))

    def _saved_on(self, days: Container[int]) -> DataFrame:
        return self._table.read(self._table.pieces_on(days))


def with_time_buckets(events: DataFrame) -> DataFrame:
    """Add the ``TIME_BUCKET_FIELDS`` columns."""
    event_time = col("event_time")
    return events.withColumns(
        {"second": unix_seconds(event_time), "event_date": utc_date(event_time)}
    )


def recompute_affected_windows(
    new_events: DataFrame, read_stored: SavedEventsReader
) -> DataFrame:
    """Return ``new_events`` (``is_new``) and the stored events whose windows they fall into.

    Window features are computed over the union of new and stored events.
    """
    nearby_df = _filter_nearby_events(read_stored, new_events).selectExpr(
        *new_events.columns, "false AS is_new"
    )
    combined_df = materialize_if_large(
        new_events.withColumn("is_new", lit(True)).union(nearby_df), "affected"
    )
    features_df = with_window_features(
        combined_df, extra_sums={"gained": col("is_new").cast("int")}
    )
    return features_df.filter("gained > 0").drop("gained")


def _filter_nearby_events(
    read_stored: SavedEventsReader, new_events: DataFrame
) -> DataFrame:
    """Return a superset of the stored events within five minutes of a new event with the same IP.

    A new event affects the windows of the next five minutes, which in turn look five minutes back.
    """
    bounds_df = new_events.selectExpr(
        "ip AS address",
        f"unix_seconds(event_time) - {WINDOW_SECONDS} AS low",
        f"unix_seconds(event_time) + {WINDOW_SECONDS} AS high",
    )

    def explode_periods(period_seconds: int) -> DataFrame:
        periods = (
            f"sequence(floor(low / {period_seconds}), floor(high / {period_seconds}))"
        )
        return bounds_df.selectExpr("*", f"explode({periods}) AS period")

    # Safe to collect: there is one row per day, regardless of the number of events.
    day_bounds = (
        explode_periods(SECONDS_PER_DAY)
        .groupBy("period")
        .agg(F.min("low"), F.max("high"))
        .collect()
    )
    in_range = (
        " OR ".join(f"second BETWEEN {low} AND {high}" for _, low, high in day_bounds)
        or "false"
    )
    periods_df = explode_periods(WINDOW_SECONDS).select("address", "period").distinct()
    join_condition = expr(
        f"ip <=> address AND floor(second / {WINDOW_SECONDS}) = period"
    )
    return (
        read_stored({day.period for day in day_bounds})
        .filter(in_range)
        .join(periods_df, join_condition, "semi")
    )
