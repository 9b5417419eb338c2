"""Idempotent alert store with one flat row per analysed event, even if the event is resubmitted."""

from collections.abc import Callable, Container

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    least,
    lit,
    struct,
    timestamp_seconds,
    when,
)

from watchfloor.functions.times import (
    SECONDS_PER_DAY,
    parse_iso_timestamp,
    format_utc_timestamp,
    utc_date,
)
from watchfloor.operators.alerts import filter_by_risk_level, deduplicate_alerts
from watchfloor.schemas import (
    ALERT_FIELDS,
    BOOLEAN,
    DATE,
    DOUBLE,
    TIMESTAMP,
    LONG,
    STRING,
    STRING_ARRAY,
    build_schema,
)
from watchfloor.sources.watchers import create_file_stream_reader
from watchfloor.stores.tables import VersionedTable

# Composite key of an alert: the event's origin and its ID within that origin.
ALERT_KEY = build_schema(origin=STRING, source_id=LONG)

# Columns that a writer does not supply are null. ``alert_date`` is the event date, falling back to
# the date of ``alert_time``. All alerts in a batch share one analysis time, so ``shown_at`` uses the
# event time, unless that is null or later than the analysis time.
ALERT_SCHEMA = build_schema(
    ALERT_KEY,
    ALERT_FIELDS,
    file_name=STRING,
    line_no=LONG,
    event_time=TIMESTAMP,
    tags=STRING_ARRAY,
    attempts_5min=LONG,
    distinct_users_5min=LONG,
    rule_ids=STRING_ARRAY,
    sigma_score=DOUBLE,
    anomaly_score=DOUBLE,
    is_anomaly=BOOLEAN,
    alert=BOOLEAN,
    brute_force_store_count=LONG,
    total_events_seen=LONG,
    shown_at=TIMESTAMP,
    alert_date=DATE,
)


def with_alert_key(df: DataFrame, origin: str, id_column: str) -> DataFrame:
    """Replace ``id_column`` with the ``ALERT_KEY`` columns. IDs need not be unique across origins."""
    return df.withColumnRenamed(id_column, "source_id").withColumn(
        "origin", lit(origin)
    )


def flatten(analyzed_df: DataFrame) -> DataFrame:
    """Convert keyed, analysed events to ``ALERT_SCHEMA``, using ``analyzed_at`` as ``alert_time``."""
    timestamps = (col("event_time"), parse_iso_timestamp(col("alert_time")))
    time_columns = {
        "shown_at": least(*timestamps),
        "alert_date": utc_date(coalesce(*timestamps)),
    }
    renamed_df = analyzed_df.withColumnRenamed("analyzed_at", "alert_time")
    return renamed_df.to(ALERT_SCHEMA).withColumns(time_columns)


class AlertStore:
    """An ``ALERT_SCHEMA`` table partitioned by ``alert_date``, with automatic small-file compaction."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        key_columns = ALERT_KEY.names
        self._table = VersionedTable(
            spark, path, ALERT_SCHEMA, key_columns, "alert_date", key_columns
        )
        self.versions = self._table.versions

    def read(self, days: Container[int] | None = None) -> DataFrame:
        """Read all alerts, or only those on the given epoch ``days``. Date filters also prune files."""
        return self._table.read(None if days is None else self._table.pieces_on(days))

    def for_dashboard(
        self, risk_level: str | None = None, newest: int | None = None
    ) -> DataFrame:
        """Return alerts with the columns ``operators.alerts`` needs, optionally for one risk level.

        If ``newest`` is set, read only enough recent days to cover that many of the latest alerts.
        """
        alert_id = struct("source_id", "origin")
        days = sorted(self._table.days())
        lookback = 1
        while newest is not None and lookback < len(days):
            # Pruning is safe: shown_at is never later than the timestamp that determines alert_date.
            is_recent = col("shown_at") >= timestamp_seconds(
                lit(days[-lookback] * SECONDS_PER_DAY)
            )
            is_recent &= col("alert_date") >= date_from_unix_date(lit(days[-lookback]))
            recent_alerts = filter_by_risk_level(
                self.read({*days[-lookback:]}), risk_level
            ).filter(is_recent)
            if recent_alerts.limit(newest).count() == newest:
                return _select_alert_fields(recent_alerts, alert_id)
            lookback *= 2
        return _select_alert_fields(
            filter_by_risk_level(self.read(), risk_level), alert_id
        )

    def watch(self, origin: str) -> DataFrame:
        """Stream one origin's alerts in the ``stored_alerts`` schema, for the live dashboard.

        Alerts are re-emitted whenever compaction or an update rewrites their files, so missing files
        are safe to ignore. The dashboard jobs deduplicate alerts, keeping the first version seen.
        """
        reader = create_file_stream_reader(self._table.spark).option(
            "ignoreMissingFiles", True
        )
        stream = reader.schema(ALERT_SCHEMA).parquet(self.versions.path)
        return _select_alert_fields(
            stream.filter(col("origin") == origin), alert_id=col("source_id")
        )

    def add_exported(self, alerts: DataFrame, origin: str) -> None:
        """Import a ``stored_alerts`` table, skipping duplicates and leaving values unchanged."""
        new_alerts = self._table.unseen(with_alert_key(alerts, origin, "alert_id"))
        self.put(deduplicate_alerts(new_alerts), self._table.next_batch("added"))

    def add(
        self,
        events: DataFrame,
        origin: str,
        id_column: str,
        analyze: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Run ``analyze`` on the ``events`` that are not yet stored, and store the results."""
        new_events = self._table.unseen(with_alert_key(events, origin, id_column))
        self.put(analyze(new_events), self._table.next_batch("added"))

    def put(
        self, analyzed_df: DataFrame, batch_name: str, stale: DataFrame | None = None
    ) -> None:
        """Write keyed analysis results. The write is idempotent per ``batch_name``.

        Each key must be new or belong to a ``stale`` event, whose existing alert is deleted.
        """
        if stale is None:
            self._table.write(flatten(analyzed_df), batch_name)
        else:
            self._table.amend(flatten(analyzed_df), batch_name, flatten(stale))

    def compact(self) -> list[str]:
        """Compact each date partition into one segment. An interruption leaves the store consistent.

        Superseded segments written by this run are deleted. Returns those from other runs, which the
        library never deletes: they are unreferenced and can be removed while no job uses the store.
        """
        self._table.compact()
        return self.versions.leftovers()


def _select_alert_fields(df: DataFrame, alert_id: Column) -> DataFrame:
    event_time_str = when(
        col("shown_at") == col("event_time"), format_utc_timestamp(col("event_time"))
    )
    display_df = df.withColumn("alert_time", coalesce(event_time_str, "alert_time"))
    return display_df.select(alert_id.alias("alert_id"), *ALERT_FIELDS.names)
