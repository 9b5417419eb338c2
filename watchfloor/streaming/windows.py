"""Compute trailing five-minute window features on a stream, matching the batch operator's output.

Keyed streaming state would skew a burst from one address onto a single task, and future-dated
events would advance a watermark too far. Instead, open windows are buffered in an ``ArrivalLog``,
and each micro-batch runs the batch operator on the newly finalized windows.
"""

import logging
import threading
import time
from abc import abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from watchfloor.functions.lateness import ALLOWED_LATENESS_SECONDS
from watchfloor.functions.times import parse_iso_timestamp
from watchfloor.operators.clean import clean
from watchfloor.operators.flags import with_flags
from watchfloor.plans.settings import Settings
from watchfloor.schemas import (
    DATE,
    LONG,
    STRING,
    STRING_ARRAY,
    WINDOW_FIELDS,
    WINDOW_INPUTS,
    build_schema,
)
from watchfloor.sources.scratch import materialize, scratch_scope
from watchfloor.stores.alerts import AlertStore, with_alert_key
from watchfloor.stores.arrivals import ArrivalLog
from watchfloor.stores.features import with_time_buckets
from watchfloor.stores.tables import VersionedTable
from watchfloor.stores.versions import Versions
from watchfloor.streaming.job import StreamJob, foreach_batch

logger = logging.getLogger(__name__)

# Idle timeout: after this long without a batch, windows advance by wall-clock time instead of
# arrival time.
QUIET_SECONDS = 120


class WindowedJob(StreamJob):
    """Pass each on-time event and its features to ``_emit`` once its window is finalized.

    Out-of-order events are never dropped: they are emitted immediately, and events whose windows
    they affect are re-emitted. ``arrivals`` counts and stores late events.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        emitted: Versions,
        carried: StructType,
        lateness_seconds: int,
        disorder_seconds: int,
    ) -> None:
        super().__init__(spark, output_dir)
        self.arrivals = ArrivalLog(
            spark, self._path("arrivals"), carried, lateness_seconds, disorder_seconds
        )
        self._emitted = emitted
        self._one_step = threading.Lock()

    @contextmanager
    def running(
        self, stream_df: DataFrame, interval: str = "1 minute"
    ) -> Iterator[list[StreamingQuery]]:
        """Extend ``StreamJob.running`` with an idle timer, as Spark runs no batch without input."""
        stop_event = threading.Event()

        def run_idle_timer() -> None:
            while not stop_event.wait(QUIET_SECONDS / 2):
                try:
                    self.close_quiet_windows()
                except Exception:
                    logger.exception(
                        "Closing quiet windows failed and will be tried again."
                    )

        timer_thread = threading.Thread(target=run_idle_timer, name="quiet-windows")
        with super().running(stream_df, interval) as queries:
            timer_thread.start()
            try:
                yield queries
            finally:
                stop_event.set()
                timer_thread.join()

    def catch_up(self, stream_df: DataFrame) -> None:
        super().catch_up(stream_df)
        self.close_quiet_windows()

    def close_quiet_windows(self) -> None:
        """Advance the windows by the stream's idle time if it is at least ``QUIET_SECONDS``."""
        with self._step():
            idle_seconds = int(time.time()) - self.arrivals.progress.taken_at
            if idle_seconds >= QUIET_SECONDS:
                self.arrivals.advance(idle_seconds)

    def finish(self) -> None:
        """Close all open windows, including future ones. Later events are emitted on arrival."""
        with self._step():
            self.arrivals.advance()

    @abstractmethod
    def _events(self, stream_df: DataFrame) -> DataFrame:
        """Convert the input stream to cleaned events with an ``arrived_at`` timestamp."""

    @abstractmethod
    def _emit(
        self, features_df: DataFrame, batch: str, corrections_df: DataFrame | None
    ) -> None:
        """Commit events to ``emitted`` as ``batch``, replacing old rows for ``corrections_df``."""

    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        events_df = self._events(stream_df).select(*self.arrivals.columns)
        return {"arrivals": foreach_batch(events_df, self._handle)}

    def _handle(self, events_df: DataFrame, batch: str) -> None:
        with self._step():
            self.arrivals.add(events_df, batch)

    @contextmanager
    def _step(self) -> Iterator[None]:
        """Hold the lock during an update to ``arrivals``, then emit the events it releases.

        Any output left pending by an interrupted run is emitted first.
        """
        with self._one_step, scratch_scope(self.spark):
            self._emit_released()
            yield
            self._emit_released()

    def _emit_released(self) -> None:
        last_step = self.arrivals.last_step
        if last_step is None or self._emitted.has(last_step):
            return
        features_df = self.arrivals.released()
        corrections_df = None
        if self.arrivals.progress.stragglers:
            features_df = materialize(features_df, "released")
            corrections_df = features_df.filter("NOT is_new")
        self._emit(features_df, last_step, corrections_df)


class LiveFeatures(WindowedJob):
    """Write window features for each on-time record in ``log_records`` to ``features``."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
        disorder_seconds: int = 0,
    ) -> None:
        passthrough_schema = build_schema(record_id=LONG)
        output_schema = build_schema(
            passthrough_schema, WINDOW_INPUTS, WINDOW_FIELDS, event_date=DATE
        )
        path = f"{output_dir}/features"
        self._features = VersionedTable(
            spark, path, output_schema, passthrough_schema.names, "event_date"
        )
        output_versions = self._features.versions
        super().__init__(
            spark,
            output_dir,
            output_versions,
            passthrough_schema,
            lateness_seconds,
            disorder_seconds,
        )

    def read(self) -> DataFrame:
        return self._features.read()

    def _events(self, stream_df: DataFrame) -> DataFrame:
        return clean(stream_df).withColumn(
            "arrived_at", parse_iso_timestamp(col("parsed_at"))
        )

    def _emit(
        self, features_df: DataFrame, batch: str, corrections_df: DataFrame | None
    ) -> None:
        if corrections_df is None:
            self._features.write(with_time_buckets(features_df), batch)
        else:
            self._features.amend(
                with_time_buckets(features_df), batch, with_time_buckets(corrections_df)
            )


class LiveAlerts(WindowedJob):
    """Generate and store alerts from ``syslog_lines`` using window features, rules and a model."""

    ORIGIN = "live"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        settings: Settings = Settings(),
        lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
        disorder_seconds: int = 0,
    ) -> None:
        self._settings = settings
        self._analyzer = settings.analyzer(spark)
        self._alerts = AlertStore(spark, f"{output_dir}/alerts")
        output_versions = self._alerts.versions
        passthrough_schema = build_schema(
            line_id=LONG, message=STRING, tags=STRING_ARRAY
        )
        super().__init__(
            spark,
            output_dir,
            output_versions,
            passthrough_schema,
            lateness_seconds,
            disorder_seconds,
        )

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _events(self, stream_df: DataFrame) -> DataFrame:
        return clean(self._settings.records(stream_df)).withColumnRenamed(
            "received_at", "arrived_at"
        )

    def _emit(
        self, features_df: DataFrame, batch: str, corrections_df: DataFrame | None
    ) -> None:
        alerts_df = self._analyzer(with_flags(features_df)).filter("alert")
        stale_df = (
            None
            if corrections_df is None
            else with_alert_key(corrections_df, self.ORIGIN, "line_id")
        )
        self._alerts.put(
            with_alert_key(alerts_df, self.ORIGIN, "line_id"), batch, stale_df
        )
