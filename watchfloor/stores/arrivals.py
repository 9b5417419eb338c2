"""Event log that buffers a live stream's events as context for five-minute windows.

An on-time event has an event time at most ten minutes before its arrival time. Every second more
than ten minutes behind the arrival clock is therefore final; this watermark is the ``frontier``.
Spark's state store is unsuitable because it would send a burst from one IP to a single task, and
its own watermark would drop out-of-order events. Events are written once to a table instead.
"""

import time
from collections.abc import Container
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_seconds, when
from pyspark.sql.types import StructType

from watchfloor.functions.lateness import delay_micros, is_late
from watchfloor.functions.times import SECONDS_PER_DAY
from watchfloor.operators.trailing import WINDOW_SECONDS, with_window_features
from watchfloor.schemas import TIMESTAMP, STRING, WINDOW_INPUTS, build_schema
from watchfloor.stores.features import (
    TIME_BUCKET_FIELDS,
    recompute_affected_windows,
    with_time_buckets,
)
from watchfloor.stores.tables import VersionedTable

CONTEXT_DAYS = 7
_FAR_PAST, _FAR_FUTURE = -(2**46), 2**46


@dataclass(frozen=True)
class Progress:
    """Stream progress after the last step, which ran at wall-clock time ``taken_at``.

    The step finalised the seconds from ``start`` up to ``frontier``. ``stragglers`` counts its
    out-of-order events: those that are not late but precede ``start``. ``earliest`` is the minimum
    arrival time in the last batch.
    """

    start: int = _FAR_PAST
    frontier: int = _FAR_PAST
    clock: int = _FAR_PAST
    earliest: int = _FAR_PAST
    stragglers: int = 0
    late_count: int = 0
    taken_at: int = _FAR_FUTURE


class ArrivalLog:
    """Stores cleaned events that have the ``carried`` columns and an ``arrived_at`` timestamp.

    Batches may arrive in any order. ``disorder_seconds`` delays the watermark so that windows wait
    for events that are out of order by up to that long. An event beyond that tolerance is emitted
    immediately, along with corrections to the windows it affects. Events expire ``context_days``
    behind the watermark; an out-of-order event older than that shares its window only with events
    from its own batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        carried: StructType,
        lateness_seconds: int,
        disorder_seconds: int,
        context_days: int = CONTEXT_DAYS,
    ) -> None:
        self._lateness_seconds = lateness_seconds
        self._wait_seconds = lateness_seconds + disorder_seconds
        self._context_days = context_days
        event_schema = build_schema(carried, WINDOW_INPUTS, arrived_at=TIMESTAMP)
        self.columns = event_schema.names
        table_schema = build_schema(event_schema, TIME_BUCKET_FIELDS, batch=STRING)
        self._table = VersionedTable(
            spark, path, table_schema, (), "event_date", ["second"]
        )

    @property
    def progress(self) -> Progress:
        """The progress committed by the last step."""
        return Progress(**self._table.versions.state.notes)

    @property
    def last_step(self) -> str | None:
        """The ID of the batch or watermark advance that ``released`` refers to."""
        return self._table.versions.state.last_batch

    def add(self, events: DataFrame, batch: str) -> None:
        """Commit events together with the updated progress. Idempotent per ``batch`` ID."""
        if self._table.has(batch):
            return
        previous, now = self.progress, int(time.time())

        def compute_progress(written_df: DataFrame) -> dict:
            earliest, latest, out_of_order_count, late_count = written_df.selectExpr(
                f"coalesce(unix_seconds(min(arrived_at)), {_FAR_PAST})",
                f"coalesce(unix_seconds(max(arrived_at)), {_FAR_PAST})",
                f"count_if(event_date IS NOT NULL AND second < {previous.frontier})",
                f"count_if(event_date IS NULL) + {previous.late_count}",
            ).first()
            # Cap arrival times at the current time in case a collector's clock runs ahead.
            clock = max(previous.clock, min(latest, now))
            watermark = max(previous.frontier, clock - self._wait_seconds)
            return asdict(
                Progress(
                    previous.frontier,
                    watermark,
                    clock,
                    earliest,
                    out_of_order_count,
                    late_count,
                    now,
                )
            )

        # Route late events to the null date partition.
        delay = delay_micros(col("event_time"), col("arrived_at"))
        is_on_time = ~is_late(delay, self._lateness_seconds).eqNullSafe(True)
        columns = {
            "event_date": when(is_on_time, col("event_date")),
            "batch": lit(batch),
        }
        self._table.write(
            with_time_buckets(events).withColumns(columns),
            batch,
            notes=compute_progress,
        )

        # Require two consecutive batches to advance, so one bad arrival time cannot expire data.
        cutoff = (
            min(previous.frontier, previous.earliest, self.progress.earliest)
            - WINDOW_SECONDS
        )
        if expired := self._table.pieces_on(
            range(_FAR_PAST, cutoff // SECONDS_PER_DAY - self._context_days)
        ):
            self._table.versions.commit(None, removed=expired)

    def advance(self, seconds: int = 2 * _FAR_FUTURE) -> None:
        """Advance the watermark without new data; by default past all events, even future ones."""
        previous = self.progress
        watermark = min(previous.frontier + seconds, _FAR_FUTURE)
        advanced = replace(previous, start=previous.frontier, frontier=watermark)
        metadata = asdict(replace(advanced, stragglers=0, taken_at=int(time.time())))
        self._table.versions.commit(self._table.next_batch("advance"), notes=metadata)

    def released(self) -> DataFrame:
        """Return events emitted (``is_new``) or corrected by the last step, with their features."""
        progress = self.progress
        min_second = progress.start - WINDOW_SECONDS
        max_second = progress.frontier - 1
        context_df = self._punctual_on(
            range(min_second // SECONDS_PER_DAY, max_second // SECONDS_PER_DAY + 1)
        )
        context_df = context_df.filter(
            col("second").between(min_second, max_second)
        ).select(*self.columns)
        is_pending = unix_seconds("event_time") >= progress.start
        finalized_df = (
            with_window_features(context_df)
            .filter(is_pending)
            .withColumn("is_new", lit(True))
        )
        if not progress.stragglers:
            return finalized_df
        is_before_start = col("event_date").isNotNull() & (
            col("second") < progress.start
        )
        is_current_batch = col("batch") == self.last_step
        out_of_order_df = (
            self._table.read_last_written()
            .filter(is_before_start & is_current_batch)
            .select(*self.columns)
        )
        return finalized_df.unionByName(
            recompute_affected_windows(
                out_of_order_df,
                lambda days: self._punctual_on(days).filter(
                    is_before_start & ~is_current_batch
                ),
            )
        )

    def late_count(self) -> int:
        """Return the cumulative number of late events."""
        return self.progress.late_count

    def late_events(self) -> DataFrame:
        """Return the late events for backfilling."""
        return self._table.read(self._table.pieces({None})).select(*self.columns)

    def _punctual_on(self, days: Container[int]) -> DataFrame:
        return self._table.read(self._table.pieces_on(days))
