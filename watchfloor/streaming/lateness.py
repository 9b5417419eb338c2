"""Monitor records that arrive too late for the streaming five-minute windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when
from pyspark.sql.streaming import DataStreamWriter

from watchfloor.functions.columns import with_pushdown_barrier
from watchfloor.functions.lateness import (
    ALLOWED_LATENESS_SECONDS,
    delay_micros,
    is_late,
)
from watchfloor.functions.times import (
    MICROS_PER_SECOND,
    truncate_to_hour,
    parse_iso_timestamp,
)
from watchfloor.schemas import TIMESTAMP, LONG, build_schema
from watchfloor.streaming.job import StreamJob, foreach_update

HOURLY_COUNTS_SCHEMA = build_schema(
    arrival_hour=TIMESTAMP,
    record_count=LONG,
    invalid_records=LONG,
    late_records=LONG,
    on_time_records=LONG,
    max_delay_seconds=LONG,
)


class LatenessMonitor(StreamJob):
    """Count invalid, late and on-time ``log_records`` per arrival hour and store late records."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
    ) -> None:
        super().__init__(spark, output_dir)
        self._lateness_seconds = lateness_seconds
        self._hours = self._table("hourly_counts", HOURLY_COUNTS_SCHEMA)

    def read(self) -> DataFrame:
        return self._hours.read()

    def late_records(self) -> DataFrame:
        """Return the unmodified late records for backfilling."""
        return self._read_appended("late_records")

    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        event_time = when(
            col("message").isNotNull(), parse_iso_timestamp(col("event_time"))
        )
        with_delay_df = stream_df.withColumn(
            "_arrived_at", parse_iso_timestamp(col("parsed_at"))
        ).withColumn(
            "_delay",
            with_pushdown_barrier(delay_micros(event_time, col("_arrived_at"))),
        )
        delay = col("_delay")
        late_condition = is_late(delay, self._lateness_seconds)
        # State grows by only one row per hour, so no watermark is needed and records can
        # arrive in any order.
        hourly_counts_df = with_delay_df.groupBy(
            truncate_to_hour(col("_arrived_at")).alias("arrival_hour")
        ).agg(
            count("*").alias("record_count"),
            count_if(delay.isNull()).alias("invalid_records"),
            count_if(late_condition).alias("late_records"),
            count_if(~late_condition).alias("on_time_records"),
            F.max(when(late_condition, expr(f"_delay div {MICROS_PER_SECOND}"))).alias(
                "max_delay_seconds"
            ),
        )
        return {
            "late_records": self._append(
                with_delay_df.filter(late_condition).select(*stream_df.columns),
                "late_records",
            ),
            "hourly_counts": foreach_update(hourly_counts_df, self._publish),
        }

    def _publish(self, updates_df: DataFrame, batch: str) -> None:
        join_condition = expr("saved.arrival_hour <=> changed.arrival_hour")
        existing_df = self._hours.read().alias("saved")
        unchanged_df = existing_df.join(
            updates_df.alias("changed"), join_condition, "anti"
        )
        self._hours.overwrite(
            unchanged_df.unionByName(updates_df).hint("rebalance"), batch
        )
