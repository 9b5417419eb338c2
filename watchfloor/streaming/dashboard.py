"""Dashboard statistics and feeds, updated from a stream of ``stored_alerts``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from watchfloor.operators import alerts
from watchfloor.schemas import (
    INT,
    LONG,
    STATISTICS_SCHEMA,
    TABLE_SCHEMAS,
    STRING,
    build_schema,
)
from watchfloor.streaming.job import StreamJob, foreach_batch, foreach_update


class LiveStatistics(StreamJob):
    """Publish the ``alerts.compute_statistics`` row to the ``statistics`` table after each batch.

    Spark's state holds the alert IDs seen and all counts. A batch emits only the counts it changed.
    Counts never decrease, so the new top ten are among those and the previous top ten.

    A duplicate alert may arrive at any time, so IDs never expire. Use the RocksDB state store, as
    ``build_session`` does, to keep them off the heap.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self._shown = self._table(
            "shown_tallies", build_schema(dimension=STRING, value=STRING, tally=LONG)
        )
        self._statistics = self._table("statistics", STATISTICS_SCHEMA)

    def read(self) -> DataFrame:
        if self._statistics.pieces():
            return self._statistics.read()
        return alerts.build_statistics_from_counts(self._shown.read())

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        deduplicated_df = stream.select(
            "alert_id", *alerts.COUNTED_COLUMNS
        ).dropDuplicates(["alert_id"])
        return {
            "statistics": foreach_update(
                alerts.count_by_dimension(deduplicated_df), self._publish
            )
        }

    def _publish(self, updated_counts: DataFrame, batch: str) -> None:
        latest_counts = (
            self._shown.read()
            .unionByName(updated_counts)
            .groupBy("dimension", "value")
            .agg(F.max("tally").alias("tally"))
        )
        self._shown.overwrite(alerts.select_reported_counts(latest_counts), batch)
        statistics_df = alerts.build_statistics_from_counts(self._shown.read())
        self._statistics.overwrite(statistics_df, batch)


class LiveFeeds(StreamJob):
    """Publish the latest alerts of the ALL, CRITICAL and HIGH feeds to ``feeds`` after each batch.

    The feeds are the only state needed: an evicted alert can never re-enter, and a duplicate of one
    still in the feed is removed.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, count: int = alerts.FEED_LIMIT
    ) -> None:
        super().__init__(spark, output_dir)
        self._count = count
        feed_schema = build_schema(
            build_schema(feed=STRING, place=INT), TABLE_SCHEMAS["stored_alerts"]
        )
        self._feeds = self._table("feeds", feed_schema)

    def read(self) -> DataFrame:
        return self._feeds.read()

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"feeds": foreach_batch(alerts.explode_feeds(stream), self._publish)}

    def _publish(self, new_alerts: DataFrame, batch: str) -> None:
        candidates = self._feeds.read().drop("place").unionByName(new_alerts)
        self._feeds.overwrite(
            alerts.get_latest_alerts(candidates, self._count, per=["feed"]), batch
        )
