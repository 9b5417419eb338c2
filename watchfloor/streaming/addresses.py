"""Streaming jobs for per-IP history and profiles.

Keyed streaming state would send all records of a hot IP to a single task. These jobs instead run
the batch operators, which split skewed keys, on each micro-batch, and keep their state in the same
stores as the batch jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from watchfloor.operators.clean import clean
from watchfloor.schemas import LONG, TABLE_SCHEMAS, build_schema
from watchfloor.stores.history import HistoryStore
from watchfloor.stores.profiles import ProfileStore
from watchfloor.streaming.job import StreamJob, cached, foreach_batch

ENRICHED_SCHEMA = build_schema(
    TABLE_SCHEMAS["log_records"], brute_force_store_count=LONG, total_events_seen=LONG
)


class LiveHistory(StreamJob):
    """Enrich ``log_records`` arriving in ``record_id`` order and update ``history`` incrementally.

    The store is under the output directory, unless ``history_dir`` points to another one to resume.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, history_dir: str | None = None
    ) -> None:
        super().__init__(spark, output_dir)
        self.history = HistoryStore(spark, history_dir or self._path("history"))
        self._enriched = self._table("enriched", ENRICHED_SCHEMA)

    def read(self) -> DataFrame:
        return self._enriched.read()

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"enriched": foreach_batch(stream, self._handle)}

    def _handle(self, records: DataFrame, batch: str) -> None:
        with cached(records):
            self._enriched.write(
                self.history.enrich(records, "record_id", batch), batch
            )
            self.history.fold(records, "record_id", batch)


class LiveProfiles(StreamJob):
    """Maintain one profile per IP from ``log_records``, regardless of how late they arrive."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self._profiles = ProfileStore(spark, self._path("profiles"))

    def read(self) -> DataFrame:
        return self._profiles.read()

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        events = clean(stream).select(
            "event_time", "hostname", "ip", "username", "severity", "tags"
        )
        return {"profiles": foreach_batch(events, self._profiles.add)}
