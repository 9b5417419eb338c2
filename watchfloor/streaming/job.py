"""Base class and helpers for streaming jobs: query lifecycle, checkpoints and sinks."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from watchfloor.sources import files
from watchfloor.sources.scratch import scratch_scope
from watchfloor.stores.tables import VersionedTable


class StreamJob(ABC):
    """A streaming job that stores all its tables and checkpoints under ``output_dir``."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output_dir = output_dir
        self._appended: dict[str, StructType] = {}

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output so far."""

    @abstractmethod
    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's sinks, keyed by checkpoint name."""

    def running(
        self, stream: DataFrame, interval: str = "1 minute"
    ) -> AbstractContextManager[list[StreamingQuery]]:
        """Run in the background, one batch per ``interval``, until the ``with`` block exits."""
        return self._queries(stream, processingTime=interval)

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        # With some sources, a run that replays an interrupted batch stops after it, so run twice.
        for _ in range(1 + self._was_interrupted()):
            with self._queries(stream, availableNow=True) as queries:
                for query in queries:
                    query.awaitTermination()

    def _was_interrupted(self) -> bool:
        def get_last_batch_number(log_dir: str) -> int:
            names = files.list_names(self.spark, self._path(f"checkpoints/{log_dir}"))
            return max(map(int, filter(str.isdecimal, names)), default=-1)

        sinks = files.list_names(self.spark, self._path("checkpoints"))
        return any(
            get_last_batch_number(f"{sink}/offsets")
            > get_last_batch_number(f"{sink}/commits")
            for sink in sinks
        )

    @contextmanager
    def _queries(
        self, stream: DataFrame, **trigger: str | bool
    ) -> Iterator[list[StreamingQuery]]:
        queries = []
        try:
            for name, writer in self._writers(stream).items():
                checkpoint = self._path(f"checkpoints/{name}")
                queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                )
            yield queries
        finally:
            for query in queries:
                query.stop()

    def _path(self, name: str) -> str:
        return f"{self.output_dir}/{name}"

    def _table(self, name: str, schema: StructType) -> VersionedTable:
        return VersionedTable(self.spark, self._path(name), schema)

    def _append(self, df: DataFrame, name: str) -> DataStreamWriter:
        """Return a writer for Spark's built-in Parquet sink, which has exactly-once semantics."""
        self._appended[name] = df.schema
        return df.writeStream.format("parquet").option("path", self._path(name))

    def _read_appended(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in self._appended:
            reader = reader.schema(self._appended[name])
        return reader.parquet(self._path(name))


def foreach_batch(
    df: DataFrame, handler: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Return a sink that calls ``handler`` with each micro-batch and its batch ID.

    A batch replayed after a restart keeps its ID. The ID includes the query ID, so batches from
    another stream or a new checkpoint are never mistaken for ones already processed. Scratch tables
    are deleted at the end of each batch.
    """

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(batch.sparkSession):
            handler(batch, f"{query_id}#{batch_number}")

    return df.writeStream.foreachBatch(process_batch)


def foreach_update(
    aggregated_df: DataFrame, handler: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Return a ``foreach_batch`` sink for the aggregation rows updated by each micro-batch.

    Spark commits its state while computing those rows. They are therefore materialised exactly once,
    whether ``handler`` reads them twice or, for a batch it has already stored, not at all.
    """

    def materialize_and_process(updates_df: DataFrame, batch: str) -> None:
        with cached(updates_df):
            updates_df.write.format("noop").mode("append").save()
            handler(updates_df, batch)

    return foreach_batch(aggregated_df, materialize_and_process).outputMode("update")


@contextmanager
def cached(batch: DataFrame) -> Iterator[None]:
    """Cache a micro-batch that is read multiple times. Lost blocks are recomputed."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()
