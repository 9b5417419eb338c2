"""Streaming ingestion. These jobs are stateless and never shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from watchfloor.operators.clean import clean
from watchfloor.operators.normalize import parse_and_normalize
from watchfloor.sources.broker import messages_to_lines
from watchfloor.streaming.job import StreamJob


class RecordIngest(StreamJob):
    """Parse and normalise a stream of raw lines into the ``records`` table.

    Columns other than ``line`` are preserved, so a record can be traced to its source file or ID.
    """

    def read(self) -> DataFrame:
        return self._read_appended("records")

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"records": self._append(self._records(stream), "records")}

    def _records(self, stream: DataFrame) -> DataFrame:
        return parse_and_normalize(stream)


class CleanIngest(RecordIngest):
    """``RecordIngest`` that also cleans the records. Late lines are never dropped."""

    def _records(self, stream: DataFrame) -> DataFrame:
        return clean(parse_and_normalize(stream))


class BrokerIngest(RecordIngest):
    """``RecordIngest`` for messages from ``read_topic``; each record keeps its offset.

    Consumed offsets are checkpointed with every batch.
    """

    def _records(self, stream: DataFrame) -> DataFrame:
        return parse_and_normalize(messages_to_lines(stream))
