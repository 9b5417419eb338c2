"""Streaming jobs for a watched directory of raw log files, fed by ``watch_log_files``."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from watchfloor.plans.detection import FILES, Detector, read_keyed_file_lines
from watchfloor.plans.settings import Settings
from watchfloor.schemas import RECORD_FIELDS, STRING, build_schema
from watchfloor.sources.file_splits import LogFile
from watchfloor.sources.log_files import CORRUPT_FILES_SCHEMA, damaged_files, read_lines
from watchfloor.streaming.job import StreamJob, foreach_batch


class FolderJob(StreamJob):
    """Read each micro-batch's files as a batch job would, and record the corrupt ones."""

    def __init__(
        self, spark: SparkSession, output_dir: str, settings: Settings
    ) -> None:
        super().__init__(spark, output_dir)
        self._settings = settings
        self._damaged = self._table("damaged_files", CORRUPT_FILES_SCHEMA)

    def damaged_files(self) -> DataFrame:
        """Return the files seen so far that could not be read completely."""
        return self._damaged.read()

    @abstractmethod
    def _take(self, files: Sequence[LogFile], batch: str) -> None:
        """Process the files of a micro-batch, which may be a replay."""

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"files": foreach_batch(stream, self._handle)}

    def _handle(self, files_df: DataFrame, batch: str) -> None:
        if files := list(map(LogFile._make, files_df.collect())):
            self._take(files, batch)
            self._damaged.write(
                damaged_files(self.spark, files).hint("rebalance"), batch
            )


class FolderIngest(FolderJob):
    """Parse and normalise each file's lines into the ``records`` table."""

    def __init__(
        self, spark: SparkSession, output_dir: str, settings: Settings = Settings()
    ) -> None:
        super().__init__(spark, output_dir, settings)
        self._records = self._table(
            "records", build_schema(build_schema(file_name=STRING), RECORD_FIELDS)
        )

    def read(self) -> DataFrame:
        return self._records.read()

    def _take(self, files: Sequence[LogFile], batch: str) -> None:
        self._records.write(
            self._settings.records(read_lines(self.spark, files)), batch
        )


class FolderDetection(FolderJob):
    """Score the lines of each new file and write alerts to the ``alerts`` store.

    Files may arrive in any order. No line is buffered or dropped based on its timestamp; instead, a
    stored line is rescored when a later file adds events to its window. No history is kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        settings: Settings = Settings(),
        origin: str = FILES,
    ) -> None:
        super().__init__(spark, output_dir, settings)
        self._origin = origin
        self._analyzer = settings.analyzer(spark)
        self._detector = Detector(spark, output_dir, per_address=False)

    def read(self) -> DataFrame:
        return self._detector.alerts.read()

    def _take(self, files: Sequence[LogFile], batch: str) -> None:
        lines = read_keyed_file_lines(self.spark, files, self._origin)
        self._detector.run(lines, self._settings.records, self._analyzer)
