"""Streaming sources that watch a folder for new files. Files must be added atomically."""

import sys
from collections.abc import Iterator
from threading import Lock

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from watchfloor.sources.file_splits import list_files
from watchfloor.sources.files import qualify_path

# Spark runs the source in separate processes. Pickle by value so they do not need the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark allows re-registering a source, but fails if two threads race on the first registration.
_registration_lock = Lock()


def create_file_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader for new table files, oldest first. A limit spreads a backlog across batches."""
    # Files moved in from an archive keep their old modification time, so Spark skips them by default.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader


def watch_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a ``LogFile`` row for each file arriving under ``folder``, regardless of name or age.

    The stream offset is the folder listing, so removed files are no longer tracked and the
    checkpoint size is bounded by the folder's contents.
    """
    with _registration_lock:
        spark.dataSource.register(LogFolderSource)
    return spark.readStream.format(LogFolderSource.name()).load(
        root=qualify_path(spark, folder)
    )


class LogFolderSource(DataSource):
    """The streaming data source used by ``watch_log_files``."""

    def schema(self) -> str:
        return "root string, path string, size long"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _LogFolderStreamReader(self.options["root"])


class _LogFolderStreamReader(DataSourceStreamReader):
    def __init__(self, root: str) -> None:
        self._root = root

    def initialOffset(self) -> dict:
        return {"sizes": {}}

    def latestOffset(self) -> dict:
        return {"sizes": {file.path: file.size for file in list_files(self._root)}}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        new_files = [
            (path, size)
            for path, size in end["sizes"].items()
            if path not in start["sizes"]
        ]
        return [InputPartition(new_files)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return ((self._root, path, size) for path, size in partition.value)
