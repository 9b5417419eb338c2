"""Read raw log files into DataFrames of lines.

All files are read regardless of name, except Spark and Hadoop marker files. Lines end at
LF, CRLF or a lone CR, each invalid UTF-8 sequence becomes U+FFFD, and a byte-order mark is
stripped. Large files are split across tasks, and ``.gz``, ``.bz2`` and ``.xz`` files are
decompressed. A corrupt file yields its readable lines and never fails a job; ``damaged_files``
lists such files.

A source is the path of a file or folder, or a list of files from ``list_log_files`` or a watcher.
"""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, substring_index, zeroifnull

from watchfloor.operators.skew import top_n_per_group
from watchfloor.schemas import LONG, STRING, build_schema
from watchfloor.session import SPLIT_BYTES
from watchfloor.sources import files
from watchfloor.sources.file_splits import (
    CorruptFileError,
    LogFile,
    list_files,
    read_range,
)

Source = str | Sequence[LogFile]
LineBatches = Iterator[list[bytes]]

CORRUPT_FILES_SCHEMA = build_schema(path=STRING, lines_read=LONG, fault=STRING)

_SPLIT_SCHEMA = "root string, path string, size long, file_no long, start long, end long, before long"
_READ_RESULT_SCHEMA = (
    "path string, file_no long, start long, line_no long, line binary, fault string"
)
# Paths that Spark's built-in text reader would skip, reject, expand as a glob or try to decompress.
_SPECIAL_PATH_PATTERN = re.compile(
    r"(^|/)[._]|[:*?\[\]{}\\]|\.(gz|gzip|bz2|xz|zst|zstd|lz4|snappy|deflate)$"
)


def list_log_files(spark: SparkSession, source: Source) -> Sequence[LogFile]:
    """List a source's current files, sorted by name, then folder. A file list is returned as is."""
    return (
        list_files(files.qualify_path(spark, source))
        if isinstance(source, str)
        else source
    )


def read_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read every line as ``file_name`` and ``line``, in one pass without a shuffle."""
    log_files = list_log_files(spark, source)
    if isinstance(source, str) and not any(
        _SPECIAL_PATH_PATTERN.search(file.path) for file in log_files
    ):
        # Spark's reader returns the same lines here and keeps them in the JVM. It percent-encodes
        # file names but leaves "+" unescaped, which url_decode would turn into a space.
        return spark.read.text(source, recursiveFileLookup=True).selectExpr(
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
            "make_valid_utf8(value) AS line",
        )
    return _read_split_lines(_plan_splits(spark, log_files)).select("file_name", "line")


def read_numbered_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read lines like ``read_lines``, adding a 1-based ``line_no`` within each file.

    ``path`` is relative to the source folder, and ``file_no`` is the index in ``list_log_files``. A
    line number is the position within its split plus the line count of the file's preceding splits.
    Only files with multiple splits are read twice for this, and no line is shuffled or copied.
    """
    log_files = list_log_files(spark, source)
    splits = _plan_splits(spark, log_files)
    split_bytes = SPLIT_BYTES.of(spark)
    if any(file.size > split_bytes and not file.is_packed for file in log_files):
        line_counts = _summarize_splits(splits.filter("end < size")).select(
            "file_no", "start", "line_no"
        )
        file_window = Window.partitionBy("file_no").orderBy("start")
        line_offset = F.sum("line_no").over(
            file_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        splits_with_counts = splits.join(line_counts, ["file_no", "start"], "left")
        splits = splits_with_counts.withColumn("before", zeroifnull(line_offset))
        splits = splits.repartition(_task_count(spark, log_files))
    return _read_split_lines(splits).select(
        "path", "file_no", "file_name", "line_no", "line"
    )


def read_first_lines(spark: SparkSession, source: Source, max_lines: int) -> DataFrame:
    """Read the first ``max_lines`` non-blank lines of each file, numbered from 1 in ``place``.

    Reading a split stops as soon as it has produced that many lines.
    """

    def take_non_blank_lines(batches: LineBatches) -> LineBatches:
        lines = (
            line
            for line in chain.from_iterable(batches)
            if line.decode(errors="replace").strip()
        )
        return ([line] for line in islice(lines, max_lines))

    lines = _read_split_lines(
        _plan_splits(spark, list_log_files(spark, source)), take_non_blank_lines
    )
    first_lines = top_n_per_group(lines, ["file_no"], ["start", "line_no"], max_lines)
    return first_lines.select("file_name", "place", "line")


def damaged_files(spark: SparkSession, source: Source) -> DataFrame:
    """Return unreadable files and corrupt or mislabelled archives as ``CORRUPT_FILES_SCHEMA`` rows."""
    # Compressed files must be fully decompressed to validate them; plain files only need opening.
    log_files = [
        file if file.is_packed else file._replace(size=0)
        for file in list_log_files(spark, source)
    ]
    failed_splits = _summarize_splits(_plan_splits(spark, log_files)).filter(
        "fault IS NOT NULL"
    )
    return failed_splits.selectExpr("path", "line_no AS lines_read", "fault")


def _plan_splits(spark: SparkSession, log_files: Sequence[LogFile]) -> DataFrame:
    split_bytes = SPLIT_BYTES.of(spark)
    splits = [
        (*file, file_no, start, file.size if file.is_packed else start + split_bytes, 0)
        for file_no, file in enumerate(log_files)
        for start in range(0, 1 if file.is_packed else max(1, file.size), split_bytes)
    ]
    # Use an RDD: the optimiser would size the lines from a small local relation and broadcast them.
    num_tasks = max(1, min(len(splits), _task_count(spark, log_files)))
    return spark.createDataFrame(
        spark.sparkContext.parallelize(splits, num_tasks), _SPLIT_SCHEMA
    )


def _task_count(spark: SparkSession, log_files: Sequence[LogFile]) -> int:
    tasks_by_size = math.ceil(
        sum(file.size for file in log_files) / SPLIT_BYTES.of(spark)
    )
    return max(tasks_by_size, spark.sparkContext.defaultParallelism)


def _read_split_lines(
    splits: DataFrame, line_filter: Callable[[LineBatches], LineBatches] = iter
) -> DataFrame:
    decoded_columns = {
        "file_name": substring_index("path", "/", -1),
        "line": make_valid_utf8(col("line").cast("string")),
    }
    return _scan_splits(splits, line_filter, summarize=False).withColumns(
        decoded_columns
    )


def _summarize_splits(splits: DataFrame) -> DataFrame:
    """Return one row per split, with its line count in ``line_no`` and any error in ``fault``."""
    return _scan_splits(splits, iter, summarize=True)


def _scan_splits(
    splits: DataFrame,
    line_filter: Callable[[LineBatches], LineBatches],
    summarize: bool,
) -> DataFrame:
    def build_batch(
        split: dict, lines: list, last_line_no: int, error_message: str | None
    ) -> pa.RecordBatch:
        columns = {
            name: pa.repeat(split[name], len(lines))
            for name in ("path", "file_no", "start")
        }
        columns["line_no"] = np.arange(last_line_no - len(lines), last_line_no) + 1
        columns["line"] = pa.array(lines, pa.binary())
        columns["fault"] = pa.repeat(pa.scalar(error_message, pa.string()), len(lines))
        return pa.record_batch(columns)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            file = LogFile(split["root"], split["path"], split["size"])
            line_no, error_message = split["before"], None
            try:
                for lines in line_filter(
                    read_range(file, split["start"], split["end"])
                ):
                    line_no += len(lines)
                    if not summarize:
                        yield build_batch(split, lines, line_no, None)
            except CorruptFileError as error:
                error_message = str(error)
            if summarize:
                yield build_batch(split, [None], line_no, error_message)

    return splits.mapInArrow(read_splits, _READ_RESULT_SCHEMA)
