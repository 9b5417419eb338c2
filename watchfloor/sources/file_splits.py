"""List log files and read lines by byte range, handling arbitrary names and corrupt files.

Spark's built-in text reader skips names that start with a dot or an underscore, and fails on a
colon in a name or on a corrupt archive. These functions use PyArrow file systems instead.
"""

import bz2
import codecs
import gzip
import lzma
import posixpath
import re
import sys
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle

# Maps each compressed file extension to its magic bytes and open function.
COMPRESSION_CODECS = {
    ".gz": (b"\x1f\x8b", gzip.open),
    ".bz2": (b"BZh", bz2.open),
    ".xz": (b"\xfd7zXZ\x00", lzma.open),
}
# Marker, metadata and temporary files that Spark and Hadoop write alongside their output.
IGNORED_PATH_PATTERN = re.compile(
    r"(^|/)(_SUCCESS$|_temporary/|_spark_metadata/|\.[^/]*\.crc$)|\._COPYING_$"
)
LINE_END = re.compile(rb"\r\n?|\n")
BLOCK_BYTES = 64 * 1024
BATCH_BYTES = 4 * 1024 * 1024

# Serialise this module with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class LogFile(NamedTuple):
    """A log file at ``path``, relative to the folder URI ``root``."""

    root: str
    path: str
    size: int

    @property
    def is_packed(self) -> bool:
        """Whether the extension indicates a compressed file, which is not splittable."""
        return posixpath.splitext(self.path)[1] in COMPRESSION_CODECS


class CorruptFileError(Exception):
    """A permanent error in a single file, as opposed to a retryable storage failure."""


def list_files(uri: str) -> list[LogFile]:
    """List the file at ``uri`` or all files under it recursively, sorted by name, then folder."""
    fs, base_path = _open_filesystem(uri)
    if (info := fs.get_file_info(base_path)).is_file:
        return [LogFile(posixpath.dirname(uri), info.base_name, info.size)]
    all_files = [
        LogFile(uri, posixpath.relpath(info.path, base_path), info.size)
        for info in fs.get_file_info(FileSelector(base_path, recursive=True))
        if info.is_file
    ]
    log_files = (
        file for file in all_files if not IGNORED_PATH_PATTERN.search(file.path)
    )
    return sorted(
        log_files, key=lambda file: (posixpath.basename(file.path), file.path)
    )


def read_range(file: LogFile, start: int, end: int) -> Iterator[list[bytes]]:
    """Yield batches of lines that begin in bytes ``[start, end)``. Compressed files are read in full.

    A byte-order mark is stripped. All readable lines are yielded before any ``CorruptFileError``.
    """
    buffer, at_file_start, deferred_error = bytearray(), start == 0, None

    def consume_lines(length: int) -> list[bytes]:
        chunk = bytes(buffer[:length])
        del buffer[:length]
        return (
            chunk.removeprefix(codecs.BOM_UTF8) if at_file_start else chunk
        ).splitlines()

    try:
        for block in _read_blocks(file, start, end):
            buffer += block
            # A trailing CR may be the first half of a CRLF.
            if len(buffer) >= BATCH_BYTES:
                if complete_length := 1 + max(
                    buffer.rfind(b"\n"), buffer.rfind(b"\r", 0, -1)
                ):
                    yield consume_lines(complete_length)
                    at_file_start = False
    except CorruptFileError as error:
        deferred_error = error
    yield consume_lines(len(buffer))
    if deferred_error:
        raise deferred_error


def _read_blocks(file: LogFile, start: int, end: int) -> Iterator[bytes]:
    fs, base_path = _open_filesystem(file.root)
    try:
        source = fs.open_input_file(posixpath.join(base_path, file.path))
    except (FileNotFoundError, PermissionError) as error:
        raise CorruptFileError(f"cannot be opened: {error}") from error
    magic, open_compressed = COMPRESSION_CODECS.get(
        posixpath.splitext(file.path)[1], (b"", None)
    )
    with source:
        if open_compressed and source.read_at(len(magic), 0) == magic:
            source.seek(0)
            yield from _decompress_blocks(open_compressed(source))
            return
        start, end = (
            _find_line_start(source, position, file.size) for position in (start, end)
        )
        for position in range(start, end, BATCH_BYTES):
            yield source.read_at(min(BATCH_BYTES, end - position), position)
    if open_compressed and file.size:
        raise CorruptFileError("is no archive and was read as text")


def _decompress_blocks(
    archive: gzip.GzipFile | bz2.BZ2File | lzma.LZMAFile,
) -> Iterator[bytes]:
    try:
        while block := archive.read1(BLOCK_BYTES):
            yield block
    except (EOFError, zlib.error, lzma.LZMAError, OSError) as error:
        # The only plain OSError that indicates corrupt data is bz2's "Invalid data stream".
        is_io_error = isinstance(error, OSError) and not isinstance(
            error, gzip.BadGzipFile
        )
        if is_io_error and str(error) != "Invalid data stream":
            raise
        raise CorruptFileError(f"is a broken archive: {error}") from error


def _find_line_start(source: pa.NativeFile, position: int, size: int) -> int:
    """Return the offset of the first line starting at or after ``position``, or ``size`` if none."""
    if not 0 < position < size:
        return min(position, size)
    for offset in range(position - 1, size, BLOCK_BYTES):
        match = LINE_END.search(
            source.read_at(min(BLOCK_BYTES + 1, size - offset), offset)
        )
        if match and match.start() < BLOCK_BYTES:
            return offset + match.end()
    return size


def _open_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
