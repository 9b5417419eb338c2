"""Helpers for file operations that Spark has no API for, on any Hadoop-compatible file system."""

from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Folders created and managed by this run. No other path is ever deleted.
_managed_folders: set[str] = set()


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including its scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file. Raises ``ValueError`` if the file is corrupt."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    try:
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in (
            "ChecksumException",
            "EOFException",
        ):
            raise ValueError(f"{path} does not match its checksum.") from error
        raise


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating parent folders and overwriting any existing file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def new_managed_path(parent: str, prefix: str) -> str:
    """Return a unique path under ``parent``, registered so ``remove_managed_folder`` can delete it."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    _managed_folders.add(path)
    return path


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted on application exit."""
    path = new_managed_path(parent, prefix)
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_managed_folder(
    spark: SparkSession, folder: str, subfolder: str = ""
) -> None:
    """Delete a ``new_managed_path`` folder or one of its subfolders. Unmanaged paths are ignored."""
    if folder in _managed_folders:
        fs, hadoop_path = get_fs_and_path(spark, f"{folder}/{subfolder}")
        fs.delete(hadoop_path, True)
        if not subfolder:
            fs.cancelDeleteOnExit(hadoop_path)
            _managed_folders.remove(folder)
