"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from watchfloor.session import SMALL_INPUT_BYTES
from watchfloor.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[list[str]] = ContextVar("scratch_scope")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder that all executors can access.

    It is deleted when the enclosing ``scratch_scope`` exits, or on application exit if no scope is
    active.
    """
    folder = files.make_temporary_folder(
        spark, _get_shared_folder(spark), f"watchfloor-{label}"
    )
    _scope.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch folders that this thread creates in the block and delete them on exit."""
    folders: list[str] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            files.remove_managed_folder(spark, folder)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, computing it once and truncating lineage."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def is_small(df: DataFrame) -> bool:
    """Return whether the total input of ``df`` fits in one task. Unknown sizes count as large."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        leaf_nodes.apply(i).stats().sizeInBytes() for i in range(leaf_nodes.size())
    )
    return input_bytes < SMALL_INPUT_BYTES.of(df.sparkSession)


def materialize_if_large(df: DataFrame, label: str) -> DataFrame:
    """Materialise an expensive ``df``, unless its input is so small that recomputing is cheaper."""
    return df if is_small(df) else materialize(df, label)


def with_row_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Add ``id_column`` if it is missing, materialising the result so IDs are stable on retry."""
    if id_column in df.columns:
        return df
    return materialize(
        df.withColumn(id_column, monotonically_increasing_id()), "numbered"
    )


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="watchfloor-")
