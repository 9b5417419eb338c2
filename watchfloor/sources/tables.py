"""Read and write Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from watchfloor.schemas import TABLE_SCHEMAS
from watchfloor.sources.watchers import create_file_stream_reader


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table in ``data_dir``. It may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that lets the optimiser eliminate downstream joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def watch_table(
    spark: SparkSession, folder: str, name: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive under ``folder``, using a standard table's schema."""
    return (
        create_file_stream_reader(spark, max_files_per_batch)
        .schema(TABLE_SCHEMAS[name])
        .parquet(folder)
    )
