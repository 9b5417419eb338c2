"""Helpers for building small tables and comparing results."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchfloor.schemas import TABLE_SCHEMAS

Rows = Iterable[Mapping[str, Any]]


def create_df(
    spark: SparkSession, schema: str | StructType, records: Rows
) -> DataFrame:
    """Create a DataFrame using a schema or a ``TABLE_SCHEMAS`` key. Omitted columns are null."""
    schema = TABLE_SCHEMAS[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def write_parquet_file(path: Path, table_name: str, records: Rows) -> None:
    """Write records to a single Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(records), to_arrow_schema(TABLE_SCHEMAS[table_name])),
        path,
    )


def rows(result: DataFrame | pa.Table, order_by: str | None = None) -> list[dict]:
    """Collect a result as dictionaries, converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _strip_timezone((table.sort_by(order_by) if order_by else table).to_pylist())


def column(df: DataFrame, name: str, order_by: str) -> list:
    """Collect the values of one column, sorted by ``order_by``."""
    return [row[name] for row in rows(df, order_by)]


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB statement against the ``TABLE_SCHEMAS`` tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | Rows, expected: DataFrame | pa.Table | Rows
) -> None:
    """Assert that rows and columns match, ignoring row order and comparing floats with a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            rows(result) if isinstance(result, DataFrame | pa.Table) else result,
            key=_sort_key,
        )
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert list(actual_row) == list(expected_row)
        assert actual_row == expected_row or actual_row == _approx_row(expected_row)
    assert len(actual_rows) == len(expected_rows)


def physical_plan(df: DataFrame, capture: pytest.CaptureFixture) -> str:
    """Return the physical plan printed by ``df.explain()``."""
    capture.readouterr()
    df.explain()
    return capture.readouterr().out


def _strip_timezone(value: Any) -> Any:
    if isinstance(value, list):
        return [_strip_timezone(item) for item in value]
    if isinstance(value, dict):
        return {name: _strip_timezone(item) for name, item in value.items()}
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: Mapping[str, Any]) -> str:
    return repr(
        [
            f"{value:z.6f}" if isinstance(value, float) else value
            for value in row.values()
        ]
    )


def _approx_row(row: Mapping[str, Any]) -> dict:
    return {
        name: (
            pytest.approx(value, rel=1e-9, abs=1e-12)
            if isinstance(value, float)
            else value
        )
        for name, value in row.items()
    }
