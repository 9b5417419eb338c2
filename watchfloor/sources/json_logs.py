"""Read and write the JSON Lines files that pass normalised records from ingestion to the batch job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    from_json,
    instr,
    json_array_length,
    length,
    lit,
    when,
)

from watchfloor.functions.columns import with_pushdown_barrier
from watchfloor.operators.clean import MALFORMED, rejection_reason
from watchfloor.schemas import LONG, RECORD_FIELDS, STRING, build_schema
from watchfloor.sources.log_files import read_lines

# Maps record column names to JSON field names, where they differ.
JSON_FIELD_NAMES = {
    "event_time": "timestamp",
    "username": "user",
    "log_format": "format",
    "raw_line": "raw",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_fault",
}


def write_json_logs(records: DataFrame, path: str) -> None:
    """Write one JSON object per record, including null fields, and overwrite any existing output."""
    renamed_df = records.withColumnsRenamed(JSON_FIELD_NAMES)
    renamed_df.write.json(path, mode="overwrite", ignoreNullFields=False)


def read_json_logs(
    spark: SparkSession, path: str, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Read non-blank lines as ``file_name``, the integer ``id_columns`` and the 13 record fields.

    On a type mismatch, a string column gets the value's JSON text and any other column gets null.
    All parsed fields are null if the line is not exactly one JSON object.
    """
    return decode_json_lines(read_lines(spark, path), id_columns).drop(
        "line", "is_object"
    )


def read_rejected_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name``, ``payload`` and ``reason`` for lines rejected by loading or cleaning."""
    reason = when(~col("is_object"), MALFORMED).otherwise(rejection_reason())
    return (
        decode_json_lines(read_lines(spark, path))
        .select("file_name", col("line").alias("payload"), reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def decode_json_lines(lines: DataFrame, id_columns: Sequence[str] = ()) -> DataFrame:
    """Parse each non-blank ``line``, adding the record fields and an ``is_object`` flag."""
    record_schema = build_schema(
        build_schema(**dict.fromkeys(id_columns, LONG)), RECORD_FIELDS
    )
    fields = {
        JSON_FIELD_NAMES.get(field.name, field.name): field for field in record_schema
    }
    json_schema = build_schema(
        **{name: field.dataType for name, field in fields.items()}, _fault=STRING
    )

    line, parsed = col("line"), col("_parsed")
    # Fast path: a valid object has no trailing content if the first closing brace ends the line.
    # Only the few remaining lines are parsed again.
    is_simple_object = parsed["_fault"].isNull() & (instr(line, "}") == length(line))
    body = when(is_simple_object, parsed).when(_is_single_json_object(line), parsed)
    return (
        lines.filter(btrim(line, lit(" \t")) != "")
        .withColumn("_parsed", from_json(line, json_schema, _STRICT_JSON_OPTIONS))
        .withColumn("_body", with_pushdown_barrier(body))
        .selectExpr(
            *lines.columns,
            *[f"_body.`{name}` AS {field.name}" for name, field in fields.items()],
            "_body IS NOT NULL AS is_object",
        )
    )


def _is_single_json_object(line: Column) -> Column:
    """Check whether a line is exactly one complete JSON object, regardless of its field types.

    Spark ignores trailing content after the first value. To detect it, wrap the line in an array:
    only a single value gives a length of one, and a length of two when another value is appended.
    """

    def wrapped_array_length(suffix: str) -> Column:
        return json_array_length(concat(lit("["), line, lit(suffix)))

    starts_with_object = from_json(
        line, build_schema(_fault=STRING), _STRICT_JSON_OPTIONS
    )["_fault"].isNull()
    return (
        starts_with_object
        & (wrapped_array_length("]") == 1)
        & (wrapped_array_length(",0]") == 2)
    )
