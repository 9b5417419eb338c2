"""Conventions shared by all operators for document tables with ``doc_id`` and ``text`` columns.

- A document is identified by its id and text. Rows that match on both are the same document and get
  the same result; rows that share only the id are different documents.
- Documents are ordered by id, nulls last, with ties broken by a hash of the text.
- Other columns pass through unchanged. An output column replaces any input column of the same name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    xxhash64,
)

from watchfloor.functions.columns import named

# The composite key that identifies a document. Neither column is ever null.
DOC_KEY_COLUMNS = ["doc_hash", "doc_rank"]
MAX_RANK = 2**63 - 1

# Words are delimited by these six ASCII whitespace characters.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def key_columns() -> dict[str, Column]:
    """Build the ``DOC_KEY_COLUMNS`` expressions from ``doc_id`` and ``text``."""
    return {
        "doc_hash": xxhash64("doc_id", "text", isnull("text")),
        "doc_rank": coalesce(col("doc_id").cast("long"), lit(MAX_RANK)),
    }


def sanitize_text(text: Column | str) -> Column:
    """Make ``text`` safe for Python UDFs: convert null to '' and replace invalid UTF-8 bytes."""
    return make_valid_utf8(coalesce(text, lit("")))


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``; 0 for null input."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def pack_columns(docs: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions; add ``temp_columns``."""
    return docs.select(struct("*").alias("row"), *named(temp_columns))


def unpack_columns(packed_df: DataFrame, **output_columns: Column) -> DataFrame:
    """Restore the columns nested by ``pack_columns``, adding or replacing ``output_columns``."""
    row = col("row")
    for name, value in output_columns.items():
        row = row.withField(name, value)
    return packed_df.select(row.alias("row")).select("row.*")
