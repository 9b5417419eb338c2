"""Small test corpora and shared helpers."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for intermediate columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "row doc_hash doc_rank digest position firsts first lines filled covered words signals level "
    "stratum node label copies count pattern draw size stop best trip cut shard frame a.b `x`"
).split()


def create_padded_df(
    spark: SparkSession, schema_ddl: str, data: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples, padding missing trailing columns with nulls."""
    schema = StructType.fromDDL(schema_ddl)
    return create_df(spark, schema, [dict(zip(schema.names, row)) for row in data])


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential ids starting at 0."""
    return create_padded_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def random_text(
    rng: Random, num_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate space-separated random words of three to seven letters."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and long texts, and duplicate rows and ids."""
    rng = Random(1)
    shared_text, other_text, long_text = (
        "\n".join(random_text(rng, 12) for _ in range(n)) for n in (6, 6, 12_000)
    )
    return [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (3, " \t\n\n", "en", None, 4),
        (4, shared_text, "en", "a", len(shared_text)),
        (4, shared_text, "en", "a", len(shared_text)),
        (4, other_text, "de", "b", len(other_text)),
        (5, long_text, None, "b", None),
        (None, shared_text, "en", "", len(shared_text)),
        (None, None, "fr", "a", 7),
        (-(2**63), "\x00 🙂 日本語", "ja", "b", 7),
    ]


def create_edge_case_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of ``edge_case_rows`` plus ``CONFLICTING_COLUMNS``, each set to its name."""
    extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return create_padded_df(spark, DOCUMENTS_SCHEMA, edge_case_rows()).select(
        "*", *extra_columns
    )


def keeps_clashing_columns(found: Iterable[dict]) -> bool:
    """Return whether the extra columns added by ``create_edge_case_df`` are unchanged."""
    return all(row[name] == name for row in found for name in CONFLICTING_COLUMNS)


def run_duckdb_query(query: str, folder: str | Path, table_name: str) -> pa.Table:
    """Run a DuckDB query against one Parquet table in ``folder``."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(query).to_arrow_table()


def reference_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node in ``range(num_nodes)`` with the smallest id in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
