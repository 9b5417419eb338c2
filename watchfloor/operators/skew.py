"""Utilities for skewed data, where a single key may account for a large share of the rows."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from watchfloor.session import BROADCAST_ROWS, HOT_KEY_ROWS
from watchfloor.sources.scratch import is_small

# Only this many of the most frequent keys can be treated as hot. Any key beyond the limit holds
# under 0.01% of the rows, so the regular plan can handle it.
MAX_HOT_KEYS = 10_000
MAX_SPLITS = 10_000


@dataclass(frozen=True)
class HotKeys:
    """Values of the ``keys`` columns that have too many rows for a single task."""

    keys: Sequence[str]
    rows_by_hash: Mapping[int, int]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Eagerly detect hot keys in ``df``, shuffling only key hashes and partial counts."""
        if is_small(df):
            return cls(keys, {})
        top_key_counts = (
            df.groupBy(xxhash64(*keys))
            .count()
            .filter(col("count") > HOT_KEY_ROWS.of(df.sparkSession))
            .orderBy(desc("count"))
            .take(MAX_HOT_KEYS)
        )
        return cls(keys, dict(top_key_counts))

    @property
    def row_count(self) -> int:
        """Total number of rows across all hot keys."""
        return sum(self.rows_by_hash.values())

    def __len__(self) -> int:
        return len(self.rows_by_hash)

    def match(self) -> Column:
        """Return a non-null predicate for rows with a hot key. Requires at least one hot key."""
        hashes_sql = ", ".join(f"{key_hash}L" for key_hash in self.rows_by_hash)
        columns_sql = ", ".join(f"`{name}`" for name in self.keys)
        return expr(f"xxhash64({columns_sql}) IN ({hashes_sql})")


def skew_aware_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    table_rows: int | None = None,
) -> DataFrame:
    """Left-join ``fact_df`` to ``lookup_df``, which has one row per key, mitigating key skew.

    ``table_rows`` is a guaranteed upper bound on the row count of a lookup table with narrow rows.
    If it is within the broadcast threshold, the table is broadcast. Otherwise this falls back to
    ``salted_join`` after detecting hot keys, which costs an extra scan of ``fact_df``.
    """
    if table_rows is not None and table_rows <= BROADCAST_ROWS.of(fact_df.sparkSession):
        return fact_df.join(broadcast(lookup_df), list(join_keys), "left")
    return salted_join(fact_df, lookup_df, HotKeys.find(fact_df, join_keys), spread_by)


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, hot_keys: HotKeys, spread_by: str
) -> DataFrame:
    """Left-join on ``hot_keys.keys``, salting hot keys to distribute their rows across all tasks.

    The salt is derived from the ``spread_by`` column, which should vary within a key. Only the
    hot-key rows of ``lookup_df`` are replicated for each salt value.
    """
    if not hot_keys:
        return fact_df.join(lookup_df, list(hot_keys.keys), "left")
    num_salts = when(hot_keys.match(), _pieces(fact_df.sparkSession)).otherwise(1)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        fact_df.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
        .join(replicated_df, [*hot_keys.keys, "_salt"], "left")
        .drop("_salt")
    )


def with_slice_id(
    df: DataFrame,
    order_by: str,
    output_col: str,
    slices: int | None = None,
    among: Column | None = None,
    row_count: int = 0,
) -> DataFrame:
    """Add a slice id by bucketing a numeric column into approximate quantiles.

    Ids start at 0 and are non-decreasing in ``order_by``, so a single key can be processed in order
    slice by slice. Boundaries are computed in one pass and then fixed, keeping retries consistent.
    They only serve to balance the rows matching ``among``, so when the ``row_count`` of those rows
    is known, a sample of 100 rows per slice is enough.
    """
    slices = slices or _pieces(df.sparkSession)
    sample_size = 100 * slices
    sample_df = df if among is None else df.filter(among)
    sample_df = (
        sample_df.sample(sample_size / row_count, seed=0)
        if row_count > sample_size
        else sample_df
    )
    probabilities = [i / slices for i in range(1, slices)]
    boundaries = sorted(
        set(sample_df.approxQuantile(order_by, probabilities, 0.25 / slices))
    ) or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol=order_by,
        outputCol=output_col,
    )
    return bucketizer.transform(df).withColumn(output_col, col(output_col).cast("int"))


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``place``.

    Spark also applies this form of rank filter before the shuffle (for ``n`` up to 1000), so each
    task shuffles at most ``n`` rows per group, regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    if not group_by:
        return df.orderBy(*order_by).limit(n).withColumn("place", rank)
    return df.withColumn("place", rank).filter(col("place") <= n)


def _pieces(spark: SparkSession) -> int:
    """Return the number of splits per hot key that keeps each well below average partition size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        MAX_SPLITS, 8 * max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    )
