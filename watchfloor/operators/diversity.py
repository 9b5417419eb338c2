"""Value distribution metrics: Shannon entropy and rarity scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log2, try_divide

from watchfloor.functions.scores import DECIMALS
from watchfloor.functions.text import compact_group_key
from watchfloor.operators.skew import HotKeys, skew_aware_join, salted_join
from watchfloor.sources.scratch import materialize_if_large


def compute_entropy(
    df: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """Compute ``value_count``, ``distinct_values`` and ``entropy`` (in bits) per group.

    ``value_column`` is a string column. Nulls are ignored; an all-null group gets zeros.
    """
    counts = df.groupBy(*group_by, compact_group_key(col(value_column))).agg(
        F.count(value_column).alias("_count")
    )
    count, total = col("_count"), F.sum("_count")
    # -sum(p log p) equals log(n) - sum(c log c) / n, which avoids a join back to the group total.
    entropy_bits = log2(total) - try_divide(F.sum(count * log2(count)), total)
    # Remove floating-point noise first, so exact halves round up and zero is never negative.
    rounded = F.round(F.round(entropy_bits, 11), DECIMALS)
    return counts.groupBy(*group_by).agg(
        total.alias("value_count"),
        count_if(count > 0).alias("distinct_values"),
        coalesce(rounded, lit(0.0)).alias("entropy"),
    )


def rarity_score(occurrences: Column, total: Column) -> Column:
    """Return 1 minus a value's relative frequency, or 1 if it is unseen or the baseline is empty."""
    return coalesce(F.round(try_divide(total - occurrences, total), DECIMALS), lit(1.0))


def score_row_rarity(df: DataFrame, id_column: str, value_column: str) -> DataFrame:
    """Score each row with a non-null string value against all such rows, reading the strings once."""
    non_null = df.filter(col(value_column).isNotNull())
    keyed = materialize_if_large(
        non_null.select(id_column, compact_group_key(col(value_column)).alias("_key")),
        "keys",
    )
    counts = keyed.groupBy("_key").agg(F.count("*").alias("occurrences"))
    scores = counts.withColumn(
        "total", counts.agg(F.sum("occurrences")).scalar()
    ).withColumn("rarity", rarity_score(col("occurrences"), col("total")))
    return skew_aware_join(keyed, scores, ["_key"], spread_by=id_column).drop("_key")


def score_rarity_within_groups(
    df: DataFrame, group_column: str, value_column: str
) -> DataFrame:
    """Score the rarity of each non-null (group, value) pair against its ``group_total``."""
    pair_counts = _count_pairs(df, group_column, value_column)
    return skew_aware_join(
        pair_counts,
        _compute_group_totals(pair_counts, group_column),
        [group_column],
        spread_by=value_column,
    ).withColumn("rarity", rarity_score(col("occurrences"), col("group_total")))


def score_rarity_against_baseline(
    events: DataFrame,
    baseline: DataFrame,
    id_column: str,
    group_column: str,
    value_column: str,
) -> DataFrame:
    """Score the rarity of each event's value against its group's ``baseline`` rows, if any."""
    pair_counts = _count_pairs(baseline, group_column, value_column)
    with_total = skew_aware_join(
        events,
        _compute_group_totals(pair_counts, group_column),
        [group_column],
        spread_by=id_column,
    )
    # Detect hot keys on the events, not the joined rows, to avoid running the first join twice.
    hot_keys = HotKeys.find(events, [group_column, value_column])
    scored = salted_join(with_total, pair_counts, hot_keys, spread_by=id_column)
    return scored.fillna(0, ["occurrences", "group_total"]).withColumn(
        "rarity", rarity_score(col("occurrences"), col("group_total"))
    )


def _count_pairs(df: DataFrame, group_column: str, value_column: str) -> DataFrame:
    both_non_null = col(group_column).isNotNull() & col(value_column).isNotNull()
    return (
        df.filter(both_non_null)
        .groupBy(group_column, value_column)
        .agg(F.count("*").alias("occurrences"))
    )


def _compute_group_totals(pair_counts: DataFrame, group_column: str) -> DataFrame:
    return pair_counts.groupBy(group_column).agg(
        F.sum("occurrences").alias("group_total")
    )
