"""Distributed exact percentiles using iterative histogram refinement.

Spark's ``percentile`` merges all distinct values in a single task. Here, each pass builds a small
histogram, and the next pass refines only the bin containing the target rank.
"""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, try_divide

NUM_BINS = 4096


def exact_percentile(
    value_counts: DataFrame,
    quantile: float,
    low: float,
    high: float,
    bins: int = NUM_BINS,
) -> float | None:
    """Return the linearly interpolated percentile of values in ``[low, high]``, or None if empty.

    ``value_counts`` has two columns: a value and its count. It is scanned several times (each pass
    narrows the range by a factor of ``bins``), so it should be cached or materialised.
    """
    histogram = _build_histogram(value_counts, low, high, bins)
    if not histogram:
        return None
    position = quantile * (sum(bin_row.size for bin_row in histogram) - 1)
    rank = math.floor(position)
    weight = position - rank
    next_value = None
    while True:
        bin_index = 0
        while rank >= histogram[bin_index].size:
            rank -= histogram[bin_index].size
            bin_index += 1
        bin_row = histogram[bin_index]
        if bin_index + 1 < len(histogram):
            next_value = histogram[bin_index + 1].low
        if rank == bin_row.size - 1:
            gap = 0.0 if next_value is None else next_value - bin_row.high
            return bin_row.high + weight * gap
        if bin_row.low == bin_row.high:
            return bin_row.low
        histogram = _build_histogram(value_counts, bin_row.low, bin_row.high, bins)


def _build_histogram(
    value_counts: DataFrame, low: float, high: float, bins: int
) -> list[Row]:
    """Return up to ``bins`` + 1 non-empty bins in ascending order, with their size, min and max."""
    value, count = map(col, value_counts.columns)
    bin_rows = (
        value_counts.filter(value.between(low, high))
        .groupBy(floor(try_divide(value - low, lit(high - low)) * bins))
        .agg(
            F.sum(count).alias("size"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        .collect()
    )
    return sorted(bin_rows, key=lambda bin_row: bin_row.low)
