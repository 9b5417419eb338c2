"""Per-IP aggregates over a trailing five-minute window for each event.

An event's window contains the events with the same IP (nulls form one group) from 300 seconds
before it through its own second, inclusive at both ends.

``RANGE BETWEEN 300 PRECEDING`` would send all events for an IP to one task and recompute every
frame, which is quadratic during a burst. Three techniques avoid this:

* Each aggregate is the difference of two running sums: everything that has entered the window minus
  everything that has left it. An account enters with its first event after an inactivity gap and
  leaves with its last event before one, giving exact distinct counts without collecting sets.
* Events are bucketed by hour. Each bucket includes a copy of the preceding five minutes and is
  processed independently, so a high-volume IP is distributed across many tasks.
* Any (hour, IP) key that is still hot is pre-aggregated to one row per second, and the totals are
  joined back to its events. All other events go through a single shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    spark_partition_id,
    struct,
    unix_seconds,
)

from watchfloor.functions.sketch import CouponSketch
from watchfloor.functions.times import SECONDS_PER_HOUR
from watchfloor.operators.skew import HotKeys, skew_aware_join

WINDOW_SECONDS = 300

_PARTITION_KEYS = ("_hour", "ip")
_EVENT_HOUR_EXPR = f"floor(_second / {SECONDS_PER_HOUR})"
_AFFECTED_HOURS_EXPR = f"sequence({_EVENT_HOUR_EXPR}, floor((_second + {WINDOW_SECONDS}) / {SECONDS_PER_HOUR}))"


def with_window_features(
    events: DataFrame,
    relative_error: float | None = None,
    extra_sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``attempts_5min``, ``distinct_users_5min`` and ``avg_severity_5min`` to cleaned events.

    Distinct account counts are exact unless ``relative_error`` is set. The approximation shuffles a
    bounded number of rows per second of a hot key, regardless of account cardinality. Each integer
    expression in ``extra_sums`` is also summed over the window, into a column named by its key.

    Features that the caller does not select are not computed. Unless ``events`` is small, it is
    scanned more than once, so materialize it first if it is expensive to compute.
    """
    sketch = CouponSketch.for_error(relative_error) if relative_error else None
    username = col("username")
    account_count = col("_accounts")
    extra_sums = extra_sums or {}
    sum_exprs = {"_events": lit(1), "_severities": col("severity"), **extra_sums}
    bucketed_df = events.withColumns(
        {
            "_second": unix_seconds("event_time"),
            "_account": sketch.coupon(username) if sketch else username,
            **sum_exprs,
        }
    ).selectExpr("*", f"explode({_AFFECTED_HOURS_EXPR}) AS _hour")
    return (
        _with_window_totals(bucketed_df, list(sum_exprs))
        .filter(f"_hour = {_EVENT_HOUR_EXPR}")
        .select(
            *events.columns,
            expr("_events AS attempts_5min"),
            (sketch.estimate(account_count) if sketch else account_count).alias(
                "distinct_users_5min"
            ),
            expr("_severities / _events AS avg_severity_5min"),
            *extra_sums,
        )
    )


def _with_window_totals(df: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Replace ``sum_cols`` with their window totals and add the distinct count ``_accounts``."""
    hot_keys = HotKeys.find(df, _PARTITION_KEYS)
    non_hot_df = df.filter(~hot_keys.match()) if hot_keys else df
    totals_df = _with_running_totals(
        _with_entry_exit_flags(non_hot_df.repartition(*_PARTITION_KEYS)), sum_cols
    )
    if not hot_keys:
        return totals_df

    hot_df = df.filter(hot_keys.match())
    # Wrapping the key in a struct makes the join null-safe, so null IPs match.
    join_key = struct(*_PARTITION_KEYS, "_second").alias("_moment")
    per_second_df = _compute_totals_per_second(hot_df, sum_cols).select(
        join_key, *sum_cols, "_accounts"
    )
    # A hot key's events within one second may be identical, so salt by input partition id.
    keyed_df = hot_df.drop(*sum_cols).select(
        "*", join_key, spark_partition_id().alias("_task")
    )
    max_rows = len(hot_keys) * (SECONDS_PER_HOUR + WINDOW_SECONDS)
    joined_df = skew_aware_join(
        keyed_df, per_second_df, ["_moment"], spread_by="_task", table_rows=max_rows
    )
    return totals_df.unionByName(joined_df.drop("_moment", "_task"))


def _compute_totals_per_second(hot_df: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Compute window totals, pre-aggregating each window partition to one row per second."""

    def sum_by(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
        return df.groupBy(*_PARTITION_KEYS, *keys).agg(
            *[F.sum(name).alias(name) for name in columns]
        )

    flagged_df = _with_entry_exit_flags(
        sum_by(hot_df, ["_second", "_account"], sum_cols)
    )
    return _with_running_totals(
        sum_by(flagged_df, ["_second"], [*sum_cols, "_enters", "_leaves"]), sum_cols
    )


def _with_entry_exit_flags(df: DataFrame) -> DataFrame:
    """Add 0/1 flags for the rows with which an account enters and leaves the window."""
    over_clause = "OVER (PARTITION BY _hour, ip, _account ORDER BY _second)"

    def build_gap_flag_sql(gap_expr: str) -> str:
        return f"if(_account IS NULL OR {gap_expr} <= {WINDOW_SECONDS}, 0, 1)"

    return df.selectExpr(
        "*",
        build_gap_flag_sql(f"_second - lag(_second) {over_clause}") + " AS _enters",
        build_gap_flag_sql(f"lead(_second) {over_clause} - _second") + " AS _leaves",
    )


def _with_running_totals(flagged_df: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    window_prefix = (
        "PARTITION BY _hour, ip ORDER BY _second RANGE BETWEEN UNBOUNDED PRECEDING AND"
    )

    def build_window_total(entry_col: str, exit_col: str) -> Column:
        entry_sum = f"sum({entry_col}) OVER ({window_prefix} CURRENT ROW)"
        exit_sum = (
            f"sum({exit_col}) OVER ({window_prefix} {WINDOW_SECONDS + 1} PRECEDING)"
        )
        return expr(f"{entry_sum} - coalesce({exit_sum}, 0)")

    totals = {name: build_window_total(name, name) for name in sum_cols}
    totals["_accounts"] = build_window_total("_enters", "_leaves")
    return flagged_df.withColumns(totals).drop("_enters", "_leaves")
