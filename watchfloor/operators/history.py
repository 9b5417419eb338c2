"""Per-IP history: the cumulative failed login count and the last 100 event times.

History follows arrival order, not event time. Event times are stored as their original strings,
and records without an IP have no history.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    least,
    lit,
    reverse,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from watchfloor.functions.messages import BRUTE_FORCE, has_tag
from watchfloor.operators.skew import (
    HotKeys,
    top_n_per_group,
    skew_aware_join,
    with_slice_id,
)

MAX_EVENT_TIMES = 100
HISTORY_COUNT_COLUMNS = ("brute_force_store_count", "total_events_seen")


def enrich(records: DataFrame, history: DataFrame, order_by: str) -> DataFrame:
    """Add the history counts for each record's IP as of just before the record arrived.

    The new columns, ``brute_force_store_count`` and ``total_events_seen``, are each a starting
    offset plus a running count. For most IPs the offset is the stored count. A running count would
    put a hot IP on a single task, so its records are split into slices, each with its own offset.
    Records without an IP get nulls and are not shuffled.
    """
    flagged = records.filter(_has_ip()).withColumns(
        {
            "_failed": has_tag(BRUTE_FORCE).cast("bigint"),
            "_timed": _has_event_time().cast("bigint"),
        }
    )
    offsets = history.selectExpr(
        "ip",
        "brute_force_count AS _failed_before",
        "array_size(event_times) AS _timed_before",
    )
    keys = ["ip"]
    if hot_keys := HotKeys.find(flagged, keys):
        keys, is_hot = ["ip", "_slice"], hot_keys.match()
        sliced = with_slice_id(
            flagged, order_by, "_slice", among=is_hot, row_count=hot_keys.row_count
        )
        flagged = sliced.withColumn("_slice", when(is_hot, col("_slice")).otherwise(-1))
        slice_offsets = _compute_slice_offsets(
            sliced.filter(is_hot), offsets.filter(is_hot)
        )
        offsets = offsets.withColumn("_slice", lit(-1)).unionByName(slice_offsets)
    enriched = _with_running_counts(flagged, offsets, keys, order_by)
    return enriched.select(*records.columns, *HISTORY_COUNT_COLUMNS).unionByName(
        records.filter("ip IS NULL OR ip = ''"), allowMissingColumns=True
    )


def compute_history_updates(
    history: DataFrame, records: DataFrame, order_by: str
) -> DataFrame:
    """Return updated history rows for IPs with a failed login or an event time in ``records``."""
    ip_records = records.filter(_has_ip())
    return (
        _count_new_failures(ip_records)
        .join(_collect_latest_times(ip_records, order_by), "ip", "full")
        .join(history, "ip", "left")
        .select(
            "ip",
            (zeroifnull("brute_force_count") + zeroifnull("new_count")).alias(
                "brute_force_count"
            ),
            _merge_event_times().alias("event_times"),
        )
    )


def compute_event_frequency(
    history: DataFrame, records: DataFrame, order_by: str
) -> DataFrame:
    """Return the count, first and last of the retained event times for each IP in either input."""
    ip_records = records.filter(_has_ip())
    return (
        ip_records.filter(~_has_event_time())
        .select("ip")
        .distinct()
        .join(_collect_latest_times(ip_records, order_by), "ip", "full")
        .join(history.filter(_has_ip()), "ip", "full")
        .select("ip", _merge_event_times().alias("event_times"))
        .select("ip", *_frequency_columns())
    )


def compute_failure_totals(history: DataFrame, records: DataFrame) -> DataFrame:
    """Return stored, new and total failed login counts for each IP with at least one failure."""
    return (
        history.join(_count_new_failures(records.filter(_has_ip())), "ip", "full")
        .select(
            "ip",
            zeroifnull("brute_force_count").alias("stored_count"),
            zeroifnull("new_count").alias("new_count"),
        )
        .withColumn("total_count", col("stored_count") + col("new_count"))
        .filter("total_count > 0")
    )


def with_stored_history(
    events: DataFrame, history: DataFrame, id_column: str
) -> DataFrame:
    """Add the stored failed login count and event frequency for each event's IP.

    IPs missing from ``history`` get counts of 0; events without an IP get nulls.
    """
    summary = history.filter(_has_ip()).select(
        "ip", "brute_force_count", *_frequency_columns()
    )
    count_columns = ("brute_force_count", "total_events")
    return skew_aware_join(events, summary, ["ip"], spread_by=id_column).withColumns(
        {name: when(_has_ip(), zeroifnull(name)) for name in count_columns}
    )


def _has_ip() -> Column:
    return col("ip") != ""


def _has_event_time() -> Column:
    return (col("event_time").cast("string") != "").eqNullSafe(True)


def _with_running_counts(
    flagged: DataFrame, offsets: DataFrame, keys: list[str], order_by: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_by)
    failure_count = _preceding_count("_failed", window)
    event_count = _preceding_count("_timed", window)
    return flagged.join(offsets, keys, "left").withColumns(
        {
            "brute_force_store_count": when(_has_ip(), failure_count),
            "total_events_seen": when(
                _has_ip(), least(event_count, lit(MAX_EVENT_TIMES))
            ),
        }
    )


def _compute_slice_offsets(sliced: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """Compute each slice's starting offsets: the IP's stored counts plus earlier slices' counts."""
    window = Window.partitionBy("ip").orderBy("_slice")
    return (
        sliced.groupBy("ip", "_slice")
        .agg(F.sum("_failed").alias("_failed"), F.sum("_timed").alias("_timed"))
        .join(stored_counts, "ip", "left")
        .select(
            "ip",
            "_slice",
            _preceding_count("_failed", window).alias("_failed_before"),
            _preceding_count("_timed", window).alias("_timed_before"),
        )
    )


def _preceding_count(column: str, window: WindowSpec) -> Column:
    """Return the starting offset of ``column`` plus its sum over the window's preceding rows."""
    preceding_sum = F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(f"{column}_before") + zeroifnull(preceding_sum)


def _count_new_failures(ip_records: DataFrame) -> DataFrame:
    return (
        ip_records.filter(has_tag(BRUTE_FORCE))
        .groupBy("ip")
        .agg(count("*").alias("new_count"))
    )


def _collect_latest_times(ip_records: DataFrame, order_by: str) -> DataFrame:
    """Collect each IP's most recently received event times into ``new_times``, in arrival order."""
    timestamped = ip_records.filter(_has_event_time()).select(
        "ip", order_by, "event_time"
    )
    sorted_events = sort_array(collect_list(struct(order_by, "event_time")))
    return (
        top_n_per_group(timestamped, ["ip"], [desc(order_by)], MAX_EVENT_TIMES)
        .groupBy("ip")
        .agg(sorted_events["event_time"].alias("new_times"))
    )


def _merge_event_times() -> Column:
    all_times = concat(coalesce("event_times", array()), coalesce("new_times", array()))
    return reverse(F.slice(reverse(all_times), 1, MAX_EVENT_TIMES))


def _frequency_columns() -> list[Column]:
    return [
        zeroifnull(array_size("event_times")).cast("bigint").alias("total_events"),
        try_element_at("event_times", lit(1)).alias("first_seen"),
        try_element_at("event_times", lit(-1)).alias("last_seen"),
    ]
