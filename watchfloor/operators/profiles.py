"""Per-IP activity profiles built from cleaned events. Null IPs form a single group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    posexplode,
    sort_array,
    when,
    xxhash64,
)

from watchfloor.functions.messages import BRUTE_FORCE, PRIVILEGE_ESC, has_tag
from watchfloor.schemas import TIMESTAMP, LONG, STRING, STRING_ARRAY, build_schema

# Partial aggregate of a profile. Stores the severity sum, not the mean, so it can be merged.
SUMMARY_SCHEMA = build_schema(
    ip=STRING,
    total_events=LONG,
    brute_force_count=LONG,
    privilege_count=LONG,
    severity_sum=LONG,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    users_seen=STRING_ARRAY,
    hosts_seen=STRING_ARRAY,
)
_COUNTER_COLUMNS = (
    "total_events",
    "brute_force_count",
    "privilege_count",
    "severity_sum",
)
_NAME_LIST_COLUMNS = ("users_seen", "hosts_seen")


def profiles(events: DataFrame) -> DataFrame:
    """Return counts, mean severity, first and last seen times, and sorted users and hosts per IP."""
    return finish(summarize_by_ip(events))


def summarize_by_ip(events: DataFrame) -> DataFrame:
    """Aggregate events into one mergeable ``SUMMARY_SCHEMA`` row per IP.

    Usernames and hostnames are deduplicated by including them in the first grouping key. This
    distributes a hot IP across tasks, and the task that builds its lists receives each name once.
    """
    per_name = (
        events.select(
            "*", posexplode(array("username", "hostname")).alias("_kind", "_name")
        )
        .groupBy("ip", "_kind", "_name")
        .agg(
            count("*").alias("total_events"),
            count_if(has_tag(BRUTE_FORCE)).alias("brute_force_count"),
            count_if(has_tag(PRIVILEGE_ESC)).alias("privilege_count"),
            F.sum("severity").alias("severity_sum"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    # Each event explodes into a user row and a host row; sum only user rows to count it once.
    is_user = col("_kind") == 0
    name = col("_name")
    return per_name.groupBy("ip").agg(
        *[
            F.sum(when(is_user, col(counter))).alias(counter)
            for counter in _COUNTER_COLUMNS
        ],
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        sort_array(collect_list(when(is_user, name))).alias("users_seen"),
        sort_array(collect_list(when(~is_user, name))).alias("hosts_seen"),
    )


def merge_summaries(saved: DataFrame, new: DataFrame) -> DataFrame:
    """Merge the ``saved`` and ``new`` summaries into one row for each IP in either input."""
    return (
        new.alias("new")
        .join(saved.alias("saved"), expr("new.ip <=> saved.ip"), "full")
        .selectExpr(
            "coalesce(new.ip, saved.ip) AS ip",
            *[
                f"zeroifnull(new.{name}) + zeroifnull(saved.{name}) AS {name}"
                for name in _COUNTER_COLUMNS
            ],
            "least(new.first_seen, saved.first_seen) AS first_seen",
            "greatest(new.last_seen, saved.last_seen) AS last_seen",
            *[
                f"coalesce(sort_array(array_union(new.{name}, saved.{name})),"
                f" new.{name}, saved.{name}) AS {name}"
                for name in _NAME_LIST_COLUMNS
            ],
        )
    )


def finish(summaries: DataFrame) -> DataFrame:
    """Convert summaries to profiles by replacing ``severity_sum`` with ``avg_severity``."""
    avg_severity = col("severity_sum") / col("total_events")
    return summaries.withColumn("severity_sum", avg_severity).withColumnRenamed(
        "severity_sum", "avg_severity"
    )


def build_approx_profiles(events: DataFrame) -> DataFrame:
    """Build bounded-size profiles with HyperLogLog estimates instead of user and host lists."""

    def estimate_distinct(column: str) -> Column:
        # Hash the values first: the sketch skips empty strings, which are valid names here.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return hll_sketch_estimate(hll_sketch_agg(hashed))

    return events.groupBy("ip").agg(
        count("*").alias("total_events"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        estimate_distinct("username").alias("user_count"),
        estimate_distinct("hostname").alias("host_count"),
    )
