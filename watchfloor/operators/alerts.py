"""Dashboard feeds and statistics over stored alerts.

Retried writes may store an alert more than once. Rows that share an ``alert_id`` are duplicates
and count as one alert.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    asc,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    desc_nulls_last,
    explode,
    expr,
    format_string,
    inline,
    lag,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    substring,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from watchfloor.functions.columns import array_of_matches
from watchfloor.functions.scores import CRITICAL, HIGH, INFO, RISK_THRESHOLDS
from watchfloor.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    parse_iso_timestamp,
    format_utc_timestamp,
    utc_date,
)
from watchfloor.operators.skew import top_n_per_group

HIGH_RISK_LEVELS = (CRITICAL, HIGH)
ALL_LEVELS = "ALL"
FEED_LIMIT = 20
TOP_N = 10
EPISODE_GAP_SECONDS = 1800
COUNTED_COLUMNS = ("risk_level", "ip", "username", "mitre_tags")


def deduplicate_alerts(alerts: DataFrame, *columns: str) -> DataFrame:
    """Return one row per alert. Pass ``columns`` to prune the others from the scan and shuffle."""
    return (alerts.select("alert_id", *columns) if columns else alerts).distinct()


def filter_by_risk_level(alerts: DataFrame, risk_level: str | None = None) -> DataFrame:
    """Return the rows with exactly this risk level, or all rows if none is given."""
    return (
        alerts if risk_level is None else alerts.filter(col("risk_level") == risk_level)
    )


def filter_high_risk(alerts: DataFrame) -> DataFrame:
    """Return the HIGH and CRITICAL rows."""
    return alerts.filter(col("risk_level").isin(*HIGH_RISK_LEVELS))


def get_latest_alerts(
    alerts: DataFrame, limit: int = FEED_LIMIT, per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest ``limit`` alerts, overall or ``per`` group, ranked from 1 in ``place``.

    Null timestamps sort last, and ties go to the lower id. Each partition is first reduced to its
    own latest alerts, which avoids shuffling or deduplicating the whole table.
    """
    sort_order = [desc_nulls_last("_instant"), asc("alert_id")]
    partition_window = Window.partitionBy("_task", *per).orderBy(*sort_order)
    candidates = (
        _prune_old_partitions(alerts, limit, per)
        .withColumns(
            {
                "_instant": parse_iso_timestamp(col("alert_time")),
                "_task": spark_partition_id(),
            }
        )
        .withColumn("_rank", dense_rank().over(partition_window))
        .filter(col("_rank") <= limit)
        .drop("_task", "_rank")
        .dropDuplicates([*per, "alert_id"])
    )
    ranked = top_n_per_group(candidates, per, sort_order, limit)
    return ranked.select(
        *per, "place", *[name for name in alerts.columns if name not in per]
    )


def _prune_old_partitions(
    alerts: DataFrame, limit: int, per: Sequence[str]
) -> DataFrame:
    """Filter out days too old to contain any of the latest alerts, regardless of table size.

    The latest ``limit`` alerts fall within the latest ``limit`` distinct alert seconds. Finding
    those scans one column, and predicate pushdown then lets the scan skip older row groups.
    """
    second = unix_seconds(parse_iso_timestamp(col("alert_time"))).alias("second")
    latest = top_n_per_group(
        alerts.select(*per, second).distinct(), per, [desc("second")], limit
    )
    # A UTC offset can put a timestamp string up to 18 hours behind its UTC time.
    cutoff = timestamp_seconds(F.min("second") - 18 * SECONDS_PER_HOUR)
    min_date = when(
        count("second") == count("*"), substring(format_utc_timestamp(cutoff), 1, 10)
    )
    min_date = latest.agg(min_date).first()[0]
    return alerts.filter(col("alert_time") >= min_date) if min_date else alerts


def explode_feeds(alerts: DataFrame) -> DataFrame:
    """Emit each row once per ``feed``: ALL, plus its own risk level if HIGH or CRITICAL."""
    level = col("risk_level")
    feeds = [(lit(True), lit(ALL_LEVELS)), (level.isin(*HIGH_RISK_LEVELS), level)]
    return alerts.select(explode(array_of_matches(feeds)).alias("feed"), "*")


def format_for_display(ranked: DataFrame) -> DataFrame:
    """Truncate and format the output of ``get_latest_alerts`` for display; no column is null."""
    empty_string = lit("")
    return ranked.select(
        "place",
        "alert_id",
        coalesce("risk_level", lit(INFO)).alias("risk_level"),
        format_string("%.2f", coalesce("final_score", lit(0.0))).alias("score_text"),
        coalesce("ip", lit("N/A")).alias("ip"),
        coalesce("username", lit("N/A")).alias("username"),
        coalesce(substring("alert_time", 1, 19), empty_string).alias("time_text"),
        coalesce(substring("message", 1, 50), empty_string).alias("message_start"),
        concat_ws(", ", "mitre_tags").alias("mitre_text"),
    )


def get_top_by_alert_count(
    alerts: DataFrame, column: str, limit: int = TOP_N
) -> DataFrame:
    """Return the top ``limit`` non-null ``column`` values by alert count; ties sort by value."""
    counts = (
        deduplicate_alerts(alerts.filter(col(column).isNotNull()), column)
        .groupBy(column)
        .agg(count("*").alias("alerts"))
    )
    ranked = top_n_per_group(counts, [], [desc("alerts"), column], limit)
    return ranked.select("place", column, "alerts")


def compute_technique_coverage(alerts: DataFrame) -> DataFrame:
    """Count occurrences, alerts and distinct IPs per MITRE technique."""
    tagged = deduplicate_alerts(
        alerts.filter(array_size("mitre_tags") > 0), "ip", "mitre_tags"
    )
    is_first_occurrence = (
        array_position("mitre_tags", col("technique")) == col("position") + 1
    )
    return (
        tagged.select("*", posexplode("mitre_tags").alias("position", "technique"))
        .groupBy("technique")
        .agg(
            count("*").alias("occurrences"),
            count_if(is_first_occurrence).alias("alerts"),
            count_distinct("ip").alias("ip_count"),
        )
    )


def compute_daily_totals(alerts: DataFrame) -> DataFrame:
    """Compute daily counts by risk level and the daily mean score. Null dates form one group."""
    level = col("risk_level")
    return (
        deduplicate_alerts(alerts, "alert_time", "risk_level", "final_score")
        .groupBy(utc_date(parse_iso_timestamp(col("alert_time"))).alias("alert_date"))
        .agg(
            count("*").alias("total"),
            *[count_if(level == name).alias(name.lower()) for name in RISK_THRESHOLDS],
            (count("*") - count_if(level.isin(*RISK_THRESHOLDS))).alias("other_levels"),
            avg("final_score").alias("avg_score"),
        )
    )


def sessionize_alerts(
    alerts: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Sessionise each IP's alerts into episodes, splitting on gaps longer than ``gap_seconds``.

    No such gap fits inside a time bucket of that width, so alerts are pre-aggregated by IP and
    bucket. Only the aggregated rows are sorted, even for a hot IP.
    """
    gap_micros = gap_seconds * MICROS_PER_SECOND
    alert_time = col("alert_time")
    valid_alerts = alerts.filter("ip IS NOT NULL AND alert_time IS NOT NULL")
    buckets = (
        deduplicate_alerts(valid_alerts, "ip", "alert_time", "final_score")
        .withColumn("alert_time", unix_micros(parse_iso_timestamp(alert_time)))
        .groupBy("ip", alert_time - pmod(alert_time, lit(gap_micros)))
        .agg(
            F.min(alert_time).alias("start"),
            F.max(alert_time).alias("end"),
            count("*").alias("alerts"),
            F.max("final_score").alias("max_score"),
        )
    )
    window = Window.partitionBy("ip").orderBy("start")
    return (
        buckets.withColumn(
            "after_pause", col("start") - lag("end").over(window) > gap_micros
        )
        .withColumn("episode", count_if("after_pause").over(window) + 1)
        .groupBy("ip", "episode")
        .agg(
            timestamp_micros(F.min("start")).alias("first_alert"),
            timestamp_micros(F.max("end")).alias("last_alert"),
            F.sum("alerts").alias("alerts"),
            F.max("max_score").alias("max_score"),
        )
    )


def compute_statistics(alerts: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return one row with totals by risk level, top IPs, top users and technique coverage."""
    counts = count_by_dimension(deduplicate_alerts(alerts, *COUNTED_COLUMNS))
    return build_statistics_from_counts(select_reported_counts(counts, limit))


def count_by_dimension(alerts: DataFrame) -> DataFrame:
    """Count each ``value`` of each ``dimension`` as ``tally``. The input must be deduplicated.

    This is a single aggregation, so it also supports streaming DataFrames.
    """
    values_by_dimension = expr("""map(
            'level',     array(coalesce(risk_level, '')),
            'ip',        array(ip),
            'username',  array(username),
            'technique', mitre_tags
        )""")
    return (
        alerts.select(explode(values_by_dimension).alias("dimension", "values"))
        .select("dimension", explode("values").alias("value"))
        .filter("value IS NOT NULL")
        .groupBy("dimension", "value")
        .agg(count("*").alias("tally"))
    )


def select_reported_counts(counts: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Keep the counts for the top ``limit`` IPs and users, and for all levels and techniques."""
    # Each level and technique is its own group, so a single top-N ranking keeps all of them.
    group_key = when(~col("dimension").isin("ip", "username"), col("value"))
    keyed = counts.withColumn("_group", group_key)
    ranked = top_n_per_group(
        keyed, ["dimension", "_group"], [desc("tally"), "value"], limit
    )
    return ranked.select(*counts.columns)


def build_statistics_from_counts(counts: DataFrame) -> DataFrame:
    """Build the ``compute_statistics`` row from the output of ``select_reported_counts``."""

    def sum_level_counts(condition: str) -> Column:
        return expr(
            f"coalesce(sum(tally) FILTER (WHERE dimension = 'level' AND {condition}), 0)"
        )

    def collect_ranked(dimension: str, count_field: str) -> Column:
        entries_sql = f"collect_list(if(dimension = '{dimension}', (-tally AS rank, value), NULL))"
        struct_sql = f"struct(entry.value AS {dimension}, -entry.rank AS {count_field})"
        return expr(f"transform(sort_array({entries_sql}), entry -> {struct_sql})")

    return counts.agg(
        sum_level_counts("true").alias("total"),
        *[
            sum_level_counts(f"value = '{level}'").alias(level.lower())
            for level in RISK_THRESHOLDS
        ],
        collect_ranked("ip", "alerts").alias("top_ips"),
        collect_ranked("username", "alerts").alias("top_users"),
        collect_ranked("technique", "occurrences").alias("mitre_coverage"),
    )


def find_heavy_hitter_ips(alerts: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find the IPs whose fraction of the stored rows, duplicates included, exceeds ``min_support``.

    A single pass builds a frequent-items sketch, so neither memory nor shuffle size grows with IP
    cardinality. ``estimated_rows`` never underestimates, so there are no false negatives, and it
    overestimates by less than ``min_support / 2`` of ``total_rows``.
    """
    top_k = math.ceil(2 / min_support)
    sketch_size = 4 * top_k
    # Merge in two stages so that one task never has to combine every partition's sketch.
    partial_sketches = (
        alerts.filter("ip IS NOT NULL")
        .selectExpr("ip", "spark_partition_id() div 256 AS part")
        .groupBy("part")
        .agg(
            expr(f"approx_top_k_accumulate(ip, {sketch_size}) AS sketch"),
            expr("count(*) AS n"),
        )
    )
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {top_k})"
    )
    # Spark cannot combine zero sketches; grouping by a constant gives no groups for empty input.
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(expr(top_k_sql).alias("frequent"), F.sum("n").alias("total_rows"))
        .select(inline("frequent").alias("ip", "estimated_rows"), "total_rows")
        .filter(col("estimated_rows") > min_support * col("total_rows"))
    )
