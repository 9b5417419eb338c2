"""Ingestion reports: parser coverage, records dropped during cleaning and tag coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    regexp_replace,
    struct,
    try_divide,
    when,
)

from watchfloor.functions import syslog
from watchfloor.functions.columns import with_pushdown_barrier
from watchfloor.functions.messages import TAG_PHRASES, matches_tag
from watchfloor.functions.text import fold_case
from watchfloor.functions.times import parse_iso_timestamp, utc_date
from watchfloor.operators.normalize import normalize
from watchfloor.operators.parse import parse_lines

KNOWN_FORMATS = (syslog.RFC5424, syslog.RFC3164, syslog.AUTH_LOG)


def count_formats_by_source(
    lines: DataFrame, source_column: str = "source_host"
) -> DataFrame:
    """Count each source's raw lines by format and report the fraction of non-blank lines parsed."""
    log_format = col("log_format")
    parsed_count = count_if(log_format != syslog.UNKNOWN)
    return (
        parse_lines(lines, keep_blank=True)
        .groupBy(source_column)
        .agg(
            count("*").alias("line_count"),
            count_if(log_format.isNull()).alias("blank_lines"),
            *[
                count_if(log_format == name).alias(f"{name.lower()}_lines")
                for name in (*KNOWN_FORMATS, syslog.UNKNOWN)
            ],
            try_divide(parsed_count, count(log_format)).alias("parsed_share"),
        )
    )


def count_unparsed_patterns(
    lines: DataFrame, source_column: str = "source_host"
) -> DataFrame:
    """Count unparsed lines by pattern to help decide which format to support next.

    The pattern (``shape``) replaces each run of letters with "a" and each run of digits with "9".
    """
    pattern = regexp_replace(
        regexp_replace("raw_line", r"\p{L}+", "a"), r"\p{Nd}+", "9"
    )
    return (
        parse_lines(lines)
        .withColumn(
            "_unknown", with_pushdown_barrier(col("log_format") == syslog.UNKNOWN)
        )
        .filter("_unknown")
        .groupBy(pattern.alias("shape"))
        .agg(
            count("*").alias("line_count"),
            count_distinct(source_column).alias("source_count"),
            F.min("line_id").alias("first_line_id"),
        )
    )


def count_by_priority(parsed: DataFrame) -> DataFrame:
    """Count lines with a syslog priority, and their distinct hosts, per facility and severity."""
    has_priority = col("log_format").isin(syslog.RFC5424, syslog.RFC3164)
    return (
        parsed.withColumn("_has_priority", with_pushdown_barrier(has_priority))
        .filter("_has_priority")
        .groupBy("facility", "severity", "severity_label")
        .agg(
            count("*").alias("line_count"),
            count_distinct("hostname").alias("host_count"),
        )
    )


def reconcile_line_counts(lines: DataFrame) -> DataFrame:
    """Count blank, unparsed, dropped and parsed lines per received date."""
    log_format = col("log_format")
    outcome_conditions = {
        "blank_lines": log_format.isNull(),
        "kept_unparsed": log_format == syslog.UNKNOWN,
        "dropped_bad_time": parse_iso_timestamp(col("event_time")).isNull(),
        "kept_parsed": lit(True),
    }
    outcome = coalesce(
        *[when(condition, name) for name, condition in outcome_conditions.items()]
    )
    return (
        normalize(parse_lines(lines, keep_blank=True))
        .withColumn("fate", outcome)
        .groupBy(utc_date(col("received_at")).alias("received_date"))
        .agg(
            count("*").alias("line_count"),
            *[count_if(col("fate") == name).alias(name) for name in outcome_conditions],
        )
    )


def count_by_tag(parsed: DataFrame) -> DataFrame:
    """Return record count, host count and share of all records per tag, including unused tags."""
    folded_message = col("folded")
    per_host = (
        parsed.select("hostname", fold_case(col("message")).alias("folded"))
        .groupBy("hostname")
        .agg(
            count("*").alias("records"),
            *[
                count_if(matches_tag(folded_message, tag)).alias(tag)
                for tag in TAG_PHRASES
            ],
        )
    )
    per_tag = [
        struct(
            lit(tag).alias("tag"),
            expr(f"coalesce(sum({tag}), 0) AS record_count"),
            expr(f"count_if({tag} > 0 AND hostname IS NOT NULL) AS host_count"),
            expr(f"coalesce(sum({tag}) / sum(records), 0) AS record_share"),
        )
        for tag in TAG_PHRASES
    ]
    return per_host.agg(array(*per_tag).alias("tags")).select(inline("tags"))
