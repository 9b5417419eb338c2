"""Explicit schemas for the standard tables. Schemas are never inferred from data."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(*schemas: StructType, **fields: DataType) -> StructType:
    """Merge ``schemas`` and append ``fields``. A duplicate name overrides the type in place."""
    types = {
        field.name: field.dataType for schema in schemas for field in schema
    } | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


PARSED_FIELDS = build_schema(
    raw_line=STRING,
    log_format=STRING,
    time_text=STRING,
    hostname=STRING,
    process=STRING,
    pid=STRING,
    message=STRING,
    facility=LONG,
    severity=INT,
    severity_label=STRING,
    parsed_at=STRING,
)

RECORD_FIELDS = build_schema(
    event_time=STRING,
    hostname=STRING,
    ip=STRING,
    username=STRING,
    process=STRING,
    pid=STRING,
    message=STRING,
    severity=INT,
    severity_label=STRING,
    log_format=STRING,
    raw_line=STRING,
    parsed_at=STRING,
    tags=STRING_ARRAY,
)

# Input and output columns of the five-minute window features.
WINDOW_INPUTS = build_schema(
    event_time=TIMESTAMP, ip=STRING, username=STRING, severity=INT
)
WINDOW_FIELDS = build_schema(
    attempts_5min=LONG, distinct_users_5min=LONG, avg_severity_5min=DOUBLE
)

FLAG_FIELDS = build_schema(
    brute_force_flag=INT, privilege_flag=INT, hour_of_day=INT, is_night=INT, has_ip=INT
)

# The nine numeric features used by the rules and the model, in model input order.
FEATURE_FIELDS = build_schema(build_schema(severity=INT), WINDOW_FIELDS, FLAG_FIELDS)
FEATURES = tuple(FEATURE_FIELDS.names)

ALERT_FIELDS = build_schema(
    alert_time=STRING,
    ip=STRING,
    username=STRING,
    message=STRING,
    risk_level=STRING,
    final_score=DOUBLE,
    mitre_tags=STRING_ARRAY,
)

STATISTICS_SCHEMA = build_schema(
    total=LONG,
    critical=LONG,
    high=LONG,
    medium=LONG,
    low=LONG,
    top_ips=ArrayType(build_schema(ip=STRING, alerts=LONG)),
    top_users=ArrayType(build_schema(username=STRING, alerts=LONG)),
    mitre_coverage=ArrayType(build_schema(technique=STRING, occurrences=LONG)),
)

TREE_NODES = ArrayType(
    build_schema(
        feature=STRING, cut=DOUBLE, left_child=INT, right_child=INT, n_rows=INT
    )
)

TABLE_SCHEMAS = {
    "syslog_lines": build_schema(
        line_id=LONG, source_host=STRING, received_at=TIMESTAMP, line=STRING
    ),
    "log_files": build_schema(file_name=STRING, file_bytes=BINARY),
    "parsed_logs": build_schema(build_schema(parsed_id=LONG), PARSED_FIELDS),
    "json_lines": build_schema(file_name=STRING, payload=STRING),
    "log_records": build_schema(build_schema(record_id=LONG), RECORD_FIELDS),
    "feature_rows": build_schema(
        build_schema(
            event_id=LONG,
            event_time=TIMESTAMP,
            hostname=STRING,
            ip=STRING,
            username=STRING,
            process=STRING,
            message=STRING,
            tags=STRING_ARRAY,
        ),
        FEATURE_FIELDS,
    ),
    "ip_history": build_schema(
        ip=STRING, brute_force_count=LONG, event_times=STRING_ARRAY
    ),
    "stored_alerts": build_schema(build_schema(alert_id=LONG), ALERT_FIELDS),
    "site_rules": build_schema(
        rule_id=STRING,
        rule_name=STRING,
        severity=STRING,
        mitre=STRING,
        required_tag=STRING,
        feature=STRING,
        comparison=STRING,
        threshold=DOUBLE,
    ),
    "saved_scaler": build_schema(
        feature=STRING, feature_mean=DOUBLE, feature_scale=DOUBLE
    ),
    "saved_forest": build_schema(
        tree_id=LONG, sample_size=INT, score_offset=DOUBLE, nodes=TREE_NODES
    ),
}
