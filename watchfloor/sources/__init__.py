"""I/O for log files, JSON logs, Parquet tables, Kafka topics and scratch storage."""
