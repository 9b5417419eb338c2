"""Kafka source for raw log lines.

Spark's Kafka connector (``spark-sql-kafka-0-10``) must be on the classpath to read a topic.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a topic's messages from the earliest offset, or resume from checkpointed offsets.

    ``options`` are passed to the connector, e.g. ``maxOffsetsPerTrigger`` or security settings.
    """
    kafka_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        # Split high-volume topic partitions into offset ranges that can be read in parallel.
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        **(options or {}),
    }
    return spark.readStream.format("kafka").options(**kafka_options).load()


def messages_to_lines(messages: DataFrame) -> DataFrame:
    """Convert Kafka messages to raw log lines. The key is the source host; the value is the line.

    ``received_at`` is the broker timestamp, so replaying a message produces the same record.
    """
    return messages.select(
        "topic",
        "partition",
        "offset",
        make_valid_utf8(col("key").cast("string")).alias("source_host"),
        col("timestamp").alias("received_at"),
        make_valid_utf8(col("value").cast("string")).alias("line"),
    )
