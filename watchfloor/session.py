"""Recommended Spark session configuration and per-deployment tuning options."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

SPARK_CONF = {
    # Results never depend on the time zone; UTC makes displayed timestamps match stored strings.
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution splits skewed join partitions caused by hot keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile methods above this size, so Spark should generate smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state may outgrow the heap, and each micro-batch should upload only its changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site of every expression nearly doubles the time to build a plan,
    # which a streaming job does for every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class TuningOption:
    """A setting that affects query plans or a store's file layout, but never query results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's value for ``key``, or the default if it is unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# A key with more rows than this is a hot key, and its rows are spread across multiple tasks.
HOT_KEY_ROWS = TuningOption("spark.watchfloor.hotKeyRows", 50_000)
# An input below this size cannot overload a task, so hot key detection is skipped.
SMALL_INPUT_BYTES = TuningOption("spark.watchfloor.smallInputBytes", 10 * 1024 * 1024)
# A narrow table is broadcast only if it is known to have at most this many rows.
BROADCAST_ROWS = TuningOption("spark.watchfloor.broadcastRows", 1_000_000)
# Input split size: the number of bytes of a raw log file that each task reads.
SPLIT_BYTES = TuningOption("spark.watchfloor.splitBytes", 128 * 1024 * 1024)
# Number of hash buckets in a per-IP store, fixed when the store is created.
STORE_BUCKETS = TuningOption("spark.watchfloor.storeBuckets", 8)
# How long a store retains superseded files for readers that are still using them.
RETENTION_SECONDS = TuningOption("spark.watchfloor.keepReplacedSeconds", 600)


def build_session(app_name: str = "watchfloor") -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF).getOrCreate()
