"""Daily incremental loads for the feature table and the profile store.

Records are assigned to their arrival date (the date of ``parsed_at``), regardless of event time.
Each load is one batch, named after its day, maximum id and the day's record count. This makes
repeated or resumed loads idempotent. Ids increase with arrival, so reloading a day that has grown
picks up only its new records.
"""

import json
import re
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, from_json, lit, substring

from watchfloor.operators.clean import clean
from watchfloor.sources.scratch import create_scratch_folder, scratch_scope
from watchfloor.stores.features import FeatureTable
from watchfloor.stores.profiles import ProfileStore

DailyTable = FeatureTable | ProfileStore

_INPUT_COLUMNS = (
    "record_id",
    "event_time",
    "hostname",
    "ip",
    "username",
    "severity",
    "tags",
)
_BATCH_NAME_PATTERN = re.compile(
    r"(?P<day>\S+) up to (?P<last_id>-?\d+), (?P<records>\d+) records"
)


def load_day(records: DataFrame, table: DailyTable, day: date) -> None:
    """Run ``backfill_days`` on records that arrived on ``day``. The filter is pushed down."""
    backfill_days(records.filter(col("parsed_at").startswith(day.isoformat())), table)


def backfill_days(records: DataFrame, table: DailyTable) -> None:
    """Load the normalised records missing from the table, one arrival day at a time.

    Records are partitioned by day in one pass, so each load reads only its own partition. Raises
    ValueError and loads nothing if a day has gained records below its high-water mark id.
    """
    spark = records.sparkSession
    loaded_days = {
        match["day"]: {name: int(match[name]) for name in ("last_id", "records")}
        for match in filter(
            None, map(_BATCH_NAME_PATTERN.fullmatch, table.versions.state.batches)
        )
    }
    high_water_marks = from_json(
        lit(json.dumps(loaded_days)), "map<string, struct<last_id: long>>"
    )
    dated_df = records.withColumn("day", substring("parsed_at", 1, 10))
    is_old = (col("record_id") <= high_water_marks[col("day")]["last_id"]).eqNullSafe(
        True
    )
    daily_stats_df = dated_df.groupBy("day").agg(
        F.max("record_id"), count_if(is_old), count_if(~is_old)
    )

    pending_batches = {}
    for day, last_id, old_count, new_count in sorted(daily_stats_df.collect()):
        loaded_count = loaded_days.get(day, {"records": 0})["records"]
        if old_count > loaded_count:
            raise ValueError(
                f"{day} has gained {old_count - loaded_count} records below the last id loaded."
            )
        if new_count:
            pending_batches[day] = (
                f"{day} up to {last_id}, {loaded_count + new_count} records"
            )
    if not pending_batches:
        return
    with scratch_scope(spark):
        staging_dir = f"{create_scratch_folder(spark, 'days')}/events"
        events = clean(dated_df.filter(~is_old)).select(*_INPUT_COLUMNS, "day")
        events.write.partitionBy("day").parquet(staging_dir)
        staged_df = spark.read.schema(events.schema).parquet(staging_dir)
        for day, batch in pending_batches.items():
            table.add(staged_df.filter(col("day") == day), batch)
