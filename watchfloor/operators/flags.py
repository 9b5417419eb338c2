"""Stateless per-event features. Supports batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from watchfloor.functions.messages import BRUTE_FORCE, PRIVILEGE_ESC, has_tag
from watchfloor.functions.times import utc_hour

# Night runs from 22:00 through 06:59 UTC.
FIRST_NIGHT_HOUR = 22
LAST_NIGHT_HOUR = 6


def with_flags(events: DataFrame) -> DataFrame:
    """Add the UTC hour and 0/1 flags for failed login, privilege use, night and a non-null IP."""
    hour = utc_hour(col("event_time"))
    return events.withColumns(
        {
            "brute_force_flag": has_tag(BRUTE_FORCE).cast("int"),
            "privilege_flag": has_tag(PRIVILEGE_ESC).cast("int"),
            "hour_of_day": hour,
            "is_night": ((hour >= FIRST_NIGHT_HOUR) | (hour <= LAST_NIGHT_HOUR)).cast(
                "int"
            ),
            "has_ip": col("ip").isNotNull().cast("int"),
        }
    )
