"""Detection of late-arriving events.

Lateness is measured against the event's own arrival time. A watermark would measure it against the
maximum event time seen, so one sender with clock skew could make every other event late.
"""

from pyspark.sql import Column
from pyspark.sql.functions import unix_micros

from watchfloor.functions.times import MICROS_PER_SECOND

ALLOWED_LATENESS_SECONDS = 600


def delay_micros(event_time: Column, arrived_at: Column) -> Column:
    """Return the arrival delay in microseconds; negative for a future-dated event."""
    return unix_micros(arrived_at) - unix_micros(event_time)


def is_late(delay: Column, lateness_seconds: int = ALLOWED_LATENESS_SECONDS) -> Column:
    """Return whether a ``delay_micros`` value exceeds the allowed lateness."""
    return delay > lateness_seconds * MICROS_PER_SECOND
