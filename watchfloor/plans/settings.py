"""Configuration shared by all jobs that turn raw lines into scored events."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from watchfloor.operators.analysis import analyze
from watchfloor.operators.normalize import parse_and_normalize
from watchfloor.operators.rules import collect_site_rules
from watchfloor.schemas import TABLE_SCHEMAS
from watchfloor.stores.models import load_model

Analyzer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Settings:
    """Configuration for timestamping and scoring log lines.

    ``model_dir`` points to a saved model; without one, scoring uses rules only. ``rules_path`` is a
    ``site_rules`` table applied alongside the built-in rules. ``clock`` is an ISO timestamp (UTC if
    naive) that fixes the arrival and analysis times, making runs reproducible. Timestamps without a
    year use ``year``, which defaults to the arrival year; set it for archived logs.
    """

    model_dir: str | None = None
    rules_path: str | None = None
    year: int | None = None
    clock: str | None = None

    def __post_init__(self) -> None:
        if self.year is not None and not 1 <= self.year <= 9999:
            raise ValueError(f"{self.year} is not a year from 1 to 9999.")
        self._clock_text()

    def records(self, lines: DataFrame) -> DataFrame:
        """Parse and normalise raw lines."""
        arrival_time = (
            lit(f"{self._clock_text()}Z").cast("timestamp") if self.clock else None
        )
        return parse_and_normalize(lines, arrival_time, self.year)

    def analyzer(self, spark: SparkSession) -> Analyzer:
        """Return ``analyze`` bound to the currently saved model and site rules."""
        site_rules = ()
        if self.rules_path:
            site_rules = collect_site_rules(
                spark.read.schema(TABLE_SCHEMAS["site_rules"]).parquet(self.rules_path)
            )
        model = load_model(spark, self.model_dir)
        return partial(
            analyze, model=model, site_rules=site_rules, analyzed_at=self._clock_text()
        )

    def _clock_text(self) -> str | None:
        if not self.clock:
            return None
        timestamp = datetime.fromisoformat(self.clock)
        utc_timestamp = timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp
        return utc_timestamp.replace(tzinfo=None).isoformat()
