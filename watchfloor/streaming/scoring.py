"""Streaming scoring jobs for ``feature_rows``: events with features precomputed by the sensors."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from watchfloor.model.scoring import AnomalyModel
from watchfloor.model.training import ForestSettings
from watchfloor.plans.settings import Settings
from watchfloor.plans.training import train_and_save
from watchfloor.schemas import (
    BOOLEAN,
    DOUBLE,
    TABLE_SCHEMAS,
    STRING,
    STRING_ARRAY,
    build_schema,
)
from watchfloor.stores.models import ModelVersion, get_latest_version, load_model
from watchfloor.streaming.job import StreamJob, foreach_batch

SCORED_EVENT_SCHEMA = build_schema(
    TABLE_SCHEMAS["feature_rows"],
    rule_ids=STRING_ARRAY,
    sigma_score=DOUBLE,
    anomaly_score=DOUBLE,
    is_anomaly=BOOLEAN,
    final_score=DOUBLE,
    risk_level=STRING,
    alert=BOOLEAN,
    analyzed_at=STRING,
)


class LiveScoring(StreamJob):
    """Score each event using the rules and model loaded when the job was created."""

    def __init__(
        self, spark: SparkSession, output_dir: str, settings: Settings = Settings()
    ) -> None:
        super().__init__(spark, output_dir)
        self._analyzer = settings.analyzer(spark)

    def read(self) -> DataFrame:
        return self._read_appended("scored")

    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        scored_df = self._analyzer(stream_df).select(*SCORED_EVENT_SCHEMA.names)
        return {"scored": self._append(scored_df, "scored")}


class RetrainableScoring(StreamJob):
    """Score each event with the latest model, hot-reloading it while the stream runs.

    Each micro-batch checks ``model_dir`` (default: ``model`` under the output directory) for a
    newer model saved by ``retrain`` or a separate training job. Each output row records its
    ``model_version``, which is null if the event was scored by rules only.
    """

    _ROWS = build_schema(SCORED_EVENT_SCHEMA, model_version=STRING)

    def __init__(
        self, spark: SparkSession, output_dir: str, settings: Settings = Settings()
    ) -> None:
        super().__init__(spark, output_dir)
        self._model_dir = settings.model_dir or self._path("model")
        self._analyzer = replace(settings, model_dir=None).analyzer(spark)
        self._scored = self._table("scored", self._ROWS)
        self._version: ModelVersion | None = None
        self._model: AnomalyModel | None = None

    def read(self) -> DataFrame:
        return self._scored.read()

    def retrain(self, settings: ForestSettings = ForestSettings()) -> None:
        """Retrain on all events scored so far while the stream keeps using the current model."""
        train_and_save(self.read(), self._model_dir, settings=settings)

    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"scored": foreach_batch(stream_df, self._handle)}

    def _handle(self, events_df: DataFrame, batch: str) -> None:
        latest_version = get_latest_version(self.spark, self._model_dir)
        if latest_version and latest_version != self._version:
            self._version, self._model = latest_version, load_model(
                self.spark, latest_version.folder
            )
        version_col = lit(self._version.name if self._version else None).cast("string")
        scored_df = self._analyzer(events_df, model=self._model)
        self._scored.write(scored_df.withColumn("model_version", version_col), batch)
