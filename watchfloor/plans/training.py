"""Training jobs that fit a model, save it, and score events with the saved model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds

from watchfloor.functions.times import SECONDS_PER_DAY
from watchfloor.model.scoring import AnomalyModel, with_anomaly_scores
from watchfloor.model.training import ForestSettings, train_model
from watchfloor.sources.scratch import scratch_scope
from watchfloor.stores.models import load_model, save_model


def train_and_save(
    events: DataFrame,
    model_dir: str,
    id_column: str = "event_id",
    settings: ForestSettings = ForestSettings(),
) -> AnomalyModel | None:
    """Train on all ``events``, overwrite the model in ``model_dir``, and return the reloaded model.

    If ``events`` is empty, returns None and leaves the directory unchanged.
    """
    with scratch_scope(events.sparkSession):
        model = train_model(events, id_column, settings)
    if model is None:
        return None
    save_model(events.sparkSession, model, model_dir)
    return load_model(events.sparkSession, model_dir)


def score_held_out_day(
    events: DataFrame, model_dir: str, id_column: str = "event_id"
) -> DataFrame:
    """Train on earlier days and score the latest day. Return no rows if there is no earlier day."""
    max_epoch_seconds = events.agg(unix_seconds(F.max("event_time"))).first()[0] or 0
    is_holdout = col("event_time") >= timestamp_seconds(
        lit(max_epoch_seconds // SECONDS_PER_DAY * SECONDS_PER_DAY)
    )
    model = train_and_save(events.filter(~is_holdout), model_dir, id_column)
    return with_anomaly_scores(
        events.filter(is_holdout & lit(model is not None)), model
    )
