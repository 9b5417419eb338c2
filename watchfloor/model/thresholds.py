"""Calibration and drift monitoring of the raw score threshold below which events are anomalous."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    when,
    zeroifnull,
)

from watchfloor.functions.times import utc_date
from watchfloor.model.scaler import feature_values
from watchfloor.model.scoring import AnomalyModel, with_raw_score
from watchfloor.operators.quantiles import exact_percentile
from watchfloor.sources.scratch import materialize

CONTAMINATION = 0.05


def score_counts(events: DataFrame, model: AnomalyModel) -> DataFrame:
    """Return the ``raw_score`` and event ``count`` of each distinct feature vector.

    The features are mostly small integers, so there are far fewer vectors than events. The
    result is materialised, so reusing it does not recompute the scores.
    """
    vector_counts = events.groupBy(*feature_values(events)).count()
    return materialize(
        with_raw_score(vector_counts, model).select("raw_score", "count"), "scores"
    )


def exact_threshold(
    scores: DataFrame, contamination: float = CONTAMINATION
) -> float | None:
    """Compute the interpolated, count-weighted ``contamination`` quantile of ``score_counts``."""
    return exact_percentile(scores, contamination, low=-1.0, high=0.0)


def compute_recalibration(
    events: DataFrame, model: AnomalyModel, contamination: float = CONTAMINATION
) -> DataFrame:
    """Return one row with the count flagged by the saved threshold and a new exact threshold."""
    scores = score_counts(events, model)
    flagged_count = when(col("raw_score") < model.threshold, col("count"))
    return scores.agg(
        zeroifnull(F.sum("count")).alias("event_count"),
        lit(model.threshold).alias("saved_threshold"),
        zeroifnull(F.sum(flagged_count)).alias("flagged_by_saved"),
        lit(exact_threshold(scores, contamination))
        .cast("double")
        .alias("new_threshold"),
    )


def daily_drift(
    events: DataFrame,
    model: AnomalyModel,
    contamination: float = CONTAMINATION,
    accuracy: int = 2500,
) -> DataFrame:
    """Compute daily flagged counts and approximate thresholds (rank error <= ``1 / accuracy``)."""
    return (
        with_raw_score(events, model)
        .groupBy(utc_date(col("event_time")).alias("event_date"))
        .agg(
            count("*").alias("event_count"),
            count_if(col("raw_score") < model.threshold).alias("flagged_by_saved"),
            percentile_approx("raw_score", contamination, accuracy).alias("threshold"),
        )
    )
