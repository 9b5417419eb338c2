"""Feature attribution for anomalies, and feature drift relative to the training data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    inline,
    lit,
    stddev_pop,
    struct,
)

from watchfloor.functions.scores import round_score
from watchfloor.functions.times import utc_date
from watchfloor.model.scaler import Scaler, feature_values, standardize
from watchfloor.model.scoring import AnomalyModel, with_anomaly_scores
from watchfloor.schemas import FEATURES


def explain_anomalies(events: DataFrame, model: AnomalyModel) -> DataFrame:
    """Return the anomalous events with ``main_feature`` and its ablated score, ``score_without``.

    Each event is rescored with one feature at a time replaced by its training mean. The main
    feature is the one whose ablation gives the least anomalous score; ties go to the earlier one.
    """
    values = feature_values(events)
    ablations = []
    for i, (name, mean) in enumerate(zip(FEATURES, model.scaler.means)):
        raw_score = model.raw_score(*values[:i], lit(mean), *values[i + 1 :])
        score = round_score(raw_score - model.threshold)
        ablations.append(
            struct(score.alias("score"), lit(-i), lit(name).alias("feature"))
        )
    return (
        with_anomaly_scores(events, model)
        .filter("is_anomaly")
        .withColumn("_best", greatest(*ablations))
        .selectExpr(
            "*", "_best.feature AS main_feature", "_best.score AS score_without"
        )
        .drop("_best")
    )


def feature_drift(events: DataFrame, scaler: Scaler) -> DataFrame:
    """Compute each feature's daily z-score mean and standard deviation (0 and 1 without drift)."""
    summaries = [
        struct(
            lit(name).alias("feature"),
            avg(f"z_{name}").alias("mean_shift"),
            stddev_pop(f"z_{name}").alias("spread_ratio"),
        )
        for name in FEATURES
    ]
    return (
        standardize(events, scaler, "event_time")
        .groupBy(utc_date(col("event_time")).alias("event_date"))
        .agg(count("*").alias("event_count"), array(*summaries).alias("summaries"))
        .select("event_date", "event_count", inline("summaries"))
    )
