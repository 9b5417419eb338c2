"""Hybrid analysis that combines rules and the anomaly model into one risk score per event.

Each event is scored independently, so scoring never shuffles and supports streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    lit,
    struct,
)

from watchfloor.functions import scores
from watchfloor.functions.times import format_utc_timestamp
from watchfloor.model.scoring import AnomalyModel, with_anomaly_scores
from watchfloor.operators.rules import (
    BUILT_IN_RULES,
    Rule,
    rule_score,
    with_fired_rules,
)

RESULT_COLUMNS = (
    "sigma_alerts",
    "anomaly_score",
    "is_anomaly",
    "sigma_score",
    "ml_score",
    "final_score",
    "risk_level",
    "alert",
)


def analyze(
    events: DataFrame,
    model: AnomalyModel | None = None,
    rules: Sequence[Rule] = BUILT_IN_RULES,
    analyzed_at: str | None = None,
    site_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Apply the rules and optional model, then ``combine_scores``. All input columns are kept."""
    scored = with_fired_rules(with_anomaly_scores(events, model), rules, site_rules)
    return combine_scores(scored, analyzed_at)


def combine_scores(scored: DataFrame, analyzed_at: str | None = None) -> DataFrame:
    """Derive the final score, risk level and alert flag from ``sigma_alerts`` and ``anomaly_score``.

    Also adds ``rule_ids``, the matched rules' non-null ``mitre_tags``, and the timestamp string
    ``analyzed_at``, which defaults to the current time.
    """
    final_score = col("final_score")
    return (
        scored.withColumns(
            {
                "rule_ids": col("sigma_alerts.rule_id"),
                "mitre_tags": array_compact("sigma_alerts.mitre"),
                "sigma_score": rule_score(),
                "ml_score": scores.ml_score(col("anomaly_score")),
            }
        )
        .withColumn(
            "final_score", scores.final_score(col("sigma_score"), col("ml_score"))
        )
        .withColumns(
            {
                "risk_level": scores.risk_level(final_score),
                "alert": final_score >= scores.ALERT_THRESHOLD,
                "analyzed_at": lit(
                    analyzed_at or format_utc_timestamp(current_timestamp())
                ),
            }
        )
    )


def to_documents(
    analyzed: DataFrame, id_column: str, event_columns: Sequence[str]
) -> DataFrame:
    """Nest the event, rule matches, model result and scores for JSON export."""
    return analyzed.select(
        id_column,
        col("analyzed_at").alias("timestamp"),
        struct(*event_columns).alias("log"),
        "sigma_alerts",
        struct("anomaly_score", "is_anomaly").alias("ml_result"),
        struct("sigma_score", "ml_score", "final_score", "risk_level").alias("scores"),
        "alert",
    )


def find_unexplained_anomalies(
    events: DataFrame, model: AnomalyModel | None
) -> DataFrame:
    """Return the analysed events that the model flags as anomalous but no built-in rule matches."""
    # Rules are cheap, so evaluate them first and score only the unmatched events.
    unmatched = with_fired_rules(events).filter(array_size("sigma_alerts") == 0)
    return combine_scores(with_anomaly_scores(unmatched, model).filter("is_anomaly"))


def compute_model_impact(events: DataFrame, model: AnomalyModel | None) -> DataFrame:
    """Count the events for each combination of risk levels without and with the model."""
    baseline_score = scores.final_score(col("sigma_score"), scores.ml_score(lit(0.0)))
    return (
        analyze(events, model)
        .withColumn("_neutral", baseline_score)
        .groupBy(
            scores.risk_level(col("_neutral")).alias("risk_without"),
            col("risk_level").alias("risk_with"),
        )
        .agg(
            count("*").alias("event_count"),
            count_if("is_anomaly").alias("anomaly_count"),
            avg("final_score").alias("avg_final_score"),
        )
    )


def count_by_risk_level(analyzed: DataFrame) -> DataFrame:
    """Count events and distinct IPs for each risk level present in the input."""
    return analyzed.groupBy("risk_level").agg(
        count("*").alias("event_count"), count_distinct("ip").alias("ip_count")
    )
