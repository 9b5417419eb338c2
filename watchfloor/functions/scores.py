"""Combine the rule score and the anomaly score into a single risk score."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, greatest, least, lit, when

CRITICAL = "CRITICAL"
HIGH = "HIGH"
MEDIUM = "MEDIUM"
LOW = "LOW"
INFO = "INFO"

# Weight of a triggered rule by severity. Unrecognised severities get the same weight as LOW.
SEVERITY_WEIGHTS = {CRITICAL: 1.0, HIGH: 0.75, MEDIUM: 0.5, LOW: 0.25}

# Minimum final score for each risk level. Scores below every threshold map to INFO.
RISK_THRESHOLDS = {CRITICAL: 0.8, HIGH: 0.6, MEDIUM: 0.4, LOW: 0.2}

RULE_WEIGHT = 0.6
MODEL_WEIGHT = 0.4
ALERT_THRESHOLD = 0.4
DECIMALS = 4


def round_score(score: Column) -> Column:
    """Round to four decimals. ``F.round`` converts via a decimal string, which is far slower."""
    return floor(score * 10**DECIMALS + 0.5) / 10**DECIMALS


def ml_score(anomaly_score: Column) -> Column:
    """Map the anomaly score (negative is anomalous) to 0..1, where 0.5 is the threshold."""
    return round_score(greatest(lit(0.0), least(lit(1.0), 0.5 - anomaly_score)))


def final_score(rule_score: Column, model_score: Column) -> Column:
    """Return the weighted mean of both scores, rounded for stable threshold comparisons."""
    return round_score(RULE_WEIGHT * rule_score + MODEL_WEIGHT * model_score)


def risk_level(score: Column) -> Column:
    """Return the highest risk level whose threshold the final score meets."""
    matched_levels = [
        when(score >= threshold, level) for level, threshold in RISK_THRESHOLDS.items()
    ]
    return coalesce(*matched_levels, lit(INFO))
