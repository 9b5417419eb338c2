"""Queries that train and apply the anomaly model, alone or combined with the rules.

The saved model consists of the ``saved_scaler`` and ``saved_forest`` tables in the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from watchfloor.model import thresholds
from watchfloor.model.inspection import explain_anomalies, feature_drift
from watchfloor.model.scaler import fit_scaler, standardize
from watchfloor.model.scoring import with_anomaly_scores
from watchfloor.operators import analysis
from watchfloor.plans.detection import (
    analyze_events,
    run_detection,
    train_and_run_detection,
)
from watchfloor.plans.settings import Settings
from watchfloor.plans.training import score_held_out_day, train_and_save
from watchfloor.schemas import FEATURES
from watchfloor.sources.scratch import create_scratch_folder
from watchfloor.sources.tables import read_table
from watchfloor.stores.models import SCALER, load_model, require_model, save_scaler

_MODEL_COLUMNS = ("event_id", "raw_score", "threshold", "anomaly_score", "is_anomaly")


def feature_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a scaler for later scoring, and return the mean and scale of all nine features."""
    scaler, _ = fit_scaler(_events(spark, data_dir))
    scaler_dir = create_scratch_folder(spark, "scaler")
    save_scaler(spark, scaler, scaler_dir)
    feature_no = array_position(lit(list(FEATURES)), col("feature")).cast("int")
    return read_table(spark, scaler_dir, SCALER).select(
        "feature", feature_no.alias("feature_no"), "feature_mean", "feature_scale"
    )


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's features, standardised with a scaler fitted on all events."""
    events = _events(spark, data_dir)
    scaler, _ = fit_scaler(events)
    return standardize(events, scaler, "event_id")


def train_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on all events, then score them with the reloaded model."""
    events = _events(spark, data_dir)
    model = train_and_save(events, create_scratch_folder(spark, "model"))
    return with_anomaly_scores(events, model).select(*_MODEL_COLUMNS)


def score_latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest day with a model trained only on earlier days."""
    scored_df = score_held_out_day(
        _events(spark, data_dir), create_scratch_folder(spark, "model")
    )
    return scored_df.select(*_MODEL_COLUMNS)


def hybrid_scores_fresh_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each event's risk using the rules and a new model trained on the same events."""
    events = _events(spark, data_dir)
    model = train_and_save(events, create_scratch_folder(spark, "model"))
    return analysis.analyze(events, model).select(
        "event_id",
        "rule_ids",
        "sigma_score",
        "anomaly_score",
        "is_anomaly",
        "ml_score",
        "final_score",
        "risk_level",
        "alert",
    )


def saved_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's anomaly score from the saved model."""
    scored_df = with_anomaly_scores(
        _events(spark, data_dir), require_model(spark, data_dir)
    )
    return scored_df.select("event_id", "raw_score", "anomaly_score", "is_anomaly")


def analyze_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse each event, combining the rules and the saved model (if any) into one risk score."""
    analyzed_df = analyze_events(_events(spark, data_dir), model_dir=data_dir)
    return analyzed_df.select("event_id", *analysis.RESULT_COLUMNS)


def analysis_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event and its full analysis as a nested document for ticketing and other tools."""
    events = _events(spark, data_dir)
    analyzed_df = analyze_events(events, model_dir=data_dir)
    return analysis.to_documents(
        analyzed_df, "event_id", events.drop("event_id").columns
    )


def anomaly_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved threshold with one recalibrated to flag 5% of the current events."""
    return thresholds.compute_recalibration(
        _events(spark, data_dir), require_model(spark, data_dir)
    )


def anomaly_threshold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's 5% threshold to monitor the saved model for drift."""
    return thresholds.daily_drift(
        _events(spark, data_dir), require_model(spark, data_dir)
    )


def anomalies_missed_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomalous events that match no rule, as candidates for threat hunting and new rules."""
    unmatched_df = analysis.find_unexplained_anomalies(
        _events(spark, data_dir), require_model(spark, data_dir)
    )
    return unmatched_df.select(
        "event_id",
        "event_time",
        "hostname",
        "ip",
        "username",
        "message",
        "anomaly_score",
        "final_score",
    )


def anomaly_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each anomalous event with its top contributing feature, to speed up triage."""
    explained_df = explain_anomalies(
        _events(spark, data_dir), require_model(spark, data_dir)
    )
    return explained_df.select(
        "event_id", "anomaly_score", "main_feature", "score_without"
    )


def feature_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily feature drift from the saved model's training data, to show when to retrain."""
    events = _events(spark, data_dir)
    return feature_drift(events, require_model(spark, data_dir).scaler)


def model_effect_on_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how enabling the saved model would move events between risk levels."""
    return analysis.compute_model_impact(
        _events(spark, data_dir), load_model(spark, data_dir)
    )


def syslog_to_alert_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on raw lines with the saved model and return the stored alerts."""
    store = run_detection(
        spark, data_dir, create_scratch_folder(spark, "detection"), Settings(data_dir)
    )
    return store.read().selectExpr(
        "source_id AS line_id",
        "event_time",
        "ip",
        "username",
        "message",
        "brute_force_store_count",
        "total_events_seen",
        "mitre_tags",
        "anomaly_score",
        "final_score",
        "risk_level",
        "alert",
    )


def syslog_to_trained_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts from a new site's first run, which trains a model on its own raw lines."""
    store = train_and_run_detection(
        spark, data_dir, create_scratch_folder(spark, "first-detection")
    )
    return store.read().selectExpr(
        "source_id AS line_id",
        "event_time",
        "ip",
        "rule_ids",
        "sigma_score",
        "anomaly_score",
        "is_anomaly",
        "final_score",
        "risk_level",
    )


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_rows")
