"""Tests for anomaly model training, persistence and scoring."""

from dataclasses import replace
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests import naive, samples
from tests.support import assert_same_rows, column, create_df, rows, run_sql
from watchfloor.model.scaler import fit_scaler
from watchfloor.model.scoring import with_anomaly_scores
from watchfloor.model.training import ForestSettings, train_model
from watchfloor.operators.quantiles import exact_percentile
from watchfloor.plans.training import score_held_out_day, train_and_save
from watchfloor.queries import anomalies, anomalies_sql, features_sql, rules_sql
from watchfloor.schemas import FEATURES
from watchfloor.stores.models import load_model, save_model, save_scaler


@pytest.fixture(scope="module")
def events(spark):
    return create_df(spark, "feature_rows", samples.feature_rows())


@pytest.fixture(scope="module")
def model(events):
    return train_model(events, "event_id")


def to_feature_matrix(pdf: pd.DataFrame) -> np.ndarray:
    return pdf[list(FEATURES)].fillna(0).to_numpy(float)


def to_sorted_pandas(table, id_column="event_id") -> pd.DataFrame:
    return pd.DataFrame(rows(table, id_column))


def assert_rank_correlated(actual, expected):
    assert (
        np.corrcoef(pd.Series(actual).rank(), pd.Series(expected).rank())[0, 1] >= 0.9
    )


def test_scaler_treats_null_as_zero_and_uses_unit_scale_for_constants(events):
    values = to_feature_matrix(pd.DataFrame(samples.feature_rows()))
    scaler, count = fit_scaler(events)
    assert count == len(values)
    assert scaler.means == pytest.approx(values.mean(axis=0))
    assert scaler.scales == pytest.approx([std or 1 for std in values.std(axis=0)])


def test_each_tree_is_fit_on_full_subsample(model):
    assert model.trees.num_rows == 100
    for tree in model.trees.to_pylist():
        leaf_sizes = [
            node["n_rows"] for node in tree["nodes"] if node["feature"] is None
        ]
        assert sum(leaf_sizes) == tree["sample_size"] == 256 and min(leaf_sizes) > 0
        assert "privilege_flag" not in {node["feature"] for node in tree["nodes"]}


def test_training_does_not_depend_on_partitioning(events, model):
    retrained = train_model(events.repartition(5, "hour_of_day"), "event_id")
    assert_same_rows(
        with_anomaly_scores(events, retrained), with_anomaly_scores(events, model)
    )


def test_flags_unseen_outlier_with_low_false_positive_rate(spark, model):
    normal_rows = samples.feature_rows(seed=99)
    extremes = {"attempts_5min": 900, "distinct_users_5min": 300, "brute_force_flag": 1}
    unseen_df = create_df(
        spark, "feature_rows", [normal_rows[0] | extremes, *normal_rows[1:]]
    )
    outlier_flag, *normal_flags = column(
        with_anomaly_scores(unseen_df, model), "is_anomaly", "event_id"
    )
    assert outlier_flag and np.mean(normal_flags) < 0.1


def test_latest_saved_model_round_trips_with_identical_scores(
    spark, events, model, tmp_path
):
    save_model(spark, replace(model, threshold=0.0), str(tmp_path))
    save_model(spark, model, str(tmp_path))
    scored_df = with_anomaly_scores(events, load_model(spark, str(tmp_path)))
    assert rows(scored_df, "event_id") == rows(
        with_anomaly_scores(events, model), "event_id"
    )


def test_load_model_returns_none_when_only_scaler_is_saved(spark, model, tmp_path):
    save_scaler(spark, model.scaler, str(tmp_path))
    assert load_model(spark, str(tmp_path)) is None


@pytest.mark.parametrize("count", [0, 1, 300])
def test_identical_events_are_never_anomalies(spark, tmp_path, count):
    identical_df = create_df(
        spark, "feature_rows", [{"event_id": i} for i in range(count)]
    )
    scored_df = with_anomaly_scores(
        identical_df, train_and_save(identical_df, str(tmp_path))
    )
    assert column(scored_df, "is_anomaly", "event_id") == [False] * count


def test_settings_reject_forest_exceeding_node_limit():
    with pytest.raises(ValueError, match="nodes"):
        ForestSettings(trees=10_000, sample_size=4096)


def test_held_out_day_does_not_leak_into_training(spark, model, tmp_path):
    outlier = {
        "event_id": -1,
        "event_time": samples.START_TIME + timedelta(days=9),
        "severity": 10**6,
    }
    events_df = create_df(spark, "feature_rows", [outlier, *samples.feature_rows()])
    scored_df = score_held_out_day(events_df, str(tmp_path))
    assert_same_rows(
        scored_df,
        with_anomaly_scores(create_df(spark, "feature_rows", [outlier]), model),
    )


def test_held_out_scoring_is_empty_for_single_day_input(spark, tmp_path):
    times = [samples.START_TIME + timedelta(minutes=minutes) for minutes in (-1410, 29)]
    input_rows = [{"event_id": i, "event_time": time} for i, time in enumerate(times)]
    assert score_held_out_day(
        create_df(spark, "feature_rows", input_rows), str(tmp_path)
    ).isEmpty()


@pytest.mark.parametrize("fraction", [0.0, 0.05, 0.5, 0.987, 1.0])
def test_percentiles_are_exact_with_ties_and_few_bins(spark, fraction):
    rng = np.random.default_rng(1)
    values = -rng.random(200).round(2)
    counts = rng.choice([1, 1, 1, 40], 200)
    counts_df = spark.createDataFrame(pd.DataFrame({"value": values, "times": counts}))
    expected = np.quantile(np.repeat(values, counts), fraction)
    assert exact_percentile(counts_df, fraction, -1.0, 0.0, bins=6) == pytest.approx(
        expected
    )


def test_trained_scores_match_reference_isolation_forest(spark, any_tables):
    values = to_feature_matrix(
        to_sorted_pandas(run_sql("FROM feature_rows", any_tables))
    )
    actual = to_sorted_pandas(anomalies.train_anomaly_model(spark, any_tables))
    expected = naive.isolation_scores(values, values)
    assert np.abs(actual.raw_score - expected).mean() <= 0.03
    assert_rank_correlated(actual.raw_score, expected)
    assert actual.threshold.unique() == pytest.approx(
        [np.quantile(actual.raw_score, 0.05)]
    )
    assert actual.is_anomaly.equals(actual.raw_score < actual.threshold)


def test_latest_day_is_scored_by_model_trained_on_earlier_days(spark, any_tables):
    pdf = to_sorted_pandas(run_sql("FROM feature_rows", any_tables))
    is_latest = pdf.event_time.dt.date == pdf.event_time.max().date()
    expected = naive.isolation_scores(
        to_feature_matrix(pdf[~is_latest]), to_feature_matrix(pdf)
    )
    actual = to_sorted_pandas(anomalies.score_latest_day(spark, any_tables))
    assert list(actual.event_id) == list(pdf.event_id[is_latest])
    assert np.abs(actual.raw_score - expected[is_latest]).mean() <= 0.03
    assert abs(actual.threshold[0] - np.quantile(expected[~is_latest], 0.05)) <= 0.04


@pytest.mark.parametrize(
    ("query", "relation", "id_column"),
    [
        (anomalies.hybrid_scores_fresh_model, "feature_rows", "event_id"),
        (
            anomalies.syslog_to_trained_alerts,
            f"({features_sql.LINES_WITH_FEATURES})",
            "line_id",
        ),
    ],
    ids=["sensor events", "raw lines"],
)
def test_final_score_combines_newly_trained_model_and_rules(
    spark, data_dir, query, relation, id_column
):
    rule_results = run_sql(
        rules_sql.analyzed(rules_sql.default_scores_sql(relation)), data_dir
    )
    pdf = to_sorted_pandas(rule_results, id_column)
    actual = to_sorted_pandas(query(spark, data_dir), id_column)
    assert list(actual.rule_ids) == list(pdf.rule_ids)
    assert actual.is_anomaly.sum() <= 0.05 * len(actual) + 1
    assert_rank_correlated(
        actual.anomaly_score,
        naive.isolation_scores(to_feature_matrix(pdf), to_feature_matrix(pdf)),
    )
    expected_scores = 0.6 * pdf.sigma_score + 0.4 * (0.5 - actual.anomaly_score).clip(
        0, 1
    )
    assert list(actual.final_score) == pytest.approx(list(expected_scores.round(4)))


def test_daily_thresholds_approximate_fifth_percentile(spark, any_tables):
    scored_pdf = to_sorted_pandas(run_sql(anomalies_sql.ANALYZED_EVENTS, any_tables))
    actual = rows(anomalies.anomaly_threshold_approx(spark, any_tables), "event_date")
    for row, (date, day_pdf) in zip(
        actual, scored_pdf.groupby(scored_pdf.event_time.dt.date), strict=True
    ):
        assert (row["event_date"], row["event_count"]) == (date, len(day_pdf))
        assert row["flagged_by_saved"] == day_pdf.is_anomaly.sum()
        assert (day_pdf.raw_score < row["threshold"] - 1e-9).sum() <= 0.051 * len(
            day_pdf
        ) + 1
        assert (day_pdf.raw_score <= row["threshold"] + 1e-9).sum() >= 0.049 * len(
            day_pdf
        ) - 1


def test_documents_contain_event_and_analysis(spark, any_tables):
    documents_df = anomalies.analysis_documents(spark, any_tables)
    analysis_df = documents_df.select(
        "event_id", "sigma_alerts", "ml_result.*", "scores.*", "alert"
    )
    assert_same_rows(analysis_df, run_sql(anomalies_sql.HYBRID_ANALYSIS, any_tables))
    events_df = documents_df.select("event_id", "log.*")
    assert_same_rows(events_df, run_sql("FROM feature_rows", any_tables))
