"""Tests for rule evaluation and score fusion."""

from dataclasses import asdict

import pytest
from pyspark.sql.functions import array, lit

from tests.support import column, create_df, rows
from watchfloor.functions import scores
from watchfloor.operators.analysis import analyze
from watchfloor.operators.rules import Rule, count_hits_by_rule
from watchfloor.plans.detection import analyze_events


def create_events_df(spark, input_rows):
    return create_df(
        spark,
        "feature_rows",
        [{"event_id": i, **row} for i, row in enumerate(input_rows)],
    )


def test_each_rule_fires_at_its_threshold(spark):
    cases = [
        ({}, []),
        ({"tags": ["brute_force"], "attempts_5min": 4}, []),
        ({"tags": ["BRUTE_FORCE", None], "attempts_5min": 5}, []),
        ({"tags": ["brute_force", "brute_force"], "attempts_5min": 5}, ["SIGMA-001"]),
        ({"tags": ["privilege_esc"]}, ["SIGMA-002"]),
        ({"tags": ["login_success"], "is_night": 0}, []),
        ({"tags": ["login_success"], "is_night": 1}, ["SIGMA-003"]),
        ({"distinct_users_5min": 2, "severity": 3}, []),
        ({"distinct_users_5min": 3, "severity": 2}, ["SIGMA-004", "SIGMA-005"]),
    ]
    analyzed_df = analyze(create_events_df(spark, [event for event, _ in cases]))
    assert column(analyzed_df, "rule_ids", "event_id") == [
        expected for _, expected in cases
    ]


def test_highest_severity_rule_sets_score_without_saved_model(spark, tmp_path):
    event = {
        "tags": ["brute_force", "login_success"],
        "attempts_5min": 12,
        "is_night": 1,
    }
    (result,) = rows(analyze_events(create_events_df(spark, [event]), str(tmp_path)))
    assert result["mitre_tags"] == ["T1110", "T1078"]
    assert (result["sigma_score"], result["ml_score"], result["final_score"]) == (
        0.75,
        0.5,
        0.65,
    )
    assert (result["risk_level"], result["alert"], result["is_anomaly"]) == (
        "HIGH",
        True,
        False,
    )
    assert event.items() <= result.items() and result["analyzed_at"]


def test_risk_thresholds_are_inclusive_and_ml_score_is_clipped(spark):
    final_scores = [0.1999, 0.2, 0.3999, 0.4, 0.6, 0.7999, 0.8]
    risk_levels = array(*[scores.risk_level(lit(score)) for score in final_scores])
    ml_scores = array(*[scores.ml_score(lit(score)) for score in (-0.7, -0.1, 0.6)])
    assert spark.range(1).select(risk_levels, ml_scores).first() == (
        ["INFO", "LOW", "LOW", "MEDIUM", "HIGH", "HIGH", "CRITICAL"],
        [1.0, 0.6, 0.0],
    )


def test_invalid_site_rules_never_fire(spark):
    site_rules = [
        Rule("always", "", "high", None),
        Rule("sound", "", None, None, "logout", "severity", ">=", 6.0),
        Rule("unknown tag", "", "HIGH", None, "beacon"),
        Rule("unknown feature", "", "HIGH", None, None, "event_id", ">=", 0.0),
        Rule("unknown comparison", "", "HIGH", None, None, "severity", "=>", 0.0),
        Rule("no comparison", "", "HIGH", None, None, "severity", None, 0.0),
        Rule("no threshold", "", "HIGH", None, None, "severity", ">="),
        Rule("not a number", "", "HIGH", None, None, "severity", "<=", float("nan")),
    ]
    events_df = create_events_df(
        spark, [{}, {"tags": ["logout", "logout", None], "severity": 6}]
    )
    analyzed_df = analyze_events(
        events_df, None, create_df(spark, "site_rules", map(asdict, site_rules))
    )
    assert column(analyzed_df, "rule_ids", "event_id") == [
        ["always"],
        ["always", "sound"],
    ]
    assert column(analyzed_df, "final_score", "event_id") == [0.35, 0.35]


@pytest.mark.parametrize(
    ("condition", "fired"),
    [
        ("username LIKE 'svc%'", [True, False]),
        ("nonesuch = 1", [False] * 2),
        ("(", [False] * 2),
    ],
)
def test_rule_defined_in_code_accepts_arbitrary_sql_condition(spark, condition, fired):
    rule = Rule("own", "Service account", "HIGH", "T1078", condition=condition)
    analyzed_df = analyze(
        create_events_df(spark, [{"username": "svc-backup"}, {}]), rules=[rule]
    )
    assert column(analyzed_df, "alert", "event_id") == fired


@pytest.mark.parametrize("count", [1, 201, 3000])
def test_site_rules_are_evaluated_per_row_for_any_rule_count(spark, count):
    severity_rule = Rule("grave", "", "LOW", None, None, "severity", "<=", 4.0)
    filler_rules = [
        Rule(f"idle {i}", "", "HIGH", None, "beacon") for i in range(count - 1)
    ]
    events_df = spark.sql("VALUES (1, 4), (1, 5), (NULL, 3)").toDF(
        "event_id", "severity"
    )
    analyzed_df = analyze_events(
        events_df,
        None,
        create_df(spark, "site_rules", map(asdict, [severity_rule, *filler_rules])),
    )
    assert column(analyzed_df, "rule_ids", "severity") == [["grave"], ["grave"], []]


def test_rule_with_runtime_error_does_not_fire_or_affect_other_rules(spark):
    conditions = {
        "cast": "int(username) > 0",
        "constant": "1 / 0 > 0",
        "ratio": "12 / users > 3",
        "same ratio": "12 / users > 3",
        "sound": "users >= 0",
    }
    rules = [
        Rule(rule_id, "", "HIGH", None, condition=expr)
        for rule_id, expr in conditions.items()
    ]
    events_df = spark.range(2).selectExpr(
        "id AS users", "if(id = 0, 'kim', '7') AS username"
    )
    rule_ids = column(
        analyze(events_df, rules=rules).filter("alert"), "rule_ids", "users"
    )
    assert rule_ids == [["sound"], ["cast", "ratio", "same ratio", "sound"]]


def test_rules_without_hits_are_counted_as_zero(spark):
    counts = rows(count_hits_by_rule(create_events_df(spark, [])))
    assert [(row["hits"], row["sole_hits"], row["ip_count"]) for row in counts] == [
        (0, 0, 0)
    ] * 5
