"""DuckDB reference SQL for the ``anomalies`` queries that do not involve randomised training."""

from watchfloor.queries.features_sql import LINES_WITH_FEATURES
from watchfloor.queries.history_sql import enrich_with_history_sql
from watchfloor.queries.rules_sql import RULES_ONLY_ANALYSIS, ANALYSIS_COLUMNS, analyzed
from watchfloor.schemas import FEATURES

_FEATURE_NAMES = str(list(FEATURES))
_FEATURE_VALUES = (
    "[" + ", ".join(f"coalesce({name}, 0)::DOUBLE" for name in FEATURES) + "]"
)
_UNPIVOTED_FEATURES = f"""(
    SELECT event_id, event_time, unnest({_FEATURE_NAMES}) AS feature, unnest({_FEATURE_VALUES}) AS value
    FROM feature_rows)"""


def _average_path_length_sql(count_col: str) -> str:
    return f"""CASE WHEN {count_col} <= 1 THEN 0 WHEN {count_col} = 2 THEN 1
        ELSE 2 * (ln({count_col} - 1) + 0.5772156649) - 2 * ({count_col} - 1) / {count_col} END"""


def score_events_sql(events: str) -> str:
    """Build SQL that scores the ``events`` relation with the saved model."""
    return f"""(
WITH RECURSIVE vectors AS MATERIALIZED (SELECT *, {_FEATURE_VALUES} AS vector FROM {events}),
nodes AS MATERIALIZED (
    SELECT * FROM (
        SELECT tree_id, sample_size, score_offset, generate_subscripts(nodes, 1) - 1 AS place,
            unnest(nodes, recursive := true)
        FROM saved_forest) LEFT JOIN saved_scaler USING (feature)),
walks AS (
    SELECT vector, unnest((SELECT list(tree_id) FROM saved_forest)) AS tree_id,
        0 AS place, 0 AS steps
    FROM (SELECT DISTINCT vector FROM vectors)
    UNION ALL
    SELECT vector, tree_id,
        if((vector[list_position({_FEATURE_NAMES}, feature)] - feature_mean) / feature_scale <= cut,
           left_child, right_child),
        steps + 1
    FROM walks JOIN nodes USING (tree_id, place) WHERE feature IS NOT NULL),
scores AS (
    SELECT vector, any_value(score_offset) AS score_offset,
        -pow(2, -avg((steps + {_average_path_length_sql("n_rows")}) / {_average_path_length_sql("sample_size")}))
            AS raw_score
    FROM walks JOIN nodes USING (tree_id, place) WHERE feature IS NULL GROUP BY vector)
SELECT * EXCLUDE (vector),
    round(raw_score - score_offset, 4) + 0 AS anomaly_score, raw_score < score_offset AS is_anomaly
FROM vectors JOIN scores USING (vector))"""


_SCORED_EVENTS = score_events_sql(
    "(SELECT * REPLACE (timezone('UTC', event_time) AS event_time) FROM feature_rows)"
)

ANALYZED_EVENTS = analyzed(_SCORED_EVENTS)

FITTED_SCALER = f"""
SELECT feature, list_position({_FEATURE_NAMES}, feature) AS feature_no, avg(value) AS feature_mean,
    if(min(value) = max(value), 1, stddev_pop(value)) AS feature_scale
FROM {_UNPIVOTED_FEATURES}
GROUP BY feature"""

STANDARDIZED_FEATURES = f"""
SELECT event_id, {", ".join(f"max(z) FILTER (feature = '{name}') AS z_{name}" for name in FEATURES)}
FROM (
    SELECT event_id, feature, (value - feature_mean) / feature_scale AS z
    FROM {_UNPIVOTED_FEATURES} JOIN ({FITTED_SCALER}) USING (feature))
GROUP BY event_id"""

MODEL_SCORES = (
    f"SELECT event_id, raw_score, anomaly_score, is_anomaly FROM {_SCORED_EVENTS}"
)

HYBRID_ANALYSIS = f"SELECT {ANALYSIS_COLUMNS} FROM ({ANALYZED_EVENTS})"

RECALIBRATED_THRESHOLD = f"""
SELECT count(*) AS event_count, any_value(score_offset) AS saved_threshold,
    count(*) FILTER (is_anomaly) AS flagged_by_saved,
    quantile_cont(raw_score, 0.05) AS new_threshold
FROM {_SCORED_EVENTS}"""

UNEXPLAINED_ANOMALIES = f"""
SELECT event_id, event_time, hostname, ip, username, message, anomaly_score, final_score
FROM ({ANALYZED_EVENTS}) WHERE is_anomaly AND len(rule_ids) = 0"""

_ABLATED_FEATURES = ", ".join(
    f"if(feature = '{name}', feature_mean, {name}) AS {name}" for name in FEATURES
)
_ABLATED_ANOMALIES = f"""(
    SELECT event_id, anomaly_score AS own_score, feature AS main_feature, {_ABLATED_FEATURES}
    FROM {_SCORED_EVENTS} JOIN saved_scaler ON is_anomaly)"""

EXPLAINED_ANOMALIES = f"""
SELECT event_id, own_score AS anomaly_score, main_feature, reset.anomaly_score AS score_without
FROM {score_events_sql(_ABLATED_ANOMALIES)} AS reset
QUALIFY 1 = row_number() OVER (
    PARTITION BY event_id ORDER BY score_without DESC, list_position({_FEATURE_NAMES}, main_feature))"""

FEATURE_DRIFT = f"""
SELECT timezone('UTC', event_time)::DATE AS event_date, count(*) AS event_count, feature,
    avg((value - feature_mean) / feature_scale) AS mean_shift,
    stddev_pop(value / feature_scale) AS spread_ratio
FROM {_UNPIVOTED_FEATURES} JOIN saved_scaler USING (feature)
GROUP BY ALL"""

MODEL_IMPACT = f"""
SELECT plain.risk_level AS risk_without, hybrid.risk_level AS risk_with, count(*) AS event_count,
    count(*) FILTER (hybrid.is_anomaly) AS anomaly_count, avg(hybrid.final_score) AS avg_final_score
FROM ({RULES_ONLY_ANALYSIS}) plain JOIN ({HYBRID_ANALYSIS}) hybrid USING (event_id)
GROUP BY ALL"""

ALERTS_FROM_LINES = f"""
SELECT line_id, event_time, ip, username, message, brute_force_store_count, total_events_seen,
    mitre_tags, anomaly_score, final_score, risk_level, alert
FROM ({enrich_with_history_sql(f"({analyzed(score_events_sql(f'({LINES_WITH_FEATURES})'))})", "line_id")})"""
