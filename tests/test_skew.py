"""Tests for data skew handling: hot key distribution, result completeness and exact grouped counts."""

import math
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_same_rows,
    column,
    create_df,
    physical_plan,
    rows,
    run_sql,
    write_parquet_file,
)
from watchfloor.operators.diversity import (
    compute_entropy,
    score_rarity_against_baseline,
    score_row_rarity,
)
from watchfloor.operators.skew import (
    HotKeys,
    top_n_per_group,
    skew_aware_join,
    with_slice_id,
)
from watchfloor.queries import dashboard, dashboard_sql


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the keys are 0 and another third are null."""
    return spark.range(9000).selectExpr(
        "id", "decode(id % 3, 0, 0, 1, NULL, id) AS key"
    )


def test_hot_keys_include_null(facts, large_scale):
    hot_keys = HotKeys.find(facts, ["key"])
    assert {row.key for row in facts.filter(hot_keys.match()).collect()} == {0, None}


def test_skew_aware_join_distributes_hot_keys_and_matches_left_join(
    spark, facts, large_scale, configure
):
    configure({"spark.sql.adaptive.enabled": False})
    lookup_df = spark.range(6000).selectExpr("id AS key", "-id AS value")
    joined_df = skew_aware_join(facts, lookup_df, ["key"], spread_by="id")
    assert_same_rows(joined_df, facts.join(lookup_df, "key", "left"))
    max_partition_rows = (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 9000 / 5


def test_slices_are_ordered_and_balanced_for_sparse_ids(spark):
    sliced_df = with_slice_id(
        spark.range(4000).selectExpr("id * id * id AS id"), "id", "slice", slices=8
    )
    slice_ids = column(sliced_df, "slice", "id")
    assert slice_ids == sorted(slice_ids)
    assert all(250 <= slice_ids.count(slice_id) <= 750 for slice_id in range(8))


def test_top_n_per_group_applies_partial_limit_before_shuffle(facts, capsys):
    plan = physical_plan(top_n_per_group(facts, ["key"], ["id"], 100), capsys)
    assert plan.index("Exchange") < plan.index("100, Partial")


def test_entropy_compares_full_strings_and_avoids_negative_zero(spark):
    prefix = "x" * 5000
    messages_by_ip = {
        "a": [prefix + "1", prefix + "1", prefix + "2", ""],
        "b": ["same"] * 7,
        None: [None],
    }
    input_rows = [
        {"ip": ip, "message": text}
        for ip, messages in messages_by_ip.items()
        for text in messages
    ]
    actual = column(
        compute_entropy(create_df(spark, "log_records", input_rows), ["ip"], "message"),
        "entropy",
        "ip",
    )
    assert actual == [1.5, 0, 0] and all(
        math.copysign(1, entropy) == 1 for entropy in actual
    )


def test_rarity_rounds_half_up(spark):
    input_rows = [
        {"record_id": i, "message": "rare" if i < 1 else "common"} for i in range(32)
    ]
    scores_df = score_row_rarity(
        create_df(spark, "log_records", input_rows), "record_id", "message"
    )
    assert column(scores_df, "rarity", "record_id")[:2] == [0.9688, 0.0313]


def test_unseen_ips_and_usernames_get_maximum_rarity(spark):
    def create_logins_df(*pairs):
        input_rows = [
            {"record_id": i, "username": pair[0], "ip": pair[1]}
            for i, pair in enumerate(pairs)
        ]
        return create_df(spark, "log_records", input_rows)

    baseline_df = create_logins_df(
        ("kim", "a"), ("kim", "a"), ("kim", "a"), ("kim", "b"), ("kim", None)
    )
    logins_df = create_logins_df(("kim", "a"), ("kim", "b"), ("kim", "c"), ("Kim", "a"))
    scores_df = score_rarity_against_baseline(
        logins_df, baseline_df, "record_id", "username", "ip"
    )
    assert column(scores_df, "rarity", "record_id") == [0.25, 0.75, 1, 1]


def test_ip_connected_components_handle_long_chains_and_hot_usernames(
    spark, any_scale, tmp_path
):
    rng = Random(6)
    shuffled_ids = rng.sample(range(300), 300)
    chain_edges = [
        (f"chain{ip}", f"link{i + offset}")
        for i, ip in enumerate(shuffled_ids)
        for offset in (0, 1)
    ]
    star_edges = [(f"star{i}", "root") for i in range(300)]
    random_edges = [
        (str(rng.randrange(200)), str(rng.randrange(200))) for _ in range(150)
    ]
    edges = [
        *chain_edges,
        *star_edges,
        *random_edges,
        (None, "root"),
        ("alone", None),
        ("root", "star1"),
    ]
    alert_rows = [
        {"alert_id": i, "ip": ip, "username": username, "risk_level": "HIGH"}
        for i, (ip, username) in enumerate(edges)
    ]
    write_parquet_file(tmp_path / "stored_alerts.parquet", "stored_alerts", alert_rows)

    actual = rows(dashboard.linked_alert_sources(spark, str(tmp_path)))
    assert_same_rows(actual, run_sql(dashboard_sql.IP_CLUSTERS, tmp_path))
    assert {
        "ip": "chain7",
        "group_ip": "chain0",
        "group_ips": 300,
        "group_users": 301,
    } in actual
