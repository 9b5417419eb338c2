"""Tests for source mixing: target allocation, minimum-cost flow and seeded document sampling."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle, product
from random import Random

import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.corpus import (
    create_documents_df,
    keeps_clashing_columns,
    create_edge_case_df,
)
from tests.support import assert_same_rows, rows
from watchfloor.llm import queries
from watchfloor.llm.kernels.flow import (
    STEPS_PER_PASS,
    allocate_capped_targets,
    min_cost_max_flow,
)
from watchfloor.llm.mixing import plan_mix


def repetition_cost(sizes, allocated):
    """Sum token costs; each token costs the step number at which it is drawn from its pattern."""
    tokens = (
        (pattern, token)
        for pattern in sizes
        for token in range(1, allocated[pattern] + 1)
    )
    return sum(
        -(-token * STEPS_PER_PASS // sizes[pattern]) for pattern, token in tokens
    )


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    weights = dict(zip("abcd", map(Fraction, (5, 2, 1, 0))))
    targets = allocate_capped_targets(
        Fraction(80), weights, {"a": 3, "b": 30, "c": 200, "d": 7}
    )
    assert targets == {"a": 3, "b": 30, "c": 47, "d": 0}


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_max_flow_matches_brute_force_optimum(seed):
    rng = Random(seed)
    patterns = rng.sample(
        [tuple(sources) for sources in ("a", "b", "c", "ab", "bc", "ac", "abc")], 4
    )
    sizes = {pattern: rng.randint(1, 3) for pattern in patterns}
    quotas = {source: rng.randint(0, 4) for source in "abc"}

    def enumerate_allocations(source):
        source_patterns = [pattern for pattern in patterns if source in pattern]
        splits = product(range(quotas[source] + 1), repeat=len(source_patterns))
        return [
            Counter(dict(zip(source_patterns, split)))
            for split in splits
            if sum(split) <= quotas[source]
        ]

    def score_routing(routing):
        allocated = sum(routing, Counter())
        is_feasible = all(
            allocated[pattern] <= 2 * size for pattern, size in sizes.items()
        )
        return is_feasible, allocated.total(), -repetition_cost(sizes, allocated)

    flow = min_cost_max_flow(sizes, quotas, max_passes=2)
    assert all(
        Counter(flow[source]) in enumerate_allocations(source) for source in quotas
    )
    assert score_routing(map(Counter, flow.values())) == max(
        map(score_routing, product(*map(enumerate_allocations, quotas)))
    )


def test_query_samples_each_source_close_to_its_target(spark, data_dir, documents):
    actual = rows(queries.source_mix(spark, data_dir), "doc_id")
    rows_by_source = defaultdict(list)
    for document, row in zip(documents, actual, strict=True):
        assert row["size"] == len((document["text"] or "").encode().split())
        assert row["taken"] == row["copies"] * row["size"] and 0 <= row["copies"] <= 3
        rows_by_source[document["source"]].append(row)
    sorted_sources = sorted(rows_by_source, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle((5, 2, 1))))
    caps = {
        source: 3 * sum(row["size"] for row in rows_by_source[source])
        for source in sorted_sources
    }
    targets = allocate_capped_targets(
        Fraction(sum(row["size"] for row in actual)), weights, caps
    )
    for source, source_rows in rows_by_source.items():
        assert {(3 * row["source_size"], row["target"]) for row in source_rows} == {
            (caps[source], float(targets[source]))
        }
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            targets[source], rel=0.03
        )


def test_overlapping_sources_avoid_unnecessary_repetition(spark):
    docs = spark.range(12_000).selectExpr("id AS doc_id", "'' AS text")
    memberships = lit([["news"], ["news", "news"], ["science", "news"], ["spam"]])
    options = {
        "weights": {"news": 1, "science": 1},
        "sources": memberships[expr("int(doc_id % 4)")],
        "size": expr("1 + doc_id DIV 4 % 50"),
        "share": 0.5,
    }
    mix = plan_mix(docs, **options)
    quarter_size = 3000 * 51 // 2
    routes = {
        (row["source"], *row["pattern"]): row["routed"] for row in rows(mix.routes)
    }
    assert routes == {
        ("news", "news"): quarter_size,
        ("science", "news", "science"): quarter_size,
    }

    planned = rows(mix.documents, "doc_id")
    sampled_sizes = Counter()
    for row in planned:
        sampled_sizes[tuple(row["sources"])] += row["taken"]
    assert sampled_sizes == {
        ("news",): quarter_size,
        ("news", "science"): quarter_size,
        ("spam",): 0,
    }
    assert {row["copies"] for row in planned} == {0, 1}
    assert_same_rows(
        mix.apply(docs)[["doc_id"]], mix.documents.filter("copies = 1")[["doc_id"]]
    )
    assert rows(plan_mix(docs.repartition(3), **options).documents, "doc_id") == planned
    assert rows(plan_mix(docs, seed=1, **options).documents, "doc_id") != planned


def test_handles_edge_case_rows(spark):
    docs = create_edge_case_df(spark)
    mix = queries.plan_standard_mix(docs)
    weights = {row["source"]: row["weight"] for row in rows(mix.sources)}
    assert weights == {"": 5, "a": 2, "b": 1, None: 5}
    planned = rows(mix.documents)
    mixed = rows(mix.apply(docs))
    assert len(planned) == 10 and len(mixed) == sum(row["copies"] for row in planned)
    assert sum((row["doc_id"], row["source"]) == (4, "a") for row in mixed) == 2 * 3
    assert keeps_clashing_columns(mixed)
    assert (
        rows(queries.plan_standard_mix(create_documents_df(spark, [])).documents) == []
    )
