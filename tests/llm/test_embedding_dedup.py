"""Tests for the epsilon grid order join, using an all-pairs comparison as the reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    run_duckdb_query,
    reference_connected_components,
    create_padded_df,
)
from tests.support import assert_same_rows, rows
from watchfloor.llm import queries, queries_sql
from watchfloor.llm.embedding_dedup import (
    find_candidate_block_pairs,
    choose_block_size,
    find_near_duplicate_vectors,
    compute_principal_axes,
)
from watchfloor.llm.kernels.grid_order import count_links

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_adjacency(vectors, min_cosine):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= min_cosine) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_query_matches_reference_sql_with_injected_near_duplicates(
    spark, data_dir, tmp_path
):
    table = pq.read_table(f"{data_dir}/embeddings.parquet")
    rng = np.random.default_rng(1)
    records = table.to_pylist()
    for row in records[::3]:
        source = records[rng.integers(20)]
        if source["embedding"]:
            noise = rng.normal(0, 0.04, len(source["embedding"]))
            row.update(
                embedding=list(source["embedding"] + noise), label=source["label"]
            )
    pq.write_table(
        table.from_pylist(records, table.schema), tmp_path / "embeddings.parquet"
    )
    expected = run_duckdb_query(queries_sql.LINKED_VECTORS, tmp_path, "embeddings")
    assert max(expected["n_links"].to_pylist()) > 3
    assert_same_rows(queries.embedding_dedup(spark, str(tmp_path)), expected)


def test_finds_all_links_with_small_blocks_and_skewed_vectors(spark, large_scale):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 4)) * [3, 3, 1, 0.2]
    vectors[::3] = vectors[0]
    labels = (np.arange(600) % 10 == 9).astype(int)
    adjacency = brute_force_adjacency(vectors, 0.99) & (labels[:, None] == labels)
    input_df = create_padded_df(
        spark, VECTORS_SCHEMA, zip(range(600), vectors.tolist(), labels.tolist())
    )
    actual = rows(
        find_near_duplicate_vectors(input_df, 0.99, dimensions=3, block_size=20),
        "vec_id",
    )
    assert [row["n_links"] for row in actual] == adjacency.sum(axis=1).tolist()
    assert [row["component_id"] for row in actual] == reference_connected_components(
        600, np.argwhere(adjacency)
    )


@pytest.mark.parametrize(
    "intervals", [(slice(0, 1500),) * 2, (slice(0, 700), slice(700, 1500))]
)
def test_recursive_join_counts_each_link_once(intervals):
    angles = np.sort(np.random.default_rng(3).uniform(0, 2 * math.pi, 1500))
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    copy_counts = np.arange(1500) % 3 + 1
    link_counts, _ = count_links(
        unit_vectors, unit_vectors, copy_counts, intervals, 0.999, math.sqrt(0.00201)
    )
    pair_mask = np.zeros((1500, 1500), bool)
    pair_mask[intervals] = pair_mask[intervals[::-1]] = True
    assert (
        link_counts.tolist()
        == (
            (brute_force_adjacency(unit_vectors, 0.999) & pair_mask) @ copy_counts
        ).tolist()
    )


def test_distant_blocks_are_pruned(spark):
    points_df = spark.range(1000).selectExpr(
        "0 AS space", "id AS block", "array(double(id)) AS point"
    )
    pairs = {
        (row.one, row.other)
        for row in find_candidate_block_pairs(points_df, 1, reach=1.5).collect()
    }
    assert pairs == {
        (block, min(block + offset, 999)) for block in range(1000) for offset in (0, 1)
    }


def test_first_principal_axis_captures_within_label_variance(spark):
    labels = np.arange(400) % 2
    vectors = np.random.default_rng(4).normal(size=(400, 3)) * [0.01, 0.01, 0.2]
    vectors[:, 0] += 2 * labels - 1
    input_df = create_padded_df(
        spark, "space int, embedding array<double>", zip(labels, vectors.tolist())
    )
    assert abs(compute_principal_axes(input_df, width=3, dimensions=1)[2, 0]) > 0.99


def test_block_size_grows_with_row_count_and_shrinks_with_vector_width():
    assert choose_block_size(count=0, width=64, cores=8) == 2048
    assert choose_block_size(count=10**9, width=64, cores=1000) == 32_768
    assert choose_block_size(count=10**9, width=4096, cores=1000) == 512
    assert choose_block_size(count=10, width=10**7, cores=8) == 1


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    cases = [
        ((10 + i, vector, 1), (0, 10 + i))
        for i, vector in enumerate(invalid_vectors * 2)
    ]
    cases += [
        *[((vec_id, [1.0, 1.0], None), (0, vec_id)) for vec_id in (1, 2)],
        *[((vec_id, [1.0, 1.0], 1), (4, 3)) for vec_id in (5, 5, None)],
        ((3, [1e300, 1e300], 1), (4, 3)),
        ((4, [1e-300, 1e-300], 1), (4, 3)),
        ((5, [1.0, -1.0], 1), (0, 5)),
        ((6, [1.0, 1.0, 0.0], 1), (0, 6)),
        ((7, [1.0, 1.0], 2), (0, 7)),
        ((None, [-1.0, 1.0], 1), (0, None)),
    ]
    conflicting_columns = {
        name: lit(name) for name in ("node", "digest", "space", "block", "kept")
    }
    input_df = create_padded_df(
        spark, VECTORS_SCHEMA, [row for row, _ in cases]
    ).withColumns(conflicting_columns)
    expected = [
        {
            "vec_id": row[0],
            "n_links": n_links,
            "component_id": component_id,
            "kept": component_id == row[0],
        }
        for row, (n_links, component_id) in cases
    ]
    assert_same_rows(find_near_duplicate_vectors(input_df, 0.93), expected)
    assert rows(find_near_duplicate_vectors(input_df.limit(0), 0.93)) == []
