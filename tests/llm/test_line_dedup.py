"""Tests for sliding-window line deduplication."""

from random import Random

import pytest

from tests.llm.corpus import (
    create_documents_df,
    keeps_clashing_columns,
    create_edge_case_df,
    edge_case_rows,
    run_duckdb_query,
)
from tests.support import assert_same_rows, column, physical_plan, rows
from watchfloor.llm import queries, queries_sql
from watchfloor.llm.line_dedup import remove_repeated_lines


def reference_line_dedup(texts, window_size):
    seen = set()
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for window_indices in zip(
            *(nonblank_indices[offset:] for offset in range(window_size))
        ):
            window_lines = tuple(lines[i].strip() for i in window_indices)
            if window_lines in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window_lines)
        yield "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_duckdb_query(queries_sql.DEDUPLICATED_LINES, data_dir, "documents")
    assert sum(expected["n_removed_lines"].to_pylist()) > 0
    assert_same_rows(queries.line_dedup(spark, data_dir), expected)


@pytest.mark.parametrize("window", [1, 3])
def test_random_texts_match_sequential_reference(spark, window):
    rng = Random(window)
    lines = [*"abcdefg", " a\t", "b\r", "", "  ", "A"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(120)]
    cleaned_df = remove_repeated_lines(create_documents_df(spark, texts), window)
    assert column(cleaned_df, "text", "doc_id") == list(
        reference_line_dedup(texts, window)
    )


def test_overlapping_windows_merge_into_ranges(spark):
    texts = ["a\nb\nc\nd", "x\na\n\nb\nc\nd\ny\nb\nc\nd", "a\nb", "z\nz\nz\nz\nz"]
    actual = rows(remove_repeated_lines(create_documents_df(spark, texts)), "doc_id")
    assert [row["text"] for row in actual] == ["a\nb\nc\nd", "x\ny", "a\nb", "z"]
    assert actual[1]["removed_lines"] == [
        {"start": 1, "end": 6},
        {"start": 7, "end": 10},
    ]


def test_handles_edge_case_rows(spark):
    actual = rows(remove_repeated_lines(create_edge_case_df(spark)))
    expected = [
        (doc_id, "" if doc_id is None and text else text)
        for doc_id, text, *_ in edge_case_rows()
    ]
    assert sorted(((row["doc_id"], row["text"]) for row in actual), key=repr) == sorted(
        expected, key=repr
    )
    assert keeps_clashing_columns(actual)
    assert rows(remove_repeated_lines(create_documents_df(spark, []))) == []


def test_plan_uses_partial_aggregation_and_no_python_udfs(spark, data_dir, capsys):
    plan = physical_plan(queries.line_dedup(spark, data_dir), capsys)
    assert "partial_min" in plan
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Window"))
