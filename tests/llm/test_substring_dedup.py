"""Tests for paragraph, line and clause deduplication."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    keeps_clashing_columns,
    create_edge_case_df,
    edge_case_rows,
    random_text,
)
from tests.support import column, rows
from watchfloor.llm import queries
from watchfloor.llm.substring_dedup import (
    CLAUSE_PATTERN,
    LINE_PATTERN,
    PARAGRAPH_PATTERN,
    remove_repeated_passages,
)


def remove_spans(text, spans):
    for span in reversed(spans):
        text = text[: span["start"]] + text[span["end"] :]
    return text


@pytest.mark.parametrize("unit", [PARAGRAPH_PATTERN, LINE_PATTERN, CLAUSE_PATTERN])
@settings(database=None, deadline=None)
@given(st.text("a.,! \n\té", max_size=30))
def test_unit_patterns_split_text_losslessly(unit, text):
    segments = unit.findall(text)
    assert "".join(segments) == text and all(segments)


def test_line_dedup_matches_sequential_reference(spark):
    rng = Random(2)
    templates = ["{}\n", "{}!\n", "  {} \r\n", "É{}\n", "é {}\n"]
    texts = [
        [
            rng.choice(templates).format(rng.randrange(90))
            for _ in range(rng.randrange(9))
        ]
        for _ in range(80)
    ]
    seen, expected = set(), []
    for lines in texts:
        expected.append("")
        for line in lines:
            normalized = "".join(filter(str.isalnum, line.lower()))
            expected[-1] += "" if normalized in seen else line
            seen.add(normalized)
    result_df = remove_repeated_passages(
        create_documents_df(spark, map("".join, texts))
    )
    assert column(result_df, "text", "doc_id") == expected


def test_paragraph_dedup_ignores_line_wrapping_and_uses_code_point_offsets(spark):
    texts = ["One two\nthree.\n\nOwn.", "🙂 new\n\nONE TWO THREE\n \nrest\nOwn."]
    _, second_doc = rows(
        remove_repeated_passages(
            create_documents_df(spark, texts), [PARAGRAPH_PATTERN]
        ),
        "doc_id",
    )
    assert second_doc["removed_spans"] == [{"start": 7, "end": 23}]
    assert (second_doc["text"], second_doc["n_removed_chars"]) == (
        "🙂 new\n\nrest\nOwn.",
        16,
    )


def test_removes_inline_duplicates_and_keeps_repeats_below_min_words(spark):
    rng = Random(3)
    clauses = [f"{random_text(rng, 9)}, " for _ in range(7)]
    texts = [
        f"{random_text(rng, 30)} {''.join(clauses)}{random_text(rng, 30)}\nHome"
        for _ in range(3)
    ]
    result_df = remove_repeated_passages(
        create_documents_df(spark, texts), [LINE_PATTERN, CLAUSE_PATTERN], min_words=20
    )
    deduplicated_texts = [text.replace("".join(clauses[1:]), "") for text in texts[1:]]
    assert column(result_df, "text", "doc_id") == [texts[0], *deduplicated_texts]


def test_substring_dedup_query_removes_reported_spans_and_empties_duplicates(
    spark, data_dir, documents
):
    seen, duplicate_count = set(), 0
    for document, row in zip(
        documents, rows(queries.substring_dedup(spark, data_dir), "doc_id")
    ):
        text = document["text"]
        assert row["text"] == remove_spans(text, row["removed_spans"])
        if text in seen and len((text or "").split()) > 50:
            duplicate_count += 1
            assert row["text"] == ""
        seen.add(text)
    assert duplicate_count


def test_handles_edge_case_rows(spark):
    actual = rows(
        remove_repeated_passages(
            create_edge_case_df(spark), [LINE_PATTERN, CLAUSE_PATTERN]
        )
    )
    expected = [
        (doc_id, "" if doc_id is None and text else text)
        for doc_id, text, *_ in edge_case_rows()
    ]
    assert sorted(((row["doc_id"], row["text"]) for row in actual), key=repr) == sorted(
        expected, key=repr
    )
    assert keeps_clashing_columns(actual)
    assert rows(remove_repeated_passages(create_documents_df(spark, []))) == []
