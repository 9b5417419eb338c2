"""End-to-end tests for the five-stage corpus pipeline."""

from collections import Counter
from hashlib import sha256
from itertools import cycle

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import keeps_clashing_columns, create_edge_case_df
from tests.support import rows
from watchfloor.llm import queries
from watchfloor.sources.scratch import materialize


def run_all_stages(spark, docs, data_dir):
    outputs, input_dtypes = [], docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        outputs.append(rows(docs, "doc_id"))
    return outputs


def ids_of(found):
    return Counter(row["doc_id"] for row in found)


def words_by_source(found):
    word_counts = Counter()
    for row in found:
        word_counts[row["source"]] += len(row["text"].split())
    return word_counts


def test_each_stage_transforms_previous_stage_output(spark, data_dir, documents):
    docs = queries.read(spark, data_dir, "documents")
    filtered, line_deduped, doc_deduped, mixed, encoded = run_all_stages(
        spark, docs, data_dir
    )

    assert (
        ids_of(documents)
        > ids_of(filtered)
        > ids_of(line_deduped)
        > ids_of(doc_deduped)
    )
    assert len(doc_deduped) > 0.65 * len(documents)
    assert min(len(row["text"].split()) for row in filtered) >= 50
    original_texts = {row["doc_id"]: row["text"] for row in filtered}
    shortened = [
        row for row in line_deduped if row["text"] != original_texts[row["doc_id"]]
    ]
    assert shortened and all(row["n_chars"] == len(row["text"]) for row in shortened)
    assert len({row["text"] for row in doc_deduped}) == len(doc_deduped)
    assert ids_of(mixed).keys() < ids_of(doc_deduped).keys()
    assert max(ids_of(mixed).values()) in (2, 3)
    available_words, sampled_words = map(words_by_source, (doc_deduped, mixed))
    weights = dict(zip(sorted(available_words), cycle((5, 2, 1))))
    for source, weight in weights.items():
        target = available_words.total() * weight / sum(weights.values())
        assert sampled_words[source] == pytest.approx(target, rel=0.03)
    digests = [sha256(row["text"].encode()).hexdigest() for row in mixed]
    assert [row["decoded_sha256"] for row in encoded] == digests


def test_handles_edge_case_rows(spark, data_dir):
    *stage_outputs, encoded = run_all_stages(
        spark, create_edge_case_df(spark), data_dir
    )
    assert list(map(ids_of, stage_outputs[:3])) == [
        {4: 3, 5: 1, None: 1},
        {4: 3, 5: 1},
        {4: 2, 5: 1},
    ]
    assert all(map(keeps_clashing_columns, stage_outputs))
    assert ids_of(encoded) == ids_of(stage_outputs[-1])


def test_empty_corpus_produces_empty_output(spark, data_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}").empty_table(), tmp_path / name
        )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
