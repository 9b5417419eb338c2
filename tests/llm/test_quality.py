"""Tests for quality signals, exact binomial tests and cutoff calibration."""

import math
import re
from collections import Counter
from fractions import Fraction
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    keeps_clashing_columns,
    create_edge_case_df,
    random_text,
    create_padded_df,
)
from tests.support import rows
from watchfloor.llm import queries
from watchfloor.llm.kernels.binomial import binomial_cdf, clopper_pearson_upper_bound
from watchfloor.llm.quality import calibrate

LABELS_SCHEMA = "doc_id long, quality int"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_signals(text):
    words = WORD_PATTERN.findall(text or "")
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = list(filter(WORD_PATTERN.search, (text or "").split("\n")))
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def create_labelled_docs(spark, groups):
    """Create 100-word documents and labels from (language, quality, count, min symbols, max symbols)."""
    rng = Random(4)
    records = [
        (random_text(rng, 100) + "#" * rng.randint(*symbol_range), language, quality)
        for language, quality, count, *symbol_range in groups
        for _ in range(count)
    ]
    docs_df = create_padded_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, *row[:2]) for doc_id, row in enumerate(records)],
    )
    return docs_df, create_padded_df(
        spark, LABELS_SCHEMA, [(doc_id, row[2]) for doc_id, row in enumerate(records)]
    )


@pytest.mark.parametrize(
    ("events", "trials"), [(0, 0), (0, 59), (3, 200), (40, 200), (9, 9)]
)
def test_binomial_cdf_matches_exact_sum(events, trials):
    rate = Fraction(1, 20)
    terms = (
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )
    assert binomial_cdf(events, trials, 0.05) == pytest.approx(
        float(sum(terms)), rel=1e-9
    )


def test_upper_bound_matches_closed_form_and_scales_to_billion_trials():
    assert clopper_pearson_upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05**0.01)
    assert 0.01 < clopper_pearson_upper_bound(10**7, 10**9, 0.05) < 0.01001


def test_quality_rules_query_matches_reference_signals_and_labels(
    spark, data_dir, documents
):
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pydict()
    quality_by_id = dict(zip(labels["doc_id"], labels["quality"]))
    confusion_matrix = Counter()
    for document, row in zip(
        documents, rows(queries.quality_rules(spark, data_dir), "doc_id")
    ):
        assert reference_signals(document["text"]).items() <= row.items()
        assert row["kept"] == (not row["base_failed"] and not row["failed_rules"])
        if document["lang"] == "en" and not row["base_failed"]:
            confusion_matrix[quality_by_id.get(row["doc_id"]), row["kept"]] += 1
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]


def test_signals_match_reference_on_random_texts(spark):
    rng = Random(5)
    alphabet = ["a", "b", "é", "🙂", "#", " ", " ", "\n", "\t", "\x0b", "\xa0", "\x1c"]
    docs_df = create_documents_df(
        spark, ["".join(rng.choices(alphabet, k=size * 3)) for size in range(150)]
    )
    for row in rows(
        calibrate(docs_df, create_padded_df(spark, LABELS_SCHEMA, [])).judge(docs_df)
    ):
        assert reference_signals(row["text"]).items() <= row.items()


def test_per_stratum_cutoffs_satisfy_false_rejection_bound(spark, any_scale):
    docs_df, labels_df = create_labelled_docs(
        spark,
        [
            *[("apart", 1, 150, 0, 2), ("apart", 0, 30, 40, 60)],
            *[("mixed", 1, 300, 0, 50), ("mixed", 0, 600, 20, 80)],
            *[("few", 1, 70, 0, 2), ("few", 0, 30, 40, 60)],
            ("unlabelled", None, 10, 40, 60),
        ],
    )
    rules = calibrate(docs_df, labels_df)
    separable, small_sample, overlapping = rows(rules.cutoffs, "stratum")
    assert (separable["n_good_rejected"], separable["n_bad_rejected"]) == (0, 30)
    assert 0.02 < separable["cutoffs"]["symbols"] < 0.4
    # 70 good documents reach significance for one stratum, but not after correcting for three.
    assert (
        binomial_cdf(0, 70, 0.05) < 0.05
        and small_sample["level"] == small_sample["safe_level"] == 0
    )
    # A cutoff of 0.2 would minimize misclassifications, but would reject most good documents.
    assert (
        overlapping["cutoffs"]["symbols"] > 0.45 and overlapping["n_bad_rejected"] > 200
    )
    assert all(
        row["false_rejection_bound"] <= 0.05
        for row in (separable, small_sample, overlapping)
    )
    rejected_counts = Counter(
        row["lang"] for row in rows(rules.judge(docs_df)) if not row["kept"]
    )
    assert rejected_counts == {
        "apart": 30,
        "mixed": overlapping["n_good_rejected"] + overlapping["n_bad_rejected"],
    }


def test_handles_edge_case_rows(spark):
    docs_df = create_edge_case_df(spark)
    labels_df = create_padded_df(
        spark,
        LABELS_SCHEMA,
        [(4, 1), (4, 0), (4, 1), (None, 1), (5, None), (1, 0), (99, 1)],
    )
    rules = calibrate(docs_df, labels_df)
    assert [(row["n_good"], row["n_bad"]) for row in rows(rules.cutoffs)] == [
        (1, 0),
        (1, 0),
    ]
    actual = rows(rules.judge(docs_df))
    assert all(reference_signals(row["text"]).items() <= row.items() for row in actual)
    assert Counter(row["doc_id"] for row in actual if row["kept"]) == {
        4: 3,
        5: 1,
        None: 1,
    }
    assert keeps_clashing_columns(actual)
    assert rows(calibrate(docs_df.limit(0), labels_df).judge(docs_df.limit(0))) == []
