"""Tests for the string kernel and the language identification model."""

import math
import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    keeps_clashing_columns,
    create_edge_case_df,
    random_text,
    create_padded_df,
)
from tests.support import column, rows
from watchfloor.llm import queries
from watchfloor.llm.kernels import spectra
from watchfloor.llm.kernels.spectra import NgramIndex, Landmarks, ngram_spectrum
from watchfloor.llm.language import train_language_model


def reference_kernel(left, right):
    left_ngrams, right_ngrams = (
        {padded[start : start + n] for n in range(1, 5) for start in range(len(padded))}
        for padded in (f" {left.lower()} ", f" {right.lower()} ")
    )
    return len(left_ngrams & right_ngrams) / math.sqrt(
        len(left_ngrams) * len(right_ngrams)
    )


def test_kernel_counts_shared_ngrams_and_folded_weights_are_equivalent():
    texts = ["banana", "Bandana band", "ananas", "日本語 🙂", "x", "unrelated words"]
    text_spectra = [ngram_spectrum(text, 4) for text in texts]
    landmarks = Landmarks(text_spectra[:4])
    index = NgramIndex(landmarks.grams)
    kernel = landmarks.kernel(text_spectra, index)
    expected = [
        [reference_kernel(text, landmark) for landmark in texts[:4]] for text in texts
    ]
    assert kernel == pytest.approx(np.array(expected))
    coefficients = np.random.default_rng(0).normal(size=(4, 3))
    presence, ngram_indices = index.presence(text_spectra)
    assert presence @ landmarks.folded(coefficients)[ngram_indices] == pytest.approx(
        kernel @ coefficients
    )


@pytest.mark.parametrize("step", [1, 2, 7])
def test_chunking_long_text_preserves_all_ngrams(monkeypatch, step):
    text = random_text(Random(9), 30)
    expected = ngram_spectrum(text, 4).tolist()
    monkeypatch.setattr(spectra, "CHARACTERS_PER_STEP", step)
    assert ngram_spectrum(text, 4).tolist() == expected


def test_classifies_held_out_documents_without_label_leakage(
    spark, data_dir, documents, tmp_path
):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    masked_lang = when(is_held_out, "leaked").otherwise(col("lang"))
    docs = queries.read(spark, data_dir, "documents").withColumn("lang", masked_lang)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    matches = []
    for document, row in zip(
        documents, rows(queries.language_id(spark, str(tmp_path)), "doc_id")
    ):
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert row["lang_pred"] != "leaked" and 0 <= row["score"] <= 1
        if row["held_out"] and document["lang"] and document["text"]:
            matches.append(row["lang_pred"] == document["lang"])
    assert sum(matches) >= 0.97 * len(matches) > 0


def test_detects_rare_language_at_end_of_long_text(spark):
    rng = Random(10)
    alphabets = [("common", "abcdef")] * 400 + [("rare", "uvwxyz")] * 3
    training_rows = [
        (doc_id, random_text(rng, 40, entry[1]), entry[0])
        for doc_id, entry in enumerate(alphabets)
    ]
    docs = create_padded_df(spark, DOCUMENTS_SCHEMA, training_rows)
    model = train_language_model(docs, sample_per_language=20, landmarks=8)
    texts = [
        random_text(rng, 9, "ABCDEF"),
        "1 " * 200_000 + random_text(rng, 9, "uvwxyz"),
        "12 + 3",
    ]
    actual = column(
        model.predict(create_documents_df(spark, texts)), "lang_pred", "doc_id"
    )
    assert actual == ["common", "rare", "und"]


def test_handles_edge_case_rows(spark):
    docs = create_edge_case_df(spark)
    model = train_language_model(docs)
    assert model.languages == ("de", "en", "ja")
    actual = rows(model.predict(docs))
    assert len(actual) == 10 and keeps_clashing_columns(actual)
    for row in actual:
        if not (row["text"] or "").strip():
            assert (row["lang_pred"], row["score"]) == ("und", 0)
        elif row["lang"]:
            assert row["lang_pred"] == row["lang"]
    empty_model = train_language_model(create_documents_df(spark, []))
    assert set(column(empty_model.predict(docs), "lang_pred", "doc_id")) == {"und"}
    assert rows(model.predict(create_documents_df(spark, []))) == []
