"""Language identification using kernel ridge regression with a string kernel.

The kernel is the blended-spectrum presence kernel of Ionescu, Popescu and Cahill, "Can characters
reveal your native language?", 2014. A one-vs-rest regression is fitted for each language and
restricted to the span of a few landmark texts (Williams and Seeger, "Using the Nyström method to
speed up kernel machines", 2001). Prediction is one matrix multiplication per batch, with no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from watchfloor.functions.columns import with_pushdown_barrier
from watchfloor.llm.documents import pack_columns, sanitize_text, unpack_columns
from watchfloor.llm.kernels.spectra import NgramIndex, Landmarks, ngram_spectrum
from watchfloor.sources.scratch import materialize

UNDETERMINED = "und"
# The model is shipped to every task and holds one weight per language and hashed n-gram.
MAX_LANGUAGES = 256
TEXTS_PER_BATCH = 32
TRAINING_TASKS = 12


@dataclass(frozen=True)
class LanguageModel:
    """A classifier over ``languages``, with a row of ``weights`` per landmark n-gram in ``grams``.

    A text's scores are its kernel values times the regression coefficients. The kernel is itself a
    product of presence matrices, so the landmark side is precomputed into the weights.
    """

    languages: Sequence[str]
    longest: int
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its ``score`` in [0, 1], based only on each row's full ``text``.

        Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model
        has no languages. Ties go to the first language in code point order. Rows are scored
        independently, so ids and duplicates have no effect. Other columns are preserved unless
        they share a name with an output column.
        """
        languages = self.languages
        max_ngram_length = self.longest
        ngrams = self.grams
        weights = self.weights

        @arrow_udf("struct<language: string, score: double>")
        def identify_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index = NgramIndex(ngrams)
            labels = pa.array([*languages, UNDETERMINED])
            for texts in batches:
                label_ids, scores = _predict_languages(
                    texts, max_ngram_length, index, weights
                )
                yield pa.StructArray.from_arrays(
                    [labels.take(label_ids), scores], ["language", "score"]
                )

        scored_df = pack_columns(
            docs, best=with_pushdown_barrier(identify_language(sanitize_text("text")))
        )
        return unpack_columns(
            scored_df, lang_pred=col("best.language"), score=F.round("best.score", 4)
        )


def train_language_model(
    docs: DataFrame,
    sample_per_language: int = 1000,
    landmarks: int = 256,
    max_ngram_length: int = 4,
    reg_param: float = 0.01,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` n-grams of length 1 to ``max_ngram_length``.

    Training uses at most ``sample_per_language`` full documents per language, hash-sampled from the
    whole input. About ``landmarks`` of them become landmarks, split evenly across languages with at
    least one each. Rows with a null language or no letters are ignored, and duplicate rows count
    once. If no usable rows remain, the model has no languages.
    """
    candidates_df = _sample_candidates(
        docs, sample_per_language, max_ngram_length, seed
    )
    draws_by_language = defaultdict(list)
    for language, draw in sorted(candidates_df.select("lang", "draw").collect()):
        draws_by_language[language].append(draw)
    if not draws_by_language:
        return LanguageModel(
            (), max_ngram_length, np.empty(0, np.int32), np.empty((0, 0))
        )

    def limit_per_language(count: int) -> DataFrame:
        thresholds = {
            language: draws[:count][-1] for language, draws in draws_by_language.items()
        }
        return candidates_df.filter(col("draw") <= _lookup_by_language(thresholds))

    languages = tuple(draws_by_language)
    landmarks_per_language = min(
        sample_per_language, max(1, landmarks // len(languages))
    )
    spectra = _extract_spectra(
        limit_per_language(landmarks_per_language).toArrow().sort_by("draw")
    )
    basis = Landmarks(spectra)
    moments = _compute_normal_equations(
        limit_per_language(sample_per_language), basis, languages
    )
    gram_matrix, rhs = np.hsplit(moments, [len(spectra)])

    # Whitening the landmark basis reduces this to ordinary ridge regression and drops the
    # redundant dimensions caused by duplicate landmarks.
    eigenvalues, eigenvectors = np.linalg.eigh(
        _compute_kernel_matrix(spectra, basis, NgramIndex(basis.grams))
    )
    whitening = eigenvectors[:, eigenvalues > 1e-8] / np.sqrt(
        eigenvalues[eigenvalues > 1e-8]
    )
    regularized_gram = whitening.T @ gram_matrix @ whitening + reg_param * np.eye(
        whitening.shape[1]
    )
    coefficients = whitening @ np.linalg.solve(regularized_gram, whitening.T @ rhs)
    return LanguageModel(
        languages, max_ngram_length, basis.grams, basis.folded(coefficients)
    )


def _predict_languages(
    texts: pa.Array, max_ngram_length: int, index: NgramIndex, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and score of each text's highest-scoring column of ``weights``.

    Undetermined texts get index ``weights.shape[1]`` and a score of 0.
    """
    label_ids = np.full(len(texts), weights.shape[1])
    scores = np.zeros(len(texts))
    indexed_texts = enumerate(text.as_py() for text in texts) if weights.size else ()
    texts_with_letters = ((i, text) for i, text in indexed_texts if _has_letter(text))
    for batch in batched(texts_with_letters, TEXTS_PER_BATCH):
        row_indices = [i for i, _ in batch]
        presence, used_ids = index.presence(
            [ngram_spectrum(text, max_ngram_length) for _, text in batch]
        )
        raw_scores = presence @ weights[used_ids]
        label_ids[row_indices], scores[row_indices] = raw_scores.argmax(
            axis=1
        ), raw_scores.max(axis=1).clip(0, 1)
    return label_ids, scores


def _sample_candidates(
    docs: DataFrame, sample_per_language: int, max_ngram_length: int, seed: int
) -> DataFrame:
    """Compute spectra for about 1.5x the documents needed per language, or all if it has fewer."""
    labeled_df = docs.filter("lang IS NOT NULL").select("doc_id", "lang", "text")
    counts = labeled_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")

    @arrow_udf("array<int>")
    def hash_ngrams(texts: pa.Array) -> pa.Array:
        strings = (text.as_py() for text in texts)
        spectra = [
            (
                ngram_spectrum(s, max_ngram_length).view(np.int32)
                if _has_letter(s)
                else None
            )
            for s in strings
        ]
        return pa.array(spectra, pa.list_(pa.int32()))

    fractions = {
        language: 1.5 * sample_per_language / count for language, count in counts
    } or {"": 0.0}
    draw = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 11) / float(2**53)
    return materialize(
        labeled_df.withColumn("draw", draw)
        .filter(col("draw") < _lookup_by_language(fractions))
        .dropDuplicates(["lang", "draw"])
        .select(
            "lang",
            "draw",
            with_pushdown_barrier(hash_ngrams(sanitize_text("text"))).alias("grams"),
        )
        .filter("grams IS NOT NULL"),
        "spectra",
    )


def _compute_normal_equations(
    sample_df: DataFrame, basis: Landmarks, languages: Sequence[str]
) -> np.ndarray:
    """Return [K'K | K'Y] for the sample's kernel matrix K and one-vs-rest targets Y."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index = NgramIndex(basis.grams)
        for batch in batches:
            kernel = _compute_kernel_matrix(_extract_spectra(batch), basis, index)
            label_ids = [
                languages.index(language) for language in batch["lang"].to_pylist()
            ]
            sums = kernel.T @ np.hstack([kernel, np.eye(len(languages))[label_ids]])
            yield pa.record_batch({"sums": [list(sums)]})

    repartitioned_df = sample_df.repartition(TRAINING_TASKS)
    sums = repartitioned_df.mapInArrow(
        compute_partial_sums, "sums array<array<double>>"
    ).toArrow()["sums"]
    return sum(
        matrix.values.flatten().to_numpy().reshape(len(matrix), -1) for matrix in sums
    )


def _compute_kernel_matrix(
    spectra: Sequence[np.ndarray], basis: Landmarks, index: NgramIndex
) -> np.ndarray:
    return np.vstack(
        [basis.kernel(batch, index) for batch in batched(spectra, TEXTS_PER_BATCH)]
    )


def _extract_spectra(rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [ngrams.values.to_numpy() for ngrams in rows["grams"]]


def _lookup_by_language(values: Mapping[str, float]) -> Column:
    return create_map(*map(lit, chain.from_iterable(values.items())))[col("lang")]


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))
