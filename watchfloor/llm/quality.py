"""Quality rules with cutoffs calibrated to bound the false rejection rate in each stratum.

Follows Angelopoulos et al., "Learn then test", 2021. The rules tighten together over a sequence of
levels that is fixed before any label is seen, so all labelled documents form a holdout set. An
exact binomial test checks whether each level rejects too many good documents. Fixed-sequence
testing, which stops at the first failing level, keeps the error rate of a single test, and a
Bonferroni correction splits the significance level across strata. The guarantee holds for all
passing levels simultaneously, so the same labels can also be used to select the best one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrow_udf,
    broadcast,
    btrim,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    regexp_count,
    sequence,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from watchfloor.functions.columns import array_of_matches, with_pushdown_barrier
from watchfloor.llm.documents import (
    ASCII_WHITESPACE,
    pack_columns,
    sanitize_text,
    unpack_columns,
)
from watchfloor.llm.kernels.arrays import (
    lengths_to_offsets,
    slice_by_bytes,
    split_words,
)
from watchfloor.llm.kernels.binomial import binomial_cdf, clopper_pearson_upper_bound
from watchfloor.operators.skew import skew_aware_join
from watchfloor.session import BROADCAST_ROWS
from watchfloor.sources.scratch import materialize

SIGNAL_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL_PATTERN = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
NUM_LEVELS = 50
# Sized so that a batch's words and their hash tables fit in the CPU cache.
TEXT_BYTES_PER_BATCH = 256 * 1024

CUTOFFS_SCHEMA = (
    "stratum string, level long, safe_level long, n_good long, n_good_rejected long, n_bad long, "
    "n_bad_rejected long, false_rejection_bound double"
)


@dataclass(frozen=True)
class Rule:
    """A quality rule that rejects documents whose ``measure`` exceeds a cutoff.

    ``measure`` is a SQL expression over ``SIGNAL_COLUMNS`` and ``n_lines``. The cutoff decreases
    geometrically from ``lenient`` at level 1 to ``strict`` at the last level.
    """

    name: str
    measure: str
    lenient: float
    strict: float

    def __post_init__(self) -> None:
        if not self.lenient >= self.strict > 0:
            raise ValueError(
                f"The cutoffs of {self.name} must be positive and must not rise."
            )

    def cutoff(self, level: Column) -> Column:
        """Return the highest passing value at ``level``, or null at level 0 (no cutoff)."""
        decay = F.pow(lit(self.strict / self.lenient), (level - 1) / (NUM_LEVELS - 1))
        return when(level > 0, self.lenient * decay)

    def rejects(self, level: Column) -> Column:
        """Return whether a document's signals violate this rule at ``level``; never null."""
        return coalesce(expr(self.measure) > self.cutoff(level), lit(False))


# Based on the filters in Rae et al., "Scaling language models", 2021.
RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", lenient=2.0, strict=0.01),
    Rule(
        "duplicate_lines", "try_divide(n_dup_lines, n_lines)", lenient=0.9, strict=0.3
    ),
    Rule(
        "repeated_words",
        "try_divide(n_repeat_words, n_words)",
        lenient=0.5,
        strict=0.35,
    ),
    Rule("long_words", "try_divide(word_chars, n_words)", lenient=100.0, strict=10.0),
    Rule("short_words", "try_divide(n_words, word_chars)", lenient=0.9, strict=1 / 3),
)


@dataclass(frozen=True)
class QualityFilter:
    """Calibrated quality rules. ``cutoffs`` has one row per labelled stratum.

    Each row holds the selected ``level`` and its per-rule cutoffs, the strictest ``safe_level``,
    the label counts and an exact upper bound on the selected level's false rejection rate.
    """

    stratum: str
    rules: Sequence[Rule]
    cutoffs: DataFrame

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add ``SIGNAL_COLUMNS``, ``base_failed``, ``kept`` and ``failed_rules`` to every row.

        ``base_failed`` is true if the text has fewer than 50 words (including null and empty texts)
        or over half its words are in repeated trigrams. A document is kept if it passes these base
        rules and the rules at its stratum's level; uncalibrated strata use only the base rules.
        Rows are evaluated independently, so ids and duplicates have no effect, and texts are never
        truncated. Other columns are preserved unless their names collide with an output column.
        """
        levels_df = self.cutoffs.select("stratum", "level")
        packed_df = pack_columns(
            docs, stratum=_stratum_key(self.stratum), doc_id=col("doc_id")
        )
        packed_df = skew_aware_join(
            packed_df,
            levels_df,
            ["stratum"],
            spread_by="doc_id",
            table_rows=levels_df.count(),
        )
        level = coalesce("level", lit(0))
        failed_rules = array_of_matches(
            (rule.rejects(level), lit(rule.name)) for rule in self.rules
        )
        return unpack_columns(
            _with_quality_signals(packed_df, "row.text"),
            **{name: col(name) for name in (*SIGNAL_COLUMNS, "base_failed")},
            kept=~col("base_failed") & (size(failed_rules) == 0),
            failed_rules=failed_rules,
        )


def calibrate(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
) -> QualityFilter:
    """Select a level for each value of the ``stratum`` column, using all labelled documents.

    With probability ``confidence``, the false rejection rate among good documents that pass the
    fixed base rules is at most ``max_false_rejection`` in every stratum, provided the labelled
    documents are a random sample. Among the safe levels with the fewest misclassifications, the
    median is selected, so the false rejection budget is not spent needlessly. A stratum with too
    few good labels to certify any level gets level 0, which rejects nothing.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Labels with a null field or
    no matching document are ignored. Duplicate texts count as one observation, which is good if any
    of its labels is. A null stratum is treated as the empty string.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError(
            "The false-rejection rate and the confidence must lie between 0 and 1."
        )
    histogram_df = materialize(
        _build_holdout(docs, labels, stratum, rules)
        .groupBy("stratum", "text_hash", "levels_passed")
        .agg(F.max("good").alias("good"))
        .groupBy("stratum", "levels_passed")
        .agg(count_if("good").alias("good"), count_if(~col("good")).alias("bad")),
        "holdout",
    )
    alpha = (1 - confidence) / max(1, histogram_df.select("stratum").distinct().count())

    def calibrate_stratum(histogram: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [_choose_level(histogram, max_false_rejection, alpha)]
        )

    rule_cutoffs = struct(
        *[rule.cutoff(col("level")).alias(rule.name) for rule in rules]
    )
    levels_df = histogram_df.groupBy("stratum").applyInArrow(
        calibrate_stratum, CUTOFFS_SCHEMA
    )
    cutoffs_df = materialize(levels_df.withColumn("cutoffs", rule_cutoffs), "cutoffs")
    return QualityFilter(stratum, rules, cutoffs_df)


def _build_holdout(
    docs: DataFrame, labels: DataFrame, stratum: str, rules: Sequence[Rule]
) -> DataFrame:
    """Return labelled documents that pass the base rules, with the number of levels each passes."""
    doc_labels_df = (
        labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("quality").cast("boolean")).alias("good"))
    )

    def passes_level(level: Column) -> Column:
        return ~array_contains(array(*[rule.rejects(level) for rule in rules]), True)

    def score_documents(df: DataFrame) -> DataFrame:
        levels_passed = size(F.filter(sequence(lit(1), lit(NUM_LEVELS)), passes_level))
        columns = {"text_hash": xxhash64("text"), "levels_passed": levels_passed}
        return (
            _with_quality_signals(df, "text")
            .filter("NOT base_failed")
            .withColumns(columns)
            .drop("text")
        )

    texts_df = docs.select("doc_id", "text", _stratum_key(stratum).alias("stratum"))
    # Neither branch shuffles text. If the labels can be broadcast, only labelled rows are scored.
    if labels.count() <= BROADCAST_ROWS.of(docs.sparkSession):
        return score_documents(texts_df.join(broadcast(doc_labels_df), "doc_id"))
    return score_documents(texts_df).join(doc_labels_df, "doc_id")


def _choose_level(
    histogram: pa.Table, max_false_rejection: float, alpha: float
) -> dict:
    """Build a ``CUTOFFS_SCHEMA`` row from a stratum's histogram (at most one row per level)."""
    levels_passed = histogram["levels_passed"].to_numpy()
    # Level n rejects documents that pass fewer than n levels; the last entry is the total count.
    good_rejected, bad_rejected = (
        lengths_to_offsets(
            np.bincount(
                levels_passed, histogram[name].to_numpy(), NUM_LEVELS + 1
            ).astype(np.int64)
        )
        for name in ("good", "bad")
    )

    def is_safe(level: int) -> bool:
        return (
            binomial_cdf(
                int(good_rejected[level]), int(good_rejected[-1]), max_false_rejection
            )
            <= alpha
        )

    safe_level = len(list(takewhile(is_safe, range(1, NUM_LEVELS + 1))))
    error_counts = (good_rejected + bad_rejected[-1] - bad_rejected)[: safe_level + 1]
    best_levels = np.flatnonzero(error_counts == error_counts.min())
    level = int(best_levels[(len(best_levels) - 1) // 2])
    bound = (
        clopper_pearson_upper_bound(
            int(good_rejected[level]), int(good_rejected[-1]), alpha
        )
        if level
        else 0.0
    )
    return {
        "stratum": histogram["stratum"][0].as_py(),
        "level": level,
        "safe_level": safe_level,
        "n_good": good_rejected[-1],
        "n_good_rejected": good_rejected[level],
        "n_bad": bad_rejected[-1],
        "n_bad_rejected": bad_rejected[level],
        "false_rejection_bound": bound,
    }


def _stratum_key(column_name: str) -> Column:
    return coalesce(col(column_name).cast("string"), lit(""))


def _with_quality_signals(df: DataFrame, text_column: str) -> DataFrame:
    """Add ``SIGNAL_COLUMNS``, ``n_lines`` (the non-blank line count) and ``base_failed``."""

    @arrow_udf("struct<n_words: long, word_chars: long, n_repeat_words: long>")
    def compute_word_signals(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(_word_signals, slice_by_bytes(texts, TEXT_BYTES_PER_BATCH)))
        )

    text = coalesce(text_column, lit(""))
    lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(ASCII_WHITESPACE)) != ""
    )
    n_words = col("words.n_words")
    n_repeat_words = col("words.n_repeat_words")
    signals = {
        "n_words": n_words,
        "word_chars": col("words.word_chars"),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)).cast("long"),
        "n_lines": size("lines").cast("long"),
        "n_dup_lines": (size("lines") - size(array_distinct("lines"))).cast("long"),
        "n_repeat_words": n_repeat_words,
        "base_failed": (n_words < MIN_WORDS)
        | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words),
    }
    signals_struct = struct(*[value.alias(name) for name, value in signals.items()])
    return (
        df.withColumns(
            {"words": compute_word_signals(sanitize_text(text)), "lines": lines}
        )
        .select(*df.columns, with_pushdown_barrier(signals_struct).alias("signals"))
        .select(*df.columns, "signals.*")
    )


def _word_signals(texts: pa.Array) -> pa.StructArray:
    """Count each text's words, their code points, and the words covered by repeated trigrams."""

    def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
        return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)

    word_lists = split_words(texts)
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    word_ids = factorize(word_lists.values)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    # Encode in two steps to keep the keys within 64 bits, so distinct trigrams never collide.
    vocab_size = word_ids.max(initial=0) + 1
    bigram_ids = factorize(
        (text_indices[starts] * vocab_size + word_ids[starts]) * vocab_size
        + word_ids[starts + 1]
    )
    trigram_ids = factorize(bigram_ids * vocab_size + word_ids[starts + 2])
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    totals = [
        np.diff(lengths_to_offsets(per_word)[offsets])
        for per_word in (pc.utf8_length(word_lists.values).to_numpy(), is_repeated)
    ]
    field_names = ["n_words", "word_chars", "n_repeat_words"]
    return pa.StructArray.from_arrays([np.diff(offsets), *totals], field_names)
