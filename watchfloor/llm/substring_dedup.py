"""Deduplicate passages across the corpus by hashing paragraphs, lines or clauses."""

import re
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, coalesce, col, lit, posexplode
from xxhash import xxh3_128_digest

from watchfloor.functions.columns import with_pushdown_barrier, named
from watchfloor.llm.documents import (
    ASCII_WHITESPACE,
    DOC_KEY_COLUMNS,
    key_columns,
    sanitize_text,
    unpack_columns,
)
from watchfloor.llm.kernels.arrays import lengths_to_offsets
from watchfloor.llm.occurrences import with_first_positions

# Each pattern's matches cover the text without gaps: a unit includes its trailing delimiter.
PARAGRAPH_PATTERN = re.compile(r"(?s).+?(?:\n\s*\n|\Z)")
LINE_PATTERN = re.compile(r"[^\n]++\n?|\n")
CLAUSE_PATTERN = re.compile(
    r"(?!\Z)(?:[^.,;:!?\n]++|[.,;:!?](?!\s))*+(?:[.,;:!?][^\S\n]*+)?\n?"
)

IGNORED_BYTES = (string.punctuation + ASCII_WHITESPACE).encode()
ALPHANUMERIC_PATTERN = re.compile(r"\w+")

UnitPatterns = Sequence[re.Pattern[str]]
Span = tuple[int, int]


def remove_repeated_passages(
    docs: DataFrame, units: UnitPatterns = (LINE_PATTERN,), min_words: int = 1
) -> DataFrame:
    """Keep the first occurrence of each text unit and remove later duplicates.

    Units are compared by hash after case folding and stripping ASCII punctuation and whitespace.
    Occurrences are ordered by document rank, then by offset. Consecutive duplicates form a run,
    which is removed if it has at least ``min_words`` alphanumeric words; a higher threshold
    preserves phrases that repeat by chance. With several patterns in ``units``, each unit type is
    deduplicated separately and the removed spans are merged. Combining ``CLAUSE_PATTERN`` with
    ``LINE_PATTERN`` also detects passages pasted into the middle of a line.

    Every row is returned with the cleaned ``text``, ``n_removed_chars`` and ``removed_spans`` (code
    point offsets into the original text, ``end`` exclusive). Null and empty texts are unchanged,
    and long texts are searched in full. See ``watchfloor.llm.documents`` for the handling of null
    ids, duplicate rows and other columns.
    """

    @arrow_udf("array<struct<digest: long, check: int>>")
    def compute_digests(texts: pa.Array) -> pa.Array:
        hash_bytes = [b"".join(_hash_units(text.as_py(), units)) for text in texts]
        fields = np.frombuffer(b"".join(hash_bytes), "<i8, <i4, <i4")
        digests = pa.StructArray.from_arrays(
            [fields["f0"], fields["f1"]], ["digest", "check"]
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(map(len, hash_bytes)) // fields.itemsize, digests
        )

    @arrow_udf("struct<text: string, spans: array<struct<start: long, end: long>>>")
    def remove_spans(texts: pa.Array, first_positions: pa.Array) -> pa.Array:
        span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        results = [
            _remove_repeated_spans(
                text.as_py(), positions.values.to_numpy(), units, min_words
            )
            for text, positions in zip(texts, first_positions)
        ]
        return pa.array(
            results, pa.struct({"text": pa.string(), "spans": pa.list_(span_type)})
        )

    # Explode the UDF result directly: with an intermediate column, Spark would hash every text
    # again to filter out empty arrays.
    exploded_digests = posexplode(compute_digests(sanitize_text("text"))).alias(
        "position", "part"
    )
    keyed_df = docs.select(*named(key_columns()), "text")
    segments_df = keyed_df.select(*DOC_KEY_COLUMNS, exploded_digests).select(
        *DOC_KEY_COLUMNS, "position", "part.*"
    )
    cleaned_df = with_first_positions(docs, segments_df).withColumn(
        "cut", with_pushdown_barrier(remove_spans(sanitize_text("row.text"), "firsts"))
    )
    zero = lit(0).cast("long")
    return unpack_columns(
        cleaned_df,
        text=coalesce("cut.text", "row.text"),
        n_removed_chars=aggregate(
            "cut.spans", zero, lambda acc, span: acc + span.end - span.start
        ),
        removed_spans=col("cut.spans"),
    )


def _hash_units(text: str, units: UnitPatterns) -> list[bytes]:
    return [
        xxh3_128_digest(
            unit.casefold().encode().translate(None, IGNORED_BYTES), pattern_index
        )
        for pattern_index, pattern in enumerate(units)
        for unit in pattern.findall(text)
    ]


def _remove_repeated_spans(
    text: str, first_positions: np.ndarray, units: UnitPatterns, min_words: int
) -> tuple[str | None, list[Span]]:
    """Return the cleaned text (None if unchanged) and the merged spans that were removed."""
    spans: list[Span] = []
    for start, end in sorted(
        _find_repeated_spans(text, first_positions, units, min_words)
    ):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    if not spans:
        return None, spans
    starts, ends = zip(*spans)
    return (
        "".join(text[left:right] for left, right in zip((0, *ends), (*starts, None))),
        spans,
    )


def _find_repeated_spans(
    text: str, first_positions: np.ndarray, units: UnitPatterns, min_words: int
) -> Iterator[Span]:
    """Yield spans of consecutive duplicate units that contain at least ``min_words`` words.

    A unit is a duplicate if its index in the ``_hash_units`` output is not in ``first_positions``.
    """
    for pattern in units:
        offsets = lengths_to_offsets(map(len, pattern.findall(text)))
        num_units = len(offsets) - 1
        is_repeated = np.zeros(num_units + 2, bool)
        is_repeated[1:-1] = True
        is_repeated[first_positions[first_positions < num_units] + 1] = False
        boundaries = offsets[is_repeated[1:] != is_repeated[:-1]].tolist()
        for start, end in zip(boundaries[::2], boundaries[1::2]):
            is_long_enough = end - start >= 2 * min_words - 1
            if (
                is_long_enough
                and len(ALPHANUMERIC_PATTERN.findall(text, start, end)) >= min_words
            ):
                yield start, end
        first_positions = first_positions[first_positions >= num_units] - num_units
