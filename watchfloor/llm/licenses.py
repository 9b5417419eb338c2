"""License detection by hashing canonicalized text, using only built-in Spark SQL functions.

Canonicalization follows the SPDX license matching guidelines: it ignores case, whitespace,
punctuation, list markers, copyright lines and spelling variants. Everything else must match
exactly, so neither a license with modified terms nor a passing mention of a license is matched.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    from_json,
    inline,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    unhex,
    when,
)

from watchfloor.functions.columns import with_pushdown_barrier, named
from watchfloor.llm.documents import DOC_KEY_COLUMNS, key_columns
from watchfloor.llm.known_licenses import built_in_license_variants
from watchfloor.operators.skew import skew_aware_join

# Maps equivalent spellings in license texts to their canonical form.
SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_PADDING = r"[^\p{L}\p{N}\n©]*+"
# Require a copyright symbol, year or placeholder so that wrapped license text that happens to start
# with "copyright" is not matched. Also consumes an "All rights reserved" on the next line.
_COPYRIGHT_LINE = (
    r"(?:copyright:?[ \t]*+(?:\(c\)|[©<\[{]|\d{4})|©|c\)[ \t]*+\d{4})[^\n]*+"
    rf"(?:\n{_PADDING}all rights reserved)?"
)
_LIST_MARKER = r"(?:\d{1,2}|[a-h])[.)](?=[ \t]++\p{L})"
_IGNORED_LINE_START = rf"\n{_PADDING}(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})"
_IGNORED_CHARACTERS = r"[^a-z\n\p{L}\p{N}]+"


def built_in_licenses(spark: SparkSession) -> DataFrame:
    """Return ``license`` and ``text`` for common short licenses, headers and one-line notices."""
    licenses_json = json.dumps(
        [{"license": name, "text": text} for name, text in built_in_license_variants()]
    )
    parsed = from_json(
        lit(licenses_json), "array<struct<license: string, text: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Read ``license`` and ``text`` from a directory of SPDX-style ``<identifier>.txt`` files."""
    return spark.read.text(directory, wholetext=True).select(
        regexp_replace("_metadata.file_name", r"\.txt$", "").alias("license"),
        col("value").alias("text"),
    )


def scan_licenses(docs: DataFrame, licenses_df: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id``, ``text_digest``, ``text_license`` and ``licenses`` for each document.

    ``text_digest`` is the SHA-256 of the full canonicalized text, and ``text_license`` is the known
    license with that digest, or null. A notice is usually one line of a longer text, so each full
    line is also looked up; ``licenses`` is the sorted list of all matches.

    ``licenses_df`` has ``license`` and ``text`` columns and defaults to ``built_in_licenses``. If
    several entries share a canonical form, the name that sorts first is used. Entries with a null
    name or an empty canonical form are ignored.

    Null and empty documents get the digest of the empty string and match nothing. Rows are
    deduplicated on id and text, null ids are preserved, and other columns are ignored. Only digests
    are shuffled: one per document and per match when the catalog is small enough to broadcast.
    """
    licenses_df = (
        built_in_licenses(docs.sparkSession) if licenses_df is None else licenses_df
    )
    catalog_df = (
        licenses_df.select(
            "license", _joined(_canonicalize_lines(col("text"))).alias("form")
        )
        .filter("license IS NOT NULL AND form != ''")
        .groupBy(_digest("form").alias("digest"))
        .agg(F.min("license").alias("license"))
    )
    lines = array_distinct(array_remove(split("lines", "\n"), ""))
    canonical_forms = posexplode(concat(array(_joined(col("lines"))), lines))
    digests_df = (
        docs.select("doc_id", "text", *named(key_columns()))
        .select(
            "doc_id",
            *DOC_KEY_COLUMNS,
            with_pushdown_barrier(_canonicalize_lines(col("text"))).alias("lines"),
        )
        .select("doc_id", *DOC_KEY_COLUMNS, canonical_forms.alias("place", "form"))
        .select("doc_id", *DOC_KEY_COLUMNS, "place", _digest("form").alias("digest"))
    )
    is_full_text = col("place") == 0
    return (
        skew_aware_join(
            digests_df,
            catalog_df,
            ["digest"],
            spread_by="doc_hash",
            table_rows=licenses_df.count(),
        )
        .filter(is_full_text | col("license").isNotNull())
        .groupBy(*DOC_KEY_COLUMNS, "doc_id")
        .agg(
            lower(F.hex(F.max(when(is_full_text, col("digest"))))).alias("text_digest"),
            F.max(when(is_full_text, col("license"))).alias("text_license"),
            sort_array(collect_set("license")).alias("licenses"),
        )
        .drop(*DOC_KEY_COLUMNS)
    )


def _canonicalize_lines(text: Column) -> Column:
    """Canonicalize ``text``, preserving line feeds."""
    text = concat(lit("\n"), lower(coalesce(text, lit(""))))
    text = regexp_replace(text, _IGNORED_LINE_START, "\n")
    for variant, canonical in SPELLING_VARIANTS.items():
        text = replace(text, lit(variant), lit(canonical))
    return regexp_replace(replace(text, lit(" ")), _IGNORED_CHARACTERS, "")


def _joined(lines: Column) -> Column:
    return replace(lines, lit("\n"))


def _digest(column_name: str) -> Column:
    return unhex(sha2(column_name, 256))
