"""Corpus-wide deduplication of multi-line spans, using only built-in Spark SQL functions.

Three consecutive lines rarely repeat by chance, while single lines often do (Raffel et al.,
"Exploring the limits of transfer learning with a unified text-to-text transformer", 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    explode,
    flatten,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from watchfloor.functions.columns import with_pushdown_barrier, named
from watchfloor.llm.documents import (
    ASCII_WHITESPACE,
    DOC_KEY_COLUMNS,
    key_columns,
    unpack_columns,
)
from watchfloor.llm.occurrences import with_first_positions


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove every line in a sliding window of lines that duplicates an earlier window.

    Lines are split on line feeds and trimmed before comparison. Blank lines do not count toward a
    window, but are removed when a duplicate window spans them. The first occurrence is kept, by
    document rank and then position. A line is removed if any duplicate window covers it, so with
    the default window size, four or more identical consecutive lines collapse to one.

    Returns every input row with the cleaned ``text``, ``n_lines`` before cleaning,
    ``n_removed_lines`` and ``removed_lines`` (merged ranges of zero-based line numbers, ``end``
    exclusive). A null text stays null and has no lines, a text shorter than one window is
    unchanged, and a text with all its lines removed becomes empty. The cost per text is linear in
    its length. See ``watchfloor.llm.documents`` for the handling of null ids, duplicate rows and
    other columns.
    """
    if window_size < 1:
        raise ValueError("A window needs at least one line.")
    lines = col("lines")
    nonblank_indices = col("filled")
    removed_indices = col("covered")
    duplicate_starts = array_except(
        _index_range(size(nonblank_indices) - (window_size - 1)), "firsts"
    )
    duplicate_spans = transform(
        duplicate_starts,
        lambda i: sequence(
            nonblank_indices[i], nonblank_indices[i + (window_size - 1)]
        ),
    )
    index_if_nonblank = transform(
        lines, lambda line, i: when(_trim_line(line) != "", i)
    )
    marked_df = (
        with_first_positions(docs, _hash_line_windows(docs, window_size))
        .withColumn("lines", with_pushdown_barrier(_split_lines(col("row.text"))))
        .withColumn("filled", with_pushdown_barrier(array_compact(index_if_nonblank)))
        .withColumn(
            "covered", with_pushdown_barrier(array_distinct(flatten(duplicate_spans)))
        )
    )
    retained_indices = array_except(_index_range(size(lines)), removed_indices)
    cleaned_text = array_join(transform(retained_indices, lambda i: lines[i]), "\n")
    return unpack_columns(
        marked_df,
        text=when(size(removed_indices) > 0, cleaned_text).otherwise(col("row.text")),
        n_lines=size(lines).cast("long"),
        n_removed_lines=size(removed_indices).cast("long"),
        removed_lines=_collapse_to_ranges(removed_indices),
    )


def _hash_line_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return one row per window with its document key, position among non-blank lines and hash."""
    nonblank_lines = array_remove(transform(_split_lines(col("text")), _trim_line), "")
    position = explode(_index_range(size("lines") - (window_size - 1)))
    window_lines = [
        col("lines")[col("position") + offset] for offset in range(window_size)
    ]
    return (
        docs.select(*named(key_columns()), "text")
        .select(*DOC_KEY_COLUMNS, with_pushdown_barrier(nonblank_lines).alias("lines"))
        .withColumn("position", position)
        .withColumns(
            {"digest": xxhash64(*window_lines), "check": F.hash(*window_lines)}
        )
        .drop("lines")
    )


def _split_lines(text: Column) -> Column:
    return coalesce(split(text, "\n"), array())


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(ASCII_WHITESPACE))


def _index_range(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def _collapse_to_ranges(sorted_indices: Column) -> Column:
    """Collapse ascending indices into half-open ranges of consecutive values."""
    successors = transform(sorted_indices, lambda i: i + 1)
    return zip_with(
        array_except(sorted_indices, successors),
        array_except(successors, sorted_indices),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
