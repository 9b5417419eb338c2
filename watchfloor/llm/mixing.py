"""Resample a corpus to target source weights, where a document may belong to several sources.

Documents are aggregated by pattern, the set of sources they belong to. A minimum-cost flow over
these totals allocates tokens from patterns to sources while minimizing repetition. Each pattern
emits all its documents once per full pass, plus a seeded sample for the remainder. Texts are never
shuffled, and for a large pattern of n documents no task sorts more than about sqrt(n) rows.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_sort,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    from_json,
    greatest,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchfloor.functions.columns import named
from watchfloor.llm.documents import pack_columns, unpack_columns, word_count
from watchfloor.llm.kernels.flow import allocate_capped_targets, min_cost_max_flow
from watchfloor.sources.scratch import materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Iterable[float]]

# One row per pattern is collected and broadcast, so exceeding this limit raises an error.
MAX_PATTERNS = 200_000
DRAW_RANGE = 2**62
MIN_BUCKET_DOCUMENTS = 1000


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a source mix.

    ``sources`` lists each ``source`` with its ``source_size``, ``weight``, ``target`` and the
    tokens ``routed`` to it. ``routes`` breaks those tokens down by ``pattern``. ``documents`` has
    one row per input row: ``doc_id``, ``sources``, ``size``, ``copies`` and ``taken``
    (``size * copies``).
    """

    sources: DataFrame
    routes: DataFrame
    documents: DataFrame
    _placement: Mapping[str, Column]
    _choices: DataFrame

    def apply(self, docs: DataFrame) -> DataFrame:
        """Repeat each of the plan's input documents by its copy count, without a shuffle."""
        copies_df = _with_copy_counts(
            pack_columns(docs, **self._placement), self._choices
        )
        return unpack_columns(
            copies_df.select("row", explode(array_repeat(lit(0), "copies")))
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    sources: Column | None = None,
    size: Column | None = None,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus size, split among the sources by weight.

    ``sources`` is each document's array of sources and defaults to its single ``source``. ``size``
    is its token count and defaults to its word count. ``weights`` is either a mapping from source
    to weight (missing sources get 0) or a function that takes the sources, sorted by code point
    with null last, and returns their weights.

    No document appears more than ``max_repeats`` times. Each target is capped at that multiple of
    its source's size, and the excess is redistributed by weight. Overlapping sources may still
    request more than their documents can supply in total, leaving ``routed`` below ``target``.
    Documents are never split, so a pattern misses its allocation by at most half a document.

    A null source is treated like any other, but a document with a null or empty source array is
    never sampled. Null and negative sizes count as 0, as do null and empty texts; such documents
    add no tokens even if sampled. Sampling depends only on ``seed``, ids and texts. Duplicate rows
    are all counted and are sampled together. Other columns are ignored.
    """
    spark = docs.sparkSession
    source_array = (array("source") if sources is None else sources).cast(
        "array<string>"
    )
    sampling_columns = {
        "pattern": to_json(array_sort(array_distinct(coalesce(source_array, array())))),
        "draw": pmod(xxhash64(lit(seed), "doc_id", "text"), lit(DRAW_RANGE)),
    }
    size = greatest((word_count("text") if size is None else size).cast("long"), lit(0))
    sizes_df = materialize(
        docs.select("doc_id", size.alias("size"), *named(sampling_columns)), "sizes"
    )

    totals = sizes_df.groupBy("pattern").agg(F.sum("size"), count("*"))
    totals = totals.orderBy("pattern").take(MAX_PATTERNS + 1)
    if len(totals) > MAX_PATTERNS:
        raise ValueError(
            f"There are over {MAX_PATTERNS} patterns of sources; merge rare sources."
        )
    pattern_keys = {tuple(json.loads(key)): key for key, _, _ in totals}
    pattern_sizes = dict(zip(pattern_keys, (tokens for _, tokens, _ in totals)))
    source_sizes: Counter[Source] = Counter()
    for pattern, tokens in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, tokens))

    source_weights = _resolve_weights(source_sizes, weights)
    caps = {source: max_repeats * tokens for source, tokens in source_sizes.items()}
    targets = allocate_capped_targets(
        Fraction(share) * sum(pattern_sizes.values()), source_weights, caps
    )
    flow = min_cost_max_flow(
        pattern_sizes,
        {source: round(target) for source, target in targets.items()},
        max_repeats,
    )

    allocated_tokens: Counter[str] = Counter()
    for routes in flow.values():
        allocated_tokens.update(
            {pattern_keys[pattern]: tokens for pattern, tokens in routes.items()}
        )
    allocations = [
        (key, *divmod(allocated_tokens[key], tokens), _bucket_width(num_docs))
        for key, tokens, num_docs in totals
        if tokens
    ]
    allocation_schema = "pattern string, passes int, rest long, width long"
    cutoffs_df = _compute_sampling_cutoffs(
        sizes_df, _table(spark, allocation_schema, allocations)
    )
    return MixPlan(
        sources=_table(
            spark,
            "source string, source_size long, weight double, target double, routed long",
            [
                (
                    source,
                    source_sizes[source],
                    float(weight),
                    float(targets[source]),
                    sum(flow[source].values()),
                )
                for source, weight in source_weights.items()
            ],
        ),
        routes=_table(
            spark,
            "source string, pattern array<string>, routed long",
            [
                (source, *route)
                for source, routes in flow.items()
                for route in routes.items()
            ],
        ),
        documents=_with_copy_counts(sizes_df, cutoffs_df).select(
            "doc_id",
            from_json("pattern", "array<string>").alias("sources"),
            "size",
            "copies",
            (col("size") * col("copies")).alias("taken"),
        ),
        _placement=sampling_columns,
        _choices=cutoffs_df,
    )


def _resolve_weights(
    sources: Iterable[Source], weights: Weights
) -> dict[Source, Fraction]:
    sorted_sources = sorted(sources, key=lambda source: (source is None, source))
    values = (
        weights(sorted_sources)
        if callable(weights)
        else (weights.get(source, 0) for source in sorted_sources)
    )
    source_weights = dict(zip(sorted_sources, map(Fraction, values)))
    if len(source_weights) < len(sorted_sources) or any(
        weight < 0 for weight in source_weights.values()
    ):
        raise ValueError("Every source needs a weight of 0 or more.")
    return source_weights


def _bucket_width(num_docs: int) -> int:
    """Return the ``draw`` range per bucket that keeps both bucket count and bucket size small."""
    return DRAW_RANGE // max(
        1, num_docs // max(MIN_BUCKET_DOCUMENTS, math.isqrt(num_docs))
    )


def _compute_sampling_cutoffs(
    sizes_df: DataFrame, allocations_df: DataFrame
) -> DataFrame:
    """Select the draws that fill each pattern's budget (``rest``) after its full ``passes``.

    The sample is every draw below ``stop``, the first that exceeds the budget, plus an optional
    ``filler``: the unsampled draw whose size is closest to the remaining gap. Per-bucket totals
    locate the bucket where the budget runs out, so only that bucket's documents are sorted.
    """
    bucketed_df = (
        sizes_df.where("size > 0")
        .join(broadcast(allocations_df), "pattern")
        .withColumn("bucket", expr("draw DIV width"))
    )
    cutoff_buckets_df = _find_over_budget(bucketed_df, "bucket").where("room >= 0")
    cutoff_buckets_df = cutoff_buckets_df.selectExpr(
        "pattern", "bucket", "room AS rest"
    )
    candidates_df = bucketed_df.drop("rest").join(
        broadcast(cutoff_buckets_df), ["pattern", "bucket"]
    )
    size_error = F.abs(col("size") - col("gap"))
    best_fit = F.min(when(size_error < col("gap"), struct(size_error, "draw")))
    return materialize(
        _find_over_budget(candidates_df, "draw")
        .withColumn("gap", F.max("room").over(Window.partitionBy("pattern")))
        .groupBy("pattern", "passes")
        .agg(F.min("draw").alias("stop"), best_fit["draw"].alias("filler")),
        "choices",
    )


def _find_over_budget(df: DataFrame, order_column: str) -> DataFrame:
    """Return the ``order_column`` values whose running total exceeds the ``rest`` budget.

    ``room`` is the budget remaining before each value.
    """
    running_total = F.sum("size").over(
        Window.partitionBy("pattern").orderBy(order_column)
    )
    return (
        df.groupBy("pattern", "passes", "rest", order_column)
        .agg(F.sum("size").alias("size"))
        .withColumn("room", col("rest") - running_total + col("size"))
        .where("size > room")
    )


def _with_copy_counts(df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    copies = expr("passes + INT(draw < stop OR draw <=> filler)")
    joined_df = df.join(broadcast(cutoffs_df), "pattern", "left")
    return joined_df.withColumn("copies", coalesce(copies, lit(0)))


def _table(spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
