"""Near-duplicate detection for embedding vectors using an exact epsilon grid order join.

See Böhm, Braunmüller, Krebs and Kriegel, "Epsilon grid order", 2001. Unit vectors with a cosine
similarity of at least c lie within epsilon = sqrt(2 - 2c) of each other, as do their projections
onto the leading principal axes. The vectors are sorted by their cells in a grid of that width. The
sorted sequence is then self-joined top-down: a pair of intervals is pruned if their bounding boxes
are more than epsilon apart, and split otherwise. Spark does this down to pairs of blocks, and a
task continues the search within each pair.

No similar pair is missed, and no task holds more than two blocks, however large a label or a group
of exact duplicates is. Pruning depends on the data: if the variance is spread evenly over many
dimensions, no boxes are far apart and the cost is quadratic in the number of vectors per label.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    exists,
    explode,
    expr,
    first,
    floor,
    forall,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from watchfloor.functions.columns import with_pushdown_barrier
from watchfloor.llm.groups import find_duplicate_groups
from watchfloor.llm.kernels.grid_order import (
    center_by_group,
    count_links,
    normalize_vectors,
)
from watchfloor.operators.skew import skew_aware_join
from watchfloor.sources.scratch import materialize

# Maximum number of vector components used for PCA. Cosine similarity always uses all of them.
MAX_PCA_WIDTH = 1024
# Maximum number of vector components per block, which bounds task memory.
MAX_BLOCK_COMPONENTS = 2**21
# Blocks exceed the default size only if each core still gets BLOCKS_PER_CORE blocks.
DEFAULT_BLOCK_SIZE = 2048
BLOCKS_PER_CORE = 16
# An interval is split into 2 ** SPLIT_BITS subintervals.
SPLIT_BITS = 4
# monotonically_increasing_id stores the row number within a partition in this many low bits.
ROW_BITS = 33


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float,
    within: str | None = "label",
    dimensions: int = 8,
    block_size: int | None = None,
) -> DataFrame:
    """Compute ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    Two rows are linked if they share a non-null value in the ``within`` column and their vectors
    have the same length and a cosine similarity of at least ``min_cosine``, in double precision.
    Identical vectors have similarity 1. ``n_links`` counts the other directly linked rows,
    ``component_id`` is the smallest id in the connected component, and ``kept`` is true if that is
    the row's own id.

    A vector that is null, empty or zero, or has a null or non-finite component, is never linked.
    Duplicate rows link to each other and get the same result. A null id is never the smallest,
    unless all of a component's ids are null. Other columns are ignored. The number of grid
    ``dimensions`` and the ``block_size`` (by default from ``choose_block_size``) affect only
    performance, never the result.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    # The tolerance far exceeds any rounding error, so pairs at the threshold are never pruned.
    reach = math.sqrt(2 - 2 * min_cosine + 1e-9)
    keyed_vectors = _with_space_and_digest(
        vectors, lit(0) if within is None else col(within)
    )
    unique_vectors = materialize(
        keyed_vectors.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            *[first(name).alias(name) for name in ("space", "embedding")],
            F.min("vec_id").alias("first"),
            F.count("*").alias("copies"),
        ),
        "vectors",
    )
    count, width = unique_vectors.selectExpr(
        "count(*)", "coalesce(max(space.width), 1)"
    ).first()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    block_size = block_size or choose_block_size(count, width, cores)
    axes = compute_principal_axes(unique_vectors, min(width, MAX_PCA_WIDTH), dimensions)
    sorted_vectors = _assign_grid_blocks(unique_vectors, axes, reach, block_size)
    pairs = find_candidate_block_pairs(sorted_vectors, axes.shape[1], reach)
    edges = materialize(
        _find_similarity_edges(sorted_vectors, pairs, min_cosine, reach), "links"
    )

    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = sorted_vectors.join(link_counts, "node", "left").selectExpr(
        "node",
        "digest",
        "first",
        "copies",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )
    groups, count = find_duplicate_groups(nodes, edges.select("node", "other"))
    component_id = coalesce("first", "vec_id")
    members = keyed_vectors.select("vec_id", "digest")
    return skew_aware_join(
        members, groups, ["digest"], spread_by="vec_id", table_rows=count
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def choose_block_size(count: int, width: int, cores: int) -> int:
    """Return the largest block size that fits in task memory and keeps all cores busy.

    A vector is shuffled once for each block near its own, so larger blocks reduce shuffle volume.
    """
    target_size = max(DEFAULT_BLOCK_SIZE, count // (BLOCKS_PER_CORE * cores))
    return max(1, min(target_size, MAX_BLOCK_COMPONENTS // width))


def compute_principal_axes(
    vectors: DataFrame, width: int, dimensions: int
) -> np.ndarray:
    """Return the unit vectors' axes of greatest within-``space`` variance, as orthonormal columns.

    Vectors from different spaces are never compared, so a direction that only separates spaces
    would not help pruning. Each batch therefore centres every space on its own mean.
    """

    def compute_partial_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width, width))
        for batch in batches:
            centered = center_by_group(
                normalize_vectors(batch["embedding"], width), batch["space"].to_numpy()
            )
            sums += centered.T @ centered
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    hashed = vectors.select(xxhash64("space").alias("space"), "embedding")
    partial_sums = hashed.mapInArrow(compute_partial_scatter, "cell long, value double")
    cells = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    scatter_matrix = cells["value"].to_numpy().reshape(width, width)
    return np.linalg.eigh(scatter_matrix).eigenvectors[:, ::-1][:, :dimensions].copy()


def find_candidate_block_pairs(
    sorted_vectors: DataFrame, dimensions: int, reach: float
) -> DataFrame:
    """Find block pairs (``space``, ``one`` <= ``other``) with bounding boxes within ``reach``.

    ``sorted_vectors`` must have ``space``, ``block`` and ``point``. An interval is a range of blocks
    whose numbers share their high bits. Subintervals are paired only if their parents are in range.
    """
    point_boxes = sorted_vectors.selectExpr("*", "point AS low", "point AS high")
    boxes = materialize(_merge_bounding_boxes(point_boxes, 0, dimensions), "boxes")
    extents = boxes.groupBy("space").agg(
        F.min("block").alias("start"), F.max("block").alias("end")
    )
    differing_bits = (
        extents.agg(expr("coalesce(max(start ^ end), 0)")).first()[0].bit_length()
    )
    shifts = range(0, differing_bits, SPLIT_BITS)
    root_interval = shiftright("start", SPLIT_BITS * len(shifts))
    pairs = extents.select(
        "space", root_interval.alias("one"), root_interval.alias("other")
    )

    squared_gaps = [
        f"pow(greatest(one_low[{dim}] - other_high[{dim}], other_low[{dim}] - one_high[{dim}], 0), 2)"
        for dim in range(dimensions)
    ]
    for shift in reversed(shifts):
        intervals = _merge_bounding_boxes(boxes, shift, dimensions) if shift else boxes
        for side in ("one", "other"):
            subintervals = intervals.select(
                "space",
                shiftright("block", SPLIT_BITS).alias(side),
                "block",
                *[col(corner).alias(f"{side}_{corner}") for corner in ("low", "high")],
            )
            pairs = (
                pairs.join(subintervals, ["space", side])
                .drop(side)
                .withColumnRenamed("block", side)
            )
        pairs = pairs.filter(
            expr("one <= other") & (expr(" + ".join(squared_gaps)) <= reach**2)
        )
        pairs = pairs.select("space", "one", "other")
    return pairs


def _with_space_and_digest(vectors: DataFrame, label: Column) -> DataFrame:
    """Add the blocking key ``space`` (label and width) and, for valid rows, a 128-bit ``digest``."""
    embedding = col("embedding")
    is_finite = forall(embedding, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = label.isNotNull() & is_finite & exists(embedding, lambda x: x != 0)
    hash_halves = [
        xxhash64(lit(half), label, embedding).alias(half) for half in ("high", "low")
    ]
    return vectors.select(
        "vec_id",
        "embedding",
        struct(label.alias("label"), size(embedding).alias("width")).alias("space"),
        with_pushdown_barrier(when(is_valid, struct(*hash_halves))).alias("digest"),
    )


def _assign_grid_blocks(
    classes: DataFrame, axes: np.ndarray, reach: float, block_size: int
) -> DataFrame:
    """Add the projected ``point``, a ``node`` id that increases in grid order, and its ``block``."""

    @arrow_udf("array<double>")
    def project_embeddings(embeddings: pa.Array) -> pa.Array:
        points = normalize_vectors(embeddings, len(axes)) @ axes
        return pa.ListArray.from_arrays(
            np.arange(len(points) + 1) * axes.shape[1], points.ravel()
        )

    cells = [floor(col("point")[dim] / reach) for dim in range(axes.shape[1])]
    # The last two keys let a dense cell be split across partitions and give a total ordering.
    sort_keys = ["space", *cells, col("point")[0], "digest"]
    sorted_vectors = materialize(
        classes.withColumn("point", project_embeddings("embedding"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("node", monotonically_increasing_id()),
        "sequence",
    )
    # Use per-partition row counts to convert partition-local row numbers to global row indices.
    partition_id = shiftright("node", ROW_BITS).cast("int")
    counts = dict(sorted_vectors.groupBy(partition_id).count().collect())
    partition_starts = np.cumsum(
        [0, *(counts.get(i, 0) for i in range(max(counts, default=0)))]
    )
    offsets = from_json(lit(str(partition_starts.tolist())), "array<long>")
    row_index = offsets[partition_id] + col("node") % 2**ROW_BITS
    return sorted_vectors.withColumn("block", floor(row_index / block_size))


def _merge_bounding_boxes(boxes: DataFrame, shift: int, dimensions: int) -> DataFrame:
    """Compute the enclosing bounding box for each interval of ``2 ** shift`` blocks."""
    return boxes.groupBy("space", shiftright("block", shift).alias("block")).agg(
        array(*[F.min(col("low")[dim]) for dim in range(dimensions)]).alias("low"),
        array(*[F.max(col("high")[dim]) for dim in range(dimensions)]).alias("high"),
    )


def _find_similarity_edges(
    sorted_vectors: DataFrame, pairs: DataFrame, min_cosine: float, reach: float
) -> DataFrame:
    """Return each linked ``node``, its ``links`` count and local root ``other``, per block pair."""

    def join_blocks(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        nodes, blocks, copies = (
            table[name].to_numpy() for name in ("node", "block", "copies")
        )
        embeddings = table["embedding"].combine_chunks()
        unit_vectors = normalize_vectors(embeddings, len(embeddings[0]))
        points = (
            table["point"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        )
        left = slice(0, int(np.searchsorted(blocks, blocks[0], side="right")))
        right = slice(int(np.searchsorted(blocks, blocks[-1])), len(table))
        links, roots = count_links(
            unit_vectors, points, copies, (left, right), min_cosine, reach
        )
        return pa.table({"node": nodes, "other": nodes[roots], "links": links}).filter(
            links > 0
        )

    pair_blocks = pairs.withColumn(
        "block", explode(array_distinct(array("one", "other")))
    )
    return (
        sorted_vectors.select("space", "block", "node", "copies", "point", "embedding")
        .join(pair_blocks, ["space", "block"])
        .groupBy("space", "one", "other")
        .applyInArrow(join_blocks, "node long, other long, links long")
    )
