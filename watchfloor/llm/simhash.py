"""Near-duplicate detection using the Hamming distance between 64-bit SimHash fingerprints.

See Charikar, "Similarity estimation techniques from rounding algorithms", 2002, and Manku, Jain and
Das Sarma, "Detecting near-duplicates for web crawling", 2007.

Texts are read once and never shuffled. Fingerprints are then deduplicated and split into bands; two
that differ in d bits differ in at most d bands. Each way of omitting d bands gives a bucket key, so
comparing fingerprints within buckets finds every match. Larger corpora use more bands and therefore
longer keys, which keeps random collisions rare. Buckets that are still oversized are split into
tiles of bounded size. Each tile uses bit-sliced comparison and returns a spanning forest of its
matches rather than all pairs.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    sequence,
    signum,
    struct,
    to_binary,
    xxhash64,
)
from xxhash import xxh64_intdigest

from watchfloor.functions.columns import named
from watchfloor.llm.documents import (
    DOC_KEY_COLUMNS,
    key_columns,
    pack_columns,
    unpack_columns,
)
from watchfloor.llm.groups import find_duplicate_groups
from watchfloor.llm.kernels.arrays import union_sets
from watchfloor.llm.kernels.bit_slices import (
    to_bit_planes,
    unpack_bits,
    find_near_pairs,
)
from watchfloor.operators.skew import skew_aware_join
from watchfloor.sources.scratch import materialize

SEED = 42
# These batch sizes limit task memory and do not affect the results.
HASHES_PER_BATCH = 65_535
PROBES_PER_BATCH = 2048


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` words is joined by spaces
    and hashed with XXH64. A bit is set if it is set in more than half of the hashes. Shorter texts
    form a single shingle; null texts and texts without words have fingerprint 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value.as_py() or b"", shingle_words) for value in texts],
            pa.int64(),
        )

    return simhash(to_binary(text, lit("utf-8")))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    tile_side: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, hexadecimal ``fingerprint``, ``component_id`` and ``kept`` for every row.

    Fingerprints match if they differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest id in the connected component, and is null only if all its ids are null. ``kept`` marks
    the first-ranked document of each component. Null texts and texts without words share
    fingerprint 0, which matches like any other. Duplicate rows get the same result, and other
    columns are ignored. A task compares tiles of about ``tile_side`` by ``tile_side`` fingerprints;
    the tile size does not affect the result.
    """
    return _assign_components(docs, shingle_words, max_distance, tile_side).select(
        "doc_id",
        lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        "component_id",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    tile_side: int = 2048,
) -> DataFrame:
    """Keep the first-ranked row of each ``find_near_duplicates`` component, with all its columns.

    If several rows share that id and text, only one is kept.
    """
    duplicates_df = materialize(
        _assign_components(docs, shingle_words, max_distance, tile_side)
        .filter("first IS NOT NULL")
        .groupBy(*DOC_KEY_COLUMNS, "kept")
        .count()
        .filter("NOT kept OR count > 1"),
        "duplicates",
    )
    keyed_df = pack_columns(docs, **key_columns())
    flagged_df = skew_aware_join(
        keyed_df,
        duplicates_df,
        DOC_KEY_COLUMNS,
        spread_by="doc_hash",
        table_rows=duplicates_df.count(),
    )
    deduplicated_df = flagged_df.filter("kept IS NULL")
    if not duplicates_df.filter("kept").isEmpty():
        deduplicated_df = deduplicated_df.union(
            flagged_df.filter("kept").dropDuplicates(DOC_KEY_COLUMNS)
        )
    return unpack_columns(deduplicated_df)


def choose_band_masks(
    num_fingerprints: int, max_distance: int, tile_side: int
) -> list[int]:
    """Return signed bit masks such that any two matching fingerprints agree under at least one.

    The band count minimizes tile assignments for ``num_fingerprints`` random fingerprints. At
    distance 2, this gives three 21-bit keys up to a few billion fingerprints, then six 32-bit keys.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits.")

    def tiles_per_fingerprint(num_bands: int) -> float:
        bucket_size = num_fingerprints / 2 ** (
            64 * (num_bands - max_distance) / num_bands
        )
        return comb(num_bands, max_distance) * (1 + bucket_size / tile_side)

    num_bands = min(range(max_distance + 1, 65), key=tiles_per_fingerprint)
    boundaries = [64 * band // num_bands for band in range(num_bands + 1)]
    band_masks = [2**high - 2**low for low, high in pairwise(boundaries)]
    masks = [
        sum(subset) for subset in combinations(band_masks, num_bands - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_spanning_edges(
    nodes_df: DataFrame, num_nodes: int, max_distance: int, tile_side: int
) -> DataFrame:
    """Return edges (``node``, ``other``) spanning each component of distinct matching fingerprints.

    ``num_nodes`` is the row count of ``nodes_df``. It affects performance but not connectivity.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles, sides, fingerprints in _rebatch_by_tile(batches):
            roots = _find_tile_roots(
                tiles, sides, fingerprints.view(np.uint64), max_distance
            )
            is_non_root = roots != np.arange(len(roots))
            yield pa.record_batch(
                {
                    "node": fingerprints[is_non_root],
                    "other": fingerprints[roots[is_non_root]],
                }
            )

    return (
        _assign_tiles(
            nodes_df, choose_band_masks(num_nodes, max_distance, tile_side), tile_side
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "side", "node")
        .mapInArrow(compare_tiles, "node long, other long")
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_PER_BATCH):
        bit_counts += unpack_bits(hashes[start : start + HASHES_PER_BATCH]).sum(
            axis=0, dtype=np.uint16
        )
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_side: int
) -> DataFrame:
    """Return each row's key, fingerprint (``node``) and group ``first`` (null for singletons)."""
    node = fingerprint("text", shingle_words).alias("node")
    fingerprints_df = materialize(
        docs.select("doc_id", *named(key_columns()), node), "fingerprints"
    )
    current_doc = struct("doc_rank", "doc_hash", "doc_id")
    nodes_df = materialize(
        fingerprints_df.groupBy("node").agg(
            F.min(current_doc).alias("first"), count("*").alias("copies")
        ),
        "classes",
    )
    edges_df = find_spanning_edges(
        nodes_df.select("node"), nodes_df.count(), max_distance, tile_side
    )
    groups_df, row_count = find_duplicate_groups(nodes_df, edges_df)
    canonical_doc = coalesce("first", current_doc)
    return skew_aware_join(
        fingerprints_df, groups_df, ["node"], spread_by="doc_hash", table_rows=row_count
    ).withColumns(
        {"component_id": canonical_doc["doc_id"], "kept": canonical_doc == current_doc}
    )


def _assign_tiles(nodes_df: DataFrame, masks: list[int], tile_side: int) -> DataFrame:
    """Assign fingerprints to tiles so that any two that agree under one of ``masks`` share a tile.

    Each bucket is hash-partitioned into chunks, and each pair of chunks forms a tile. ``side`` is
    -1 or 1 to identify the chunk, or 0 when a chunk is compared with itself.
    """
    masked_values = [col("node").bitwiseAND(mask) for mask in masks]
    bucket_keys = ["mask", "value"]
    bucketed_df = nodes_df.select(
        "node", posexplode(array(*masked_values)).alias(*bucket_keys)
    )
    chunk_counts_df = bucketed_df.groupBy(*bucket_keys).agg(
        ceil(count("*") / tile_side).alias("chunks")
    )
    hot_buckets_df = materialize(chunk_counts_df.filter("chunks > 1"), "buckets")
    num_chunks = coalesce("chunks", lit(1))
    chunk = pmod(xxhash64("node"), num_chunks)
    other_chunk = col("other")
    return (
        skew_aware_join(
            bucketed_df,
            hot_buckets_df,
            bucket_keys,
            spread_by="node",
            table_rows=hot_buckets_df.count(),
        )
        .withColumn("other", explode(sequence(lit(0), num_chunks - 1)))
        .select(
            xxhash64(
                *bucket_keys, least(chunk, other_chunk), greatest(chunk, other_chunk)
            ).alias("tile"),
            signum(chunk - other_chunk).cast("long").alias("side"),
            "node",
        )
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input sorted by tile into column arrays, so that no tile spans two batches."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        columns = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_tile_start = np.searchsorted(columns[0], columns[0, -1])
        buffer = columns[:, last_tile_start:]
        if last_tile_start:
            yield columns[:, :last_tile_start]
    if buffer.size:
        yield buffer


def _find_tile_roots(
    tiles: np.ndarray, sides: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the lowest row index in each row's connected component within its tile."""
    indices = np.arange(len(tiles))
    stops = np.searchsorted(tiles, tiles, side="right")
    next_right = np.minimum.accumulate(
        np.where(sides > 0, indices, len(indices))[::-1]
    )[::-1]
    starts = np.select([sides < 0, sides == 0], [next_right, indices + 1], stops)
    bit_planes = to_bit_planes(fingerprints)
    roots = indices.copy()
    for offset in range(0, len(indices), PROBES_PER_BATCH):
        batch = slice(offset, offset + PROBES_PER_BATCH)
        probes, matches = find_near_pairs(
            fingerprints[batch], bit_planes, starts[batch], stops[batch], max_distance
        )
        union_sets(roots, probes + offset, matches)
    return roots
