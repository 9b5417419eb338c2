"""Vector normalization and a recursive similarity join of two short, grid-ordered intervals."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from watchfloor.llm.kernels.arrays import lengths_to_offsets, concat_ranges, union_sets

# Intervals up to this length are compared with a single matrix multiplication.
LEAF_SIZE = 256


def normalize_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """L2-normalize finite, non-zero vectors, then truncate or zero-pad them to length ``dim``."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    starts = lengths_to_offsets(lengths)[:-1]
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), starts))
    values = np.ldexp(values, np.repeat(-exponents, lengths))
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), lengths)
    normalized = np.zeros((len(vectors), dim))
    normalized[np.arange(dim) < lengths[:, None]] = values[
        concat_ranges(starts, np.minimum(lengths, dim))
    ]
    return normalized


def center_by_group(rows: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Subtract the group mean from each row."""
    _, group_indices, sizes = np.unique(groups, return_inverse=True, return_counts=True)
    sums = np.add.reduceat(
        rows[np.argsort(group_indices, kind="stable")], lengths_to_offsets(sizes)[:-1]
    )
    return rows - (sums / sizes[:, None])[group_indices]


def count_links(
    unit_vectors: np.ndarray,
    projections: np.ndarray,
    copy_counts: np.ndarray,
    intervals: tuple[slice, slice],
    min_cosine: float,
    max_distance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's link count, weighted by its neighbors' ``copy_counts``, and its root.

    The root is the first row of its connected component. Rows are compared across the two
    ``intervals``, which must be identical or disjoint. ``projections`` holds the projected
    ``unit_vectors``; the projections of linked rows are at most ``max_distance`` apart.
    """
    link_counts = np.zeros(len(unit_vectors), np.int64)
    roots = np.arange(len(unit_vectors))
    for left, right in _find_candidate_leaf_pairs(
        projections, *intervals, max_distance
    ):
        is_linked = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        if left == right:
            is_linked = np.triu(is_linked, 1)
        if is_linked.any():
            link_counts[left] += is_linked @ copy_counts[right]
            link_counts[right] += copy_counts[left] @ is_linked
            left_indices, right_indices = np.nonzero(is_linked)
            union_sets(roots, left_indices + left.start, right_indices + right.start)
    return link_counts, roots


def _find_candidate_leaf_pairs(
    points: np.ndarray, left: slice, right: slice, max_distance: float
) -> Iterator[tuple[slice, slice]]:
    left_points = points[left]
    right_points = points[right]
    gaps = np.maximum(
        left_points.min(0) - right_points.max(0),
        right_points.min(0) - left_points.max(0),
    ).clip(0)
    if gaps @ gaps > max_distance**2:
        return
    if max(len(left_points), len(right_points)) <= LEAF_SIZE:
        yield left, right
        return
    for left_part in _bisect_interval(left):
        for right_part in _bisect_interval(right):
            if left_part.start <= right_part.start:
                yield from _find_candidate_leaf_pairs(
                    points, left_part, right_part, max_distance
                )


def _bisect_interval(interval: slice) -> list[slice]:
    if interval.stop - interval.start <= LEAF_SIZE:
        return [interval]
    middle = (interval.start + interval.stop) // 2
    return [slice(interval.start, middle), slice(middle, interval.stop)]
