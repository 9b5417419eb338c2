"""NumPy routines that run on executors to grow an isolation tree and to score a batch.

See Liu, Ting and Zhou, "Isolation Forest", 2008. Leaves are looked up with bitmasks instead of
tree traversal, following Lucchese et al., "QuickScorer", 2015.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

EULER_GAMMA = 0.5772156649
WORD_BITS = 64
# Index size is quadratic in the number of words, so a forest is split across several indexes.
WORDS_PER_INDEX = 32
# Small enough for a batch's bitmasks to fit in the CPU cache.
ROWS_PER_BATCH = 2000

# Pickle this module by value with the task closure, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def average_path_length(row_count: int) -> float:
    """Return the expected number of further splits needed to isolate one of ``row_count`` rows."""
    if row_count <= 2:
        return float(row_count == 2)
    return 2 * (math.log(row_count - 1) + EULER_GAMMA) - 2 * (row_count - 1) / row_count


def grow_tree(
    sample: np.ndarray, features: Sequence[str], rng: np.random.Generator
) -> list[dict]:
    """Grow an isolation tree on ``sample`` (rows by features) and return its nodes, root first.

    Each internal node splits on a random non-constant feature at a threshold drawn uniformly from
    its range. Leaf nodes contain only ``n_rows``.
    """
    max_depth = math.ceil(math.log2(len(sample)))
    nodes = []
    queue = [(sample, 0)]
    for rows, depth in queue:
        node = {"n_rows": len(rows)}
        nodes.append(node)
        low, high = rows.min(axis=0), rows.max(axis=0)
        splittable_columns = np.flatnonzero(low < high)
        if depth == max_depth or not len(splittable_columns):
            continue
        column = splittable_columns[rng.integers(len(splittable_columns))]
        max_split = np.nextafter(high[column], low[column])
        split = float(min(rng.uniform(low[column], high[column]), max_split))
        node.update(
            feature=features[column],
            cut=split,
            left_child=len(queue),
            right_child=len(queue) + 1,
        )
        left_mask = rows[:, column] <= split
        queue += [(rows[left_mask], depth + 1), (rows[~left_mask], depth + 1)]
    return nodes


class Leaf(NamedTuple):
    """A leaf that matches rows where ``low < value <= high`` for every feature."""

    low: list[float]
    high: list[float]
    relative_length: float


def iter_leaves(
    nodes: Sequence[dict], sample_size: int, features: Sequence[str]
) -> Iterator[Leaf]:
    """Yield the leaves of a root-first node list, with their normalised path lengths."""
    avg_length = average_path_length(sample_size)
    stack = [(nodes[0], 0, [-math.inf] * len(features), [math.inf] * len(features))]
    while stack:
        node, depth, low, high = stack.pop()
        if depth >= len(nodes):
            raise ValueError("The nodes do not form a tree.")
        if node["feature"] is None:
            path_length = depth + average_path_length(node["n_rows"])
            # A single-row tree isolates nothing, so every row gets the average path length.
            yield Leaf(low, high, path_length / avg_length if avg_length else 1.0)
            continue
        column = features.index(node["feature"])
        left_high, right_low = high.copy(), low.copy()
        left_high[column] = min(high[column], node["cut"])
        right_low[column] = max(low[column], node["cut"])
        stack.append((nodes[node["left_child"]], depth + 1, low, left_high))
        stack.append((nodes[node["right_child"]], depth + 1, right_low, high))


class LeafIndex:
    """Bitmap index of the leaves that cover each interval between a feature's split points.

    Each word holds leaves from a single tree, so at most one of its bits is set for all features.
    """

    def __init__(self, words: Sequence[Sequence[Leaf]]) -> None:
        low, high = np.full((2, len(words), WORD_BITS, len(words[0][0].low)), math.inf)
        # The last slot is a sentinel for a word with no bits set.
        self._lengths = np.zeros((len(words), WORD_BITS + 1))
        for i, word in enumerate(words):
            slots = i, slice(len(word))
            low[slots], high[slots], self._lengths[slots] = zip(*word)
        self._cuts, self._masks = [], []
        for column in range(low.shape[2]):
            # An adjacent leaf may be in another index, so use both bounds as split points.
            splits = np.union1d([low[..., column], high[..., column]], [math.inf])
            interval_ends = splits[:, None, None]
            is_covered = (low[..., column] < interval_ends) & (
                interval_ends <= high[..., column]
            )
            self._cuts.append(splits)
            self._masks.append(
                np.packbits(is_covered, axis=2, bitorder="little").view("<u8")[..., 0]
            )

    def total_length(self, rows: np.ndarray) -> np.ndarray:
        """Sum the normalised path lengths of the matching leaves for each row."""
        leaf_mask = ~np.uint64(0)
        for values, splits, masks in zip(rows.T, self._cuts, self._masks):
            leaf_mask &= masks.take(
                np.searchsorted(splits, values), axis=0, mode="clip"
            )
        word_offsets = np.arange(0, self._lengths.size, WORD_BITS + 1)
        return self._lengths.take(word_offsets + np.bitwise_count(leaf_mask - 1)).sum(
            axis=1
        )


class Forest:
    """An isolation forest indexed for batch scoring, built from each tree's ``iter_leaves``."""

    def __init__(self, trees: Sequence[Iterator[Leaf]]) -> None:
        words = [word for tree in trees for word in batched(tree, WORD_BITS)]
        self._indexes = [LeafIndex(group) for group in batched(words, WORDS_PER_INDEX)]
        self._tree_count = len(trees)

    def raw_scores(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's negated isolation score: near -1 for outliers, nearer 0 for inliers."""
        total_lengths = np.zeros(len(rows))
        for start in range(0, len(rows), ROWS_PER_BATCH):
            batch_slice = slice(start, start + ROWS_PER_BATCH)
            for index in self._indexes:
                total_lengths[batch_slice] += index.total_length(rows[batch_slice])
        return -np.exp2(-total_lengths / self._tree_count)
