"""Byte-pair encoding (BPE) merges using a segment tree over the byte positions of a piece.

A position is live if a token starts there. Its leaf stores the rank of merging that token with the
next, with the position in the low bits, so the minimum at the root is the leftmost pair of lowest
rank. A merge updates three leaves: those of the two merged tokens and that of the previous live
position. A piece of n bytes therefore takes O(n log n) time.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from watchfloor.llm.kernels.arrays import (
    to_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)

TOMBSTONE = -1
NO_RANK = 1 << 24
# Pieces up to the largest of these widths are merged in vectorized batches, one tree per piece.
LOCKSTEP_WIDTHS = (2, 4, 8, 16, 32, 64)
LEAVES_PER_BATCH = 1 << 16


class BpeMerger:
    """Applies BPE merges for a vocabulary in which each token's id is its merge rank."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        ranks = {token: rank for rank, token in enumerate(tokens)}
        merge_ranks = {
            ranks[token[:split]] * NO_RANK + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._tokens = pa.array(tokens, pa.binary())
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._joined = merge_ranks
        self._pairs = pd.Index(list(merge_ranks), dtype=np.int64)
        self._pair_ranks = np.array([*merge_ranks.values(), NO_RANK], np.int32)

    def encode(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each non-empty piece. Pieces in the vocabulary skip merging."""
        data, offsets = to_bytes_and_offsets(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(TOMBSTONE).to_numpy()
        ids = np.full(len(data), TOMBSTONE, np.int32)
        ids[starts] = vocab_ids
        for width in LOCKSTEP_WIDTHS:
            bucket = np.flatnonzero(
                (vocab_ids == TOMBSTONE) & (lengths > width // 2) & (lengths <= width)
            )
            for batch_start in range(0, len(bucket), LEAVES_PER_BATCH // width):
                batch = bucket[batch_start:][: LEAVES_PER_BATCH // width]
                positions = concat_ranges(starts[batch], lengths[batch])
                valid_mask = np.arange(width + 1) < lengths[batch, None]
                rows = np.full(valid_mask.shape, TOMBSTONE, np.int64)
                rows[valid_mask] = self._byte_ids[data[positions]]
                ids[positions] = self._merge_rows(rows)[valid_mask]
        for piece_index in np.flatnonzero(
            (vocab_ids == TOMBSTONE) & (lengths > LOCKSTEP_WIDTHS[-1])
        ):
            span = slice(offsets[piece_index], offsets[piece_index + 1])
            ids[span] = self._merge_one(self._byte_ids[data[span]].tolist())
        is_live = ids != TOMBSTONE
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_live)[offsets], ids[is_live]
        )

    def _merge_one(self, ids: list[int]) -> list[int]:
        """Merge one piece of any length. Positions removed by a merge become ``TOMBSTONE``."""
        width, get_rank = len(ids), self._joined.get
        # One tombstone is the sentinel for both ends of the circular doubly linked list.
        ids = [*ids, TOMBSTONE]
        next_pos = [*range(1, width + 1), 0]
        prev_pos = [width, *range(width)]

        def compute_leaf(pos: int) -> int:
            return (
                get_rank(ids[pos] * NO_RANK + ids[next_pos[pos]], NO_RANK) * width + pos
            )

        def update_tree(pos: int) -> None:
            node, min_value = width + pos, compute_leaf(pos)
            while node and tree[node] != min_value:
                tree[node] = min_value
                min_value = min(min_value, tree[node ^ 1])
                node >>= 1

        tree = [0] * width + [compute_leaf(pos) for pos in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < NO_RANK * width:
            rank, pos = divmod(tree[1], width)
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos] = rank, TOMBSTONE
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            update_tree(removed_pos)
            update_tree(pos)
            if pos:
                update_tree(prev_pos[pos])
        return ids[:-1]

    def _merge_rows(self, rows: np.ndarray) -> np.ndarray:
        """Vectorized ``_merge_one``. Each row has a power-of-two width plus one tombstone slot."""
        num_rows, width = len(rows), rows.shape[1] - 1
        ids = rows.ravel()
        next_pos = np.arange(1, ids.size + 1)
        prev_pos = np.arange(-1, ids.size - 1)
        trees = np.empty((num_rows, 2 * width), np.int32)
        trees[:, width:] = self._ranks(rows[:, :-1], rows[:, 1:]) * width + np.arange(
            width
        )
        for node in range(width - 1, 0, -1):
            np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1], out=trees[:, node])
        nodes = trees.ravel()
        active_rows = np.arange(num_rows)
        while len(active_rows := active_rows[trees[active_rows, 1] < NO_RANK * width]):
            rank, pos_in_row = np.divmod(trees[active_rows, 1], width)
            row_start = active_rows * (width + 1)
            tree_start = active_rows * (2 * width)
            pos = row_start + pos_in_row
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos] = rank, TOMBSTONE
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            changed_pos = np.stack(
                [removed_pos, pos, np.maximum(prev_pos[pos], row_start)]
            )
            pos_in_row = changed_pos - row_start
            node = width + pos_in_row
            ranks = self._ranks(ids[changed_pos], ids[next_pos[changed_pos]])
            nodes[tree_start + node] = ranks * width + pos_in_row
            for _ in range(width.bit_length() - 1):
                child, node = tree_start + node, node >> 1
                nodes[tree_start + node] = np.minimum(nodes[child], nodes[child ^ 1])
        return rows

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_indices = self._pairs.get_indexer((left * NO_RANK + right).ravel())
        return self._pair_ranks[pair_indices].reshape(left.shape)
