"""Test that bitmask-based isolation forest scoring matches a reference tree traversal."""

import numpy as np
import pytest

from watchfloor.model.trees import Forest, average_path_length, grow_tree, iter_leaves

FEATURE_NAMES = ("a", "b", "c")


def reference_path_length(nodes, row):
    node, depth = nodes[0], 0
    while node["feature"]:
        goes_left = row[FEATURE_NAMES.index(node["feature"])] <= node["cut"]
        node = nodes[node["left_child" if goes_left else "right_child"]]
        depth = depth + 1
    return depth + average_path_length(node["n_rows"])


def build_random_tree(sample_size, rng):
    nodes = grow_tree(rng.random((sample_size, len(FEATURE_NAMES))), FEATURE_NAMES, rng)
    return [{"feature": None} | node for node in nodes]


@pytest.mark.parametrize("sample_size", [2, 40, 256, 3000])
def test_scores_match_traversal_for_single_and_multi_word_bitmasks(sample_size):
    rng = np.random.default_rng(sample_size)
    trees = [build_random_tree(sample_size, rng) for _ in range(50)]
    rows_at_thresholds = [[tree[0]["cut"]] * len(FEATURE_NAMES) for tree in trees]
    rows = np.vstack(
        [rng.uniform(-0.2, 1.2, (500, len(FEATURE_NAMES))), rows_at_thresholds]
    )

    path_lengths = np.array(
        [[reference_path_length(tree, row) for tree in trees] for row in rows]
    )
    expected = -(2 ** (-path_lengths.mean(axis=1) / average_path_length(sample_size)))
    forest = Forest([iter_leaves(tree, sample_size, FEATURE_NAMES) for tree in trees])
    assert forest.raw_scores(rows) == pytest.approx(expected, rel=1e-12)


def test_scores_are_independent_of_batching():
    rng = np.random.default_rng(0)
    forest = Forest(
        [
            iter_leaves(build_random_tree(256, rng), 256, FEATURE_NAMES)
            for _ in range(30)
        ]
    )
    rows = rng.random((4100, len(FEATURE_NAMES)))
    batch_scores = [
        forest.raw_scores(batch) for batch in np.split(rows, [1, 1, 8, 2500])
    ]
    assert np.array_equal(np.concatenate(batch_scores), forest.raw_scores(rows))


def test_rejects_cyclic_nodes():
    cyclic_nodes = [{"feature": "a", "cut": 0.0, "left_child": 0, "right_child": 0}]
    with pytest.raises(ValueError, match="tree"):
        list(iter_leaves(cyclic_nodes, 2, FEATURE_NAMES))
