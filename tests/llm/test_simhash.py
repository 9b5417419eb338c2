"""Tests for SimHash fingerprints, bit-sliced comparison and connected components."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    create_documents_df,
    keeps_clashing_columns,
    create_edge_case_df,
    reference_connected_components,
    create_padded_df,
)
from tests.support import column, rows
from watchfloor.llm import queries
from watchfloor.llm.kernels.bit_slices import to_bit_planes, find_near_pairs
from watchfloor.llm.simhash import (
    drop_near_duplicates,
    choose_band_masks,
    find_near_duplicates,
    find_spanning_edges,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2)) if words
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_near_pairs(fingerprints, radius):
    pairs = combinations(enumerate(fingerprints), 2)
    return [
        (i, j)
        for (i, left), (j, right) in pairs
        if (left ^ right).bit_count() <= radius
    ]


def generate_clustered_fingerprints(rng, count):
    """Generate distinct fingerprints by flipping a few bits of existing ones."""
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints = list({*fingerprints, rng.choice(fingerprints) ^ flip_mask})
    return fingerprints


def test_simhash_dedup_query_matches_brute_force(spark, data_dir, documents):
    fingerprints = [reference_fingerprint(row["text"]) for row in documents]
    component_roots = reference_connected_components(
        len(fingerprints), brute_force_near_pairs(fingerprints, 2)
    )
    actual = rows(queries.simhash_dedup(spark, data_dir), "doc_id")
    assert [row["fingerprint"] for row in actual] == [
        f"{value:016x}" for value in fingerprints
    ]
    assert [row["component_id"] for row in actual] == [
        documents[i]["doc_id"] for i in component_roots
    ]


def test_fingerprints_handle_short_texts_ties_and_non_ascii(spark):
    texts = ["One", "one\tTWO", "a b c d", "É é\xa0x", "é é\xa0x", "a b c " * 30_000]
    actual = column(
        find_near_duplicates(create_documents_df(spark, texts)), "fingerprint", "doc_id"
    )
    assert actual == [f"{reference_fingerprint(text):016x}" for text in texts]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_find_near_pairs_matches_brute_force_within_ranges(radius):
    rng = Random(radius)
    fingerprints = generate_clustered_fingerprints(rng, 200) * 2
    stops = np.array([rng.randint(0, len(fingerprints)) for _ in fingerprints])
    fingerprint_array = np.array(fingerprints, np.uint64)
    actual = find_near_pairs(
        fingerprint_array,
        to_bit_planes(fingerprint_array),
        np.arange(len(fingerprints)) + 1,
        stops,
        radius,
    )
    assert list(zip(*actual)) == [
        (i, j) for i, j in brute_force_near_pairs(fingerprints, radius) if j < stops[i]
    ]


@pytest.mark.parametrize("count", [0, 10**6, 10**11, 10**14])
@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_fingerprints_within_radius_share_a_band(count, radius):
    masks = choose_band_masks(count, radius, 2048)
    for bits in combinations(range(64), radius):
        diff_mask = sum(1 << bit for bit in bits)
        assert not all(mask & diff_mask for mask in masks)


def test_band_width_grows_with_corpus_size():
    def get_band_widths(count):
        return sorted(
            (mask % 2**64).bit_count() for mask in choose_band_masks(count, 2, 2048)
        )

    assert get_band_widths(10**6) == [21, 21, 22]
    assert get_band_widths(5 * 10**10) == [32] * 6


@pytest.mark.parametrize("count", [500, 10**11])
@pytest.mark.parametrize(("radius", "tile_side"), [(2, 16), (3, 2048)])
def test_skewed_buckets_preserve_connected_components(
    spark, large_scale, configure, count, radius, tile_side
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    fingerprints = generate_clustered_fingerprints(Random(8), 500)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    nodes_df = create_padded_df(spark, "node long", zip(signed_fingerprints))
    edges = find_spanning_edges(nodes_df, count, radius, tile_side).collect()
    actual = reference_connected_components(
        500, [map(signed_fingerprints.index, edge) for edge in edges]
    )
    assert actual == reference_connected_components(
        500, brute_force_near_pairs(fingerprints, radius)
    )


def test_handles_edge_case_rows(spark, any_scale):
    actual = rows(find_near_duplicates(create_edge_case_df(spark)))
    assert {(row["doc_id"], row["component_id"]) for row in actual} == {
        *[(-(2**63), -(2**63)), (4, 4), (5, 5), (None, 4)],
        *[(blank_doc_id, 1) for blank_doc_id in (1, 2, 3, None)],
    }
    assert (
        len(actual) == 10 and sum(row["fingerprint"] == "0" * 16 for row in actual) == 4
    )
    deduplicated = rows(drop_near_duplicates(create_edge_case_df(spark)), "doc_id")
    assert [row["doc_id"] for row in deduplicated] == [-(2**63), 1, 4, 4, 5]
    assert keeps_clashing_columns(deduplicated)


def test_handles_empty_input(spark):
    assert rows(drop_near_duplicates(create_documents_df(spark, []))) == []
