"""Bit-sliced Hamming distances of 64-bit fingerprints, with 64 comparisons per machine word.

Fingerprints are stored transposed: a block of 64 becomes 64 bit planes, where plane ``b`` holds bit
``b`` of each fingerprint. The 64 distances from one fingerprint to a block are then accumulated in
parallel, in counters that are also bit planes.
"""

import numpy as np

from watchfloor.llm.kernels.arrays import concat_ranges

LANES = 64
ALL_LANES = np.uint64(2**64 - 1)
PLANES_BETWEEN_CHECKS = 8
# Candidates already match on a contiguous bit range. This stride checks the other bits early.
PLANE_ORDER = [i * 23 % 64 for i in range(64)]


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose unsigned fingerprints into bit planes, indexed by bit and block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    packed = np.packbits(unpack_bits(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def find_near_pairs(
    probes: np.ndarray,
    planes: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find pairs of probe ``i`` and stored fingerprint ``j`` within Hamming distance ``radius``.

    Probe ``i`` is compared with the fingerprints from ``starts[i]`` to ``stops[i]`` (exclusive).
    """
    block_counts = np.where(
        stops > starts, (stops - 1) // LANES - starts // LANES + 1, 0
    )
    probe_ids = np.repeat(np.arange(len(probes)), block_counts)
    block_ids = concat_ranges(starts // LANES, block_counts)
    # Reject lanes outside a probe's range up front.
    first_lane = block_ids * LANES
    rejected = ~_lane_mask_from(starts[probe_ids] - first_lane) | _lane_mask_from(
        stops[probe_ids] - first_lane
    )

    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    counter_bits = max(1, radius.bit_length())
    bias = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(probe_ids), ALL_LANES * (bias >> bit & 1))
        for bit in range(counter_bits)
    ]
    for offset in range(0, 64, PLANES_BETWEEN_CHECKS):
        probe_bits = probes[probe_ids]
        differences = [
            planes[plane_index][block_ids] ^ (probe_bits >> plane_index & 1) * ALL_LANES
            for plane_index in PLANE_ORDER[offset : offset + PLANES_BETWEEN_CHECKS]
        ]
        for left, right in zip(differences[::2], differences[1::2]):
            counters[0], carry = _carry_save_add(counters[0], left, right)
            for bit in range(1, counter_bits):
                counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
            rejected |= carry
        active = np.flatnonzero(rejected != ALL_LANES)
        probe_ids, block_ids, rejected, *counters = (
            x[active] for x in (probe_ids, block_ids, rejected, *counters)
        )
    match_rows, match_lanes = np.nonzero(unpack_bits(~rejected))
    return probe_ids[match_rows], block_ids[match_rows] * LANES + match_lanes


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bit planes and return the sum and carry planes."""
    partial_sum = a ^ b
    return partial_sum ^ c, a & b | partial_sum & c


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    shifted = ALL_LANES << np.clip(first_lane, 0, LANES - 1).astype(np.uint64)
    return np.where(first_lane < LANES, shifted, np.uint64(0))
