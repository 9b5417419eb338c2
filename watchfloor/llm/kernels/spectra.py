"""The blended-spectrum presence kernel: the number of distinct character n-grams, up to a maximum
length, that two texts share, normalized by the geometric mean of their distinct n-gram counts.
"""

from collections.abc import Sequence

import numpy as np

# N-grams are hashed to this many bits, which bounds spectrum and model size for any input.
NGRAM_HASH_BITS = 20
GOLDEN_MULTIPLIER = np.uint32(0x9E3779B1)
# Per-task memory limits. These do not affect results.
CHARACTERS_PER_STEP = 1 << 18
NGRAMS_PER_BATCH = 8192


def ngram_spectrum(text: str, max_ngram_length: int) -> np.ndarray:
    """Return the sorted, distinct n-gram hashes of the full text, lowercased and space-padded."""
    text = f" {text.lower()} "
    spectrum = np.empty(0, np.uint32)
    for start in range(0, len(text), CHARACTERS_PER_STEP):
        chunk = text[start : start + CHARACTERS_PER_STEP + max_ngram_length - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        hashes = [spectrum]
        state = np.ones(len(code_points) + 1, np.uint32)
        for offset in range(max_ngram_length):
            state = (state[:-1] + code_points[offset:]) * GOLDEN_MULTIPLIER
            hashes.append(state >> 32 - NGRAM_HASH_BITS)
            state ^= state >> 15
        spectrum = np.sort(np.concatenate(hashes))
        spectrum = spectrum[np.append(True, spectrum[1:] != spectrum[:-1])]
    return spectrum


class NgramIndex:
    """Maps landmark n-grams to dense ids. Other n-grams do not contribute to kernel values."""

    def __init__(self, ngrams: np.ndarray) -> None:
        self._unknown = len(ngrams)
        self._numbers = np.full(1 << NGRAM_HASH_BITS, self._unknown, np.int32)
        self._numbers[ngrams] = np.arange(len(ngrams))

    def presence(self, spectra: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return a batch's normalized presence matrix and the n-gram id of each column.

        Only n-grams that occur in the batch get a column.
        """
        sizes = np.array([len(ngrams) for ngrams in spectra])
        ngram_ids = self._numbers.take(np.concatenate(spectra))
        is_used = np.zeros(self._unknown + 1, bool)
        is_used[ngram_ids] = is_used[-1] = True
        used_ids = np.flatnonzero(is_used)
        column_indices = np.empty(len(is_used), np.int64)
        column_indices[used_ids] = np.arange(len(used_ids))
        matrix = np.zeros((len(spectra), len(used_ids)))
        flat_indices = np.repeat(
            np.arange(len(spectra)) * len(used_ids), sizes
        ) + column_indices.take(ngram_ids)
        matrix.put(flat_indices, np.repeat(sizes**-0.5, sizes))
        return matrix[:, :-1], used_ids[:-1]


class Landmarks:
    """The kernel's reference texts, stored as a packed bit matrix of n-grams by landmarks."""

    def __init__(self, spectra: Sequence[np.ndarray]) -> None:
        self.grams = np.unique(np.concatenate(spectra))
        self._scales = np.array([len(ngrams) ** -0.5 for ngrams in spectra])
        self._bits = np.zeros((len(self.grams), (len(spectra) + 7) // 8), np.uint8)
        for landmark, ngrams in enumerate(spectra):
            self._bits[np.searchsorted(self.grams, ngrams), landmark // 8] |= (
                128 >> landmark % 8
            )

    def kernel(self, spectra: Sequence[np.ndarray], index: NgramIndex) -> np.ndarray:
        """Compute the kernel matrix for a batch of texts, with one column per landmark."""
        presence, used_ids = index.presence(spectra)
        kernel_matrix = np.zeros((len(spectra), len(self._scales)))
        for batch in np.array_split(
            np.arange(len(used_ids)), len(used_ids) // NGRAMS_PER_BATCH + 1
        ):
            kernel_matrix += presence[:, batch] @ self._features(used_ids[batch])
        return kernel_matrix

    def folded(self, coefficients: np.ndarray) -> np.ndarray:
        """Return per-n-gram weights such that ``presence @ weights == kernel @ coefficients``."""
        batches = np.array_split(
            np.arange(len(self.grams)), len(self.grams) // NGRAMS_PER_BATCH + 1
        )
        return np.vstack([self._features(batch) @ coefficients for batch in batches])

    def _features(self, ngram_ids: np.ndarray) -> np.ndarray:
        return (
            np.unpackbits(self._bits[ngram_ids], axis=1, count=len(self._scales))
            * self._scales
        )
