"""Cache that tokenizes each distinct word once instead of once per occurrence."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

from watchfloor.llm.kernels.arrays import concat_lists_by_offsets, slice_by_bytes

# Per-task memory limits. These do not affect results.
REMEMBERED_BYTES = 24 * 1024 * 1024
TEXT_BYTES_PER_BATCH = 8 * 1024 * 1024
NEW_WORD_BYTES_PER_CALL = 512 * 1024
TEXTS_PER_OUTPUT_BATCH = 256


class WordTokenCache:
    """Caches token ids for the first words a task sees, which include the frequent ones."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]) -> None:
        self._encode_words = encode_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.ListArray) -> Iterator[pa.ListArray]:
        """Yield each text's token ids in small batches. Each input text is a list of words."""
        word_indices, token_ids = self._look_up(texts.values.cast(pa.string()))
        for batch_start in range(0, len(texts), TEXTS_PER_OUTPUT_BATCH):
            offsets = texts.offsets[
                batch_start : batch_start + TEXTS_PER_OUTPUT_BATCH + 1
            ]
            ids_per_word = token_ids.take(
                word_indices[offsets[0].as_py() : offsets[-1].as_py()]
            )
            yield concat_lists_by_offsets(
                ids_per_word, pc.subtract(offsets, offsets[0])
            )

    def _look_up(self, words: pa.Array) -> tuple[pa.Array, pa.ListArray]:
        """Return each word's dictionary index and the token ids of each dictionary entry."""
        if not len(words):
            return pa.array([], pa.int32()), self._ids
        # Indices are assigned in order of first appearance, so new words follow cached words.
        dict_encoded = (
            pa.chunked_array([self._words, words]).dictionary_encode().chunks[-1]
        )
        # Otherwise Arrow's allocator retains the hash table's memory and the executor can't use it.
        pa.default_memory_pool().release_unused()
        new_words = dict_encoded.dictionary[len(self._words) :]
        token_ids = self._ids
        if len(new_words):
            new_ids = map(
                self._encode_words, slice_by_bytes(new_words, NEW_WORD_BYTES_PER_CALL)
            )
            token_ids = pa.concat_arrays([token_ids, *new_ids])
        if dict_encoded.dictionary.nbytes + token_ids.nbytes <= REMEMBERED_BYTES:
            self._words, self._ids = dict_encoded.dictionary, token_ids
        return dict_encoded.indices, token_ids
