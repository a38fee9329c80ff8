"""Word-level token cache for tokenizers that never merge across word boundaries."""

import itertools
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from crewledger.llm import ragged

WordEncoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Frequent words appear early, so there is no eviction. A full cache uses about 70 MB.
_CAPACITY = 1 << 19
_MAX_CACHED_WORD_LENGTH = 48


class WordCache:
    """Cache for ``encode_words``, which maps an array of words to flat token ids and offsets."""

    def __init__(self, encode_words: WordEncoder):
        self._encode_words = encode_words
        self._known: dict[bytes, bytes] = {}

    def _packed_ids(self, words: list[bytes]) -> list[bytes]:
        results = list(map(self._known.get, words))
        miss_indices = [index for index, packed in enumerate(results) if packed is None]
        if miss_indices:
            new_words = [words[index] for index in miss_indices]
            ids, offsets = self._encode_words(pa.array(new_words, pa.binary()))
            encoded = ragged.split(ids.astype(np.int32).tobytes(), 4 * offsets)
            for index, packed in zip(miss_indices, encoded):
                results[index] = packed
            cacheable = (
                entry
                for entry in zip(new_words, encoded)
                if len(entry[0]) <= _MAX_CACHED_WORD_LENGTH
            )
            self._known.update(
                itertools.islice(cacheable, _CAPACITY - len(self._known))
            )
        return results

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for a batch of texts. Each text also starts a new word."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = ragged.to_binary(data, word_offsets).dictionary_encode()
        packed = self._packed_ids(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        word_indices = words.indices.to_numpy()
        token_indices = ragged.ranges(
            ragged.lengths_to_offsets(lengths)[word_indices], lengths[word_indices]
        )
        ids = np.frombuffer(b"".join(packed), np.int32)[token_indices]
        return (
            ids,
            ragged.lengths_to_offsets(lengths[word_indices])[
                np.searchsorted(word_offsets, offsets)
            ],
        )
