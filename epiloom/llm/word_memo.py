"""Per-word token cache for tokenizers whose tokens never cross word boundaries."""

from collections.abc import Callable, Iterable, Sequence
from itertools import islice
from struct import pack

import numpy as np
import pyarrow as pa

from epiloom.llm.tasks import get_offsets_and_values

# Limit each worker's cache to about 170 MB. Uncached words are tokenized on demand.
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_BYTES = 48


class WordTokenCache:
    """A bounded cache around a function that maps words to token ids."""

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[Sequence[int]]],
        capacity: int = MAX_CACHED_WORDS,
    ):
        self._encode = encode
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, words: pa.BinaryArray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and token ids. Text t is `words[word_offsets[t]:word_offsets[t + 1]]`."""
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = np.fromiter(
            map(self._known.get, unique_words), object, len(unique_words)
        )
        misses = np.flatnonzero(np.equal(packed_ids, None))
        encoded = self._encode([word.decode() for word in unique_words[misses]])
        packed_ids[misses] = np.fromiter(
            (pack(f"<{len(ids)}i", *ids) for ids in encoded), object
        )
        self._remember(unique_words[misses], packed_ids[misses])
        offsets, ids = get_offsets_and_values(
            pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices), "<i4"
        )
        return offsets[word_offsets], ids

    def _remember(self, words: np.ndarray, packed_ids: np.ndarray) -> None:
        cache = self._known
        cache.update(
            entry
            for entry in zip(words, packed_ids)
            if len(entry[0]) <= MAX_CACHED_WORD_BYTES
        )
        if len(cache) > self._capacity:
            # Frequent words tend to appear early, so evict the newest entries.
            for word in list(islice(cache, self._capacity * 4 // 5, None)):
                del cache[word]
