"""Cache token IDs per word, since a corpus's vocabulary is far smaller than its word count."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketframe.llm.batches import Words

TOKEN_IDS = pa.list_(pa.int32())

_WORDS_PER_CALL = 2048


class WordTokenCache:
    """Caches each word's token IDs, evicting above `max_bytes`. Caching never affects results."""

    def __init__(
        self,
        encode: Callable[[list[str]], Sequence[Sequence[int]]],
        max_bytes: int = 64 << 20,
    ) -> None:
        self._encode, self._max_bytes = encode, max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS)

    def encode(self, words: Words) -> pa.ListArray:
        """Return the concatenated token IDs of each text's words."""
        ids_per_word = self._ids_of(words.vocabulary.cast(pa.string())).take(
            words.codes
        )
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.bounds), ids_per_word.values
        )

    def _ids_of(self, vocabulary: pa.Array) -> pa.ListArray:
        # Probe with the cached words so that the hash table is built on the smaller side.
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )

        misses = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        chunks = (
            misses.slice(i, _WORDS_PER_CALL)
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        new_ids = [
            pa.array(self._encode(chunk.to_pylist()), TOKEN_IDS) for chunk in chunks
        ]
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, *new_ids])

        ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._words, self._ids = vocabulary, ids
        return ids
