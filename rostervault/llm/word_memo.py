"""Word-level cache that avoids tokenizing the same word repeatedly.

If a tokenizer provably never merges two adjacent bytes, a text can be split between them and the
parts encoded separately without changing the token ids. Most parts in a corpus are repeats.
"""

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES_PER_SLOT = 8
_WORDS_PER_CALL = 8_192


class WordCache:
    """Memoize a function's per-word results in a cache of about ``size`` bytes.

    ``can_split[a, b]`` indicates whether a text can be split between bytes a and b.
    """

    def __init__(
        self, func: Callable[[list[str]], pa.Array], can_split: np.ndarray, size: int
    ):
        self._function, self._size = func, size
        self._may_cut = can_split.ravel()
        self._words = pa.array([""])
        self._results = func([""])
        # Maps a word's hash slot to its cache index. A collision only causes a cache miss.
        self._guesses = np.zeros(size // _BYTES_PER_SLOT, np.int32)

    def apply(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the per-word results in order, and the offset of each text's first word."""
        # Otherwise Arrow retains memory from earlier batches and older copies of the cache.
        pa.default_memory_pool().release_unused()
        words, text_offsets = self._cut(texts)
        encoded = words.dictionary_encode()
        cache_indices = self._places(encoded.dictionary)
        return self._results.take(cache_indices).take(encoded.indices), text_offsets

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
        text_bounds = np.cumsum([0, *map(len, encoded)])
        content = b"".join(encoded)
        data = np.frombuffer(content, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        # Multi-byte whitespace is not identifiable by its last byte; check its possible lead bytes.
        is_boundary[2:] &= data[:-1] != 0xC2
        is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_bounds) - 1, pa.py_buffer(word_bounds), pa.py_buffer(content)
        )
        return words, np.searchsorted(word_bounds, text_bounds)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct words, computing results for any cache misses."""
        if self._words.nbytes + self._results.nbytes > self._size:
            # Frequent words tend to appear early, so evict the newer half.
            keep_count = max(len(self._words) // 2, 1)
            self._words, self._results = (
                self._words[:keep_count],
                self._results[:keep_count],
            )
            self._guesses[self._guesses >= keep_count] = 0
        texts = words.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(hash, texts), np.int64, len(texts)) % len(self._guesses)
        indices = self._guesses[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._words.take(indices), words)
        ).to_numpy()
        indices[misses] = len(self._words) + np.arange(len(misses))

        self._guesses[slots[misses]] = indices[misses]
        starts = range(0, len(misses), _WORDS_PER_CALL)
        results = [
            self._function(texts[misses[i : i + _WORDS_PER_CALL]].tolist())
            for i in starts
        ]
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._results = pa.concat_arrays([self._results, *results])
        return indices


def to_list_array(rows: Sequence[Sequence[int]]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.fromiter(chain.from_iterable(rows), np.int32)
    )


def concat_word_lists(
    word_lists: pa.ListArray, text_offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate per-word lists into one list per text."""
    return pa.ListArray.from_arrays(
        word_lists.offsets.take(text_offsets), word_lists.values
    )
