"""A fixed-size cache that maps words to token IDs, with vectorized lookups.

Word frequencies are long-tailed, so it is worth caching millions of words. Flat arrays use a third
of the memory per word that a dict would.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.arrays import unflatten_bytes, flatten_bytes, hash_strings

_SLOTS_PER_WORD = 4
_BYTES_PER_STRING = 20


class WordCache:
    """A direct-mapped cache in which each hash slot points to its latest entry. The cache is cleared when full."""

    def __init__(self, capacity: int = 2 << 20):
        self._capacity = capacity
        self._clear()

    def get(self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Look up ``words``, which must be distinct and non-empty, calling ``compute`` for cache misses."""
        slots = hash_strings(words) % np.uint64(len(self._entries))
        entries = self._entries[slots]
        is_miss = pc.not_equal(self._words.take(entries), words)
        new_words = words.filter(is_miss)
        new_values = compute(new_words)
        values = pc.replace_with_mask(self._values.take(entries), is_miss, new_values)
        if self._words.has_room(new_words) and self._values.has_room(new_values):
            self._entries[slots[is_miss.to_numpy(zero_copy_only=False)]] = (
                self._words.append(new_words)
            )
            self._values.append(new_values)
        else:
            self._clear()
        return values

    def _clear(self) -> None:
        self._entries = np.zeros(_SLOTS_PER_WORD * self._capacity, np.int32)
        self._words, self._values = _StringPool(self._capacity), _StringPool(
            self._capacity
        )


class _StringPool:
    """Indexed byte strings in a preallocated buffer. Index 0 is an empty sentinel that unused slots point to."""

    def __init__(self, capacity: int):
        self._data = np.empty(_BYTES_PER_STRING * capacity, np.uint8)
        self._edges = np.zeros(capacity + 2, np.int64)
        self._count = 1

    def take(self, indices: np.ndarray) -> pa.Array:
        return unflatten_bytes(self._data, self._edges[: self._count + 1]).take(indices)

    def has_room(self, strings: pa.Array) -> bool:
        n_bytes = self._edges[self._count] + len(flatten_bytes(strings)[0])
        return self._count + len(strings) < len(self._edges) and n_bytes <= len(
            self._data
        )

    def append(self, strings: pa.Array) -> np.ndarray:
        (data, offsets), start_index, used_bytes = (
            flatten_bytes(strings),
            self._count,
            self._edges[self._count],
        )
        self._count += len(strings)
        self._data[used_bytes : used_bytes + len(data)] = data
        self._edges[start_index : self._count + 1] = used_bytes + offsets
        return np.arange(start_index, self._count)
