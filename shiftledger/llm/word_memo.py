"""Cache token IDs by word to avoid re-encoding words that recur throughout a corpus.

Words and IDs are stored in flat arrays, which use a quarter of the memory of a dict and allow
vectorized lookups over a whole batch.
"""

from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shiftledger.llm.arrays import sizes_to_offsets, from_binary
from shiftledger.llm.words import hash_ranges

DEFAULT_CACHE_CAPACITY = 2_000_000
# In languages written without spaces, a "word" is a whole sentence, and caching it wastes memory.
MAX_WORD_LENGTH = 32

_EMPTY_SLOT = -1


class WordEncodingCache:
    """Encodes texts word by word, passing only cache misses to `encode_fn`.

    At `capacity`, the newest half of the entries is evicted, since frequent words tend to be cached
    early. Lookups compare the word's bytes, so hash collisions cannot cause false hits.
    """

    def __init__(
        self,
        encode_fn: Callable[[list[bytes]], Iterable[bytes]],
        capacity: int = DEFAULT_CACHE_CAPACITY,
    ):
        self._encode = encode_fn
        self._capacity = capacity
        self._words = _BinaryColumnBuilder()
        self._ids = _BinaryColumnBuilder()
        self._slots = np.full(2 * capacity + 1, _EMPTY_SLOT, np.int32)

    def packed_ids(self, texts: pa.ListArray) -> list[bytes]:
        """Return the concatenated packed token IDs of each text, given as a list of words."""
        if len(self._words) == self._capacity:
            self._forget_from(self._capacity // 2)
        dict_encoded = pc.dictionary_encode(texts.values.cast(pa.binary()))
        ids_per_word = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(texts.offsets, ids_per_word), b""
        ).to_pylist()

    def _ids_of(self, words: pa.Array) -> pa.Array:
        entry_indices, slots = self._find(words)
        is_miss = entry_indices == _EMPTY_SLOT
        new_words = words.filter(is_miss)
        encoded = self._encode(new_words.to_numpy(zero_copy_only=False).tolist())
        new_ids = pa.array(encoded, pa.binary())
        cached_ids = self._ids.take(pa.array(entry_indices, mask=is_miss))
        self._remember(new_words, new_ids, slots[is_miss])
        return pc.replace_with_mask(cached_ids, is_miss, new_ids)

    def _find(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Look up words by linear probing; return each word's entry index and last probed slot."""
        offsets = sizes_to_offsets(pc.binary_length(words).to_numpy())
        padded = from_binary(words, "u1").tobytes() + bytes(8)
        slots = (
            hash_ranges(padded, offsets[:-1], offsets[1:]) % len(self._slots)
        ).astype(np.int64)
        pending = np.arange(len(words))
        while len(pending := pending[self._slots[slots[pending]] != _EMPTY_SLOT]):
            cached_words = self._words.take(self._slots[slots[pending]])
            is_collision = pc.not_equal(cached_words, words.take(pending))
            pending = pending[is_collision.to_numpy(zero_copy_only=False)]
            slots[pending] = (slots[pending] + 1) % len(self._slots)
        return self._slots[slots], slots

    def _remember(self, words: pa.Array, ids: pa.Array, slots: np.ndarray) -> None:
        """Insert at most one word per slot. Colliding words can be cached when they next occur."""
        cacheable_indices = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= MAX_WORD_LENGTH
        )
        _, first_per_slot = np.unique(slots[cacheable_indices], return_index=True)
        insert_indices = cacheable_indices[first_per_slot][
            : self._capacity - len(self._words)
        ]
        self._slots[slots[insert_indices]] = len(self._words) + np.arange(
            len(insert_indices)
        )
        self._words.extend(words.take(insert_indices))
        self._ids.extend(ids.take(insert_indices))

    def _forget_from(self, start_index: int) -> None:
        """Evict all entries from `start_index` onward.

        The remaining entries stay reachable because their probe sequences only cross older entries.
        """
        self._slots[self._slots >= start_index] = _EMPTY_SLOT
        self._words.truncate(start_index)
        self._ids.truncate(start_index)


class _BinaryColumnBuilder:
    """A binary column in Arrow layout that supports appends without copying existing values."""

    def __init__(self):
        self._offsets = array("i", [0])
        self._data = bytearray()

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def extend(self, values: pa.Array) -> None:
        ends = len(self._data) + np.cumsum(pc.binary_length(values).to_numpy())
        self._offsets.frombytes(ends.astype(np.int32).tobytes())
        self._data += from_binary(values, "u1").tobytes()

    def truncate(self, length: int) -> None:
        del self._data[self._offsets[length] :], self._offsets[length + 1 :]

    def take(self, indices: np.ndarray | pa.Array) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(indices)
