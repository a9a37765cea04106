"""A bounded string-to-bytes cache with vectorised lookups and inserts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortline.llm import arrays

_BYTES_PER_ENTRY = 16


class _BinaryBuffer:
    """An appendable binary column in preallocated buffers. Index 0 holds an empty sentinel."""

    def __init__(self, max_entries: int, mean_bytes: int):
        self._data = np.empty(max_entries * mean_bytes, np.uint8)
        self._offsets = np.zeros(max_entries + 2, np.int32)
        self.size = 1

    def has_room(self, values: pa.Array) -> bool:
        end = self._offsets[self.size] + arrays.to_byte_buffers(values)[1][-1]
        return self.size + len(values) < len(self._offsets) and end <= len(self._data)

    def append(self, values: pa.Array) -> None:
        data, offsets = arrays.to_byte_buffers(values)
        start = self._offsets[self.size]
        self._data[start : start + len(data)] = data
        self._offsets[self.size : self.size + len(offsets)] = start + offsets
        self.size += len(values)

    def take(self, indices: np.ndarray) -> pa.Array:
        offsets = self._offsets[: self.size + 1]
        return arrays.from_byte_buffers(self._data, offsets, pa.binary()).take(indices)


class BoundedCache:
    """A cache of up to ``max_entries`` short, non-empty keys that evicts all entries when full.

    The hash only selects a slot. Keys are compared in full, so a collision never returns a wrong value.
    """

    def __init__(self, max_entries: int, value_bytes: int = _BYTES_PER_ENTRY):
        self._keys = _BinaryBuffer(max_entries, _BYTES_PER_ENTRY)
        self._values = _BinaryBuffer(max_entries, value_bytes)
        self._entry_in_slot = np.zeros(2 * max_entries, np.int32)

    def _slots(self, keys: pa.Array) -> np.ndarray:
        data, offsets = arrays.to_byte_buffers(keys)
        hashes = arrays.hash_spans(data, offsets[:-1], offsets[1:])
        return (hashes % len(self._entry_in_slot)).view(np.int64)

    def _has_room(self, keys: pa.Array, values: pa.Array) -> bool:
        return self._keys.has_room(keys) and self._values.has_room(values)

    def find(self, keys: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a boolean mask of cache hits and the cached values for those hits."""
        indices = self._entry_in_slot.take(self._slots(keys))
        key_matches = pc.equal(self._keys.take(indices), keys.view(pa.binary()))
        is_hit = key_matches.to_numpy(zero_copy_only=False)
        return is_hit, self._values.take(indices[is_hit])

    def add(self, keys: pa.Array, values: pa.Array) -> None:
        """Insert new entries, clearing the cache if full. A batch exceeding its capacity is skipped."""
        if not self._has_room(keys, values):
            self._keys.size = self._values.size = 1
            self._entry_in_slot.fill(0)
        if self._has_room(keys, values):
            self._entry_in_slot[self._slots(keys)] = self._keys.size + np.arange(
                len(keys)
            )
            self._keys.append(keys)
            self._values.append(values)

    def recall(
        self, keys: pa.Array, compute: Callable[[pa.Array], pa.Array], batch_size: int
    ) -> pa.Array:
        """Return the values for distinct keys, computing and caching misses ``batch_size`` at a time."""
        is_hit, cached = self.find(keys)
        missing_keys = keys.filter(~is_hit)
        batches = (
            missing_keys[i : i + batch_size]
            for i in range(0, len(missing_keys), batch_size)
        )
        values = pa.concat_arrays([cached, *map(compute, batches)])
        self.add(missing_keys, values[len(cached) :])
        indices = (
            np.where(is_hit, is_hit.cumsum(), len(cached) + (~is_hit).cumsum()) - 1
        )
        return values.take(indices)
