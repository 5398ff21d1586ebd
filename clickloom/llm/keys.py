"""Fast sorting and lookup of 64-bit hashes, relying on their uniformly distributed high bits."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# An index has 16 to 32 slots per key, to keep collisions rare.
SLOT_BITS = 4


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable ``argsort`` of the keys, and the sorted keys.

    NumPy's ``sort`` is several times faster than ``argsort``, so each key's index is packed into
    its low bits. A second sort is needed only if some keys differ in those bits alone.
    """
    index_bits = len(keys).bit_length()
    packed = keys >> index_bits << index_bits
    packed |= np.arange(len(keys), dtype=keys.dtype)
    packed.sort()
    packed &= 2**index_bits - 1
    order = packed.view(np.int64)
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        order[:] = order.take(np.argsort(sorted_keys, kind="stable"))
        sorted_keys.sort(kind="stable")
    return order, sorted_keys


class KeyIndex(NamedTuple):
    """A hash index that maps a key's high bits to its position in ``keys``.

    Slots with collisions hold -1, and ``crowded`` lists the positions of the colliding keys.
    """

    keys: np.ndarray
    slots: np.ndarray
    crowded: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> KeyIndex:
        keys = np.asarray(keys, np.int64)
        slots = np.zeros(2 ** (len(keys).bit_length() + SLOT_BITS), np.int32)
        slot_ids = _slot(keys, len(slots))
        order = np.argsort(keys)
        slots[slot_ids] = indices = np.arange(len(keys))
        slots[slot_ids[slots[slot_ids] != indices]] = -1
        return cls(keys, slots, order[slots[slot_ids[order]] < 0])

    def places(self, query_keys: np.ndarray, default: np.ndarray | int) -> np.ndarray:
        """Return the index of each query key, or ``default`` if it is missing."""
        if not len(self.keys):
            return np.full(len(query_keys), default)
        indices = self.slots.take(_slot(query_keys, len(self.slots)))
        collisions = np.flatnonzero(indices < 0)
        candidates = np.searchsorted(self.keys[self.crowded], query_keys[collisions])
        indices[collisions] = self.crowded.take(candidates, mode="clip")
        return np.where(self.keys.take(indices) == query_keys, indices, default)


def _slot(keys: np.ndarray, num_slots: int) -> np.ndarray:
    return (keys.view(np.uint64) >> 65 - num_slots.bit_length()).view(np.int64)
