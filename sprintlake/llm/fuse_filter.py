"""A binary fuse filter (Graf and Lemire, 2022): a static set of 64-bit keys in about nine bits per key.

Each key maps to three slots in consecutive segments, whose bytes XOR to the key's fingerprint. The filter has no
false negatives and a false positive rate of 1 in 256.
"""

import math
from itertools import count
from typing import NamedTuple

import numpy as np

from sprintlake.llm.arrays import mix64


class FuseFilter(NamedTuple):
    seed: int
    segment_length: int
    slots: bytes

    @classmethod
    def of(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from signed 64-bit keys. Key order and duplicates do not affect the result."""
        keys = np.unique(keys)
        # The paper's sizing formula for three slots per key.
        size = max(len(keys), 2)
        segment_length = 1 << min(18, int(math.log(size, 3.33) + 2.25))
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        table = np.zeros(
            max(3, math.ceil(capacity / segment_length)) * segment_length, np.uint8
        )
        for seed in count():
            slot_indices, fingerprints = _hash_keys(
                keys, seed, segment_length, len(table)
            )
            rounds = _peel(slot_indices, len(table))
            if sum(len(peeled) for peeled, _ in rounds) == len(keys):
                break
        for peeled, assigned_slots in reversed(rounds):
            table[assigned_slots] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                table[slot_indices[peeled]], axis=1
            )
        return cls(seed, segment_length, table.tobytes())

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        table = np.frombuffer(self.slots, np.uint8)
        slot_indices, fingerprints = _hash_keys(
            keys, self.seed, self.segment_length, len(table)
        )
        return np.bitwise_xor.reduce(table[slot_indices], axis=1) == fingerprints


def _hash_keys(
    keys: np.ndarray, seed: int, segment_length: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the three slot indices and the fingerprint of each key."""
    hashes = mix64(mix64(keys.astype(np.uint64)) + np.uint64(seed))
    steps = np.arange(3, dtype=np.uint64)
    segments = ((hashes >> 8) % (num_slots // segment_length - 2))[:, None] + steps
    offsets = (mix64(hashes)[:, None] >> (steps * 20)) & (segment_length - 1)
    return (segments * segment_length + offsets).astype(np.int64), hashes.astype(
        np.uint8
    )


def _peel(
    slot_indices: np.ndarray, num_slots: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly remove keys that are alone in a slot, and return each round's key indices and their slots."""
    key_counts = np.bincount(slot_indices.ravel(), minlength=num_slots)
    key_index_sums = np.zeros(num_slots, np.int64)
    np.add.at(
        key_index_sums, slot_indices.ravel(), np.repeat(np.arange(len(slot_indices)), 3)
    )
    rounds = []
    singleton_slots = np.flatnonzero(key_counts == 1)
    while len(singleton_slots):
        peeled, first_indices = np.unique(
            key_index_sums[singleton_slots], return_index=True
        )
        rounds.append((peeled, singleton_slots[first_indices]))
        affected_slots = slot_indices[peeled].ravel()
        np.subtract.at(key_counts, affected_slots, 1)
        np.subtract.at(key_index_sums, affected_slots, np.repeat(peeled, 3))
        singleton_slots = affected_slots[key_counts[affected_slots] == 1]
    return rounds
