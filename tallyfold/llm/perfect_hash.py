"""Minimal perfect hash function that maps n distinct keys one-to-one to slots 0 to n - 1.

Keys are hashed into buckets of two on average. Buckets are processed largest first, searching for
a pilot value that hashes all their keys to free slots. Single-key buckets store a free slot
directly. See Belazzougui, Botelho and Dietzfelbinger, "Hash, displace, and compress" (2009).
"""

from itertools import count

import numpy as np

from tallyfold.llm.corpus import sizes_to_offsets
from tallyfold.llm.hashing import GOLDEN_GAMMA, mix64


def pilot_count(n_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``n_keys`` keys."""
    return n_keys // 2 + 1


def bucket_index(keys: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's bucket, which is its index into the pilot array."""
    return (mix64(keys) % np.uint64(pilot_count(n_keys))).astype(np.int64)


def slot_index(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. Unknown keys collide with known ones."""
    hashed = mix64(keys + pilots.astype(np.uint64) * GOLDEN_GAMMA) % np.uint64(n_keys)
    return np.where(pilots < 0, ~pilots, hashed.astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Compute the pilots for unsigned 64-bit keys. The result is independent of key order."""
    n_keys = len(keys)
    if len(np.unique(keys)) < n_keys:
        raise ValueError("a perfect hash function needs different keys")
    buckets = bucket_index(keys, n_keys)
    sizes = np.bincount(buckets, minlength=pilot_count(n_keys))
    keys_by_bucket = keys[np.argsort(buckets)]
    offsets = sizes_to_offsets(sizes)
    pilots = np.zeros(len(sizes), "<i4")
    occupied = np.zeros(n_keys, bool)

    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        for pilot in count(1):
            if not len(pending):
                break
            bucket_keys = keys_by_bucket[offsets[pending, None] + np.arange(size)]
            slots = slot_index(bucket_keys, np.array([pilot]), n_keys)
            _, inverse, counts = np.unique(
                slots.ravel(), return_inverse=True, return_counts=True
            )
            collision_free = ~(
                occupied[slots] | (counts[inverse] > 1).reshape(slots.shape)
            ).any(axis=1)
            pilots[pending[collision_free]] = pilot
            occupied[slots[collision_free]] = True
            pending = pending[~collision_free]

    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
