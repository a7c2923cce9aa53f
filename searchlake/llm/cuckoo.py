"""A cuckoo filter over 64-bit hashes: a small set that may claim too much, never too little, and can forget.

Each key leaves a 16-bit fingerprint in one of two buckets of four. Where both are
full, it pushes another fingerprint out, which moves to its own second bucket.
All operations take whole arrays of keys.
"""

from __future__ import annotations

import numpy as np

from searchlake.llm.text_arrays import mix

SLOTS = 4
ROUNDS = 500


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return np.maximum(keys >> np.uint64(48), 1).astype(np.uint16)


def _other(bucket: np.ndarray, prints: np.ndarray, mask: np.ndarray | np.uint64) -> np.ndarray:
    return bucket ^ (mix(prints.astype(np.uint64)) & mask)


def holds(table: np.ndarray, keys: np.ndarray, first: np.ndarray | int = 0, mask: np.ndarray | np.uint64 | None = None) -> np.ndarray:
    """Whether ``table`` may hold each key. Keys can look into filters of their own that lie end to end in it:
    ``first`` is where a key's filter starts, ``mask`` its number of buckets less one."""
    mask = np.uint64(len(table) - 1) if mask is None else mask
    prints = fingerprints(keys)
    bucket = keys & mask
    own = table[bucket.astype(np.int64) + first] == prints[:, None]
    return (own | (table[_other(bucket, prints, mask).astype(np.int64) + first] == prints[:, None])).any(axis=1)


def empty_table(keys: int) -> np.ndarray:
    """A table that is at most half full with so many keys."""
    return np.zeros((1 << (2 * keys // SLOTS).bit_length(), SLOTS), np.uint16)


def insert(table: np.ndarray, keys: np.ndarray) -> bool:
    """Add distinct keys; False if they don't fit, which leaves ``table`` unusable."""
    mask = np.uint64(len(table) - 1)
    prints, bucket = fingerprints(keys), keys & mask
    for round_ in range(ROUNDS):
        order = np.argsort(bucket, kind="stable")
        prints, bucket = prints[order], bucket[order]
        turn = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
        free = np.cumsum(table[bucket] == 0, axis=1)
        fits = turn < free[:, -1]
        table[bucket[fits], np.argmax(free == turn[:, None] + 1, axis=1)[fits]] = prints[fits]
        prints, bucket = prints[~fits], bucket[~fits]
        if not len(prints):
            return True
        if round_:
            pushing = np.flatnonzero(np.diff(bucket, prepend=bucket[0] + np.uint64(1)))
            slot = round_ % SLOTS
            out = table[bucket[pushing], slot]
            table[bucket[pushing], slot] = prints[pushing]
            prints[pushing] = out
        bucket = _other(bucket, prints, mask)
    return False


def remove(table: np.ndarray, keys: np.ndarray) -> None:
    """Take out distinct keys, all of which must have been inserted."""
    mask = np.uint64(len(table) - 1)
    prints, bucket = fingerprints(keys), keys & mask
    while len(prints):
        here = (table[bucket] == prints[:, None]).any(axis=1)
        found = np.where(here, bucket, _other(bucket, prints, mask))
        slot = np.argmax(table[found] == prints[:, None], axis=1)
        if (table[found, slot] != prints).any():
            raise KeyError("a key to remove is not in the filter")
        taken = np.unique(found * np.uint64(SLOTS) + slot.astype(np.uint64), return_index=True)[1]
        table[found[taken], slot[taken]] = 0
        prints, bucket = np.delete(prints, taken), np.delete(bucket, taken)
