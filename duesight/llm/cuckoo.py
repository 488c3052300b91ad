"""Cuckoo filters: sets of hashes in two bytes each, from which hashes can be deleted again.

A hash has two possible buckets of four slots. A slot holds a 16-bit fingerprint,
and the other bucket follows from the fingerprint, so an entry can move (or be
deleted) without its hash. A stored hash is always found; one that was never
stored is found with a probability below 0.02 %.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
FULL = 0.9
MOVES = 500


def new_filter(entries: int) -> np.ndarray:
    """An empty filter with room for ``entries`` hashes."""
    buckets = max(256, int(entries / FULL / SLOTS) + 1)
    return np.zeros((1 << (buckets - 1).bit_length(), SLOTS), np.uint16)


def _places(table: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint and first bucket of each 64-bit hash."""
    prints = (hashes >> np.uint64(48)).astype(np.uint16)
    prints[prints == 0] = 1
    return prints, (hashes & np.uint64(len(table) - 1)).astype(np.int64)


def _other(table: np.ndarray, prints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    return buckets ^ (prints.astype(np.int64) * 0x5BD1E995 & (len(table) - 1))


def contains(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    prints, first = _places(table, hashes)
    second = _other(table, prints, first)
    return ((table[first] == prints[:, None]) | (table[second] == prints[:, None])).any(1)


def add(table: np.ndarray, hashes: np.ndarray) -> bool:
    """Store all hashes in place; False if they do not fit (the table is then to be thrown away)."""
    prints, buckets = _places(table, hashes)
    for move in range(MOVES):
        # One entry a bucket and turn; the others wait.
        chosen, at = np.unique(buckets, return_index=True)
        free = table[chosen] == 0
        slot = np.where(free.any(1), free.argmax(1), (chosen + move) % SLOTS)
        if move == 0:  # a full first bucket sends the newcomer on before anything is moved
            stay = ~free.any(1)
            buckets[at[stay]] = _other(table, prints[at[stay]], buckets[at[stay]])
            chosen, at, slot = chosen[~stay], at[~stay], slot[~stay]
        pushed = table[chosen, slot]
        table[chosen, slot] = prints[at]
        waiting = np.ones(len(prints), bool)
        waiting[at] = False
        out = pushed != 0
        prints = np.concatenate([prints[waiting], pushed[out]])
        buckets = np.concatenate([buckets[waiting], _other(table, pushed[out], chosen[out])])
        if not len(prints):
            return True
    return False


def remove(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Delete one entry for each hash, in place; returns which hashes were found."""
    prints, first = _places(table, hashes)
    second = _other(table, prints, first)
    found = np.zeros(len(hashes), bool)
    for i, (mark, *buckets) in enumerate(zip(prints, first, second)):
        for bucket in buckets:
            slots = np.flatnonzero(table[bucket] == mark)
            if len(slots):
                table[bucket, slots[0]] = 0
                found[i] = True
                break
    return found
