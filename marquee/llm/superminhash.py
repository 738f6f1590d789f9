"""SuperMinHash signatures of sets of 64-bit keys.

Each element visits all slots of the signature once, in an order of its own,
and offers slot ``p`` its visit's rank plus a random fraction; a slot keeps the
smallest offer. Offers of one rank are all smaller than those of the next, so
once every slot of a set is taken, later visits can't change anything and the
work on that set stops. The ranks of one element are a permutation, which makes
the estimate of the Jaccard similarity less noisy than independent hashes do.
"""

from __future__ import annotations

import numpy as np

from marquee.llm.words import Words, mixed

_FREE = np.uint64(2**64 - 1)


def signatures(sets: Words, slots: int = 128) -> np.ndarray:
    """One row of ``slots`` values a set; repeated elements change nothing. Empty sets keep the largest value.

    ``slots`` is a power of two: element ``e`` visits slot ``(a + j * b) % slots`` at rank ``j``
    with ``a`` and an odd ``b`` drawn from ``e``, which reaches every slot once.
    """
    if slots & (slots - 1):
        raise ValueError("slots must be a power of two")
    count = len(sets.offsets) - 1
    table = np.full(count * slots, _FREE, np.uint64)
    owner, keys = sets.texts(), sets.keys
    draw = mixed(keys + np.uint64(0x632BE59BD9B4E019))
    at = draw & np.uint64(slots - 1)
    step = (draw >> np.uint64(20)) | np.uint64(1)
    for rank in range(slots):
        fraction = mixed(keys + np.uint64(rank * 0xA0761D6478BD642F % 2**64)) >> np.uint64(16)
        slot = (at + np.uint64(rank) * step) & np.uint64(slots - 1)
        np.minimum.at(table, owner * slots + slot.astype(np.int64), fraction | np.uint64(rank << 48))
        open_sets = np.zeros(count, bool)
        active = np.unique(owner)
        open_sets[active] = (table.reshape(count, slots)[active] == _FREE).any(axis=1)
        go_on = open_sets[owner]
        if not go_on.any():
            break
        owner, keys, at, step = owner[go_on], keys[go_on], at[go_on], step[go_on]
    return table.reshape(count, slots)


def bands(table: np.ndarray, rows: int = 4) -> np.ndarray:
    """A key for every ``rows`` neighbouring slots: one column a band."""
    count, slots = table.shape
    parts = table.reshape(count, slots // rows, rows)
    keys = np.broadcast_to(np.arange(slots // rows, dtype=np.uint64), parts.shape[:2])
    for i in range(rows):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return keys
