"""SuperMinHash signatures of the sets of a slice, computed level by level.

SuperMinHash gives every element a random permutation of the m signature slots
and, at level j, a value in [j, j + 1) for the slot at place j of the element's
permutation; a slot keeps its smallest value.  A level can only matter to
slots that all lower levels left empty, so a set stops as soon as its slots
are full.  Here one level is worked out for all elements of all unfinished
sets together: large sets end after a level or two, small ones go on.
"""

from __future__ import annotations

import numpy as np

from carebook.llm.text_batches import mix

_STEP = 0x9E3779B97F4A7C15


def super_minhash(elements: np.ndarray, sets: np.ndarray, n_sets: int, slots: int) -> np.ndarray:
    """Signature matrix (n_sets x slots) for 64-bit element hashes.

    ``sets`` numbers the set each element belongs to; repeated elements change
    nothing.  Two sets agree in a slot with a probability of about their
    Jaccard similarity.  The row of an empty set holds -1.
    """
    kept = np.full(n_sets * slots, np.inf)
    elements = elements.astype(np.uint64)
    places = None
    for level in range(slots):
        if not len(elements):
            break
        draw = mix(elements + np.uint64((_STEP * (level + 1)) % 2**64))
        pick = level + (draw >> np.uint64(40)).astype(np.int64) % (slots - level)
        if level == 0:
            slot, first_pick = pick, pick
        else:
            row = np.arange(len(elements))
            slot = places[row, pick].copy()
            places[row, pick] = places[row, level]
            places[row, level] = slot
        value = level + (draw & np.uint64(0xFFFFFFFFFF)).astype(np.float64) / 2.0**40
        np.minimum.at(kept, sets * slots + slot, value)
        open_sets = np.isinf(kept.reshape(n_sets, slots)).any(axis=1)
        more = open_sets[sets]
        elements, sets = elements[more], sets[more]
        if level == 0:
            places = np.tile(np.arange(slots, dtype=np.uint8 if slots <= 256 else np.int32), (len(elements), 1))
            row = np.arange(len(elements))
            places[row, first_pick[more]] = 0
            places[row, 0] = first_pick[more]
        else:
            places = places[more]
    signature = kept.reshape(n_sets, slots)
    return np.where(np.isinf(signature), -1, signature * 2.0**40).astype(np.int64)
