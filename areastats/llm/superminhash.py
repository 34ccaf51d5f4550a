"""SuperMinHash signatures of many sets at once."""

from __future__ import annotations

import numpy as np

from areastats.llm.hashing import mix

EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def signatures(elements: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """One row of `width` ranks for each set `elements[bounds[i]:bounds[i + 1]]` of 64-bit hashes.

    Every element walks the slots in its own random order and offers, at step j, a rank between j and
    j + 1. Ranks of one element are thus correlated, never tie across slots, and a slot that was
    reached at an earlier step can't be improved at a later one. All elements take step j together,
    and a set stops as soon as its slots are full, after one or two steps for a large set.
    An empty set keeps the value EMPTY in every slot. Two sets agree in a slot with a probability
    equal to their Jaccard similarity."""
    if not 1 <= width <= 256:
        raise ValueError("width must lie between 1 and 256")
    sizes = np.diff(bounds)
    ranks = np.full((len(sizes), width), EMPTY, np.uint64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = None
    for step in range(width):
        if not len(owner):
            break
        draw = mix(elements + np.uint64((step + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        pick = step + (draw >> np.uint64(40)).astype(np.int64) % (width - step)
        rows = np.arange(len(owner))
        slot = pick if order is None else order[rows, pick]
        value = np.uint64(step << 56) | (mix(draw) >> np.uint64(8))
        np.minimum.at(ranks.reshape(-1), owner * width + slot, value)
        open_sets = (ranks == EMPTY).any(axis=1)
        going = open_sets[owner]
        if order is None:
            owner, elements, pick = owner[going], elements[going], pick[going]
            order = np.tile(np.arange(width, dtype=np.uint8), (len(owner), 1))
            order[np.arange(len(owner)), pick] = 0
        else:
            order[rows, pick] = order[:, step]
            if going.mean() < 0.7:
                owner, elements, order = owner[going], elements[going], order[going]
    return ranks


def band_keys(ranks: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key for each band of `rows` neighbouring slots; equal bands have equal keys."""
    bands = ranks.shape[1] // rows
    cut = ranks[:, : bands * rows].reshape(len(ranks), bands, rows)
    keys = np.zeros((len(ranks), bands), np.uint64)
    for k in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + cut[:, :, k] + np.uint64(1))
    return keys + np.arange(bands, dtype=np.uint64)
