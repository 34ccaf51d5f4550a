"""Hashes of words and word runs, for whole Arrow batches of texts at once.

Words are runs of bytes other than the ASCII white space bytes, with A-Z lower-cased. A word's hash
is 64 bits wide and depends on its bytes alone, so it is the same in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, np.uint64)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


@dataclass
class Words:
    """Word hashes of some texts in order; `bounds[i]:bounds[i + 1]` are those of text i.

    `data` holds the texts' bytes; `starts` and `ends` say where in it each word lies."""

    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _position_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse for positions below n; short ones are kept."""
    global _powers
    if len(_powers[0]) >= n:
        return _powers[0][:n], _powers[1][:n]
    made = []
    for factor in (_BASE, _BASE_INVERSE):
        steps = np.full(n, factor, np.uint64)
        steps[0] = 1
        made.append(np.cumprod(steps, dtype=np.uint64))
    if n <= 4 * SLICE_BYTES:
        _powers = (made[0], made[1])
    return made[0], made[1]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES, rows: int = 1 << 16) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into ranges of about `limit` bytes and `rows` rows, so that scratch arrays stay small.

    Yields (first row, end row, bytes, text bounds in those bytes). A longer text comes alone; a null
    text has no bytes."""
    if pa.types.is_null(column.type):
        column = column.cast(pa.string())
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, wide)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        end = min(end, n, first + rows)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def hash_words(data: np.ndarray, text_bounds: np.ndarray, space: np.ndarray = WHITE_SPACE,
               cuts: np.ndarray | None = None) -> Words:
    """Hash every word of the texts that lie one after another in `data`.

    `space` marks the byte values between words; `cuts` marks bytes that start a word of their own
    although no space stands before them. A long text is gone through in pieces that end between
    words: besides its bytes it takes 24 bytes for each word, and scratch memory for one piece. Only a
    single word longer than that takes more."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(text_bounds), np.int64), data, none, none)
    if len(data) > 2 * SLICE_BYTES:
        return _hash_in_pieces(data, text_bounds, space, cuts)
    return _hash_piece(data, text_bounds, space, cuts)


def _hash_piece(data: np.ndarray, text_bounds: np.ndarray, space: np.ndarray, cuts: np.ndarray | None) -> Words:
    inside = ~space[data]
    edge = np.zeros(len(data) + 1, bool)
    if cuts is not None:
        edge[:-1] = cuts
    edge[text_bounds] = True
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.concatenate((inside[1:], [False]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    forward, back = _position_powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * forward, out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * back[starts])
    return Words(hashes, np.searchsorted(starts, text_bounds), data, starts, ends)


def _hash_in_pieces(data: np.ndarray, text_bounds: np.ndarray, space: np.ndarray, cuts: np.ndarray | None) -> Words:
    hashes, starts, ends, first = [], [], [], 0
    while first < len(data):
        end = min(first + SLICE_BYTES, len(data))
        while end < len(data) and not space[data[end]]:
            end += 1
        inner = text_bounds[(text_bounds > first) & (text_bounds < end)] - first
        bounds = np.concatenate(([0], inner, [end - first]))
        piece = _hash_piece(data[first:end], bounds, space, None if cuts is None else cuts[first:end])
        hashes.append(piece.hashes)
        starts.append(piece.starts + first)
        ends.append(piece.ends + first)
        first = end
    hashes = np.concatenate(hashes)
    starts = np.concatenate(starts)
    ends = np.concatenate(ends)
    return Words(hashes, np.searchsorted(starts, text_bounds), data, starts, ends)


def hash_shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's runs of `size` words, sorted within the text, and their bounds.

    A text with fewer words has one run, all its words; a text without words has none. Runs are
    hashed in pieces, so that a long text takes little more than its hashes."""
    counts = np.diff(words.bounds)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    bounds = np.concatenate(([0], np.cumsum(runs)))
    hashes = np.empty(bounds[-1], np.uint64)
    for low in range(0, len(hashes), SLICE_BYTES):
        run = np.arange(low, min(low + SLICE_BYTES, len(hashes)))
        text = np.searchsorted(bounds, run, "right") - 1
        first = run - bounds[text] + words.bounds[text]
        total = np.zeros(len(run), np.uint64)
        short = counts[text] < size
        for k in range(size):
            part = words.hashes.take(first + k, mode="clip") * np.uint64(2 * k + 3) + np.uint64(k + 1)
            part = mix(part)
            if short.any():
                part[short & (counts[text] <= k)] = 0
            total += part
        hashes[run] = mix(total)
    for i in range(len(counts)):
        hashes[bounds[i] : bounds[i + 1]].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[bounds[:-1][runs > 0]] = True
    kept = [np.count_nonzero(new[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return hashes[new], np.concatenate(([0], np.cumsum(kept, dtype=np.int64)))
