"""An R-tree over vectors, packed by sort-tile-recursive, that finds the largest inner products within limits."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LEAF_ROWS = 64
FAN_OUT = 8


@dataclass
class Found:
    """Rows that were found: for each the query, which of its limits it fits, its score and its id."""

    query: np.ndarray
    limit: np.ndarray
    score: np.ndarray
    ids: np.ndarray


@dataclass
class BoxTree:
    """Rows in an order that keeps neighbours together. `levels` holds the corners of the boxes around each
    leaf's rows, then around every `FAN_OUT` of these boxes, and so on."""

    ids: np.ndarray
    groups: np.ndarray
    vectors: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, ids: np.ndarray, groups: np.ndarray, vectors: np.ndarray) -> BoxTree:
        order = _tile(vectors, np.arange(len(ids)), np.argsort(-vectors.var(axis=0), kind="stable").tolist())
        low = high = vectors = vectors[order]
        levels, step = [], LEAF_ROWS
        while not levels or len(low) > FAN_OUT:
            at = np.arange(0, len(low), step)
            low, high, step = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), FAN_OUT
            levels.append((low, high))
        return cls(ids[order], groups[order], vectors, levels)

    def search(self, queries: np.ndarray, own_ids: np.ndarray, groups: np.ndarray, least: np.ndarray, most: np.ndarray,
               count: int, same_group: bool) -> Found:
        """The `count` rows with the largest inner products between `least` and `most`, for each query.

        `least` and `most` have a column for every pair of limits that a query has. Rows of the query's
        group count, or else those of others; a row with the query's own id never does. Equal scores
        are taken by smaller ids.

        A box bounds the inner products of its rows from both sides. Each query opens its boxes by
        falling upper bound, all queries side by side, and passes over boxes that lie outside its limits
        or strictly below the last row that it would still keep."""
        below, above = self._bounds(queries, least, most)
        turn = np.argsort(-above, axis=1, kind="stable")
        floor = least.astype(float)
        best = np.zeros((4, 0))
        opened, step = 0, 2
        while opened < turn.shape[1]:
            box = turn[:, opened : opened + step]
            top = np.take_along_axis(above, box, 1)
            if not (top[:, :1] >= floor).any():
                break
            bottom = np.take_along_axis(below, box, 1)
            wanted = ((top[:, :, None] >= floor[:, None, :]) & (bottom[:, :, None] <= most[:, None, :])).any(axis=2)
            asking, place = np.nonzero(wanted)
            scored = self._scores(queries, own_ids, groups, floor, most, same_group, asking, box[asking, place])
            best = self._largest(np.hstack([best, *scored]), count)
            # A query that has all its rows for a pair of limits needs none below the last of them.
            full = best[:, count - 1 :]
            full = full[:, (full[:2] == best[:2, : full.shape[1]]).all(axis=0)]
            floor[full[0].astype(int), full[1].astype(int)] = full[2]
            opened, step = opened + step, step * 2
        return Found(best[0].astype(np.int64), best[1].astype(np.int64), best[2].astype(np.int64), self.ids[best[3].astype(np.int64)])

    def _bounds(self, queries: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest inner product that each leaf allows; none where a box above it lies outside all limits."""
        positive, negative = np.maximum(queries, 0), np.minimum(queries, 0)
        least, most = least.min(axis=1, keepdims=True), most.max(axis=1, keepdims=True)
        inside = np.ones((len(queries), len(self.levels[-1][0])), bool)
        for low, high in reversed(self.levels):
            if inside.shape[1] != len(low):
                inside = np.repeat(inside, FAN_OUT, axis=1)[:, : len(low)]
            some = inside.any(axis=0)
            below, above = np.full(inside.shape, np.inf), np.full(inside.shape, -np.inf)
            below[:, some] = positive @ low[some].T + negative @ high[some].T
            above[:, some] = positive @ high[some].T + negative @ low[some].T
            inside &= (above >= least) & (below <= most)
        below[~inside], above[~inside] = np.inf, -np.inf
        return below, above

    def _scores(self, queries: np.ndarray, own_ids: np.ndarray, groups: np.ndarray, floor: np.ndarray, most: np.ndarray,
                same_group: bool, asking: np.ndarray, leaf: np.ndarray) -> Iterator[np.ndarray]:
        """Rows of the opened leaves that still fit, as columns of query, limit, score and row."""
        order = np.argsort(leaf, kind="stable")
        asking, leaf = asking[order], leaf[order]
        edges = np.flatnonzero(np.diff(leaf, prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            rows = slice(leaf[a] * LEAF_ROWS, (leaf[a] + 1) * LEAF_ROWS)
            who = asking[a:b]
            scores = queries[who] @ self.vectors[rows].T
            fits = ((groups[who, None] == self.groups[rows]) == same_group) & (own_ids[who, None] != self.ids[rows])
            for k in range(floor.shape[1]):
                i, j = np.nonzero(fits & (scores >= floor[who, k, None]) & (scores <= most[who, k, None]))
                yield np.stack([who[i], np.full(len(i), k), scores[i, j], rows.start + j])

    def _largest(self, found: np.ndarray, count: int) -> np.ndarray:
        """The first `count` columns of each query and pair of limits, by falling score and rising id."""
        found = found[:, np.lexsort((self.ids[found[3].astype(np.int64)], -found[2], found[1], found[0]))]
        first = np.flatnonzero((np.diff(found[:2], prepend=-1) != 0).any(axis=0))
        place = np.arange(found.shape[1]) - np.repeat(first, np.diff(first, append=found.shape[1]))
        return found[:, place < count]


def _tile(vectors: np.ndarray, rows: np.ndarray, axes: list[int]) -> np.ndarray:
    """Sort by one coordinate, cut into slabs of whole leaves, and go on with the next coordinate in each."""
    leaves = -(-len(rows) // LEAF_ROWS)
    if leaves <= 1 or not axes:
        return rows
    rows = rows[np.argsort(vectors[rows, axes[0]], kind="stable")]
    slabs = int(np.ceil(leaves ** (1 / len(axes)) - 1e-9))
    step = LEAF_ROWS * -(-leaves // slabs)
    return np.concatenate([_tile(vectors, rows[i : i + step], axes[1:]) for i in range(0, len(rows), step)])
