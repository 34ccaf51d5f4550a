"""Hiding small counts in tables whose totals are public.

Hiding the small cells alone isn't enough: a row with one hidden cell gives it away by its total.  Other
cells have to be hidden with them, as few as possible.

Rows and columns of a table are the nodes of a graph, and its cells are the edges.  Going round a closed
way over hidden cells, one can add 1 to a cell, take 1 from the next and so on, and all totals stay the
same.  So a cell can't be worked out exactly if such a way leads over it.  Every count may go up, but
only counts above 0 may go down.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats import schemas as S

# Counts from 1 up to this are small.
SMALL_MAX = 2

Cell = tuple[int, int]


def suppress_small_deaths(deaths: DataFrame, cause: str = S.COVID, basis: str = S.OCCURRENCES,
                          small_max: int = SMALL_MAX) -> DataFrame:
    """Which weekly deaths by place to hide in each district: a row per district, week and place.

    Columns ``admin_geography, calendar_years, week, place_of_death, deaths, hidden, exposed``.  Every
    week of a district is crossed with each of its places; what is missing, null or negative counts 0.
    ``exposed`` marks small counts that the totals give away even if the whole table is hidden.
    Repeated rows count once and rows without a year drop.  Deaths are summed first, so a task gets one
    row per week and place of a district, whatever the number of rows.
    """
    rows = deaths.where((F.col("cause_of_death") == cause) & (F.col("registration_or_occurrence") == basis)
                        & F.col("calendar_years").isNotNull()).distinct()
    cells = rows.groupBy("admin_geography", "calendar_years", "week", "place_of_death").agg(
        F.sum(F.greatest(F.coalesce("v4_0", F.lit(0)), F.lit(0))).alias("deaths"))

    def suppress(table: pd.DataFrame) -> pd.DataFrame:
        wide = table.pivot(index=["calendar_years", "week"], columns="place_of_death", values="deaths").fillna(0).astype("int64")
        hidden, exposed = cells_to_hide(wide.to_numpy().tolist(), small_max)
        long = [(*when, place, wide.iat[i, j], (i, j) in hidden, (i, j) in exposed)
                for i, when in enumerate(wide.index) for j, place in enumerate(wide.columns)]
        out = pd.DataFrame(long, columns=["calendar_years", "week", "place_of_death", "deaths", "hidden", "exposed"])
        out.insert(0, "admin_geography", table["admin_geography"].iat[0])
        return out

    return cells.groupBy("admin_geography").applyInPandas(
        suppress, "admin_geography string, calendar_years bigint, week string, place_of_death string, deaths bigint, "
                  "hidden boolean, exposed boolean")


def cells_to_hide(table: list[list[int]], small_max: int = SMALL_MAX) -> tuple[set[Cell], set[Cell]]:
    """The cells to hide in a table of counts, and the small ones that can't be protected.

    Every small cell gets a closed way that needs the fewest new hidden cells.  Then each of these is
    shown again unless a small cell would be left without any way; after one pass no further cell can be
    shown, since fewer hidden cells never open more ways.
    """
    every = {(i, j) for i, row in enumerate(table) for j in range(len(row))}
    small = sorted((i, j) for i, j in every if 1 <= table[i][j] <= small_max)
    hidden, exposed, ways = set(small), set(), {}
    for cell in small:
        way = closed_way(table, cell, hidden, every)
        if way is None:
            exposed.add(cell)
        else:
            ways[cell] = way
            hidden |= way
    for extra in sorted(hidden.difference(small), key=lambda c: (-table[c[0]][c[1]], c)):
        rest = hidden - {extra}
        found = {cell: closed_way(table, cell, rest, rest) for cell, way in ways.items() if extra in way}
        if None not in found.values():
            hidden, ways = rest, ways | found
    return hidden, exposed


def closed_way(table: list[list[int]], cell: Cell, hidden: set[Cell], allowed: Iterable[Cell]) -> set[Cell] | None:
    """The cells of a closed way over ``cell`` within ``allowed`` that has the fewest cells not yet ``hidden``.

    From the cell's column back to its row if the cell goes up, or from its row to its column if it goes down.
    """
    steps: dict[tuple[str, int], list[tuple[tuple[str, int], Cell]]] = {}
    for i, j in allowed:
        if (i, j) != cell:
            steps.setdefault(("row", i), []).append((("column", j), (i, j)))
            if table[i][j] > 0:
                steps.setdefault(("column", j), []).append((("row", i), (i, j)))
    row, column = ("row", cell[0]), ("column", cell[1])
    ways = [w for w in (_cheapest(steps, column, row, hidden), _cheapest(steps, row, column, hidden)) if w is not None]
    return min(ways, key=lambda w: len(w - hidden), default=None)


def _cheapest(steps: dict, start: tuple[str, int], end: tuple[str, int], hidden: set[Cell]) -> set[Cell] | None:
    """A way from ``start`` to ``end`` on which hidden cells cost nothing and others cost 1."""
    cost, came, queue, done = {start: 0}, {}, deque([start]), set()
    while queue:
        at = queue.popleft()
        if at == end:
            way = set()
            while at != start:
                at, cell = came[at]
                way.add(cell)
            return way
        if at in done:
            continue
        done.add(at)
        for to, cell in steps.get(at, ()):
            total = cost[at] + (cell not in hidden)
            if total < cost.get(to, 1 << 60):
                cost[to], came[to] = total, (at, cell)
                (queue.appendleft if cell in hidden else queue.append)(to)
    return None
