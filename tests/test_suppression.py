"""Hidden counts, held against all tables of whole numbers that have the same totals and shown counts."""

from __future__ import annotations

import random
from itertools import product

import pytest

from areastats import schemas as S
from areastats.operators.suppression import cells_to_hide, suppress_small_deaths


def fitting_tables(table, hidden):
    """Every table that agrees with the totals and with the counts that aren't hidden."""
    rows, columns = range(len(table)), range(len(table[0]))
    open_rows = []
    for i in rows:
        free = [j for j in columns if (i, j) in hidden]
        total = sum(table[i][j] for j in free)
        fill = [f for f in product(range(total + 1), repeat=len(free)) if sum(f) == total]
        open_rows.append([[dict(zip(free, f)).get(j, table[i][j]) for j in columns] for f in fill])
    sums = [sum(row[j] for row in table) for j in columns]
    return [t for t in product(*open_rows) if [sum(row[j] for row in t) for j in columns] == sums]


def open_cells(table, hidden):
    found = fitting_tables(table, hidden)
    return {(i, j) for i in range(len(table)) for j in range(len(table[0])) if len({t[i][j] for t in found}) == 1}


@pytest.mark.parametrize("seed", range(60))
def test_no_small_count_can_be_worked_out_and_none_is_hidden_needlessly(seed):
    draw = random.Random(seed)
    n, m = draw.choice([(2, 2), (3, 2), (3, 3), (4, 2), (1, 3), (2, 4)])
    table = [[draw.choice([0, 0, 0, 1, 2, 3, 4]) for _ in range(m)] for _ in range(n)]
    small = {(i, j) for i in range(n) for j in range(m) if table[i][j] in (1, 2)}
    hidden, exposed = cells_to_hide(table)
    everything = set(product(range(n), range(m)))
    assert small <= hidden and exposed == small & open_cells(table, everything)
    assert small & open_cells(table, hidden) == exposed
    for cell in hidden - small:
        assert (small & open_cells(table, hidden - {cell})) - exposed


def test_deaths_by_place_are_crossed_and_judged_by_district(spark):
    # Made-up counts. L1: the 1 needs three more cells; L2: a single cell is given away by its total.
    rows = [("L1", 2020, "Week 01", "home", 1), ("L1", 2020, "Week 01", "home", 1), ("L1", 2020, "Week 01", "hospital", 5),
            ("L1", 2020, "Week 02", "home", 7), ("L1", 2020, "Week 02", "hospital", 9), ("L2", 2021, "Week 01", "home", 2),
            ("L3", 2020, "Week 01", "home", -4), ("L3", 2020, "Week 02", "hospital", None), ("L4", None, "Week 01", "home", 1)]
    full = [(n, year, year, lad, "", "", week, S.COVID, "", place, "", S.OCCURRENCES, "") for lad, year, week, place, n in rows]
    full += [(1, 2020, 2020, "L3", "", "", "Week 01", S.ALL_CAUSES, "", "home", "", S.OCCURRENCES, "")]
    types = ["long" if c in S.DEATHS_NUMERIC else "string" for c in S.DEATHS_COLUMNS]
    deaths = spark.createDataFrame(full, ", ".join(f"{c} {t}" for c, t in zip(S.DEATHS_COLUMNS, types)))
    got = {tuple(r[:4]): tuple(r[4:]) for r in suppress_small_deaths(deaths).collect()}
    assert got == {
        **{("L1", 2020, week, place): (n, True, False) for week, place, n in [
            ("Week 01", "home", 1), ("Week 01", "hospital", 5), ("Week 02", "home", 7), ("Week 02", "hospital", 9)]},
        ("L2", 2021, "Week 01", "home"): (2, True, True),
        **{("L3", 2020, week, place): (0, False, False) for week in ("Week 01", "Week 02") for place in ("home", "hospital")}}
    assert suppress_small_deaths(deaths.limit(0)).count() == 0
