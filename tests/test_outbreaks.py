"""Waves, hot spots, lags, estimates, medians and distances, worked out by hand on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from areastats import schemas as S
from areastats.operators import estimates, nearby, outbreaks
from areastats.operators.population import median_age

XW = "level string, lad string, area string"
DAY = dt.date(2020, 3, 1)
WEEK = dt.timedelta(days=7)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _days(spark, rows):
    return spark.createDataFrame([(lad, DAY + dt.timedelta(days=d), n) for lad, d, n in rows], "lad string, sp_date date, val long")


def test_waves_end_after_a_fortnight_without_high_days(spark):
    xw = spark.createDataFrame([("r", "L1", "A"), ("r", "L2", "A"), ("d", "L1", "L1"), ("r", "L3", ""), ("r", "", "B"), ("r", "L4", "C")], XW)
    # L1's week totals are 20 on days 0 to 6, then 0; a single case on day 10 is under a tenth of L1's 20.
    cases = _days(spark, [("L1", 0, 20), ("L1", 10, 1), ("L1", 21, 5), ("L2", 20, 7), ("L3", 1, 9), ("L4", 5, 0)])
    day = lambda d: DAY + dt.timedelta(days=d)
    assert _rows(outbreaks.case_waves(cases, xw)) == [
        ("d", "L1", day(0), day(0), day(6), 20, 20), ("d", "L1", day(21), day(21), day(21), 5, 5),
        # In the whole area day 20 is high as well, 14 days after day 6, so all is one wave.
        ("r", "A", day(0), day(0), day(21), 20, 33)]


def test_hot_spots_compare_a_neighbourhood_with_all_districts(spark):
    sex = spark.createDataFrame(
        [("L1", 0, 0, 500, 500), ("L2", 30_000, 40_000, 500, 500), ("L2", 30_000, 40_000, 500, 500), ("L3", 200_000, 0, 500, 500),
         ("L4", 400_000, 0, 500, 500), ("L5", None, 0, 500, 500), ("L6", 0, 1, 0, 0)],
        "lad19cd string, bng_e long, bng_n long, Male long, Female long")
    # 2020-03-01 is a Sunday: its week started the day before and ends on day 5.
    cases = _days(spark, [("L1", 0, 1), ("L1", 5, 2), ("L2", 3, 3), ("L3", 1, 1), ("L4", 1, 1), ("L5", 1, 9), ("L6", 1, 9),
                          ("L1", 6, 4), ("L3", 7, 4)])
    got = {(r["week_start"], r["lad19cd"]): tuple(r)[2:] for r in outbreaks.case_hot_spots(cases, sex, hot_score=1.7).collect()}
    first, second = DAY - dt.timedelta(days=1), DAY + dt.timedelta(days=6)
    # Rates 300, 300, 100, 100: mean 200, deviation 100. Two hot neighbours: (600 - 400) / (100 * sqrt(2 * 2 / 3)).
    assert got == {
        (first, "L1"): (3, 300.0, pytest.approx(3 ** 0.5), True), (first, "L2"): (3, 300.0, pytest.approx(3 ** 0.5), True),
        (first, "L3"): (1, 100.0, pytest.approx(-1), False), (first, "L4"): (1, 100.0, pytest.approx(-1), False),
        (second, "L1"): (4, 400.0, None, False), (second, "L3"): (4, 400.0, None, False)}


def test_deaths_follow_cases_by_two_weeks(spark):
    counts = [1, 5, 2, 8, 3]
    cases = spark.createDataFrame([("L1", DAY + k * WEEK, n) for k, n in enumerate(counts)], "lad string, WC date, val long")
    deaths = spark.createDataFrame([("L1", DAY + (k + 2) * WEEK, 10 * n) for k, n in enumerate(counts)] + [("L1", DAY, None)],
                                   "admin_geography string, WC date, val long")
    xw = spark.createDataFrame([("d", "L1", "L1"), ("d", "L2", "L2"), ("d", "L3", "")], XW)
    got = {(r["area"], r["lag"]): (r["n_weeks"], r["correlation"]) for r in outbreaks.deaths_after_cases(cases, deaths, xw, 6).collect()}
    assert len(got) == 14 and got["L1", 2] == (5, pytest.approx(1)) and got["L2", 2] == (0, None)
    assert got["L1", 0][0] == 4 and got["L1", 4][0] == 3 and got["L1", 5] == (2, None)


def test_weeks_of_the_next_year_count_on(spark):
    calendar = spark.createDataFrame([("Week 01", dt.date(2019, 12, 28)), ("Week 53", dt.date(2020, 12, 26))], "Week string, WC date")
    rows = [("L1", 2020, "Week 01", 1), ("L1", 2021, "Week 01", 2), ("L1", 2021, "Week 02", 3), ("L1", 2022, "Week 01", 4),
            ("L1", 2020, "Week 60", 5), ("L1", 2021, "Weak 01", 6), ("L1", None, "Week 01", 7)]
    deaths = spark.createDataFrame(rows, "admin_geography string, calendar_years long, week string, v4_0 long").selectExpr(
        "*", f"'{S.COVID}' AS cause_of_death", f"'{S.OCCURRENCES}' AS registration_or_occurrence")
    assert _rows(outbreaks.deaths_by_week_start(deaths, calendar).select("WC", "val")) == [
        (dt.date(2019, 12, 28), 1), (dt.date(2021, 1, 2), 2), (dt.date(2021, 1, 9), 3)]


def test_withheld_cases_add_up_to_what_is_left(spark):
    small = [("M1", "L1", "w1", None), ("M2", "L1", "w1", None), ("M3", "L1", "w1", None), ("M4", "L1", "w1", 10),
             ("M1", "L1", "w2", 9), ("M2", "L1", "w2", None), ("M3", "L1", "w2", None), ("M4", "L1", "w2", None),
             ("M5", "L2", "w1", None), ("M6", "", "w1", None), ("M7", "L3", "w1", None), ("M7", "L3", "w2", 4)]
    district = spark.createDataFrame([("L1", "w1", 13), ("L1", "w2", 100), ("L3", "w1", -5)], "lad19_cd string, week string, district long")
    got = estimates.withheld_cases(spark.createDataFrame(small, "msoa11_cd string, lad19_cd string, week string, cases long"), district)
    # w1 leaves 3 for weights 10, 1 and 1: the heaviest gets 2, the others half of the rest. w2 leaves more than fits.
    assert {(r[0], r[2]): r[3] for r in got.collect()} == {
        ("M1", "w1"): 2.0, ("M2", "w1"): 0.5, ("M3", "w1"): 0.5, ("M2", "w2"): 2.0, ("M3", "w2"): 2.0, ("M4", "w2"): 2.0,
        ("M5", "w1"): None, ("M6", "w1"): None, ("M7", "w1"): 0.0}


def test_latest_weeks_grow_as_earlier_ones_did(spark):
    def release(rows):
        full = [(n, 2020, 2020, lad, "", "", week, S.COVID, "", "home", "", S.OCCURRENCES, "") for lad, week, n in rows]
        types = ["long" if c in S.DEATHS_NUMERIC else "string" for c in S.DEATHS_COLUMNS]
        return spark.createDataFrame(full, ", ".join(f"{c} {t}" for c, t in zip(S.DEATHS_COLUMNS, types)))

    # The latest week doubled once it was a week old, the one before rose by half; older ones stayed.
    base = release([("L1", "Week 01", 8), ("L1", "Week 02", 10), ("L1", "Week 03", 2), ("L2", "Week 03", 2)])
    update = release([("L1", "Week 02", 15), ("L1", "Week 03", 6), ("L1", "Week 04", 7)])
    got = {(r["admin_geography"], r["week"]): tuple(r)[3:] for r in estimates.deaths_nowcast(base, update).collect()}
    assert got == {("L1", "Week 04"): (7, 3.0, 21.0), ("L1", "Week 03"): (6, 1.5, 9.0), ("L2", "Week 03"): (2, 1.5, 3.0),
                   ("L1", "Week 02"): (15, 1.0, 15.0), ("L1", "Week 01"): (8, 1.0, 8.0)}
    again = {(r["admin_geography"], r["week"]): r["factor"] for r in estimates.deaths_nowcast(base, release([("L1", "Week 03", 4)])).collect()}
    assert again["L1", "Week 03"] == 1.5 and again["L1", "Week 02"] == 1.0


def test_median_age_within_a_year_and_at_a_gap(spark):
    ages = [("L1", 10, 4), ("L1", 10, 4), ("L1", 20, 8), ("L2", 5, 3), ("L2", 50, 3), ("L3", 90, 9), ("L3", 1, 1), ("L4", 5, 0), ("L4", None, 5)]
    xw = spark.createDataFrame([("d", f"L{i}", f"L{i}") for i in range(1, 5)] + [("r", "L1", "R"), ("r", "L2", "R"), ("r", "L3", "")], XW)
    # L1: 6 of 12 are the four aged 10 and a quarter of those aged 20.
    assert _rows(median_age(spark.createDataFrame(ages, "lad19cd string, age long, val long"), xw)) == [
        ("d", "L1", 12, 20.25), ("d", "L2", 6, 6.0), ("d", "L3", 10, 90.0), ("r", "R", 18, pytest.approx(20.25))]


@pytest.mark.parametrize("most", [None, "0"])
def test_postcodes_in_reach_cross_borders(spark, most):
    sex = spark.createDataFrame([("L1", 10_000, 0), ("L1", 10_000, 0), ("L2", 16_000, 0), ("L3", None, 1)], "lad19cd string, bng_e long, bng_n long")
    postcodes = spark.createDataFrame(
        [("P1", "L1", "", "0000", "0000"), ("P1", "L1", "", "0000", "0000"), ("P2", "L2", None, "13000", "4000"), ("P3", "L2", "202001", "13000", "0"),
         ("P4", "L1", "", "", ""), ("P5", None, "", "26000", "0"), ("P6", "L1", "", "-1", "0")],
        "pcd string, laua string, doterm string, oseast1m string, osnrth1m string")
    if most:
        spark.conf.set("areastats.broadcast.maxRows", most)
    try:
        assert _rows(nearby.postcodes_in_reach(postcodes, sex)) == [
            ("L1", "P1", 10_000.0, True), ("L1", "P2", 5_000.0, False), ("L2", "P2", 5_000.0, True), ("L2", "P5", 10_000.0, False)]
    finally:
        spark.conf.unset("areastats.broadcast.maxRows")


def test_records_find_their_postcode_however_it_is_spelled(spark):
    postcodes = spark.createDataFrame(
        [("Q1  1AA", "L1", "W1", "", "M1"), ("Q1  1AA", "L1", "W1", "", "M1"), ("Q11 AA ", "L9", "W9", "H9", "M9"), ("Q2  2BB", "L2", "W2", "H2", "M2")],
        "pcd string, laua string, ward string, hlthau string, msoa11 string")
    records = spark.createDataFrame([("a", "q1 1aa"), ("b", " Q22bB "), ("c", "Q1 1A"), ("d", None), ("e", "q11aa"), ("e", "q11aa")], "id string, postcode string")
    assert _rows(nearby.attach_areas(records, postcodes)) == [
        ("a", "q1 1aa", "L1", "W1", "", "M1"), ("b", " Q22bB ", "L2", "W2", "H2", "M2"), ("c", "Q1 1A", None, None, None, None),
        ("d", None, None, None, None, None), ("e", "q11aa", "L1", "W1", "", "M1"), ("e", "q11aa", "L1", "W1", "", "M1")]


def test_pairs_of_centre_and_postcode_are_not_gathered(spark, capsys):
    sex = spark.createDataFrame([("L1", 10_000, 0)], "lad19cd string, bng_e long, bng_n long")
    postcodes = spark.createDataFrame([("P1", "L1", "", "0", "0")], "pcd string, laua string, doterm string, oseast1m string, osnrth1m string")
    nearby.postcodes_in_reach(postcodes, sex).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and plan.index("Join") < plan.index("HashAggregate")
