"""A small hand-worked case: made-up feeds whose answers were worked out by hand.

The rows below are invented for the test.  They exercise a district lying in
two health authorities, a blank area, a missing land row, zero land, a
missing single year of age, null against zero in the matrices, the week
cutoff, blank case bands and days reported only by non-district rows.
"""

from __future__ import annotations

import datetime as dt

import pytest

from areastats import schemas as S
from areastats.plans import jobs as J
from areastats.plans import queries as Q
from small_feeds import write_small_feeds


@pytest.fixture(scope="module")
def small(spark):
    return write_small_feeds(spark)


def rows(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_population_by_sex_counts_a_split_district_in_both_areas(spark, small):
    got = rows(Q.population_by_sex(spark, small), "hlthau", "male", "female")
    assert got == [("", 40, 60), ("H1", 1500, 1500), ("H2", 500, 300)]


def test_deaths_by_area_week_adds_both_bases(spark, small):
    got = rows(Q.deaths_by_area_week(spark, small), "hlthau", "week", "val")
    assert got == [("", "Week 39", 0), ("", "Week 40", 9), ("H1", "Week 38", 9), ("H2", "Week 38", 2)]


def test_age_band_excludes_its_upper_bound(spark, small):
    got = rows(Q.population_age_band(spark, small), "hlthau", "age_group")
    assert got == [("", 10), ("H1", 30), ("H2", 20)]


def test_cardinality_counts_blank_as_a_value(spark, small):
    got = Q.geo_level_cardinality(spark, small).first()
    assert (got["laua"], got["hlthau"], got["ward"]) == (3, 3, 5)


def test_link_maps_keeps_districts_of_both_maps_once(spark, small):
    assert rows(Q.geo_link_maps(spark, small), "lad19_cd") == [("L1",), ("L2",), ("L3",)]


def test_unlinked_districts_are_the_rest(spark, small):
    assert rows(Q.unlinked_districts(spark, small), "lad19_cd") == [("L4",), ("L5",)]


def test_population_profile_by_region(spark, small):
    profile = Q.population_profile(spark, small).where("level = 'rgn19_cd'")
    got = rows(profile, "area", "bng_e", "bng_n", "density", "Male", "Female", "age45", "age46")
    assert got == [
        ("", None, None, None, 1, 2, None, None),
        ("R1", 325000.0, 500000.0, 7.5, 1500, 1500, 3, 3),
        ("R2", 300000.0, 100000.0, 2.0, 40, 60, None, 1),
    ]
    assert len(profile.columns) == 1 + 99


def test_age_completeness_flags_missing_and_absent_ages(spark, small):
    got = rows(Q.age_completeness(spark, small).where("level = 'rgn19_cd'"),
               "area", "n_ages", "complete")
    assert got == [("", 0, False), ("R1", 91, True), ("R2", 90, False)]


def _matrix(df, mode=None):
    if mode:
        df = df.where(f"mode = '{mode}'")
    cells = {(r[1], r[2]): r[3] for r in df.where("level = 'rgn19_cd'").select(
        "level", df.columns[-3], "area", "val").collect()}
    days = sorted({d for d, _ in cells})
    return [(d.isoformat(), cells[(d, "R1")], cells[(d, "R2")], cells[(d, "R3")]) for d in days]


@pytest.mark.parametrize("mode, expected", [
    ("all", [("2020-09-05", None, None, None), ("2020-09-12", 5, None, None),
             ("2020-09-19", None, 0, None)]),
    ("hospital", [("2020-09-05", None, None, None), ("2020-09-12", 3, None, None),
                  ("2020-09-19", None, None, None)]),
    ("non_hospital", [("2020-09-05", None, None, None), ("2020-09-12", 2, None, None),
                      ("2020-09-19", None, 0, None)]),
])
def test_deaths_matrix_keeps_null_apart_from_zero(spark, small, mode, expected):
    assert _matrix(Q.deaths_matrix(spark, small), mode) == expected


def test_cases_matrix_counts_blank_bands_as_zero(spark, small):
    assert _matrix(Q.cases_matrix(spark, small)) == [
        ("2020-03-01", 12, None, None), ("2020-03-02", None, 0, None),
        ("2020-03-04", None, None, None)]


def test_snapshots_list_every_region(spark, small):
    deaths = Q.deaths_week_snapshot(spark, small, week_start="2020-09-12")
    assert rows(deaths, "area", "val") == [("R1", 5), ("R2", None), ("R3", None)]
    cases = Q.cases_day_snapshot(spark, small, day="2020-03-02")
    assert rows(cases, "area", "val") == [("R1", None), ("R2", 0), ("R3", None)]


def test_week_and_day_axes(spark, small):
    weeks = [(w, d) for w, d in (tuple(r) for r in Q.week_axis(spark, small).collect())]
    assert weeks == [("Week 37", dt.date(2020, 9, 5)), ("Week 38", dt.date(2020, 9, 12)),
                     ("Week 39", dt.date(2020, 9, 19))]
    days = [r[0] for r in Q.day_axis(spark, small).collect()]
    assert days == [dt.date(2020, 3, 1), dt.date(2020, 3, 2), dt.date(2020, 3, 4)]


def test_small_area_weekly_cases_counts_withheld_cells(spark, small):
    got = rows(Q.small_area_weekly_cases(spark, small), "level", "area", "week", "cases",
               "withheld", "cases_max", "small_areas")
    regions = [r[1:] for r in got if r[0] == "rgn19_cd"]
    assert regions == [("", 5, 5, 0, 5, 1), ("", 6, 6, 0, 6, 1),
                       ("R1", 5, 14, 1, 16, 3), ("R1", 6, 10, 1, 12, 3),
                       ("R2", 5, 3, 0, 3, 1), ("R2", 6, 0, 1, 2, 1),
                       ("R3", 5, 0, 1, 2, 1), ("R3", 6, 0, 1, 2, 1)]
    districts = [r[1:] for r in got if r[0] == "lad19_cd" and r[1] in ("L1", "L2")]
    assert districts == [("L1", 5, 14, 0, 14, 2), ("L1", 6, 3, 1, 5, 2),
                         ("L2", 5, 0, 1, 2, 1), ("L2", 6, 7, 0, 7, 1)]
    # Every level adds up to the whole file.
    totals = {}
    for level, _, _, cases, _, _, n in got:
        t = totals.setdefault(level, [0, 0])
        t[0] += cases
        t[1] += n
    assert set(map(tuple, totals.values())) == {(38, 12)}


def test_deaths_rate_per_100k_uses_area_population(spark, small):
    got = rows(Q.deaths_rate_per_100k(spark, small), "level", "area", "week_start", "deaths",
               "population", "rate")
    regions = [r[1:] for r in got if r[0] == "rgn19_cd"]
    assert regions == [
        ("", dt.date(2020, 9, 12), 6, 3, pytest.approx(200000.0)),
        ("R1", dt.date(2020, 9, 12), 5, 3000, pytest.approx(5 / 3000 * 100000)),
        ("R2", dt.date(2020, 9, 19), 0, 100, 0.0),
    ]


def test_deaths_matched_on_year_keep_their_own_week(spark):
    from areastats.operators import surveillance as surv

    # Made up: the calendar's first and last week of 2020, and deaths of two years under one label.
    calendar = spark.createDataFrame([("Week 01", dt.date(2019, 12, 28)), ("Week 53", dt.date(2020, 12, 26))],
                                     "Week string, WC date")
    deaths = spark.createDataFrame([("L1", 2020, "Week 01", 1), ("L1", 2021, "Week 01", 20), ("L1", 2020, "Week 53", 3)],
                                   "admin_geography string, calendar_years long, week string, v4_0 long")
    deaths = deaths.selectExpr("*", "'' AS geography", "'covid-19' AS cause_of_death", "'home' AS place_of_death",
                               "'occurrences' AS registration_or_occurrence")
    assert rows(surv.deaths_dated(deaths, calendar, match_year=True), "WC", "val") == [
        (dt.date(2019, 12, 28), 1), (dt.date(2020, 12, 26), 3)]
    assert len(rows(surv.deaths_dated(deaths, calendar), "WC", "val")) == 3


def test_cases_rate_per_100k_uses_area_population(spark, small):
    got = rows(Q.cases_rate_per_100k(spark, small), "level", "area", "day", "cases",
               "population", "rate")
    regions = [r[1:] for r in got if r[0] == "rgn19_cd"]
    assert regions == [
        ("R1", dt.date(2020, 3, 1), 12, 3000, pytest.approx(12 / 3000 * 100000)),
        ("R2", dt.date(2020, 3, 2), 0, 100, 0.0),
    ]


def test_cases_by_area_week_dates_days_by_calendar_week(spark, small):
    # Only the days of the calendar's weeks count; the made-up cases fall before them.
    assert rows(Q.cases_by_area_week(spark, small), "level", "area", "week_start", "cases") == []


def test_cases_by_area_week_on_made_up_rows(spark):
    from areastats.operators import surveillance as surv

    d = dt.date
    calendar = spark.createDataFrame([
        ("Week 01", d(2020, 3, 7), d(2020, 3, 13)),
        ("Week 02", d(2020, 3, 14), d(2020, 3, 20)),
        ("Week 02", d(2020, 3, 14), d(2020, 3, 20)),   # a repeated calendar row
        ("Week 99", d(2020, 3, 13), d(2020, 3, 13)),   # a one-day week overlapping Week 01
        ("Week 98", d(2020, 3, 20), d(2020, 3, 1)),    # ends before it starts: no days
        ("Week 97", None, d(2020, 3, 1)),
    ], "Week string, WC date, WE date")
    cases = spark.createDataFrame([
        ("L1", "ltla", d(2020, 3, 7), 1, 2, 3),
        ("L1", "ltla", d(2020, 3, 13), 0, None, 4),
        ("L2", "ltla", d(2020, 3, 20), 0, 5, 0),
        ("L2", "ltla", d(2020, 3, 21), 0, 50, 0),      # after the last week: weeks go on
        ("L1", "utla", d(2020, 3, 8), 0, 70, 0),       # not a district row
        ("L1", "ltla", None, 0, 9, 0),
    ], "areaCode string, areaType string, sp_date date, unassigned long, age60_plus long, age0_59 long")
    xw = spark.createDataFrame([("r", "L1", "R1"), ("r", "L2", "R1"), ("d", "L1", "L1")],
                               "level string, lad string, area string")
    got = rows(surv.cases_by_area_week(cases, calendar, xw), "level", "area", "week_start", "cases")
    assert got == [("d", "L1", d(2020, 3, 7), 10), ("d", "L1", d(2020, 3, 13), 4),
                   ("r", "R1", d(2020, 3, 7), 10), ("r", "R1", d(2020, 3, 13), 4),
                   ("r", "R1", d(2020, 3, 14), 5), ("r", "R1", d(2020, 3, 21), 50)]


def test_small_area_week_columns_are_the_numbered_ones_in_file_order():
    from areastats.operators.surveillance import small_area_week_columns

    cols = ["rgn19_cd", "wk_05", "wk_total", "wk_53", "wk_", "msoa11_cd", "wk_06"]
    assert small_area_week_columns(cols) == ["wk_05", "wk_53", "wk_06"]


def test_weekly_cases_rate_per_100k_on_made_up_rows(spark):
    from areastats.operators import surveillance as surv

    d = dt.date
    dated = spark.createDataFrame([("L1", d(2020, 3, 7), 10), ("L2", d(2020, 3, 7), 5),
                                   ("L3", d(2020, 3, 14), 2)], "lad string, WC date, val long")
    # L2 has no female count and L3 no population row.
    sex = spark.createDataFrame([("L1", 1000, 1000), ("L2", 500, None)],
                                "lad19cd string, Male long, Female long")
    xw = spark.createDataFrame([("r", "L1", "R1"), ("r", "L2", "R1"), ("r", "L3", "R2")],
                               "level string, lad string, area string")
    got = rows(surv.weekly_cases_rate_per_100k(dated, sex, xw), "area", "week_start", "cases",
               "population", "rate")
    assert got == [("R1", d(2020, 3, 7), 15, 2500, pytest.approx(600.0)),
                   ("R2", d(2020, 3, 14), 2, None, None)]


def test_population_by_age_counts_a_split_district_in_both_areas(spark, small):
    got = rows(Q.population_by_age(spark, small), "hlthau", "age", "val")
    assert got == sorted([("H1", age, 3) for age in range(91)] + [("H2", age, 2) for age in range(91)]
                         + [("", age, 1) for age in range(91) if age != 45])


def test_dated_deaths_carry_the_raw_week_start(spark, small):
    assert rows(Q.deaths_by_area_week_dated(spark, small), "hlthau", "Week", "WC", "val") == [
        ("", "Week 39", "19/09/2020", 0), ("", "Week 40", "26/09/2020", 9),
        ("H1", "Week 38", "12/09/2020", 9), ("H2", "Week 38", "12/09/2020", 2)]


def test_district_deaths_of_one_and_of_all_causes(spark, small):
    assert rows(Q.deaths_by_district_week(spark, small), "admin_geography", "Week", "WC", "val") == [
        ("L1", "Week 38", "12/09/2020", 7), ("L2", "Week 38", "12/09/2020", 2), ("L3", "Week 39", "19/09/2020", 0),
        ("L3", "Week 40", "26/09/2020", 9), ("L5", "Week 38", "12/09/2020", 6)]
    assert rows(Q.deaths_by_district_week_all_causes(spark, small), "admin_geography", "Week", "WC", "val") == [
        ("L1", "Week 38", "12/09/2020", 50)]


def test_postcode_map_matrix_has_every_cell(spark, small):
    got = Q.deaths_matrix_postcode_map(spark, small).where("level = 'hlthau' AND mode = 'all'")
    assert sorted(map(tuple, got.select("week_start", "area", "val").collect()), key=repr) == [
        (dt.date(2020, 9, day), area, val) for day, area, val in [
            (12, "H1", 5), (12, "H2", 2), (19, "H1", None), (19, "H2", None), (5, "H1", None), (5, "H2", None)]]


def test_fine_map_keeps_postcodes_apart_that_differ_in_one_area(spark, small):
    assert rows(Q.geo_map_fine(spark, small), "laua", "hlthau", "ward") == [
        ("L1", "H1", "W1"), ("L1", "H1", "W2"), ("L2", "H1", "W3"), ("L2", "H2", "W4"), ("L3", "", "W5")]


def test_sex_totals_of_every_level(spark, small):
    got = {(r.level, r.area): (r.male, r.female) for r in Q.population_by_sex_all_levels(spark, small).collect()}
    by_area = {
        ("hlthau", "H1"): (1500, 1500), ("hlthau", "H2"): (500, 300), ("hlthau", ""): (40, 60),
        ("pct", "C1"): (1000, 1200), ("pct", "C2"): (500, 300), ("pct", "C3"): (40, 60),
        ("ward", "W1"): (1000, 1200), ("ward", "W2"): (1000, 1200), ("ward", "W3"): (500, 300),
        ("ward", "W4"): (500, 300), ("ward", "W5"): (40, 60)}
    blank = {(level, ""): (1540, 1560) for level in S.POSTCODE_AREA_LEVELS if level not in ("hlthau", "pct", "ward")}
    assert len(blank) == 21 and got == by_area | blank


def test_matrix_after_a_release_keeps_the_base_where_it_conflicts(spark, small):
    merged = J.deaths_matrix_after_update(spark, small)
    assert _matrix(merged, "all") == [
        ("2020-09-05", None, None, None), ("2020-09-12", 7, None, None), ("2020-09-19", 1, 0, None)]
    assert _matrix(merged, "hospital")[1:] == [("2020-09-12", 5, None, None), ("2020-09-19", None, None, None)]
    assert _matrix(merged, "non_hospital")[1:] == [("2020-09-12", 2, None, None), ("2020-09-19", 1, 0, None)]
