"""Hand-worked answers for checks before publication and restated figures; all rows are made up."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from areastats import schemas as S
from areastats.operators import monitoring, restated, value_check

XW = "level string, lad string, area string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _deaths(spark, rows):
    """Deaths from (count, year, district, week, basis, place)."""
    full = [(n, year, year, lad, "", "", week, S.COVID, "", place, "", basis, "") for n, year, lad, week, basis, place in rows]
    types = ["long" if c in S.DEATHS_NUMERIC else "string" for c in S.DEATHS_COLUMNS]
    return spark.createDataFrame(full, ", ".join(f"{c} {t}" for c, t in zip(S.DEATHS_COLUMNS, types)))


def test_release_changes_tells_null_from_zero_and_skips_conflicts(spark):
    base = _deaths(spark, [
        (3, 2020, "L1", "Week 01", "occurrences", "home"), (3, 2020, "L1", "Week 01", "occurrences", "home"),
        (2, 2020, "L1", "Week 01", "occurrences", "hospital"), (0, 2020, "L2", "Week 01", "occurrences", "home"),
        (5, 2020, "L3", "Week 01", "occurrences", "home"), (6, 2020, "L4", "Week 01", "occurrences", "home")])
    update = _deaths(spark, [
        (4, 2020, "L1", "Week 01", "occurrences", "home"), (None, 2020, "L2", "Week 01", "occurrences", "home"),
        (7, 2020, "L3", "Week 01", "occurrences", "home"), (8, 2020, "L3", "Week 01", "occurrences", "home"),
        (6, 2020, "L4", "Week 01", "occurrences", "home"), (9, 2021, "L4", "Week 01", "occurrences", "home"),
        (9, 2020, "L4", "Week 01", "registrations", "home")])
    assert _rows(monitoring.release_changes(base, update)) == [
        ("L1", 2020, "Week 01", 5, 6, 1), ("L2", 2020, "Week 01", 0, None, 0), ("L4", 2021, "Week 01", None, 9, 9)]


def test_backlog_adds_up_across_years(spark):
    deaths = _deaths(spark, [
        (5, 2020, "L1", "Week 53", "occurrences", "home"), (2, 2020, "L2", "Week 53", "registrations", "home"),
        (1, 2021, "L1", "Week 01", "occurrences", "home"), (6, 2021, "L1", "Week 01", "registrations", "home"),
        (9, None, "L1", "Week 02", "occurrences", "home")])
    xw = spark.createDataFrame([("r", "L1", "R1"), ("r", "L2", "R1"), ("r", "L1", "")], XW)
    assert _rows(monitoring.registration_backlog(deaths, xw)) == [
        ("r", "R1", 2020, "Week 53", 5, 2, 3), ("r", "R1", 2021, "Week 01", 1, 6, -2)]


def _cases(spark, rows):
    return spark.createDataFrame([(*r[:3], None, *r[3:]) for r in rows],
                                 "areaCode string, areaType string, sp_date date, unassigned long, age60_plus long, age0_59 long")


def test_published_gap_counts_silent_districts(spark):
    one, two = dt.date(2020, 3, 1), dt.date(2020, 3, 2)
    cases = _cases(spark, [("U1", "utla", one, 5, 5), ("L1", "ltla", one, 3, 4), ("L1", "ltla", one, 3, 4),
                           ("L2", "ltla", two, 1, None), ("U1", "region", two, 7, 7), ("U9", "utla", one, 7, 7)])
    xw = spark.createDataFrame([("utla", "L1", "U1"), ("utla", "L2", "U1"), ("utla", "", "U1"), ("region", "L1", "")], XW)
    assert _rows(monitoring.published_gap(cases, xw)) == [
        ("utla", "U1", one, 10, 7, 1, 3), ("utla", "U1", two, None, 1, 1, None)]


def test_standardised_rates_are_equal_for_equal_band_rates(spark):
    day = dt.date(2020, 3, 1)
    # Both districts have 1 case in 10 younger and 2 in 10 older residents, in a different mix.
    cases = _cases(spark, [("L1", "ltla", day, 20, 90), ("L2", "ltla", day, 180, 10), ("L3", "ltla", day, 1, 1)])
    ages = spark.createDataFrame([("L1", 59, 900), ("L1", 60, 100), ("L2", 0, 100), ("L2", 90, 900), ("L3", 5, 10)],
                                 "lad19cd string, age long, val long")
    xw = spark.createDataFrame([("d", lad, lad) for lad in ("L1", "L2", "L3")], XW)
    got = _rows(monitoring.age_standardised_rate(cases, ages, xw))
    assert got == [("d", "L1", 110, 1000, pytest.approx(11000), pytest.approx(15000)),
                   ("d", "L2", 190, 1000, pytest.approx(19000), pytest.approx(15000))]


def test_merged_districts_keep_their_land(spark):
    land = spark.createDataFrame([("A", 1.5), ("B", 2.25), ("C", None), ("N2", 4.0), ("X", 8.0)], "LAD18CD string, AREALHECT double")
    postcodes = spark.createDataFrame([("m1", "A"), ("m1", "A"), ("m2", "A"), ("m3", "B"), ("m4", "B"), ("m4", "C"), ("m1", "N2")],
                                      "msoa11 string, laua string")
    small = spark.createDataFrame([("m1", "N1"), ("m2", "N1"), ("m3", "N2"), ("m4", "N1"), ("m5", "")],
                                  "msoa11_cd string, lad19_cd string")
    # B shares one small area with each newer code; the code that sorts first takes it, and C's unknown land hides the sum.
    assert _rows(restated.land_under_current_codes(land, postcodes, small)) == [("N1", 3, None), ("N2", 1, 4.0), ("X", 1, 8.0)]


def test_postcode_shares_add_up_to_the_residents(spark):
    sex = spark.createDataFrame([("L1", 30, 60), ("L1", 30, 60), ("L2", 5, 5), ("L3", 1, None)], "lad19cd string, Male long, Female long")
    postcodes = spark.createDataFrame(
        [("p1", "", "L1", "W1"), ("p1", "", "L1", "W1"), ("p2", None, "L1", "W1"), ("p3", "", "L1", None), ("p4", "202001", "L1", "W9"),
         ("p5", "", "L2", "W1"), ("p6", "", "L3", "W1")], "pcd string, doterm string, laua string, ward string")
    assert _rows(restated.residents_by_postcode_share(sex, postcodes, ["ward"])) == [
        ("ward", "", pytest.approx(30)), ("ward", "W1", pytest.approx(70))]


def test_value_counts_add_up_to_the_rows(spark):
    raw = spark.createDataFrame([("lad19cd", "age", "val"), ("L1", "1", "1,000"), ("L1", " ", ":"), ("L1", None, "502192.5")],
                                "lad19cd string, age string, val string")
    assert _rows(value_check.value_counts(raw, S.AGE_POPULATION)) == [
        (S.AGE_POPULATION, "age", 1, 2, 0), (S.AGE_POPULATION, "val", 1, 0, 2)]


def test_postcodes_are_told_apart_without_their_areas(spark, capsys):
    sex = spark.createDataFrame([("L1", 30, 60)], "lad19cd string, Male long, Female long")
    postcodes = spark.createDataFrame([("p1", "", "L1", "W1")], "pcd string, doterm string, laua string, ward string")
    restated.residents_by_postcode_share(sex, postcodes, ["ward"]).explain()
    keys = re.findall(r"keys=\[([^\]]*)\]", capsys.readouterr().out)
    # A task would hold the areas of all levels once for every postcode.
    assert any("pcd#" in k for k in keys) and not any("pcd#" in k and "ward#" in k for k in keys)
