"""Hand-worked feeds shared by the small-case and job tests.

The rows below are invented for the tests.  They exercise a district lying in
two health authorities, a blank area, a missing land row, zero land, a
missing single year of age, null against zero in the matrices, the week
cutoff, blank case bands, days reported only by non-district rows and
withheld (blank) or unreadable weekly small-area cells.
"""

from __future__ import annotations

import os
import tempfile

from areastats import schemas as S

POSTCODE_COLUMNS = [
    "pcd", "pcd2", "pcds", "dointr", "doterm", "usertype", "oseast1m", "osnrth1m", "osgrdind",
    "oa11", "cty", "ced", "laua", "ward", "hlthau", "nhser", "ctry", "rgn", "pcon", "eer", "teclec",
    "ttwa", "pct", "nuts", "park", "lsoa11", "msoa11", "wz11", "ccg", "bua11", "buasd11", "ru11ind",
    "oac11", "lat", "long", "lep1", "lep2", "pfa", "imd", "calncv", "stp",
]


def _table(spark, folder, name, columns, rows):
    """Write text rows as one feed; columns not given are ''."""
    full = [tuple(r.get(c, "") for c in columns) for r in rows]
    schema = ", ".join(f"`{c}` string" for c in columns)
    spark.createDataFrame(full, schema).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, f"{name}.parquet"))


def write_small_feeds(spark) -> str:
    """Write the hand-worked feeds to a new folder and return it."""
    folder = tempfile.mkdtemp(prefix="areastats-small-")
    _table(spark, folder, S.SMALL_AREA_CASES, S.ENGLAND_MAP_COLUMNS + ["msoa11_cd", "wk_05", "wk_06"], [
        {"rgn19_cd": r, "utla19_cd": u, "lad19_cd": lad, "msoa11_cd": f"M{i}", "wk_05": a, "wk_06": b}
        for i, (r, u, lad, a, b) in enumerate([
            ("R1", "U1", "L1", "4", ""), ("R1", "U1", "L1", "10", "3"), ("R1", "U1", "L2", "", "7"),
            ("R2", "U2", "L3", " 3 ", "x"), ("R3", "U3", "L4", "", ""), ("", "", "L5", "5", "6")])
    ])
    _table(spark, folder, S.POSTCODE_DIRECTORY, POSTCODE_COLUMNS, [
        {"pcd": f"P{i}", "laua": lad, "hlthau": h, "ward": w, "pct": p}
        for i, (lad, h, w, p) in enumerate([
            ("L1", "H1", "W1", "C1"), ("L1", "H1", "W2", "C1"), ("L2", "H1", "W3", "C2"),
            ("L2", "H2", "W4", "C2"), ("L3", "", "W5", "C3")])
    ])
    _table(spark, folder, S.SEX_POPULATION, S.SEX_POPULATION_COLUMNS, [
        {"lad19cd": lad, "lad19nm": lad, "bng_e": e, "bng_n": n, "Male": m, "Female": f}
        for lad, e, n, m, f in [
            ("lad19cd", "bng_e", "bng_n", "Male", "Female"),
            ("L1", "100,000", "200,000", "1,000", "1,200"),
            ("L2", "400,000", "600,000", "500", "300"),
            ("L3", "300,000", "100,000", "40", "60"),
            ("L4", "1", "1", "7", "8"),
            ("L5", "10", "20", "1", "2"),
            ("L6", "5", "5", "9", "9")]
    ])
    _table(spark, folder, S.LAND_AREA, S.LAND_AREA_COLUMNS, [
        {"LAD18CD": lad, "AREALHECT": h}
        for lad, h in [("L1", "100"), ("L2", "300"), ("L3", "50"), ("L5", "0"), ("L6", "10")]
    ])
    _table(spark, folder, S.WEEK_KEY, S.WEEK_KEY_COLUMNS, [
        {"Week": w, "WC": s, "WE": e} for w, s, e in [
            ("Week 37", "05/09/2020", "11/09/2020"), ("Week 38", "12/09/2020", "18/09/2020"),
            ("Week 39", "19/09/2020", "25/09/2020"), ("Week 40", "26/09/2020", "02/10/2020")]
    ])
    _table(spark, folder, S.WEEKLY_DEATHS, S.DEATHS_COLUMNS, [
        {"v4_0": v, "calendar_years": "2020", "time": "2020", "admin_geography": lad, "week": w,
         "cause_of_death": c, "place_of_death": p, "registration_or_occurrence": b}
        for v, lad, w, c, p, b in [
            ("3", "L1", "Week 38", "covid-19", "hospital", "occurrences"),
            ("4", "L1", "Week 38", "covid-19", "hospital", "registrations"),
            ("2", "L2", "Week 38", "covid-19", "care-home", "occurrences"),
            ("50", "L1", "Week 38", "all-causes", "hospital", "occurrences"),
            ("0", "L3", "Week 39", "covid-19", "home", "occurrences"),
            ("9", "L3", "Week 40", "covid-19", "hospital", "occurrences"),
            ("6", "L5", "Week 38", "covid-19", "hospital", "occurrences")]
    ])
    # A later release: a revised count given twice, a new key, and a key it contradicts itself on.
    _table(spark, folder, S.WEEKLY_DEATHS_UPDATE, S.DEATHS_COLUMNS, [
        {"v4_0": v, "calendar_years": "2020", "time": "2020", "admin_geography": lad, "week": w,
         "cause_of_death": "covid-19", "place_of_death": p, "registration_or_occurrence": "occurrences"}
        for v, lad, w, p in [
            ("5", "L1", "Week 38", "hospital"), ("5", "L1", "Week 38", "hospital"), ("1", "L2", "Week 39", "home"),
            ("7", "L3", "Week 39", "home"), ("8", "L3", "Week 39", "home")]
    ])
    _table(spark, folder, S.DAILY_CASES, S.CASES_RAW_COLUMNS, [
        {"areaCode": a, "areaName": a, "areaType": t, "date": d, "unassigned": u,
         "cases_60_plus": o, "cases_0_59": y}
        for a, t, d, u, o, y in [
            ("L1", "ltla", "2020-03-01", "0", "1", "2"),
            ("L2", "ltla", "2020-03-01", "", "4", "5"),
            ("L1", "utla", "2020-03-01", "0", "100", "100"),
            ("L3", "ltla", "2020-03-02", "0", "0", "0"),
            ("R1", "region", "2020-03-04", "1", "1", "1")]
    ])
    ages = [{"lad19cd": lad, "age": str(a), "val": v}
            for lad, v in [("L1", "1"), ("L2", "2"), ("L3", "1")] for a in range(91)
            if not (lad == "L3" and a == 45)]
    _table(spark, folder, S.AGE_POPULATION, S.AGE_POPULATION_COLUMNS, ages)
    return folder
