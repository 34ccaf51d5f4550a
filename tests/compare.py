"""Comparing a Spark result with a DuckDB statement over the same feed folder."""

from __future__ import annotations

import glob
import math
import os

import duckdb

FEEDS = [
    "postcode_directory", "district_sex_population", "district_age_population",
    "district_land_area", "weekly_deaths_feed", "weekly_deaths_update", "daily_cases_feed",
    "msoa_weekly_cases", "week_key",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        if name in FEEDS:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(r) for r in cur.fetchall()]


def _key(row: tuple) -> tuple:
    return tuple((1, "") if v is None else (0, repr(type(v)), v) for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_names: list[str], spark_rows: list[tuple],
                     ref_names: list[str], ref_rows: list[tuple]) -> None:
    assert spark_names == ref_names, f"columns differ: {spark_names} vs {ref_names}"
    assert len(spark_rows) == len(ref_rows), f"row counts differ: {len(spark_rows)} vs {len(ref_rows)}"
    left = sorted(spark_rows, key=_key)
    right = sorted(ref_rows, key=_key)
    for a, b in zip(left, right):
        assert len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)), f"{a} != {b}"
