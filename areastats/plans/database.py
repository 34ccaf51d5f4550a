"""Building the cleaned database: typed tables, geography maps and views.

Six tables are written as Parquet under one folder, each replacing any
earlier build, and five views are registered over the written tables so
that SQL users see the database under its usual names.  The calendar and the
England map, from which the views start, are stored beside the tables, so any
later session can open the database without the feeds.  Every step is a
full rewrite, so a rerun after a stop yields the same tables and never
appends copies.
"""

from __future__ import annotations

import re
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from areastats import schemas as S
from areastats.operators import geography as geo
from areastats.operators import surveillance as surv
from areastats.plans import tables as T
from areastats.sources.tables import read_table, register_views, run_concurrently, write_clustered, write_table

TABLES = ["lad_population_gender", "lad_population_age", "sam_lad", "weekly_deaths",
          "daily_cases", "spatial_map_sm"]
VIEWS = ["week_key_view", "spatial_map_england_view", "weekly_deaths_view", "daily_cases_view",
         "spatial_map_england_view2"]


# Views that are stored themselves, since no table holds what they show.
STORED_VIEWS = ["week_key_view", "spatial_map_england_view"]


def _cell_counts(frame: DataFrame) -> list[Column]:
    """The number of rows of a frame, and of its null cells."""
    nulls = reduce(Column.__add__, [F.count_if(F.col(c).isNull()) for c in frame.columns])
    return [F.count(F.lit(1)).alias("rows"), nulls.alias("nulls")]


def store(spark: SparkSession, data_dir: str, out_dir: str, name: str, written: Observation | None = None) -> DataFrame:
    """Clean one feed into the database table ``name``, replacing any earlier build; returns it read back.

    ``written`` gets the counts of ``_cell_counts`` while the table is written, except for the clustered map.
    """
    path = f"{out_dir.rstrip('/')}/{name}"
    if name == "spatial_map_sm":
        # Stored clustered on the district so one district's rows sit together.
        return write_clustered(T.compact_map(spark, data_dir), S.POSTCODE_DISTRICT, path, tiebreak=["hlthau", "ward"])
    clean = {"lad_population_gender": T.sex_population, "lad_population_age": T.age_population, "sam_lad": T.land_area,
             "weekly_deaths": T.weekly_deaths, "daily_cases": T.daily_cases, "week_key_view": T.week_calendar,
             "spatial_map_england_view": T.england_map}[name]
    # Fact tables are sorted within files on the columns every roll-up filters on.
    order = {"weekly_deaths": ["cause_of_death", "registration_or_occurrence", "week"],
             "daily_cases": ["areaType", "sp_date"]}
    table = clean(spark, data_dir)
    if written:
        table = table.observe(written, *_cell_counts(table))
    return write_table(table, path, sort_within=order.get(name))


def open_database(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Register the tables and views of the database stored in ``folder``; returns them by name."""
    frames = {name: read_table(spark, f"{folder.rstrip('/')}/{name}") for name in TABLES + STORED_VIEWS}
    frames["weekly_deaths_view"] = surv.deaths_dated(frames["weekly_deaths"], frames["week_key_view"])
    frames["daily_cases_view"] = surv.cases_by_district_day(frames["daily_cases"])
    frames["spatial_map_england_view2"] = geo.link_maps(frames["spatial_map_england_view"], frames["spatial_map_sm"])
    register_views(spark, frames)
    return frames


def write_database(spark: SparkSession, data_dir: str, out_dir: str,
                   written: dict[str, Observation] | None = None) -> dict[str, DataFrame]:
    """Clean every feed into ``out_dir`` and open the database there; returns its tables and views by name.

    Tables named in ``written`` are counted on the way, see ``store``.
    """
    written = written or {}
    run_concurrently({name: partial(store, spark, data_dir, out_dir, name, written.get(name)) for name in TABLES + STORED_VIEWS})
    return open_database(spark, out_dir)


def build_database(spark: SparkSession, data_dir: str, out_dir: str, count_nulls: bool = False) -> DataFrame:
    """Build the database and return one row per table or view with its row count.

    ``count_nulls`` adds the column ``nulls``, the number of null cells.  For these every column of a table
    would have to be read back, so tables copied row by row from their feeds are counted while they are written.
    """
    written = {name: Observation() for name in TABLES if count_nulls and name != "spatial_map_sm"}
    frames = write_database(spark, data_dir, out_dir, written)
    columns = ["rows", "nulls"] if count_nulls else ["rows"]

    def count(frame: DataFrame) -> dict:
        return frame.agg(*_cell_counts(frame)).select(*columns).first().asDict()

    counted = run_concurrently({name: partial(count, frames[name]) for name in TABLES + VIEWS if name not in written})
    counted |= {name: seen.get for name, seen in written.items()}
    return spark.createDataFrame([(name, *[counted[name][c] for c in columns]) for name in TABLES + VIEWS],
                                 "name string, " + ", ".join(f"{c} bigint" for c in columns))


# What the database holds on every England district.
DISTRICTS_SQL = """
SELECT lad19_cd, lad19_nm, residents, land_hec, deaths, cases
FROM (SELECT lad19_cd, COALESCE(MIN(NULLIF(lad19_nm, '')), '') AS lad19_nm
      FROM spatial_map_england_view WHERE lad19_cd <> '' GROUP BY lad19_cd)
LEFT JOIN (SELECT lad19cd, MAX(Male + Female) AS residents FROM lad_population_gender GROUP BY lad19cd)
  ON lad19cd = lad19_cd
LEFT JOIN (SELECT LAD18CD, MAX(AREALHECT) AS land_hec FROM sam_lad GROUP BY LAD18CD) ON LAD18CD = lad19_cd
LEFT JOIN (SELECT admin_geography, SUM(val) AS deaths FROM weekly_deaths_view
           WHERE cause_of_death = 'covid-19' GROUP BY admin_geography) ON admin_geography = lad19_cd
LEFT JOIN (SELECT lad, SUM(val) AS cases FROM daily_cases_view GROUP BY lad) ON lad = lad19_cd
"""


def district_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Open the database stored in ``folder`` and report residents, land, deaths and cases per district."""
    open_database(spark, folder)
    return spark.sql(DISTRICTS_SQL)


# What each name of the database reads when it is built straight from the feeds.
FEED_VIEWS = {
    "lad_population_gender": T.sex_population,
    "lad_population_age": T.age_population,
    "sam_lad": T.land_area,
    "weekly_deaths": T.weekly_deaths,
    "daily_cases": T.daily_cases,
    "spatial_map_sm": T.compact_map,
    "week_key_view": T.week_calendar,
    "spatial_map_england_view": T.england_map,
    "weekly_deaths_view": lambda spark, data_dir: surv.deaths_dated(T.weekly_deaths(spark, data_dir), T.week_calendar(spark, data_dir)),
    "daily_cases_view": lambda spark, data_dir: surv.cases_by_district_day(T.daily_cases(spark, data_dir)),
    "spatial_map_england_view2": lambda spark, data_dir: geo.link_maps(
        T.england_map(spark, data_dir), T.raw_postcodes(spark, data_dir, [S.POSTCODE_DISTRICT])),
}


def register_feed_views(spark: SparkSession, data_dir: str, statement: str | None = None) -> dict[str, DataFrame]:
    """Register the cleaned tables and views lazily, without writing anything.

    For ad-hoc SQL over the feeds; every name reads the raw feeds afresh.  With a ``statement`` only the
    names that occur in it are registered, so no other feed is touched.
    """
    words = set(re.findall(r"\w+", statement.lower())) if statement else set(FEED_VIEWS)
    views = {name: build(spark, data_dir) for name, build in FEED_VIEWS.items() if name in words}
    register_views(spark, views)
    return views


# Health-authority total of single-year ages in a band, with bound parameters.
AGE_BAND_SQL = """
SELECT m.hlthau, SUM(a.val) AS age_group
FROM lad_population_age a
JOIN (SELECT DISTINCT laua, hlthau FROM spatial_map_sm) m ON a.lad19cd = m.laua
WHERE a.age >= :lo AND a.age < :hi
GROUP BY m.hlthau
"""


def sql_over_views(spark: SparkSession, data_dir: str, lo: int = 0, hi: int = 10) -> DataFrame:
    """Ad-hoc parameterised SQL over the database names: the age-band population."""
    register_feed_views(spark, data_dir, AGE_BAND_SQL)
    return spark.sql(AGE_BAND_SQL, args={"lo": lo, "hi": hi})
