"""Batch export of profiles and matrices as tab-separated files.

For each level five files are written: the population profile and the
deaths (all places, hospital, elsewhere) and cases matrices, each with a
header line, areas ascending, dates ascending and nulls spelled ``missing``.
All levels share one crosswalk, one profile aggregation and two long matrices;
those small results are persisted and each file is a selection from them, so
the large feeds are read once for all fifteen files.
Each file is written whole and renamed into place, so a rerun after a stop
replaces partial output and the final files are identical.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats import schemas as S
from areastats.operators import geography as geo
from areastats.operators import population as pop
from areastats.operators import surveillance as surv
from areastats.plans import database
from areastats.plans import tables as T
from areastats.sources.delimited import write_matrix_tsv, write_single_tsv
from areastats.sources.tables import run_concurrently

OUTPUTS = ["population", "deaths_all", "deaths_hospital", "deaths_non_hospital", "cases"]


def file_names(level: str) -> dict[str, str]:
    """The five output file names of one level."""
    names = {"population": f"area_population_by_{level}2.txt"}
    for mode in S.DEATH_MODES:
        names[f"deaths_{mode}"] = f"covid_{mode}_deaths_weekly_by_{level}.txt"
    names["cases"] = f"covid_cases_daily_by_{level}.txt"
    return names


def death_files(deaths: DataFrame, areas: DataFrame, weeks: DataFrame, out: str,
                levels: list[str]) -> dict[str, Callable[[], None]]:
    """What writes the three death matrix files of every level, by file name.

    ``deaths`` is a long matrix with a row for every cell; ``weeks`` holds its ``week_start`` axis.
    """
    return {
        file_names(level)[f"deaths_{mode}"]: partial(
            write_matrix_tsv, deaths.where((F.col("level") == level) & (F.col("mode") == mode)),
            areas.where(F.col("level") == level), weeks, "week_start", f"{out}/{file_names(level)[f'deaths_{mode}']}")
        for level in levels for mode in S.DEATH_MODES
    }


def _cell_sums(cells: DataFrame) -> dict[tuple[str, str], tuple[int, int | None]]:
    """Missing cells and the total of the others for each level and output of a long matrix."""
    sums = cells.groupBy("level", "output").agg(F.count_if(F.col("val").isNull()), F.sum("val"))
    return {(level, output): (missing, total) for level, output, missing, total in sums.collect()}


def export_levels(spark: SparkSession, data_dir: str, out_dir: str, geo_map: DataFrame,
                  unit: str, levels: list[str]) -> DataFrame:
    """Write the five files of every level and return a manifest of what was written.

    ``geo_map`` holds the district column ``unit`` and one column per level.
    The manifest has one row per file: level, output, file, rows (data lines)
    and columns (fields per line).
    """
    files = export_tables(
        spark, out_dir, geo_map, unit, levels, T.sex_population(spark, data_dir), T.land_area(spark, data_dir),
        T.age_population(spark, data_dir), T.weekly_deaths(spark, data_dir), T.week_calendar(spark, data_dir),
        T.daily_cases(spark, data_dir))
    return files.drop("missing", "total")


def export_tables(spark: SparkSession, out_dir: str, geo_map: DataFrame, unit: str, levels: list[str],
                  sex: DataFrame, land: DataFrame, ages: DataFrame, weekly_deaths: DataFrame,
                  calendar: DataFrame, daily_cases: DataFrame) -> DataFrame:
    """``export_levels`` from cleaned tables, wherever they come from.

    The manifest also has the ``missing`` cells of each matrix file and the ``total`` of the others.
    """
    out = out_dir.rstrip("/")
    keep = StorageLevel.MEMORY_AND_DISK
    xw = geo.crosswalks(geo_map, unit, levels).persist(keep)
    areas = geo.level_areas(xw)
    weeks = surv.week_starts(calendar).select(F.col("WC").alias("week_start"))
    per_day = surv.cases_per_day(daily_cases).persist(keep)
    days = per_day.where(F.col("sp_date").isNotNull()).select(F.col("sp_date").alias("day")).distinct()
    profile = pop.population_profile(sex, land, ages, xw, by=["level"]).persist(keep)
    district = surv.district_week_deaths(surv.deaths_dated(weekly_deaths, calendar))
    deaths = surv.deaths_matrix(district, xw, surv.week_starts(calendar)).persist(keep)
    cases = surv.cases_matrix(per_day, xw).persist(keep)
    try:
        # These are independent: concurrent jobs fill the executors that one's few tasks leave idle.
        counts = run_concurrently({
            "profile": lambda: dict(profile.groupBy("level").count().collect()),
            "areas": lambda: dict(areas.groupBy("level").count().collect()),
            "weeks": weeks.count, "days": days.count,
            "deaths": lambda: _cell_sums(deaths.withColumn("output", F.concat(F.lit("deaths_"), "mode"))),
            "cases": lambda: _cell_sums(cases.withColumn("output", F.lit("cases"))),
        })
        cells = counts["deaths"] | counts["cases"]
        writes = death_files(deaths, areas, weeks, out, levels)
        manifest = []
        for level in levels:
            names = file_names(level)
            own = profile.where(F.col("level") == level).drop("level")
            writes[names["population"]] = partial(write_single_tsv, own, f"{out}/{names['population']}", sort_by="area")
            writes[names["cases"]] = partial(
                write_matrix_tsv, cases.where(F.col("level") == level), areas.where(F.col("level") == level), days,
                "day", f"{out}/{names['cases']}")
            for output in OUTPUTS:
                lines = {"population": counts["profile"].get(level, 0), "cases": counts["days"]}.get(output, counts["weeks"])
                fields = len(own.columns) if output == "population" else counts["areas"].get(level, 0) + 1
                sums = (None, None) if output == "population" else cells.get((level, output), (0, None))
                manifest.append((level, output, names[output], lines, fields, *sums))
        run_concurrently(writes)
    finally:
        for frame in (profile, deaths, cases, per_day, xw):
            frame.unpersist()
    return spark.createDataFrame(
        manifest, "level string, output string, file string, rows bigint, columns bigint, missing bigint, total bigint"
    )


def export_batch(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The fifteen files for region, upper-tier and district levels of the England map."""
    return export_levels(spark, data_dir, out_dir, T.england_codes(spark, data_dir),
                         S.ENGLAND_DISTRICT, S.ENGLAND_EXPORT_LEVELS)


def export_batch_postcode_map(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The fifteen files for health authority, care trust and district of the postcode map."""
    geo_map = T.raw_postcodes(spark, data_dir, [S.POSTCODE_DISTRICT, *S.POSTCODE_EXPORT_LEVELS[:-1]])
    return export_levels(spark, data_dir, out_dir, geo_map, S.POSTCODE_DISTRICT,
                         S.POSTCODE_EXPORT_LEVELS)


def export_stored_database(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """The fifteen files of the England levels from the database stored in ``folder``, without the feeds."""
    stored = database.open_database(spark, folder)
    codes = stored["spatial_map_england_view"].select(*S.ENGLAND_CODE_COLUMNS).distinct()
    return export_tables(
        spark, out_dir, codes, S.ENGLAND_DISTRICT, S.ENGLAND_EXPORT_LEVELS, stored["lad_population_gender"],
        stored["sam_lad"], stored["lad_population_age"], stored["weekly_deaths"], stored["week_key_view"],
        stored["daily_cases"])
