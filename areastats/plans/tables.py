"""Cleaned tables and crosswalks read lazily from a folder of raw feeds.

Each loader reads only the columns its table needs, so the Parquet scan is
pruned, and returns a lazy DataFrame for the caller to combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areastats import schemas as S
from areastats.operators import geography as geo
from areastats.operators import ingest, surveillance
from areastats.sources.feeds import read_feed


def sex_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.clean_sex_population(read_feed(spark, data_dir, S.SEX_POPULATION))


def age_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.clean_age_population(read_feed(spark, data_dir, S.AGE_POPULATION))


def land_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.clean_land_area(read_feed(spark, data_dir, S.LAND_AREA))


def weekly_deaths(spark: SparkSession, data_dir: str, feed: str = S.WEEKLY_DEATHS) -> DataFrame:
    return ingest.clean_weekly_deaths(read_feed(spark, data_dir, feed, S.DEATHS_COLUMNS))


def daily_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.clean_daily_cases(read_feed(spark, data_dir, S.DAILY_CASES, S.CASES_RAW_COLUMNS))


def raw_week_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, S.WEEK_KEY, S.WEEK_KEY_COLUMNS)


def week_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.week_calendar(raw_week_key(spark, data_dir))


def raw_postcodes(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_feed(spark, data_dir, S.POSTCODE_DIRECTORY, columns)


def raw_small_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, S.SMALL_AREA_CASES, S.ENGLAND_MAP_COLUMNS)


def raw_small_area_cases(spark: SparkSession, data_dir: str, more: list[str] | None = None) -> DataFrame:
    """The small-area file's England codes, ``more`` columns and its weekly count columns."""
    raw = read_feed(spark, data_dir, S.SMALL_AREA_CASES)
    return raw.select(*(more or []), *S.ENGLAND_CODE_COLUMNS, *surveillance.small_area_week_columns(raw.columns))


def compact_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.compact_geography_map(raw_postcodes(spark, data_dir, S.COMPACT_MAP_COLUMNS))


def england_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.england_map(raw_small_areas(spark, data_dir))


def england_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.england_code_map(raw_small_areas(spark, data_dir))


def england_crosswalk(spark: SparkSession, data_dir: str, level: str) -> DataFrame:
    """Distinct (district, area) pairs of one England level."""
    return geo.crosswalk(england_codes(spark, data_dir), S.ENGLAND_DISTRICT, level)


def postcode_crosswalk(spark: SparkSession, data_dir: str, level: str) -> DataFrame:
    """Distinct (district, area) pairs of one postcode-directory level.

    Reads only the district and level columns of the raw postcodes; the pairs
    equal those of the compact map because both are distinct projections.
    """
    cols = [S.POSTCODE_DISTRICT] if level == S.POSTCODE_DISTRICT else [S.POSTCODE_DISTRICT, level]
    return geo.crosswalk(raw_postcodes(spark, data_dir, cols), S.POSTCODE_DISTRICT, level)
