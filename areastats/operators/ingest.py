"""Cleaning of the raw feeds into typed tables.

Each function maps one raw, all-text feed to its typed table with narrow
per-row expressions only, so a load is a single scan-and-project stage with no
shuffle.  The postcode directory is the exception: it collapses to distinct
geography combinations, which is one aggregation with a map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats import schemas as S
from areastats.functions import (
    blank_for_null,
    day_first_date,
    decimal_number,
    iso_date,
    whole_number,
)


def _drop_header_copies(df: DataFrame, column: str) -> DataFrame:
    """Drop data rows that repeat the header line (the key column holds its own name)."""
    return df.where(~F.col(column).eqNullSafe(F.lit(column)))


def clean_sex_population(raw: DataFrame) -> DataFrame:
    """District population by sex: counts and grid centroids as bigint, names unchanged."""
    df = _drop_header_copies(raw, "lad19cd")
    return df.select(
        "lad19cd", "lad19nm",
        *[whole_number(c).alias(c) for c in ("bng_e", "bng_n", "Male", "Female")],
    )


def clean_age_population(raw: DataFrame) -> DataFrame:
    """District population by single year of age; missing ages are not filled in."""
    df = _drop_header_copies(raw, "lad19cd")
    return df.select("lad19cd", whole_number("age").alias("age"), whole_number("val").alias("val"))


def clean_land_area(raw: DataFrame) -> DataFrame:
    """District land areas taken by column position; the four areas become hectares."""
    df = raw.select(*raw.columns[: len(S.LAND_AREA_COLUMNS)]).toDF(*S.LAND_AREA_COLUMNS)
    return df.select(
        "LAD18CD", "LAD18NM", *[decimal_number(c).alias(c) for c in S.LAND_AREA_COLUMNS[2:]]
    )


def clean_weekly_deaths(raw: DataFrame) -> DataFrame:
    """Weekly deaths: the three numbers typed, the ten text columns copied unchanged."""
    return raw.select(
        *[whole_number(c).alias(c) if c in S.DEATHS_NUMERIC else F.col(c) for c in S.DEATHS_COLUMNS]
    )


def clean_daily_cases(raw: DataFrame) -> DataFrame:
    """Daily cases: ``date`` becomes ``sp_date`` and the age bands ``age60_plus``, ``age0_59``.

    Blank or malformed bands stay null here; the roll-ups decide how to count them.
    """
    return raw.select(
        "areaCode", "areaName", "areaType",
        iso_date("date").alias("sp_date"),
        whole_number("unassigned").alias("unassigned"),
        whole_number("cases_60_plus").alias("age60_plus"),
        whole_number("cases_0_59").alias("age0_59"),
    )


def week_calendar(raw: DataFrame) -> DataFrame:
    """Distinct week labels with their start (WC) and end (WE) as dates."""
    return raw.select(
        "Week", day_first_date("WC").alias("WC"), day_first_date("WE").alias("WE")
    ).distinct()


def geography_map(raw_postcodes: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct combinations of the given geography columns over all postcodes, null as ''."""
    return raw_postcodes.select(*[blank_for_null(c).alias(c) for c in columns]).distinct()


def fine_geography_map(raw_postcodes: DataFrame) -> DataFrame:
    """The 30-column map: every geography column of the postcode directory."""
    return geography_map(raw_postcodes, S.FINE_MAP_COLUMNS)


def compact_geography_map(raw_postcodes: DataFrame) -> DataFrame:
    """The 25-column map: the fine map without its five small-area columns.

    Built straight from the postcodes; deduplicating the 30 columns first and then
    the 25 would give the same rows with one more aggregation.
    """
    return geography_map(raw_postcodes, S.COMPACT_MAP_COLUMNS)
