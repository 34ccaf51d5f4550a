"""Counting the feed values that cleaning turns into nulls."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastats import schemas as S
from areastats.functions import blank_for_null, day_first_date, decimal_number, iso_date, strip_outer_space, whole_number

# The number and date columns of every feed, with what reads them.
TYPED_COLUMNS: dict[str, dict[str, Callable[[str], Column]]] = {
    S.SEX_POPULATION: dict.fromkeys(["bng_e", "bng_n", "Male", "Female"], whole_number),
    S.AGE_POPULATION: dict.fromkeys(["age", "val"], whole_number),
    S.LAND_AREA: dict.fromkeys(S.LAND_AREA_COLUMNS[2:], decimal_number),
    S.WEEKLY_DEATHS: dict.fromkeys(S.DEATHS_NUMERIC, whole_number),
    S.WEEKLY_DEATHS_UPDATE: dict.fromkeys(S.DEATHS_NUMERIC, whole_number),
    S.DAILY_CASES: {"date": iso_date, **dict.fromkeys(["unassigned", "cases_60_plus", "cases_0_59"], whole_number)},
    S.WEEK_KEY: dict.fromkeys(["WC", "WE"], day_first_date),
}


def value_counts(raw: DataFrame, feed: str) -> DataFrame:
    """Per typed column of a feed: ``feed, column_name, readable, blank, unreadable``.

    All columns are counted in one pass.  A column without faults keeps its row.
    """
    if "lad19cd" in raw.columns:
        raw = raw.where(~F.col("lad19cd").eqNullSafe("lad19cd"))
    counted = []
    for name, read in TYPED_COLUMNS[feed].items():
        readable, blank = read(name).isNotNull(), strip_outer_space(blank_for_null(name)) == ""
        counted.append(F.struct(F.lit(name).alias("column_name"), F.count_if(readable).alias("readable"),
                                F.count_if(blank).alias("blank"), F.count_if(~readable & ~blank).alias("unreadable")))
    return raw.agg(F.array(*counted).alias("counts")).select(F.lit(feed).alias("feed"), F.inline("counts"))
