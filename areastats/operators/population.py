"""Population roll-ups: totals by sex and age, land, centroids, density and profiles.

Inputs are the cleaned district tables (``clean_sex_population``,
``clean_age_population``, ``clean_land_area``) and a crosswalk with columns
``lad`` and ``area``.  All of them are district-grain dimensions, so every join
here is against a size-checked broadcast and each output is one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastats import schemas as S
from areastats.functions import ratio
from areastats.operators.reshape import pivot_columns
from areastats.operators.rollup import bounded_broadcast, roll_up, tag_with_areas


def population_by_sex(sex: DataFrame, xw: DataFrame, broadcastable: bool | None = None) -> DataFrame:
    """Male and female totals per area: columns ``area``, ``male``, ``female``."""
    return roll_up(sex, xw, "lad19cd", [], {"male": "Male", "female": "Female"},
                   broadcastable=broadcastable)


def population_by_age(ages: DataFrame, xw: DataFrame, broadcastable: bool | None = None) -> DataFrame:
    """Totals per area and year of age; a null age forms its own group."""
    return roll_up(ages, xw, "lad19cd", ["age"], {"val": "val"}, broadcastable=broadcastable)


def population_age_band(ages: DataFrame, xw: DataFrame, lo: int, hi: int) -> DataFrame:
    """Total per area over ``lo <= age < hi``; areas with no row in the band vanish."""
    band = ages.where((F.col("age") >= lo) & (F.col("age") < hi))
    return roll_up(band, xw, "lad19cd", [], {"age_group": "val"})


def area_age_profile(ages: DataFrame, xw: DataFrame, area: str) -> DataFrame:
    """Age-ordered totals for one area; fewer than 91 rows means ages are missing."""
    one = xw.where(F.col("area") == area)
    totals = roll_up(ages, one, "lad19cd", ["age"], {"val": "val"})
    return totals.select("area", "age", "val").orderBy(F.col("age").asc_nulls_last())


def with_land(sex: DataFrame, land: DataFrame) -> DataFrame:
    """Population rows joined to their land area; districts without a land row drop.

    The two tables use different code vintages, so merged districts vanish here.
    """
    land_rows, _ = bounded_broadcast(land.select("LAD18CD", "AREALHECT"))
    joined = sex.join(land_rows, sex["lad19cd"] == land_rows["LAD18CD"], "inner")
    return joined.drop("LAD18CD")


def area_land_stats(sex: DataFrame, land: DataFrame, xw: DataFrame,
                    broadcastable: bool | None = None, by: list[str] | None = None) -> DataFrame:
    """Per area: sexes, land hectares, land-weighted centroid and density.

    Columns ``area``, the ``by`` columns (such as ``level`` for a crosswalk of
    several levels), ``male, female, area_hec, bng_e, bng_n, density``.  The
    centroid is sum(coordinate x land) / sum(land) and density is
    (male + female) / land, ratios of sums that are null when the land total
    is 0 or missing.
    """
    by = by or []
    rows = with_land(sex, land)
    # Decimals add up to the same digits in any order; doubles don't.
    land_area = F.col("AREALHECT").cast("decimal(18,4)")
    totals = roll_up(
        rows, xw, "lad19cd", by,
        {
            "male": "Male",
            "female": "Female",
            "area_hec": land_area,
            "_e": F.col("bng_e") * land_area,
            "_n": F.col("bng_n") * land_area,
        },
        broadcastable=broadcastable,
    )
    totals = totals.withColumns({c: F.col(c).cast("double") for c in ("area_hec", "_e", "_n")})
    return totals.select(
        "area", *by, "male", "female", "area_hec",
        ratio(F.col("_e"), F.col("area_hec")).alias("bng_e"),
        ratio(F.col("_n"), F.col("area_hec")).alias("bng_n"),
        ratio(F.col("male") + F.col("female"), F.col("area_hec")).alias("density"),
    )


def age_columns(ages: DataFrame, xw: DataFrame, broadcastable: bool | None = None,
                by: list[str] | None = None) -> DataFrame:
    """Per area, one column per single year of age: ``age0`` ... ``age90``.

    The age values are fixed, so the pivot needs no pass over the data to find them.
    """
    by = by or []
    tagged = tag_with_areas(ages, xw, "lad19cd", [*by, "age"], {"val": "val"}, broadcastable)
    return pivot_columns(tagged, ["area", *by], "age", S.AGES, "val", [f"age{a}" for a in S.AGES])


def population_profile(sex: DataFrame, land: DataFrame, ages: DataFrame,
                       xw: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One row per area reached by the population and land joins.

    Columns ``area``, the ``by`` columns, ``area_name, bng_e, bng_n, region,
    density, Male, Female, age0 ... age90``.  ``area_name`` is the constant
    'na' and ``region`` repeats the area code.  An age missing for every
    district of an area leaves a null in its column rather than shifting the
    others.
    """
    by = by or []
    xw, small = bounded_broadcast(xw)
    stats = area_land_stats(sex, land, xw, small, by)
    by_age = age_columns(ages, xw, small, by)
    profile = stats.join(by_age, ["area", *by], "left")
    return profile.select(
        "area", *by,
        F.lit("na").alias("area_name"),
        "bng_e", "bng_n",
        F.col("area").alias("region"),
        "density",
        F.col("male").alias("Male"),
        F.col("female").alias("Female"),
        *[f"age{a}" for a in S.AGES],
    )


def age_completeness(sex: DataFrame, land: DataFrame, ages: DataFrame,
                     xw: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Profile areas with the number of distinct ages their districts report.

    ``complete`` is true when all 91 single years are present; an area with no
    age row at all has ``n_ages`` 0.
    """
    by = by or []
    xw, small = bounded_broadcast(xw)
    areas = area_land_stats(sex, land, xw, small, by).select("area", *by)
    present = roll_up(
        ages.where(F.col("age").isNotNull()), xw, "lad19cd", [*by, "age"], {"_n": F.lit(1)},
        broadcastable=small,
    )
    counted = present.groupBy("area", *by).agg(F.count("age").alias("n_ages"))
    joined = areas.join(counted, ["area", *by], "left")
    n = F.coalesce(F.col("n_ages"), F.lit(0)).cast("bigint")
    return joined.select(*by, "area", n.alias("n_ages"), (n == len(S.AGES)).alias("complete"))


def median_age(ages: DataFrame, xw: DataFrame, oldest: int = S.AGES[-1]) -> DataFrame:
    """Residents and their median age per area: ``level, area, residents, median_age``.

    ``xw`` holds (level, lad, area), of which blank areas are left out.  Residents of one age are spread
    evenly over its year; if half of the residents lie on either side of a gap, its start is the median.
    ``oldest`` stands for all ages from there on.  Repeated rows count once; rows without an age or
    residents drop.
    """
    people = ages.distinct().where(F.col("age").isNotNull() & (F.col("val") >= 1))
    by_age = roll_up(people, xw.where(F.col("area") != ""), "lad19cd", ["level", "age"], {"val": "val"})
    area = Window.partitionBy("level", "area")
    up_to = F.sum("val").over(area.orderBy("age"))
    spread = by_age.select("*", up_to.alias("up_to"), F.sum("val").over(area).alias("residents"))
    younger = F.col("up_to") - F.col("val")
    middle = spread.where((2 * younger < F.col("residents")) & (F.col("residents") <= 2 * F.col("up_to")))
    age = F.col("age") + (F.col("residents") / 2 - younger) / F.col("val")
    return middle.select("level", "area", "residents", F.least(age, F.lit(float(oldest))).alias("median_age"))
