"""District figures restated for other areas: newer district codes, and areas that cut across districts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats import schemas as S
from areastats.functions import blank_for_null


def land_under_current_codes(land: DataFrame, postcodes: DataFrame, small_areas: DataFrame) -> DataFrame:
    """Land areas under the newer district codes: ``lad_cd, n_older, land_hec``.

    An older code that is no newer one moves to the newer code it shares most
    small areas with (ties: the code that sorts first), or stays if it shares none.
    ``land_hec`` is null when any part of it is unknown.
    """
    newer = small_areas.select(F.col("msoa11_cd").alias("msoa11"), F.col("lad19_cd").alias("_newer")).where(
        F.col("_newer") != "").distinct()
    older = postcodes.select("msoa11", F.col("laua").alias("LAD18CD")).where(F.col("msoa11") != "").distinct()
    shared = older.join(newer, "msoa11").groupBy("LAD18CD", "_newer").agg(F.count(F.lit(1)).alias("_n"))
    nearest = shared.groupBy("LAD18CD").agg(F.min(F.struct(-F.col("_n"), "_newer"))["_newer"].alias("_nearest"))
    same = newer.select(F.col("_newer").alias("_same")).distinct()
    moved = land.join(same, F.col("LAD18CD") == F.col("_same"), "left").join(nearest, "LAD18CD", "left")
    # Decimals add up to the same digits in any order; doubles don't.
    hectares = F.col("AREALHECT").cast("decimal(18,4)")
    return moved.groupBy(F.coalesce("_same", "_nearest", "LAD18CD").alias("lad_cd")).agg(
        F.count(F.lit(1)).alias("n_older"),
        F.when(~F.bool_or(hectares.isNull()), F.sum(hectares)).cast("double").alias("land_hec"))


def residents_by_postcode_share(sex: DataFrame, postcodes: DataFrame,
                                levels: list[str] = S.POSTCODE_AREA_LEVELS) -> DataFrame:
    """Residents of the areas of every level: ``level, area, residents``.

    A district's residents are divided by its live postcodes, so every level
    adds up to the same total.  Repeated postcodes and population rows count once.
    Postcodes are counted per combination of areas before they are expanded per level.  A postcode
    carries its combination as a 128-bit hash, so that telling repeated ones apart takes little memory.
    """
    residents = sex.where(F.col("Male").isNotNull() & F.col("Female").isNotNull()).groupBy(
        F.col("lad19cd").alias("lad")).agg(F.max(F.col("Male") + F.col("Female")).alias("_residents"))
    live = postcodes.where((blank_for_null("doterm") == "") & F.col(S.POSTCODE_DISTRICT).isNotNull()).select(
        "pcd", F.col(S.POSTCODE_DISTRICT).alias("lad"), *[blank_for_null(c).alias(c) for c in levels])
    live = live.select("*", F.xxhash64("lad", *levels).alias("_a"), F.xxhash64(F.lit(1), "lad", *levels).alias("_b"))
    combinations = live.select("_a", "_b", "lad", *levels).distinct()
    counts = live.select("pcd", "_a", "_b").distinct().groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("_n")).join(
        combinations, ["_a", "_b"])
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("level"), F.col(c).alias("area")) for c in levels]))
    by_area = counts.select("lad", "_n", pairs).groupBy("lad", "level", "area").agg(F.sum("_n").alias("_n"))
    every = counts.groupBy("lad").agg(F.sum("_n").alias("_all"))
    shares = by_area.join(residents.join(every, "lad"), "lad")
    return shares.groupBy("level", "area").agg(
        F.sum(F.col("_residents") * F.col("_n") / F.col("_all")).alias("residents"))
