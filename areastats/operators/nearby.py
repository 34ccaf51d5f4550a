"""Places by distance and by postcode.

Coordinates are grid metres.  Points within a distance are looked for in the grid cells around a centre,
so no centre meets points far away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastats.functions import blank_for_null, whole_number
from areastats.operators.rollup import bounded_broadcast

# Distance, in metres, that counts as in reach of a site.
REACH_METRES = 10_000
# What a postcode record gets from the directory.
POSTCODE_AREAS = ["laua", "ward", "hlthau", "msoa11"]


def within_distance(centres: DataFrame, points: DataFrame, metres: int) -> DataFrame:
    """Each pair of a centre and a point at most ``metres`` apart, with both frames' other columns and ``metres``.

    Both hold ``bng_e`` and ``bng_n``.  A centre is sent to its grid cell and the eight around it, whose
    sides are ``metres`` long.  The centres are broadcast if they are few; else both sides meet by cell.
    """
    cell = lambda c, by=0: F.floor(F.col(c) / metres) + by
    steps = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    around = centres.withColumnsRenamed({"bng_e": "_e", "bng_n": "_n"}).select("*", F.explode(steps).alias("_i")).select(
        "*", F.explode(steps).alias("_j")).select("*", cell("_e", F.col("_i")).alias("_x"), cell("_n", F.col("_j")).alias("_y")).drop("_i", "_j")
    around, _ = bounded_broadcast(around)
    placed = points.select("*", cell("bng_e").alias("_x"), cell("bng_n").alias("_y"))
    apart = lambda a, b: F.col(a).cast("double") - F.col(b)
    east, north = apart("bng_e", "_e"), apart("bng_n", "_n")
    squared = (east * east + north * north).alias("_squared")
    near = placed.join(around, ["_x", "_y"]).select("*", squared).where(F.col("_squared") <= metres * metres)
    return near.withColumn("metres", F.sqrt("_squared")).drop("_x", "_y", "_e", "_n", "bng_e", "bng_n", "_squared")


def postcodes_in_reach(postcodes: DataFrame, sex: DataFrame, metres: int = REACH_METRES) -> DataFrame:
    """Live postcodes near each district's centre: ``lad19cd, pcd, metres, own``.

    ``own`` tells whether the postcode lies in that district.  Terminated postcodes, and rows without
    whole coordinates on either side, are left out; repeated rows count once, and are dropped before
    the pairs are made, which can be many times as many.
    """
    centres = sex.select("lad19cd", "bng_e", "bng_n").where("bng_e is not null and bng_n is not null").distinct()
    live = postcodes.where(blank_for_null("doterm") == "").select(
        "pcd", "laua", whole_number("oseast1m").alias("bng_e"), whole_number("osnrth1m").alias("bng_n"))
    live = live.where("bng_e is not null and bng_n is not null").distinct()
    return within_distance(centres, live, metres).select(
        "lad19cd", "pcd", "metres", F.coalesce(F.col("laua") == F.col("lad19cd"), F.lit(False)).alias("own"))


def postcode_key(postcode: Column) -> Column:
    """A postcode without spaces and with a to z as capitals, so that its spelling doesn't matter."""
    small = "abcdefghijklmnopqrstuvwxyz"
    return F.translate(postcode, small + " ", small.upper())


def attach_areas(records: DataFrame, postcodes: DataFrame, areas: list[str] = POSTCODE_AREAS, postcode: str = "postcode") -> DataFrame:
    """``records`` with the ``areas`` of the directory postcode that theirs stands for, null where there is none.

    Postcodes are compared by ``postcode_key``.  Of several directory postcodes with one key the first in
    character order counts; a blank area stays blank.  No record is lost or doubled.
    """
    # Repeated rows of a postcode are equal; should they not be, their areas decide, so that reruns agree.
    known = postcodes.where(F.col("pcd").isNotNull()).groupBy(postcode_key(F.col("pcd")).alias("_key")).agg(
        F.min(F.struct("pcd", *[blank_for_null(c).alias(c) for c in areas])).alias("_row"))
    joined = records.withColumn("_own", postcode_key(F.col(postcode))).join(known, F.col("_own") == F.col("_key"), "left")
    return joined.select(*records.columns, *[F.col("_row")[c].alias(c) for c in areas])
