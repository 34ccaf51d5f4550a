"""Geography maps, crosswalks and area axes.

A *map* holds one row per combination of area codes; a *crosswalk* is the
distinct (district, area) pairs of one level of a map, columns ``lad`` and
``area``.  All of them are small dimensions derived from large inputs by
distinct projections, which Spark computes with a map-side partial aggregate
so that a district holding a large share of the postcodes collapses to a few
rows per task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats import schemas as S
from areastats.functions import blank_for_null
from areastats.operators.rollup import bounded_broadcast


def england_map(raw_small_areas: DataFrame) -> DataFrame:
    """Region, upper-tier and district codes and names from the small-area cases file.

    One row per distinct six-column combination, null read as ''; rows with
    blank codes are kept as their own combinations.
    """
    return raw_small_areas.select(
        *[blank_for_null(c).alias(c) for c in S.ENGLAND_MAP_COLUMNS]
    ).distinct()


def england_code_map(raw_small_areas: DataFrame) -> DataFrame:
    """The distinct (region, upper tier, district) code rows of the small-area file."""
    return raw_small_areas.select(
        *[blank_for_null(c).alias(c) for c in S.ENGLAND_CODE_COLUMNS]
    ).distinct()


def crosswalk(geo_map: DataFrame, unit: str, level: str) -> DataFrame:
    """Distinct (district, area) pairs of one level: columns ``lad`` and ``area``.

    Codes are copied exactly and null is read as ''; a district lying in two
    areas keeps both pairs, and '' is an area like any other.
    """
    return geo_map.select(
        blank_for_null(unit).alias("lad"), blank_for_null(level).alias("area")
    ).distinct()


def crosswalks(geo_map: DataFrame, unit: str, levels: list[str]) -> DataFrame:
    """Crosswalks of several levels in one pass: columns ``level``, ``lad``, ``area``.

    The map is first collapsed to its distinct combinations of the district
    and the levels (a partial aggregate in the scan stage, so the shuffle
    carries combinations, not rows); only those combinations are expanded
    once per level, and the distinct (level, lad, area) triples are found
    with a second, small aggregation.  Expanding raw rows instead would
    multiply the largest input by the number of levels (24 for the compact
    map) before anything is reduced.
    """
    combos = geo_map.select(
        blank_for_null(unit).alias("_unit"),
        *[blank_for_null(lv).alias(f"_l{i}") for i, lv in enumerate(levels)],
    ).distinct()
    pairs = F.explode(F.array(*[
        F.struct(F.lit(lv).alias("level"), F.col(f"_l{i}").alias("area"))
        for i, lv in enumerate(levels)
    ])).alias("p")
    return (
        combos.select(F.col("_unit").alias("lad"), pairs)
        .select("p.level", "lad", "p.area")
        .distinct()
    )


def level_areas(xw: DataFrame) -> DataFrame:
    """The distinct non-blank (level, area) pairs of the crosswalks of several levels."""
    return xw.where(F.col("area") != "").select("level", "area").distinct()


def areas(geo_map: DataFrame, level: str) -> DataFrame:
    """Distinct non-blank areas of a level, column ``area``, in no order (for joins)."""
    return (
        geo_map.select(F.col(level).alias("area"))
        .where(F.col("area").isNotNull() & (F.col("area") != ""))
        .distinct()
    )


def area_axis(geo_map: DataFrame, level: str) -> DataFrame:
    """Sorted distinct non-blank areas of a level: the column axis of a matrix."""
    return areas(geo_map, level).orderBy("area")


def known_districts(raw_postcodes: DataFrame, postcode_district: str = S.POSTCODE_DISTRICT) -> DataFrame:
    """The distinct district codes of the postcodes, column ``_code``, size-checked for broadcast.

    The distinct has a map-side step, so a district holding a large share of
    the postcodes leaves one row per task before anything is shuffled, and the
    semi- and anti-joins against it never shuffle the postcodes themselves.
    """
    codes = raw_postcodes.select(F.col(postcode_district).alias("_code")).distinct()
    return bounded_broadcast(codes)[0]


def link_maps(england: DataFrame, raw_postcodes: DataFrame,
              district: str = S.ENGLAND_DISTRICT,
              postcode_district: str = S.POSTCODE_DISTRICT) -> DataFrame:
    """England districts also known to the postcode-based map, one row per district.

    A district with several England rows keeps the one whose other columns sort
    first; ``laua`` repeats the district code.  A left-semi join keeps repeated
    postcodes from multiplying a district.
    """
    known = known_districts(raw_postcodes, postcode_district)
    linked = england.join(known, england[district] == known["_code"], "left_semi")
    others = [c for c in england.columns if c != district]
    first = linked.groupBy(district).agg(F.min(F.struct(*others)).alias("_first"))
    return first.select(
        *[F.col(f"_first.{c}").alias(c) if c != district else F.col(c) for c in england.columns],
        F.col(district).alias(postcode_district),
    )


def unlinked_districts(raw_small_areas: DataFrame, raw_postcodes: DataFrame,
                       district: str = S.ENGLAND_DISTRICT, name: str = "lad19_nm",
                       postcode_district: str = S.POSTCODE_DISTRICT) -> DataFrame:
    """England districts that no postcode row names, which linking the two maps drops.

    ``lad19_nm`` is the smallest non-blank name given with the code, '' if none.
    """
    england = raw_small_areas.select(district, name).where(
        F.col(district).isNotNull() & (F.col(district) != "")
    )
    known = known_districts(raw_postcodes, postcode_district)
    missing = england.join(known, england[district] == known["_code"], "left_anti")
    return missing.groupBy(district).agg(
        F.coalesce(F.min(F.when(F.col(name) != "", F.col(name))), F.lit("")).alias(name)
    )


def level_values(geo_map: DataFrame, levels: list[str]) -> DataFrame:
    """Each map row expanded to one (level, value) row per level, null read as ''.

    The expansion happens inside the scan stage, so a following distinct or
    grouped sketch partially aggregates it before anything is shuffled.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("level"), blank_for_null(c).alias("value")) for c in levels
    ])).alias("p")
    return geo_map.select(pairs).select("p.level", "p.value")


def _one_row(counts: DataFrame, levels: list[str], column: str) -> DataFrame:
    """Per-level counts (``level``, ``column``) turned into one row with a column per level."""
    wide = counts.groupBy().pivot("level", levels).agg(F.first(column))
    return wide.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in levels])


def level_cardinality(geo_map: DataFrame, levels: list[str]) -> DataFrame:
    """Exact number of distinct values per level in one row, null read as ''.

    The map is collapsed to its distinct combinations of the levels first
    (the map-side step keeps each task's distinct combinations, so the
    shuffle is bounded by geography, not by rows); only those combinations
    are expanded to (level, value) pairs, whose distinct rows are counted.
    """
    combos = geo_map.select(*[blank_for_null(c).alias(c) for c in levels]).distinct()
    counts = level_values(combos, levels).distinct().groupBy("level").agg(
        F.count(F.lit(1)).alias("n")
    )
    return _one_row(counts, levels, "n")


def level_cardinality_approx(geo_map: DataFrame, levels: list[str], size: int = 14) -> DataFrame:
    """Distinct counts per level from one sketch per level, all in one pass over the rows.

    Each task ships one sketch of 2^``size`` buckets at most per level, whatever the
    number of distinct values; null is read as ''.  Sketches skip empty text, so
    every value gets a sign in front.
    """
    return geo_map.agg(*[
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), blank_for_null(c)), F.lit(size))).alias(c)
        for c in levels])
