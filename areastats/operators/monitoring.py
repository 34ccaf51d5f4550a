"""Checks and comparisons of deaths and cases before figures are published.

How a release changes the counts, how far registrations lag behind, where
published figures differ from the sums of their districts, and case rates that
don't depend on an area's age mix.  Exact repeats of a row count once here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from areastats import schemas as S
from areastats.functions import sum_of_bands, zero_for_null
from areastats.operators.revisions import merge_update
from areastats.operators.rollup import roll_up

# Age from which a case or resident belongs to the older band.
OLDER_FROM = 60


def release_changes(base: DataFrame, update: DataFrame, cause: str = S.COVID,
                    basis: str = S.OCCURRENCES) -> DataFrame:
    """District weeks whose deaths a release changes: the key, ``before``, ``after``, ``change``.

    Cause and basis are part of the merge's key, so both tables are narrowed to them before
    they are merged.  A total is null where nothing was reported, which differs from 0.
    """
    wanted = (F.col("cause_of_death") == cause) & (F.col("registration_or_occurrence") == basis)
    old, new = base.where(wanted).distinct(), update.where(wanted)
    merged, _ = merge_update(old, new)
    key = ["admin_geography", "calendar_years", "week"]
    nothing = F.lit(None).cast("bigint")
    both = old.select(*key, F.col("v4_0").alias("before"), nothing.alias("after")).unionByName(
        merged.select(*key, nothing.alias("before"), F.col("v4_0").alias("after")))
    totals = both.groupBy(*key).agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    return totals.where(~F.col("before").eqNullSafe(F.col("after"))).withColumn(
        "change", zero_for_null("after") - zero_for_null("before"))


def registration_backlog(deaths: DataFrame, xw: DataFrame, cause: str = S.COVID) -> DataFrame:
    """Per area and week: ``occurrences``, ``registrations`` and the ``backlog`` up to that week.

    ``xw`` holds (level, lad, area); blank areas are left out.  The backlog is
    what has occurred less what has been registered since the area's first
    week; it can be negative.  Rows without a year drop.
    """
    rows = deaths.where((F.col("cause_of_death") == cause) & F.col("calendar_years").isNotNull()).distinct()
    counted = {name: F.when(F.col("registration_or_occurrence") == name, F.col("v4_0"))
               for name in ("occurrences", "registrations")}
    sums = roll_up(rows, xw.where(F.col("area") != ""), "admin_geography", ["level", "calendar_years", "week"], counted)
    sums = sums.withColumns({name: zero_for_null(name) for name in counted})
    so_far = (Window.partitionBy("level", "area").orderBy("calendar_years", "week")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return sums.select("level", "area", "calendar_years", "week", *counted,
                       F.sum(F.col("occurrences") - F.col("registrations")).over(so_far).alias("backlog"))


def published_gap(cases: DataFrame, xw: DataFrame) -> DataFrame:
    """Published cases of an area less the sum of its districts, day by day.

    ``level`` in ``xw`` (level, lad, area) is the area type under which the
    areas are published.  ``n_silent`` counts the area's districts without a row
    that day; ``published`` and ``districts`` are null where there is no such row.
    """
    days = cases.where(F.col("sp_date").isNotNull()).distinct().groupBy(
        F.col("areaType").alias("_type"), F.col("areaCode").alias("_code"), F.col("sp_date").alias("day")
    ).agg(F.sum(sum_of_bands("unassigned", "age60_plus", "age0_59")).alias("_cases"))
    xw = xw.where(F.col("area") != "")
    members = xw.groupBy("level", "area").agg(F.count_if(F.col("lad") != "").alias("_members"))
    nothing = F.lit(None).cast("bigint")
    published = days.join(members, (F.col("_type") == F.col("level")) & (F.col("_code") == F.col("area"))).select(
        "level", "area", "day", F.col("_cases").alias("published"), nothing.alias("districts"), F.lit(0).alias("_heard"))
    own = days.where(F.col("_type") == S.DISTRICT_AREA_TYPE).join(
        xw.where(F.col("lad") != ""), F.col("_code") == F.col("lad")).select(
        "level", "area", "day", nothing.alias("published"), F.col("_cases").alias("districts"), F.lit(1).alias("_heard"))
    sums = published.unionByName(own).groupBy("level", "area", "day").agg(
        *[F.sum(c).alias(c) for c in ("published", "districts", "_heard")])
    return sums.join(members, ["level", "area"]).select(
        "level", "area", "day", "published", "districts", (F.col("_members") - F.col("_heard")).alias("n_silent"),
        (F.col("published") - F.col("districts")).alias("gap"))


def age_standardised_rate(cases: DataFrame, ages: DataFrame, xw: DataFrame, per: int = 100_000) -> DataFrame:
    """Cases per ``per`` residents of each area, as they are and as if every area had the same age mix.

    Two bands, up to 59 and from 60.  A district counts if ``xw`` (level, lad,
    area) has it, it has a case row and residents in both bands.
    ``standard_rate`` weights an area's band rates by the bands' shares of all
    counting districts' residents.
    """
    by_band = lambda older, younger: {"_older": F.sum(older), "_younger": F.sum(younger)}
    sick = cases.where(F.col("areaType") == S.DISTRICT_AREA_TYPE).distinct().groupBy(F.col("areaCode").alias("lad")).agg(
        *[total.alias(f"cases{band}") for band, total in by_band(zero_for_null("age60_plus"), zero_for_null("age0_59")).items()])
    older = F.col("age") >= OLDER_FROM
    people = ages.distinct().groupBy(F.col("lad19cd").alias("lad")).agg(
        *[total.alias(f"people{band}") for band, total in by_band(F.when(older, F.col("val")), F.when(~older, F.col("val"))).items()])
    xw = xw.where(F.col("lad") != "")
    districts = sick.join(people, "lad").where((F.col("people_older") > 0) & (F.col("people_younger") > 0)).join(
        xw.select("lad").distinct(), "lad", "left_semi")
    older_share = districts.agg(F.sum("people_older") / F.sum(F.col("people_older") + F.col("people_younger"))).scalar()
    columns = [c for c in districts.columns if c != "lad"]
    areas = districts.join(xw.where(F.col("area") != ""), "lad").groupBy("level", "area").agg(
        *[F.sum(c).alias(c) for c in columns]).withColumn("_share", older_share)
    sick, people = F.col("cases_older") + F.col("cases_younger"), F.col("people_older") + F.col("people_younger")
    standard = (F.col("cases_older") / F.col("people_older") * F.col("_share")
                + F.col("cases_younger") / F.col("people_younger") * (1 - F.col("_share")))
    return areas.select("level", "area", sick.alias("cases"), people.alias("residents"),
                        (sick * per / people).alias("crude_rate"), (standard * per).alias("standard_rate"))
