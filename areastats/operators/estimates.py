"""Estimates of figures that aren't published, or not yet: withheld small counts and late deaths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastats import schemas as S
from areastats.functions import zero_for_null
from areastats.operators.revisions import merge_update

# Weeks older than this are taken as final.
OPEN_WEEKS = 7


def withheld_cases(small_areas: DataFrame, week_cases: DataFrame, most: int = S.WITHHELD_MAX) -> DataFrame:
    """Withheld weekly cases of small areas, such that they add up to what their district's cases leave.

    ``small_areas`` holds ``msoa11_cd, lad19_cd, week, cases``, null cases being withheld; ``week_cases``
    holds the district's ``lad19_cd, week, district``.  Returns ``msoa11_cd, lad19_cd, week, estimate``.

    What is left is shared out by weight, 1 plus the small area's shown cases of all weeks, and no
    estimate exceeds ``most``: small areas that would get more get just that, heaviest first, and the
    others share the rest.  The estimate is null without a district or without its cases.
    """
    own = Window.partitionBy("msoa11_cd")
    group = Window.partitionBy("lad19_cd", "week")
    weighed = small_areas.withColumn("weight", 1 + zero_for_null(F.sum("cases").over(own)))
    shown = small_areas.groupBy("lad19_cd", "week").agg(zero_for_null(F.sum("cases")).alias("shown"))
    open_rows = weighed.where(F.col("cases").isNull()).drop("cases")
    placed = open_rows.where(F.col("lad19_cd") != "").join(week_cases.join(shown, ["lad19_cd", "week"]), ["lad19_cd", "week"], "left")
    # Heaviest first: before a row lie those that get the most; it and the others share what is left.
    heaviest = group.orderBy(F.desc("weight"), "msoa11_cd")
    placed = placed.select(
        "*", (F.row_number().over(heaviest) - 1).alias("full"),
        F.sum("weight").over(heaviest.rowsBetween(0, Window.unboundedFollowing)).alias("sharing"),
        F.when(F.col("district").isNotNull(), F.least(F.greatest(F.col("district") - F.col("shown"), F.lit(0)),
                                                      most * F.count(F.lit(1)).over(group))).alias("rest"))
    left = F.col("rest") - most * F.col("full")
    fits = left * F.col("weight") <= most * F.col("sharing")
    factor = F.min_by(F.when(fits, left / F.col("sharing")), F.when(fits, F.col("full"))).over(group)
    estimated = placed.withColumn("estimate", F.least(F.lit(float(most)), factor * F.col("weight"))).withColumn(
        "estimate", F.when(F.col("rest").isNotNull(), F.col("estimate")))
    columns = ["msoa11_cd", "lad19_cd", "week"]
    unplaced = open_rows.where(F.coalesce("lad19_cd", F.lit("")) == "").select(*columns, F.lit(None).cast("double").alias("estimate"))
    return estimated.select(*columns, "estimate").union(unplaced)


def deaths_nowcast(base: DataFrame, update: DataFrame, cause: str = S.COVID, basis: str = S.OCCURRENCES,
                   open_weeks: int = OPEN_WEEKS) -> DataFrame:
    """Deaths to expect in the end for the latest weeks: ``admin_geography, calendar_years, week, deaths, factor, expected``.

    A week's age is its distance from the latest week of a release.  How much the later release raised
    weeks of each age says how much future ones will: a week is raised once at its age now, again when it
    is as much older as the releases lie apart, and so on.  Weeks older than ``open_weeks`` are final.
    """
    wanted = (F.col("cause_of_death") == cause) & (F.col("registration_or_occurrence") == basis) & F.col("calendar_years").isNotNull()
    old = base.where(wanted).distinct()
    merged, _ = merge_update(old, update.where(wanted))
    week = F.struct("calendar_years", "week")
    nothing = F.lit(None).cast("bigint")
    both = old.select("admin_geography", week.alias("at"), zero_for_null("v4_0").alias("old"), nothing.alias("new")).unionByName(
        merged.select("admin_geography", week.alias("at"), nothing.alias("old"), zero_for_null("v4_0").alias("new")))
    totals = both.groupBy("admin_geography", "at").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    # One entry per week of the calendar, latest first.
    weeks = totals.groupBy("at").agg(F.sum("old").alias("old"), F.sum("new").alias("new")).agg(
        F.reverse(F.array_sort(F.collect_list(F.struct("at", "old", "new"))))).scalar()
    aged = totals.where(F.col("new").isNotNull()).withColumn("_weeks", weeks)
    place = lambda of, wanted: (F.array_position(F.transform("_weeks", of), wanted) - 1).cast("int")
    aged = aged.select("*", place(lambda w: w["at"], F.col("at")).alias("_age"),
                       place(lambda w: w["old"].isNotNull(), F.lit(True)).alias("_step"))

    def growth(age):
        found = F.get("_weeks", age + F.col("_step"))
        return F.when((found["old"] != 0) & (found["new"] != 0), found["new"] / found["old"]).otherwise(F.lit(1.0))

    last = F.when(F.col("_step") == 0, F.col("_age")).otherwise(F.greatest("_age", F.lit(open_weeks)))
    ages = F.sequence("_age", last, F.greatest("_step", F.lit(1)))
    factor = F.aggregate(ages, F.lit(1.0), lambda so_far, age: so_far * growth(age))
    return aged.where(F.col("_age") <= open_weeks).withColumn("factor", factor).select(
        "admin_geography", "at.calendar_years", "at.week", F.col("new").alias("deaths"), "factor", (F.col("new") * F.col("factor")).alias("expected"))
