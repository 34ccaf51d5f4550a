"""How cases spread: waves over time, neighbourhoods with unusually many, and deaths that follow.

Cases are summed per area and day or week first; all that comes after works on these sums, whose
number depends on areas and the calendar only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastats import schemas as S
from areastats.functions import zero_for_null
from areastats.operators.geography import level_areas
from areastats.operators.nearby import within_distance
from areastats.operators.rollup import bounded_broadcast, roll_up
from areastats.operators.surveillance import THURSDAY

# A day belongs to a wave if its week has at least one case per so many of the area's highest week.
WAVE_SHARE = 10
# High days further apart than this start a new wave.
WAVE_GAP_DAYS = 14
# Districts whose centres lie no further apart than this are neighbours.
NEIGHBOUR_METRES = 50_000
# Scores from here on are reached by chance once in forty times.
HOT_SCORE = 1.96
# The longest time, in weeks, by which deaths are compared with earlier cases.
LONGEST_LAG = 8


def case_waves(district_cases: DataFrame, xw: DataFrame, share: int = WAVE_SHARE, gap_days: int = WAVE_GAP_DAYS) -> DataFrame:
    """Start, peak and end of every wave: ``level, area, start_day, peak_day, end_day, peak_cases, cases``.

    ``district_cases`` holds ``lad, sp_date, val``; ``xw`` holds (level, lad, area), of which blank codes
    are left out.  A day is high if the seven days up to it had cases, and at least a ``share``-th of the
    area's highest such total.  ``peak_cases`` is a wave's highest total, on the earliest day that has
    it; ``cases`` adds up all days from its first to its last high one.
    """
    known = xw.where((F.col("lad") != "") & (F.col("area") != ""))
    daily = roll_up(district_cases.where(F.col("sp_date").isNotNull()), known, "lad", ["level", "sp_date"], {"cases": "val"})
    area = Window.partitionBy("level", "area")
    # A row also stands for the days without a row that follow it.
    silent = F.date_diff(F.lead("sp_date").over(area.orderBy("sp_date")), "sp_date") - 1
    days = daily.withColumn("_silent", F.coalesce(silent, F.lit(0))).select("*", F.explode(F.sequence(F.lit(0), "_silent")).alias("_on")).select(
        "level", "area", F.date_add("sp_date", F.col("_on")).alias("day"), F.when(F.col("_on") == 0, F.col("cases")).otherwise(0).alias("cases"))
    by_day = area.orderBy("day")
    days = days.select("*", F.sum("cases").over(by_day.rowsBetween(-6, 0)).alias("week"),
                       F.sum("cases").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("so_far"))
    high = days.withColumn("top", F.max("week").over(area)).where((F.col("week") > 0) & (F.col("week") * share >= F.col("top")))
    starts = F.coalesce(F.date_diff("day", F.lag("day").over(by_day)) > gap_days, F.lit(True))
    waves = high.withColumn("starts", starts).withColumn("wave", F.count_if("starts").over(by_day))
    return waves.groupBy("level", "area", "wave").agg(
        F.min("day").alias("start_day"), F.min_by("day", F.struct(-F.col("week"), "day")).alias("peak_day"), F.max("day").alias("end_day"),
        F.max("week").alias("peak_cases"),
        (F.max_by("so_far", "day") - F.min_by(F.col("so_far") - F.col("cases"), "day")).alias("cases")).drop("wave")


def case_hot_spots(district_cases: DataFrame, sex: DataFrame, metres: int = NEIGHBOUR_METRES, hot_score: float = HOT_SCORE,
                   per: int = 100_000) -> DataFrame:
    """Per week and district, how far the case rates around it exceed what chance would bring together.

    Columns ``week_start, lad19cd, cases, rate, score, hot``.  The score is the local statistic of Getis
    and Ord: the rates of the district and its neighbours within ``metres``, less what as many districts
    would have on average, in standard deviations.  Only districts with a case row in the week, a centre
    and residents count.  It is null where all of them are neighbours or all have the same rate.
    Weeks run from Saturday to Friday.
    """
    homes = sex.select("lad19cd", "bng_e", "bng_n", (F.col("Male") + F.col("Female")).alias("residents")).where(
        "bng_e is not null and bng_n is not null and residents > 0").distinct()
    homes, _ = bounded_broadcast(homes)
    saturday = F.date_sub("sp_date", F.dayofweek("sp_date") % 7)
    weekly = district_cases.where(F.col("sp_date").isNotNull()).groupBy(F.col("lad").alias("lad19cd"), saturday.alias("week_start")).agg(
        F.sum("val").alias("cases"))
    rates = weekly.join(homes.select("lad19cd", "residents"), "lad19cd").withColumn("rate", F.col("cases") * F.lit(float(per)) / F.col("residents"))
    pairs = within_distance(homes.select(F.col("lad19cd").alias("centre"), "bng_e", "bng_n"), homes.select("lad19cd", "bng_e", "bng_n"), metres)
    around = rates.join(pairs.select("centre", "lad19cd"), "lad19cd").groupBy("week_start", F.col("centre").alias("lad19cd")).agg(
        F.sum("rate").alias("near"), F.count(F.lit(1)).alias("k"))
    week = Window.partitionBy("week_start")
    compared = rates.select("*", F.count(F.lit(1)).over(week).alias("n"), F.avg("rate").over(week).alias("mean"),
                            F.stddev_pop("rate").over(week).alias("spread"), (F.min("rate").over(week) < F.max("rate").over(week)).alias("varies"))
    k, n = F.col("k"), F.col("n")
    score = F.when(F.col("varies") & (k < n), (F.col("near") - k * F.col("mean")) / (F.col("spread") * F.sqrt(k * (n - k) / (n - 1))))
    return compared.join(around, ["week_start", "lad19cd"]).withColumn("score", score).select(
        "week_start", "lad19cd", "cases", "rate", "score", F.coalesce(F.col("score") >= hot_score, F.lit(False)).alias("hot"))


def deaths_after_cases(dated_cases: DataFrame, dated_deaths: DataFrame, xw: DataFrame, longest: int = LONGEST_LAG) -> DataFrame:
    """Correlation of weekly cases with the deaths 0 to ``longest`` weeks later: ``level, area, lag, n_weeks, correlation``.

    ``dated_cases`` holds ``lad, WC, val``, ``dated_deaths`` ``admin_geography, WC, val``; ``xw`` holds
    (level, lad, area).  ``n_weeks`` counts weeks with a case row and a deaths row ``lag`` weeks on.  The
    correlation is null for fewer than three of them, or where one side is always the same.
    """
    xw, small = bounded_broadcast(xw.where(F.col("area") != ""))
    cases = roll_up(dated_cases, xw, "lad", ["level", "WC"], {"cases": "val"}, small)
    deaths = roll_up(dated_deaths, xw, "admin_geography", ["level", "WC"], {"deaths": zero_for_null("val")}, small)
    lags = F.explode(F.sequence(F.lit(0), F.lit(longest))).alias("lag")
    later = cases.select("level", "area", "cases", "WC", lags).withColumn("WC", F.date_add("WC", F.col("lag") * 7))
    varies = (F.min("cases") < F.max("cases")) & (F.min("deaths") < F.max("deaths"))
    compared = later.join(deaths, ["level", "area", "WC"]).groupBy("level", "area", "lag").agg(
        F.count(F.lit(1)).alias("n_weeks"), F.when(varies, F.corr("cases", "deaths")).alias("correlation"))
    return level_areas(xw).select("*", lags).join(compared, ["level", "area", "lag"], "left").select(
        "level", "area", F.col("lag").cast("bigint").alias("lag"), zero_for_null("n_weeks").alias("n_weeks"),
        F.when(F.col("n_weeks") >= 3, F.col("correlation")).alias("correlation"))


def deaths_by_week_start(deaths: DataFrame, calendar: DataFrame, cause: str = S.COVID, basis: str = S.OCCURRENCES) -> DataFrame:
    """Deaths dated by their week's start, also after the calendar's end: ``admin_geography, WC, val``.

    Labels of the year of the calendar's first week's Thursday on take their start from it; those of the
    next year count on from its last week.  Other years and labels drop.
    """
    rows = deaths.where((F.col("cause_of_death") == cause) & (F.col("registration_or_occurrence") == basis))
    weeks, _ = bounded_broadcast(calendar.select(F.col("Week").alias("_label"), "WC").where(F.col("WC").isNotNull()).distinct())
    ends = calendar.agg(F.max("WC")).scalar()
    first_year = calendar.agg(F.year(F.date_add(F.min("WC"), THURSDAY))).scalar()
    number = F.regexp_extract("week", r"^Week (0[1-9]|[1-9][0-9])$", 1).try_cast("int")
    joined = rows.join(weeks, F.col("week") == F.col("_label"), "left").withColumns({"_last": ends, "_year": first_year})
    start = F.when(F.col("calendar_years") == F.col("_year"), F.col("WC")).when(
        F.col("calendar_years") == F.col("_year") + 1, F.date_add("_last", number * 7))
    return joined.select("admin_geography", start.alias("WC"), F.col("v4_0").alias("val")).where(F.col("WC").isNotNull())
