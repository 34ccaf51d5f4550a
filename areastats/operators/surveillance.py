"""Deaths and cases: dated facts, per-area sums, snapshots and date-by-area matrices.

Facts are large and grow with time; geography, calendar and axes are small.
Each output filters the facts first (the predicates reach the Parquet scan),
joins a size-checked broadcast crosswalk, and sums with a map-side partial
aggregate, so only per-area partial sums cross the network.  Matrices stay
long: their cells are areas times dates, and the sums join them last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats import schemas as S
from areastats.functions import blank_for_null, ratio, sum_of_bands, whole_number
from areastats.operators.geography import level_areas
from areastats.operators.reshape import matrix_cells
from areastats.operators.rollup import bounded_broadcast, roll_up


# Days from a reporting week's first day, a Saturday, to its Thursday.
THURSDAY = 5


# ---------------------------------------------------------------- deaths

def place_filter(mode: str):
    """Predicate on ``place_of_death`` for a matrix mode: all, hospital or non_hospital."""
    if mode == "all":
        return F.lit(True)
    if mode == "hospital":
        return F.col("place_of_death") == S.HOSPITAL
    if mode == "non_hospital":
        return F.col("place_of_death") != S.HOSPITAL
    raise ValueError(f"unknown place mode {mode!r}")


def deaths_dated(deaths: DataFrame, calendar: DataFrame, basis: str | None = S.OCCURRENCES,
                 match_year: bool = False) -> DataFrame:
    """Deaths of one counting basis joined to the distinct week calendar on the label.

    The label is matched whatever the year, so a 2021 'Week 03' row gets the
    2020 week 3 start, unless ``match_year`` is set.  A week from Saturday to
    Friday belongs to its Thursday's year.  Weeks missing from the calendar drop.  Columns
    ``week, WC, admin_geography, geography, cause_of_death, place_of_death, val``.
    """
    kept = deaths if basis is None else deaths.where(F.col("registration_or_occurrence") == basis)
    # Labels are renamed first: 'week' and 'Week' are the same name to Spark.
    weeks, _ = bounded_broadcast(calendar.select(F.col("Week").alias("_label"), "WC"))
    same = kept["week"] == weeks["_label"]
    if match_year:
        same = same & (kept["calendar_years"] == F.year(F.date_add(weeks["WC"], THURSDAY)))
    joined = kept.join(weeks, same, "inner")
    return joined.select(
        "week", "WC", "admin_geography", "geography", "cause_of_death", "place_of_death",
        F.col("v4_0").alias("val"),
    )


def deaths_by_area_week(deaths: DataFrame, xw: DataFrame, cause: str = S.COVID) -> DataFrame:
    """Deaths of one cause per area and week label, every basis and place added.

    Years are not told apart, and adding both counting bases can count a death twice.
    """
    kept = deaths.where(F.col("cause_of_death") == cause)
    return roll_up(kept, xw, "admin_geography", ["week"], {"val": "v4_0"})


def _raw_calendar_labels(raw_week_key: DataFrame) -> DataFrame:
    """Per raw calendar label: the smallest start text and the number of raw rows.

    A label repeated on k raw rows joins each fact k times, so sums are
    multiplied by ``_copies`` instead of joining facts to every raw row.
    """
    labels = raw_week_key.groupBy(F.col("Week").alias("_label")).agg(
        F.min("WC").alias("WC"), F.count(F.lit(1)).alias("_copies")
    )
    return bounded_broadcast(labels)[0]


def _dated_by_label(per_label: DataFrame, unit: str, raw_week_key: DataFrame) -> DataFrame:
    """Sums per ``unit`` and week label joined to the raw calendar: ``unit, Week, WC, val``.

    Labels are renamed first: 'week' and 'Week' are the same name to Spark.
    """
    labels = _raw_calendar_labels(raw_week_key)
    joined = per_label.join(labels, per_label["week"] == labels["_label"], "inner")
    return joined.select(unit, F.col("_label").alias("Week"), "WC",
                         (F.col("val") * F.col("_copies")).alias("val"))


def deaths_by_area_week_dated(deaths: DataFrame, raw_week_key: DataFrame, xw: DataFrame,
                              cause: str = S.COVID) -> DataFrame:
    """Deaths of one cause per area and label with the raw calendar's start text.

    Every raw calendar row with the label counts, so a repeated calendar row
    doubles that week; ``WC`` is the smallest raw start text.  Facts are
    summed per area and label first (a hash aggregate with a map-side step),
    and only that small result meets the calendar.
    """
    kept = deaths.where(F.col("cause_of_death") == cause)
    per_label = roll_up(kept, xw, "admin_geography", ["week"], {"val": "v4_0"})
    return _dated_by_label(per_label, "area", raw_week_key)


def deaths_by_district_week(deaths: DataFrame, raw_week_key: DataFrame,
                            cause: str = S.COVID) -> DataFrame:
    """As ``deaths_by_area_week_dated`` at district grain, so no district is dropped."""
    kept = deaths.where(F.col("cause_of_death") == cause)
    per_label = kept.groupBy("admin_geography", "week").agg(F.sum("v4_0").alias("val"))
    return _dated_by_label(per_label, "admin_geography", raw_week_key)


def week_starts(calendar: DataFrame, cutoff: str = S.WEEK_CUTOFF) -> DataFrame:
    """Distinct week starts before the cutoff, each with its smallest label, in no order.

    The row axis of the death grids: a grid joins to it by key, so sorting it
    would only add a range-partitioning pass.
    """
    return (
        calendar.where(F.col("WC") < F.lit(cutoff).cast("date"))
        .groupBy("WC").agg(F.min("Week").alias("Week"))
        .select("Week", "WC")
    )


def week_axis(calendar: DataFrame, cutoff: str = S.WEEK_CUTOFF) -> DataFrame:
    """Distinct week starts before the cutoff, each with its smallest label, ascending."""
    return week_starts(calendar, cutoff).orderBy("WC")


def district_week_deaths(dated: DataFrame, cause: str = S.COVID,
                         cutoff: str = S.WEEK_CUTOFF) -> DataFrame:
    """Dated deaths of one cause summed per district, week start and place.

    The matrices of every level and place mode start from this small frame;
    built once and shared, its shuffle is reused by all of them.
    """
    kept = dated.where(
        (F.col("cause_of_death") == cause) & (F.col("WC") < F.lit(cutoff).cast("date"))
    )
    return kept.groupBy("admin_geography", "WC", "place_of_death").agg(F.sum("val").alias("val"))


def deaths_week_snapshot(dated: DataFrame, xw: DataFrame, areas: DataFrame, week_start: str,
                         mode: str = "all", cause: str = S.COVID) -> DataFrame:
    """Deaths in every area of the axis for one week start; null where none were reported."""
    facts = dated.where(
        (F.col("cause_of_death") == cause) & place_filter(mode)
        & (F.col("WC") == F.lit(week_start).cast("date"))
    )
    sums = roll_up(facts, xw, "admin_geography", [], {"val": "val"})
    return areas.select("area").join(sums, "area", "left").select("area", "val")


def with_modes(district_deaths: DataFrame) -> DataFrame:
    """Each district-week row tagged with the place modes it counts in.

    Every row counts in ``all``; a hospital row also in ``hospital`` and a row
    of any other known place in ``non_hospital``.  A row is repeated at most
    twice, inside the scan stage.
    """
    place = F.col("place_of_death")
    second = F.when(place == S.HOSPITAL, F.lit("hospital")).when(place != S.HOSPITAL,
                                                                 F.lit("non_hospital"))
    tagged = district_deaths.select(
        "admin_geography", "WC", "val", F.explode(F.array(F.lit("all"), second)).alias("mode")
    )
    return tagged.where(F.col("mode").isNotNull())


def deaths_matrix(district_deaths: DataFrame, xw: DataFrame, weeks: DataFrame,
                  broadcastable: bool | None = None) -> DataFrame:
    """Week-start by area matrices of deaths, long: ``level, mode, week_start, area, val``.

    ``district_deaths`` comes from ``district_week_deaths``; ``xw`` holds
    (level, lad, area).  Every week of ``weeks``, mode and non-blank area has
    a row; ``val`` is null where nothing was reported and 0 where reported
    zeros add to 0.
    """
    sums = roll_up(with_modes(district_deaths), xw, "admin_geography", ["level", "mode", "WC"],
                   {"val": "val"}, broadcastable)
    modes = F.explode(F.array(*[F.lit(m) for m in S.DEATH_MODES])).alias("mode")
    cells = matrix_cells(level_areas(xw).select("*", modes), weeks, "WC")
    return cells.join(sums, ["level", "mode", "WC", "area"], "left").select(
        "level", "mode", F.col("WC").alias("week_start"), "area", "val")


# ---------------------------------------------------------------- cases

def cases_by_district_day(cases: DataFrame, area_type: str = S.DISTRICT_AREA_TYPE) -> DataFrame:
    """Daily cases per district: the three bands added per row, blank bands as 0."""
    rows = cases.where(F.col("areaType") == area_type)
    return rows.groupBy(F.col("areaCode").alias("lad"), "sp_date").agg(
        F.sum(sum_of_bands("unassigned", "age60_plus", "age0_59")).alias("val")
    )


def day_axis(cases: DataFrame) -> DataFrame:
    """Distinct specimen days reported for any area type, ascending."""
    return cases.select("sp_date").where(F.col("sp_date").isNotNull()).distinct().orderBy("sp_date")


def cases_per_day(cases: DataFrame, area_type: str = S.DISTRICT_AREA_TYPE) -> DataFrame:
    """Cases per district and day, with the other area types kept only as their days.

    Columns ``lad, sp_date, val``.  District rows are summed as in
    ``cases_by_district_day``; rows of other area types keep no code and no
    count, so they collapse to one row per day in each task's partial
    aggregate.  The distinct days of this frame are ``day_axis``, so a matrix
    built from it gets its row axis and its cells from one scan of the feed.
    """
    is_district = F.coalesce(F.col("areaType") == area_type, F.lit(False))
    return cases.groupBy(F.when(is_district, F.col("areaCode")).alias("lad"), "sp_date").agg(
        F.sum(F.when(is_district, sum_of_bands("unassigned", "age60_plus", "age0_59"))).alias("val")
    )


def calendar_days(calendar: DataFrame) -> DataFrame:
    """Every day of every calendar week: columns ``day`` and ``WC`` (the week start).

    Weeks whose start or end is missing, or whose end comes before the
    start, have no days.  A day inside two different weeks belongs to both.
    The result is the calendar times seven, bounded by the calendar.
    """
    spans = calendar.where(
        F.col("WC").isNotNull() & F.col("WE").isNotNull() & (F.col("WC") <= F.col("WE"))
    ).select("WC", "WE").distinct()
    return spans.select(F.explode(F.sequence("WC", "WE")).alias("day"), "WC").distinct()


def cases_dated_by_week(cases: DataFrame, calendar: DataFrame,
                        area_type: str = S.DISTRICT_AREA_TYPE) -> DataFrame:
    """District case rows dated by the calendar week holding their day: ``lad, WC, val``.

    Each district row's three bands are added (blank bands as 0).  Weeks go on
    in steps of seven days after the calendar's last one; other days outside
    every calendar week drop, and a day inside two weeks counts in
    both.  The day-to-week table is broadcast after a size check and joined
    in the scan stage; beyond the bound the rows are summed per district and
    day first, so the shuffle join moves sums, not raw rows.
    """
    rows = cases.where(F.col("areaType") == area_type).select(
        F.col("areaCode").alias("lad"), "sp_date",
        sum_of_bands("unassigned", "age60_plus", "age0_59").alias("val"),
    )
    days, small = bounded_broadcast(calendar_days(calendar))
    if not small:
        rows = rows.groupBy("lad", "sp_date").agg(F.sum("val").alias("val"))
    last = calendar.where(F.col("WC") <= F.col("WE")).agg(F.max(F.struct("WE", "WC"))).scalar()
    joined = rows.join(days, rows["sp_date"] == days["day"], "left").withColumn("_last", last)
    weeks_on = F.floor(F.date_diff("sp_date", "_last.WC") / 7).cast("int")
    later = F.when(F.col("sp_date") > F.col("_last.WE"), F.date_add("_last.WC", weeks_on * 7))
    return joined.select("lad", F.coalesce("WC", later).alias("WC"), "val").where(F.col("WC").isNotNull())


def cases_by_week_label(district_cases: DataFrame, calendar: DataFrame) -> DataFrame:
    """Cases per district and week of the calendar: ``lad19_cd, week, district``.

    A district without a case row in a week has no row for it.
    """
    spans = calendar.where(F.col("WC") <= F.col("WE")).select(F.col("Week").alias("week"), F.explode(F.sequence("WC", "WE")).alias("day"))
    days, _ = bounded_broadcast(spans.distinct())
    return district_cases.join(days, F.col("sp_date") == F.col("day")).groupBy(F.col("lad").alias("lad19_cd"), "week").agg(
        F.sum("val").alias("district"))


def cases_by_area_week(cases: DataFrame, calendar: DataFrame, xw: DataFrame,
                       area_type: str = S.DISTRICT_AREA_TYPE) -> DataFrame:
    """Cases of district rows summed into the calendar's weeks per area: ``level, area, week_start, cases``.

    ``xw`` holds (level, lad, area).  Rows are dated as in
    ``cases_dated_by_week``, meet the crosswalk and are partially summed
    before the one shuffle, which carries sums per area and week.
    """
    dated = cases_dated_by_week(cases, calendar, area_type)
    out = roll_up(dated, xw, "lad", ["level", "WC"], {"cases": "val"})
    return out.select("level", "area", F.col("WC").alias("week_start"), "cases")


def cases_day_snapshot(district_cases: DataFrame, xw: DataFrame, areas: DataFrame,
                       day: str) -> DataFrame:
    """Cases in every area of the axis on one day; null where no district reported."""
    facts = district_cases.where(F.col("sp_date") == F.lit(day).cast("date"))
    sums = roll_up(facts, xw, "lad", [], {"val": "val"})
    return areas.select("area").join(sums, "area", "left").select("area", "val")


def cases_matrix(per_day: DataFrame, xw: DataFrame, broadcastable: bool | None = None) -> DataFrame:
    """Day by area matrices of cases, long: ``level, day, area, val``.

    ``per_day`` comes from ``cases_per_day``; every day any area type
    reported is a row, and ``val`` is null where no district of the area did.
    """
    sums = roll_up(per_day, xw, "lad", ["level", "sp_date"], {"val": "val"}, broadcastable)
    cells = matrix_cells(level_areas(xw), per_day, "sp_date")
    return cells.join(sums, ["level", "sp_date", "area"], "left").select(
        "level", F.col("sp_date").alias("day"), "area", "val")


# ---------------------------------------------------------------- small-area weekly cases

def small_area_week_columns(columns: list[str], prefix: str = S.SMALL_AREA_WEEK_PREFIX) -> list[str]:
    """The weekly count columns of the small-area file: ``wk_05`` ... ``wk_53``, in file order."""
    return [c for c in columns if c.startswith(prefix) and c[len(prefix):].isdigit()]


def small_area_weeks_long(raw: DataFrame, week_columns: list[str],
                          codes: list[str] = S.ENGLAND_CODE_COLUMNS,
                          prefix: str = S.SMALL_AREA_WEEK_PREFIX) -> DataFrame:
    """One row per small area and week: the area's codes, ``week`` (int) and ``cases``.

    ``cases`` is the cleaned count, null where the cell is blank (fewer than
    three cases, withheld) or unreadable.  Codes read null as ''.  The
    unpivot is an Expand inside the scan stage, so nothing is shuffled here.
    """
    stacked = raw.select(
        *[blank_for_null(c).alias(c) for c in codes],
        *[whole_number(c).alias(c) for c in week_columns],
    ).unpivot(codes, week_columns, "_week", "cases")
    return stacked.select(
        *codes, F.substring("_week", len(prefix) + 1, 8).try_cast("int").alias("week"), "cases"
    )


def small_area_weekly_cases(raw: DataFrame, week_columns: list[str],
                            levels: list[str] = S.ENGLAND_EXPORT_LEVELS,
                            codes: list[str] = S.ENGLAND_CODE_COLUMNS) -> DataFrame:
    """Weekly small-area cases summed per area of each level: ``level, area, week, ...``.

    ``cases`` adds the published counts (0 when every cell was withheld),
    ``withheld`` counts small areas whose cell was blank (or unreadable), ``cases_max`` is
    the most the week could hold (each withheld cell at most 2) and
    ``small_areas`` counts the small-area rows.  Every row counts in the
    areas named on the row itself, so a district whose rows disagree on its
    region splits its cases between them instead of counting twice; a blank
    code is an area of its own, so each level adds up to the whole file.

    The weeks are summed at district grain first (partial aggregate in the
    scan stage), and only those sums are tagged with their levels and summed
    again; both shuffles carry rows bounded by districts times weeks.
    """
    long = small_area_weeks_long(raw, week_columns, codes)
    district = long.groupBy(*codes, "week").agg(
        F.coalesce(F.sum("cases"), F.lit(0)).alias("cases"),
        F.count_if(F.col("cases").isNull()).alias("withheld"),
        F.count(F.lit(1)).alias("small_areas"),
    )
    tagged = district.select(
        F.explode(F.array(*[
            F.struct(F.lit(lv).alias("level"), F.col(lv).alias("area")) for lv in levels
        ])).alias("t"), "week", "cases", "withheld", "small_areas",
    )
    out = tagged.groupBy("t.level", "t.area", "week").agg(
        F.sum("cases").alias("cases"), F.sum("withheld").alias("withheld"),
        F.sum("small_areas").alias("small_areas"),
    )
    return out.select(
        "level", "area", "week", "cases", "withheld",
        (F.col("cases") + F.lit(S.WITHHELD_MAX) * F.col("withheld")).alias("cases_max"),
        "small_areas",
    )


# ---------------------------------------------------------------- rates

def rate_per_residents(facts: DataFrame, unit: str, by: list[str], value: str, sex: DataFrame,
                       xw: DataFrame, per: int = 100_000,
                       broadcastable: bool | None = None) -> DataFrame:
    """Facts per ``per`` residents of each area: ``level, area``, ``by``, ``value``, ``population, rate``.

    ``facts`` holds the district code ``unit``, the ``by`` columns and
    ``value``; ``xw`` holds (level, lad, area).  ``value`` is summed per
    area and ``by``.  ``population`` adds males and females of the area's
    districts that have a population row, so it is null, and the rate with
    it, where none has; a district in two areas counts fully in both.  One
    row per area and ``by`` group with facts.  Males and females are summed
    apart, as in the sex totals, so a blank count of one sex does not hide the
    other.  Copies of a population row count once; facts count as they come, as
    in the matrices.

    Facts and population are each rolled up with the same size-checked
    crosswalk; the two per-area results are small and meet in one join.
    """
    if broadcastable is None:
        xw, broadcastable = bounded_broadcast(xw)
    totals = roll_up(facts, xw, unit, ["level", *by], {value: value}, broadcastable)
    residents = roll_up(sex.distinct(), xw, "lad19cd", ["level"], {"male": "Male", "female": "Female"},
                        broadcastable)
    joined = totals.join(residents, ["level", "area"], "left")
    population = F.col("male") + F.col("female")
    return joined.select(
        "level", "area", *by, value, population.alias("population"),
        (ratio(F.col(value), population) * F.lit(per)).alias("rate"),
    )


def deaths_rate_per_100k(district_deaths: DataFrame, sex: DataFrame, xw: DataFrame,
                         per: int = 100_000, broadcastable: bool | None = None) -> DataFrame:
    """Weekly deaths per ``per`` residents of each area: ``level, area, week_start, deaths, ...``.

    ``district_deaths`` comes from ``district_week_deaths``; every place is
    added.  See ``rate_per_residents`` for the population.
    """
    deaths = district_deaths.select("admin_geography", "WC", F.col("val").alias("deaths"))
    out = rate_per_residents(deaths, "admin_geography", ["WC"], "deaths", sex, xw, per,
                             broadcastable)
    return out.withColumnRenamed("WC", "week_start")


def weekly_cases_rate_per_100k(dated_cases: DataFrame, sex: DataFrame, xw: DataFrame,
                               per: int = 100_000,
                               broadcastable: bool | None = None) -> DataFrame:
    """Cases per ``per`` residents of each area and calendar week: ``level, area, week_start, cases, ...``.

    ``dated_cases`` comes from ``cases_dated_by_week``.  See
    ``rate_per_residents`` for the population.
    """
    cases = dated_cases.select("lad", "WC", F.col("val").alias("cases"))
    out = rate_per_residents(cases, "lad", ["WC"], "cases", sex, xw, per, broadcastable)
    return out.withColumnRenamed("WC", "week_start")


def cases_rate_per_100k(district_cases: DataFrame, sex: DataFrame, xw: DataFrame,
                        per: int = 100_000, broadcastable: bool | None = None) -> DataFrame:
    """Daily cases per ``per`` residents of each area: ``level, area, day, cases, ...``.

    ``district_cases`` comes from ``cases_by_district_day`` (district rows
    only, bands added).  See ``rate_per_residents`` for the population.
    """
    cases = district_cases.select("lad", F.col("sp_date").alias("day"), F.col("val").alias("cases"))
    return rate_per_residents(cases, "lad", ["day"], "cases", sex, xw, per, broadcastable)
