"""The catalogue of jobs, each a function of (spark, data_dir) returning a DataFrame.

``data_dir`` is a folder holding the raw feeds as ``<feed>.parquet``.  Every
job reads whole feeds; parameters such as the health-authority level, the age
band or the snapshot day are the defaults of the statistics they name.  Jobs
that write (tables, exports) put their files under the session's shared
folder (see ``areastats.session.job_dir``) and return what they wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats import schemas as S
from areastats.operators import geography as geo
from areastats.operators import estimates, ingest, monitoring, nearby, outbreaks, restated, value_check
from areastats.operators import population as pop
from areastats.operators import surveillance as surv
from areastats.operators.rollup import roll_up
from areastats.plans import tables as T
from areastats.sources.feeds import read_feed

HEALTH_AUTHORITY = "hlthau"
UPPER_TIER = "utla19_cd"
REGION = "rgn19_cd"


def _registered(df: DataFrame, name: str) -> DataFrame:
    """``df``, which SQL finds as ``name`` from now on."""
    df.createOrReplaceTempView(name)
    return df


# ---------------------------------------------------------------- ingest

def ingest_population_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.sex_population(spark, data_dir)


def ingest_population_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.age_population(spark, data_dir)


def ingest_land_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.land_area(spark, data_dir)


def ingest_weekly_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.weekly_deaths(spark, data_dir)


def ingest_daily_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.daily_cases(spark, data_dir)


def ingest_week_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return _registered(T.week_calendar(spark, data_dir), "week_key_view")


def ingest_postcode_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.compact_map(spark, data_dir)


def geo_map_fine(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.fine_geography_map(T.raw_postcodes(spark, data_dir, S.FINE_MAP_COLUMNS))


def england_geo_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return _registered(T.england_map(spark, data_dir), "spatial_map_england_view")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Ten rows of the compact map, for looking at its columns."""
    return T.compact_map(spark, data_dir).limit(n)


# ---------------------------------------------------------------- geography

def geo_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.postcode_crosswalk(spark, data_dir, HEALTH_AUTHORITY)


def area_axis(spark: SparkSession, data_dir: str, level: str = UPPER_TIER) -> DataFrame:
    return geo.area_axis(T.raw_small_areas(spark, data_dir), level)


def geo_link_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    linked = geo.link_maps(T.england_map(spark, data_dir),
                           T.raw_postcodes(spark, data_dir, [S.POSTCODE_DISTRICT]))
    return _registered(linked, "spatial_map_england_view2")


def unlinked_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.unlinked_districts(T.raw_small_areas(spark, data_dir),
                                  T.raw_postcodes(spark, data_dir, [S.POSTCODE_DISTRICT]))


def geo_level_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = T.raw_postcodes(spark, data_dir, S.CARDINALITY_COLUMNS)
    return geo.level_cardinality(raw, S.CARDINALITY_COLUMNS)


def geo_level_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = T.raw_postcodes(spark, data_dir, S.CARDINALITY_COLUMNS)
    return geo.level_cardinality_approx(raw, S.CARDINALITY_COLUMNS)


# ---------------------------------------------------------------- population

def population_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    xw = T.postcode_crosswalk(spark, data_dir, HEALTH_AUTHORITY)
    out = pop.population_by_sex(T.sex_population(spark, data_dir), xw)
    return out.select(F.col("area").alias("hlthau"), "male", "female")


def population_by_sex_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex totals for every area of all 24 non-district compact-map levels in one job.

    The crosswalks of all levels come from one pass over the postcodes, and the
    population joins them once, grouped by (level, area).
    """
    raw = T.raw_postcodes(spark, data_dir, S.COMPACT_MAP_COLUMNS)
    xws = geo.crosswalks(raw, S.POSTCODE_DISTRICT, S.POSTCODE_AREA_LEVELS)
    out = roll_up(T.sex_population(spark, data_dir), xws, "lad19cd", ["level"],
                      {"male": "Male", "female": "Female"})
    return out.select("level", "area", "male", "female")


def population_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    xw = T.postcode_crosswalk(spark, data_dir, HEALTH_AUTHORITY)
    out = pop.population_by_age(T.age_population(spark, data_dir), xw)
    return out.select(F.col("area").alias("hlthau"), "age", "val")


def population_age_band(spark: SparkSession, data_dir: str, lo: int = 0, hi: int = 10) -> DataFrame:
    xw = T.postcode_crosswalk(spark, data_dir, HEALTH_AUTHORITY)
    out = pop.population_age_band(T.age_population(spark, data_dir), xw, lo, hi)
    return out.select(F.col("area").alias("hlthau"), "age_group")


def area_age_profile(spark: SparkSession, data_dir: str, area: str = "Q08999999",
                     level: str = UPPER_TIER) -> DataFrame:
    xw = T.england_crosswalk(spark, data_dir, level)
    return pop.area_age_profile(T.age_population(spark, data_dir), xw, area)


def _land_stats(spark: SparkSession, data_dir: str, level: str = UPPER_TIER) -> DataFrame:
    xw = T.england_crosswalk(spark, data_dir, level)
    return pop.area_land_stats(T.sex_population(spark, data_dir), T.land_area(spark, data_dir), xw)


def area_land_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return _land_stats(spark, data_dir).select("area", "area_hec")


def area_weighted_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    return _land_stats(spark, data_dir).select("area", "bng_e", "bng_n")


def area_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return _land_stats(spark, data_dir).select("area", "density")


def _profile_inputs(spark: SparkSession, data_dir: str):
    return (T.sex_population(spark, data_dir), T.land_area(spark, data_dir),
            T.age_population(spark, data_dir))


def population_profile(spark: SparkSession, data_dir: str,
                       levels: list[str] = S.ENGLAND_EXPORT_LEVELS) -> DataFrame:
    """The 99-column population profile of every area, for each England level."""
    sex, land, ages = _profile_inputs(spark, data_dir)
    xw = geo.crosswalks(T.england_codes(spark, data_dir), S.ENGLAND_DISTRICT, levels)
    return _level_first(pop.population_profile(sex, land, ages, xw, by=["level"]))


def _level_first(df: DataFrame) -> DataFrame:
    return df.select("level", *[c for c in df.columns if c != "level"])


def population_profile_postcode_map(spark: SparkSession, data_dir: str,
                                    levels: list[str] = S.POSTCODE_EXPORT_LEVELS) -> DataFrame:
    """The population profile for levels of the postcode-based map."""
    sex, land, ages = _profile_inputs(spark, data_dir)
    geo_map = T.raw_postcodes(spark, data_dir, sorted({S.POSTCODE_DISTRICT, *levels}))
    xw = geo.crosswalks(geo_map, S.POSTCODE_DISTRICT, levels)
    return _level_first(pop.population_profile(sex, land, ages, xw, by=["level"]))


def age_completeness(spark: SparkSession, data_dir: str,
                     levels: list[str] = S.ENGLAND_EXPORT_LEVELS) -> DataFrame:
    sex, land, ages = _profile_inputs(spark, data_dir)
    xw = geo.crosswalks(T.england_codes(spark, data_dir), S.ENGLAND_DISTRICT, levels)
    return pop.age_completeness(sex, land, ages, xw, by=["level"]).select(
        "level", "area", "n_ages", "complete")


def population_by_postcode_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residents of areas that cut across districts, divided by live postcodes."""
    postcodes = T.raw_postcodes(spark, data_dir, ["pcd", "doterm", *S.COMPACT_MAP_COLUMNS])
    return restated.residents_by_postcode_share(T.sex_population(spark, data_dir), postcodes)


def land_area_current_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land areas under the newer district codes, so merged districts keep their land."""
    return restated.land_under_current_codes(
        T.land_area(spark, data_dir), T.raw_postcodes(spark, data_dir, ["msoa11", S.POSTCODE_DISTRICT]),
        read_feed(spark, data_dir, S.SMALL_AREA_CASES, ["msoa11_cd", S.ENGLAND_DISTRICT]))


def median_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median age of the residents of each area of the England levels."""
    xw = geo.crosswalks(T.england_codes(spark, data_dir), S.ENGLAND_DISTRICT, S.ENGLAND_EXPORT_LEVELS)
    return pop.median_age(T.age_population(spark, data_dir), xw)


def postcodes_within_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live postcodes within 10 km of each district's centre, whichever district they lie in."""
    postcodes = T.raw_postcodes(spark, data_dir, ["pcd", "doterm", "oseast1m", "osnrth1m", S.POSTCODE_DISTRICT])
    return nearby.postcodes_in_reach(postcodes, T.sex_population(spark, data_dir))


# ---------------------------------------------------------------- deaths

def deaths_occurrences_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    dated = surv.deaths_dated(T.weekly_deaths(spark, data_dir), T.week_calendar(spark, data_dir))
    return _registered(dated, "weekly_deaths_view")


def deaths_by_area_week(spark: SparkSession, data_dir: str) -> DataFrame:
    xw = T.postcode_crosswalk(spark, data_dir, HEALTH_AUTHORITY)
    out = surv.deaths_by_area_week(T.weekly_deaths(spark, data_dir), xw)
    return out.select(F.col("area").alias("hlthau"), "week", "val")


def deaths_by_area_week_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    xw = T.postcode_crosswalk(spark, data_dir, HEALTH_AUTHORITY)
    out = surv.deaths_by_area_week_dated(T.weekly_deaths(spark, data_dir),
                                         T.raw_week_key(spark, data_dir), xw)
    return out.select(F.col("area").alias("hlthau"), "Week", "WC", "val")


def deaths_by_district_week(spark: SparkSession, data_dir: str) -> DataFrame:
    out = surv.deaths_by_district_week(T.weekly_deaths(spark, data_dir),
                                       T.raw_week_key(spark, data_dir))
    return out.select("admin_geography", "Week", "WC", "val")


def deaths_by_district_week_all_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    out = surv.deaths_by_district_week(T.weekly_deaths(spark, data_dir),
                                       T.raw_week_key(spark, data_dir), cause=S.ALL_CAUSES)
    return out.select("admin_geography", "Week", "WC", "val")


def week_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    return surv.week_axis(T.week_calendar(spark, data_dir))


def deaths_week_snapshot(spark: SparkSession, data_dir: str, level: str = REGION,
                         week_start: str = "2020-04-11", mode: str = "all") -> DataFrame:
    codes = T.england_codes(spark, data_dir)
    dated = surv.deaths_dated(T.weekly_deaths(spark, data_dir), T.week_calendar(spark, data_dir))
    xw = geo.crosswalk(codes, S.ENGLAND_DISTRICT, level)
    return surv.deaths_week_snapshot(dated, xw, geo.areas(codes, level), week_start, mode)


def deaths_matrices(deaths: DataFrame, calendar: DataFrame, geo_map: DataFrame, unit: str,
                    levels: list[str]) -> DataFrame:
    """Death matrices of every level and place mode from one aggregation."""
    dated = surv.deaths_dated(deaths, calendar)
    district = surv.district_week_deaths(dated)
    return surv.deaths_matrix(district, geo.crosswalks(geo_map, unit, levels), surv.week_starts(calendar))


def deaths_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return deaths_matrices(T.weekly_deaths(spark, data_dir), T.week_calendar(spark, data_dir),
                           T.england_codes(spark, data_dir), S.ENGLAND_DISTRICT,
                           S.ENGLAND_EXPORT_LEVELS)


def deaths_matrix_postcode_map(spark: SparkSession, data_dir: str) -> DataFrame:
    geo_map = T.raw_postcodes(spark, data_dir, [S.POSTCODE_DISTRICT, "hlthau", "pct"])
    return deaths_matrices(T.weekly_deaths(spark, data_dir), T.week_calendar(spark, data_dir),
                           geo_map, S.POSTCODE_DISTRICT, S.POSTCODE_EXPORT_LEVELS)


def deaths_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infection deaths to expect in the end for the latest weeks, by how the later release raised earlier ones."""
    return estimates.deaths_nowcast(T.weekly_deaths(spark, data_dir), T.weekly_deaths(spark, data_dir, S.WEEKLY_DEATHS_UPDATE))


# ---------------------------------------------------------------- cases

def cases_by_district_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return _registered(surv.cases_by_district_day(T.daily_cases(spark, data_dir)), "daily_cases_view")


def day_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    return surv.day_axis(T.daily_cases(spark, data_dir))


def cases_day_snapshot(spark: SparkSession, data_dir: str, level: str = REGION,
                       day: str = "2020-11-10") -> DataFrame:
    codes = T.england_codes(spark, data_dir)
    district = surv.cases_by_district_day(T.daily_cases(spark, data_dir))
    xw = geo.crosswalk(codes, S.ENGLAND_DISTRICT, level)
    return surv.cases_day_snapshot(district, xw, geo.areas(codes, level), day)


def cases_matrices(cases: DataFrame, geo_map: DataFrame, unit: str, levels: list[str]) -> DataFrame:
    """Case matrices of every level from one aggregation."""
    return surv.cases_matrix(surv.cases_per_day(cases), geo.crosswalks(geo_map, unit, levels))


def cases_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return cases_matrices(T.daily_cases(spark, data_dir), T.england_codes(spark, data_dir),
                          S.ENGLAND_DISTRICT, S.ENGLAND_EXPORT_LEVELS)


def cases_matrix_postcode_map(spark: SparkSession, data_dir: str) -> DataFrame:
    geo_map = T.raw_postcodes(spark, data_dir, [S.POSTCODE_DISTRICT, "hlthau", "pct"])
    return cases_matrices(T.daily_cases(spark, data_dir), geo_map, S.POSTCODE_DISTRICT,
                          S.POSTCODE_EXPORT_LEVELS)


def small_area_weekly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cases of the small-area file summed per region, upper tier and district."""
    raw = T.raw_small_area_cases(spark, data_dir)
    weeks = surv.small_area_week_columns(raw.columns)
    return surv.small_area_weekly_cases(raw, weeks)


def _district_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cases per district, repeated feed rows counted once."""
    return surv.cases_by_district_day(T.daily_cases(spark, data_dir).distinct())


def withheld_cases_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely values of the small areas' withheld weeks, which agree with their district's cases."""
    raw = T.raw_small_area_cases(spark, data_dir, ["msoa11_cd"]).distinct()
    weeks = surv.small_area_weeks_long(raw, surv.small_area_week_columns(raw.columns), ["msoa11_cd", S.ENGLAND_DISTRICT])
    shown = F.when(F.col("cases") >= 0, F.col("cases"))
    small = weeks.select("msoa11_cd", S.ENGLAND_DISTRICT, F.format_string("Week %02d", "week").alias("week"), shown.alias("cases"))
    return estimates.withheld_cases(small, surv.cases_by_week_label(_district_days(spark, data_dir), T.week_calendar(spark, data_dir)))


def case_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, peak and end of every wave of cases in the areas of the England levels."""
    xw = geo.crosswalks(T.england_codes(spark, data_dir), S.ENGLAND_DISTRICT, S.ENGLAND_EXPORT_LEVELS)
    return outbreaks.case_waves(_district_days(spark, data_dir), xw)


def case_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts whose neighbourhood has unusually many cases for its residents, week by week."""
    return outbreaks.case_hot_spots(_district_days(spark, data_dir), T.sex_population(spark, data_dir))


def deaths_after_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely infection deaths follow the cases of up to eight weeks before, per area."""
    calendar = T.week_calendar(spark, data_dir)
    xw = geo.crosswalks(T.england_codes(spark, data_dir), S.ENGLAND_DISTRICT, S.ENGLAND_EXPORT_LEVELS)
    return outbreaks.deaths_after_cases(
        surv.cases_dated_by_week(T.daily_cases(spark, data_dir).distinct(), calendar),
        outbreaks.deaths_by_week_start(T.weekly_deaths(spark, data_dir).distinct(), calendar), xw)


# ---------------------------------------------------------------- rates

def deaths_rate_per_100k(spark: SparkSession, data_dir: str,
                         levels: list[str] = S.ENGLAND_EXPORT_LEVELS) -> DataFrame:
    """Weekly infection deaths per 100,000 residents of each area of the England levels."""
    dated = surv.deaths_dated(T.weekly_deaths(spark, data_dir), T.week_calendar(spark, data_dir), match_year=True)
    xw = geo.crosswalks(T.england_codes(spark, data_dir), S.ENGLAND_DISTRICT, levels)
    return surv.deaths_rate_per_100k(surv.district_week_deaths(dated),
                                     T.sex_population(spark, data_dir), xw)


def cases_by_area_week(spark: SparkSession, data_dir: str,
                       levels: list[str] = S.ENGLAND_EXPORT_LEVELS) -> DataFrame:
    """Weekly cases per area of the England levels, in the weeks of the deaths calendar."""
    xw = geo.crosswalks(T.england_codes(spark, data_dir), S.ENGLAND_DISTRICT, levels)
    return surv.cases_by_area_week(T.daily_cases(spark, data_dir), T.week_calendar(spark, data_dir), xw)


def weekly_cases_rate_per_100k(spark: SparkSession, data_dir: str,
                               levels: list[str] = S.ENGLAND_EXPORT_LEVELS) -> DataFrame:
    """Cases per 100,000 residents of each England area in each week of the deaths calendar."""
    xw = geo.crosswalks(T.england_codes(spark, data_dir), S.ENGLAND_DISTRICT, levels)
    dated = surv.cases_dated_by_week(T.daily_cases(spark, data_dir), T.week_calendar(spark, data_dir))
    return surv.weekly_cases_rate_per_100k(dated, T.sex_population(spark, data_dir), xw)


def cases_rate_per_100k(spark: SparkSession, data_dir: str,
                        levels: list[str] = S.ENGLAND_EXPORT_LEVELS) -> DataFrame:
    """Daily cases per 100,000 residents of each area of the England levels."""
    xw = geo.crosswalks(T.england_codes(spark, data_dir), S.ENGLAND_DISTRICT, levels)
    return surv.cases_rate_per_100k(surv.cases_by_district_day(T.daily_cases(spark, data_dir)),
                                    T.sex_population(spark, data_dir), xw)


def cases_age_standardised_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case rates of the England levels as if all areas had the same age mix."""
    xw = geo.crosswalks(T.england_codes(spark, data_dir), S.ENGLAND_DISTRICT, S.ENGLAND_EXPORT_LEVELS)
    return monitoring.age_standardised_rate(T.daily_cases(spark, data_dir), T.age_population(spark, data_dir), xw)


# ---------------------------------------------------------------- quality reports


def deaths_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """District weeks whose infection deaths a later release changes, before and after."""
    return monitoring.release_changes(T.weekly_deaths(spark, data_dir),
                                      T.weekly_deaths(spark, data_dir, S.WEEKLY_DEATHS_UPDATE))


def deaths_registration_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infection deaths that had occurred but weren't registered yet, week by week."""
    xw = geo.crosswalks(T.england_codes(spark, data_dir), S.ENGLAND_DISTRICT, S.ENGLAND_EXPORT_LEVELS)
    return monitoring.registration_backlog(T.weekly_deaths(spark, data_dir), xw)


def cases_published_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where published upper-tier and region cases differ from the sums of their districts."""
    published = T.england_codes(spark, data_dir).select(
        S.ENGLAND_DISTRICT, F.col(UPPER_TIER).alias("utla"), F.col(REGION).alias("region"))
    xw = geo.crosswalks(published, S.ENGLAND_DISTRICT, ["utla", "region"])
    return monitoring.published_gap(T.daily_cases(spark, data_dir), xw)


def feed_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable, blank and unreadable numbers and dates in every feed."""
    return reduce(DataFrame.unionByName, [value_check.value_counts(read_feed(spark, data_dir, feed), feed)
                                          for feed in value_check.TYPED_COLUMNS])
