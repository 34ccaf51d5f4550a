"""Column names of the UK feeds and of the cleaned tables built from them.

The operators take column names as arguments; these lists are the preset for
the UK postcode directory, population, land-area, deaths and cases feeds.
"""

from __future__ import annotations

# Feed (raw table) names as they are stored.
POSTCODE_DIRECTORY = "postcode_directory"
SEX_POPULATION = "district_sex_population"
AGE_POPULATION = "district_age_population"
LAND_AREA = "district_land_area"
WEEKLY_DEATHS = "weekly_deaths_feed"
WEEKLY_DEATHS_UPDATE = "weekly_deaths_update"
DAILY_CASES = "daily_cases_feed"
SMALL_AREA_CASES = "msoa_weekly_cases"
WEEK_KEY = "week_key"

# The 30 geography columns of the postcode directory kept by the fine map.
FINE_MAP_COLUMNS = [
    "oa11", "cty", "ced", "laua", "ward", "hlthau", "nhser", "ctry", "rgn", "pcon",
    "eer", "teclec", "ttwa", "pct", "nuts", "park", "lsoa11", "msoa11", "wz11", "ccg",
    "bua11", "buasd11", "ru11ind", "oac11", "lep1", "lep2", "pfa", "imd", "calncv", "stp",
]

# The fine map without output area, small area, workplace zone, area class and deprivation.
COMPACT_DROPPED = ["oa11", "lsoa11", "wz11", "oac11", "imd"]
COMPACT_MAP_COLUMNS = [c for c in FINE_MAP_COLUMNS if c not in COMPACT_DROPPED]

# Levels whose distinct areas are counted: every compact-map column except buasd11.
CARDINALITY_COLUMNS = [c for c in COMPACT_MAP_COLUMNS if c != "buasd11"]

# District column of the postcode-based maps.
POSTCODE_DISTRICT = "laua"
# Every compact-map level other than the district itself.
POSTCODE_AREA_LEVELS = [c for c in COMPACT_MAP_COLUMNS if c != POSTCODE_DISTRICT]
# Levels exported from the postcode-based map.
POSTCODE_EXPORT_LEVELS = ["hlthau", "pct", "laua"]

# The England hierarchy derived from the small-area cases file.
ENGLAND_MAP_COLUMNS = ["rgn19_cd", "rgn19_nm", "utla19_cd", "utla19_nm", "lad19_cd", "lad19_nm"]
ENGLAND_CODE_COLUMNS = ["rgn19_cd", "utla19_cd", "lad19_cd"]
ENGLAND_DISTRICT = "lad19_cd"
# Levels exported from the England map.
ENGLAND_EXPORT_LEVELS = ["rgn19_cd", "utla19_cd", "lad19_cd"]

# Cleaned tables.
SEX_POPULATION_COLUMNS = ["lad19cd", "lad19nm", "bng_e", "bng_n", "Male", "Female"]
AGE_POPULATION_COLUMNS = ["lad19cd", "age", "val"]
LAND_AREA_COLUMNS = ["LAD18CD", "LAD18NM", "AREAEHECT", "AREACHECT", "AREAIHECT", "AREALHECT"]
DEATHS_COLUMNS = [
    "v4_0", "calendar_years", "time", "admin_geography", "geography", "week_number", "week",
    "cause_of_death", "causeofdeath", "place_of_death", "placeofdeath",
    "registration_or_occurrence", "registrationoroccurrence",
]
DEATHS_NUMERIC = ["v4_0", "calendar_years", "time"]
# One deaths figure per district, year, week label, cause, place and counting basis.
DEATHS_KEY = [
    "admin_geography", "calendar_years", "week", "cause_of_death", "place_of_death",
    "registration_or_occurrence",
]
CASES_RAW_COLUMNS = [
    "areaCode", "areaName", "areaType", "date", "unassigned", "cases_60_plus", "cases_0_59",
]
CASES_COLUMNS = ["areaCode", "areaName", "areaType", "sp_date", "unassigned", "age60_plus", "age0_59"]
WEEK_KEY_COLUMNS = ["Week", "WC", "WE"]

# Category values used by the surveillance outputs.
COVID = "covid-19"
ALL_CAUSES = "all-causes"
OCCURRENCES = "occurrences"
HOSPITAL = "hospital"
DISTRICT_AREA_TYPE = "ltla"
# Week starts strictly before this day form the death matrices' row axis.
WEEK_CUTOFF = "2020-09-22"
# Place-of-death modes of the death matrices.
DEATH_MODES = ["all", "hospital", "non_hospital"]
# Weekly count columns of the small-area cases file are this prefix and the week number.
SMALL_AREA_WEEK_PREFIX = "wk_"
# A blank weekly small-area cell stands for fewer than three cases, so at most this many.
WITHHELD_MAX = 2
# Single years of age in a population profile: 0 to 90, where 90 means 90 and over.
AGES = list(range(91))
