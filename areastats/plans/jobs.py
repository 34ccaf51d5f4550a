"""Jobs over a folder of raw feeds that write results, each a function of (spark, data_dir).

Their files go to a folder under the session's shared folder that depends
on the job and its input (``areastats.session.job_dir``), so rerunning a
job over the same feeds replaces its earlier output instead of adding to it.
Each returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats import schemas as S
from areastats.operators import geography as geo
from areastats.operators import nearby, suppression
from areastats.operators import surveillance as surv
from areastats.operators.rollup import bounded_broadcast
from areastats.plans import database, export, matrices, revisions, storage
from areastats.plans import queries as Q
from areastats.plans import tables as T
from areastats.session import job_dir
from areastats.sources.delimited import file_exists, is_folder
from areastats.sources.feeds import feed_files, read_feed
from areastats.sources.tables import run_concurrently, write_table
from areastats.streaming import rollups


def build_database(spark: SparkSession, data_dir: str) -> DataFrame:
    return database.build_database(spark, data_dir, job_dir(spark, "database", data_dir))


def build_database_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The database from a folder of ``<feed>.csv`` files, with the null cells of each table and view."""
    return database.build_database(spark, data_dir, job_dir(spark, "database", data_dir), count_nulls=True)


def reopen_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the database, open it in a session of its own and report on every England district."""
    folder = job_dir(spark, "reopened_database", data_dir)
    database.write_database(spark, data_dir, folder)
    write_table(database.district_overview(spark.newSession(), folder), f"{folder}/district_overview")
    return spark.read.parquet(f"{folder}/district_overview")


def export_stored_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the later deaths release into a stored database and export the England files from it."""
    folder = job_dir(spark, "revised_database", data_dir)
    database.write_database(spark, data_dir, folder)
    revisions.apply_deaths_update(spark, f"{folder}/weekly_deaths", T.weekly_deaths(spark, data_dir, S.WEEKLY_DEATHS_UPDATE),
                                  f"{folder}/weekly_deaths_quarantine")
    return export.export_stored_database(spark, folder, job_dir(spark, "export_revised", data_dir))


def ingest_population_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    return database.store(spark, data_dir, job_dir(spark, "database", data_dir), "lad_population_gender")


def ingest_population_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return database.store(spark, data_dir, job_dir(spark, "database", data_dir), "lad_population_age")


def ingest_land_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return database.store(spark, data_dir, job_dir(spark, "database", data_dir), "sam_lad")


def ingest_weekly_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return database.store(spark, data_dir, job_dir(spark, "database", data_dir), "weekly_deaths")


def ingest_daily_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return database.store(spark, data_dir, job_dir(spark, "database", data_dir), "daily_cases")


def ingest_postcode_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return database.store(spark, data_dir, job_dir(spark, "database", data_dir), "spatial_map_sm")


def age_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas without all 91 ages, kept as a table beside the exported profiles."""
    return write_table(Q.age_completeness(spark, data_dir),
                       f"{job_dir(spark, 'export_england', data_dir)}/age_completeness")


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return database.sql_over_views(spark, data_dir)


def export_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.export_batch(spark, data_dir, job_dir(spark, "export_england", data_dir))


def export_batch_postcode_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.export_batch_postcode_map(spark, data_dir,
                                            job_dir(spark, "export_postcode_map", data_dir))


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage.write_clustered_ages(spark, data_dir, job_dir(spark, "clustered", data_dir))


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage.csv_export(spark, data_dir, job_dir(spark, "csv_export", data_dir))


def deaths_update_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.merge_release(spark, data_dir, job_dir(spark, "deaths_merge", data_dir))


def matrix_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the death matrices, merge the later release and rewrite the weeks that it changes."""
    folder = job_dir(spark, "matrix_refresh", data_dir)
    matrices.store(Q.deaths_matrix(spark, data_dir), f"{folder}/deaths_matrices")
    merged = revisions.merge_release(spark, data_dir, folder)
    return matrices.refresh(spark, f"{folder}/deaths_matrices", merged, T.weekly_deaths(spark, data_dir, S.WEEKLY_DEATHS_UPDATE),
                            T.week_calendar(spark, data_dir), T.england_codes(spark, data_dir))


def deaths_as_published(spark: SparkSession, data_dir: str, releases: list[DataFrame]) -> DataFrame:
    """Keep a history of deaths releases and show weekly infection deaths as they stood at each."""
    return revisions.deaths_as_published(spark, releases, job_dir(spark, "deaths_history", data_dir))


def attach_areas_by_postcode(spark: SparkSession, data_dir: str, records: DataFrame) -> DataFrame:
    """Store ``records`` with the areas of their ``postcode``, and those whose postcode isn't known once more apart."""
    folder = job_dir(spark, "records_with_areas", data_dir)
    postcodes = T.raw_postcodes(spark, data_dir, ["pcd", *nearby.POSTCODE_AREAS])
    placed = write_table(nearby.attach_areas(records, postcodes), f"{folder}/records")
    write_table(placed.where(F.col(S.POSTCODE_DISTRICT).isNull()).select(*records.columns), f"{folder}/unknown_postcodes")
    return placed


def small_count_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the weekly deaths by place to hide, and write the table to publish with these left empty."""
    folder = job_dir(spark, "suppressed_deaths", data_dir)
    judged = write_table(suppression.suppress_small_deaths(T.weekly_deaths(spark, data_dir)), f"{folder}/judged")
    shown = F.when(~F.col("hidden"), F.col("deaths")).alias("deaths")
    write_table(judged.select("admin_geography", "calendar_years", "week", "place_of_death", shown), f"{folder}/publishable")
    return judged


def deaths_matrix_after_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The death matrices of the England levels over the merged deaths table; rewrites their nine files."""
    merged = revisions.merge_release(spark, data_dir,
                                     job_dir(spark, "deaths_merge_matrix", data_dir))
    out = job_dir(spark, "export_england", data_dir)
    codes, calendar = T.england_codes(spark, data_dir), T.week_calendar(spark, data_dir)
    matrices = write_table(Q.deaths_matrices(merged, calendar, codes, S.ENGLAND_DISTRICT, S.ENGLAND_EXPORT_LEVELS),
                           f"{out}/deaths_matrices")
    areas = geo.level_areas(geo.crosswalks(codes, S.ENGLAND_DISTRICT, S.ENGLAND_EXPORT_LEVELS))
    weeks = surv.week_starts(calendar).withColumnRenamed("WC", "week_start")
    run_concurrently(export.death_files(matrices, areas, weeks, out, S.ENGLAND_EXPORT_LEVELS))
    return matrices


def _feed_source(spark: SparkSession, data_dir: str, feed: str) -> tuple[str, dict]:
    """Where a stream finds a feed, and how it is read: its own folder of files, or the data folder and its file's name."""
    path, kind = feed_files(spark, data_dir, feed)
    options = {"csv_columns": read_feed(spark, data_dir, feed).columns if kind == "csv" else None}
    return (path, options) if is_folder(spark, path) else (data_dir, options | {"file_glob": path.rsplit("/", 1)[1]})


def _table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if file_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def cases_stream_district_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cases stream over the feed folder until it is caught up; return its table."""
    root = job_dir(spark, "cases_stream", data_dir)
    table = f"{root}/daily_cases_view"
    source, options = _feed_source(spark, data_dir, S.DAILY_CASES)
    rollups.cases_by_district_day_stream(spark, source, table, f"{root}/checkpoint", **options)
    return _table_or_empty(spark, table, "lad string, sp_date date, val bigint")


def deaths_stream_area_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the deaths stream until caught up; return per-health-authority weekly totals."""
    root = job_dir(spark, "deaths_stream", data_dir)
    xw_path = f"{root}/crosswalk"
    xw = write_table(T.postcode_crosswalk(spark, data_dir, Q.HEALTH_AUTHORITY), xw_path)
    _, small = bounded_broadcast(xw)
    table = f"{root}/deaths_by_area_week"
    source, options = _feed_source(spark, data_dir, S.WEEKLY_DEATHS)
    rollups.deaths_by_area_week_stream(spark, source, xw_path, table, f"{root}/checkpoint",
                                       broadcast_crosswalk=small, **options)
    out = _table_or_empty(spark, table, "area string, week string, val bigint")
    return out.withColumnRenamed("area", "hlthau")

