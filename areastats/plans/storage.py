"""Jobs that store results: clustered tables, CSV exports and CSV loads.

Each takes the folder to write to as an argument and returns what it
stored, read back, so a caller can check the round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areastats import schemas as S
from areastats.operators import ingest
from areastats.plans import queries as Q
from areastats.plans import tables as T
from areastats.sources.delimited import (
    load_csv_by_position,
    load_large_csv,
    read_csv_export,
    write_csv,
)
from areastats.sources.tables import write_clustered


def write_clustered_ages(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Store the cleaned age table clustered on the district code and read it back.

    Each file holds a contiguous range of ``lad19cd``, sorted within the file,
    so a lookup of one district touches few files.
    """
    return write_clustered(T.age_population(spark, data_dir), "lad19cd",
                           f"{out_dir.rstrip('/')}/lad_population_age", tiebreak=["age"])


def csv_export(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Save the health-authority sex totals as CSV with a header and read them back."""
    result = Q.population_by_sex(spark, data_dir)
    path = f"{out_dir.rstrip('/')}/population_by_sex_csv"
    write_csv(result, path)
    return read_csv_export(spark, path, result.schema)


def sex_population_from_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Load a population-by-sex CSV by column position and clean it like the feed.

    Data rows repeating the header line are dropped; grouped numbers such as
    '1,098,570' load whole, while blanks, ':' and decimals load as null.
    """
    raw = load_csv_by_position(spark, path, S.SEX_POPULATION_COLUMNS, header=header)
    return ingest.clean_sex_population(raw)


def cases_feed_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load a daily-cases CSV as text with names from its header; empty fields read as ''."""
    return load_large_csv(spark, path)
