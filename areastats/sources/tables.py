"""Parquet tables: full rewrites, clustered rewrites, concurrent writes and temp views."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from areastats.sources.delimited import file_exists, read_note, write_note

T = TypeVar("T")


def write_table(df: DataFrame, path: str, sort_within: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the Parquet table at ``path``, replacing any earlier build.

    ``sort_within`` sorts each written file by the columns most filters name,
    without a shuffle, so Parquet's per-row-group min/max statistics let a
    filtered read skip most of every file.  Returns the table read back, so
    later steps start from the stored files rather than recomputing the plan
    that produced them.
    """
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(path)
    if current_version(spark, path) != path:
        write_note(spark, f"{path}.current", path.rsplit("/", 1)[1])
    return spark.read.parquet(path)


def current_version(spark: SparkSession, path: str) -> str:
    """The folder that holds the table ``path`` now: ``path`` itself, or the one that ``<path>.current`` names."""
    name = read_note(spark, f"{path}.current")
    return f"{path.rsplit('/', 1)[0]}/{name}" if name else path


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` in its current version."""
    return spark.read.parquet(current_version(spark, path))


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df``, which may read the table itself, as the next version of the table at ``path``.

    Two folders take turns, ``path`` and ``<path>.other``.  The new version is written whole to the one
    not in use, and then the small file ``<path>.current`` is replaced in one step.  So ``read_table``
    finds a whole table at any moment, and one earlier version stays.
    """
    spark = df.sparkSession
    target = path if current_version(spark, path) != path or not file_exists(spark, path) else f"{path}.other"
    df.write.mode("overwrite").parquet(target)
    spark.catalog.refreshByPath(target)
    write_note(spark, f"{path}.current", target.rsplit("/", 1)[1])
    return spark.read.parquet(target)


def write_clustered(df: DataFrame, key: str, path: str, tiebreak: list[str] | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Write ``df`` so that each file holds a contiguous, sorted range of ``key``.

    Rows are range-partitioned on ``key`` and then on ``tiebreak`` columns, so
    a key holding a large share of the rows is spread over several files
    instead of one oversized task; every file remains a contiguous range of
    ``key`` sorted within itself, and Parquet min/max statistics let a lookup
    of one key skip the other files.
    """
    order = [key, *(tiebreak or [])]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clustered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    clustered.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def register_views(spark: SparkSession, frames: dict[str, DataFrame]) -> None:
    """Make each frame queryable from SQL under its name."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)


def run_concurrently(steps: dict[str, Callable[[], T]], max_workers: int = 4) -> dict[str, T]:
    """Run independent write steps as concurrent Spark jobs; returns their results by name.

    Each step is submitted from its own thread, so the driver-side work of
    one write (planning, committing, listing files) overlaps the others and
    small writes use executors a large one leaves idle.  The first failure is
    raised once every step has finished.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        return {name: future.result() for name, future in futures.items()}
