"""Reading the raw feeds.

Each feed is stored as one Parquet table of text columns named ``<feed>.parquet``
inside a data folder, or as comma-separated text in ``<feed>.csv``, a file or a
folder of files, where there is no such table.  Only the requested columns are read, so Parquet column
pruning keeps scans of the wide postcode directory narrow.

A feed's schema is read once and kept until its files change: every read asks
the file system for their last change, number and size, and starts afresh
with all that the library keeps when these differ.
"""

from __future__ import annotations

import threading
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from areastats.operators.rollup import forget_measurements
from areastats.sources.delimited import file_exists, files_state, load_large_csv

_FEEDS: dict[tuple[str, str], tuple[tuple, DataFrame]] = {}
_LOCK = threading.Lock()


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def feed_files(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Path and format of a feed: ``<feed>.parquet``, or ``<feed>.csv`` where only that exists."""
    path, text = feed_path(data_dir, name), f"{data_dir.rstrip('/')}/{name}.csv"
    return (text, "csv") if not file_exists(spark, path) and file_exists(spark, text) else (path, "parquet")


def read_feed(spark: SparkSession, data_dir: str, name: str,
              columns: list[str] | None = None) -> DataFrame:
    """One raw feed as a DataFrame, optionally narrowed to ``columns``."""
    path, kind = feed_files(spark, data_dir, name)
    read = partial(load_large_csv, spark) if kind == "csv" else spark.read.parquet
    key = (spark.sparkContext.applicationId, path)
    state = files_state(spark, key[1])
    with _LOCK:
        known, df = _FEEDS.get(key, (None, None))
        if known != state:
            if known:
                forget_measurements(spark)
            df = read(path)
            _FEEDS[key] = (state, df)
    return df.select(*columns) if columns else df


def refresh_feeds(spark: SparkSession) -> None:
    """Forget the feeds read in this application and the dimensions kept from them."""
    app = spark.sparkContext.applicationId
    with _LOCK:
        for key in [k for k in _FEEDS if k[0] == app]:
            del _FEEDS[key]
    forget_measurements(spark)
