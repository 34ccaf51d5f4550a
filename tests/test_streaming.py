"""Streams fed in several arrivals, with a stop in between, equal the batch results."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from areastats import schemas as S
from areastats.plans import jobs as J
from areastats.plans import queries as Q
from areastats.plans import tables as T
from areastats.sources.feeds import read_feed
from areastats.sources.tables import write_table
from areastats.streaming import rollups


def _split_feed(spark, data_dir: str, feed: str, columns: list[str], parts: int):
    """The feed's rows split into ``parts`` slices by a hash of all their columns."""
    raw = read_feed(spark, data_dir, feed, columns)
    bucket = F.abs(F.hash(*columns)) % parts
    return [raw.where(bucket == i) for i in range(parts)]


def _land(part, scratch: str, landing: str, name: str) -> None:
    """Write one slice as a single Parquet file and make it appear in ``landing`` at once."""
    folder = os.path.join(scratch, name)
    part.coalesce(1).write.parquet(folder)
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            os.link(os.path.join(folder, f), os.path.join(landing, f"{name}.parquet"))


def _sorted(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_cases_stream_survives_restart_and_counts_late_rows(spark, sf_tiny):
    scratch, landing = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="landing-")
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")
    slices = _split_feed(spark, sf_tiny, S.DAILY_CASES, S.CASES_RAW_COLUMNS, 4)
    for i in (3, 2):
        _land(slices[i], scratch, landing, f"cases-{i}")
    rollups.cases_by_district_day_stream(spark, landing, table, checkpoint)
    partial = _sorted(spark.read.parquet(table), ["lad", "sp_date", "val"])
    assert partial
    # A restart with no new files changes nothing.
    rollups.cases_by_district_day_stream(spark, landing, table, checkpoint)
    assert _sorted(spark.read.parquet(table), ["lad", "sp_date", "val"]) == partial
    # The remaining slices hold rows of days already reported: they must update those days.
    for i in (1, 0):
        _land(slices[i], scratch, landing, f"cases-{i}")
    rollups.cases_by_district_day_stream(spark, landing, table, checkpoint, max_files_per_batch=1)
    cols = ["lad", "sp_date", "val"]
    assert _sorted(spark.read.parquet(table), cols) == _sorted(
        Q.cases_by_district_day(spark, sf_tiny), cols)


def test_deaths_stream_equals_batch_roll_up(spark, sf_tiny):
    scratch, landing = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="landing-")
    xw_path = os.path.join(scratch, "crosswalk")
    write_table(T.postcode_crosswalk(spark, sf_tiny, "hlthau"), xw_path)
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")
    for i, part in enumerate(_split_feed(spark, sf_tiny, S.WEEKLY_DEATHS, S.DEATHS_COLUMNS, 3)):
        _land(part, scratch, landing, f"deaths-{i}")
        rollups.deaths_by_area_week_stream(spark, landing, xw_path, table, checkpoint)
    got = spark.read.parquet(table).withColumnRenamed("area", "hlthau")
    cols = ["hlthau", "week", "val"]
    assert _sorted(got, cols) == _sorted(Q.deaths_by_area_week(spark, sf_tiny), cols)


def test_streams_read_feeds_stored_as_folders(spark, sf_tiny):
    folder = tempfile.mkdtemp(prefix="folder-feeds-")
    for feed in (S.DAILY_CASES, S.WEEKLY_DEATHS, S.POSTCODE_DIRECTORY):
        read_feed(spark, sf_tiny, feed).repartition(3).write.parquet(os.path.join(folder, f"{feed}.parquet"))
    for _ in range(2):
        assert _sorted(J.cases_stream_district_day(spark, folder), ["lad", "sp_date", "val"]) == _sorted(
            Q.cases_by_district_day(spark, sf_tiny), ["lad", "sp_date", "val"])
        assert _sorted(J.deaths_stream_area_week(spark, folder), ["hlthau", "week", "val"]) == _sorted(
            Q.deaths_by_area_week(spark, sf_tiny), ["hlthau", "week", "val"])


def test_streams_read_csv_feeds_and_go_on_after_a_restart(spark, sf_tiny):
    folder = tempfile.mkdtemp(prefix="csv-feeds-")
    write = lambda feed, mode, part: read_feed(spark, sf_tiny, feed).where(part).repartition(2).write.mode(mode).csv(
        os.path.join(folder, f"{feed}.csv"), header=True, escape='"', nullValue="", emptyValue="")
    write(S.POSTCODE_DIRECTORY, "error", "true")
    for mode, rows in (("error", "{} % 3 = 0"), ("append", "{} % 3 != 0")):
        write(S.DAILY_CASES, mode, rows.format("hash(areaCode, date)"))
        write(S.WEEKLY_DEATHS, mode, rows.format("hash(admin_geography, week)"))
        cases, deaths = J.cases_stream_district_day(spark, folder), J.deaths_stream_area_week(spark, folder)
        assert cases.count() > 0 and deaths.count() > 0
        assert _sorted(cases, ["lad", "sp_date", "val"]) == _sorted(Q.cases_by_district_day(spark, folder), ["lad", "sp_date", "val"])
        assert _sorted(deaths, ["hlthau", "week", "val"]) == _sorted(Q.deaths_by_area_week(spark, folder), ["hlthau", "week", "val"])
    assert _sorted(cases, ["lad", "sp_date", "val"]) == _sorted(Q.cases_by_district_day(spark, sf_tiny), ["lad", "sp_date", "val"])
