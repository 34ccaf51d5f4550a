"""The stored database: built from CSV, opened in another session, exported after a release."""

from __future__ import annotations

import os
import tempfile

import pytest

from areastats import schemas as S
from areastats.plans import database
from areastats.plans import jobs as J
from areastats.sources.feeds import read_feed
from small_feeds import write_small_feeds


@pytest.fixture(scope="module")
def small(spark):
    return write_small_feeds(spark)


def test_csv_feeds_give_the_same_database(spark, small):
    folder = tempfile.mkdtemp(prefix="areastats-csv-")
    for name in os.listdir(small):
        feed = name.removesuffix(".parquet")
        read_feed(spark, small, feed).repartition(2).write.csv(
            f"{folder}/{feed}.csv", header=True, escape='"', nullValue="", emptyValue="")
    built = {r["name"]: r for r in J.build_database_from_csv(spark, folder).collect()}
    assert {n: r["rows"] for n, r in built.items()} == {r["name"]: r["rows"] for r in J.build_database(spark, small).collect()}
    assert built["lad_population_gender"]["nulls"] == 0


@pytest.mark.parametrize("empty", [False, True])
def test_tables_are_counted_while_they_are_written(spark, small, monkeypatch, empty):
    folder, out = tempfile.mkdtemp(prefix="areastats-csv-"), tempfile.mkdtemp(prefix="areastats-db-")
    for name in os.listdir(small):
        feed = read_feed(spark, small, name.removesuffix(".parquet"))
        # Written by hand, as Spark leaves out the header line of an empty table.
        lines = [] if empty else [",".join(f'"{v}"' if v else "" for v in row) for row in feed.collect()]
        with open(f"{folder}/{name.removesuffix('.parquet')}.csv", "w", encoding="utf-8") as f:
            f.write("\n".join([",".join(feed.columns), *lines, ""]))
    by_row = [name for name in database.TABLES if name != "spatial_map_sm"]
    opened = database.open_database
    monkeypatch.setattr(database, "open_database", lambda *a: opened(*a) | dict.fromkeys(by_row))
    built = {r["name"]: (r["rows"], r["nulls"]) for r in database.build_database(spark, folder, out, count_nulls=True).collect()}
    stored = {name: spark.read.parquet(f"{out}/{name}").collect() for name in by_row}
    assert {name: built[name] for name in by_row} == {name: (len(rows), sum(v is None for r in rows for v in r)) for name, rows in stored.items()}
    assert all(built[name][0] for name in by_row) != empty and any(built[name][1] for name in by_row) != empty


def test_csv_text_keeps_its_exact_characters(spark):
    folder = tempfile.mkdtemp(prefix="areastats-csv-")
    with open(f"{folder}/{S.SEX_POPULATION}.csv", "w", encoding="utf-8", newline="") as f:
        f.write('lad19cd,lad19nm,bng_e,bng_n,Male,Female\n'
                'L1," Ynys, ""Môn""\r\nnorth ","1,000",,:,5\nL2,plain ,1,2,3,4\n')
    got = read_feed(spark, folder, S.SEX_POPULATION).orderBy("lad19cd").collect()
    assert [tuple(r) for r in got] == [("L1", ' Ynys, "Môn"\r\nnorth ', "1,000", "", ":", "5"), ("L2", "plain ", "1", "2", "3", "4")]
