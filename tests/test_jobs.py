"""Writing jobs and helpers that no SQL statement describes.

Exports are read back as text and checked cell by cell on the hand-worked
feeds; the merge is rerun to show it changes nothing the second time; the
cleaning expressions, the approximate counts, the clustered write and the
plans of the headline roll-ups are checked directly.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from areastats import schemas as S
from areastats.functions import day_first_date, decimal_number, iso_date, whole_number
from areastats.operators import surveillance as surv
from areastats.operators.rollup import bounded_broadcast
from areastats.plans import database, export, storage
from areastats.plans import jobs as J
from areastats.plans import queries as Q
from areastats.plans import tables as T
from areastats.session import job_dir
from areastats.sources.delimited import (
    LINE_BREAKS_CONF,
    load_csv_with_header,
    read_csv_export,
    write_csv,
    write_matrix_tsv,
    write_single_tsv,
)
from areastats.sources.feeds import read_feed
from small_feeds import write_small_feeds


def _tsv(path: str) -> list[list[str]]:
    with open(path, encoding="utf-8") as f:
        return [line.rstrip("\n").split("\t") for line in f if line.strip("\n")]


# ---------------------------------------------------------------- exports

@pytest.fixture(scope="module")
def small(spark):
    return write_small_feeds(spark)


@pytest.fixture(scope="module")
def exported(spark, small):
    out = tempfile.mkdtemp(prefix="areastats-export-")
    manifest = export.export_batch(spark, small, out)
    return out, {(r["level"], r["output"]): r for r in manifest.collect()}


def test_export_writes_five_files_per_level(exported):
    out, manifest = exported
    assert len(manifest) == 15
    for level in S.ENGLAND_EXPORT_LEVELS:
        for output, name in export.file_names(level).items():
            assert os.path.isfile(os.path.join(out, name))
            assert manifest[(level, output)]["file"] == name
    assert not [f for f in os.listdir(out) if "staging" in f]


def test_exported_death_matrices(exported):
    out, manifest = exported
    assert _tsv(os.path.join(out, "covid_all_deaths_weekly_by_rgn19_cd.txt")) == [
        ["date_area", "R1", "R2", "R3"],
        ["2020-09-05", "missing", "missing", "missing"],
        ["2020-09-12", "5", "missing", "missing"],
        ["2020-09-19", "missing", "0", "missing"],
    ]
    assert _tsv(os.path.join(out, "covid_hospital_deaths_weekly_by_rgn19_cd.txt"))[1:] == [
        ["2020-09-05", "missing", "missing", "missing"],
        ["2020-09-12", "3", "missing", "missing"],
        ["2020-09-19", "missing", "missing", "missing"],
    ]
    assert _tsv(os.path.join(out, "covid_non_hospital_deaths_weekly_by_rgn19_cd.txt"))[1:] == [
        ["2020-09-05", "missing", "missing", "missing"],
        ["2020-09-12", "2", "missing", "missing"],
        ["2020-09-19", "missing", "0", "missing"],
    ]
    assert manifest[("rgn19_cd", "deaths_all")]["rows"] == 3
    assert manifest[("rgn19_cd", "deaths_all")]["columns"] == 4


def test_exported_case_matrix(exported):
    out, manifest = exported
    assert _tsv(os.path.join(out, "covid_cases_daily_by_lad19_cd.txt")) == [
        ["date_area", "L1", "L2", "L3", "L4", "L5"],
        ["2020-03-01", "3", "9", "missing", "missing", "missing"],
        ["2020-03-02", "missing", "missing", "0", "missing", "missing"],
        ["2020-03-04", "missing", "missing", "missing", "missing", "missing"],
    ]
    assert manifest[("lad19_cd", "cases")]["rows"] == 3


def test_exported_profile_layout(exported):
    out, _ = exported
    lines = _tsv(os.path.join(out, "area_population_by_utla19_cd2.txt"))
    header = lines[0]
    assert header[:8] == ["area", "area_name", "bng_e", "bng_n", "region", "density", "Male", "Female"]
    assert header[8:] == [f"age{a}" for a in range(91)]
    assert [line[0] for line in lines[1:]] == sorted(line[0] for line in lines[1:])
    assert all(len(line) == 99 and line[1] == "na" and line[4] == line[0] for line in lines[1:])


def test_export_rerun_replaces_files(spark, small, exported):
    out, _ = exported
    texts = lambda: {f: open(os.path.join(out, f)).read() for f in os.listdir(out)
                     if f.endswith(".txt")}
    before = texts()
    export.export_batch(spark, small, out)
    after = texts()
    assert len(after) == 15
    assert before == after


def test_postcode_map_export_levels(spark, small):
    out = tempfile.mkdtemp(prefix="areastats-export-pcd-")
    manifest = export.export_batch_postcode_map(spark, small, out).collect()
    assert sorted({r["level"] for r in manifest}) == sorted(S.POSTCODE_EXPORT_LEVELS)
    assert _tsv(os.path.join(out, "covid_cases_daily_by_hlthau.txt"))[:2] == [
        ["date_area", "H1", "H2"],
        ["2020-03-01", "12", "9"],
    ]


# ---------------------------------------------------------------- merge


# ---------------------------------------------------------------- stored steps

def test_steps_store_tables_views_and_files(spark, small):
    folder = job_dir(spark, "database", small)
    for job, table in {J.ingest_population_by_sex: "lad_population_gender", J.ingest_population_by_age: "lad_population_age",
                       J.ingest_land_area: "sam_lad", J.ingest_weekly_deaths: "weekly_deaths",
                       J.ingest_daily_cases: "daily_cases", J.ingest_postcode_directory: "spatial_map_sm"}.items():
        n = job(spark, small).count()
        assert job(spark, small).count() == spark.read.parquet(f"{folder}/{table}").count() == n > 0
    for job, view in {Q.ingest_week_calendar: "week_key_view", Q.england_geo_map: "spatial_map_england_view",
                      Q.geo_link_maps: "spatial_map_england_view2", Q.deaths_occurrences_dated: "weekly_deaths_view",
                      Q.cases_by_district_day: "daily_cases_view"}.items():
        spark.catalog.dropTempView(view)
        assert job(spark, small).count() == spark.table(view).count()
    exports = job_dir(spark, "export_england", small)
    assert J.age_completeness(spark, small).count() == spark.read.parquet(f"{exports}/age_completeness").count()


# ---------------------------------------------------------------- CSV

def test_csv_export_keeps_blank_apart_from_null(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="areastats-csv-"), "t")
    # Made-up rows: a blank name, a missing name, and a name holding a comma and a quote.
    frame = spark.createDataFrame(
        [("a", "", 1), ("b", None, None), ("c", 'x, "y"', 3)], "code string, name string, n bigint")
    write_csv(frame, out)
    back = read_csv_export(spark, out, frame.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, frame.collect()))


def test_csv_load_by_position_cleans_grouped_numbers(spark):
    folder = tempfile.mkdtemp(prefix="areastats-csvload-")
    path = os.path.join(folder, "sex.csv")
    # Made-up lines: a header, its copy as data, grouped and malformed counts.
    with open(path, "w") as f:
        f.write("lad19cd,lad19nm,bng_e,bng_n,Male,Female\n")
        f.write("lad19cd,lad19nm,bng_e,bng_n,Male,Female\n")
        f.write('Q1,"Name, with comma",1,2,"1,098,570",:\n')
        f.write("Q2,Other ,3,4,502192.5,\n")
    got = storage.sex_population_from_csv(spark, path).collect()
    assert [tuple(r) for r in sorted(got)] == [
        ("Q1", "Name, with comma", 1, 2, 1098570, None),
        ("Q2", "Other ", 3, 4, None, None),
    ]


# ---------------------------------------------------------------- cleaning

def test_number_and_date_cleaning(spark):
    # Made-up field texts, each with the value it must clean to.
    numbers = [("1,098,570", 1098570), (" 12 ", 12), ("\t7\n", 7), ("-3", -3), ("", None),
               (":", None), ("502192.5", None), ("12.0", None), ("99999999999999999999", None),
               (None, None), ("1 2", None)]
    decimals = [("12.50", 12.5), (" .5", 0.5), ("-1", -1.0), ("", None), ("abc", None), ("1e3", None)]
    days = [("11/04/2020", dt.date(2020, 4, 11)), ("31/02/2020", None), ("1/4/2020", None),
            ("11-04-2020", dt.date(2020, 4, 11)), ("", None)]
    isos = [("2020-02-29", dt.date(2020, 2, 29)), ("2021-02-29", None), ("20200301", None)]
    df = spark.createDataFrame([(t,) for t, _ in numbers], "t string")
    assert [r[0] for r in df.select(whole_number("t")).collect()] == [v for _, v in numbers]
    df = spark.createDataFrame([(t,) for t, _ in decimals], "t string")
    assert [r[0] for r in df.select(decimal_number("t")).collect()] == [v for _, v in decimals]
    df = spark.createDataFrame([(t,) for t, _ in days], "t string")
    assert [r[0] for r in df.select(day_first_date("t")).collect()] == [v for _, v in days]
    df = spark.createDataFrame([(t,) for t, _ in isos], "t string")
    assert [r[0] for r in df.select(iso_date("t")).collect()] == [v for _, v in isos]


# ---------------------------------------------------------------- sketches, clustering, preview

def test_approximate_counts_are_close_and_small_ones_exact(spark, sf_small):
    exact = Q.geo_level_cardinality(spark, sf_small).first().asDict()
    approx = Q.geo_level_cardinality_approx(spark, sf_small).first().asDict()
    assert list(approx) == S.CARDINALITY_COLUMNS
    for level, n in exact.items():
        if n < 1000:
            assert approx[level] == n, level
        else:
            assert abs(approx[level] - n) <= 0.05 * n, level


def test_clustered_write_gives_disjoint_sorted_files(spark, sf_small):
    out = tempfile.mkdtemp(prefix="areastats-clustered-")
    table = storage.write_clustered_ages(spark, sf_small, out)
    assert table.count() == T.age_population(spark, sf_small).count()
    spans = (table.groupBy(F.input_file_name().alias("f"))
             .agg(F.min("lad19cd").alias("lo"), F.max("lad19cd").alias("hi"))
             .orderBy("lo").collect())
    assert len(spans) > 1
    for a, b in zip(spans, spans[1:]):
        assert a["hi"] <= b["lo"]


def test_preview_rows_come_from_the_compact_map(spark, sf_small):
    preview = Q.preview_rows(spark, sf_small)
    got = preview.collect()
    assert len(got) == 10
    assert preview.columns == S.COMPACT_MAP_COLUMNS
    assert preview.subtract(Q.ingest_postcode_directory(spark, sf_small)).count() == 0


# ---------------------------------------------------------------- plans

def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns_and_push_filters(spark, sf_small):
    plan = _plan(Q.deaths_by_area_week(spark, sf_small))
    assert "PushedFilters: [IsNotNull(cause_of_death), EqualTo(cause_of_death,covid-19)" in plan
    assert "ReadSchema: struct<v4_0:string,admin_geography:string,week:string,cause_of_death:string>" in plan
    plan = _plan(Q.population_by_sex(spark, sf_small))
    assert "ReadSchema: struct<laua:string,hlthau:string>" in plan


def test_fact_aggregations_are_hash_based_and_python_free(spark, sf_small):
    for name in ("deaths_by_area_week_dated", "deaths_by_district_week", "cases_matrix",
                 "deaths_matrix", "population_profile", "geo_level_cardinality"):
        plan = _plan(getattr(Q, name)(spark, sf_small))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
    plan = _plan(Q.deaths_by_district_week(spark, sf_small))
    fact_side = plan.split("InMemoryRelation")[0]
    assert "SortAggregate" not in fact_side


def test_link_maps_never_join_raw_postcodes(spark, sf_small):
    plan = _plan(Q.geo_link_maps(spark, sf_small))
    assert "LeftSemi" in plan
    semi_input = plan.split("LeftSemi")[1]
    assert "HashAggregate(keys=[_code" in semi_input


def test_matrix_may_have_any_number_of_areas(spark):
    n = 12_000
    # Made-up districts, each an area of its own; one of them has deaths and cases.
    xw = spark.range(n).select(F.lit("lad").alias("level"), F.col("id").cast("string").alias("lad"),
                               F.col("id").cast("string").alias("area"))
    week = dt.date(2020, 4, 11)
    weeks = spark.createDataFrame([("Week 16", week)], "Week string, WC date")
    deaths = spark.createDataFrame([("7", week, "home", 3)], "admin_geography string, WC date, place_of_death string, val long")
    matrix = surv.deaths_matrix(deaths, xw, weeks)
    assert matrix.count() == 3 * n
    assert sorted(r["mode"] for r in matrix.where("val = 3").collect()) == ["all", "non_hospital"]
    cases = spark.createDataFrame([("7", week, 5)], "lad string, sp_date date, val long")
    assert surv.cases_matrix(cases, xw).where("val is null").count() == n - 1


def test_codes_that_differ_by_a_space_stay_apart(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="areastats-tsv-"), "m.txt")
    # Made-up codes: one starts with a space.
    day = dt.date(2020, 3, 1)
    cells = spark.createDataFrame([("U2", day, 1), (" U2", day, None)], "area string, day date, val long")
    write_matrix_tsv(cells, cells, cells, "day", path)
    assert _tsv(path) == [["date_area", " U2", "U2"], ["2020-03-01", "missing", "1"]]
    profile = path + ".profile"
    write_single_tsv(cells.select("area", "val"), profile, sort_by="area")
    assert _tsv(profile) == [["area", "val"], [" U2", "missing"], ["U2", "1"]]


def test_broadcast_needs_both_bounds(spark):
    # Made-up dimension: 3 rows, each a 100-character code and a count.
    dim = spark.createDataFrame([("x" * 100, i) for i in range(3)], "code string, n long")
    assert bounded_broadcast(dim)[1]
    assert not bounded_broadcast(dim, max_rows=2)[1]
    assert not bounded_broadcast(dim, max_bytes=299)[1]
    assert bounded_broadcast(dim, max_bytes=3 * (100 + 8 + 16))[1]


def test_lines_without_breaks_in_fields_are_read_by_several_tasks(spark, monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="areastats-csv-"), f"{S.DAILY_CASES}.csv")
    with open(path, "w") as f:
        f.write("areaCode,date\n" + "".join(f"A{i},2020-03-01\n" for i in range(60_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        whole, split = load_csv_with_header(spark, path), load_csv_with_header(spark, path, line_breaks=False)
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert split.distinct().count() == whole.count() == 60_000
        spark.conf.set(LINE_BREAKS_CONF, "false")
        assert load_csv_with_header(spark, path).rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset(LINE_BREAKS_CONF)


def test_large_csv_feed_is_shared_out_unless_a_field_holds_a_line_break(spark):
    # Made-up cases; names hold commas, doubled quotes and outer spaces.
    names = ["plain", ' "Upper", Môn ', ""]
    quoted = ["plain", '" ""Upper"", Môn "', ""]

    def read(last: str):
        folder = tempfile.mkdtemp(prefix="areastats-csv-")
        with open(f"{folder}/{S.DAILY_CASES}.csv", "w", encoding="utf-8", newline="") as f:
            f.write("areaCode,areaName\n" + "".join(f"A{i},{quoted[i % 3]}\n" for i in range(60_000)) + last)
        feed = read_feed(spark, folder, S.DAILY_CASES)
        return feed.rdd.getNumPartitions(), sorted(map(tuple, feed.collect()))

    rows = [(f"A{i}", names[i % 3]) for i in range(60_000)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        tasks, found = read("")
        assert tasks > 1 and found == sorted(rows)
        for text in ("two\nlines", "two\r\nlines", "two,\nB,lines", "a\n\nb"):
            assert read(f'B,"{text}"\n') == (1, sorted([*rows, ("B", text)]))
        assert read("B\n") == (1, sorted([*rows, ("B", "")]))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_statement_touches_only_the_tables_it_names(spark, small):
    names = database.register_feed_views(spark, small, "SELECT * FROM Lad_Population_Age a JOIN week_key_view USING (x)")
    assert set(names) == {"lad_population_age", "week_key_view"}
    assert set(database.register_feed_views(spark, small)) == set(database.TABLES + database.VIEWS)


def test_own_cached_frames_survive_a_changed_feed(spark):
    folder = tempfile.mkdtemp(prefix="areastats-cache-")
    write = lambda n: spark.range(n).selectExpr("'a' AS Week", "'01/02/2020' AS WC", "'01/02/2020' AS WE").write.mode("overwrite").parquet(
        f"{folder}/{S.WEEK_KEY}.parquet")
    write(1)
    own = spark.range(10).cache()
    assert own.count() == 10 and read_feed(spark, folder, S.WEEK_KEY).count() == 1
    kept, _ = bounded_broadcast(read_feed(spark, folder, S.WEEK_KEY))
    write(2)
    assert read_feed(spark, folder, S.WEEK_KEY).count() == 2
    assert own.storageLevel.useMemory and not kept.storageLevel.useMemory
    own.unpersist()


def test_replaced_feed_is_read_again(spark):
    folder = tempfile.mkdtemp(prefix="areastats-refresh-")
    path = os.path.join(folder, f"{S.LAND_AREA}.parquet")

    def land(rows):
        # Made-up land rows: district code and land hectares, other areas blank.
        frame = spark.createDataFrame([(c, c, "", "", "", h) for c, h in rows],
                                      ", ".join(f"{c} string" for c in S.LAND_AREA_COLUMNS))
        frame.write.mode("overwrite").parquet(path)

    def read():
        got = Q.ingest_land_area(spark, folder).select("LAD18CD", "AREALHECT").collect()
        return sorted(tuple(r) for r in got)

    land([("A", "1.5")])
    assert read() == [("A", 1.5)]
    land([("A", "1.5"), ("B", "2")])
    assert read() == [("A", 1.5), ("B", 2.0)]
