"""Roll-ups kept up to date as feed files arrive.

Each job reads a folder of feed files, Parquet or CSV, as a stream, cleans rows with
the same expressions as the batch loads, and keeps running sums in Spark's
checkpointed state store.  No watermark is set: a row may arrive any time
after its day or week and still updates that day's or week's total, and
nothing is dropped.  State is bounded by the number of (district, date)
keys, which grows with calendar time, not with data volume.

After every micro-batch the complete set of totals is written over the
result table.  Offsets, state and the sink write are tied to the batch id,
so a restart after a stop replays the unfinished batch and neither loses
nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats import schemas as S
from areastats.functions import sum_of_bands
from areastats.operators import ingest
from areastats.sources.delimited import text_schema
from areastats.sources.tables import write_table


def read_feed_stream(spark: SparkSession, source_dir: str, columns: list[str],
                     file_glob: str | None = None, max_files_per_batch: int | None = None,
                     csv_columns: list[str] | None = None) -> DataFrame:
    """A stream of the text columns of the files arriving in ``source_dir``.

    The files are Parquet tables or, with ``csv_columns``, comma-separated text with a header line, whose
    columns these are in the files' order.
    """
    reader = spark.readStream.schema(text_schema(csv_columns or columns))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if csv_columns:
        return reader.csv(source_dir, header=True, escape='"', multiLine=True).fillna("").select(*columns)
    return reader.parquet(source_dir)


def _run(totals: DataFrame, on_batch, checkpoint: str, once: bool):
    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def cases_by_district_day_stream(spark: SparkSession, source_dir: str, table_path: str,
                                 checkpoint: str, file_glob: str | None = None,
                                 once: bool = True, max_files_per_batch: int | None = None,
                                 csv_columns: list[str] | None = None):
    """Keep daily cases per district in ``table_path`` as case files arrive.

    Columns ``lad, sp_date, val``: the three bands added per district-level
    row, blank or null bands as 0, repeated rows counted each time.  With
    ``once`` the stream processes what is there and stops; otherwise the
    running query is returned.
    """
    raw = read_feed_stream(spark, source_dir, S.CASES_RAW_COLUMNS, file_glob, max_files_per_batch, csv_columns)
    cases = ingest.clean_daily_cases(raw).where(F.col("areaType") == S.DISTRICT_AREA_TYPE)
    totals = cases.groupBy(F.col("areaCode").alias("lad"), "sp_date").agg(
        F.sum(sum_of_bands("unassigned", "age60_plus", "age0_59")).alias("val")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_table(batch.select("lad", "sp_date", "val"), table_path)

    return _run(totals, publish, checkpoint, once)


def deaths_by_area_week_stream(spark: SparkSession, source_dir: str, crosswalk_path: str,
                               table_path: str, checkpoint: str, cause: str = S.COVID,
                               file_glob: str | None = None, once: bool = True,
                               max_files_per_batch: int | None = None,
                               broadcast_crosswalk: bool = False, csv_columns: list[str] | None = None):
    """Keep deaths of one cause per area and week label in ``table_path`` as files arrive.

    The stream keeps sums per district and week label; each micro-batch joins
    those district totals to the crosswalk stored at ``crosswalk_path``
    (columns ``lad``, ``area``) and rewrites the per-area table, columns
    ``area, week, val``.  A late row for an old week updates that week.
    ``broadcast_crosswalk`` ships the crosswalk to every task; set it only
    when its size has been checked.
    """
    raw = read_feed_stream(spark, source_dir, S.DEATHS_COLUMNS, file_glob, max_files_per_batch, csv_columns)
    deaths = ingest.clean_weekly_deaths(raw).where(F.col("cause_of_death") == cause)
    totals = deaths.groupBy("admin_geography", "week").agg(F.sum("v4_0").alias("val"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        xw = batch.sparkSession.read.parquet(crosswalk_path)
        if broadcast_crosswalk:
            xw = F.broadcast(xw)
        joined = batch.join(xw, batch["admin_geography"] == xw["lad"], "inner")
        per_area = joined.groupBy("area", "week").agg(F.sum("val").alias("val"))
        write_table(per_area, table_path)

    return _run(totals, publish, checkpoint, once)
