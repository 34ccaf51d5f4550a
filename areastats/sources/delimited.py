"""Delimited text in and out: CSV feeds, CSV exports and tab-separated matrices.

Reads keep every column as text so that comma-grouped numbers and blanks
survive to the cleaning step (a typed CSV read would silently null
'1,098,570').  Writes go through Spark's CSV writer, so they run on the
executors; single named files are produced by writing one part file into a
staging folder and renaming it into place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


# Read as the null token so that only an unquoted empty field is null: a quoted
# empty field ("") then reads as ''.  The character never occurs in the feeds.
NULL_TOKEN = "\u0000"

# Spark's CSV writer cuts outer spaces off every field unless told otherwise.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def text_schema(names: list[str]) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


def load_csv_by_position(spark: SparkSession, path: str, names: list[str],
                         header: bool = True) -> DataFrame:
    """Comma-separated text read by column position into the given names, all text.

    A header line, when present, is skipped and its names ignored; columns
    beyond ``names`` are dropped.  An empty field reads as null and a quoted
    empty field as ''.
    """
    return spark.read.csv(path, schema=text_schema(names), header=header, quote='"', escape='"',
                          nullValue=NULL_TOKEN, emptyValue="", mode="PERMISSIVE")


# Whether fields may hold line breaks.  If not, set this to false, and several tasks read one file.
LINE_BREAKS_CONF = "areastats.csv.lineBreaks"


def load_csv_with_header(spark: SparkSession, path: str, line_breaks: bool | None = None) -> DataFrame:
    """Comma-separated text with column names from its header line, every column text.

    An empty field reads as ''.  Where fields may hold ``line_breaks`` (by default as the session's
    ``areastats.csv.lineBreaks`` says, or true), one task reads a whole file: keep a large feed in
    several files then, each with the header line.
    """
    if line_breaks is None:
        line_breaks = spark.conf.get(LINE_BREAKS_CONF, "true") == "true"
    df = spark.read.csv(path, header=True, inferSchema=False, escape='"', multiLine=line_breaks)
    return df.fillna("")


# A field that ends on its line: in quotes, with those inside doubled, or plain.
WHOLE_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def load_large_csv(spark: SparkSession, path: str) -> DataFrame:
    """The rows of ``load_csv_with_header``, where several tasks read a large file unless a field holds a line break.

    Large files are first looked through line by line, in several tasks as well: if each line has as many
    whole fields as the header line, rows end where lines do.  Where ``areastats.csv.lineBreaks`` is set,
    it is believed instead.
    """
    whole = load_csv_with_header(spark, path)
    if spark.conf.get(LINE_BREAKS_CONF, None) or len(whole.columns) < 2:
        return whole
    split = load_csv_with_header(spark, path, line_breaks=False)
    if split.rdd.getNumPartitions() <= whole.rdd.getNumPartitions():
        return whole
    row = rf"\A(?:{WHOLE_FIELD}(?:,{WHOLE_FIELD}){{{len(whole.columns) - 1}}})?\z"
    return whole if spark.read.text(path).where(~F.col("value").rlike(row)).count() else split


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Comma-separated part files with a header; quoted where a field holds a comma or quote.

    A null is written as an empty field and '' as a quoted empty field, so a
    read with ``read_csv_export`` tells them apart.
    """
    df.write.mode("overwrite").csv(path, header=header, quote='"', escape='"',
                                   nullValue=None, emptyValue='""', **KEEP_SPACES)


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back ``write_csv`` output: '' stays '', an empty field is null."""
    return spark.read.csv(path, schema=schema, header=True, quote='"', escape='"',
                          nullValue=NULL_TOKEN, emptyValue="")


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm, conf


def write_single_tsv(df: DataFrame, path: str, sort_by: str | None = None) -> None:
    """Write ``df`` as one tab-separated file at ``path`` with a header line.

    Nulls are written as ``missing`` and empty text as an empty field.  The
    frame is small (one row per date or area), so it is gathered into one
    partition, sorted, written to a staging folder made for this call and
    renamed over ``path``; a rerun replaces the file whole, and a stopped run
    leaves the previous file untouched.
    """
    spark = df.sparkSession
    one = df.repartition(1)
    if sort_by:
        one = one.sortWithinPartitions(sort_by)
    staging = f"{path}.staging-{uuid.uuid4().hex}"
    one.write.csv(staging, sep="\t", header=True, nullValue="missing", emptyValue="",
                  quote='"', escapeQuotes=False, quoteAll=False, dateFormat="yyyy-MM-dd", **KEEP_SPACES)
    _publish(spark, staging, path)


def write_matrix_tsv(cells: DataFrame, areas: DataFrame, dates: DataFrame, date: str, path: str) -> None:
    """Write a long matrix (``area``, ``date``, ``val``) as one tab-separated file at ``path``.

    The header names ``date_area`` and the ``areas`` ascending; a line per row of ``dates`` follows,
    ascending.  Each line is put together from its own sorted cells, so there may be any number of
    areas.  Null cells are written as ``missing``.  The file replaces an earlier one whole."""
    quoted = lambda c: F.when(c.rlike(r"[\t\r\n]"), F.concat(F.lit('"'), c, F.lit('"'))).otherwise(c)
    line = lambda first, rest: F.concat_ws("\t", F.array(first), rest)
    header = areas.agg(line(F.lit("date_area"), F.transform(F.array_sort(F.collect_set("area")), quoted)).alias("line"))
    values = F.transform(F.array_sort(F.collect_list(F.struct("area", "val"))),
                         lambda cell: F.coalesce(cell["val"].cast("string"), F.lit("missing")))
    filled = cells.groupBy(date).agg(values.alias("cells"))
    lines = dates.select(date).distinct().join(filled, date, "left").select(
        F.col(date).cast("string").alias("at"), line(F.col(date).cast("string"), F.coalesce("cells", F.array().cast("array<string>"))).alias("line"))
    staging = f"{path}.staging-{uuid.uuid4().hex}"
    every = header.select(F.lit("").alias("at"), "line").union(lines)
    every.repartition(1).sortWithinPartitions("at").select("line").write.text(staging)
    _publish(cells.sparkSession, staging, path)


def _publish(spark: SparkSession, staging: str, path: str) -> None:
    """Move the one part file of a staging folder that this run made over ``path``."""
    fs, hstaging, jvm, conf = _fs_and_path(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(hstaging) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    _replace_file(spark, parts[0], path)
    fs.delete(hstaging, True)


def _replace_file(spark: SparkSession, source, path: str) -> None:
    """Rename the file ``source`` over ``path`` in one step."""
    _, target, jvm, conf = _fs_and_path(spark, path)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(source, target, options)


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text file; readers find the whole old text or the whole new one."""
    fs, staging, _, _ = _fs_and_path(spark, f"{path}.staging-{uuid.uuid4().hex}")
    out = fs.create(staging)
    out.write(bytearray(text.encode()))
    out.close()
    _replace_file(spark, staging, path)


def read_note(spark: SparkSession, path: str) -> str | None:
    """The text that ``write_note`` left at ``path``, or None."""
    fs, hpath, jvm, _ = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    file = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8")
    finally:
        file.close()


def file_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath, _, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def files_state(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Last change, files and bytes of a file or folder: differs once files came, went or changed."""
    fs, hpath, _, _ = _fs_and_path(spark, path)
    about = fs.getContentSummary(hpath)
    return fs.getFileStatus(hpath).getModificationTime(), about.getFileCount(), about.getLength()


__all__ = [
    "KEEP_SPACES",
    "file_exists",
    "files_state",
    "is_folder",
    "load_csv_by_position",
    "load_csv_with_header",
    "load_large_csv",
    "read_csv_export",
    "read_note",
    "text_schema",
    "write_csv",
    "write_matrix_tsv",
    "write_note",
    "write_single_tsv",
]
