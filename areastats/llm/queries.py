"""The corpus operators with production settings, each over the whole `documents` table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.llm.contamination import find_contamination
from areastats.llm.language_id import held_out, identify_languages, train_language_model
from areastats.llm.language_model import score_texts
from areastats.llm.license_scan import scan_licenses
from areastats.llm.mixing import OTHERS, mix_sources, text_form
from areastats.llm.near_duplicates import near_duplicates
from areastats.llm.packing import pack_documents
from areastats.llm.quality_rules import quality_rules
from areastats.llm.scratch import new_folder
from areastats.llm.token_files import read_token_files, write_token_files
from areastats.llm.tokens import default_tokenizer

# Target shares of the training mixture: text form first, then language; sources share alike.
# Every form keeps the share it has, so that none is repeated for being rare.
FORM_WEIGHTS = {OTHERS: 1}
# All other languages together, and texts without one, have a share of their own.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2, OTHERS: 0.1}


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(_documents(spark, data_dir))


def mixture(docs: DataFrame, mix_column: str = "mix") -> DataFrame:
    """How often each document goes into the training mixture, in the struct column `mix_column`."""
    levels = {"form": text_form(F.col("text")), "lang": F.col("lang"), "source": F.col("source")}
    return mix_sources(docs, levels, [FORM_WEIGHTS, LANGUAGE_WEIGHTS, {}], mix_column=mix_column)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of every document in a mixture with set shares of text forms and languages."""
    return mixture(_documents(spark, data_dir)).select("doc_id", "mix.*")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of 2,048 tokens."""
    return pack_documents(_documents(spark, data_dir), default_tokenizer())


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of all documents."""
    return scan_licenses(_documents(spark, data_dir))


def token_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to shard files and read every record back by its key."""
    folder = new_folder(spark, "token-files")
    return read_token_files(write_token_files(_documents(spark, data_dir), folder, default_tokenizer()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts on all documents, with their source as the host."""
    return quality_rules(_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = _documents(spark, data_dir).select("doc_id", "text", "lang", held_out(F.col("doc_id"), 4, 2).alias("held_out"))
    model = train_language_model(docs.where("not held_out"))
    return docs.withColumn("found", identify_languages(docs, model)).select("doc_id", "held_out", "found.lang_pred", "found.score")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model learnt from six sevenths of them."""
    docs = _documents(spark, data_dir).select("doc_id", "text", held_out(F.col("doc_id"), 7, 2).alias("held_out"))
    return score_texts(docs, "held_out")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with their words that also stand in test questions and answers, and the items these come from."""
    marked = find_contamination(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    found = F.col("contamination")
    return marked.select(
        "doc_id", found["n_words"].alias("n_words"), found["n_hit"].alias("n_hit"), F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"), (found["n_hit"] > 0).alias("contaminated"))
