"""From raw documents to packed training sequences, stage by stage.

Every stage works on all that the stage before it kept. Its result is written as Parquet in the shared
folder and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.llm.language_id import UNKNOWN, identify_languages, least_score, train_language_model
from areastats.llm.near_duplicates import near_duplicates
from areastats.llm.packing import pack_documents
from areastats.llm.quality_rules import keep_good_documents
from areastats.llm.queries import mixture
from areastats.llm.scratch import rest, stored
from areastats.llm.tokens import default_tokenizer
from areastats.llm.worker_memory import bound_batches


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the rules for texts, or others by more than their source's record allows."""
    return keep_good_documents(docs)


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that can be told, and name the language of those that lack it."""
    bound_batches(spark)
    own = rest(docs.columns, ["language"])
    found = docs.withColumn(own, identify_languages(docs, train_language_model(docs)))
    told = found.where((F.col(own)["lang_pred"] != UNKNOWN) & (F.col(own)["score"] >= least_score(docs)))
    return told.withColumn("lang", F.coalesce("lang", F.col(own)["lang_pred"])).drop(own)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, linked by four fifths of their shingles."""
    bound_batches(spark)
    # With 25 bands of 4, a pair right at 80 % is missed about twice in a million.
    copies = near_duplicates(docs, percent=80, band_rows=4).where("not kept").select(F.col("doc_id").alias("copy")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy"], "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring text forms, languages and sources to their target weights; a document may come several times."""
    own = rest(docs.columns, ["mix"])
    copies = F.col(own)["copies"]
    return mixture(docs, own).where(copies > 0).withColumn(own, F.explode(F.sequence(F.lit(1), copies))).drop(own)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixture into training sequences."""
    bound_batches(spark)
    return pack_documents(docs, default_tokenizer())


STAGES = [("quality rules", quality), ("language ID", language), ("near duplicates", near_dedup),
          ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
