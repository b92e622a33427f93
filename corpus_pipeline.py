"""Prepare a training corpus from ``documents``: filter, de-duplicate, decontaminate, mix.

Each stage takes the documents that the one before kept and returns a DataFrame, which is
written as Parquet and read again for the next.  All but the last return documents; the
last returns the mix: each chosen document with the number of its copies.

The first stage numbers the rows in the column ``ROW``, which the last one removes.  Rows
are told apart by it, since ids can be missing or repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import jobs
from loanlens.llm.benchmark_leaks import benchmark_leaks
from loanlens.llm.exact_duplicates import exact_duplicates
from loanlens.llm.near_duplicates import near_duplicates
from loanlens.llm.quality_gam import quality_score
from loanlens.llm.source_mix import mix_sources
from loanlens.session import cut_lineage, job_dir
from loanlens.sources.tables import read_table

BROADCAST_IDS = 1_000_000
ROW = "__row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row; unless an earlier stage has given them, they are written once so that they hold."""
    return docs if ROW in docs.columns else cut_lineage(docs.withColumn(ROW, F.monotonically_increasing_id()))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose ``ROW`` isn't in ``dropped``; up to a million numbers (8 MB) go to the documents, more are joined by a shuffle."""
    rows = cut_lineage(dropped.select(ROW).distinct())
    return docs.join(F.broadcast(rows) if rows.count() <= BROADCAST_IDS else rows, ROW, "left_anti").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents whose quality score is below the limit."""
    model = jobs.trained_quality_model(spark, docs, folder)
    good = docs.where(quality_score(spark, model, F.col("text")) >= jobs.MIN_QUALITY)
    return good.withColumn(ROW, F.monotonically_increasing_id())


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text, the one with the largest id."""
    docs = numbered(docs)
    found = exact_duplicates(docs.select(F.struct("doc_id", ROW).alias("key"), "text"), id_column="key")
    return without(docs, found.where("not kept").select(f"doc_id.{ROW}"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    docs = numbered(docs)
    return without(docs, near_duplicates(docs, id_column=ROW).where("not kept").withColumnRenamed("doc_id", ROW))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that contain benchmark items."""
    docs = numbered(docs)
    return without(docs, benchmark_leaks(docs, read_table(spark, folder, "benchmark"), id_column=ROW).withColumnRenamed("doc_id", ROW))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Choose documents, some of them several times, so that sources meet their weights; longer ones are likelier.

    Adds ``copies`` and ``taken_words``, which replace columns of these names.
    """
    docs = numbered(docs)
    mix = mix_sources(docs, id_column=ROW, preference=jobs.length_preference(F.col("text"))).where("copies > 0")
    mix = mix.select(F.col("doc_id").alias(ROW), "copies", F.col("taken").alias("taken_words"))
    return docs.drop("copies", "taken_words").join(mix, ROW).drop(ROW)


STAGES = [
    ("quality", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; stage outputs go to the shared job folder."""
    docs = read_table(spark, folder, "documents")
    base = job_dir(spark, "corpus", uuid.uuid4().hex)
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{place}")
        docs = spark.read.parquet(f"{base}/{place}")
    return docs
