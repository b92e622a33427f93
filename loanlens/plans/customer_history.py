"""Customers over time: repeats within an extract, and growth of the training table by labelled deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import presets
from loanlens.plans.batch_scoring import parse_batches
from loanlens.session import job_dir
from loanlens.sources import csv_lines
from loanlens.sources.tables import folder_tag, oot_table, train_table

ID, LABEL = presets.ID_COL, presets.LABEL_COL


def repeated_keys(df: DataFrame, key: str = ID) -> DataFrame:
    """Keys with several rows: ``row_count``, ``version_count`` and ``changed_columns``.

    Equal rows collapse before the shuffle, so a key with very many copies stays small.
    A column has changed if its least and greatest value differ, or if only some rows lack it.
    """
    columns = [c for c in df.columns if c != key]
    repeated = df.groupBy(key).count().where("count > 1").select(key)
    versions = df.join(repeated, key, "left_semi").groupBy(*df.columns).agg(F.count("*").alias("__copies"))
    limits = [f(F.col(f"`{c}`")).alias(f"__{name}{i}") for i, c in enumerate(columns) for name, f in (("lo", F.min), ("hi", F.max), ("n", F.count))]
    groups = versions.groupBy(key).agg(F.sum("__copies").alias("row_count"), F.count("*").alias("version_count"), *limits)
    changed = [
        F.when((F.col(f"__lo{i}") != F.col(f"__hi{i}")) | ((F.col(f"__n{i}") > 0) & (F.col(f"__n{i}") < F.col("version_count"))), F.lit(c))
        for i, c in enumerate(columns)
    ]
    return groups.select(key, "row_count", "version_count", F.array_compact(F.array(*changed)).alias("changed_columns"))


def repeat_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with several rows in the training or the out-of-time extract, each judged apart."""
    tables = {presets.TRAIN_TABLE: train_table(spark, folder), presets.OOT_TABLE: oot_table(spark, folder)}
    train, oot = (repeated_keys(df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items())
    return train.unionByName(oot)


def append_labelled_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the training table grown by the labelled customers of delivered files.

    Delivered rows carry their file and line, training rows null.  The table is built
    anew from both inputs, so a rerun adds no line twice and the extract stays as it is.
    """
    train = train_table(spark, folder)
    rows = csv_lines.valid_rows(parse_batches(spark, folder)).where(F.col(LABEL).isNotNull())
    path = f"{job_dir(spark, 'grown', folder_tag(folder))}/{presets.TRAIN_TABLE}"
    grown = rows.unionByName(train, allowMissingColumns=True).select("file_name", "line_no", *train.columns)
    grown.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
