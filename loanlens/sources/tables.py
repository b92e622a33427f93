"""Readers for the customer, batch, score and branch tables of a data folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from loanlens import presets


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def train_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, presets.TRAIN_TABLE)


def oot_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, presets.OOT_TABLE)


def batch_lines_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, presets.BATCH_LINES_TABLE)


def scores_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, presets.SCORES_TABLE)


def branch_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, presets.BRANCH_TABLE)


def arrivals_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, presets.ARRIVALS_TABLE)


def folder_tag(folder: str) -> str:
    """Short stable tag of a data folder, to keep outputs of different inputs apart."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
