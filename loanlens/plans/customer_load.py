"""Load the customer extracts into named tables, replacing any earlier load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import presets
from loanlens.operators.profiling import describe_columns
from loanlens.session import job_dir
from loanlens.sources.csv_files import read_customer_csv
from loanlens.sources.sinks import replace_table, replace_tables
from loanlens.sources.tables import folder_tag, oot_table, train_table


def table_summary(df: DataFrame, name: str) -> DataFrame:
    """One row: table name, rows, columns and null cells over all columns, in one pass."""
    nulls = sum((F.count_if(F.col(f"`{c}`").isNull()) for c in df.columns), F.lit(0))
    return df.agg(F.count(F.lit(1)).alias("row_count"), nulls.cast("long").alias("null_cells")).select(
        F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count"),
        "null_cells",
    )


def load_customer_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store the train and OOT extracts as named tables exactly as delivered and report them.

    Each table's files are overwritten in full, so a rerun replaces the earlier
    load and rows never double.  The report is computed from the stored tables.
    """
    base = job_dir(spark, "tables", folder_tag(folder))
    out = None
    for name, df in ((presets.TRAIN_TABLE, train_table(spark, folder)), (presets.OOT_TABLE, oot_table(spark, folder))):
        stored = replace_table(spark, df, name, f"{base}/{name}")
        s = table_summary(stored, name)
        out = s if out is None else out.unionByName(s)
    return out


def import_customer_files(spark: SparkSession, files: dict[str, str], base: str) -> DataFrame:
    """Load plain CSV files (table name: path) into named tables stored under ``base``.

    Each column's type follows from all its values.  No table changes before every file has
    been read and written, so a load that fails halfway leaves the earlier tables as they
    were.  One row per table and column: its type, rows, missing fields and distinct values.
    """
    loads = {name: (read_customer_csv(spark, path), f"{base}/{name}") for name, path in files.items()}
    stored = replace_tables(spark, loads)
    found = [describe_columns(df).select(F.lit(name).alias("table_name"), "*") for name, df in stored.items()]
    return reduce(DataFrame.unionByName, found)
