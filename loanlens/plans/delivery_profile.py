"""A running profile of the delivered batch files, extended without reading earlier files again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import presets
from loanlens.plans.batch_scoring import parse_batches
from loanlens.session import cut_lineage, job_dir, path_kind
from loanlens.sources import csv_lines
from loanlens.sources.tables import batch_lines_table, folder_tag

NOT_PROFILED = ("file_name", "line_no", presets.ID_COL)
REPORT = ["file_name", "delivery", "column_name", "row_count", "null_count", "distinct_count", "min_value", "max_value", "mean_value"]


def _file_sums(rows: DataFrame, columns: list[T.StructField]) -> DataFrame:
    """Per file and column: rows, present values, and least, greatest and summed number."""
    sums, facts = [F.count(F.lit(1)).alias("row_count")], []
    for i, f in enumerate(columns):
        value = F.col(f"`{f.name}`")
        number = value.cast("double") if isinstance(f.dataType, T.NumericType) else F.lit(None).cast("double")
        sums += [F.count(value).alias(f"n{i}"), F.min(number).alias(f"lo{i}"), F.max(number).alias(f"hi{i}"), F.sum(number).alias(f"s{i}")]
        facts.append(F.struct(
            F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("present"), F.col(f"lo{i}").alias("min_value"),
            F.col(f"hi{i}").alias("max_value"), F.col(f"s{i}").alias("total"),
        ))
    return rows.groupBy("file_name").agg(*sums).select("file_name", "row_count", F.explode(F.array(*facts)).alias("f")).select("file_name", "row_count", "f.*")


def _first_seen(rows: DataFrame, columns: list[T.StructField]) -> DataFrame:
    """Every distinct value of every column with the first delivery that holds it."""
    # Adding zero makes both zeros one value.
    texts = [(F.col(f"`{f.name}`") + 0.0 if isinstance(f.dataType, T.FractionalType) else F.col(f"`{f.name}`")).cast("string") for f in columns]
    pairs = F.array(*(F.struct(F.lit(f.name).alias("column_name"), t.alias("value")) for f, t in zip(columns, texts, strict=True)))
    values = rows.select("delivery", F.explode(pairs).alias("p")).select("delivery", "p.*").where("value is not null")
    return values.groupBy("column_name", "value").agg(F.min("delivery").alias("delivery"))


def extend_profile(rows: DataFrame, arrivals: DataFrame, path: str) -> DataFrame:
    """Add the files of ``rows`` to the profile stored under ``path`` and return the whole profile.

    ``arrivals`` gives each file's ``first_at``; new files follow the stored ones in that order,
    then by name.  The profile has one row per file and column, over the rows of that file and
    all before it.  Stored are the sums after every file and each distinct value once, so
    the lines of earlier files aren't needed.  A stored file is not counted again.  Each
    call writes one numbered step; one that was cut off is written anew by the next call.
    """
    spark, step = rows.sparkSession, 0
    while path_kind(spark, f"{path}/profile/step={step}/_SUCCESS"):
        step += 1
    columns = [f for f in rows.schema.fields if f.name not in NOT_PROFILED]
    done = 0
    if step:
        stored = spark.read.parquet(f"{path}/profile").where(F.col("step") < step)
        rows = rows.join(stored.select("file_name").distinct(), "file_name", "left_anti")
        done = stored.agg(F.max("delivery")).first()[0] or 0
    # One row per file.
    order = Window.orderBy("first_at", "file_name")
    new = rows.select("file_name").distinct().join(arrivals, "file_name")
    new = cut_lineage(new.select("file_name", (F.row_number().over(order) + F.lit(done)).cast("long").alias("delivery")))
    seen = _first_seen(rows.join(new, "file_name"), columns)
    if step:
        known = spark.read.parquet(f"{path}/values").where(F.col("step") < step)
        seen = seen.join(known, ["column_name", "value"], "left_anti")
    seen.write.mode("overwrite").parquet(f"{path}/values/step={step}")
    fresh = spark.read.schema(seen.schema).parquet(f"{path}/values/step={step}").groupBy("column_name", "delivery").agg(F.count(F.lit(1)).alias("distinct_count"))
    parts = _file_sums(rows, columns).join(new, "file_name").join(fresh, ["column_name", "delivery"], "left").fillna(0, ["distinct_count"])
    if step:
        parts = parts.unionByName(stored.where(F.col("delivery") == done).select(parts.columns))
    so_far = Window.partitionBy("column_name").orderBy("delivery").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = [F.sum(c).over(so_far).alias(c) for c in ("row_count", "present", "distinct_count", "total")]
    running = parts.select("file_name", "delivery", "column_name", *sums, F.min("min_value").over(so_far).alias("min_value"), F.max("max_value").over(so_far).alias("max_value"))
    running.where(F.col("delivery") > done).write.mode("overwrite").parquet(f"{path}/profile/step={step}")
    whole = spark.read.parquet(f"{path}/profile")
    missing, mean = F.col("row_count") - F.col("present"), F.try_divide("total", "present")
    return whole.withColumn("null_count", missing).withColumn("mean_value", mean).select(REPORT)


def first_arrivals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_name").agg(F.min("received_at").alias("first_at"))


def profile_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column over the files delivered so far, after each file.

    Each run profiles the whole table anew in a folder of its own, so lines that came late
    are counted where they belong; :func:`extend_profile` adds later files to it.
    """
    rows = csv_lines.valid_rows(parse_batches(spark, folder))
    path = job_dir(spark, "delivery_profiles", folder_tag(folder), uuid.uuid4().hex)
    return extend_profile(rows, first_arrivals(batch_lines_table(spark, folder)), path)
