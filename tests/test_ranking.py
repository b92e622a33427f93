"""Running totals give the same answer whether a group is split into key ranges or not."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from loanlens.operators.ranking import positions, running_totals


def test_split_and_plain_paths_agree(spark):
    rnd = random.Random(1)
    rows = [("hot" if i % 10 else f"cold{i % 7}", rnd.randint(0, 500), rnd.randint(0, 3)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, k long, v long").withColumn("u", F.monotonically_increasing_id())
    df = df.repartition(7)
    plain = running_totals(df, ["g"], "k", ["v"], tiebreak=["u"], split_rows=10**9, totals_prefix="all_")
    split = running_totals(df, ["g"], "k", ["v"], tiebreak=["u"], split_rows=100, buckets=16, totals_prefix="all_")
    cols = ["g", "u", "cum_v", "all_v"]
    assert sorted(plain.select(*cols).collect()) == sorted(split.select(*cols).collect())
    w = Window.partitionBy("g").orderBy("k", "u").rowsBetween(Window.unboundedPreceding, 0)
    brute = df.select("g", "u", F.sum("v").over(w).alias("cum_v"))
    assert sorted(brute.collect()) == sorted(split.select("g", "u", "cum_v").collect())


def test_descending_positions_with_null_group(spark):
    rows = [(None, 5), (None, 7), ("a", 1), ("a", 3), ("a", 2)]
    df = spark.createDataFrame(rows, "g string, k long")
    for split_rows in (10**9, 1):
        got = sorted((r["g"] or "", r["k"], r["position"]) for r in positions(df, ["g"], "k", descending=True, split_rows=split_rows, buckets=4).collect())
        assert got == [("", 5, 2), ("", 7, 1), ("a", 1, 3), ("a", 2, 2), ("a", 3, 1)]
