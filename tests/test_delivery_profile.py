"""The running profile of delivered files, in one go and file by file."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from loanlens.plans.delivery_profile import extend_profile, profile_deliveries

SCHEMA = "file_name string, line_no long, DUMMY_ID long, AGE long, FOIR double, SEGMENT string"


def test_files_added_one_by_one_equal_one_profile(spark):
    # Made-up deliveries: repeated rows, both zeros, a column that one file lacks.
    rows = [
        ("b", 2, 1, 30, 0.0, "x"), ("b", 3, 1, 30, -0.0, "X"), ("b", 4, 1, 30, None, "x"),
        ("a", 2, 5, None, 2.5, "x"), ("a", 3, 6, None, 1.5, None), ("c", 2, 7, 20, 2.5, "y"),
    ]
    table = spark.createDataFrame(rows, SCHEMA)
    arrivals = spark.createDataFrame([("b", 1), ("a", 2), ("c", 2), ("empty", 0)], "file_name string, first_at long")
    base = tempfile.mkdtemp(prefix="profile-")
    whole = sorted(map(tuple, extend_profile(table, arrivals, f"{base}/whole").collect()))
    for name in ("b", "a", "c"):
        grown = extend_profile(table.where(F.col("file_name") == name), arrivals, f"{base}/grown")
    assert sorted(map(tuple, grown.collect())) == whole
    assert ("c", 3, "FOIR", 6, 1, 3, 0.0, 2.5, 1.3) in whole and ("b", 1, "SEGMENT", 3, 0, 2, None, None, None) in whole
    again = extend_profile(table, arrivals, f"{base}/grown")
    assert sorted(map(tuple, again.collect())) == whole
