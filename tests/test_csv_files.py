"""Delivered CSV files: a written table reads back with the same values and types."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import types as T

from loanlens.operators.profiling import complete_cases, head_sample
from loanlens.plans.customer_load import import_customer_files
from loanlens.sources.csv_files import read_customer_csv


def test_complete_cases_and_head_sample(spark):
    df = spark.createDataFrame([(3, 1.0), (1, None), (2, 2.0), (5, 3.0)], "k long, v double")
    assert sorted(tuple(r) for r in complete_cases(df, ["k", "v"]).collect()) == [(2, 2.0), (3, 1.0), (5, 3.0)]
    assert [r["k"] for r in head_sample(df, 2, ["k"]).collect()] == [1, 2]


def test_types_follow_from_all_fields(spark):
    # Made-up fields with line breaks, padding, quotes and numbers beyond 64 bits.
    text = 'a,b,c,d,e,f\n 1,745.0,"two\r\nlines",99999999999999999999,NA,NULL\n2, 745,"say ""hi"", é",1,null,\n2,NA, NA,2,,x\n'
    path = Path(tempfile.mkdtemp(prefix="csv-")) / "part.csv"
    path.write_bytes(text.encode())
    got = read_customer_csv(spark, str(path))
    assert [f.dataType.simpleString() for f in got.schema.fields] == ["bigint", "double", "string", "double", "string", "string"]
    assert [tuple(r) for r in got.collect()] == [
        (1, 745.0, "two\r\nlines", 1e20, None, None), (2, 745.0, 'say "hi", é', 1.0, None, None), (2, None, " NA", 2.0, None, "x"),
    ]


def test_failed_import_leaves_earlier_tables(spark):
    base = tempfile.mkdtemp(prefix="import-")
    for name, text in (("one", "k,v\n1,a\n1,a\n"), ("two", "k\n5\n"), ("new", "k,v\n9,b\n")):
        Path(f"{base}/{name}.csv").write_text(text)
    files = {"import_one": f"{base}/one.csv", "import_two": f"{base}/two.csv"}
    got = sorted(map(tuple, import_customer_files(spark, files, base).collect()))
    assert got == [("import_one", 1, "k", "long", 2, 0, 1), ("import_one", 2, "v", "string", 2, 0, 1), ("import_two", 1, "k", "long", 1, 0, 1)]
    with pytest.raises(Exception, match="absent"):
        import_customer_files(spark, {"import_one": f"{base}/new.csv", "import_two": f"{base}/absent.csv"}, base)
    assert spark.table("import_one").count() == 2 and spark.table("import_two").first()["k"] == 5
    for name in files:
        spark.sql(f"DROP TABLE {name}")
