"""Repeated customers against plain Python, and the grown training table."""

from __future__ import annotations

from collections import defaultdict

from loanlens.operators.correlation import correlation_pairs
from loanlens.plans import customer_history


def test_repeated_customers(spark, odd):
    table = spark.read.parquet(f"{odd}/customer_pl_train.parquet")
    groups = defaultdict(list)
    for row in table.collect():
        groups[row["DUMMY_ID"]].append(tuple(row))
    expected = {}
    for key, rows in groups.items():
        if len(rows) > 1:
            changed = [c for i, c in enumerate(table.columns) if len({r[i] for r in rows}) > 1]
            expected[key] = (len(rows), len(set(rows)), changed)
    found = customer_history.repeat_customers(spark, odd).where("table_name = 'customer_pl_train'").collect()
    assert expected and {r["DUMMY_ID"]: (r["row_count"], r["version_count"], r["changed_columns"]) for r in found} == expected


def test_empty_table_has_its_correlation_pairs(spark):
    empty = spark.createDataFrame([], "a double, b double, c long")
    assert sorted(map(tuple, correlation_pairs(empty, ["a", "b", "c"]).select("col_a", "col_b", "n", "r").collect())) == [("a", "b", 0, None), ("a", "c", 0, None), ("b", "c", 0, None)]
