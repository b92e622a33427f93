"""The fused diagnostics job reports the same values as the standalone reports."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from loanlens.operators import profiling as pf
from loanlens.plans import customer_reports as cr


def test_fused_reports_equal_standalone(spark, odd):
    got = {(r["report"], r["row_no"]): json.loads(r["values"]) for r in cr.diagnostics(spark, odd).collect()}
    df = spark.read.parquet(f"{odd}/customer_pl_train.parquet")
    singles = {
        "filter_retention": pf.filter_retention(df),
        "missing_values": pf.missing_profile(df),
        "numeric_summary": pf.numeric_summary(df),
        "vintage_ranges": cr.tenure_ranges(spark, odd),
        "high_foir": cr.high_foir_response(spark, odd),
    }
    for name, rep in singles.items():
        assert got[(name, 1)] == rep.collect()[0].asDict(), name
    labels = pf.target_distribution(df).orderBy(F.col("Response").asc_nulls_first()).collect()
    assert [got[("target_distribution", i + 1)] for i in range(len(labels))] == [r.asDict() for r in labels]
    assert len({k[0] for k in got}) == 7
