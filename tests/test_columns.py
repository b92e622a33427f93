"""Derived columns, name shortening, coercion, alignment, correlation pruning and splits."""

from __future__ import annotations

import math

import pytest

from loanlens.functions.bands import add_derived_columns
from loanlens.functions.numeric import parse_decimal, round_half_away
from loanlens.operators.columns import align_to, log_columns, shorten_columns
from loanlens.operators.correlation import correlation_pairs, correlation_prune


def test_derived_column_cases(spark):
    rows = [(None, 100.0, None), (0.0, 100.0, 0), (-5.0, 100.0, 179), (30000.0, 10000.0, 180),
            (60000.0, None, 720), (60000.5, 0.0, 721), (120000.0, 30000.0, 365), (120001.0, 0.0, 365)]
    df = spark.createDataFrame(rows, "FINAL_SALARY double, TOTAL_EMI_AMT double, VINTAGE_DAYS long")
    got = [tuple(r)[3:] for r in add_derived_columns(df).collect()]
    assert got == [(-1.0, 0, "HIGH", "MATURE"), (-1.0, 1, "LOW", "NEW"), (-1.0, 1, "LOW", "NEW"),
                   (0.3333, 0, "MID", "ESTABLISHED"), (None, 0, "MID", "ESTABLISHED"), (0.0, 0, "HIGH", "MATURE"),
                   (0.25, 0, "UPPER", "ESTABLISHED"), (0.0, 0, "HIGH", "ESTABLISHED")]
    again = add_derived_columns(add_derived_columns(df))
    assert again.columns == add_derived_columns(df).columns


def test_rounding_halves_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.125,), (None,)], "x double")
    assert [r[0] for r in df.select(round_half_away("x", 0)).collect()] == [3.0, -3.0, 0.0, None]


def test_parse_decimal(spark):
    # Made-up bureau score texts, including junk.
    vals = [" 745", "745.0", "-1", "NA", "n/a", "", None, "1e3", "NaN", "1d", "+.5"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    assert [r[0] for r in df.select(parse_decimal("s")).collect()] == [745.0, 745.0, -1.0, None, None, None, None, 1000.0, None, None, 0.5]


def test_shortening_collision_raises(spark):
    a, b = "X" * 30 + "_ONE", "x" * 30 + "_TWO"
    df = spark.createDataFrame([(1, 2)], f"{a} long, {b} long")
    with pytest.raises(ValueError):
        shorten_columns(df)


def test_alignment_fills_absent_and_never_invents_label(spark):
    train = spark.createDataFrame([], "ID long, Response long, AMT double, TAG string")
    batch = spark.createDataFrame([(1, 5.0, "x")], "id long, amt double, extra string")
    out = align_to(batch, train.schema, keep_absent_label="Response")
    assert out.columns == ["ID", "AMT", "TAG"]
    assert tuple(out.collect()[0]) == (1, 5.0, None)


def test_log_columns_zero_for_missing_and_negative(spark):
    df = spark.createDataFrame([(1, None), (2, -4.0), (3, math.e - 1)], "id long, INVEST_AMT double")
    got = [r[1] for r in log_columns(df, ["INVEST_AMT"]).collect()]
    assert got[0] == 0.0 and got[1] == 0.0 and got[2] == pytest.approx(1.0)


def test_pruning_is_not_greedy(spark):
    rows = [(float(i), float(i) + 0.01 * (i % 3), float(i) + 0.02 * (i % 5) + (5.0 if i % 2 else 0.0)) for i in range(60)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    pairs = correlation_pairs(df, ["a", "b", "c"])
    r = {(p["col_a"], p["col_b"]): p["r"] for p in pairs.collect()}
    assert r[("a", "b")] > 0.95 and r[("b", "c")] > 0.95
    dropped = {p["column_name"] for p in correlation_prune(pairs, 0.95).collect()}
    assert dropped == {"b", "c"} if r[("a", "c")] > 0.95 or r[("b", "c")] > 0.95 else dropped == {"b"}


def test_constant_column_has_null_correlation(spark):
    df = spark.createDataFrame([(float(i), 7.0, None if i % 2 else float(i)) for i in range(10)], "a double, k double, s double")
    r = {(p["col_a"], p["col_b"]): (p["n"], p["r"]) for p in correlation_pairs(df, ["a", "k", "s"]).collect()}
    assert r[("a", "k")] == (10, None)
    assert r[("a", "s")][0] == 5 and r[("a", "s")][1] == pytest.approx(1.0)
