"""Metrics, gains and deciles on small scored tables built here, including ties."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from loanlens.operators import evaluation as ev
from loanlens.operators.approx import approx_auc, approx_quantile_edges

SCHEMA = "g string, id long, label long, score double"
TIES = [(1, 0.9, 1), (2, 0.8, 1), (3, 0.8, 0), (4, 0.7, 1), (5, 0.5, 1),
        (6, 0.5, 0), (7, 0.4, 0), (8, 0.3, 0), (9, 0.2, 0), (10, 0.1, 0)]


def _df(spark, rows, group="a"):
    return spark.createDataFrame([(group, i, lab, s) for i, s, lab in rows], SCHEMA)


def _one(df):
    return df.collect()[0].asDict()


def test_worked_case_with_ties(spark):
    df = _df(spark, TIES)
    m = _one(ev.evaluate(df, ["g"], label="label", id_col="id"))
    assert m["Accuracy"] == 0.8 and m["Precision"] == 0.6667 and m["Recall"] == 1.0 and m["F1"] == 0.8
    assert m["AUC"] == 0.875
    assert m["Lift_Top10"] == 2.5
    assert m["KS"] == 0.6667
    cells = {(r["actual"], r["predicted"]): r["count"] for r in ev.confusion_counts(df, ["g"], label="label").collect()}
    assert cells == {("Response", "Response"): 4, ("Non-Response", "Response"): 2,
                     ("Response", "Non-Response"): 0, ("Non-Response", "Non-Response"): 4}


def _pair_auc(rows):
    pos = [s for _, s, lab in rows if lab == 1]
    neg = [s for _, s, lab in rows if lab != 1]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("split_rows", [10**9, 3])
def test_auc_matches_pair_counting_on_both_ranking_paths(spark, split_rows):
    rnd = random.Random(7)
    rows = [(i, round(rnd.random(), 2), int(rnd.random() < 0.3)) for i in range(300)]
    got = _one(ev.roc_auc(_df(spark, rows), ["g"], label="label", split_rows=split_rows))
    assert got["auc"] == pytest.approx(_pair_auc(rows), abs=1e-12)


def test_auc_and_ks_are_null_without_both_classes(spark):
    rows = [(i, i / 10, 1) for i in range(5)]
    assert _one(ev.roc_auc(_df(spark, rows), ["g"], label="label"))["auc"] is None
    assert _one(ev.ks_statistic(_df(spark, rows), ["g"], label="label"))["ks"] is None


def test_top_fraction_breaks_ties_by_id_on_both_paths(spark):
    rnd = random.Random(3)
    # One heavy tie (a third of the rows at one score) straddles the top-k cut.
    rows = [(i, 0.7 if i % 3 == 0 else round(rnd.random(), 1), int(rnd.random() < 0.4)) for i in range(1, 301)]
    expect = sorted(rows, key=lambda r: (-r[1], r[0]))[:30]
    for split_rows in (10**9, 5):
        got = ev.top_fraction(_df(spark, rows), ["g"], label="label", id_col="id", split_rows=split_rows)
        got = sorted((r["id"], r["position"]) for r in got.collect())
        assert got == sorted((r[0], i + 1) for i, r in enumerate(expect))


def test_collapsed_deciles(spark):
    rows = [(i, 0.0, 1 if i == 1 else 0) for i in range(1, 9)] + [(9, 0.5, 0), (10, 1.0, 1)]
    d = ev.decile_analysis(_df(spark, rows), ["g"], label="label").orderBy("Decile").collect()
    assert [r["Decile"] for r in d] == [8, 9, 10]
    assert [r["Count"] for r in d] == [1, 1, 8]
    assert [r["Responders"] for r in d] == [1, 0, 1]
    assert [r["Cumulative_Rate"] for r in d] == [0.5, 0.5, 1.0]
    assert [round(r["Lift"], 4) for r in d] == [2.6667, 0.0, 0.3333]


def test_constant_score_has_no_deciles(spark):
    rows = [(i, 0.3, i % 2) for i in range(20)]
    assert ev.score_deciles(_df(spark, rows), ["g"]).count() == 0


def test_deciles_match_pandas_qcut(spark):
    pd = pytest.importorskip("pandas")
    rnd = random.Random(11)
    rows = [(i, round(rnd.random(), 3), 0) for i in range(997)]
    got = {r["id"]: r["Decile"] for r in ev.score_deciles(_df(spark, rows), ["g"], keep=["id"]).collect()}
    s = pd.Series([r[1] for r in rows])
    expect = 11 - (pd.qcut(s, 10, labels=False, duplicates="drop") + 1)
    assert all(got[rows[i][0]] == expect[i] for i in range(len(rows)))


def test_gains_are_monotone_and_end_at_one(spark):
    rnd = random.Random(5)
    rows = [(i, round(rnd.random(), 2), int(rnd.random() < 0.2)) for i in range(200)]
    g = ev.cumulative_gains(_df(spark, rows), ["g"], label="label").orderBy(F.desc("score")).collect()
    shares = [r["cum_responder_share"] for r in g]
    assert shares == sorted(shares) and shares[-1] == pytest.approx(1.0)


def test_approximations_stay_within_bounds(spark):
    rnd = random.Random(9)
    rows = [(i, rnd.random(), int(rnd.random() < 0.25)) for i in range(2000)]
    df = _df(spark, rows)
    exact = _one(ev.roc_auc(df, ["g"], label="label"))["auc"]
    assert abs(_one(approx_auc(df, ["g"], label="label"))["auc"] - exact) <= 0.002
    scores = sorted(s for _, s, _ in rows)
    n = len(scores)
    for r in approx_quantile_edges(df, ["g"]).collect():
        below = sum(1 for s in scores if s < r["edge"])
        at_most = sum(1 for s in scores if s <= r["edge"])
        assert below <= (r["q"] + 0.01) * n and at_most >= (r["q"] - 0.01) * n


def test_deciles_leave_score_rows_in_place(spark, tiny):
    scores = spark.read.parquet(f"{tiny}/model_scores.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = ev.score_deciles(scores)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
