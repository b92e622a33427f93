"""Comparisons of candidate models and features, against plain computations of the same figures."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest

from loanlens import presets
from loanlens.plans.campaigns import response_by_campaign
from loanlens.plans.feature_value import information_value
from loanlens.plans.model_comparison import auc_differences, blend_scores, matched_scores
from loanlens.sources.tables import scores_table

SCORES = "run_id string, dataset string, model_name string, DUMMY_ID long, Response long, score double"


def test_split_groups_give_the_same_test(spark, tiny):
    scores = scores_table(spark, tiny)
    whole, split = (sorted(map(tuple, auc_differences(scores, **k).collect())) for k in ({}, {"split_rows": 20}))
    assert whole == split and len(whole) == 40


def test_auc_difference_without_a_class_or_a_spread(spark):
    rows = [("r", "one class", m, i, 0, 0.1 * i) for m in "ab" for i in range(3)]
    rows += [("r", "same", m, i, i % 2, 0.1 * i) for m in "ab" for i in range(6)]
    rows += [("r", "apart", m, ord(m), 1, 0.5) for m in "ab"] + [("r", "apart", "b", ord("a"), 1, None)]
    got = {r["dataset"]: r for r in auc_differences(spark.createDataFrame(rows, SCORES)).collect()}
    assert set(got) == {"one class", "same"}
    assert got["one class"]["customers"] == 3 and got["one class"]["auc_a"] is None and got["one class"]["std_error"] is None
    assert got["same"]["std_error"] == 0 and got["same"]["z"] is None and got["same"]["auc_a"] == got["same"]["auc_b"]


def test_blend_minimises_its_objective(spark, tiny):
    scores, path = scores_table(spark, tiny), tempfile.mkdtemp(prefix="blend-") + "/scores"
    names = list(presets.MODEL_ORDER)
    found = blend_scores(scores, path).collect()
    rows = matched_scores(scores).toPandas()
    assert len(found) == rows.run_id.nunique()
    for r in found:
        part = rows[(rows.run_id == r["run_id"]) & (rows.dataset == "Validation")]
        x, y, w = part[names].to_numpy(), part["Response"].to_numpy(), np.array([r[f"w_{m}"] for m in names])
        error = 1 / (1 + np.exp(-(r["intercept"] + x @ w))) - y
        # The objective is flat at its only minimum.
        assert abs(error.sum()) < 1e-3 and np.abs(w + x.T @ error).max() < 1e-3
        assert r["validation_customers"] == len(part)
        assert r["oot_customers"] == ((rows.run_id == r["run_id"]) & (rows.dataset == "OOT")).sum()
    assert spark.read.parquet(path).count() == (rows.dataset == "OOT").sum()


def test_a_run_without_responders_has_no_blend(spark):
    rows = [("r", "Validation", m, i, 0, 0.1 * i) for m in presets.MODEL_ORDER for i in range(3)]
    assert blend_scores(spark.createDataFrame(rows, SCORES), tempfile.mkdtemp(prefix="blend-") + "/scores").count() == 0


def test_information_value_of_small_columns(spark):
    rows = [(1.0 * (i % 20), "x" if i % 4 else None, int(i % 20 > 12)) for i in range(200)]
    got = information_value(spark.createDataFrame(rows, "size double, kind string, Response long"), ["size", "kind"]).collect()
    size = sorted((r for r in got if r["feature"] == "size"), key=lambda r: r["bin"])
    assert [(r["bin"], r["lowest"], r["highest"], r["rows"]) for r in size] == [(k, 2.0 * k, 2.0 * k + 1, 20) for k in range(10)]
    total = 0.0
    for r in size:
        good, bad = max(r["responders"] / 70, 0.0001), max((r["rows"] - r["responders"]) / 130, 0.0001)
        assert r["woe"] == pytest.approx(math.log(good / bad))
        total += (good - bad) * r["woe"]
    assert all(r["information_value"] == pytest.approx(total) for r in size)
    assert {r["text_value"]: r["rows"] for r in got if r["feature"] == "kind"} == {None: 50, "x": 150}
    alone = information_value(spark.createDataFrame([(1.0, 0)], "size double, Response long"), ["size"]).first()
    assert alone["woe"] is None and alone["information_value"] is None


def test_campaigns_count_a_customer_once_however_often_delivered(spark):
    customers = spark.createDataFrame([(1, 1, 0.5), (2, 0, 0.25), (3, 1, 0.0), (4, 1, 0.9)], "DUMMY_ID long, Response long, calibrated_proba double")
    sent = spark.createDataFrame([(1, "A"), (1, "A"), (1, None), (2, "A"), (2, "a"), (3, "none")], "DUMMY_ID long, CAMPAIGN_CODE string")
    got = {r[0]: tuple(r)[1:] for r in response_by_campaign(customers, sent).collect()}
    assert got == {"A": (2, 1, 0.75, 1 / 0.75), None: (1, 1, 0.5, 2.0), "a": (1, 0, 0.25, 0.0), "none": (1, 1, 0.0, None)}
