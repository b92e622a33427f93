"""What whole jobs return and write, on small tables and on rows made up for the test."""

from __future__ import annotations

import math
import os
import tempfile
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens import presets
from loanlens.functions.numeric import parse_decimal
from loanlens.operators.approx import approx_auc
from loanlens.plans import customer_reports, score_reports, training
from loanlens.session import shared_dir


def test_auc_of_scores_in_a_tiny_range(spark):
    rows = [("g", int(k >= 50), k * 1e-9) for k in range(100)]
    assert approx_auc(spark.createDataFrame(rows, "g string, Response int, score double"), ["g"]).first()["auc"] == pytest.approx(1.0, abs=0.002)


def test_numbers_are_trimmed_of_all_white_space(spark):
    assert spark.range(1).select(parse_decimal(F.lit("\t745\n"))).first()[0] == 745


def test_tenure_check_decides_and_stores_both_tables(spark, tiny):
    found = customer_reports.tenure_redundancy(spark, tiny)
    assert found.columns == ["r", "drop_vintage"] and found.count() == 1
    for name in (presets.TRAIN_TABLE, presets.OOT_TABLE):
        path = customer_reports.job_dir(spark, "tenure_checked", customer_reports.folder_tag(tiny), name)
        assert (presets.VINTAGE_COL in spark.read.parquet(path).columns) != found.first()["drop_vintage"]


def test_logistic_coefficients_minimise_the_stated_objective(spark, tiny):
    got = {r["term"]: r["coefficient"] for r in training.logistic_coefficients(spark, tiny).collect()}
    names = list(presets.LOGISTIC_DRIVERS)
    table = spark.read.parquet(f"{tiny}/{presets.TRAIN_TABLE}.parquet").select(presets.LABEL_COL, *names).toPandas().fillna(0).astype(float).to_numpy()
    y, x = table[:, 0], table[:, 1:]
    x = np.column_stack([(x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0), 1), np.ones(len(x))])
    weight = np.where(y == 1, len(y) / 2 / y.sum(), len(y) / 2 / (1 - y).sum())
    ridge, w = np.diag([1.0] * len(names) + [0.0]), np.zeros(len(names) + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (weight * (y - p)) - ridge @ w)
    assert list(got) == [*names, "intercept"]
    for name, exact in zip([*names, "intercept"], w, strict=True):
        assert math.isclose(got[name], exact, rel_tol=1e-3, abs_tol=1e-4), name


def test_models_never_see_validation_rows(spark, tiny):
    data = training.TrainingData(spark, tiny)
    split = customer_reports.train_validation_split(spark, tiny)
    for part, rows in (("train", data.train_part), ("validation", data.validation)):
        expected = split.where(F.col("split") == part).groupBy(presets.ID_COL).count()
        assert rows.groupBy(presets.ID_COL).count().exceptAll(expected).isEmpty()
        assert rows.count() == split.where(F.col("split") == part).count()


def test_training_run_returns_the_champion_on_oot(spark, tiny, monkeypatch):
    whole_run = training.train_select_report_run
    monkeypatch.setattr(training, "train_select_report_run", lambda s, f: whole_run(s, f, names=("logistic", "decision_tree")))
    rows = training.run_training_report(spark, tiny).collect()
    assert sorted(r["Dataset"] for r in rows) == ["OOT", "Validation", "Validation"]
    assert len(rows[0]) == 9
    best = max((r for r in rows if r["Dataset"] == "Validation"), key=lambda r: (r["AUC"], r["Model"] == "logistic"))
    assert [r["Model"] for r in rows if r["Dataset"] == "OOT"] == [best["Model"]]


def test_run_report_forgets_rows_that_a_rerun_lacks(spark, tiny):
    scores = spark.read.parquet(f"{tiny}/model_scores.parquet")
    folder, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    counts = []
    for rows in (scores.where("dataset = 'Validation'"), scores, scores.where("dataset = 'Validation' or run_id <> 'run_2024_03_28_09_41_07'")):
        rows.write.mode("overwrite").parquet(f"{folder}/model_scores.parquet")
        found = score_reports.save_run_report(spark, folder, out).collect()
        counts.append({(r["run_id"], r["report"]) for r in found if r["report"] == "metrics_oot"})
    assert [len(c) for c in counts] == [0, 2, 1]


def test_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://somewhere:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {"spark.checkpoint.dir": None}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(Session())
