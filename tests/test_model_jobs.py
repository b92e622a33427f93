"""Jobs around the saved champion: feature importance, retraining and pinned streams, with one small candidate."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from loanlens.operators.evaluation import roc_auc
from loanlens.plans import retraining, training
from loanlens.plans.features import FeatureSpec
from loanlens.plans.retraining import promoted_slot, retrain_challenger
from loanlens.sources.tables import oot_table

NAMES = ("decision_tree",)


@pytest.fixture(scope="module")
def champion(spark, tiny):
    return training.train_select_report_run(spark, tiny, names=NAMES)


def _files(folder: str) -> dict[str, bytes]:
    return {os.path.join(d, f): open(os.path.join(d, f), "rb").read() for d, _, names in os.walk(folder) for f in names}


def test_retraining_promotes_one_and_keeps_the_incumbent(spark, tiny, champion):
    saved = training._model_dir(spark, tiny, "champion").removeprefix("file:")
    before = _files(saved)
    rows = {r["role"]: r for r in retrain_challenger(spark, tiny, names=NAMES).collect()}
    assert before and _files(saved) == before
    old, new = rows["incumbent"], rows["challenger"]
    assert new["promoted"] == (new["AUC"] > old["AUC"]) != old["promoted"]
    assert promoted_slot(spark, tiny) == ("challenger" if new["promoted"] else "incumbent")
    assert new["training_rows"] > old["training_rows"] == spark.read.parquet(f"{tiny}/customer_pl_train.parquet").count()
    reported = champion["metrics_oot"].first()
    assert [old[m] for m in ("AUC", "KS", "Lift_Top10")] == [reported[m] for m in ("AUC", "KS", "Lift_Top10")]


def test_refits_don_t_depend_on_partitions(spark, tiny, monkeypatch):
    monkeypatch.setattr(training, "FOREST_TREES", 3)
    monkeypatch.setattr(training, "FOREST_DEPTH", 4)
    train, scores = training.train_table(spark, tiny), []
    for table in (train, train.repartition(6, "AGE")):
        data = training.TrainingData(spark, tiny, table)
        scored = training.probability_of_one(data.full_model(data.fit("random_forest")).transform(oot_table(spark, tiny)))
        scores.append(sorted(tuple(r) for r in scored.select("DUMMY_ID", "predicted_proba").collect()))
    assert [k for k, _ in scores[0]] == [k for k, _ in scores[1]]
    assert [p for _, p in scores[0]] == pytest.approx([p for _, p in scores[1]], abs=1e-9)


def test_numbers_between_tabs_count_as_numbers(spark):
    rows = [(k, k % 2, f"\t{k}\n") for k in range(20)]
    spec = FeatureSpec().fit(spark.createDataFrame(rows, "DUMMY_ID long, Response long, SCORE string"))
    assert spec.getOrDefault(spec.coerceColumns) == ["SCORE"]


def test_a_feature_with_very_many_values_trains(spark, tiny, monkeypatch):
    monkeypatch.setattr(training, "MAX_CATEGORIES", 50)
    data = training.TrainingData(spark, tiny)
    assert "BRANCH_CODE" in data.hashed and "SEGMENT" not in data.hashed
    for name in ("decision_tree", "logistic"):
        scored = training.probability_of_one(data.full_model(data.fit(name)).transform(oot_table(spark, tiny)))
        assert scored.where("predicted_proba between 0 and 1").count() == oot_table(spark, tiny).count()


class CountingModel:
    """Scores by the column ``x`` and counts the rows it scores."""

    def __init__(self, spark):
        self.scored = scored = spark.sparkContext.accumulator(0)

        def one(x):
            scored.add(1)
            return x / 100

        self.one = F.udf(one, "double")

    def transform(self, df):
        return df.withColumn("__p", self.one("x")).withColumn("probability", array_to_vector(F.array(1 - F.col("__p"), "__p"))).drop("__p")


def _customers(spark):
    return spark.createDataFrame([(k, int(k % 3 == 0), float(k * 7 % 100), float(k % 5)) for k in range(60)], "DUMMY_ID long, Response long, x double, z double")


def test_each_candidate_scores_the_validation_rows_once(spark, monkeypatch):
    model = CountingModel(spark)
    monkeypatch.setattr(training, "TrainingData", lambda spark, folder: SimpleNamespace(validation=_customers(spark)))
    monkeypatch.setattr(training, "fit_candidates", lambda *a: None)
    monkeypatch.setattr(training, "model_part", lambda full: full)
    monkeypatch.setattr(training, "PipelineModel", SimpleNamespace(load=lambda path: model))
    assert len(training.candidate_validation_metrics(spark, "none").collect()) == 5
    assert model.scored.value == 5 * 60


def test_both_champions_score_the_customers_once(spark, monkeypatch):
    model = CountingModel(spark)
    monkeypatch.setattr(retraining, "append_labelled_batches", lambda spark, folder: _customers(spark))
    monkeypatch.setattr(retraining, "champion_model", lambda *a: (model, "logistic"))
    monkeypatch.setattr(retraining, "train_select_report_run", lambda *a, **k: None)
    for table in ("oot_table", "train_table"):
        monkeypatch.setattr(retraining, table, lambda spark, folder: _customers(spark))
    assert retraining.retrain_challenger(spark, "none").count() == 2
    assert model.scored.value == 2 * 60
