"""Feature spec decisions on built tables, replay on a new batch, and model persistence."""

from __future__ import annotations

import tempfile

from pyspark.ml import PipelineModel

from loanlens.plans.features import FeatureSpec, more_distinct
from loanlens.plans.training import TrainingData, model_part, probability_of_one


def _train(spark):
    rows = []
    for i in range(40):
        rows.append((
            i,                                   # DUMMY_ID
            i % 2,                               # Response
            float(i % 5),                        # LOAN_AMT: 5 distinct values, not money
            float(i % 6) + 1,                    # EMI_PAID: 6 distinct values, money
            float(i) if i % 2 else None,         # HALF_NULL: exactly half null, kept
            float(i) if i % 3 == 0 else None,    # MOSTLY_NULL: dropped
            7,                                   # CONST: dropped
            float(i * 3 % 11),                   # PREMIUM_RATE: matches EMI, money
            float(i * 3 % 11) * 2 + 1,           # TWIN: follows PREMIUM_RATE, pruned
            " 7" if i % 10 else "n/a",           # NUM_TEXT: 90% numbers, coerced
            "A" if i % 4 else "B",               # TAG: text kept
        ))
    schema = ("DUMMY_ID long, Response long, LOAN_AMT double, EMI_PAID double, HALF_NULL double, "
              "MOSTLY_NULL double, CONST long, PREMIUM_RATE double, TWIN double, NUM_TEXT string, TAG string")
    return spark.createDataFrame(rows, schema)


def test_spec_decisions(spark):
    model = FeatureSpec().fit(_train(spark))
    spec = model.spec()
    assert spec["zero_var_drop"] == ["CONST", "NUM_TEXT"]
    assert spec["high_miss_drop"] == ["MOSTLY_NULL"]
    assert spec["corr_drop"] == ["MOSTLY_NULL", "TWIN"]  # equal to HALF_NULL on their shared rows
    assert spec["money"] == ["EMI_PAID", "PREMIUM_RATE"]
    assert spec["final_keep"] == ["Response", "LOAN_AMT", "HALF_NULL", "TAG", "log_EMI_PAID", "log_PREMIUM_RATE"]
    rows = {r[0]: r for r in model.decision_rows()}
    assert rows["log_EMI_PAID".replace("log_", "")][5] == "log_EMI_PAID"
    assert rows["TWIN"][5] is None and rows["Response"][6] == 1


def test_spec_replays_on_unlabelled_batch(spark):
    model = FeatureSpec().fit(_train(spark))
    batch = spark.createDataFrame([(100, -3.0, "A", "extra")], "dummy_id long, emi_paid double, TAG string, OTHER string")
    out = model.transform(batch)
    assert out.columns == ["DUMMY_ID", "LOAN_AMT", "HALF_NULL", "TAG", "log_EMI_PAID", "log_PREMIUM_RATE"]
    row = out.collect()[0]
    assert row["LOAN_AMT"] == 0.0 and row["HALF_NULL"] == 0.0 and row["log_EMI_PAID"] == 0.0
    assert row["TAG"] == "A"


def test_model_round_trip_gives_identical_scores(spark, tiny):
    data = TrainingData(spark, tiny)
    full = data.full_model(data.fit("decision_tree"))
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    full.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    oot = spark.read.parquet(f"{tiny}/customer_pl_oot.parquet")
    a = probability_of_one(full.transform(oot)).select("DUMMY_ID", "predicted_proba").collect()
    b = probability_of_one(loaded.transform(oot)).select("DUMMY_ID", "predicted_proba").collect()
    assert sorted(a) == sorted(b)
    assert all(0.0 <= r["predicted_proba"] <= 1.0 for r in a)
    part = probability_of_one(model_part(loaded).transform(data.validation.drop("split")))
    assert part.count() == data.validation.count()


def test_columns_of_many_values_are_told_exactly(spark):
    df = spark.range(3000).selectExpr("id as many", "id % 6 as six", "id % 5 as five", "nullif(id % 6, 0) as gaps", "cast(null as long) as none")
    assert more_distinct(df, df.columns, 5) == {"many", "six"}
