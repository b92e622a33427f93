"""Retraining on newly labelled customers, and promotion of the better champion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import presets
from loanlens.operators.evaluation import evaluate
from loanlens.plans.customer_history import append_labelled_batches
from loanlens.plans.training import INCUMBENT, champion_model, probability_of_one, train_select_report_run
from loanlens.session import job_dir, path_kind, stage_table
from loanlens.sources.tables import folder_tag, oot_table, train_table

CHALLENGER = "challenger"
METRICS = ["AUC", "Accuracy", "Precision", "Recall", "F1", "KS", "Lift_Top10"]


def retrain_challenger(spark: SparkSession, folder: str, names=presets.MODEL_ORDER) -> DataFrame:
    """Fit everything anew on the grown training table and promote the new champion if it beats the saved one.

    The new feature spec, candidates and champion are saved in their own slot, so the
    incumbent's files stay as they are.  Both champions score the out-of-time customers, each
    with its own preparation; the challenger is promoted if its rounded AUC is greater.
    One row per role.  :func:`promoted_slot` tells which one won last.
    """
    grown = append_labelled_batches(spark, folder).drop("file_name", "line_no")
    incumbent = champion_model(spark, folder)
    train_select_report_run(spark, folder, names=names, train=grown, slot=CHALLENGER)
    judged, sizes = None, []
    for role, (model, name), train in ((INCUMBENT, incumbent, train_table(spark, folder)), (CHALLENGER, champion_model(spark, folder, CHALLENGER), grown)):
        scores = probability_of_one(model.transform(oot_table(spark, folder))).select(
            F.lit(role).alias("role"), presets.ID_COL, presets.LABEL_COL, F.col("predicted_proba").alias("score")
        )
        judged = scores if judged is None else judged.unionByName(scores)
        sizes.append((role, name, train.count()))
    metrics = {r["role"]: r for r in evaluate(stage_table(judged), ["role"]).collect()}
    old, new = (metrics[role]["AUC"] for role in (INCUMBENT, CHALLENGER))
    winner = CHALLENGER if new is not None and (old is None or new > old) else INCUMBENT
    spark.createDataFrame([(winner,)], "slot string").coalesce(1).write.mode("overwrite").json(_pointer(spark, folder))
    rows = [(role, name, size, *(metrics[role][m] for m in METRICS), role == winner) for role, name, size in sizes]
    return spark.createDataFrame(rows, f"role string, Model string, training_rows long, {', '.join(f'{m} double' for m in METRICS)}, promoted boolean")


def _pointer(spark: SparkSession, folder: str) -> str:
    return job_dir(spark, "models", folder_tag(folder), "promoted")


def promoted_slot(spark: SparkSession, folder: str) -> str:
    """Slot of the champion promoted last: ``champion_model(spark, folder, slot)`` loads it."""
    path = _pointer(spark, folder)
    return INCUMBENT if path_kind(spark, path) is None else spark.read.json(path).first()["slot"]
