"""Model leaderboard and champion choice from per-model metric rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens import presets


def declaration_index(model: str, order: Sequence[str] = presets.MODEL_ORDER) -> Column:
    """Position of a model in the declaration order; unknown names sort after all known ones."""
    expr = F.lit(len(order))
    for i, name in reversed(list(enumerate(order))):
        expr = F.when(F.col(model) == F.lit(name), F.lit(i)).otherwise(expr)
    return expr


def leaderboard(
    metrics: DataFrame,
    run: str = "run_id",
    model: str = "Model",
    auc: str = "AUC",
    order: Sequence[str] = presets.MODEL_ORDER,
) -> DataFrame:
    """Add ``rank`` per run: greatest AUC first, ties by declaration order, null AUCs last.

    The metric table has one row per run and model, so each window partition holds
    only the candidate models of one run.
    """
    w = Window.partitionBy(run).orderBy(F.col(auc).desc_nulls_last(), declaration_index(model, order), F.col(model))
    return metrics.withColumn("rank", F.row_number().over(w).cast("int"))


def champions(
    metrics: DataFrame,
    run: str = "run_id",
    model: str = "Model",
    auc: str = "AUC",
    order: Sequence[str] = presets.MODEL_ORDER,
) -> DataFrame:
    """One row per run: the rank-1 model of ``leaderboard`` among models with an AUC."""
    ranked = leaderboard(metrics.where(F.col(auc).isNotNull()), run, model, auc, order)
    return ranked.where(F.col("rank") == 1).select(run, F.col(model).alias("Champion_Model"), F.col(auc).alias("AUC"))
