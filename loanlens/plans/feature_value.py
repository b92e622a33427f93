"""How well each prepared feature tells responders from others by itself."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import presets
from loanlens.plans.drift import LEAST_SHARE, bin_edges, value_counts
from loanlens.plans.prepare import fit_preparation
from loanlens.session import cut_lineage
from loanlens.sources.tables import train_table


def information_value(df: DataFrame, features: Sequence[str], label: str = presets.LABEL_COL) -> DataFrame:
    """Weight of evidence of every bin of ``features`` and each feature's information value.

    Numbers are binned by the tenths of the column; null and each text value are bins of
    their own.  Rows are counted per distinct value before anything else is done with them.
    Both measures are null where a class is absent.
    """
    split = df.withColumn("__responder", F.coalesce(F.col(label) == 1, F.lit(False)))
    cells = cut_lineage(value_counts(split, features, ["__responder"]))
    edges = F.broadcast(cut_lineage(bin_edges(cells)))  # one row per feature
    place = F.when(F.col("number").isNotNull(), F.size(F.filter("edges", lambda e: e < F.col("number")))).cast("long")
    bins = cells.join(edges, "feature", "left").withColumn("bin", place).groupBy("feature", "bin", F.col("word").alias("text_value")).agg(
        F.min("number").alias("lowest"), F.max("number").alias("highest"), F.sum("rows").alias("rows"),
        F.sum(F.when(F.col("__responder"), F.col("rows")).otherwise(0)).alias("responders"),
    )
    bins = cut_lineage(bins)
    totals = bins.groupBy("feature").agg(F.sum("responders").alias("__p"), F.sum(F.col("rows") - F.col("responders")).alias("__n"))
    r = F.greatest(F.try_divide("responders", "__p"), F.lit(LEAST_SHARE))
    s = F.greatest(F.try_divide(F.col("rows") - F.col("responders"), F.col("__n")), F.lit(LEAST_SHARE))
    both = (F.col("__p") > 0) & (F.col("__n") > 0)
    weighed = bins.join(F.broadcast(totals), "feature").withColumn("woe", F.when(both, F.log(r / s))).withColumn("__part", (r - s) * F.col("woe"))
    value = weighed.groupBy("feature").agg(F.sum("__part").alias("information_value"))
    return weighed.drop("__p", "__n", "__part").join(F.broadcast(value), "feature")


def feature_information(spark: SparkSession, folder: str) -> DataFrame:
    """Information value of every prepared feature of the training extract, bin by bin."""
    train = train_table(spark, folder)
    prepared = fit_preparation(train)[0].transform(train)
    features = [c for c in prepared.columns if c not in (presets.ID_COL, presets.LABEL_COL)]
    return information_value(prepared, features)
