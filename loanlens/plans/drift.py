"""Compare the features of delivered batch files with those the models were trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import presets
from loanlens.operators.joins import broadcast_if_small
from loanlens.operators.ranking import running_totals
from loanlens.plans.batch_scoring import parse_batches
from loanlens.plans.prepare import fit_preparation
from loanlens.session import cut_lineage
from loanlens.sources import csv_lines
from loanlens.sources.tables import train_table

# Smallest share of a bin, so that an empty one has a finite logarithm.
LEAST_SHARE = 0.0001
BINS = 10


def value_counts(df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Counts per ``keys``, feature and value: numbers in ``number``, other values in ``word``."""
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)}
    cells = [
        F.struct(
            F.lit(c).alias("feature"),
            (F.col(f"`{c}`") if c in numeric else F.lit(None)).cast("double").alias("number"),
            (F.lit(None) if c in numeric else F.col(f"`{c}`")).cast("string").alias("word"),
        )
        for c in features
    ]
    one_each = df.select(*keys, F.explode(F.array(*cells)).alias("cell")).select(*keys, "cell.*")
    return one_each.groupBy(*keys, "feature", "number", "word").agg(F.count(F.lit(1)).alias("rows"))


def bin_edges(cells: DataFrame, bins: int = BINS) -> DataFrame:
    """Per numeric feature the distinct values below or at which 1/bins, 2/bins, ... of its rows lie."""
    counts = cells.where("number is not null").groupBy("feature", "number").agg(F.sum("rows").alias("rows"))
    running = running_totals(counts, ["feature"], "number", ["rows"], totals_prefix="__all_")
    reached = [F.min(F.when(F.col("cum_rows") * bins >= F.col("__all_rows") * k, F.col("number"))) for k in range(1, bins)]
    return running.groupBy("feature").agg(F.array_distinct(F.array(*reached)).alias("edges"))


def _change(now: Column, then: Column) -> Column:
    now, then = F.greatest(now, F.lit(LEAST_SHARE)), F.greatest(then, F.lit(LEAST_SHARE))
    return (now - then) * F.log(now / then)


def stability_index(base: DataFrame, batches: DataFrame, features: Sequence[str], key: str) -> DataFrame:
    """Population stability index of every feature for each ``key`` of ``batches`` against ``base``.

    Numbers are binned by the tenths of ``base``; null and each text value are bins of
    their own.  Bins that a batch lacks count through one sum per feature, so batches
    are never multiplied with bins.  Columns: key, feature, rows, psi.
    """
    then, now = cut_lineage(value_counts(base, features)), value_counts(batches, features, [key])
    edges = F.broadcast(cut_lineage(bin_edges(then)))  # one row per feature

    def binned(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
        place = F.size(F.filter("edges", lambda e: e < F.col("number")))
        bins = cells.join(edges, "feature", "left").withColumn("bin", F.when(F.col("number").isNotNull(), place))
        return bins.groupBy(*keys, "feature", "bin", "word").agg(F.sum("rows").alias("rows"))

    total, sizes = base.count(), batches.groupBy(key).agg(F.count(F.lit(1)).alias("size"))
    known = cut_lineage(binned(then, []).select("feature", "bin", "word", (F.col("rows") / F.lit(float(total))).alias("then")))
    all_absent = known.groupBy("feature").agg(F.sum(_change(F.lit(0.0), F.col("then"))).alias("all_absent"))
    seen = binned(now, [key]).join(broadcast_if_small(sizes), key)
    lookup = broadcast_if_small(known.withColumnsRenamed({"feature": "__feature", "bin": "__bin", "word": "__word"}))
    same = (F.col("feature") == F.col("__feature")) & F.col("bin").eqNullSafe(F.col("__bin")) & F.col("word").eqNullSafe(F.col("__word"))
    present = F.coalesce("then", F.lit(0.0))
    absent = F.when(F.col("then").isNull(), F.lit(0.0)).otherwise(_change(F.lit(0.0), present))
    moved = seen.join(lookup, same, "left").groupBy(key, "feature").agg(
        F.first("size").alias("rows"), F.sum(_change(F.col("rows") / F.col("size"), present) - absent).alias("moved"),
    )
    psi = F.greatest(F.lit(0.0), F.coalesce("all_absent", F.lit(0.0)) + F.col("moved"))
    return moved.join(F.broadcast(all_absent), "feature", "left").select(key, "feature", "rows", psi.alias("psi"))


def batch_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Drift of every prepared feature in each delivered file against the training extract."""
    train = train_table(spark, folder)
    model, _ = fit_preparation(train)
    *before, spec = model.stages
    carrying = PipelineModel(stages=[*before, spec.copy({spec.carryCols: ["file_name"]})])
    prepared = cut_lineage(model.transform(train))
    batches = cut_lineage(carrying.transform(csv_lines.valid_rows(parse_batches(spark, folder))))
    features = [c for c in prepared.columns if c not in (presets.ID_COL, presets.LABEL_COL)]
    return stability_index(prepared, batches, features, "file_name")
