"""Mix sources to target weights by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.token_arrays import text_blocks, word_bounds
from loanlens.session import cut_lineage

BINS = 4096
PASSES = 4


def count_words(docs: DataFrame, keep: list[Column], text: Column) -> DataFrame:
    """``keep`` and the number of words of each whole text as ``size``; a null text has none."""
    chosen = docs.select(*keep, text.alias("text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields[:-1])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [np.diff(word_bounds(data, offsets)[2]) for _, _, data, offsets in text_blocks(batch.column(batch.num_columns - 1))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]))], [*batch.schema.names[:-1], "size"])

    return chosen.mapInArrow(count, f"{schema}, size long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: float = 3) -> DataFrame:
    """Share the total of ``source, source_size`` rows by weight: adds ``target``.

    Sources in code-point order, null last, take the ``weights`` in turn.  No target
    exceeds ``max_repeats`` times its source; what is over goes to the others by weight.
    Filling the sources in the order in which they reach their limit finds the common
    level without repeating the sharing.  One row per source is all that is ranked here.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(place, F.lit(len(weights))) + 1)
    limits = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full_before = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - full_before) / open_weight
    levels = limits.withColumn("level", level)
    reached = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("limit") / F.col("weight"))).over(everything)
    common = F.max(F.when(F.col("limit") / F.col("weight") == F.col("reached"), F.col("level"))).over(everything)
    return levels.withColumn("reached", reached).withColumn("common", common).select(
        "source", "source_size", F.least("limit", F.coalesce(F.col("common") * F.col("weight"), "limit")).alias("target")
    )


def mix_sources(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", weights: tuple[float, ...] = (1, 2, 3),
    max_repeats: float = 3, preference: Column | None = None, seed: int = 7,
) -> DataFrame:
    """Choose how often each document enters a mix whose sources meet their targets in words.

    One row per input row: ``doc_id, size, source_size, target, copies, taken``, where
    ``taken`` is ``size * copies``.  A source that owes more than its size first takes all
    its documents whole as often as they fit.  What is left is a fraction f of the source;
    it is filled in the order of the ratio of a document's random odds to its inclusion
    odds, with f times its ``preference`` (positive, 1 where null or not given) as the
    inclusion probability.  The random number is a hash of id, text size and seed, so a
    rerun agrees.  A document too long for the words still owed is passed over, and
    smaller ones fill the rest.  Null texts have size 0; a null source is a source.

    The place in the order at which a source is full comes from sums over bins of the
    ratio; only documents of the one bin it falls into are ranked.
    """
    liking = F.lit(1.0) if preference is None else F.greatest(F.coalesce(preference.cast("double"), F.lit(1.0)), F.lit(1e-9))
    keep = [F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), liking.alias("liking")]
    sized = cut_lineage(count_words(docs, keep, F.col(text_column)))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = targets.withColumn("whole", F.floor(ratio + 1e-12)).withColumn("owed", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
    targets = cut_lineage(targets.withColumnRenamed("source", "of"))
    chance = F.least(F.greatest(F.col("owed") / F.greatest("source_size", F.lit(1)) * F.col("liking"), F.lit(1e-9)), F.lit(1 - 1e-9))
    random = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = random / (1 - random) * (1 - chance) / chance
    rows = sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn("rank", odds / (1 + odds)).withColumn("extra", F.lit(0))
    for left in reversed(range(PASSES)):
        rows = cut_lineage(_fill(rows, over=0.0 if left else 0.5))
    copies = F.col("whole") + F.col("extra")
    return rows.select("doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def _fill(rows: DataFrame, over: float) -> DataFrame:
    """Take documents in order of ``rank`` while they fit into what their source owes.

    The last one may exceed it by the part ``over`` of its size.
    """
    free = (F.col("extra") == 0) & (F.col("size") > 0) & (F.col("size") * (1 - over) <= F.col("owed"))
    rows = rows.withColumn("free", free).withColumn("bin", F.least(F.floor(F.col("rank") * BINS), F.lit(BINS - 1)))
    in_order = Window.partitionBy("of").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = rows.where("free").groupBy("of", "bin").agg(F.sum("size").alias("words"), F.first("owed").alias("due"))
    bins = bins.withColumn("before", F.coalesce(F.sum("words").over(in_order), F.lit(0)))
    edge = bins.where("before <= due and before + words > due").select(F.col("of").alias("edge_of"), F.col("bin").alias("edge_bin"), "before")
    rows = rows.join(edge, F.col("of").eqNullSafe(F.col("edge_of")), "left")
    at_edge = F.col("free") & (F.col("bin") == F.col("edge_bin"))
    ranked = rows.where(at_edge).withColumn("upto", F.col("before") + F.sum("size").over(Window.partitionBy("of").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, 0)))
    ranked = ranked.withColumn("taken_now", F.col("upto") - F.col("size") * over <= F.col("owed")).drop("upto")
    others = rows.where(~F.coalesce(at_edge, F.lit(False))).withColumn("taken_now", F.col("free") & (F.col("edge_bin").isNull() | (F.col("bin") < F.col("edge_bin"))))
    chosen = ranked.unionByName(others).withColumn("extra", F.when(F.col("taken_now"), 1).otherwise(F.col("extra")))
    paid = chosen.where("taken_now").groupBy("of").agg(F.sum("size").alias("paid")).withColumnRenamed("of", "paid_of")
    chosen = chosen.join(paid, F.col("of").eqNullSafe(F.col("paid_of")), "left")
    return chosen.withColumn("owed", F.greatest(F.col("owed") - F.coalesce("paid", F.lit(0)), F.lit(0.0))).drop("free", "bin", "edge_of", "edge_bin", "before", "taken_now", "paid", "paid_of")
