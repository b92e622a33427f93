"""Approximate evaluation and profiling for very large tables.

They bound the state each group needs: AUC from a histogram at
score quantiles, quantiles from ``percentile_approx`` sketches, distinct counts from
HyperLogLog++ sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators import evaluation as ev
from loanlens.operators.joins import broadcast_if_small, join_keys
from loanlens.session import cut_lineage

# Quantile bins for the approximate AUC; pairs in one bin count as ties.
AUC_BINS = 1023
# Most groups whose bin bounds (8 KB each) are broadcast.
BROADCAST_GROUPS = 5_000
# Sketch accuracy of the quantiles: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01


def approx_auc(
    df: DataFrame, by: Sequence[str], label: str = "Response", score: str = "score", bins: int = AUC_BINS,
) -> DataFrame:
    """ROC AUC per group with scores binned at ``bins`` approximate quantiles of the group.

    A bin holds about one row in ``bins`` or a single score, whatever the range of the
    scores, so the ranking works on a bounded table per group.  Only responder and
    non-responder pairs that share a bin but differ in score are misjudged, each by one
    half: at most ``1 / bins`` of all pairs.  Null exactly when a class is absent.
    Rows are counted per distinct score first, and only those counts are binned.
    Columns: group, auc.
    """
    shares = F.array(*[F.lit((k + 1) / (bins + 1)) for k in range(bins)])
    bounds = cut_lineage(ev.scored_rows(df, score).groupBy(*by).agg(F.percentile_approx(score, shares, 10 * bins).alias("__bounds")))
    # Binary search for the number of bounds below the score, in halving steps.
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(bins.bit_length()))])
    place = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= F.size("__bounds")) & (F.get("__bounds", at + step - 1) < F.col(score)), at + step).otherwise(at))
    counts = join_keys(ev.score_counts(df, by, label, score), broadcast_if_small(bounds, BROADCAST_GROUPS), by)
    binned = counts.select(*by, place.alias("__bin"), "rows", "responders", "nonresponders").groupBy(*by, "__bin").agg(
        *(F.sum(c).alias(c) for c in ("rows", "responders", "nonresponders")))
    return ev.roc_auc(df, by, gains=ev.gains_of_counts(cut_lineage(binned), by, "__bin")).select(*by, "auc")


def approx_quantile_edges(
    df: DataFrame, by: Sequence[str], score: str = "score", accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Nine rows per group: q = 0.1 ... 0.9 and an observed score at that rank, within 1/accuracy."""
    qs = [i / 10 for i in range(1, 10)]
    sketch = (
        ev.scored_rows(df, score)
        .groupBy(*by)
        .agg(F.percentile_approx(score, qs, accuracy).alias("__edges"))
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("__edges").alias("edge"))
    return sketch.select(*by, F.explode(pairs).alias("__p")).select(
        *by, F.col("__p.q").cast("double").alias("q"), F.col("__p.edge").cast("double").alias("edge")
    )


def approx_distinct_counts(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct non-null values per column.

    Each row is unpivoted into (column number, 64-bit hash of the value) pairs and
    one HyperLogLog++ sketch per column is kept, so the aggregation buffer holds a
    single sketch per group; partial aggregation merges the sketches map-side.
    Tiny counts are exact in the sketch.  Columns: column_name, distinct_count.
    """
    cols = df.columns
    pairs = F.array(
        *[
            F.struct(F.lit(i).alias("i"), F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(F.col(f"`{c}`"))).alias("h"))
            for i, c in enumerate(cols)
        ]
    )
    sketches = (
        df.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.i").alias("i"))
        .agg(F.approx_count_distinct("p.h", rsd).alias("distinct_count"))
    )
    names = F.element_at(F.array(*[F.lit(c) for c in cols]), F.col("i") + 1)
    return sketches.select(names.alias("column_name"), F.col("distinct_count").cast("long"))
