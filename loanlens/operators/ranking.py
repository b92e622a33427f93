"""Running totals and positions within groups, safe against skewed groups.

A window ``partitionBy(group).orderBy(key)`` sorts a whole group in one task.  When
one group holds a large share of the rows (one model's scores, one class of the
label, one tied score) that task becomes the job.  ``running_totals`` therefore
splits every group larger than ``split_rows`` into key ranges:

1. approximate quantiles of the key per hot group give range bounds;
2. each row gets the number of its range by a binary search over those bounds;
3. per-range totals (a table of groups x ranges rows) are summed in range order to
   give each range's offset;
4. a window runs inside each (group, range) and adds the offset.

The bounds only balance the work; the running totals are exact whatever they are.
Groups below ``split_rows`` take a plain window, which Spark spreads by hash.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.joins import join_keys

# Groups with more rows than this are split into key ranges.
DEFAULT_SPLIT_ROWS = 2_000_000
# Number of key ranges a hot group is split into.
DEFAULT_BUCKETS = 1024


def _count_below(bounds: Column, key: Column, length: int, df: DataFrame, out: str) -> DataFrame:
    """Add ``out`` = number of elements of the sorted array ``bounds`` below ``key``.

    A binary search of ``ceil(log2(length + 1))`` steps over ``element_at``; each
    step is its own projection so the expression stays linear in size.
    """
    step = 1 << max(0, math.ceil(math.log2(length + 1)) - 1) if length > 0 else 0
    df = df.withColumn(out, F.lit(0))
    while step >= 1:
        probe = F.col(out) + F.lit(step)
        take = (probe <= F.lit(length)) & (F.element_at(bounds, probe.cast("int")) < key)
        df = df.withColumn(out, F.when(take, probe).otherwise(F.col(out)))
        step //= 2
    return df


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    key: str,
    sums: Sequence[str],
    tiebreak: Sequence[str] = (),
    descending: bool = False,
    prefix: str = "cum_",
    split_rows: int = DEFAULT_SPLIT_ROWS,
    buckets: int = DEFAULT_BUCKETS,
    totals_prefix: str | None = None,
) -> DataFrame:
    """Add ``<prefix><c>`` = running sum of ``c`` for each column in ``sums``.

    With ``totals_prefix`` also add ``<totals_prefix><c>``, the whole group's sum,
    computed in the same pass (no second scan of ``df``).

    Rows are ordered within each ``by`` group by ``key`` (numeric; descending when
    asked) and then by ``tiebreak`` ascending; sums include the current row.  Rows
    equal in key and tiebreak get consecutive positions in no promised order, so
    callers pass a tiebreak that makes the order total where that matters.
    """
    by = list(by)
    sums = list(sums)
    work = df
    if not by:
        work = work.withColumn("__rt_grp", F.lit(0))
        by = ["__rt_grp"]
    order_key = F.col(key).desc() if descending else F.col(key).asc()
    order = [order_key, *[F.col(t).asc() for t in tiebreak]]

    sizes = work.groupBy(*by).agg(F.count(F.lit(1)).alias("__rt_n"))
    hot = sizes.where(F.col("__rt_n") > F.lit(split_rows)).select(*by)
    has_hot = hot.limit(1).count() > 0

    if not has_hot:
        w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        whole = Window.partitionBy(*by)
        totals_cols = [F.sum(c).over(whole).alias(f"{totals_prefix}{c}") for c in sums] if totals_prefix else []
        out = work.select("*", *[F.sum(c).over(w).alias(f"{prefix}{c}") for c in sums], *totals_cols)
    else:
        sort_key = (-F.col(key).cast("double")) if descending else F.col(key).cast("double")
        work = work.withColumn("__rt_key", sort_key)
        fractions = [i / buckets for i in range(1, buckets)]
        accuracy = max(10_000, 20 * buckets)
        bounds = (
            join_keys(work, hot, by)
            .groupBy(*by)
            .agg(F.percentile_approx("__rt_key", fractions, accuracy).alias("__rt_bounds"))
        )
        work = join_keys(work, bounds, by, "left")
        work = _count_below(F.col("__rt_bounds"), F.col("__rt_key"), len(fractions), work, "__rt_b")
        work = work.withColumn("__rt_bucket", F.when(F.col("__rt_bounds").isNull(), F.lit(0)).otherwise(F.col("__rt_b")))
        work = work.drop("__rt_bounds", "__rt_b", "__rt_key")
        totals = work.groupBy(*by, "__rt_bucket").agg(*[F.sum(c).alias(f"__rt_t_{c}") for c in sums])
        before = Window.partitionBy(*by).orderBy("__rt_bucket").rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select(
            *by, "__rt_bucket", *[F.coalesce(F.sum(f"__rt_t_{c}").over(before), F.lit(0)).alias(f"__rt_o_{c}") for c in sums]
        )
        if totals_prefix:
            group_sums = totals.groupBy(*by).agg(*[F.sum(f"__rt_t_{c}").alias(f"{totals_prefix}{c}") for c in sums])
            offsets = join_keys(offsets, group_sums, by)
        work = join_keys(work, offsets, [*by, "__rt_bucket"])
        w = (
            Window.partitionBy(*by, "__rt_bucket")
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        out = work.select(
            *[c for c in work.columns if not c.startswith("__rt_o_") and c != "__rt_bucket"],
            *[(F.col(f"__rt_o_{c}") + F.sum(c).over(w)).alias(f"{prefix}{c}") for c in sums],
        )
    if "__rt_grp" in out.columns:
        out = out.drop("__rt_grp")
    return out


def positions(
    df: DataFrame,
    by: Sequence[str],
    key: str,
    tiebreak: Sequence[str] = (),
    descending: bool = False,
    name: str = "position",
    split_rows: int = DEFAULT_SPLIT_ROWS,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add a 1-based ``name`` column: the row's place in its group's order."""
    out = running_totals(
        df.withColumn("__one", F.lit(1).cast("long")),
        by,
        key,
        ["__one"],
        tiebreak=tiebreak,
        descending=descending,
        prefix="__cum",
        split_rows=split_rows,
        buckets=buckets,
    )
    return out.withColumnRenamed("__cum__one", name).drop("__one")
