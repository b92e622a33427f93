"""Pearson correlation over pairwise-complete rows, and correlation-based pruning.

The correlation matrix of ``p`` columns needs, for every pair, the count, means,
centred second moments and co-moment over the rows where both are present.  One
Spark aggregate per pair term makes ``~3 p^2`` aggregate buffers in a single
operator, so instead each task computes the moment matrices of its rows with
numpy (a few matrix products over a null mask) and the per-task matrices are
merged with the parallel-variance update.  Only ``O(p^2)`` numbers per task
leave the executors; the data is read once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_STATS = ("n", "mean_a", "m2_a", "co", "lo", "hi")
# Partials merged per group in the first level of the merge tree.
MERGE_FANOUT = 256


def _pair_terms(a: Column, b: Column, tag: str) -> list[Column]:
    # regr_* aggregates skip rows where either side is null: pairwise deletion.
    return [
        F.regr_count(b, a).alias(f"n_{tag}"),
        F.regr_sxx(b, a).alias(f"sxx_{tag}"),
        F.regr_syy(b, a).alias(f"syy_{tag}"),
        F.regr_sxy(b, a).alias(f"sxy_{tag}"),
    ]


def pair_correlation(df: DataFrame, a: str, b: str) -> DataFrame:
    """Signed Pearson r of two columns over the rows where both are present.

    Columns: complete_rows, r (null with under two rows or a constant side).
    """
    x, y = F.col(a).cast("double"), F.col(b).cast("double")
    row = df.agg(*_pair_terms(x, y, "p"))
    sxx, syy, sxy, n = F.col("sxx_p"), F.col("syy_p"), F.col("sxy_p"), F.col("n_p")
    r = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
    return row.select(n.cast("long").alias("complete_rows"), r.alias("r"))


def _partition_moments(p: int):
    """Per task: pairwise-complete moment matrices of its rows, flattened row-major."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = None
        for pdf in batches:
            x = pdf.to_numpy(dtype=np.float64, na_value=np.nan)
            if x.shape[0] == 0:
                continue
            part = _moments(x)
            acc = part if acc is None else _merge(acc, part)
        if acc is not None:
            yield pd.DataFrame({k: [acc[k].ravel().tolist()] for k in _STATS})

    return run


def _moments(x: np.ndarray) -> dict[str, np.ndarray]:
    """Moments for every ordered pair (a, b) over the rows where both are present.

    ``mean_a[a, b]`` and ``m2_a[a, b]`` are the mean and centred sum of squares of
    column a on those rows; ``co`` the centred co-moment; ``lo``/``hi`` the least
    and greatest value of a on those rows (to tell constant columns exactly).
    """
    m = ~np.isnan(x)
    shift = np.array([x[m[:, j], j][0] if m[:, j].any() else 0.0 for j in range(x.shape[1])])
    y = np.where(m, x - shift, 0.0)
    mf = m.astype(np.float64)
    n = mf.T @ mf
    s = y.T @ mf  # s[a, b] = sum of y_a over rows where a and b are present
    q = (y * y).T @ mf
    pr = y.T @ y
    with np.errstate(invalid="ignore", divide="ignore"):
        mean_y = np.where(n > 0, s / n, 0.0)
        m2 = np.where(n > 0, q - s * mean_y, 0.0)
        co = np.where(n > 0, pr - s * mean_y.T, 0.0)
    mean_a = mean_y + shift[:, None]
    p = x.shape[1]
    lo = np.empty((p, p))
    hi = np.empty((p, p))
    for b in range(p):
        sub, present = x[m[:, b]], m[m[:, b]]
        lo[:, b] = np.where(present, sub, np.inf).min(axis=0, initial=np.inf)
        hi[:, b] = np.where(present, sub, -np.inf).max(axis=0, initial=-np.inf)
    return {"n": n, "mean_a": mean_a, "m2_a": np.maximum(m2, 0.0), "co": co, "lo": lo, "hi": hi}


def _merge(a: dict, b: dict) -> dict:
    """Parallel update of two sets of pairwise moments."""
    n = a["n"] + b["n"]
    with np.errstate(invalid="ignore", divide="ignore"):
        w = np.where(n > 0, a["n"] * b["n"] / n, 0.0)
        delta = b["mean_a"] - a["mean_a"]
        mean_a = np.where(n > 0, a["mean_a"] + delta * np.where(n > 0, b["n"] / n, 0.0), 0.0)
    mean_a = np.where(a["n"] == 0, b["mean_a"], np.where(b["n"] == 0, a["mean_a"], mean_a))
    delta = np.where((a["n"] == 0) | (b["n"] == 0), 0.0, delta)
    return {
        "n": n,
        "mean_a": mean_a,
        "m2_a": a["m2_a"] + b["m2_a"] + delta * delta * w,
        "co": a["co"] + b["co"] + delta * delta.T * w,
        "lo": np.minimum(a["lo"], b["lo"]),
        "hi": np.maximum(a["hi"], b["hi"]),
    }


def _merged(p: int, pdf: pd.DataFrame) -> dict | None:
    acc = None
    for _, row in pdf.iterrows():
        part = {k: np.asarray(row[k], dtype=np.float64).reshape(p, p) for k in _STATS}
        acc = part if acc is None else _merge(acc, part)
    return acc


def _combine_partials(p: int):
    """Merge a group of per-task partials into one partial (a level of the merge tree)."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = _merged(p, pdf)
        return pd.DataFrame({k: [acc[k].ravel().tolist()] for k in _STATS})

    return run


def _merge_partials(p: int, columns: Sequence[str]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = _merged(p, pdf)
        out = []
        for i in range(p):
            for j in range(i + 1, p):
                n = 0 if acc is None else int(round(acc["n"][i, j]))
                r = None
                if acc is not None and n >= 2:
                    const_i = acc["lo"][i, j] == acc["hi"][i, j]
                    const_j = acc["lo"][j, i] == acc["hi"][j, i]
                    if not const_i and not const_j and acc["m2_a"][i, j] > 0 and acc["m2_a"][j, i] > 0:
                        r = float(min(1.0, abs(acc["co"][i, j]) / np.sqrt(acc["m2_a"][i, j] * acc["m2_a"][j, i])))
                out.append((columns[i], columns[j], n, r, i, j))
        return pd.DataFrame(out, columns=["col_a", "col_b", "n", "r", "pos_a", "pos_b"])

    return run


_PAIR_SCHEMA = "col_a string, col_b string, n long, r double, pos_a int, pos_b int"


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Absolute Pearson r of every pair ``col_a`` before ``col_b`` in ``columns`` order.

    Each pair uses its own complete rows; r is null with under two such rows or
    when either column is constant on them.  Columns: col_a, col_b, n, r, pos_a,
    pos_b.  The table is read once; each task returns its moment matrices, which
    are merged in a two-level tree.
    """
    cols = list(columns)
    p = len(cols)
    spark = df.sparkSession
    if p < 2:
        return spark.createDataFrame([], _PAIR_SCHEMA)
    numeric = df.select(*[F.col(f"`{c}`").cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    schema = ", ".join(f"{k} array<double>" for k in _STATS)
    partials = numeric.mapInPandas(_partition_moments(p), schema)
    # Moments of no rows, so that an empty table has its pairs too.
    start = {"lo": "inf", "hi": "-inf"}
    nothing = spark.range(1).select(*[F.array_repeat(F.lit(float(start.get(k, 0))), p * p).alias(k) for k in _STATS])
    partials = partials.unionByName(nothing)
    # Two-level merge: at most MERGE_FANOUT partials reach the final group, however many tasks read the data.
    bucket = F.abs(F.xxhash64(*[F.col(k) for k in _STATS])) % F.lit(MERGE_FANOUT)
    level = partials.groupBy(bucket.alias("__b")).applyInPandas(_combine_partials(p), schema)
    return level.groupBy(F.lit(0).alias("__all")).applyInPandas(_merge_partials(p, cols), _PAIR_SCHEMA)


def correlation_prune(pairs: DataFrame, threshold: float, keep: Sequence[str] = ()) -> DataFrame:
    """Columns removed because |r| with an earlier column exceeds ``threshold``.

    Not greedy: a removed column still removes later ones.  Null r never removes;
    columns in ``keep`` are never removed.  Works on the pair table (one row per
    pair of columns), never on data rows.  Columns: column_name, first_partner, r.
    """
    hit = F.col("r") > F.lit(threshold)
    if keep:
        hit = hit & ~F.col("col_b").isin(list(keep))
    w = Window.partitionBy("col_b").orderBy("pos_a")
    first = pairs.where(hit).withColumn("__rk", F.row_number().over(w)).where(F.col("__rk") == 1)
    return first.select(F.col("col_b").alias("column_name"), F.col("col_a").alias("first_partner"), "r")
