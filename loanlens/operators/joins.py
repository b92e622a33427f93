"""Join helpers: null-safe keys and broadcasts behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null as an ordinary key value; keys appear once.

    Group columns such as a missing region form their own group, so the keys of
    group tables must match null to null.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("join_keys needs at least one key")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a lookup table for broadcast only after counting that it is small.

    Larger tables are returned unmarked, so Spark plans a shuffle join (and adaptive
    execution may still broadcast it once its real size is known).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
