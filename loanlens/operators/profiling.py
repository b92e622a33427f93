"""Profiling reports of a labelled customer table.

Each report is one aggregation pass (plus a tiny window over the aggregated groups
for shares of the total), so it scales with the table and never gathers rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import presets
from loanlens.functions.numeric import round_half_away


def share_of_total(grouped: DataFrame, count_col: str = "cnt", places: int = 2) -> Column:
    """Percent of all rows held by each group of an aggregated table, rounded half away.

    The window spans the aggregated groups only (one row per group), never the rows.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return round_half_away(F.lit(100.0) * F.col(count_col) / total, places)


def eligibility(
    age: str = "AGE",
    offer: str = "OFFER_AMT",
    irr: str = "FINAL_IRR",
    age_range=presets.AGE_RANGE,
    irr_range=presets.IRR_RANGE,
    min_offer=presets.MIN_OFFER_EXCLUSIVE,
) -> Column:
    """Basic eligibility: inclusive age and rate ranges and a positive offer; null fails."""
    cond = (
        F.col(age).between(F.lit(age_range[0]), F.lit(age_range[1]))
        & (F.col(offer) > F.lit(min_offer))
        & F.col(irr).between(F.lit(irr_range[0]), F.lit(irr_range[1]))
    )
    return F.coalesce(cond, F.lit(False))


def grouped_response(
    df: DataFrame, key: str, label: str = presets.LABEL_COL, rate_places: int | None = 6
) -> DataFrame:
    """Rows, share of all rows and response rate per value of ``key``; null is a group."""
    g = df.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"), F.avg(F.col(label)).alias("__rate"))
    rate = round_half_away("__rate", rate_places) if rate_places is not None else F.col("__rate")
    return g.select(key, F.col("cnt").cast("long"), share_of_total(g).alias("pct"), rate.alias("response_rate"))


def target_distribution(df: DataFrame, label: str = presets.LABEL_COL) -> DataFrame:
    """Rows and percent of rows per label value, ordered by label with null first."""
    g = df.groupBy(label).agg(F.count(F.lit(1)).alias("cnt"))
    return g.select(label, F.col("cnt").cast("long"), share_of_total(g).alias("pct")).orderBy(
        F.col(label).asc_nulls_first()
    )


def filter_retention(df: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Rows passing the rule and their percent of all rows; null percent for an empty table."""
    predicate = eligibility() if predicate is None else predicate
    g = df.agg(F.count_if(predicate).alias("rows_kept"), F.count(F.lit(1)).alias("__all"))
    pct = F.when(F.col("__all") > 0, round_half_away(F.lit(100.0) * F.col("rows_kept") / F.col("__all"), 2))
    return g.select(F.col("rows_kept").cast("long"), pct.alias("pct_kept"))


def profile_columns(df: DataFrame, exclude: Sequence[str] = (presets.ID_COL, presets.LABEL_COL)) -> list[str]:
    return [c for c in df.columns if c not in set(exclude)]


def missing_profile(df: DataFrame, exclude: Sequence[str] = (presets.ID_COL, presets.LABEL_COL)) -> DataFrame:
    """One row: ``miss_<col>`` null counts in table order, then ``total_rows``; one pass."""
    cols = profile_columns(df, exclude)
    return df.agg(
        *[F.count_if(F.col(f"`{c}`").isNull()).cast("long").alias(f"miss_{c}") for c in cols],
        F.count(F.lit(1)).cast("long").alias("total_rows"),
    )


def missing_long(df: DataFrame, exclude: Sequence[str] = (presets.ID_COL, presets.LABEL_COL)) -> DataFrame:
    """Columns with at least one null: column_name, missing, missing_pct (unrounded)."""
    cols = profile_columns(df, exclude)
    wide = missing_profile(df, exclude)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"miss_{c}").alias("missing")) for c in cols])
    long = wide.select(F.explode(pairs).alias("p"), "total_rows")
    return long.where(F.col("p.missing") > 0).select(
        "p.column_name", "p.missing", (F.lit(100.0) * F.col("p.missing") / F.col("total_rows")).alias("missing_pct")
    )


def null_shares(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Every column with its null count and null percent of all rows, in one pass."""
    cols = list(columns) if columns is not None else df.columns
    g = df.agg(
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"m{i}") for i, c in enumerate(cols)],
        F.count(F.lit(1)).alias("__all"),
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing")) for i, c in enumerate(cols)])
    return g.select(F.explode(pairs).alias("p"), "__all").select(
        "p.column_name",
        F.col("p.missing").cast("long").alias("missing"),
        F.when(F.col("__all") > 0, F.lit(100.0) * F.col("p.missing") / F.col("__all")).alias("missing_pct"),
    )


def high_missing(df: DataFrame, threshold_pct: float = presets.HIGH_MISSING_PCT) -> DataFrame:
    """Columns null in more than ``threshold_pct`` percent of rows (exactly half stays)."""
    return null_shares(df).where(F.col("missing_pct") > F.lit(threshold_pct)).select("column_name", "missing_pct")


def column_ranges(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Least and greatest value of columns; ``pairs`` are (column, name suffix)."""
    aggs = []
    for c, suffix in pairs:
        aggs += [F.min(c).alias(f"min_{suffix}"), F.max(c).alias(f"max_{suffix}")]
    return df.agg(*aggs)


def numeric_summary(df: DataFrame, spec: Sequence[tuple[str, str, int]] | None = None) -> DataFrame:
    """Rounded means over non-null values; ``spec`` is (output, column, places)."""
    spec = spec or (
        ("avg_offer", "OFFER_AMT", 2),
        ("avg_irr", "FINAL_IRR", 4),
        ("avg_foir", "FOIR", 4),
        ("avg_salary", "FINAL_SALARY", 2),
    )
    return df.agg(*[round_half_away(F.avg(c), d).alias(name) for name, c, d in spec])


def cohort_response(df: DataFrame, predicate: Column, label: str = presets.LABEL_COL,
                    count_name: str = "cnt", rate_name: str = "response_rate") -> DataFrame:
    """Size and response rate (6 places) of the rows meeting ``predicate``; 0 and null when empty."""
    inside = F.coalesce(predicate, F.lit(False))
    g = df.agg(
        F.count_if(inside).alias(count_name),
        F.avg(F.when(inside, F.col(label))).alias("__rate"),
    )
    return g.select(F.col(count_name).cast("long"), round_half_away("__rate", 6).alias(rate_name))


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct non-null values per column: column_name, distinct_count.

    Columns of one type are stacked as (column, value) pairs, which are de-duplicated
    map-side before the shuffle, so no row is copied in full.  Text compares exactly.
    """
    by_type: dict[str, list[str]] = {}
    for f in df.schema.fields:
        by_type.setdefault(f.dataType.simpleString(), []).append(f.name)
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in df.columns])).alias("column_name"))
    counts = []
    for cols in by_type.values():
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in cols])
        values = df.select(F.explode(pairs).alias("p")).select("p.*").where("value is not null").distinct()
        counts.append(values.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")))
    found = names.join(reduce(DataFrame.unionByName, counts), "column_name", "left")
    return found.select("column_name", F.coalesce("n", F.lit(0)).cast("long").alias("distinct_count"))


def describe_columns(df: DataFrame) -> DataFrame:
    """One row per column: position, column_name, column_type (long, double or string), row_count, null_count, distinct_count."""
    row = df.agg(F.count(F.lit(1)).alias("n"), *[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)])
    facts = []
    for i, f in enumerate(df.schema.fields):
        kind = "long" if isinstance(f.dataType, T.IntegralType) else "double" if isinstance(f.dataType, T.NumericType) else "string"
        facts.append(F.struct(
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"), F.lit(kind).alias("column_type"),
            F.col("n").alias("row_count"), (F.col("n") - F.col(f"c{i}")).alias("null_count"),
        ))
    described = row.select(F.explode(F.array(*facts)).alias("f")).select("f.*").join(distinct_counts(df), "column_name")
    return described.select("position", "column_name", "column_type", "row_count", "null_count", "distinct_count")


def low_variety(df: DataFrame, max_distinct: int = presets.ZERO_VAR_MAX_DISTINCT) -> DataFrame:
    """Columns with at most ``max_distinct`` distinct non-null values (all-null included).

    For the default of one value, ``min == max`` over non-null values decides it in
    one cheap pass without distinct counting.  Columns: column_name, distinct_count.
    """
    cols = df.columns
    if max_distinct != 1:
        return distinct_counts(df).where(F.col("distinct_count") <= max_distinct)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(f"`{c}`")
        aggs += [F.count(x).alias(f"n{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs)
    items = []
    for i, c in enumerate(cols):
        distinct = F.when(F.col(f"n{i}") == 0, F.lit(0)).when(F.col(f"lo{i}") == F.col(f"hi{i}"), F.lit(1)).otherwise(F.lit(2))
        items.append(F.struct(F.lit(c).alias("column_name"), distinct.alias("d")))
    return row.select(F.explode(F.array(*items)).alias("p")).where(F.col("p.d") <= 1).select(
        "p.column_name", F.col("p.d").cast("long").alias("distinct_count")
    )




def moment_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: non-null rows, mean, population standard deviation and the scale used
    for standardising (the deviation, or 1 for a constant column); one pass."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(f"`{c}`").cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = df.agg(*aggs)
    items = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").cast("long").alias("n"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("std_pop"),
        )
        for i, c in enumerate(columns)
    ]
    out = row.select(F.explode(F.array(*items)).alias("p")).select("p.*")
    return out.withColumn("scale", F.when(F.col("std_pop") == 0, F.lit(1.0)).otherwise(F.col("std_pop")))


def complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The named columns of the rows where all of them are present."""
    return df.select(*[F.col(f"`{c}`") for c in columns]).dropna()


def head_sample(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """The first ``n`` rows by ``order``: a deterministic sample where the limit is the point.

    Spark plans this as a distributed top-k (each task keeps its own first ``n``)."""
    return df.orderBy(*[F.col(f"`{c}`") for c in order]).limit(n)
