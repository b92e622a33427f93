"""Column-level operators: name shortening, lenient numeric coercion, layout alignment,
money detection and log transforms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import presets
from loanlens.functions.numeric import log_amount


def shorten_name(name: str, max_len: int = presets.MAX_NAME_LEN) -> str:
    """The first ``max_len`` characters of a name; shorter names are unchanged."""
    return name[:max_len]


def log_name(name: str, max_len: int = presets.MAX_NAME_LEN, prefix: str = presets.LOG_PREFIX) -> str:
    """Name of the log column of a money column: the prefix plus as much of the name as fits."""
    return prefix + name[: max_len - len(prefix)]


def check_unique(names: Sequence[str], what: str = "columns") -> None:
    """Raise when two names are equal ignoring case."""
    seen: dict[str, str] = {}
    for n in names:
        k = n.lower()
        if k in seen:
            raise ValueError(f"{what}: '{seen[k]}' and '{n}' collide after shortening")
        seen[k] = n


def shortened_names(names: Sequence[str], max_len: int = presets.MAX_NAME_LEN) -> list[str]:
    short = [shorten_name(n, max_len) for n in names]
    originals = {}
    for n, s in zip(names, short):
        k = s.lower()
        if k in originals:
            raise ValueError(f"columns '{originals[k]}' and '{n}' collide as '{s}' after shortening")
        originals[k] = n
    return short


def shorten_columns(df: DataFrame, max_len: int = presets.MAX_NAME_LEN) -> DataFrame:
    """Rename every column to its first ``max_len`` characters, failing on a collision."""
    return df.toDF(*shortened_names(df.columns, max_len))



def align_to(df: DataFrame, schema: T.StructType, keep_absent_label: str | None = None) -> DataFrame:
    """Project ``df`` onto ``schema``: same order and types, extra columns dropped.

    Names match ignoring case.  An absent numeric column becomes 0 and an absent
    text column null; ``keep_absent_label`` names a column (the label) that is
    left out instead of being invented when absent.
    """
    by_lower = {c.lower(): c for c in df.columns}
    out = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        if src is not None:
            out.append(F.col(f"`{src}`").cast(f.dataType).alias(f.name))
        elif keep_absent_label is not None and f.name.lower() == keep_absent_label.lower():
            continue
        elif isinstance(f.dataType, T.NumericType):
            out.append(F.lit(0).cast(f.dataType).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*out)


def monetary_candidates(
    df: DataFrame,
    keywords: Sequence[str] = presets.MONETARY_KEYWORDS,
    exclude: Sequence[str] = (presets.ID_COL, presets.LABEL_COL),
) -> list[str]:
    """Numeric columns whose upper-cased name contains a money keyword (as a substring)."""
    skip = set(exclude)
    out = []
    for f in df.schema.fields:
        if f.name in skip or not isinstance(f.dataType, T.NumericType):
            continue
        if any(k in f.name.upper() for k in keywords):
            out.append(f.name)
    return out


def monetary_columns(
    df: DataFrame,
    keywords: Sequence[str] = presets.MONETARY_KEYWORDS,
    min_distinct_exclusive: int = presets.MONETARY_MIN_DISTINCT_EXCLUSIVE,
    exclude: Sequence[str] = (presets.ID_COL, presets.LABEL_COL),
) -> DataFrame:
    """Money columns by name and spread: column_name, distinct_count, log_name.

    The name test runs on the schema, so only the candidates are distinct-counted,
    in one aggregation pass.
    """
    cands = monetary_candidates(df, keywords, exclude)
    if not cands:
        return df.sparkSession.createDataFrame([], "column_name string, distinct_count long, log_name string")
    row = df.agg(*[F.count_distinct(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(cands)])
    items = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").cast("long").alias("distinct_count"), F.lit(log_name(c)).alias("log_name"))
        for i, c in enumerate(cands)
    ]
    out = row.select(F.explode(F.array(*items)).alias("m")).select("m.*")
    return out.where(F.col("distinct_count") > F.lit(min_distinct_exclusive))


def log_columns(df: DataFrame, money: Sequence[str], keep: Sequence[str] | None = None) -> DataFrame:
    """Replace each money column by ``log_<name>`` = ln(1 + max(0, value or 0)), appended last.

    ``keep`` lists the other columns to carry, in order (default: all others).
    """
    money = list(money)
    others = [c for c in (keep if keep is not None else df.columns) if c not in set(money)]
    logs = [log_amount(F.col(f"`{c}`")).alias(log_name(c)) for c in money]
    check_unique([*others, *[log_name(c) for c in money]], "log columns")
    return df.select(*[F.col(f"`{c}`") for c in others], *logs)
