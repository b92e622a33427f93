"""Read delivered CSV files with a header into typed DataFrames.

Files are read as text (no schema inference by Spark), missing-value tokens
become null, and each column is typed either by a given schema or by one
aggregation pass that checks which columns hold only whole numbers or only
decimal numbers.  Text columns keep their values exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.numeric import DECIMAL_PATTERN, WHITE_SPACE, parse_decimal, parse_whole
from loanlens.sources.csv_lines import null_token

DIGITS_PATTERN = r"^[+-]?[0-9]+$"


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every field as text, with missing-value tokens as null; quotes doubled inside quotes.

    Quoted text may hold line breaks, so one task reads a whole file: large tables come as many files.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return raw.select(*[null_token(F.col(f"`{c}`")).alias(c) for c in raw.columns])


def infer_types(df: DataFrame) -> T.StructType:
    """Long for columns whose values are all whole 64-bit numbers without point or exponent, double
    for all decimal numbers, string otherwise (an all-null column stays string).  One aggregation pass."""
    aggs = []
    for i, c in enumerate(df.columns):
        t = F.btrim(F.col(f"`{c}`"), F.lit(WHITE_SPACE))
        aggs += [
            F.count(t).alias(f"n{i}"),
            F.count_if(t.rlike(DIGITS_PATTERN) & t.try_cast("long").isNotNull()).alias(f"w{i}"),
            F.count_if(t.rlike(DECIMAL_PATTERN)).alias(f"d{i}"),
        ]
    row = df.agg(*aggs).collect()[0]
    fields = []
    for i, c in enumerate(df.columns):
        n = row[f"n{i}"]
        if n > 0 and row[f"w{i}"] == n:
            kind = T.LongType()
        elif n > 0 and row[f"d{i}"] == n:
            kind = T.DoubleType()
        else:
            kind = T.StringType()
        fields.append(T.StructField(c, kind))
    return T.StructType(fields)


def apply_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast text columns to ``schema`` leniently: text that is not a number becomes null."""
    out = []
    for f in schema.fields:
        col = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.IntegralType):
            out.append(parse_whole(col).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.NumericType):
            out.append(parse_decimal(col).cast(f.dataType).alias(f.name))
        else:
            out.append(col.cast(f.dataType).alias(f.name))
    return df.select(*out)


def read_customer_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A delivered customer CSV as a typed DataFrame (schema given, or inferred in one pass)."""
    text = read_text_csv(spark, path)
    return apply_types(text, schema or infer_types(text))
