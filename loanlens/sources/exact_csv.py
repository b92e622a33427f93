"""Hand tables over as CSV files with a header, without changing any value.

Null, the empty string and words such as ``NA`` stay different things, and line breaks
are written as codes, so that a file can still be split between tasks.  A backslash
starts a code: ``\\N`` null, ``\\e`` empty text, ``\\s`` backslash, ``\\n`` and ``\\r``
line breaks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts and their codes.  The backslash comes first, since the other codes contain one.
TEXT_CODES = (("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r"))
EMPTY_CODE = "\\e"
OPTIONS = {
    "header": True, "quote": '"', "escape": '"', "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def _encoded(text: Column) -> Column:
    coded = reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), TEXT_CODES, text)
    return F.when(text == "", F.lit(EMPTY_CODE)).otherwise(coded)


def _decoded(text: Column) -> Column:
    plain = reduce(lambda t, pair: F.replace(t, F.lit(pair[1]), F.lit(pair[0])), reversed(TEXT_CODES), text)
    return F.when(text == EMPTY_CODE, F.lit("")).otherwise(plain)


def _each_text(df: DataFrame, change) -> DataFrame:
    columns = [(f.name, F.col(f"`{f.name}`"), isinstance(f.dataType, T.StringType)) for f in df.schema.fields]
    return df.select(*[(change(c) if is_text else c).alias(name) for name, c, is_text in columns])


def write_exact_csv(df: DataFrame, path: str) -> None:
    """Write numbers and text as a folder of CSV files, replacing earlier output."""
    _each_text(df, _encoded).write.mode("overwrite").options(**OPTIONS).csv(path)


def read_exact_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read what ``write_exact_csv`` wrote; a field that doesn't fit ``schema`` is an error."""
    return _each_text(spark.read.schema(schema).options(**OPTIONS, mode="FAILFAST").csv(path), _decoded)
