"""Column expressions for rounding, lenient number parsing and safe ratios.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
WHITE_SPACE = " \t\n\r\f\v"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number, possibly written with a zero fraction such as "12.0".
WHOLE_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero, on the double value.

    Written as ``sign(x) * floor(|x| * 10^d + 0.5) / 10^d`` so that every engine
    computing it in doubles gets the same answer.
    """
    x = _col(c).cast("double")
    scale = float(10 ** places)
    return F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def round_half_even(c, places: int) -> Column:
    """Round to ``places`` decimals, exact ties to even."""
    return F.bround(_col(c).cast("double"), places)


def nan_to_null(c) -> Column:
    x = _col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def parse_decimal(c) -> Column:
    """Text to double: trimmed decimal text becomes its number, anything else null."""
    t = F.btrim(_col(c).cast("string"), F.lit(WHITE_SPACE))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_whole(c) -> Column:
    """Text to long: trimmed whole-number text (``12`` or ``12.0``) becomes its value."""
    t = F.btrim(_col(c).cast("string"), F.lit(WHITE_SPACE))
    digits = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    as_long = digits.try_cast("long")
    from_exp = t.try_cast("double")
    whole_exp = F.when(
        t.rlike(DECIMAL_PATTERN) & (from_exp == F.floor(from_exp)) & (F.abs(from_exp) < F.lit(9.2e18)),
        from_exp.cast("long"),
    )
    return F.when(t.rlike(WHOLE_PATTERN), as_long).otherwise(whole_exp)


def safe_ratio(num, den) -> Column:
    """``num / den`` as double, 0 when the denominator is 0."""
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    return F.when(d == 0, F.lit(0.0)).otherwise(n / d)


def log_amount(c) -> Column:
    """``ln(1 + v)`` of an amount with missing and negative values taken as 0."""
    v = nan_to_null(_col(c).cast("double"))
    return F.log1p(F.greatest(F.coalesce(v, F.lit(0.0)), F.lit(0.0)))
