"""Derived customer columns: debt-to-income ratio, no-salary flag, salary band, tenure bucket."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens import presets
from loanlens.functions.numeric import round_half_away


def band(c, rules: Sequence[tuple], default: str, null_label: str | None = None) -> Column:
    """Label a numeric column by the first matching rule.

    Each rule is ``(label, low, high, kind)``: ``kind`` ``"lt"`` matches values below
    ``high``; ``"between"`` matches ``low <= v <= high``.  Values matching no rule,
    including null unless ``null_label`` is given, get ``default``.
    """
    x = F.col(c) if isinstance(c, str) else c
    expr = None
    if null_label is not None:
        expr = F.when(x.isNull(), F.lit(null_label))
    for label, low, high, kind in rules:
        cond = x < F.lit(high) if kind == "lt" else x.between(F.lit(low), F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def debt_to_income_ratio(emi, salary, places: int = 4, integer_division: bool = False) -> Column:
    """Instalments over salary when salary is positive, else -1.

    True division by default; ``integer_division=True`` truncates the quotient as an
    integer-typed store would.
    """
    e = F.col(emi) if isinstance(emi, str) else emi
    s = F.col(salary) if isinstance(salary, str) else salary
    quotient = e.cast("double") / s.cast("double")
    if integer_division:
        quotient = F.when(quotient.isNotNull(), F.signum(quotient) * F.floor(F.abs(quotient)))
    return F.when(s > 0, round_half_away(quotient, places)).otherwise(F.lit(-1.0))


def no_salary_flag(salary) -> Column:
    s = F.col(salary) if isinstance(salary, str) else salary
    return F.when(s <= 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def derived_column_exprs(
    salary: str = presets.SALARY_COL,
    emi: str = presets.EMI_COL,
    vintage_days: str = presets.VINTAGE_DAYS_COL,
) -> dict[str, Column]:
    """The four derived columns in their order, as expressions."""
    return {
        "debt_to_income_ratio": debt_to_income_ratio(emi, salary),
        "no_salary_flag": no_salary_flag(salary),
        "salary_band_flag": band(salary, presets.SALARY_BANDS, presets.SALARY_BAND_DEFAULT),
        "vintage_bucket": band(vintage_days, presets.VINTAGE_BUCKETS, presets.VINTAGE_BUCKET_DEFAULT),
    }


def add_derived_columns(df: DataFrame, **names) -> DataFrame:
    """Append the derived columns; a rerun on its own output replaces them in place."""
    exprs = derived_column_exprs(**names)
    base = [c for c in df.columns if c not in exprs]
    return df.select(*base, *[e.alias(n) for n, e in exprs.items()])
