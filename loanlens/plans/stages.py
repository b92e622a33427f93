"""Saveable ``pyspark.ml`` stages of the preparation and model pipelines.

Each stage's transform is a single projection of built-in column expressions, so
it runs inside whole-stage codegen, needs no shuffle and also works on a
streaming DataFrame.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.bands import add_derived_columns
from loanlens.operators.profiling import moment_stats


class DerivedColumns(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Appends debt-to-income ratio, no-salary flag, salary band and tenure bucket."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return add_derived_columns(df)


class DropColumns(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Drops the listed columns where present (names compared ignoring case)."""

    columns = Param(Params._dummy(), "columns", "columns to drop", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, columns=None):
        super().__init__()
        self._setDefault(columns=[])
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        drop = {c.lower() for c in self.getOrDefault(self.columns)}
        return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in drop])


class FillNumeric(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces null and NaN in the listed numeric columns by 0."""

    columns = Param(Params._dummy(), "columns", "numeric columns", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, columns=None):
        super().__init__()
        self._setDefault(columns=[])
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = set(self.getOrDefault(self.columns))
        out = []
        for c in df.columns:
            if c in cols:
                x = F.col(f"`{c}`").cast("double")
                out.append(F.coalesce(F.nanvl(x, F.lit(None).cast("double")), F.lit(0.0)).alias(c))
            else:
                out.append(F.col(f"`{c}`"))
        return df.select(*out)


class OrdinalCodes(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Copies category index columns as plain numbers, without their nominal metadata.

    Tree learners then split them as ordered codes instead of needing one bin per
    category.
    """

    inputCols = Param(Params._dummy(), "inputCols", "index columns", typeConverter=TypeConverters.toListString)
    outputCols = Param(Params._dummy(), "outputCols", "numeric copies", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._setDefault(inputCols=[], outputCols=[])
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        pairs = zip(self.getOrDefault(self.inputCols), self.getOrDefault(self.outputCols))
        return df.select("*", *[(F.col(i) + F.lit(0.0)).alias(o, metadata={}) for i, o in pairs])


class HashedCodes(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Codes text columns by a hash of each value, with no list of values to learn or keep.

    Null has a code of its own.  Values that share a code count as one.
    """

    inputCols = Param(Params._dummy(), "inputCols", "text columns", typeConverter=TypeConverters.toListString)
    outputCols = Param(Params._dummy(), "outputCols", "codes from 0 to the number of buckets", typeConverter=TypeConverters.toListString)
    buckets = Param(Params._dummy(), "buckets", "number of codes for values", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, buckets=1 << 16):
        super().__init__()
        self._setDefault(inputCols=[], outputCols=[], buckets=1 << 16)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        buckets = F.lit(self.getOrDefault(self.buckets))
        pairs = zip(self.getOrDefault(self.inputCols), self.getOrDefault(self.outputCols))
        codes = {o: F.coalesce(F.pmod(F.when(F.col(f"`{i}`").isNotNull(), F.xxhash64(f"`{i}`")), buckets), buckets).cast("double") for i, o in pairs}
        return df.withColumns(codes)


class PopulationScaler(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Centres and scales numeric columns by their training mean and population deviation.

    A constant column is divided by 1.  Statistics come from one aggregation pass.
    """

    inputCols = Param(Params._dummy(), "inputCols", "columns to scale", typeConverter=TypeConverters.toListString)
    suffix = Param(Params._dummy(), "suffix", "suffix of scaled columns", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols=None, suffix="_scaled"):
        super().__init__()
        self._setDefault(inputCols=[], suffix="_scaled")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "PopulationScalerModel":
        cols = self.getOrDefault(self.inputCols)
        stats = {r["column_name"]: r for r in moment_stats(df, cols).collect()}
        means = [float(stats[c]["mean"] or 0.0) for c in cols]
        scales = [float(stats[c]["scale"] or 1.0) for c in cols]
        return PopulationScalerModel(inputCols=cols, suffix=self.getOrDefault(self.suffix), means=means, scales=scales)


class PopulationScalerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    inputCols = Param(Params._dummy(), "inputCols", "columns to scale", typeConverter=TypeConverters.toListString)
    suffix = Param(Params._dummy(), "suffix", "suffix of scaled columns", typeConverter=TypeConverters.toString)
    means = Param(Params._dummy(), "means", "training means", typeConverter=TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "training scales", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, suffix="_scaled", means=None, scales=None):
        super().__init__()
        self._setDefault(inputCols=[], suffix="_scaled", means=[], scales=[])
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.getOrDefault(self.inputCols)
        sfx = self.getOrDefault(self.suffix)
        m, s = self.getOrDefault(self.means), self.getOrDefault(self.scales)
        return df.select(
            "*", *[((F.col(f"`{c}`").cast("double") - F.lit(mi)) / F.lit(si)).alias(c + sfx) for c, mi, si in zip(cols, m, s)]
        )
