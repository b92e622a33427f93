"""The learned feature layout of the training extract, as an Estimator and its Model.

Fitting reads the training table a few times, each one aggregation pass:

1. per text column, the share of non-null values that parse as numbers, and per
   column the null count and least/greatest value after that coercion;
2. the pairwise-complete correlation matrix of the numeric columns;
3. distinct counts of the money candidates only.

The decisions (names, coercions, drops, money columns, final order) are plain
params of the Model, so the spec is saved with the model and replayed on any new
batch by one projection: shortened names, the same coercions, absent columns
filled, money columns logged with the training list, and the training order.

Features are selected on the whole training table before any validation split;
only out-of-time rows are fully unseen by this step.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import presets
from loanlens.functions.numeric import log_amount, parse_decimal
from loanlens.operators.columns import log_name, shortened_names
from loanlens.operators.correlation import correlation_pairs, correlation_prune


def more_distinct(df: DataFrame, columns: list[str], limit: int) -> set[str]:
    """The columns with more than ``limit`` distinct values.

    A sketch of up to ``limit`` values never estimates many times as many, so only columns
    with a low estimate are counted, and these have few values to keep.
    """
    rough = df.agg(*[F.approx_count_distinct(f"`{c}`") for c in columns]).first()
    unsure = [c for c, n in zip(columns, rough, strict=True) if n <= 10 * limit + 100]
    found = {*columns} - {*unsure}
    if unsure:
        exact = df.agg(*[F.count_distinct(F.col(f"`{c}`")) for c in unsure]).first()
        found |= {c for c, n in zip(unsure, exact, strict=True) if n > limit}
    return found


class FeatureSpec(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns which training columns to keep, coerce and log, and their final order."""

    keyCol = Param(Params._dummy(), "keyCol", "row key carried through, never a feature", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label, never pruned", TypeConverters.toString)
    maxNameLen = Param(Params._dummy(), "maxNameLen", "longest column name", TypeConverters.toInt)
    numericTextShare = Param(Params._dummy(), "numericTextShare", "share of parsable values to coerce text", TypeConverters.toFloat)
    highMissingPct = Param(Params._dummy(), "highMissingPct", "null percent above which a column is dropped", TypeConverters.toFloat)
    corrThreshold = Param(Params._dummy(), "corrThreshold", "absolute r above which a later column is dropped", TypeConverters.toFloat)
    keywords = Param(Params._dummy(), "keywords", "money name keywords", TypeConverters.toListString)
    moneyMinDistinct = Param(Params._dummy(), "moneyMinDistinct", "distinct values a money column must exceed", TypeConverters.toInt)

    @keyword_only
    def __init__(self, keyCol=presets.ID_COL, labelCol=presets.LABEL_COL, maxNameLen=presets.MAX_NAME_LEN,
                 numericTextShare=presets.NUMERIC_TEXT_SHARE, highMissingPct=presets.HIGH_MISSING_PCT,
                 corrThreshold=presets.CORR_PRUNE_THRESHOLD, keywords=list(presets.MONETARY_KEYWORDS),
                 moneyMinDistinct=presets.MONETARY_MIN_DISTINCT_EXCLUSIVE):
        super().__init__()
        self._setDefault(keyCol=presets.ID_COL, labelCol=presets.LABEL_COL, maxNameLen=presets.MAX_NAME_LEN,
                         numericTextShare=presets.NUMERIC_TEXT_SHARE, highMissingPct=presets.HIGH_MISSING_PCT,
                         corrThreshold=presets.CORR_PRUNE_THRESHOLD, keywords=list(presets.MONETARY_KEYWORDS),
                         moneyMinDistinct=presets.MONETARY_MIN_DISTINCT_EXCLUSIVE)
        self._set(**self._input_kwargs)

    def decisions(self, df: DataFrame) -> dict:
        """Compute the spec of ``df`` as a plain dict (the Model's params)."""
        key, label = self.getOrDefault(self.keyCol), self.getOrDefault(self.labelCol)
        src = [c for c in df.columns if c != key]
        short = shortened_names(src, self.getOrDefault(self.maxNameLen))
        x = df.select(*[F.col(f"`{c}`").alias(s) for c, s in zip(src, short)])
        types = {f.name: f.dataType for f in x.schema.fields}
        text = [c for c in short if isinstance(types[c], T.StringType)]

        # Pass 1: parse shares of text columns and null/min/max of every column, raw and coerced.
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, c in enumerate(short):
            col = F.col(f"`{c}`")
            aggs += [F.count(col).alias(f"nn{i}"), F.min(col).alias(f"lo{i}"), F.max(col).alias(f"hi{i}")]
            if c in text:
                num = parse_decimal(col)
                aggs += [F.count(num).alias(f"ok{i}"),
                         F.min(num).alias(f"clo{i}"), F.max(num).alias(f"chi{i}")]
        row = x.agg(*aggs).collect()[0]
        rows = row["__rows"]
        share = self.getOrDefault(self.numericTextShare)
        coerce = [c for i, c in enumerate(short) if c in text and row[f"nn{i}"] > 0 and row[f"ok{i}"] >= share * row[f"nn{i}"]]
        zero_var, high_missing = [], []
        for i, c in enumerate(short):
            if c in coerce:
                present, lo, hi = row[f"ok{i}"], row[f"clo{i}"], row[f"chi{i}"]
            else:
                present, lo, hi = row[f"nn{i}"], row[f"lo{i}"], row[f"hi{i}"]
            if present == 0 or lo == hi:
                zero_var.append(c)
            if rows > 0 and 100.0 * (rows - present) / rows > self.getOrDefault(self.highMissingPct):
                high_missing.append(c)

        numeric = [c for c in short if c in coerce or isinstance(types[c], T.NumericType)]
        coerced = x.select(*[parse_decimal(F.col(f"`{c}`")).alias(c) if c in coerce else F.col(f"`{c}`") for c in numeric])
        # Pass 2: correlations among numeric columns, in table order.
        pairs = correlation_pairs(coerced, numeric)
        pruned = correlation_prune(pairs, self.getOrDefault(self.corrThreshold), keep=[label]).collect()
        corr_drop = [c for c in numeric if c in {r["column_name"] for r in pruned}]

        dropped = set(zero_var) | set(high_missing) | set(corr_drop)
        kept = [c for c in short if c not in dropped]
        keywords = self.getOrDefault(self.keywords)
        cands = [c for c in kept if c in numeric and c != label and any(k in c.upper() for k in keywords)]
        money = []
        if cands:
            # Pass 3: distinct values of the money candidates only.
            many = more_distinct(coerced, cands, self.getOrDefault(self.moneyMinDistinct))
            money = [c for c in cands if c in many]
        final = [c for c in kept if c not in money] + [log_name(c, self.getOrDefault(self.maxNameLen)) for c in money]
        shortened_names(final, self.getOrDefault(self.maxNameLen))
        return {
            "sourceColumns": src,
            "shortNames": short,
            "sourceTypes": [types[c].simpleString() for c in short],
            "coerceColumns": coerce,
            "zeroVarDrop": zero_var,
            "highMissDrop": high_missing,
            "corrDrop": corr_drop,
            "moneyColumns": money,
            "finalColumns": final,
        }

    def _fit(self, df: DataFrame) -> "FeatureSpecModel":
        d = self.decisions(df)
        return FeatureSpecModel(
            keyCol=self.getOrDefault(self.keyCol), labelCol=self.getOrDefault(self.labelCol),
            maxNameLen=self.getOrDefault(self.maxNameLen), **d,
        )


class FeatureSpecModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Replays a fitted feature spec on any batch with the training columns' meaning."""

    keyCol = Param(Params._dummy(), "keyCol", "row key", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label", TypeConverters.toString)
    maxNameLen = Param(Params._dummy(), "maxNameLen", "longest column name", TypeConverters.toInt)
    sourceColumns = Param(Params._dummy(), "sourceColumns", "training columns", TypeConverters.toListString)
    shortNames = Param(Params._dummy(), "shortNames", "their short names", TypeConverters.toListString)
    sourceTypes = Param(Params._dummy(), "sourceTypes", "their types", TypeConverters.toListString)
    coerceColumns = Param(Params._dummy(), "coerceColumns", "text columns read as numbers", TypeConverters.toListString)
    zeroVarDrop = Param(Params._dummy(), "zeroVarDrop", "constant columns", TypeConverters.toListString)
    highMissDrop = Param(Params._dummy(), "highMissDrop", "mostly missing columns", TypeConverters.toListString)
    corrDrop = Param(Params._dummy(), "corrDrop", "redundant columns", TypeConverters.toListString)
    moneyColumns = Param(Params._dummy(), "moneyColumns", "columns logged", TypeConverters.toListString)
    finalColumns = Param(Params._dummy(), "finalColumns", "output layout", TypeConverters.toListString)
    carryCols = Param(Params._dummy(), "carryCols", "columns passed through first, such as line ids", TypeConverters.toListString)

    @keyword_only
    def __init__(self, keyCol=None, labelCol=None, maxNameLen=None, sourceColumns=None, shortNames=None,
                 sourceTypes=None, coerceColumns=None, zeroVarDrop=None, highMissDrop=None, corrDrop=None,
                 moneyColumns=None, finalColumns=None, carryCols=None):
        super().__init__()
        self._setDefault(carryCols=[])
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def spec(self) -> dict:
        """The saved lists: zero_var_drop, high_miss_drop, corr_drop, final_keep."""
        g = self.getOrDefault
        return {
            "zero_var_drop": g(self.zeroVarDrop),
            "high_miss_drop": g(self.highMissDrop),
            "corr_drop": g(self.corrDrop),
            "money": g(self.moneyColumns),
            "final_keep": g(self.finalColumns),
        }

    def decision_rows(self) -> list[tuple]:
        """One tuple per training column: name, four flags, output name and position."""
        g = self.getOrDefault
        final = g(self.finalColumns)
        money = set(g(self.moneyColumns))
        zv, hm, cd = set(g(self.zeroVarDrop)), set(g(self.highMissDrop)), set(g(self.corrDrop))
        rows = []
        for c in g(self.shortNames):
            out = log_name(c, g(self.maxNameLen)) if c in money else (c if c in final else None)
            pos = final.index(out) + 1 if out in final else None
            rows.append((c, c in zv, c in hm, c in cd, c in money, out, pos))
        return rows

    def _transform(self, df: DataFrame) -> DataFrame:
        g = self.getOrDefault
        key, label = g(self.keyCol), g(self.labelCol)
        by_lower = {}
        for c in df.columns:
            by_lower.setdefault(c.lower(), c)
            by_lower.setdefault(c[: g(self.maxNameLen)].lower(), c)
        coerce = set(g(self.coerceColumns))
        money = set(g(self.moneyColumns))
        exprs = {}
        for src, short, typ in zip(g(self.sourceColumns), g(self.shortNames), g(self.sourceTypes)):
            have = by_lower.get(src.lower()) or by_lower.get(short.lower())
            if have is None:
                if short == label:
                    continue
                numeric = short in coerce or typ not in ("string",)
                exprs[short] = F.lit(0).cast("double" if short in coerce else typ) if numeric else F.lit(None).cast("string")
                continue
            col = F.col(f"`{have}`")
            exprs[short] = parse_decimal(col) if short in coerce else col.cast(typ)
        out = [F.col(f"`{c}`") for c in g(self.carryCols) if c in df.columns]
        if key.lower() in by_lower:
            out.append(F.col(f"`{by_lower[key.lower()]}`").alias(key))
        for name in g(self.finalColumns):
            src = next((c for c in money if log_name(c, g(self.maxNameLen)) == name), None)
            if src is not None:
                out.append(log_amount(exprs[src]).alias(name))
            elif name in exprs:
                out.append(exprs[name].alias(name))
        return df.select(*out)
