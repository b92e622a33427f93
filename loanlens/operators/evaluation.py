"""Evaluation of scored rows, per group of rows (for example per run, model and data set).

Every operator takes rows with a label and a score and returns one small table per
group.  Rows with a null score take no part.  The ranked metrics start from the
*gains table*: one row per group and distinct score with its row and responder
counts and running totals from the top score down.  Tied scores collapse into one
row there, so AUC and KS never split ties, and the running totals use the
skew-safe ranking helper instead of one window per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens import presets
from loanlens.functions.numeric import round_half_even, safe_ratio
from loanlens.operators.joins import broadcast_if_small, join_keys
from loanlens.operators.ranking import DEFAULT_SPLIT_ROWS, positions, running_totals
from loanlens.session import cut_lineage

GROUP = ("run_id", "model_name", "dataset")
# Most groups whose decile edges (eleven numbers each) are sent to the score rows.
BROADCAST_GROUPS = 100_000


def scored_rows(df: DataFrame, score: str = "score") -> DataFrame:
    """Rows that take part in evaluation: those with a score."""
    return df.where(F.col(score).isNotNull())


def _is_responder(label: str):
    return F.when(F.col(label) == 1, F.lit(1)).otherwise(F.lit(0)).cast("long")


def score_counts(df: DataFrame, by: Sequence[str], label: str = "Response", score: str = "score") -> DataFrame:
    """Rows, responders and non-responders per group and distinct score."""
    return (
        scored_rows(df, score)
        .groupBy(*by, score)
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(_is_responder(label)).alias("responders"))
        .withColumn("nonresponders", F.col("rows") - F.col("responders"))
    )


def group_totals(df: DataFrame, by: Sequence[str], label: str = "Response", score: str = "score") -> DataFrame:
    """Per group: scored rows, responders, non-responders and the label sum."""
    return (
        scored_rows(df, score)
        .groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.sum(_is_responder(label)).alias("total_pos"),
            F.sum(F.col(label)).alias("label_sum"),
        )
        .withColumn("total_neg", F.col("total_rows") - F.col("total_pos"))
    )


def gains_table(
    df: DataFrame,
    by: Sequence[str] = GROUP,
    label: str = "Response",
    score: str = "score",
    split_rows: int = DEFAULT_SPLIT_ROWS,
) -> DataFrame:
    """One row per group and distinct score, highest score first, with running totals.

    Columns: group, score, rows, responders, nonresponders, cum_rows,
    cum_responders, cum_nonresponders (all rows with score >= this one) and the
    group totals total_rows, total_pos, total_neg.
    """
    return gains_of_counts(score_counts(df, by, label, score), by, score, split_rows)


def gains_of_counts(counts: DataFrame, by: Sequence[str], score: str, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """The gains table of rows that are already counted per group and ``score``."""
    cum = running_totals(
        counts, by, score, ["rows", "responders", "nonresponders"], descending=True, split_rows=split_rows,
        totals_prefix="__all_",
    )
    return (
        cum.withColumnRenamed("__all_rows", "total_rows")
        .withColumnRenamed("__all_responders", "total_pos")
        .withColumnRenamed("__all_nonresponders", "total_neg")
    )


def roc_auc(df: DataFrame, by: Sequence[str] = GROUP, label: str = "Response", score: str = "score", **kw) -> DataFrame:
    """Exact area under the ROC curve per group; tied scores count one half.

    Each distinct score contributes its non-responders times the responders
    ranked above it plus half the responders tied with it.  Null when a class is
    absent.  Columns: group, rows, responders, auc.
    """
    by = list(by)
    g = kw.pop("gains", None) or gains_table(df, by, label, score, **kw)
    contrib = F.col("nonresponders") * (F.col("cum_responders") - F.col("responders") / F.lit(2.0))
    agg = g.groupBy(*by).agg(
        F.max("total_rows").alias("rows"),
        F.max("total_pos").alias("responders"),
        F.max("total_neg").alias("__neg"),
        F.sum(contrib).alias("__s"),
    )
    auc = F.when(
        (F.col("responders") > 0) & (F.col("__neg") > 0), F.col("__s") / (F.col("responders") * F.col("__neg"))
    )
    return agg.select(*by, F.col("rows").cast("long"), F.col("responders").cast("long"), auc.cast("double").alias("auc"))


def ks_statistic(df: DataFrame, by: Sequence[str] = GROUP, label: str = "Response", score: str = "score", **kw) -> DataFrame:
    """Greatest gap between the cumulative responder and non-responder shares, at distinct scores."""
    by = list(by)
    g = kw.pop("gains", None) or gains_table(df, by, label, score, **kw)
    gap = F.abs(
        F.try_divide(F.col("cum_responders"), F.col("total_pos"))
        - F.try_divide(F.col("cum_nonresponders"), F.col("total_neg"))
    )
    agg = g.groupBy(*by).agg(
        F.max("total_pos").alias("__pos"), F.max("total_neg").alias("__neg"), F.max(gap).alias("__ks")
    )
    ks = F.when((F.col("__pos") > 0) & (F.col("__neg") > 0), F.col("__ks"))
    return agg.select(*by, ks.cast("double").alias("ks"))


def cumulative_gains(
    df: DataFrame, by: Sequence[str] = GROUP, label: str = "Response", score: str = "score", **kw
) -> DataFrame:
    """Per group and distinct score: rows and responders at it, running class shares from the top."""
    by = list(by)
    g = gains_table(df, by, label, score, **kw)
    return g.select(
        *by,
        score,
        F.col("rows").cast("long"),
        F.col("responders").cast("long"),
        F.when(F.col("total_pos") > 0, F.col("cum_responders") / F.col("total_pos")).alias("cum_responder_share"),
        F.when(F.col("total_neg") > 0, F.col("cum_nonresponders") / F.col("total_neg")).alias(
            "cum_nonresponder_share"
        ),
    )


def classify(score: str = "score", threshold: float = presets.THRESHOLD):
    """Predicted class: 1 when the score is at least the threshold, null for a null score."""
    s = F.col(score)
    return F.when(s.isNull(), F.lit(None)).when(s >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def confusion_cells(
    df: DataFrame, by: Sequence[str] = GROUP, label: str = "Response", score: str = "score",
    threshold: float = presets.THRESHOLD,
) -> DataFrame:
    """TP, FP, FN, TN per group in one aggregation pass."""
    by = list(by)
    pred = F.col(score) >= F.lit(threshold)
    actual = F.col(label) == 1
    return (
        scored_rows(df, score)
        .groupBy(*by)
        .agg(
            F.count_if(actual & pred).alias("TP"),
            F.count_if(~actual & pred).alias("FP"),
            F.count_if(actual & ~pred).alias("FN"),
            F.count_if(~actual & ~pred).alias("TN"),
        )
    )


def confusion_counts(
    df: DataFrame, by: Sequence[str] = GROUP, label: str = "Response", score: str = "score",
    threshold: float = presets.THRESHOLD, class_names: Sequence[str] = presets.CLASS_NAMES,
) -> DataFrame:
    """Four rows per group: actual class, predicted class and their count, 0 for an empty cell."""
    by = list(by)
    neg, pos = class_names
    cells = confusion_cells(df, by, label, score, threshold)
    stack = F.explode(
        F.array(
            F.struct(F.lit(neg).alias("actual"), F.lit(neg).alias("predicted"), F.col("TN").alias("count")),
            F.struct(F.lit(neg).alias("actual"), F.lit(pos).alias("predicted"), F.col("FP").alias("count")),
            F.struct(F.lit(pos).alias("actual"), F.lit(neg).alias("predicted"), F.col("FN").alias("count")),
            F.struct(F.lit(pos).alias("actual"), F.lit(pos).alias("predicted"), F.col("TP").alias("count")),
        )
    ).alias("__cell")
    return cells.select(*by, stack).select(
        *by, "__cell.actual", "__cell.predicted", F.col("__cell.count").cast("long").alias("count")
    )


def classification_metrics(
    df: DataFrame, by: Sequence[str] = GROUP, label: str = "Response", score: str = "score",
    threshold: float = presets.THRESHOLD,
) -> DataFrame:
    """Accuracy, and precision, recall and F1 of class 1; a zero denominator gives 0."""
    by = list(by)
    c = confusion_cells(df, by, label, score, threshold)
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("TP", "FP", "FN", "TN"))
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    c = c.select(
        *by,
        safe_ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
    )
    f1 = safe_ratio(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return c.withColumn("f1", f1)


def top_fraction(
    df: DataFrame,
    by: Sequence[str] = GROUP,
    label: str = "Response",
    score: str = "score",
    id_col: str = "DUMMY_ID",
    denominator: int = 10,
    split_rows: int = DEFAULT_SPLIT_ROWS,
    gains: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The first ``floor(n / denominator)`` rows of each group by score descending, then id.

    The position of a row is the number of rows with a higher score plus its place
    by id among the rows tied with it.  Only scores whose tie starts inside the top
    part are ranked by id, and a large tie is split like any other hot group.  Each
    group's lowest such score goes to the score rows, so the others are never shuffled.
    Columns: group, id, score, label, those of ``keep``, position.
    """
    by = list(by)
    g = gains if gains is not None else cut_lineage(gains_table(df, by, label, score, split_rows=split_rows))
    g = g.withColumn("__k", F.floor(F.col("total_rows") / F.lit(denominator)))
    g = g.withColumn("__above", F.col("cum_rows") - F.col("rows"))
    cand = g.where(F.col("__above") < F.col("__k")).select(*by, score, "__above", "__k")
    lowest = cut_lineage(cand.groupBy(*by).agg(F.min(score).alias("__lowest")))
    rows = join_keys(scored_rows(df, score).select(*by, id_col, score, label, *keep), broadcast_if_small(lowest, BROADCAST_GROUPS), by)
    rows = join_keys(rows.where(F.col(score) >= F.col("__lowest")).drop("__lowest"), cand, [*by, score])
    ranked = positions(rows, [*by, score], id_col, name="__tie", split_rows=split_rows)
    ranked = ranked.withColumn("position", (F.col("__above") + F.col("__tie")).cast("int"))
    return ranked.where(F.col("position") <= F.col("__k")).select(*by, id_col, score, label, *keep, "position")


def top_decile_lift(
    df: DataFrame,
    by: Sequence[str] = GROUP,
    label: str = "Response",
    score: str = "score",
    id_col: str = "DUMMY_ID",
    denominator: int = 10,
    split_rows: int = DEFAULT_SPLIT_ROWS,
    gains: DataFrame | None = None,
) -> DataFrame:
    """Mean label of the top ``floor(n / denominator)`` rows over the mean label of all rows.

    Null under ``denominator`` rows or without a responder.  Columns: group, k, lift.
    """
    by = list(by)
    totals = group_totals(df, by, label, score)
    top = (
        top_fraction(df, by, label, score, id_col, denominator, split_rows, gains)
        .groupBy(*by)
        .agg(F.sum(F.col(label)).alias("__top_sum"), F.count(F.lit(1)).alias("__top_n"))
    )
    t = join_keys(totals, top, by, "left")
    k = F.floor(F.col("total_rows") / F.lit(denominator))
    lift = F.when(
        (F.col("total_rows") >= F.lit(denominator)) & (F.col("total_pos") > 0) & (F.col("label_sum") != 0),
        (F.col("__top_sum") / k) / (F.col("label_sum") / F.col("total_rows")),
    )
    return t.select(*by, k.cast("long").alias("k"), lift.cast("double").alias("lift"))


def evaluate(
    df: DataFrame,
    by: Sequence[str] = GROUP,
    label: str = "Response",
    score: str = "score",
    id_col: str = "DUMMY_ID",
    threshold: float = presets.THRESHOLD,
    split_rows: int = DEFAULT_SPLIT_ROWS,
) -> DataFrame:
    """One metrics row per group: AUC, Accuracy, Precision, Recall, F1, KS to 4 places and
    Lift_Top10 to 2 places, exact ties to even; a null metric stays null."""
    by = list(by)
    # One gains table, computed once, feeds AUC, KS and the top-decile ranking.
    g = cut_lineage(gains_table(df, by, label, score, split_rows=split_rows))
    auc = roc_auc(df, by, label, score, gains=g).select(*by, "auc")
    ks = ks_statistic(df, by, label, score, gains=g)
    cm = classification_metrics(df, by, label, score, threshold)
    lift = top_decile_lift(df, by, label, score, id_col, split_rows=split_rows, gains=g).select(*by, "lift")
    out = join_keys(join_keys(join_keys(auc, cm, by), ks, by), lift, by)
    return out.select(
        *by,
        round_half_even("auc", 4).alias("AUC"),
        round_half_even("accuracy", 4).alias("Accuracy"),
        round_half_even("precision", 4).alias("Precision"),
        round_half_even("recall", 4).alias("Recall"),
        round_half_even("f1", 4).alias("F1"),
        round_half_even("ks", 4).alias("KS"),
        round_half_even("lift", 2).alias("Lift_Top10"),
    )


def decile_edges(
    df: DataFrame, by: Sequence[str] = GROUP, score: str = "score", split_rows: int = DEFAULT_SPLIT_ROWS
) -> DataFrame:
    """Per group, the distinct interpolated score quantiles at 0, 0.1, ..., 1, ascending.

    The edge at q is the value at sorted position (n - 1) q, interpolated linearly
    between its neighbours.  The two neighbours of every edge are read off the
    ascending running row counts of the distinct scores in one aggregation, so no
    group is gathered in one buffer.  Columns: group, edges (array), n.
    """
    by = list(by)
    counts = scored_rows(df, score).groupBy(*by, score).agg(F.count(F.lit(1)).alias("rows"))
    cum = running_totals(counts, by, score, ["rows"], split_rows=split_rows, totals_prefix="__all_")
    cum = cum.withColumnRenamed("__all_rows", "n")
    lo_start = F.col("cum_rows") - F.col("rows")
    aggs = []
    for i in range(11):
        scaled = (F.col("n") - 1) * F.lit(i)
        lo = F.floor(scaled / F.lit(10))
        hi = lo + F.when(scaled % F.lit(10) == 0, F.lit(0)).otherwise(F.lit(1))
        at_lo = (lo_start <= lo) & (lo < F.col("cum_rows"))
        at_hi = (lo_start <= hi) & (hi < F.col("cum_rows"))
        aggs.append(F.max(F.when(at_lo, F.col(score))).alias(f"__lo{i}"))
        aggs.append(F.max(F.when(at_hi, F.col(score))).alias(f"__hi{i}"))
    aggs.append(F.first("n").alias("n"))
    picked = cum.groupBy(*by).agg(*aggs)
    edges = []
    for i in range(11):
        frac = (((F.col("n") - 1) * F.lit(i)) % F.lit(10)).cast("double") / F.lit(10.0)
        lo_v, hi_v = F.col(f"__lo{i}"), F.col(f"__hi{i}")
        edges.append(lo_v + (hi_v - lo_v) * frac)
    return picked.select(*by, F.array_distinct(F.array_sort(F.array(*edges))).alias("edges"), "n")


def score_deciles(
    df: DataFrame,
    by: Sequence[str] = GROUP,
    score: str = "score",
    keep: Sequence[str] = (),
    split_rows: int = DEFAULT_SPLIT_ROWS,
) -> DataFrame:
    """Each scored row with its Decile: 11 minus its bin among the distinct edges.

    A row's bin is the number of distinct edges strictly below its score, at least
    1, so bins are right-closed and the lowest edge falls in bin 1.  Groups with a
    single distinct score have no bins and give no rows.  The edges go to the score
    rows, which stay where they are, unless there are very many groups.
    """
    by = list(by)
    edges = cut_lineage(decile_edges(df, by, score, split_rows).where(F.size("edges") >= 2).select(*by, "edges"))
    edges = broadcast_if_small(edges, BROADCAST_GROUPS)
    rows = join_keys(scored_rows(df, score).select(*by, *keep, score), edges, by)
    below = F.size(F.filter(F.col("edges"), lambda e: e < F.col(score)))
    decile = (F.lit(11) - F.greatest(F.lit(1), below)).cast("int")
    return rows.select(*by, *keep, score, decile.alias("Decile"))


def decile_analysis(
    df: DataFrame,
    by: Sequence[str] = GROUP,
    label: str = "Response",
    score: str = "score",
    split_rows: int = DEFAULT_SPLIT_ROWS,
) -> DataFrame:
    """Per group and decile: Count, Responders, Avg_Score, Response_Rate, Cumulative_Responders,
    Cumulative_Rate (share of the group's responders) and Lift (rate over the plain mean of
    the group's decile rates).  At most ten rows per group reach the windows."""
    by = list(by)
    rows = score_deciles(df, by, score, keep=[label], split_rows=split_rows)
    d = rows.groupBy(*by, "Decile").agg(
        F.count(F.lit(1)).alias("Count"),
        F.sum(F.col(label)).cast("long").alias("Responders"),
        F.avg(F.col(score)).alias("Avg_Score"),
    )
    d = d.withColumn("Response_Rate", F.col("Responders") / F.col("Count"))
    running = Window.partitionBy(*by).orderBy("Decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*by)
    d = d.withColumn("Cumulative_Responders", F.sum("Responders").over(running).cast("long"))
    total = F.sum("Responders").over(whole)
    mean_rate = F.avg("Response_Rate").over(whole)
    d = d.withColumn("Cumulative_Rate", F.when(total != 0, F.col("Cumulative_Responders") / total))
    d = d.withColumn("Lift", F.when(mean_rate != 0, F.col("Response_Rate") / mean_rate))
    return d.select(
        *by, "Decile", F.col("Count").cast("long"), "Responders", "Avg_Score", "Response_Rate",
        "Cumulative_Responders", "Cumulative_Rate", "Lift",
    )
