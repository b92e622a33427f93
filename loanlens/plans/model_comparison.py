"""Compare the candidates of a run on the same customers: is one really better, and does a blend beat them all?"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import presets
from loanlens.operators.evaluation import roc_auc, scored_rows
from loanlens.operators.joins import join_keys
from loanlens.operators.ranking import DEFAULT_SPLIT_ROWS, running_totals
from loanlens.plans.score_reports import champion_table
from loanlens.session import cut_lineage, job_dir
from loanlens.sources.tables import folder_tag, scores_table

ID, LABEL = presets.ID_COL, presets.LABEL_COL
PAIR = ["run_id", "dataset", "model_a", "model_b"]
EXACT = "decimal(38,0)"

_OF_PAIR = "PARTITION BY run_id, dataset, model_a, model_b"
AUC_DIFFERENCE_SQL = f"""
WITH common AS (
    SELECT a.run_id, a.dataset, a.model_name AS model_a, b.model_name AS model_b,
        CASE WHEN a.Response = 1 THEN 1 ELSE 0 END AS y, a.score AS sa, b.score AS sb
    FROM model_scores a JOIN model_scores b
        ON a.run_id = b.run_id AND a.dataset = b.dataset AND a.DUMMY_ID = b.DUMMY_ID AND a.model_name < b.model_name
    WHERE a.score IS NOT NULL AND b.score IS NOT NULL
),
counted AS (
    SELECT *, sum(y) OVER ({_OF_PAIR}) AS p, sum(1 - y) OVER ({_OF_PAIR}) AS n,
        sum(1 - y) OVER ({_OF_PAIR} ORDER BY sa) AS na, sum(1 - y) OVER ({_OF_PAIR}, sa) AS ta, sum(y) OVER ({_OF_PAIR} ORDER BY sa) AS pa, sum(y) OVER ({_OF_PAIR}, sa) AS ua,
        sum(1 - y) OVER ({_OF_PAIR} ORDER BY sb) AS nb, sum(1 - y) OVER ({_OF_PAIR}, sb) AS tb, sum(y) OVER ({_OF_PAIR} ORDER BY sb) AS pb, sum(y) OVER ({_OF_PAIR}, sb) AS ub
    FROM common
),
placed AS (
    SELECT run_id, dataset, model_a, model_b, y, p, n,
        CASE WHEN y = 1 THEN (na - ta / 2) / nullif(n, 0) ELSE (p - pa + ua / 2) / nullif(p, 0) END AS va,
        CASE WHEN y = 1 THEN (nb - tb / 2) / nullif(n, 0) ELSE (p - pb + ub / 2) / nullif(p, 0) END AS vb
    FROM counted
),
tested AS (
    SELECT run_id, dataset, model_a, model_b, count(*) AS customers,
        avg(va) FILTER (y = 1) AS auc_a, avg(vb) FILTER (y = 1) AS auc_b,
        sqrt(var_samp(va - vb) FILTER (y = 1) / max(p) + var_samp(va - vb) FILTER (y = 0) / max(n)) AS std_error
    FROM placed GROUP BY ALL
)
SELECT *, (auc_a - auc_b) / nullif(std_error, 0) AS z FROM tested
"""


def paired_scores(scores: DataFrame) -> DataFrame:
    """One row per customer and pair of models that both scored them: ``PAIR``, responder, a, b.

    A customer has as many scores as the run has models, so they are gathered in one small array.
    """
    mine = F.struct(F.col("model_name").alias("m"), F.col("score").alias("s"), F.when(F.col(LABEL) == 1, True).otherwise(False).alias("y"))
    gathered = scored_rows(scores).groupBy("run_id", "dataset", ID).agg(F.collect_list(mine).alias("all"))
    first = gathered.select("run_id", "dataset", "all", F.explode("all").alias("x"))
    both = first.select("run_id", "dataset", "x", F.explode(F.filter("all", lambda o: o["m"] > F.col("x.m"))).alias("o"))
    return both.select(
        "run_id", "dataset", F.col("x.m").alias("model_a"), F.col("o.m").alias("model_b"),
        F.col("x.y").alias("responder"), F.col("x.s").alias("a"), F.col("o.s").alias("b"),
    )


def auc_differences(scores: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Standard error and z value of the AUC difference of every two models on their common customers.

    A customer's placement is the share of the other class that the model puts on the
    right side of them, ties counting half; the spread of its difference between the models
    gives the standard error.  Customers of equal scores are merged first.  Placements are
    kept as whole numbers, so sums are exact up to four billion customers a pair.
    """
    cells = cut_lineage(paired_scores(scores).groupBy(*PAIR, "responder", "a", "b").agg(F.count(F.lit(1)).alias("rows")))
    sides = F.explode(F.array(*(F.struct(F.lit(s).alias("side"), F.col(s).alias("score")) for s in ("a", "b"))))
    counts = cells.select(*PAIR, "responder", "rows", sides.alias("x")).groupBy(*PAIR, "x.side", "x.score").agg(
        F.sum(F.when(F.col("responder"), F.col("rows")).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("responder"), 0).otherwise(F.col("rows"))).alias("neg"),
    )
    ranked = cut_lineage(running_totals(cut_lineage(counts), [*PAIR, "side"], "score", ["pos", "neg"], totals_prefix="all_", split_rows=split_rows))
    placed = cells
    for side in ("a", "b"):
        # Twice the number of the other class on the right side.
        place = ranked.where(F.col("side") == side).select(
            *PAIR, F.col("score").alias(side), (2 * F.col("cum_neg") - F.col("neg")).alias(f"pos_{side}"),
            (2 * (F.col("all_pos") - F.col("cum_pos")) + F.col("pos")).alias(f"neg_{side}"),
        )
        placed = join_keys(placed, place, [*PAIR, side])
    sums = []
    for kind, mine in (("pos", F.col("responder")), ("neg", ~F.col("responder"))):
        rows = F.when(mine, F.col("rows")).otherwise(0).cast("decimal(18,0)")
        gap = (F.col(f"{kind}_a") - F.col(f"{kind}_b")).cast("decimal(18,0)")
        sums += [F.sum(rows).cast(EXACT).alias(kind), F.sum((rows * gap).cast(EXACT)).alias(f"{kind}_gap"), F.sum((rows * (gap * gap)).cast(EXACT)).alias(f"{kind}_square")]
        if kind == "pos":
            sums += [F.sum((rows * F.col(f"pos_{s}").cast("decimal(18,0)")).cast(EXACT)).cast("double").alias(f"sum_{s}") for s in ("a", "b")]
    found = placed.groupBy(*PAIR).agg(*sums)
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")

    def variance_of_mean(kind: str, own, other):
        spread = (F.col(kind) * F.col(f"{kind}_square")).cast(EXACT) - (F.col(f"{kind}_gap") * F.col(f"{kind}_gap")).cast(EXACT)
        return spread.cast("double") / (own * own * (own - 1) * 4 * other * other)

    error = F.when((pos > 1) & (neg > 1), F.sqrt(variance_of_mean("pos", pos, neg) + variance_of_mean("neg", neg, pos)))
    aucs = [F.when((pos > 0) & (neg > 0), F.col(f"sum_{s}") / (2 * pos * neg)).alias(f"auc_{s}") for s in ("a", "b")]
    tested = found.select(*PAIR, (F.col("pos") + F.col("neg")).cast("long").alias("customers"), *aucs, error.alias("std_error"))
    return tested.withColumn("z", F.when(F.col("std_error") > 0, (F.col("auc_a") - F.col("auc_b")) / F.col("std_error")))


def auc_difference_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Whether two candidates of a run differ in AUC by more than chance, per data set."""
    return auc_differences(scores_table(spark, folder))


def matched_scores(scores: DataFrame, models: Sequence[str] = presets.MODEL_ORDER) -> DataFrame:
    """One row per run, data set and customer whom all ``models`` scored: a column per model, ``champion`` and the label."""
    chosen = F.broadcast(champion_table(scores).select("run_id", "Champion_Model"))  # one row per run
    by_model = [F.max(F.when(F.col("model_name") == m, F.col("score"))).alias(m) for m in models]
    label = F.max(F.when(F.col("model_name") == models[0], F.when(F.col(LABEL) == 1, 1).otherwise(0))).alias(LABEL)
    champion = F.max(F.when(F.col("model_name") == F.col("Champion_Model"), F.col("score"))).alias("champion")
    return scores.join(chosen, "run_id").groupBy("run_id", "dataset", ID).agg(label, champion, *by_model).dropna(subset=[*models])


def blend_scores(scores: DataFrame, path: str, models: Sequence[str] = presets.MODEL_ORDER) -> DataFrame:
    """Learn one logistic blend of the models' scores per run on validation and judge it out of time.

    The objective is half the squared weights plus the sum of log losses.  Each run's blended
    out-of-time scores are written to ``path``.  Runs are few, so each has its own fit; one
    whose validation customers lack a class has no row.
    """
    spark = scores.sparkSession
    rows = cut_lineage(VectorAssembler(inputCols=[*models], outputCol="features").transform(matched_scores(scores, models)))
    judged = rows.where("dataset = 'Validation'").groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("p"))
    fits = []
    for run, n, _ in judged.where("p > 0 and p < n").collect():
        of_run = rows.where(F.col("run_id") == run)
        fit = LogisticRegression(labelCol=LABEL, regParam=1 / n, standardization=False, tol=1e-12, maxIter=500).fit(of_run.where("dataset = 'Validation'"))
        blended = fit.transform(of_run.where("dataset = 'OOT'")).withColumn("blend", vector_to_array("probability")[1])
        blended.select("run_id", ID, LABEL, "blend", "champion").write.mode("append" if fits else "overwrite").parquet(path)
        fits.append((run, n, float(fit.intercept), *fit.coefficients.toArray().tolist()))
    weights = ", ".join(f"w_{m} double" for m in models)
    found = spark.createDataFrame(fits, f"run_id string, validation_customers long, intercept double, {weights}")
    if not fits:
        return found.selectExpr("*", "0L as oot_customers", "cast(null as double) as blend_auc", "cast(null as double) as champion_auc")
    stored = spark.read.parquet(path)
    aucs = [roc_auc(stored, ["run_id"], score=s).select("run_id", F.col("rows").alias(f"{s}_rows"), F.col("auc").alias(f"{s}_auc")) for s in ("blend", "champion")]
    out = found.join(aucs[0], "run_id", "left").join(aucs[1], "run_id", "left")
    return out.select(*found.columns, F.coalesce("blend_rows", F.lit(0)).cast("long").alias("oot_customers"), "blend_auc", "champion_auc")


def blended_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of each run's blend of its five candidates, and its AUC beside the champion's."""
    return blend_scores(scores_table(spark, folder), job_dir(spark, "blends", folder_tag(folder), "oot_scores"))
