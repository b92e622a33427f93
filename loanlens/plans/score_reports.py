"""Reports over stored model scores: metrics, gains, deciles, champions and run reports.

The stored score table holds one row per run, model, data set and customer.  The
jobs here evaluate it per (run_id, model_name, dataset) group, choose each run's
champion on validation AUC and write the run's report tables.  Each job takes a
data folder and returns a DataFrame; the SQL constants state the same results for
DuckDB over the same tables and serve as the tests' expected answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.numeric import safe_ratio
from loanlens.operators import evaluation as ev
from loanlens.operators.approx import approx_auc, approx_quantile_edges
from loanlens.operators.joins import broadcast_if_small, join_keys
from loanlens.operators.selection import champions, leaderboard
from loanlens.session import cut_lineage, job_dir
from loanlens.sources.sinks import write_each_run
from loanlens.sources.tables import arrivals_table, branch_table, folder_tag, scores_table

GROUP = list(ev.GROUP)


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return scores_table(spark, folder)


def roc_auc_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC per run, model and data set, ties counting half."""
    return ev.roc_auc(_scores(spark, folder), GROUP)


def confusion_counts_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Actual against predicted class at 0.5, four rows per run, model and data set."""
    return ev.confusion_counts(_scores(spark, folder), GROUP)


def classification_metrics_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, precision, recall and F1 at 0.5 per run, model and data set."""
    return ev.classification_metrics(_scores(spark, folder), GROUP)


def ks_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Kolmogorov-Smirnov separation at distinct scores per run, model and data set."""
    return ev.ks_statistic(_scores(spark, folder), GROUP)


def top_decile_lift_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Response rate of the top tenth over the overall rate, ties broken by customer id."""
    return ev.top_decile_lift(_scores(spark, folder), GROUP)


def _metric_rows(scores: DataFrame) -> DataFrame:
    m = ev.evaluate(scores, GROUP)
    return m.select(
        "run_id", F.col("dataset").alias("Dataset"), F.col("model_name").alias("Model"),
        "AUC", "Accuracy", "Precision", "Recall", "F1", "KS", "Lift_Top10",
    )


def model_metric_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One rounded metrics row per run, model and data set."""
    return _metric_rows(_scores(spark, folder))


def cumulative_gains_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Running responder and non-responder shares from the top score down."""
    return ev.cumulative_gains(_scores(spark, folder), GROUP)


def score_deciles_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Every scored row with its decile of interpolated score quantiles, 10 lowest."""
    return ev.score_deciles(_scores(spark, folder), GROUP, keep=["DUMMY_ID"]).select(
        *GROUP, "DUMMY_ID", "score", "Decile"
    )


def _decile_rows(scores: DataFrame) -> DataFrame:
    d = ev.decile_analysis(scores, GROUP)
    return d.select(
        "run_id", F.col("model_name").alias("Model"), F.col("dataset").alias("Dataset"), "Decile", "Count",
        "Responders", "Avg_Score", "Response_Rate", "Cumulative_Responders", "Cumulative_Rate", "Lift",
    )


def decile_table_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Decile table per run, model and data set."""
    return _decile_rows(_scores(spark, folder))


def top_fraction_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """The highest-scoring tenth of rows per run, model and data set."""
    return ev.top_fraction(_scores(spark, folder), GROUP).select(
        *GROUP, "DUMMY_ID", "score", "Response", "position"
    )


def classified_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored score with its predicted class at 0.5 (0.5 itself is class 1)."""
    s = _scores(spark, folder)
    return s.select(*GROUP, "DUMMY_ID", "score", ev.classify("score").alias("predicted_class"))


def _validation_auc(scores: DataFrame) -> DataFrame:
    auc = ev.roc_auc(scores.where(F.col("dataset") == "Validation"), ["run_id", "model_name"])
    return auc.select("run_id", F.col("model_name").alias("Model"), ev.round_half_even("auc", 4).alias("AUC"))


def champion_table(scores: DataFrame) -> DataFrame:
    """Champion per run on rounded validation AUC; ties to the earlier declared model."""
    return champions(_validation_auc(scores))


def champion_by_validation_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's champion model and its rounded validation AUC."""
    return champion_table(_scores(spark, folder))


def _leaderboard(scores: DataFrame) -> DataFrame:
    m = _metric_rows(scores.where(F.col("dataset") == "Validation"))
    return leaderboard(m).select(
        "run_id", "Dataset", "Model", "AUC", "Accuracy", "Precision", "Recall", "F1", "KS", "Lift_Top10", "rank"
    )


def validation_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, every model's validation metrics row ranked by AUC."""
    return _leaderboard(_scores(spark, folder))


def _champion_scores(scores: DataFrame, champs: DataFrame) -> DataFrame:
    keys = champs.select("run_id", F.col("Champion_Model").alias("model_name"))
    return join_keys(scores, keys, ["run_id", "model_name"])


def _champions_fixed(scores: DataFrame) -> DataFrame:
    """Champion table with its lineage cut, so later reports do not re-evaluate every model."""
    return cut_lineage(champion_table(scores))


def champion_oot_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-time metrics row of each run's champion, chosen on validation only.

    Also writes the champion's OOT confusion counts and deciles with the run's report.
    """
    scores = _scores(spark, folder)
    champs = _champions_fixed(scores)
    champ_scores = _champion_scores(scores, champs).where(F.col("dataset") == "OOT")
    runs = [r["run_id"] for r in champs.select("run_id").collect()]
    out = job_dir(spark, "run_reports", folder_tag(folder))
    write_each_run(_confusion_rows(champ_scores), f"{out}/confusion_oot", "run_id", runs)
    write_each_run(_decile_rows(champ_scores), f"{out}/deciles_oot", "run_id", runs)
    return _metric_rows(champ_scores)


def _confusion_rows(champ_scores: DataFrame) -> DataFrame:
    return ev.confusion_counts(champ_scores, GROUP)


def champion_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Decile tables of each run's champion on validation and on OOT rows."""
    scores = _scores(spark, folder)
    return _decile_rows(_champion_scores(scores, _champions_fixed(scores)))


def champion_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of each run's champion on validation and on OOT rows."""
    scores = _scores(spark, folder)
    return _confusion_rows(_champion_scores(scores, _champions_fixed(scores)))


def _run_summary(scores: DataFrame, champs: DataFrame) -> DataFrame:
    per_run = scores.groupBy("run_id").agg(
        F.date_format(F.max("scored_at"), "yyyy-MM-dd HH:mm:ss").alias("Run_Timestamp"),
        F.count_distinct("model_name").cast("int").alias("Model_Count"),
    )
    champ_rows = (
        ev.scored_rows(_champion_scores(scores, champs))
        .groupBy("run_id")
        .agg(
            F.count_if(F.col("dataset") == "Validation").alias("Validation_Rows"),
            F.count_if(F.col("dataset") == "OOT").alias("OOT_Rows"),
        )
    )
    s = join_keys(join_keys(champs.select("run_id", "Champion_Model"), per_run, ["run_id"]), champ_rows, ["run_id"], "left")
    return s.select(
        "run_id", "Champion_Model", "Run_Timestamp",
        F.coalesce("Validation_Rows", F.lit(0)).cast("long").alias("Validation_Rows"),
        F.coalesce("OOT_Rows", F.lit(0)).cast("long").alias("OOT_Rows"),
        "Model_Count", F.lit(None).cast("int").alias("Feature_Count"),
    )


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run metadata: champion, run time and the rows it was judged on."""
    scores = _scores(spark, folder)
    return _run_summary(scores, _champions_fixed(scores))


def run_report_tables(scores: DataFrame) -> dict[str, DataFrame]:
    """The seven report tables of every run in a score table, by report name."""
    champs = _champions_fixed(scores)
    champ_scores = _champion_scores(scores, champs)
    val = champ_scores.where(F.col("dataset") == "Validation")
    oot = champ_scores.where(F.col("dataset") == "OOT")
    return {
        "metrics_validation": _leaderboard(scores),
        "metrics_oot": _metric_rows(oot),
        "deciles_validation": _decile_rows(val),
        "deciles_oot": _decile_rows(oot),
        "confusion_validation": _confusion_rows(val),
        "confusion_oot": _confusion_rows(oot),
        "metadata": _run_summary(scores, champs),
    }


def save_run_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write each run's report tables partitioned by run_id and return what was written.

    Partitions are overwritten dynamically, so rerunning a run replaces only its own
    partition and leaves other runs untouched.  The returned counts are read back
    from the written tables.
    """
    scores = _scores(spark, folder)
    out = out_dir or job_dir(spark, "run_reports", folder_tag(folder))
    runs = scores.select("run_id").distinct()
    names = [r["run_id"] for r in runs.collect()]
    counts = []
    for name, table in run_report_tables(scores).items():
        path = f"{out}/{name}"
        write_each_run(cut_lineage(table), path, "run_id", names)
        written = spark.read.parquet(path)
        c = join_keys(written, runs, ["run_id"]).groupBy("run_id").agg(F.count(F.lit(1)).alias("row_count"))
        counts.append(c.select("run_id", F.lit(name).alias("report"), F.col("row_count").cast("long")))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def region_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC and response rate of every model per branch region.

    Scores are pre-aggregated per group, region and distinct score before any
    ranking, so the hot branch collapses into counts; the branch lookup is
    broadcast after a size check.
    """
    scores = _scores(spark, folder)
    branches = broadcast_if_small(branch_table(spark, folder).select(F.col("branch_code").alias("BRANCH_CODE"), "region"))
    rows = scores.join(branches, "BRANCH_CODE", "left")
    by = [*GROUP, "region"]
    auc = ev.roc_auc(rows, by)
    return auc.select(
        *by, "rows", "responders",
        (F.col("responders") / F.col("rows")).alias("response_rate"),
        "auc",
    )


def approx_auc_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate ROC AUC per run, model and data set from a bounded score histogram."""
    return approx_auc(_scores(spark, folder), GROUP)


def approx_decile_edges_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate score quantiles at 0.1 to 0.9 per run, model and data set."""
    return approx_quantile_edges(_scores(spark, folder), GROUP)


def champion_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Champion AUC on out-of-time customers by branch region and month of arrival.

    A customer who arrived more than once counts in the first month; unknown regions
    and months are groups of their own.
    """
    scores = _scores(spark, folder)
    champs = _champions_fixed(scores)
    branches = broadcast_if_small(branch_table(spark, folder).select(F.col("branch_code").alias("BRANCH_CODE"), "region"))
    months = arrivals_table(spark, folder).groupBy("DUMMY_ID").agg(F.date_format(F.min("arrived_on"), "yyyy-MM").alias("arrival_month"))
    rows = _champion_scores(scores, champs).where(F.col("dataset") == "OOT").join(branches, "BRANCH_CODE", "left").join(months, "DUMMY_ID", "left")
    auc = ev.roc_auc(rows, ["run_id", "model_name", "region", "arrival_month"])
    return auc.select(
        "run_id", F.col("model_name").alias("Champion_Model"), "region", "arrival_month", "rows", "responders",
        (F.col("responders") / F.col("rows")).alias("response_rate"), "auc",
    )


def champion_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Each champion's threshold of best F1 on validation, with its results there and out of time.

    Equal F1 goes to the greater score.  Both steps read the gains table, so every
    distinct score is tried without another pass over the rows.
    """
    scores = _scores(spark, folder)
    gains = cut_lineage(ev.gains_table(_champion_scores(scores, _champions_fixed(scores)), GROUP))
    f1 = F.lit(2.0) * F.col("cum_responders") / (F.col("cum_rows") + F.col("total_pos"))
    best = gains.where(F.col("dataset") == "Validation").groupBy("run_id").agg(F.max(F.struct(f1.alias("f1"), "score")).alias("best"))
    flagged = F.col("score") >= F.col("threshold")
    cells = (
        join_keys(gains, best.select("run_id", F.col("best.score").alias("threshold")), ["run_id"])
        .groupBy(*GROUP, "threshold")
        .agg(
            F.coalesce(F.sum(F.when(flagged, F.col("rows"))), F.lit(0)).alias("flagged"),
            F.coalesce(F.sum(F.when(flagged, F.col("responders"))), F.lit(0)).alias("hits"),
            F.sum("responders").alias("responders"),
        )
    )
    return cells.select(
        "run_id", F.col("model_name").alias("Model"), F.col("dataset").alias("Dataset"), "threshold", "flagged",
        safe_ratio(F.col("hits"), F.col("flagged")).alias("precision"),
        safe_ratio(F.col("hits"), F.col("responders")).alias("recall"),
        safe_ratio(F.lit(2.0) * F.col("hits"), F.col("flagged") + F.col("responders")).alias("f1"),
    )


def run_decile_migration(spark: SparkSession, folder: str) -> DataFrame:
    """How out-of-time customers move between the deciles of successive runs' champions.

    Runs follow each other by their latest scoring time.  One row per pair of runs and
    pair of deciles, with the customers and, of these, the later run's responders.
    """
    scores = _scores(spark, folder)
    times = scores.groupBy("run_id").agg(F.max("scored_at").alias("scored_at"))
    later = F.lead("run_id").over(Window.orderBy("scored_at", "run_id")).alias("later_run")
    follows = times.select(F.col("run_id").alias("earlier_run"), later).where("later_run is not null")
    oot = _champion_scores(scores, _champions_fixed(scores)).where(F.col("dataset") == "OOT")
    deciles = cut_lineage(ev.score_deciles(oot, GROUP, keep=["DUMMY_ID", "Response"]).select("run_id", "DUMMY_ID", "Response", "Decile"))
    before = deciles.select(F.col("run_id").alias("earlier_run"), "DUMMY_ID", F.col("Decile").alias("earlier_decile")).join(follows, "earlier_run")
    after = deciles.select(F.col("run_id").alias("later_run"), "DUMMY_ID", "Response", F.col("Decile").alias("later_decile"))
    return before.join(after, ["later_run", "DUMMY_ID"]).groupBy("earlier_run", "later_run", "earlier_decile", "later_decile").agg(
        F.count("*").alias("customers"), F.count_if(F.col("Response") == 1).alias("responders")
    )


# ---------------------------------------------------------------------------
# Expected answers in DuckDB SQL over the same tables.
# ---------------------------------------------------------------------------

_SCORED = """scored AS (
  SELECT run_id, model_name, dataset, DUMMY_ID, BRANCH_CODE, Response, score, scored_at
  FROM model_scores WHERE score IS NOT NULL
)"""

_AUC_BODY = """ranked AS (
  SELECT run_id, model_name, dataset, Response,
         rank() OVER (PARTITION BY run_id, model_name, dataset ORDER BY score)
           + (count(*) OVER (PARTITION BY run_id, model_name, dataset, score) - 1) / 2.0 AS r
  FROM scored
), auc_agg AS (
  SELECT run_id, model_name, dataset, count(*) AS n,
         count(*) FILTER (WHERE Response = 1) AS p,
         sum(r) FILTER (WHERE Response = 1) AS rank_sum
  FROM ranked GROUP BY run_id, model_name, dataset
), auc AS (
  SELECT run_id, model_name, dataset, n AS rows, p AS responders,
         CASE WHEN p = 0 OR n = p THEN NULL
              ELSE CAST((rank_sum - p * (p + 1) / 2.0) / (p * (n - p)) AS DOUBLE) END AS auc
  FROM auc_agg
)"""

_CELLS = """cells AS (
  SELECT run_id, model_name, dataset,
         count(*) FILTER (WHERE Response = 1 AND score >= 0.5) AS tp,
         count(*) FILTER (WHERE Response <> 1 AND score >= 0.5) AS fp,
         count(*) FILTER (WHERE Response = 1 AND score < 0.5) AS fn,
         count(*) FILTER (WHERE Response <> 1 AND score < 0.5) AS tn
  FROM scored GROUP BY run_id, model_name, dataset
), metrics AS (
  SELECT run_id, model_name, dataset,
         CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
  FROM cells
), metrics_f1 AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                 ELSE 2.0 * precision * recall / (precision + recall) END AS f1
  FROM metrics
)"""

_KS = """score_counts AS (
  SELECT run_id, model_name, dataset, score, count(*) AS rows,
         count(*) FILTER (WHERE Response = 1) AS pos
  FROM scored GROUP BY run_id, model_name, dataset, score
), gains AS (
  SELECT *,
    sum(pos) OVER w AS cp, sum(rows - pos) OVER w AS cn,
    sum(pos) OVER g AS tp_all, sum(rows - pos) OVER g AS tn_all
  FROM score_counts
  WINDOW w AS (PARTITION BY run_id, model_name, dataset ORDER BY score DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         g AS (PARTITION BY run_id, model_name, dataset)
), ks AS (
  SELECT run_id, model_name, dataset,
         CASE WHEN max(tp_all) = 0 OR max(tn_all) = 0 THEN NULL
              ELSE CAST(max(abs(cp / tp_all - cn / tn_all)) AS DOUBLE) END AS ks
  FROM gains GROUP BY run_id, model_name, dataset
)"""

_LIFT = """ordered AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, model_name, dataset ORDER BY score DESC, DUMMY_ID) AS position,
         count(*) OVER (PARTITION BY run_id, model_name, dataset) AS n
  FROM scored
), lift AS (
  SELECT run_id, model_name, dataset, CAST(max(n) // 10 AS BIGINT) AS k,
         CASE WHEN max(n) < 10 OR count(*) FILTER (WHERE Response = 1) = 0 THEN NULL
              ELSE CAST((sum(Response) FILTER (WHERE position <= n // 10) / (max(n) // 10))
                        / (sum(Response) / max(n)) AS DOUBLE) END AS lift
  FROM ordered GROUP BY run_id, model_name, dataset
)"""

_EVAL = """evaluated AS (
  SELECT a.run_id, a.dataset AS Dataset, a.model_name AS Model,
         round_even(a.auc, 4) AS AUC, round_even(m.accuracy, 4) AS Accuracy,
         round_even(m.precision, 4) AS Precision, round_even(m.recall, 4) AS Recall,
         round_even(m.f1, 4) AS F1, round_even(k.ks, 4) AS KS, round_even(l.lift, 2) AS Lift_Top10
  FROM auc a
  JOIN metrics_f1 m USING (run_id, model_name, dataset)
  JOIN ks k USING (run_id, model_name, dataset)
  JOIN lift l USING (run_id, model_name, dataset)
)"""

_MODEL_IDX = """CASE {m} WHEN 'logistic' THEN 0 WHEN 'decision_tree' THEN 1 WHEN 'random_forest' THEN 2
      WHEN 'boosted_deep' THEN 3 WHEN 'boosted_light' THEN 4 ELSE 5 END"""

_CHAMPION = """val_auc AS (
  SELECT run_id, model_name, round_even(auc, 4) AS AUC FROM auc WHERE dataset = 'Validation'
), champion AS (
  SELECT run_id, model_name AS Champion_Model, AUC FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY AUC DESC, """ + _MODEL_IDX.format(m="model_name") + """, model_name) AS rk
    FROM val_auc WHERE AUC IS NOT NULL) WHERE rk = 1
)"""

_DECILES = """sorted AS (
  SELECT run_id, model_name, dataset, score,
         row_number() OVER (PARTITION BY run_id, model_name, dataset ORDER BY score) - 1 AS pos,
         count(*) OVER (PARTITION BY run_id, model_name, dataset) AS n
  FROM scored
), grp AS (
  SELECT DISTINCT run_id, model_name, dataset, n FROM sorted
), targets AS (
  SELECT run_id, model_name, dataset, n, i,
         ((n - 1) * i) // 10 AS lo,
         ((n - 1) * i) // 10 + CASE WHEN ((n - 1) * i) % 10 = 0 THEN 0 ELSE 1 END AS hi,
         CAST(((n - 1) * i) % 10 AS DOUBLE) / CAST(10 AS DOUBLE) AS frac
  FROM (SELECT run_id, model_name, dataset, n, unnest(range(0, 11)) AS i FROM grp)
), edge_values AS (
  SELECT t.run_id, t.model_name, t.dataset, a.score + (b.score - a.score) * t.frac AS e
  FROM targets t
  JOIN sorted a ON a.run_id = t.run_id AND a.model_name = t.model_name AND a.dataset = t.dataset AND a.pos = t.lo
  JOIN sorted b ON b.run_id = t.run_id AND b.model_name = t.model_name AND b.dataset = t.dataset AND b.pos = t.hi
), edges AS (
  SELECT run_id, model_name, dataset, list_sort(list_distinct(list(e))) AS edges
  FROM edge_values GROUP BY run_id, model_name, dataset
), deciles AS (
  SELECT s.run_id, s.model_name, s.dataset, s.DUMMY_ID, s.score, s.Response,
         CAST(11 - greatest(1, (SELECT count(*) FROM unnest(d.edges) AS u(e) WHERE u.e < s.score)) AS INTEGER) AS Decile
  FROM scored s JOIN edges d USING (run_id, model_name, dataset)
  WHERE len(d.edges) >= 2
), decile_table AS (
  SELECT run_id, model_name AS Model, dataset AS Dataset, Decile, Count, Responders, Avg_Score, Response_Rate,
         Cumulative_Responders,
         CASE WHEN sum(Responders) OVER g = 0 THEN NULL
              ELSE CAST(Cumulative_Responders / sum(Responders) OVER g AS DOUBLE) END AS Cumulative_Rate,
         CASE WHEN avg(Response_Rate) OVER g = 0 THEN NULL
              ELSE CAST(Response_Rate / avg(Response_Rate) OVER g AS DOUBLE) END AS Lift
  FROM (
    SELECT *, CAST(sum(Responders) OVER (PARTITION BY run_id, model_name, dataset ORDER BY Decile
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS Cumulative_Responders
    FROM (
      SELECT run_id, model_name, dataset, Decile, count(*) AS Count, CAST(sum(Response) AS BIGINT) AS Responders,
             avg(score) AS Avg_Score, sum(Response) / count(*) AS Response_Rate
      FROM deciles GROUP BY run_id, model_name, dataset, Decile))
  WINDOW g AS (PARTITION BY run_id, model_name, dataset)
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


ROC_AUC_SQL = _with(_SCORED, _AUC_BODY) + "SELECT run_id, model_name, dataset, rows, responders, auc FROM auc"

CONFUSION_COUNTS_SQL = _with(_SCORED, _CELLS) + """
SELECT run_id, model_name, dataset, 'Non-Response' AS actual, 'Non-Response' AS predicted, tn AS count FROM cells
UNION ALL SELECT run_id, model_name, dataset, 'Non-Response', 'Response', fp FROM cells
UNION ALL SELECT run_id, model_name, dataset, 'Response', 'Non-Response', fn FROM cells
UNION ALL SELECT run_id, model_name, dataset, 'Response', 'Response', tp FROM cells"""

CLASSIFICATION_METRICS_SQL = _with(_SCORED, _CELLS) + (
    "SELECT run_id, model_name, dataset, CAST(accuracy AS DOUBLE) AS accuracy, CAST(precision AS DOUBLE) AS precision,"
    " CAST(recall AS DOUBLE) AS recall, CAST(f1 AS DOUBLE) AS f1 FROM metrics_f1"
)

KS_STATISTIC_SQL = _with(_SCORED, _KS) + "SELECT run_id, model_name, dataset, ks FROM ks"

TOP_DECILE_LIFT_SQL = _with(_SCORED, _LIFT) + "SELECT run_id, model_name, dataset, k, lift FROM lift"

EVALUATE_MODEL_ROWS_SQL = _with(_SCORED, _AUC_BODY, _CELLS, _KS, _LIFT, _EVAL) + "SELECT * FROM evaluated"

CUMULATIVE_GAINS_SQL = _with(_SCORED, _KS) + """
SELECT run_id, model_name, dataset, score, CAST(rows AS BIGINT) AS rows, CAST(pos AS BIGINT) AS responders,
       CASE WHEN tp_all = 0 THEN NULL ELSE CAST(cp / tp_all AS DOUBLE) END AS cum_responder_share,
       CASE WHEN tn_all = 0 THEN NULL ELSE CAST(cn / tn_all AS DOUBLE) END AS cum_nonresponder_share
FROM gains"""

SCORE_DECILES_SQL = _with(_SCORED, _DECILES) + "SELECT run_id, model_name, dataset, DUMMY_ID, score, Decile FROM deciles"

DECILE_ANALYSIS_SQL = _with(_SCORED, _DECILES) + "SELECT * FROM decile_table"

TOP_FRACTION_ROWS_SQL = _with(_SCORED, _LIFT) + """
SELECT run_id, model_name, dataset, DUMMY_ID, score, Response, CAST(position AS INTEGER) AS position
FROM ordered WHERE position <= n // 10"""

CLASSIFY_AT_THRESHOLD_SQL = """
SELECT run_id, model_name, dataset, DUMMY_ID, score,
       CAST(CASE WHEN score IS NULL THEN NULL WHEN score >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS predicted_class
FROM model_scores"""

CHAMPION_BY_AUC_SQL = _with(_SCORED, _AUC_BODY, _CHAMPION) + "SELECT run_id, Champion_Model, AUC FROM champion"

MODEL_LEADERBOARD_SQL = _with(_SCORED, _AUC_BODY, _CELLS, _KS, _LIFT, _EVAL) + """
SELECT *, CAST(row_number() OVER (PARTITION BY run_id ORDER BY AUC DESC NULLS LAST, """ + _MODEL_IDX.format(m="Model") + """, Model) AS INTEGER) AS rank
FROM evaluated WHERE Dataset = 'Validation'"""

CHAMPION_OOT_REPORT_SQL = _with(_SCORED, _AUC_BODY, _CELLS, _KS, _LIFT, _EVAL, _CHAMPION) + """
SELECT e.* FROM evaluated e JOIN champion c ON e.run_id = c.run_id AND e.Model = c.Champion_Model
WHERE e.Dataset = 'OOT'"""

CHAMPION_DECILE_REPORT_SQL = _with(_SCORED, _AUC_BODY, _CHAMPION, _DECILES) + """
SELECT d.* FROM decile_table d JOIN champion c ON d.run_id = c.run_id AND d.Model = c.Champion_Model"""

CHAMPION_CONFUSION_REPORT_SQL = _with(_SCORED, _AUC_BODY, _CHAMPION, _CELLS) + """, champ_cells AS (
  SELECT x.* FROM cells x JOIN champion c ON x.run_id = c.run_id AND x.model_name = c.Champion_Model)
SELECT run_id, model_name, dataset, 'Non-Response' AS actual, 'Non-Response' AS predicted, tn AS count FROM champ_cells
UNION ALL SELECT run_id, model_name, dataset, 'Non-Response', 'Response', fp FROM champ_cells
UNION ALL SELECT run_id, model_name, dataset, 'Response', 'Non-Response', fn FROM champ_cells
UNION ALL SELECT run_id, model_name, dataset, 'Response', 'Response', tp FROM champ_cells"""

RUN_SUMMARY_SQL = _with(_SCORED, _AUC_BODY, _CHAMPION) + """
SELECT c.run_id, c.Champion_Model,
       strftime(max(m.scored_at), '%Y-%m-%d %H:%M:%S') AS Run_Timestamp,
       count(*) FILTER (WHERE m.model_name = c.Champion_Model AND m.dataset = 'Validation' AND m.score IS NOT NULL) AS Validation_Rows,
       count(*) FILTER (WHERE m.model_name = c.Champion_Model AND m.dataset = 'OOT' AND m.score IS NOT NULL) AS OOT_Rows,
       CAST(count(DISTINCT m.model_name) AS INTEGER) AS Model_Count,
       CAST(NULL AS INTEGER) AS Feature_Count
FROM champion c JOIN model_scores m ON m.run_id = c.run_id
GROUP BY c.run_id, c.Champion_Model"""

REGION_MODEL_METRICS_SQL = """
WITH scored AS (
  SELECT s.run_id, s.model_name, s.dataset, b.region, s.Response, s.score
  FROM model_scores s LEFT JOIN branch_master b ON s.BRANCH_CODE = b.branch_code
  WHERE s.score IS NOT NULL
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY run_id, model_name, dataset, region ORDER BY score)
            + (count(*) OVER (PARTITION BY run_id, model_name, dataset, region, score) - 1) / 2.0 AS r
  FROM scored
), agg AS (
  SELECT run_id, model_name, dataset, region, count(*) AS n,
         count(*) FILTER (WHERE Response = 1) AS p,
         sum(r) FILTER (WHERE Response = 1) AS rank_sum
  FROM ranked GROUP BY run_id, model_name, dataset, region
)
SELECT run_id, model_name, dataset, region, n AS rows, p AS responders, CAST(p / n AS DOUBLE) AS response_rate,
       CASE WHEN p = 0 OR n = p THEN NULL
            ELSE CAST((rank_sum - p * (p + 1) / 2.0) / (p * (n - p)) AS DOUBLE) END AS auc
FROM agg"""

CHAMPION_STABILITY_SQL = _with(_SCORED, _AUC_BODY, _CHAMPION) + """, arrived AS (
  SELECT DUMMY_ID, strftime(min(arrived_on), '%Y-%m') AS arrival_month FROM oot_arrivals GROUP BY DUMMY_ID
), placed AS (
  SELECT s.run_id, c.Champion_Model, b.region, a.arrival_month, s.score, s.Response
  FROM scored s JOIN champion c ON c.run_id = s.run_id AND c.Champion_Model = s.model_name
  LEFT JOIN branch_master b ON b.branch_code = s.BRANCH_CODE LEFT JOIN arrived a ON a.DUMMY_ID = s.DUMMY_ID
  WHERE s.dataset = 'OOT'
), placed_ranks AS (
  SELECT *, rank() OVER (PARTITION BY run_id, region, arrival_month ORDER BY score)
    + (count(*) OVER (PARTITION BY run_id, region, arrival_month, score) - 1) / 2.0 AS r FROM placed
)
SELECT run_id, Champion_Model, region, arrival_month, count(*) AS rows, count(*) FILTER (WHERE Response = 1) AS responders,
       count(*) FILTER (WHERE Response = 1) / count(*) AS response_rate,
       CASE WHEN count(*) FILTER (WHERE Response = 1) IN (0, count(*)) THEN NULL
            ELSE CAST((sum(r) FILTER (WHERE Response = 1) - count(*) FILTER (WHERE Response = 1) * (count(*) FILTER (WHERE Response = 1) + 1) / 2.0)
              / (count(*) FILTER (WHERE Response = 1) * count(*) FILTER (WHERE Response <> 1)) AS DOUBLE) END AS auc
FROM placed_ranks GROUP BY ALL"""

CHAMPION_THRESHOLDS_SQL = _with(_SCORED, _AUC_BODY, _CHAMPION) + """, judged AS (
  SELECT s.* FROM scored s JOIN champion c ON c.run_id = s.run_id AND c.Champion_Model = s.model_name
), tried AS (
  SELECT t.run_id, t.score AS threshold,
         2.0::DOUBLE * count(*) FILTER (WHERE Response = 1 AND j.score >= t.score)
           / (count(*) FILTER (WHERE j.score >= t.score) + count(*) FILTER (WHERE Response = 1)) AS f1
  FROM (SELECT DISTINCT run_id, score FROM judged WHERE dataset = 'Validation') t
  JOIN judged j ON j.run_id = t.run_id AND j.dataset = 'Validation' GROUP BY t.run_id, t.score
), chosen AS (
  SELECT run_id, threshold FROM tried QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold DESC) = 1
), threshold_cells AS (
  SELECT run_id, model_name, dataset, threshold, count(*) FILTER (WHERE score >= threshold) AS flagged,
         count(*) FILTER (WHERE score >= threshold AND Response = 1) AS hits, count(*) FILTER (WHERE Response = 1) AS responders
  FROM judged JOIN chosen USING (run_id) GROUP BY ALL
)
SELECT run_id, model_name AS Model, dataset AS Dataset, threshold, flagged, coalesce(hits / nullif(flagged, 0), 0) AS precision,
       coalesce(hits / nullif(responders, 0), 0) AS recall, coalesce(2 * hits / nullif(flagged + responders, 0), 0) AS f1
FROM threshold_cells"""

RUN_DECILE_MIGRATION_SQL = _with(_SCORED, _AUC_BODY, _CHAMPION, _DECILES) + """, follows AS (
  SELECT run_id AS earlier_run, lead(run_id) OVER (ORDER BY max(scored_at), run_id) AS later_run FROM model_scores GROUP BY run_id
), champion_places AS (
  SELECT d.* FROM deciles d JOIN champion c ON c.run_id = d.run_id AND c.Champion_Model = d.model_name WHERE d.dataset = 'OOT'
)
SELECT f.earlier_run, f.later_run, a.Decile AS earlier_decile, b.Decile AS later_decile, count(*) AS customers,
       count(*) FILTER (WHERE b.Response = 1) AS responders
FROM follows f JOIN champion_places a ON a.run_id = f.earlier_run
JOIN champion_places b ON b.run_id = f.later_run AND b.DUMMY_ID = a.DUMMY_ID GROUP BY ALL"""
