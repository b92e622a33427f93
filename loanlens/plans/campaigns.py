"""Plan campaigns from stored scores: whom to call, and how many responders to expect."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import presets
from loanlens.operators.evaluation import scored_rows, top_fraction
from loanlens.operators.joins import broadcast_if_small, join_keys
from loanlens.operators.profiling import eligibility
from loanlens.operators.ranking import positions
from loanlens.plans.score_reports import CHAMPION_BY_AUC_SQL, champion_table
from loanlens.session import cut_lineage, job_dir
from loanlens.sources.tables import branch_table, folder_tag, oot_table, scores_table

ID, LABEL = presets.ID_COL, presets.LABEL_COL

CALL_LIST_SQL = f"""
WITH champion AS ({CHAMPION_BY_AUC_SQL}),
latest AS (SELECT run_id FROM model_scores GROUP BY run_id ORDER BY max(scored_at) DESC, run_id DESC LIMIT 1),
eligible AS (
    SELECT DISTINCT DUMMY_ID FROM customer_pl_oot
    WHERE AGE BETWEEN 18 AND 80 AND OFFER_AMT > 0 AND FINAL_IRR BETWEEN 0 AND 50
),
candidates AS (
    SELECT s.DUMMY_ID, s.BRANCH_CODE, s.score, count(*) OVER () AS n,
        row_number() OVER (ORDER BY s.score DESC, s.DUMMY_ID) AS position
    FROM model_scores s
    JOIN latest l ON l.run_id = s.run_id
    JOIN champion c ON c.run_id = s.run_id AND c.Champion_Model = s.model_name
    JOIN eligible e ON e.DUMMY_ID = s.DUMMY_ID
    WHERE s.dataset = 'OOT' AND s.score IS NOT NULL
)
SELECT c.DUMMY_ID, c.BRANCH_CODE, b.region, b.city_tier, c.score, c.position,
    row_number() OVER (PARTITION BY c.BRANCH_CODE ORDER BY c.position) AS branch_position
FROM candidates c LEFT JOIN branch_master b ON b.branch_code = c.BRANCH_CODE
WHERE c.position <= c.n // 10
"""


def champion_rows(scores: DataFrame) -> DataFrame:
    """The scored rows of each run's champion."""
    champions = champion_table(scores).select("run_id", F.col("Champion_Model").alias("model_name"))
    return join_keys(scored_rows(scores), champions, ["run_id", "model_name"])


def latest_run(scores: DataFrame) -> DataFrame:
    """The rows of the run that scored last; of several, the one with the greatest name."""
    latest = scores.groupBy("run_id").agg(F.max("scored_at").alias("at")).orderBy(F.desc("at"), F.desc("run_id")).limit(1)
    return join_keys(scores, latest.select("run_id"), ["run_id"])


def campaign_call_list(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the tenth of eligible out-of-time customers likeliest to respond.

    The latest run's champion ranks them, ties by id; ``branch_position`` is the order
    in which a branch calls its own.  A customer is eligible if any delivered row is.
    """
    scores = scores_table(spark, folder)
    eligible = oot_table(spark, folder).where(eligibility()).select(ID).distinct()
    candidates = champion_rows(latest_run(scores)).where("dataset = 'OOT'")
    first = cut_lineage(top_fraction(candidates.join(eligible, ID, "left_semi"), ["run_id"], keep=["BRANCH_CODE"]))
    ordered = positions(first, ["BRANCH_CODE"], "position", name="branch_position")
    branches = broadcast_if_small(branch_table(spark, folder).select(F.col("branch_code").alias("__code"), "region", "city_tier"))
    listed = ordered.join(branches, F.col("BRANCH_CODE") == F.col("__code"), "left").select(
        ID, "BRANCH_CODE", "region", "city_tier", "score", F.col("position").cast("long"), F.col("branch_position").cast("long"),
    )
    path = job_dir(spark, "campaigns", folder_tag(folder), "call_list")
    listed.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def calibrate(judged: DataFrame, rows: DataFrame, label: str = LABEL, score: str = "score") -> DataFrame:
    """Add ``calibrated_proba`` to ``rows``: the response rate that ``judged`` rows of such a score have.

    The rate never falls as the score rises (least squares over the judged rows), and is
    linear between neighbouring scores.  Tied scores are merged before the fit.
    """
    points = judged.groupBy(score).agg(F.avg(label).alias("rate"), F.count(F.lit(1)).cast("double").alias("rows"))
    fit = IsotonicRegression(featuresCol=score, labelCol="rate", weightCol="rows", predictionCol="calibrated_proba")
    return fit.fit(points).transform(rows)


def calibrated_rows(scores: DataFrame) -> DataFrame:
    """Calibrated out-of-time rows of each run's champion, fitted on its validation rows."""
    scores = cut_lineage(champion_rows(scores).select("run_id", "dataset", ID, LABEL, "score"))
    found = []
    for (run,) in scores.where("dataset = 'Validation'").select("run_id").distinct().collect():
        of_run = scores.where(F.col("run_id") == run)
        found.append(calibrate(of_run.where("dataset = 'Validation'"), of_run.where("dataset = 'OOT'").drop("dataset")))
    if not found:
        return scores.limit(0).drop("dataset").withColumn("calibrated_proba", F.col("score"))
    return reduce(DataFrame.unionByName, found)


def calibrated_oot_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Response probabilities of out-of-time customers, from each run's champion and its validation rows."""
    return calibrated_rows(scores_table(spark, folder)).select("run_id", ID, "score", "calibrated_proba")


def response_by_campaign(customers: DataFrame, deliveries: DataFrame, code: str = "CAMPAIGN_CODE") -> DataFrame:
    """Responders of each campaign beside the number that their calibrated scores let one expect.

    A customer counts once in every campaign that ``deliveries`` names for them, however often
    they were delivered; a missing code is a campaign of its own.
    """
    members = deliveries.select(ID, code).distinct()
    found = customers.join(members, ID).groupBy(code).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col(LABEL) == 1).alias("responders"),
        F.sum("calibrated_proba").alias("expected_responders"),
    )
    index = F.when(F.col("expected_responders") != 0, F.col("responders") / F.col("expected_responders"))
    return found.withColumn("response_index", index)


def campaign_response(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each campaign brought more responders than the latest champion's scores alone promise."""
    return response_by_campaign(calibrated_rows(latest_run(scores_table(spark, folder))), oot_table(spark, folder))
