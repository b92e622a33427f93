"""Profiling jobs over the labelled customer extracts.

Label balance, eligibility retention, missing values, tenure ranges, averages,
segment and branch response, distinct counts, correlations, money columns and
the derived columns.  Each job reads a data folder and returns a DataFrame; the
SQL constants state the same results for DuckDB over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import presets
from loanlens.functions.bands import add_derived_columns
from loanlens.functions.numeric import parse_decimal, round_half_away
from loanlens.operators import profiling as pf
from loanlens.operators.approx import approx_distinct_counts
from loanlens.operators.columns import align_to, log_columns, monetary_columns, shorten_name
from loanlens.operators.correlation import correlation_pairs, correlation_prune, pair_correlation
from loanlens.operators.joins import broadcast_if_small
from loanlens.operators.split import balanced_weights, split_rows_table
from loanlens.session import cut_lineage, job_dir
from loanlens.sources.tables import branch_table, folder_tag, oot_table, train_table

ID, LABEL = presets.ID_COL, presets.LABEL_COL


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and percent of rows per Response value of the training extract."""
    return pf.target_distribution(train_table(spark, folder))


def eligibility_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Rows passing the eligibility rule and their percent of the training extract."""
    return pf.filter_retention(train_table(spark, folder))


def eligible_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows passing the eligibility rule (key and label)."""
    return train_table(spark, folder).where(pf.eligibility()).select(ID, LABEL)


def missing_counts_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Null count of every training column except key and label, and the row count."""
    return pf.missing_profile(train_table(spark, folder))


def missing_counts_long(spark: SparkSession, folder: str) -> DataFrame:
    """Training columns with gaps: null count and percent."""
    return pf.missing_long(train_table(spark, folder))


def tenure_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Least and greatest tenure in months and in days."""
    return pf.column_ranges(train_table(spark, folder), [(presets.VINTAGE_COL, "v"), (presets.VINTAGE_DAYS_COL, "d")])


def average_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded mean offer, rate, obligation ratio and salary."""
    return pf.numeric_summary(train_table(spark, folder))


def new_vs_existing_response(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, share and response rate per NTB_TAG value exactly as stored."""
    return pf.grouped_response(train_table(spark, folder), "NTB_TAG")


def high_foir_response(spark: SparkSession, folder: str) -> DataFrame:
    """Size and response rate of customers with FOIR above 70."""
    df = train_table(spark, folder)
    return pf.cohort_response(
        df, F.col("FOIR") > F.lit(presets.HIGH_FOIR), count_name="high_foir_cnt", rate_name="response_rate_high_foir"
    )


def branch_response(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, share and response rate per sourcing branch with the branch's region and tier.

    Customers are aggregated per branch first (the hot branch collapses map-side),
    then the branch lookup is joined to the small per-branch table.
    """
    per_branch = pf.grouped_response(train_table(spark, folder), "BRANCH_CODE")
    lookup = broadcast_if_small(
        branch_table(spark, folder).select(F.col("branch_code").alias("BRANCH_CODE"), "region", "city_tier")
    )
    return per_branch.join(lookup, "BRANCH_CODE", "left").select(
        "BRANCH_CODE", "region", "city_tier", "cnt", "pct", "response_rate"
    )


def diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """The seven profiling reports of the raw training table as one long table.

    One row per report row: report number and name, row number within the report,
    and the row's values as JSON.  The five single-row reports (retention, missing
    counts, tenure ranges, averages, high-FOIR cohort) are read off one fused
    aggregation, so the table is scanned three times in all, not seven.
    """
    df = train_table(spark, folder)
    kept = pf.eligibility()
    cohort = F.coalesce(F.col("FOIR") > F.lit(presets.HIGH_FOIR), F.lit(False))
    miss_cols = pf.profile_columns(df)
    summary = pf.numeric_summary(df.limit(0)).columns
    fused = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        F.count_if(kept).alias("__kept"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"miss_{c}") for c in miss_cols],
        F.min(presets.VINTAGE_COL).alias("min_v"), F.max(presets.VINTAGE_COL).alias("max_v"),
        F.min(presets.VINTAGE_DAYS_COL).alias("min_d"), F.max(presets.VINTAGE_DAYS_COL).alias("max_d"),
        F.avg("OFFER_AMT").alias("__offer"), F.avg("FINAL_IRR").alias("__irr"),
        F.avg("FOIR").alias("__foir"), F.avg("FINAL_SALARY").alias("__salary"),
        F.count_if(cohort).alias("high_foir_cnt"), F.avg(F.when(cohort, F.col(LABEL))).alias("__cohort_rate"),
    )
    fused = cut_lineage(fused)  # one row, computed once; the five reports below read it

    single = {
        "filter_retention": [
            F.col("__kept").cast("long").alias("rows_kept"),
            F.when(F.col("__rows") > 0, round_half_away(F.lit(100.0) * F.col("__kept") / F.col("__rows"), 2)).alias("pct_kept"),
        ],
        "missing_values": [*[F.col(f"miss_{c}").cast("long").alias(f"miss_{c}") for c in miss_cols],
                           F.col("__rows").cast("long").alias("total_rows")],
        "vintage_ranges": [F.col(c) for c in ("min_v", "max_v", "min_d", "max_d")],
        "numeric_summary": [
            round_half_away("__offer", 2).alias(summary[0]), round_half_away("__irr", 4).alias(summary[1]),
            round_half_away("__foir", 4).alias(summary[2]), round_half_away("__salary", 2).alias(summary[3]),
        ],
        "high_foir": [F.col("high_foir_cnt").cast("long").alias("high_foir_cnt"),
                      round_half_away("__cohort_rate", 6).alias("response_rate_high_foir")],
    }
    order = ["target_distribution", "filter_retention", "missing_values", "vintage_ranges", "numeric_summary",
             "ntb_segment_response", "high_foir"]
    grouped = {
        "target_distribution": pf.target_distribution(df),
        "ntb_segment_response": pf.grouped_response(df, "NTB_TAG"),
    }
    out = None
    for i, name in enumerate(order):
        if name in grouped:
            rep = grouped[name]
            first = F.col(rep.columns[0])
            rows = rep.select(
                F.lit(i + 1).alias("report_no"), F.lit(name).alias("report"),
                F.row_number().over(Window.orderBy(first.asc_nulls_first())).alias("row_no"),
                F.to_json(F.struct(*rep.columns), {"ignoreNullFields": "false"}).alias("values"),
            )
        else:
            rows = fused.select(
                F.lit(i + 1).alias("report_no"), F.lit(name).alias("report"), F.lit(1).alias("row_no"),
                F.to_json(F.struct(*single[name]), {"ignoreNullFields": "false"}).alias("values"),
            )
        out = rows if out is None else out.unionByName(rows)
    return out


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct non-null values of every training column."""
    return pf.distinct_counts(train_table(spark, folder))


def distinct_values_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct non-null values of every training column (HyperLogLog++)."""
    return approx_distinct_counts(train_table(spark, folder))


def tenure_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of tenure in months and days over every row where both are present."""
    return pair_correlation(train_table(spark, folder), presets.VINTAGE_COL, presets.VINTAGE_DAYS_COL)


def tenure_complete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows with both tenure columns, the input of the redundancy check."""
    return pf.complete_cases(train_table(spark, folder), [ID, presets.VINTAGE_COL, presets.VINTAGE_DAYS_COL])


def redundancy_decision(train: DataFrame) -> DataFrame:
    """One row: the tenure pair, its correlation over all complete rows, the threshold and
    whether months are dropped (r above the threshold; undefined r keeps them)."""
    r = pair_correlation(train, presets.VINTAGE_COL, presets.VINTAGE_DAYS_COL)
    return r.select(
        F.lit(presets.VINTAGE_COL).alias("column_name"),
        F.lit(presets.VINTAGE_DAYS_COL).alias("partner"),
        "complete_rows",
        "r",
        F.lit(presets.VINTAGE_CORR_THRESHOLD).alias("threshold"),
        F.coalesce(F.col("r") > F.lit(presets.VINTAGE_CORR_THRESHOLD), F.lit(False)).alias("dropped"),
    )


def tenure_redundancy(spark: SparkSession, folder: str) -> DataFrame:
    """Whether tenure in months duplicates tenure in days: one row, ``r, drop_vintage``.

    Both tables are stored for later steps, without the months if they are dropped.
    """
    tables = {presets.TRAIN_TABLE: train_table(spark, folder), presets.OOT_TABLE: oot_table(spark, folder)}
    decision = cut_lineage(redundancy_decision(tables[presets.TRAIN_TABLE]).select("r", F.col("dropped").alias("drop_vintage")))
    dropped = [presets.VINTAGE_COL] if decision.first()["drop_vintage"] else []
    for name, table in tables.items():
        table.drop(*dropped).write.mode("overwrite").parquet(job_dir(spark, "tenure_checked", folder_tag(folder), name))
    return decision


def _numeric(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.LongType, T.DoubleType)) and f.name != ID]


def correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute Pearson r of every pair of numeric training columns, pairwise complete."""
    df = train_table(spark, folder)
    return correlation_pairs(df, _numeric(df)).select("col_a", "col_b", "n", "r")


def correlated_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric columns removed for |r| above 0.95 with an earlier column; never the label."""
    df = train_table(spark, folder)
    pairs = correlation_pairs(df, _numeric(df))
    return correlation_prune(pairs, presets.CORR_PRUNE_THRESHOLD, keep=[LABEL])


def constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Training columns with at most one distinct non-null value."""
    return pf.low_variety(train_table(spark, folder))


def mostly_missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Training columns null in more than half of the rows."""
    return pf.high_missing(train_table(spark, folder))


def money_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric training columns treated as money, with their distinct count and log column."""
    return monetary_columns(train_table(spark, folder))


def logged_money(spark: SparkSession, folder: str) -> DataFrame:
    """Key and the log columns of the training extract's money columns."""
    money = list(presets.LOGGED_MONEY)
    return log_columns(train_table(spark, folder).select(ID, *money), money)


def name_table(spark: SparkSession, folder: str) -> DataFrame:
    """Column names of both extracts with their 30-character short names; fails on a collision."""
    rows = []
    for table, df in (("customer_pl_train", train_table(spark, folder)), ("customer_pl_oot", oot_table(spark, folder))):
        seen = {}
        for i, c in enumerate(df.columns):
            s = shorten_name(c)
            if s.lower() in seen:
                raise ValueError(f"{table}: '{seen[s.lower()]}' and '{c}' collide as '{s}'")
            seen[s.lower()] = c
            rows.append((table, i + 1, c, s))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, short_name string")


def bureau_score_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Bureau score text as a number; text that is not a decimal number becomes null."""
    return train_table(spark, folder).select(ID, parse_decimal("BUREAU_SCORE").alias("BUREAU_SCORE"))


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights of the training extract."""
    return balanced_weights(train_table(spark, folder))


def scale_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, population deviation and scale of every numeric training feature."""
    df = train_table(spark, folder)
    cols = [c for c in _numeric(df) if c != LABEL]
    return pf.moment_stats(df, cols)


def train_validation_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded stratified 80/20 split of the training extract (key, label, split)."""
    return split_rows_table(train_table(spark, folder))


def oot_in_train_layout(spark: SparkSession, folder: str) -> DataFrame:
    """The OOT extract in the training extract's raw layout and types."""
    train = train_table(spark, folder)
    return align_to(oot_table(spark, folder), train.schema, keep_absent_label=LABEL)


def derived_values(spark: SparkSession, folder: str) -> DataFrame:
    """Derived ratio, flag, band and bucket for every row of both extracts."""
    parts = []
    for source, df in (("train", train_table(spark, folder)), ("oot", oot_table(spark, folder))):
        d = add_derived_columns(df)
        parts.append(d.select(F.lit(source).alias("source"), ID, *presets.DERIVED_COLUMNS))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------------------
# Expected answers in DuckDB SQL over the same tables.
# ---------------------------------------------------------------------------


def _half_away(x: str, d: int) -> str:
    scale = f"{10 ** d}.0"
    return f"(sign({x}) * floor(abs({x}) * {scale} + 0.5) / {scale})"


TARGET_DISTRIBUTION_SQL = f"""
SELECT Response, count(*) AS cnt,
       {_half_away('100.0 * count(*) / sum(count(*)) OVER ()', 2)} AS pct
FROM customer_pl_train GROUP BY Response"""

_ELIGIBLE = "(AGE BETWEEN 18 AND 80 AND OFFER_AMT > 0 AND FINAL_IRR BETWEEN 0 AND 50)"

FILTER_RETENTION_SQL = f"""
SELECT count(*) FILTER (WHERE {_ELIGIBLE}) AS rows_kept,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE {_half_away(f'100.0 * count(*) FILTER (WHERE {_ELIGIBLE}) / count(*)', 2)} END AS pct_kept
FROM customer_pl_train"""

ELIGIBLE_CUSTOMERS_SQL = f"SELECT DUMMY_ID, Response FROM customer_pl_train WHERE {_ELIGIBLE}"

NUMERIC_SUMMARY_SQL = f"""
SELECT {_half_away('avg(OFFER_AMT)', 2)} AS avg_offer, {_half_away('avg(FINAL_IRR)', 4)} AS avg_irr,
       {_half_away('avg(FOIR)', 4)} AS avg_foir, {_half_away('avg(FINAL_SALARY)', 2)} AS avg_salary
FROM customer_pl_train"""

NTB_SEGMENT_RESPONSE_SQL = f"""
SELECT NTB_TAG, count(*) AS cnt, {_half_away('100.0 * count(*) / sum(count(*)) OVER ()', 2)} AS pct,
       {_half_away('avg(Response)', 6)} AS response_rate
FROM customer_pl_train GROUP BY NTB_TAG"""

HIGH_FOIR_COHORT_SQL = f"""
SELECT count(*) AS high_foir_cnt, {_half_away('avg(Response)', 6)} AS response_rate_high_foir
FROM customer_pl_train WHERE FOIR > 70"""

BRANCH_RESPONSE_SQL = f"""
WITH g AS (
  SELECT BRANCH_CODE, count(*) AS cnt, {_half_away('100.0 * count(*) / sum(count(*)) OVER ()', 2)} AS pct,
         {_half_away('avg(Response)', 6)} AS response_rate
  FROM customer_pl_train GROUP BY BRANCH_CODE)
SELECT g.BRANCH_CODE, b.region, b.city_tier, g.cnt, g.pct, g.response_rate
FROM g LEFT JOIN branch_master b ON g.BRANCH_CODE = b.branch_code"""

VINTAGE_RANGES_SQL = """
SELECT min(VINTAGE) AS min_v, max(VINTAGE) AS max_v, min(VINTAGE_DAYS) AS min_d, max(VINTAGE_DAYS) AS max_d
FROM customer_pl_train"""

COMPLETE_VINTAGE_ROWS_SQL = """
SELECT DUMMY_ID, VINTAGE, VINTAGE_DAYS FROM customer_pl_train
WHERE VINTAGE IS NOT NULL AND VINTAGE_DAYS IS NOT NULL"""

VINTAGE_CORRELATION_SQL = """
SELECT regr_count(VINTAGE_DAYS, VINTAGE) AS complete_rows,
       CASE WHEN regr_count(VINTAGE_DAYS, VINTAGE) < 2 OR regr_sxx(VINTAGE_DAYS, VINTAGE) = 0
                 OR regr_syy(VINTAGE_DAYS, VINTAGE) = 0 THEN NULL
            ELSE corr(VINTAGE_DAYS, VINTAGE) END AS r
FROM customer_pl_train"""

DERIVED_COLUMNS_SQL = """
WITH both_tables AS (
  SELECT 'train' AS source, DUMMY_ID, FINAL_SALARY, TOTAL_EMI_AMT, VINTAGE_DAYS FROM customer_pl_train
  UNION ALL
  SELECT 'oot', DUMMY_ID, FINAL_SALARY, TOTAL_EMI_AMT, VINTAGE_DAYS FROM customer_pl_oot)
SELECT source, DUMMY_ID,
  CASE WHEN FINAL_SALARY > 0 THEN """ + _half_away("(CAST(TOTAL_EMI_AMT AS DOUBLE) / FINAL_SALARY)", 4) + """ ELSE -1.0 END
    AS debt_to_income_ratio,
  CAST(CASE WHEN FINAL_SALARY <= 0 THEN 1 ELSE 0 END AS INTEGER) AS no_salary_flag,
  CASE WHEN FINAL_SALARY < 30000 THEN 'LOW'
       WHEN FINAL_SALARY BETWEEN 30000 AND 60000 THEN 'MID'
       WHEN FINAL_SALARY BETWEEN 60001 AND 120000 THEN 'UPPER'
       ELSE 'HIGH' END AS salary_band_flag,
  CASE WHEN VINTAGE_DAYS < 180 THEN 'NEW'
       WHEN VINTAGE_DAYS BETWEEN 180 AND 720 THEN 'ESTABLISHED'
       ELSE 'MATURE' END AS vintage_bucket
FROM both_tables"""

COERCE_BUREAU_SCORE_SQL = r"""
SELECT DUMMY_ID,
       CASE WHEN regexp_full_match(trim(BUREAU_SCORE), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(BUREAU_SCORE) AS DOUBLE) END AS BUREAU_SCORE
FROM customer_pl_train"""

BALANCED_WEIGHTS_SQL = """
SELECT Response, count(*) AS class_count,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM customer_pl_train GROUP BY Response"""

MISSING_GAPS_LONG_SQL = """
WITH counts AS (
  UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (DUMMY_ID, Response))) FROM customer_pl_train)
  ON COLUMNS(*) INTO NAME column_name VALUE missing
), total AS (SELECT count(*) AS n FROM customer_pl_train)
SELECT column_name, missing, CAST(100.0 * missing / n AS DOUBLE) AS missing_pct
FROM counts, total WHERE missing > 0"""

HIGH_MISSING_COLUMNS_SQL = """
WITH counts AS (
  UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM customer_pl_train)
  ON COLUMNS(*) INTO NAME column_name VALUE missing
), total AS (SELECT count(*) AS n FROM customer_pl_train)
SELECT column_name, CAST(100.0 * missing / n AS DOUBLE) AS missing_pct
FROM counts, total WHERE 100.0 * missing / n > 50"""

DISTINCT_PROFILE_SQL = """
UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM customer_pl_train)
ON COLUMNS(*) INTO NAME column_name VALUE distinct_count"""
