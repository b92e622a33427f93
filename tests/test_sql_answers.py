"""Every job that has an expected answer in DuckDB SQL returns exactly that answer."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows, duckdb_answer
from loanlens.plans import campaigns, model_comparison
from loanlens.plans import customer_reports as cr
from loanlens.plans import score_reports as sr

CASES = [
    (cr.label_balance, cr.TARGET_DISTRIBUTION_SQL),
    (cr.eligibility_retention, cr.FILTER_RETENTION_SQL),
    (cr.eligible_rows, cr.ELIGIBLE_CUSTOMERS_SQL),
    (cr.average_terms, cr.NUMERIC_SUMMARY_SQL),
    (cr.new_vs_existing_response, cr.NTB_SEGMENT_RESPONSE_SQL),
    (cr.high_foir_response, cr.HIGH_FOIR_COHORT_SQL),
    (cr.branch_response, cr.BRANCH_RESPONSE_SQL),
    (cr.tenure_ranges, cr.VINTAGE_RANGES_SQL),
    (cr.tenure_complete_rows, cr.COMPLETE_VINTAGE_ROWS_SQL),
    (cr.tenure_correlation, cr.VINTAGE_CORRELATION_SQL),
    (cr.derived_values, cr.DERIVED_COLUMNS_SQL),
    (cr.bureau_score_numbers, cr.COERCE_BUREAU_SCORE_SQL),
    (cr.class_weights, cr.BALANCED_WEIGHTS_SQL),
    (cr.missing_counts_long, cr.MISSING_GAPS_LONG_SQL),
    (cr.mostly_missing_columns, cr.HIGH_MISSING_COLUMNS_SQL),
    (cr.distinct_values, cr.DISTINCT_PROFILE_SQL),
    (sr.roc_auc_by_group, sr.ROC_AUC_SQL),
    (sr.confusion_counts_by_group, sr.CONFUSION_COUNTS_SQL),
    (sr.classification_metrics_by_group, sr.CLASSIFICATION_METRICS_SQL),
    (sr.ks_by_group, sr.KS_STATISTIC_SQL),
    (sr.top_decile_lift_by_group, sr.TOP_DECILE_LIFT_SQL),
    (sr.model_metric_rows, sr.EVALUATE_MODEL_ROWS_SQL),
    (sr.cumulative_gains_by_group, sr.CUMULATIVE_GAINS_SQL),
    (sr.score_deciles_by_group, sr.SCORE_DECILES_SQL),
    (sr.decile_table_by_group, sr.DECILE_ANALYSIS_SQL),
    (sr.top_fraction_by_group, sr.TOP_FRACTION_ROWS_SQL),
    (sr.classified_scores, sr.CLASSIFY_AT_THRESHOLD_SQL),
    (sr.champion_by_validation_auc, sr.CHAMPION_BY_AUC_SQL),
    (sr.validation_leaderboard, sr.MODEL_LEADERBOARD_SQL),
    (sr.champion_oot_metrics, sr.CHAMPION_OOT_REPORT_SQL),
    (sr.champion_deciles, sr.CHAMPION_DECILE_REPORT_SQL),
    (sr.champion_confusion, sr.CHAMPION_CONFUSION_REPORT_SQL),
    (sr.run_summary, sr.RUN_SUMMARY_SQL),
    (sr.region_metrics, sr.REGION_MODEL_METRICS_SQL),
    (sr.champion_stability, sr.CHAMPION_STABILITY_SQL),
    (sr.champion_thresholds, sr.CHAMPION_THRESHOLDS_SQL),
    (sr.run_decile_migration, sr.RUN_DECILE_MIGRATION_SQL),
    (campaigns.campaign_call_list, campaigns.CALL_LIST_SQL),
    (model_comparison.auc_difference_tests, model_comparison.AUC_DIFFERENCE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    assert_same_rows(job(spark, folder).toPandas(), duckdb_answer(sql, folder))
