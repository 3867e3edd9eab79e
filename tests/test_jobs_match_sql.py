"""Compare every job that can be expressed in SQL with its reference query, run in DuckDB."""

import pytest

from riskloom.plans import (
    diagnostics,
    diagnostics_sql,
    evidence,
    evidence_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    labelling,
    labelling_sql,
    monitoring,
    monitoring_sql,
    preprocessing,
    preprocessing_sql,
    splitting,
    splitting_sql,
    tracking,
    tracking_sql,
)
from riskloom.streaming import scores, scores_sql, transactions, transactions_sql
from tests.support import assert_same_rows, run_job, run_sql

REFERENCE_SQL_BY_JOB = {
    ingestion.ingest_transaction_csv: ingestion_sql.INGEST_TRANSACTION_CSV,
    ingestion.merge_csv_into_transactions: ingestion_sql.MERGE_CSV_INTO_TRANSACTIONS,
    features.process_transactions: features_sql.PROCESS_TRANSACTIONS,
    features.export_processed_csv: features_sql.PROCESS_TRANSACTIONS,
    features.customer_aggregates: features_sql.CUSTOMER_AGGREGATES,
    features.customer_rfm: features_sql.CUSTOMER_RFM,
    features.customer_rfm_monthly_snapshots: features_sql.CUSTOMER_RFM_MONTHLY_SNAPSHOTS,
    features.point_in_time_features: features_sql.POINT_IN_TIME_FEATURES,
    features.refresh_customer_aggregates: features_sql.REFRESH_CUSTOMER_AGGREGATES,
    labelling.label_with_saved_segments: labelling_sql.LABEL_WITH_SAVED_SEGMENTS,
    labelling.segment_risk_profile: labelling_sql.SEGMENT_RISK_PROFILE,
    labelling.segment_migration: labelling_sql.SEGMENT_MIGRATION,
    labelling.proxy_label_agreement: labelling_sql.PROXY_LABEL_AGREEMENT,
    preprocessing.impute_missing_values: preprocessing_sql.IMPUTE_MISSING_VALUES,
    preprocessing.standardize_numeric: preprocessing_sql.STANDARDIZE_NUMERIC,
    preprocessing.robust_and_minmax_scale: preprocessing_sql.ROBUST_AND_MINMAX_SCALE,
    preprocessing.one_hot_encode: preprocessing_sql.ONE_HOT_ENCODE,
    preprocessing.label_encode_categories: preprocessing_sql.LABEL_ENCODE_CATEGORIES,
    preprocessing.preprocess_fit_and_apply: preprocessing_sql.PREPROCESS_FIT_AND_APPLY,
    evidence.woe_bins: evidence_sql.WOE_BINS,
    evidence.woe_encode_transactions: evidence_sql.WOE_ENCODE_TRANSACTIONS,
    evidence.information_value: evidence_sql.INFORMATION_VALUE,
    evidence.monotonic_woe_bins: evidence_sql.MONOTONIC_WOE_BINS,
    exploration.eda_report: exploration_sql.EDA_REPORT,
    exploration.top_categories: exploration_sql.TOP_CATEGORIES,
    exploration.missing_value_summary: exploration_sql.MISSING_VALUE_SUMMARY,
    exploration.amount_histograms: exploration_sql.AMOUNT_HISTOGRAMS,
    exploration.box_plot_stats: exploration_sql.BOX_PLOT_STATS,
    exploration.iqr_outlier_rows: exploration_sql.IQR_OUTLIER_ROWS,
    exploration.correlation_matrix: exploration_sql.CORRELATION_MATRIX,
    exploration.daily_transaction_counts: exploration_sql.DAILY_TRANSACTION_COUNTS,
    exploration.fraud_rate_by_category: exploration_sql.FRAUD_RATE_BY_CATEGORY,
    exploration.duplicate_rows_check: exploration_sql.DUPLICATE_ROWS_CHECK,
    splitting.prepare_training_data: splitting_sql.PREPARE_TRAINING_DATA,
    splitting.train_correlation_check: splitting_sql.TRAIN_CORRELATION_CHECK,
    splitting.customer_holdout_split: splitting_sql.CUSTOMER_HOLDOUT_SPLIT,
    splitting.split_summary_and_class_weights: splitting_sql.SPLIT_SUMMARY_AND_CLASS_WEIGHTS,
    splitting.customer_cv_folds: splitting_sql.CUSTOMER_CV_FOLDS,
    diagnostics.column_inspection_report: diagnostics_sql.COLUMN_INSPECTION_REPORT,
    diagnostics.diagnose_stored_table: diagnostics_sql.DIAGNOSE_STORED_TABLE,
    diagnostics.target_correlations: diagnostics_sql.TARGET_CORRELATIONS,
    diagnostics.perfect_separators: diagnostics_sql.PERFECT_SEPARATORS,
    diagnostics.recommended_exclusions: diagnostics_sql.RECOMMENDED_EXCLUSIONS,
    monitoring.classification_metrics: monitoring_sql.CLASSIFICATION_METRICS,
    monitoring.roc_auc_by_model: monitoring_sql.ROC_AUC_BY_MODEL,
    monitoring.roc_curve_points: monitoring_sql.ROC_CURVE_POINTS,
    monitoring.best_cutoff_by_model: monitoring_sql.BEST_CUTOFF_BY_MODEL,
    monitoring.probability_calibration: monitoring_sql.PROBABILITY_CALIBRATION,
    monitoring.monthly_model_performance: monitoring_sql.MONTHLY_MODEL_PERFORMANCE,
    monitoring.score_drift_psi: monitoring_sql.SCORE_DRIFT_PSI,
    monitoring.feature_drift_psi: monitoring_sql.FEATURE_DRIFT_PSI,
    tracking.load_run_store: tracking_sql.LOAD_RUN_STORE,
    tracking.best_run_per_experiment: tracking_sql.BEST_RUN_PER_EXPERIMENT,
    transactions.stream_ingest_csv: transactions_sql.STREAM_INGEST_CSV,
    transactions.stream_customer_rfm: transactions_sql.STREAM_CUSTOMER_RFM,
    transactions.stream_daily_counts: transactions_sql.STREAM_DAILY_COUNTS,
    scores.stream_score_requests: scores_sql.STREAM_SCORE_REQUESTS,
    scores.stream_score_monitor: scores_sql.STREAM_SCORE_MONITOR,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__
)


def check(job, spark, data_dir, out):
    assert_same_rows(
        run_job(job, spark, data_dir, out), run_sql(data_dir, REFERENCE_SQL_BY_JOB[job])
    )


@parametrize_jobs
def test_matches_sql_on_typical_tables(job, spark, small_dir, out):
    check(job, spark, small_dir, out)


@parametrize_jobs
def test_matches_sql_on_edge_cases_with_large_table_settings(
    job, spark, awkward_dir, out, as_if_large
):
    check(job, spark, awkward_dir, out)


@parametrize_jobs
def test_matches_sql_on_all_null_columns_and_single_class(job, spark, bare_dir, out):
    check(job, spark, bare_dir, out)


@parametrize_jobs
def test_matches_sql_on_empty_tables(job, spark, empty_dir, out):
    check(job, spark, empty_dir, out)
