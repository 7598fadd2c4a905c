"""Compare the rows and column types of every SQL-expressible job with its DuckDB reference query."""

import pytest

from riskframe.plans import (
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    preparation,
    preparation_sql,
    quality,
    quality_sql,
    segmentation,
    segmentation_sql,
    selection,
    selection_sql,
    staged,
)
from riskframe.streaming import applications, monitors, results_sql
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    ingestion.load_csv_folder: ingestion_sql.LOAD_REPORT,
    exploration.explore_applications: exploration_sql.APPLICATION_PROFILE,
    exploration.explore_bureau: exploration_sql.BUREAU_PROFILE,
    exploration.explore_previous_applications: exploration_sql.PREVIOUS_APPLICATION_PROFILE,
    exploration.column_catalog: exploration_sql.COLUMN_CATALOG,
    exploration.days_column_profile: exploration_sql.DAY_COUNT_PROFILE,
    exploration.history_key_sample: exploration_sql.HISTORY_KEY_SAMPLE,
    exploration.unknown_gender_rows: exploration_sql.UNKNOWN_GENDER_ROWS,
    exploration.target_distribution: exploration_sql.TARGET_DISTRIBUTION,
    exploration.category_value_counts: exploration_sql.CATEGORY_VALUE_COUNTS,
    exploration.category_default_rate: exploration_sql.CATEGORY_DEFAULT_RATE,
    exploration.group_default_rate: exploration_sql.GROUP_DEFAULT_RATE,
    exploration.bureau_status_default_rate: exploration_sql.BUREAU_STATUS_DEFAULT_RATE,
    exploration.previous_contract_default_rate: exploration_sql.PREVIOUS_CONTRACT_DEFAULT_RATE,
    exploration.missingness_default_rate: exploration_sql.MISSINGNESS_DEFAULT_RATE,
    exploration.housing_completeness: exploration_sql.HOUSING_COMPLETENESS,
    exploration.housing_default_rate: exploration_sql.HOUSING_DEFAULT_RATE,
    features.bureau_rollup: features_sql.BUREAU_ROLLUP,
    features.previous_rollup: features_sql.PREVIOUS_ROLLUP,
    features.build_feature_table: features_sql.FEATURE_TABLE,
    features.export_feature_csv: features_sql.FEATURE_TABLE_FROM_CSV,
    features.merge_feed_into_features: features_sql.MERGED_FEATURES,
    quality.feature_quality_report: quality_sql.MISSING_VALUES_BY_ROLE,
    quality.describe_continuous: quality_sql.CONTINUOUS_SUMMARY,
    quality.check_binary_flags: quality_sql.BINARY_FLAG_CHECK,
    quality.check_unit_range: quality_sql.UNIT_RANGE_CHECK,
    quality.check_duplicate_keys: quality_sql.DUPLICATE_KEY_CHECK,
    quality.history_feature_signal: quality_sql.HISTORY_FEATURE_SIGNAL,
    selection.pairwise_chi_square: selection_sql.PAIRWISE_CHI_SQUARE,
    selection.external_score_correlation: selection_sql.EXTERNAL_SCORE_CORRELATION,
    selection.numeric_correlated_pairs: selection_sql.NUMERIC_CORRELATED_PAIRS,
    preparation.prepare_features: preparation_sql.MODELLING_TABLE,
    preparation.prepare_feed_features: preparation_sql.FEED_FEATURES,
    preparation.prepared_table_overview: preparation_sql.MODELLING_OVERVIEW,
    preparation.collapse_rare_levels: preparation_sql.COLLAPSED_LEVELS,
    preparation.encode_categories: preparation_sql.CATEGORY_CODES,
    preparation.impute_features: preparation_sql.IMPUTED_FEED,
    preparation.standardize_features: preparation_sql.STANDARDIZED_FEED,
    preparation.one_hot_features: preparation_sql.FEED_INDICATORS,
    preparation.design_matrix: preparation_sql.DESIGN_MATRIX,
    preparation.split_summary: preparation_sql.SPLIT_SUMMARY,
    preparation.class_weights: preparation_sql.CLASS_WEIGHTS,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.roc_auc: evaluation_sql.AUC_BY_SPLIT,
    evaluation.auc_by_category: evaluation_sql.AUC_BY_CATEGORY,
    evaluation.best_threshold_per_fold: evaluation_sql.FOLD_THRESHOLDS,
    evaluation.cv_threshold: evaluation_sql.MEAN_THRESHOLDS,
    evaluation.operating_point: evaluation_sql.OPERATING_POINTS,
    evaluation.prediction_table: evaluation_sql.PREDICTIONS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.compare_scored_models: evaluation_sql.MODEL_COMPARISON,
    segmentation.segment_portfolio: segmentation_sql.SEGMENTS,
    segmentation.publish_dashboard_tables: segmentation_sql.PUBLISHED_SHAPES,
    segmentation.score_histogram: segmentation_sql.SCORE_HISTOGRAM,
    segmentation.tier_distribution: segmentation_sql.TIER_SIZES,
    segmentation.tier_default_rate: segmentation_sql.TIER_DEFAULT_RATES,
    segmentation.tier_numeric_profile: segmentation_sql.TIER_MEANS,
    segmentation.tier_categorical_profile: segmentation_sql.TIER_MODES,
    segmentation.tier_box_stats: segmentation_sql.TIER_BOX_STATS,
    segmentation.tier_gender_crosstab: segmentation_sql.TIER_GENDER_MIX,
    preparation.numeric_band_default_rate: preparation_sql.BAND_DEFAULT_RATES,
    preparation.feed_drift_report: preparation_sql.FEED_DRIFT,
    segmentation.tier_distribution_by_split: segmentation_sql.TIER_SIZES_BY_SPLIT,
    segmentation.encode_declared_order: segmentation_sql.DECLARED_ORDER_CODES,
    staged.preview_stage_tables: segmentation_sql.STAGE_PREVIEWS,
    monitors.stream_bureau_rollup: features_sql.BUREAU_ROLLUP,
    monitors.stream_tier_monitor: results_sql.TIER_SUMMARY,
    monitors.stream_daily_quality: results_sql.DAILY_QUALITY,
    applications.stream_clean_applications: results_sql.FEATURE_LOG,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_job_matches_sql_on_typical_data(spark, tables, check_job):
    check_job(
        lambda job: assert_matches_sql(job(spark, tables), SQL_BY_JOB[job], tables)
    )


@parametrize_jobs
def test_job_matches_sql_on_edge_cases_with_many_partitions(
    spark, awkward, like_a_cluster, check_job
):
    check_job(
        lambda job: assert_matches_sql(job(spark, awkward), SQL_BY_JOB[job], awkward)
    )
