"""Tests for the outputs that jobs write on initial runs and reruns."""

from pathlib import Path

import pytest

from riskframe.plans import (
    exploration,
    exploration_sql,
    features,
    features_sql,
    quality,
    quality_sql,
)
from riskframe.plans.preparation import prepare_features
from riskframe.plans.segmentation import publish_dashboard_tables, segment_portfolio
from riskframe.plans.segmentation_sql import PUBLISHED_TABLES, SEGMENTS, STAGE_SHAPES
from riskframe.plans.staged import PORTFOLIO_STAGES, preview_stage_tables, run_stages
from riskframe.sources.raw import RawTables
from riskframe.sources.tables import TableFolder
from tests.support import assert_matches_sql, assert_same_table, get_file_mtimes, rows

build_sample_query = "SELECT * FROM ({}) WHERE sk_id_curr % 1000 = 0".format

AUXILIARY_REPORTS = {
    exploration.explore_applications: {
        "target_distribution": exploration_sql.TARGET_DISTRIBUTION,
        "housing_completeness": exploration_sql.HOUSING_COMPLETENESS,
        "days_column_profile": exploration_sql.DAY_COUNT_PROFILE,
    },
    exploration.explore_bureau: {
        "bureau_status_default_rate": exploration_sql.BUREAU_STATUS_DEFAULT_RATE,
        "bureau_rollup_preview": build_sample_query(features_sql.BUREAU_ROLLUP),
    },
    exploration.explore_previous_applications: {
        "previous_contract_default_rate": exploration_sql.PREVIOUS_CONTRACT_DEFAULT_RATE,
        "previous_rollup_preview": build_sample_query(features_sql.PREVIOUS_ROLLUP),
    },
    quality.feature_quality_report: {
        "describe_continuous": quality_sql.CONTINUOUS_SUMMARY,
        "check_binary_flags": quality_sql.BINARY_FLAG_CHECK,
        "check_unit_range": quality_sql.UNIT_RANGE_CHECK,
        "category_default_rate": exploration_sql.CATEGORY_DEFAULT_RATE,
        "label_counts": f"FROM ({exploration_sql.CATEGORY_VALUE_COUNTS}) WHERE variable = 'target'",
    },
    publish_dashboard_tables: PUBLISHED_TABLES,
}


@pytest.mark.parametrize("job", AUXILIARY_REPORTS, ids=lambda job: job.__name__)
def test_jobs_overwrite_existing_reports(spark, awkward, tmp_path, check_job):
    def check(job):
        output = TableFolder(spark, tmp_path / job.__name__)
        output.write_all(
            dict.fromkeys(AUXILIARY_REPORTS[job], lambda: spark.range(0, 3, 1, 1))
        )
        job(spark, awkward, output.root)
        for name, expected_sql in AUXILIARY_REPORTS[job].items():
            assert_matches_sql(output.read(name), expected_sql, awkward)

    check_job(check)


def test_profile_is_sorted_by_data_type_and_column_name(spark, tables):
    sort_keys = [
        (row.data_type, row.column_name)
        for row in exploration.explore_bureau(spark, tables).collect()
    ]
    assert sort_keys == sorted(sort_keys)


def test_prepare_features_accepts_custom_features_and_recodings(
    spark, tables, tmp_path
):
    output = TableFolder(spark, tmp_path)
    recodings = {"code_gender": {"F": "any", "M": "any", "XNA": "any"}}
    prepared_df = prepare_features(
        spark, tables, output.root, ["code_gender", "amt_goods_price"], recodings
    )
    assert prepared_df.columns == [
        "sk_id_curr",
        "code_gender",
        "amt_goods_price",
        "target",
    ]
    assert ("code_gender", 1) in rows(
        output.read("modelling_overview"), "variable", "distinct_values_count"
    )
    assert len(output.read("features").columns) == 101


def test_feed_merge_is_idempotent(spark, awkward, tmp_path):
    first_df = features.merge_feed_into_features(spark, awkward, str(tmp_path))
    written_files = set(tmp_path.rglob("part-*"))
    second_df = features.merge_feed_into_features(spark, awkward, str(tmp_path))
    assert set(tmp_path.rglob("part-*")) == written_files
    assert_same_table(second_df.drop("merge_action"), first_df.drop("merge_action"))
    assert second_df.filter("merge_action = 'inserted'").isEmpty()


def test_stage_jobs_read_modified_upstream_tables_without_rewriting_them(
    spark, awkward, tmp_path
):
    output = TableFolder(spark, tmp_path)
    missing_source = str(tmp_path / "absent")
    features_df = output.write(
        "features", features.feature_table(RawTables(spark, awkward)).limit(40)
    )
    prediction_exprs = (
        "target AS actual",
        "0.15D AS predicted_probability",
        "1 AS predicted_class",
        "'test' AS split",
    )
    output.write("predictions", features_df.selectExpr("sk_id_curr", *prediction_exprs))
    mtimes_before = get_file_mtimes(tmp_path)
    assert prepare_features(spark, missing_source, output.root).count() == 40
    mtimes_before |= get_file_mtimes(Path(output.path("modelling")))

    quality.feature_quality_report(spark, missing_source, output.root)
    assert output.read("feature_table_shape").first().row_count == 40
    assert (
        rows(segment_portfolio(spark, missing_source, output.root), "risk_segment")
        == [("Medium Risk",)] * 40
    )
    preview_df = preview_stage_tables(spark, missing_source, output.root).filter(
        "column_name = 'predicted_probability'"
    )
    assert rows(preview_df, "number_value") == [(0.15,)] * 10
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_merge_writes_only_upserted_rows_and_ignores_stale_messages(
    spark, awkward, tmp_path
):
    raw = RawTables(spark, awkward)
    output = TableFolder(spark, tmp_path)
    features_df = output.write("features", features.feature_table(raw).limit(40))
    existing_id, label = features_df.select("sk_id_curr", "target").first()
    mtimes_before = get_file_mtimes(tmp_path)
    rollups = features.build_history_rollups(raw.bureau, raw.previous)

    def merge_feed(day: int):
        exprs = (
            f"explode(array({existing_id}L, -7L)) AS sk_id_curr",
            f"timestamp_ntz'2025-03-{day}' AS submitted_at",
        )
        feed_df = raw.feed.limit(1).selectExpr(
            "* EXCEPT (sk_id_curr, submitted_at, amt_credit)", *exprs
        )
        feed_df = output.write(
            f"feed_{day}", feed_df.selectExpr("*", f"{day}D AS amt_credit")
        )
        merged_df = features.merge_messages(output, feed_df, rollups).filter(
            f"sk_id_curr IN ({existing_id}, -7)"
        )
        return rows(merged_df, "sk_id_curr", "target", "amt_credit", "merge_action")

    assert merge_feed(20) == [
        (-7, None, 20, "inserted"),
        (existing_id, label, 20, "updated"),
    ]
    assert merge_feed(10) == [(-7, None, 20, "kept"), (existing_id, label, 20, "kept")]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    new_files = set(Path(output.path("features")).rglob("part-*")) - set(mtimes_before)
    assert spark.read.parquet(*map(str, new_files)).count() == 2
    credit_by_id = dict(
        rows(prepare_features(spark, awkward, output.root), "sk_id_curr", "amt_credit")
    )
    assert len(credit_by_id) == 40 and credit_by_id[existing_id] == 20


def test_interrupted_run_resumes_from_incomplete_stage(spark, awkward, tmp_path):
    output = TableFolder(spark, tmp_path)
    run_stages(spark, awkward, output.root, PORTFOLIO_STAGES[:2])
    completed_mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.*")}
    output.write("predictions", spark.range(3))
    Path(output.path("predictions"), "_SUCCESS").unlink()

    report_df = run_stages(spark, awkward, output.root)
    assert rows(report_df, "stage_order", "reused") == [
        (1, True),
        (2, True),
        (3, False),
        (4, False),
    ]
    assert {
        path: path.stat().st_mtime_ns for path in completed_mtimes
    } == completed_mtimes
    assert_matches_sql(report_df.drop("reused"), STAGE_SHAPES, awkward)
    assert_matches_sql(output.read("segment_portfolio"), SEGMENTS, awkward)

    Path(output.path("features"), "_SUCCESS").unlink()
    report_df = run_stages(spark, awkward, output.root)
    assert rows(report_df, "stage_order", "reused") == [
        (1, False),
        (2, False),
        (3, True),
        (4, False),
    ]
