"""Test the physical plan properties that jobs rely on to scale to large tables."""

import re

import pytest

from riskframe.operators.ordering import (
    RANGE_ID,
    sort_and_checkpoint,
    partition_by_range_id,
    with_positions,
)
from riskframe.operators.profiling import column_profile
from riskframe.operators.quantiles import QUARTILES, exact_quantiles
from riskframe.operators.reshaping import latest_per_key
from riskframe.plans import evaluation, exploration, preparation, quality, segmentation
from riskframe.plans.features import feature_table
from riskframe.sources.raw import RawTables

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_feature_table_scans_and_shuffles_each_source_once(spark, tables, plan_of):
    plan = plan_of(feature_table(RawTables(spark, tables)))
    assert plan.count("FileScan") == plan.count("Exchange") == 3
    assert len(re.findall(r"Exchange.*\n.*HashAggregate.*partial_", plan)) == 2
    assert "remark" not in plan


def test_column_pruning_skips_unused_history_tables(spark, tables, plan_of):
    plan = plan_of(feature_table(RawTables(spark, tables)).select("years_birth"))
    assert (
        plan.count("FileScan") == 1 and "ReadSchema: struct<days_birth:bigint>" in plan
    )


def test_column_profile_scans_once_per_type_group(spark, tables, plan_of):
    plan = plan_of(column_profile(RawTables(spark, tables).applications))
    assert plan.count("FileScan") == 3 and "Expand" not in plan


def test_filters_are_pushed_down_to_file_scan(spark, tables, plan_of):
    assert "EqualTo(code_gender,XNA)" in plan_of(
        exploration.unknown_gender_rows(spark, tables)
    )


def test_history_is_partially_aggregated_before_shuffle(spark, tables, plan_of):
    plan = plan_of(exploration.bureau_status_default_rate(spark, tables))
    post_scan_plan = plan[: plan.index("FileScan")]
    assert post_scan_plan.rindex("partial_count") > post_scan_plan.rindex("Exchange")


def test_small_feed_uses_broadcast_semi_join_before_history_aggregation(
    spark, tables, plan_of
):
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = plan_of(preparation.prepare_feed_features(spark, tables))
    assert len(re.findall(r"partial_count.*\n.*BroadcastHashJoin.*LeftSemi", plan)) == 2


def test_latest_per_key_partially_deduplicates_before_shuffle(spark, tables, plan_of):
    plan = plan_of(
        latest_per_key(RawTables(spark, tables).feed, "sk_id_curr", ["feed_id"])
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "job",
    [
        preparation.stratified_folds,
        preparation.class_weights,
        preparation.encode_categories,
    ],
    ids=lambda job: job.__name__,
)
def test_fitted_transforms_do_not_shuffle(spark, tables, plan_of, job):
    assert "Exchange" not in plan_of(job(spark, tables))


def test_box_plot_whiskers_are_computed_without_shuffling_by_tier(
    spark, tables, plan_of
):
    plan = plan_of(segmentation.tier_box_stats(spark, tables))
    assert "BroadcastHashJoin" in plan and "hashpartitioning(box" not in plan


def test_roc_curve_uses_range_partitioned_windows_without_final_shuffle(
    spark, tables, plan_of, monkeypatch
):
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(plan_of(df)) or original_checkpoint(df),
    )
    curve_plan = plan_of(evaluation.roc_curve(spark, tables))
    scores_plan, ranges_plan = plans
    assert curve_plan.count("Exchange") == curve_plan.count("BroadcastExchange") == 1
    assert scores_plan.count("Exchange") <= 5 and ranges_plan.count("Exchange") <= 2
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", scores_plan + ranges_plan
    )
    assert windows and all("_range" in window for window in windows)
    assert not re.search(
        "Python|CartesianProduct|NestedLoop|percentile",
        scores_plan + ranges_plan + curve_plan,
    )


def test_scores_are_exploded_by_category_only_after_last_shuffle(
    spark, tables, plan_of
):
    plan = plan_of(evaluation.auc_by_category(spark, tables))
    post_explode_plan = plan[: re.search(r"Generate .*variable", plan).start()]
    explode_stage = post_explode_plan.rpartition("Exchange")[2]
    assert "Window" in explode_stage and "partial_sum(wins" in explode_stage
    assert re.search(r"Exchange.*threshold.*\n.*HashAggregate.*partial_count", plan)
    assert plan.count("FileScan") == 2 and "Broadcast" not in plan


@pytest.mark.parametrize(
    "setting", ["shuffle.partitions", "adaptive.coalescePartitions.initialPartitionNum"]
)
def test_small_ranges_map_one_to_one_to_shuffle_partitions(spark, setting):
    session = spark.newSession()
    session.conf.set(f"spark.sql.{setting}", "13")
    partitioned_df = partition_by_range_id(
        session.range(1300).selectExpr("-id AS score"), ["score"]
    )
    partition_assignments = partitioned_df.selectExpr(
        RANGE_ID, "spark_partition_id()"
    ).collect()
    assert set(map(tuple, partition_assignments)) == {
        (partition_id, partition_id) for partition_id in range(13)
    }


def test_sorted_rows_are_numbered_without_shuffle(spark, plan_of):
    df = spark.range(3000).selectExpr("nullif(id % 3, 0) AS kind", "id")
    numbered_df = with_positions(
        sort_and_checkpoint(df, ["kind", "id"]), "number", ["kind"]
    )
    plan = plan_of(numbered_df)
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1
    assert sorted(numbered_df.select("id", "number").collect()) == [
        (key, key // 3) for key in range(3000)
    ]


def quartiles_by_gender(spark, tables):
    return exact_quantiles(
        RawTables(spark, tables).applications,
        ["amt_credit"],
        QUARTILES,
        ["code_gender"],
    )


@pytest.mark.parametrize(
    "job",
    [
        evaluation.roc_auc,
        evaluation.auc_by_category,
        quality.describe_continuous,
        quartiles_by_gender,
    ],
    ids=lambda job: job.__name__,
)
def test_windows_are_partitioned_or_ordered_by_range_id(spark, tables, plan_of, job):
    plan = plan_of(job(spark, tables))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("_range" in window for window in windows)
    assert not re.search("Python|CartesianProduct|NestedLoop|percentile", plan)
