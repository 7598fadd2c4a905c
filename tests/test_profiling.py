from decimal import Decimal

import pytest

from riskframe.operators import default_rates, profiling, validation
from riskframe.plans import exploration, exploration_sql
from tests.support import NAN, collect_by_key, make_df, rows, run_sql


def test_column_profile_counts_distinct_values_across_types(spark):
    df = make_df(
        spark,
        "`big.id` bigint, x double, text string, flag boolean, exact decimal(30, 1), nothing double",
        (2**62, 0.0, "", True, Decimal(10**25), None),
        (2**62 + 1, -0.0, " ", None, Decimal(10**25 + 1), NAN),
        (None, NAN, "7", False, None, None),
    )
    assert rows(profiling.column_profile(df)) == [
        ("big.id", "bigint", 2, 2.0**62, 2.0**62, 1, 3, 33.33),
        ("exact", "decimal(30,1)", 2, 1e25, 1e25, 1, 3, 33.33),
        ("flag", "boolean", 2, None, None, 1, 3, 33.33),
        ("nothing", "double", 0, None, None, 3, 3, 100),
        ("text", "string", 3, None, None, 0, 3, 0),
        ("x", "double", 1, 0, 0, 1, 3, 33.33),
    ]
    approx_profile = rows(profiling.approx_column_profile(df))
    assert approx_profile == rows(
        profiling.column_profile(df),
        "column_name",
        "distinct_count",
        "null_count",
        "total_rows",
    )


def test_profiling_reports_columns_of_empty_table(spark):
    empty_df = make_df(spark, "days_a int")
    assert rows(profiling.column_profile(empty_df)) == [
        ("days_a", "int", 0, None, None, 0, 0, None)
    ]
    assert rows(profiling.approx_column_profile(empty_df)) == [("days_a", 0, 0, 0)]
    assert rows(profiling.table_shapes({"empty": empty_df})) == [("empty", 0, 1, 0)]
    assert rows(profiling.list_columns(empty_df, "days")) == [("days_a", 1, "int")]
    assert profiling.prefix_profile(empty_df, "amt").isEmpty()


def test_approx_distinct_counts_are_within_five_percent(spark, large_tables):
    estimates = {
        row[:2]: row
        for row in exploration.approx_distinct_profile(spark, large_tables).collect()
    }
    for table in ("application_train", "bureau", "previous_application"):
        for exact in run_sql(
            exploration_sql.profile_sql(f"FROM {table}"), large_tables
        ).to_pylist():
            estimate = estimates.pop((table, exact["column_name"]))
            assert estimate.approx_distinct == pytest.approx(
                exact["distinct_count"], rel=0.05, abs=2
            )
            assert (estimate.null_count, estimate.total_rows) == (
                exact["null_count"],
                exact["total_rows"],
            )
    assert not estimates


def test_reports_are_sorted_and_missing_report_rounds_half_to_even(spark):
    df = spark.range(800).selectExpr("id % 2 AS a", "nullif(id, 0) AS b", "id AS c")
    assert [
        tuple(row) for row in profiling.missing_report(df, df.columns).collect()
    ] == [
        ("b", 1, 0.12),
        ("a", 0, 0),
        ("c", 0, 0),
    ]
    assert (
        profiling.missing_report(df, df.columns, ascending=True).first().variable == "a"
    )
    assert [
        row.variable for row in profiling.cardinality_report(df, df.columns).collect()
    ] == [*"bca"]
    assert (
        collect_by_key(profiling.column_profile(df), "column_name")["b"].pct_missing
        == 0.13
    )


def test_binary_check_requires_exactly_zero_and_one(spark):
    flags_df = make_df(
        spark,
        "good int, constant int, two int, half double, empty int",
        (0, 1, 0, 0.0, None),
        (1, 1, 2, 1.0, None),
        (None, 1, 0, 0.5, None),
    )
    report_df = validation.check_binary(flags_df, flags_df.columns)
    assert rows(report_df.filter("passed IS NOT FALSE"), "variable", "all_passed") == [
        ("good", False)
    ]
    assert validation.check_binary(flags_df, ["good"]).first().all_passed


def test_listwise_range_check_skips_incomplete_rows(spark):
    scores_df = make_df(spark, "a double, b double", (1.5, NAN), (0.2, 0.3))
    assert rows(validation.check_range(scores_df, ["a", "b"])) == [
        ("a", 1, 0, 2, 1, True, True),
        ("b", 1, 0, 1, 0, True, True),
    ]
    strict_df = validation.check_range(scores_df, ["a", "b"], listwise=False)
    assert rows(strict_df, "variable", "passed", "all_passed") == [
        ("a", False, False),
        ("b", True, False),
    ]


def test_uniqueness_check_counts_duplicate_keys(spark):
    keys_df = make_df(spark, "id int", (1,), (1,), (1,), (2,))
    assert rows(validation.check_unique(keys_df, "id")) == [("id", 4, 2, 1, True)]
    assert rows(validation.check_unique(keys_df.limit(0), "id")) == [
        ("id", 0, 0, 0, False)
    ]


def test_null_labels_are_reported_separately_and_excluded_from_rates(spark):
    df = make_df(
        spark,
        "y int, level string",
        (0, None),
        (1, "Other_NULL"),
        (None, None),
        (1, ""),
    )
    assert rows(default_rates.label_distribution(df, "y")) == [
        (None, None, 0, 25, 1),
        (0, "non-default", 25, 0, 0),
        (1, "default", 50, 0, 0),
    ]
    assert rows(default_rates.rate_by_level(df, ["level"], "y")) == [
        ("level", "", 1, 100, 25, 1),
        ("level", "Other_NULL", 3, 50, 75, 2),
    ]
