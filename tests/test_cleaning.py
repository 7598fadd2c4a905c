from pyspark.sql.types import NumericType

from riskframe.operators import cleaning
from riskframe.operators.history import (
    attach_history,
    attach_history_to_events,
    attach_label,
    roll_up,
)
from riskframe.operators.reshaping import latest_per_key, preview
from riskframe.plans.features import BUREAU_AGGREGATIONS, PREVIOUS_AGGREGATIONS
from tests.support import NAN, make_df, rows


def test_converts_days_to_years_after_replacing_sentinel_with_null(spark):
    days_df = make_df(
        spark,
        "id int, days_employed bigint",
        (1, -9461),
        (2, 0),
        (3, 365243),
        (4, None),
    )
    cleaned_df = cleaning.sentinel_to_null(days_df, {"days_employed": 365243})
    years_df = cleaning.days_to_years(cleaned_df, ["days_employed"])
    assert years_df.columns == ["id", "years_employed"]
    assert rows(years_df) == [(1, 25.9), (2, 0.0), (3, None), (4, None)]


def test_converts_boolean_and_string_flags_to_int(spark):
    flags = make_df(
        spark, "car boolean, home string", (True, "N"), (False, "Y"), (None, None)
    )
    assert rows(cleaning.flags_to_int(flags, flags.columns)) == [
        (None, None),
        (0, 1),
        (1, 0),
    ]


def test_missing_indicator_depends_only_on_reference_column(spark):
    counts = make_df(spark, "year double, month double", (None, 2.0), (1.0, None))
    assert rows(cleaning.flag_and_fill(counts, "year", counts.columns, "gap")) == [
        (0, 2, 1),
        (1, 0, 0),
    ]


def test_mask_when_preserves_value_if_condition_is_null(spark):
    cars = make_df(spark, "owns int, age double", (0, 7.0), (1, 7.0), (None, 7.0))
    assert rows(cleaning.mask_when(cars, "age", "owns = 0")) == [
        (None, 7),
        (0, None),
        (1, 7),
    ]


def test_recode_uses_exact_matches_and_does_not_chain(spark):
    levels = make_df(
        spark,
        "id int, level string",
        (1, "XNA"),
        (2, "xna"),
        (3, "XNA "),
        (4, None),
        (5, "F"),
    )
    recoded_df = cleaning.recode(levels, {"level": {"XNA": "F", "F": "M"}})
    assert rows(recoded_df) == [(1, "F"), (2, "xna"), (3, "XNA "), (4, None), (5, "M")]


def test_row_completeness_counts_zero_and_empty_string_as_present(spark):
    df = make_df(
        spark, "a double, b double, c string", (0.0, NAN, ""), (None, None, None)
    )
    completeness_df = cleaning.add_row_completeness(df, df.columns, "n", "pct")
    assert rows(completeness_df, "n", "pct") == [(0, 0), (2, 66.7)]


def test_filters_columns_by_name_suffix_or_type(spark):
    df = make_df(spark, "a int, b_avg double, c string, d double")
    assert cleaning.drop_columns(df, ["a"], suffixes=["_avg"]).columns == ["c", "d"]
    assert cleaning.columns_of_type(df, NumericType) == ["a", "b_avg", "d"]


def test_samples_and_previews_are_deterministic(spark):
    history = make_df(spark, "id bigint", (3000,), (-1000,), (3000,), (1001,))
    assert rows(cleaning.sample_by_key(history, "id")) == [(-1000,), (3000,), (3000,)]
    assert rows(preview(history, "id", 2)) == [(-1000,), (1001,)]


def test_attach_history_distinguishes_missing_amounts_from_no_history(spark):
    schema = "id int, credit_active string, amt_credit_max_overdue double, amt_credit_sum_debt double"
    bureau = make_df(
        spark,
        schema,
        (1, "Active", None, NAN),
        (3, "active", -2.0, -5.0),
        (9, "Sold", 1.0, 1.0),
    )
    rollups = {"has_history": roll_up(bureau, "id", BUREAU_AGGREGATIONS)}
    assert rows(
        attach_history(make_df(spark, "id int", (1,), (2,), (3,)), rollups, "id")
    ) == [
        (1, 0, 1, 0, 0, 0, 0, 0, 1),
        (2, 0, 0, 0, 0, 0, 0, 0, 0),
        (3, 0, 0, 0, 0, -2, -2, -5, 1),
    ]


def test_event_join_distributes_skewed_key_across_partitions(spark, like_a_cluster):
    events = spark.range(3000).selectExpr("id AS event", "if(id % 3 = 0, 0, id) AS key")
    rollups = {
        "has_history": spark.range(0, 4000, 2).selectExpr(
            "id AS key", "id + 7 AS total"
        )
    }
    joined_df = attach_history_to_events(events, rollups, "key", "event")
    assert rows(joined_df) == rows(attach_history(events, rollups, "key"))
    partition_assignments = joined_df.selectExpr(
        "*", "spark_partition_id() AS task"
    ).toPandas()
    assert (
        partition_assignments[partition_assignments.key == 0].task.value_counts().max()
        < 200
    )


def test_rollup_returns_zeros_for_unlisted_contract_types(spark):
    schema = "id int, name_contract_type string, name_contract_status string"
    previous_applications = make_df(
        spark, schema, (1, "Car loans", "Approved"), (1, "XNA", None)
    )
    assert rows(roll_up(previous_applications, "id", PREVIOUS_AGGREGATIONS)) == [
        (1, *[0] * 16)
    ]


def test_attach_label_drops_unmatched_rows(spark):
    history = make_df(spark, "id int", (1,), (1,), (2,))
    labels = make_df(spark, "id int, y int", (1, 0), (3, 1))
    assert rows(attach_label(history, labels, "id", "y")) == [(1, 0), (1, 0)]


def test_latest_per_key_orders_by_time_then_sequence_number(spark):
    messages = make_df(
        spark,
        "id int, time int, n int",
        (1, 5, 1),
        (1, 5, 2),
        (1, None, 9),
        (2, None, 3),
    )
    assert rows(latest_per_key(messages, "id", ["time", "n"])) == [
        (1, 5, 2),
        (2, None, 3),
    ]
