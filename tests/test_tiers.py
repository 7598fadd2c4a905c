import pytest

from riskframe.operators import tiers
from tests.support import NAN, make_df, rows


def make_tiered_df(spark, schema: str, *data):
    return tiers.assign_tiers(make_df(spark, f"score double, {schema}", *data), "score")


def test_boundary_score_is_assigned_to_lower_tier(spark):
    scores = [0.0, 0.05, 0.1, 0.2, 0.2000001, 1.0, 1.1, -0.0001, NAN, None]
    df = make_tiered_df(spark, "id int", *zip(scores, range(10)))
    assert [order for _, order in rows(df, "id", "risk_order")] == [
        1,
        1,
        2,
        3,
        4,
        4,
        *[None] * 4,
    ]
    assert set(rows(df, "risk_order", "risk_segment")) == {
        (None, None),
        *enumerate(tiers.RISK_TIERS, 1),
    }


def test_tier_boundaries_must_be_increasing(spark):
    with pytest.raises(ValueError, match="must rise"):
        tiers.assign_tiers(
            make_df(spark, "score double"), "score", {"high": 1.0, "low": 0.5}
        )


def test_histogram_includes_empty_bins_and_last_bin_is_right_inclusive(spark):
    df = make_df(spark, "x double", (0.0,), (0.55,), (1.0,), (NAN,), (None,))
    assert [row[3] for row in rows(tiers.histogram(df, "x"))] == [
        1,
        0,
        0,
        0,
        0,
        1,
        0,
        0,
        0,
        1,
    ]
    assert rows(tiers.histogram(df.filter("x = 1"), "x", bins=2)) == [
        (1, 0.5, 1, 0),
        (2, 1, 1.5, 1),
    ]
    assert tiers.histogram(df.filter("x IS NULL"), "x").isEmpty()


def test_untiered_rows_count_only_towards_overall_aggregates(spark):
    df = make_tiered_df(
        spark, "age double", (0.01, 30.0), (0.02, None), (0.5, 20.0), (None, 70.0)
    )
    assert rows(tiers.tier_sizes(df), "risk_order", "share_pct") == [
        (1, 50),
        (2, 0),
        (3, 0),
        (4, 25),
    ]
    assert rows(tiers.tier_means(df, ["age"]), "risk_order", "age") == [
        (0, 40),
        (1, 30),
        (4, 20),
    ]


def test_mode_breaks_ties_alphabetically_and_is_never_the_null_level(spark):
    lowest_tier_rows = [(0.01, level) for level in [*"babacc", None, None, None]]
    df = make_tiered_df(spark, "level string", *lowest_tier_rows, (0.9, None))
    assert rows(tiers.tier_modes(df, ["level"]), "risk_order", "mode_text") == [
        (0, "a (20.0%)"),
        (1, "a (22.2%)"),
        (4, None),
    ]


def test_crosstab_fills_missing_combinations_with_zero(spark):
    df = make_tiered_df(
        spark,
        "g string",
        (0.01, "F"),
        (0.01, "M"),
        (0.9, "M"),
        (0.15, None),
        (None, "X"),
    )
    assert rows(tiers.tier_crosstab(df, "g")) == [
        ("High Risk", "F", 0, 0),
        ("High Risk", "M", 1, 100),
        ("Very Low Risk", "F", 1, 50),
        ("Very Low Risk", "M", 1, 50),
    ]
