import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riskframe import presets
from riskframe.operators import quantiles
from riskframe.operators.ordering import RANGE_ID, sort_and_checkpoint, running_totals
from riskframe.plans import preparation, preparation_sql, segmentation, segmentation_sql
from tests.support import NAN, collect_by_key, make_df, rows, run_sql

VALUES = st.one_of(
    st.none(),
    st.just(NAN),
    st.integers(-3, 3).map(float),
    st.floats(-1e6, 1e6, width=32),
)


def test_running_totals_span_partitions_of_skewed_group(spark, like_a_cluster):
    df = spark.range(3000).selectExpr(
        "if(id % 10 < 8, NULL, id % 7) AS g", "id", "id % 5 AS x"
    )
    totals = (
        running_totals(sort_and_checkpoint(df, ["g", "id"]), ["x"], ["g"])
        .toPandas()
        .sort_values("id")
    )
    groups = totals.groupby("g", dropna=False).x
    assert totals[totals.g.isna()][RANGE_ID].nunique() >= 6
    assert totals.id.tolist() == list(range(3000))
    assert totals.x_so_far.tolist() == groups.cumsum().tolist()
    assert totals.x_total.tolist() == groups.transform("sum").tolist()
    np.testing.assert_array_equal(totals.x_next, groups.shift(-1))


@pytest.mark.filterwarnings("ignore:Mean of empty slice")
@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(data=st.lists(st.tuples(VALUES, VALUES, VALUES), min_size=1, max_size=60))
def test_numeric_summary_matches_pandas(spark, like_a_cluster, data):
    df = make_df(spark, "a double, b double, c double", *data)
    summary = collect_by_key(quantiles.numeric_summary(df, df.columns), "variable")
    for name, column in pd.DataFrame(data, columns=[*"abc"], dtype=float).items():
        row = summary[name]
        assert (row.value_count, row.missing_count) == (
            column.count(),
            column.isna().sum(),
        )
        np.testing.assert_allclose(
            np.array(
                [
                    row.min_value,
                    row.median_value,
                    row.max_value,
                    row.mean_value,
                    row.squares,
                ],
                float,
            ),
            [
                column.min(),
                column.median(),
                column.max(),
                column.mean(),
                column.var(ddof=0) * column.count(),
            ],
            atol=1e-8,
        )


def test_medians_interpolate(spark):
    df = make_df(
        spark, "x int, nothing double", (1, None), (2, NAN), (3, None), (10, None)
    )
    assert quantiles.compute_medians(df, df.columns) == {"x": 2.5, "nothing": None}
    assert quantiles.compute_medians(df.limit(0), ["x"]) == {"x": None}


def test_box_plot_whiskers_are_clamped_to_quartiles(spark):
    data = [("a", 1), ("a", 2), ("a", 3), ("a", 10), (None, 4), ("no values", None)]
    assert rows(
        quantiles.box_stats(make_df(spark, "g string, x int", *data), ["x"], ["g"])
    ) == [
        (None, "x", 1, 4, 4, 4, 4, 4),
        ("a", "x", 4, 1, 1.75, 2.5, 4.75, 4.75),
    ]


def assert_near_rank(
    values: pd.Series, estimate: float, quantile: float, relative_error: float
) -> None:
    assert (values < estimate).sum() <= (quantile + relative_error) * values.count() + 1
    assert (values > estimate).sum() <= (
        1 - quantile + relative_error
    ) * values.count() + 1


def test_approx_medians_are_within_rank_tolerance(spark, large_tables):
    modelling_pdf = run_sql(preparation_sql.MODELLING_TABLE, large_tables).to_pandas()
    medians = collect_by_key(
        preparation.approx_feature_medians(spark, large_tables), "feature"
    )
    assert set(medians) == set(presets.NUMERIC_FEATURES)
    for name, row in medians.items():
        assert (row.value_count, row.missing_count) == (
            modelling_pdf[name].count(),
            modelling_pdf[name].isna().sum(),
        )
        assert_near_rank(modelling_pdf[name], row.approx_median, 0.5, 0.001)


def test_approx_quartiles_are_within_rank_tolerance(spark, large_tables):
    tiers = (
        run_sql(segmentation_sql.SEGMENTS, large_tables)
        .to_pandas()
        .groupby("risk_segment")
    )
    quartile_rows = segmentation.approx_tier_quartiles(spark, large_tables).collect()
    assert len(quartile_rows) == tiers.ngroups * len(presets.TIER_BOX_COLUMNS)
    for row in quartile_rows:
        values = tiers.get_group(row.risk_segment)[row.variable]
        assert row.value_count == values.count()
        assert values.min() <= row.q1 <= row.q2 <= row.q3 <= values.max()
        for name, quantile in quantiles.QUARTILES.items():
            assert_near_rank(values, row[name], quantile, 0.005)


def test_running_totals_return_only_partitions_matching_filter(spark, like_a_cluster):
    sorted_df = sort_and_checkpoint(
        spark.range(4000).selectExpr("id", "1L AS x"), ["id"]
    )
    totals = running_totals(
        sorted_df, ["x"], only="x_before <= 2000 AND 2000 < x_through"
    ).collect()
    assert len({row[RANGE_ID] for row in totals}) == 1 and len(totals) < 1000
    assert 2000 in {row.id for row in totals}
    assert all((row.x_so_far, row.x_total) == (row.id + 1, 4000) for row in totals)
