import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.functions import scalars
from riskframe.functions.phik import phi_k
from riskframe.functions.sqltext import assign, ident, literal, map_lookup, is_in
from tests.awkward_tables import EDGE_CASE_TEXTS

SCALARS = st.one_of(
    st.text(),
    st.floats(allow_nan=False),
    st.integers(-(2**63), 2**63 - 1),
    st.booleans(),
    st.none(),
)


def evaluate_expressions(spark, *expressions: str) -> list:
    return list(spark.range(0, 1, 1, 1).selectExpr(*expressions).first())


@settings(max_examples=15, deadline=None, derandomize=True)
@given(values=st.lists(SCALARS, max_size=30))
def test_sql_literals_round_trip(spark, values):
    values = [*values, *EDGE_CASE_TEXTS, "\\%\\_", "\\u0041"]
    assert evaluate_expressions(spark, *map(literal, values)) == values


def test_quotes_column_names_with_special_characters(spark):
    name = "a.b `c`, d"
    assert (
        assign(spark.range(1), **{name: "7"})
        .selectExpr(f"{ident(name)} + 1")
        .first()[0]
        == 8
    )


def test_empty_collections_and_missing_keys_do_not_match(spark):
    assert evaluate_expressions(
        spark, is_in("id", []), map_lookup("id", {}), map_lookup("id", {1: "x"})
    ) == [False, None, None]


def test_years_ago_matches_decimal_rounding(spark):
    days_df = spark.range(-50_000, 50_000)
    assert days_df.where(f"{scalars.years_ago('id')} != round(id / -365D, 1)").isEmpty()
    assert [
        math.copysign(1, value)
        for value in evaluate_expressions(spark, *map(scalars.years_ago, "03"))
    ] == [1, 1]


def test_formatters_round_half_to_even(spark):
    dollar_exprs = [
        scalars.format_dollars("612344.5D"),
        scalars.format_dollars("1234567.5D"),
        scalars.format_dollars("double(NULL)"),
    ]
    assert evaluate_expressions(spark, *dollar_exprs) == [
        "$612,344",
        "$1,234,568",
        None,
    ]
    percent_exprs = [
        scalars.format_with_percent("'F'", percent)
        for percent in ("6.25D", "0.35D", "100D")
    ]
    assert evaluate_expressions(spark, *percent_exprs) == [
        "F (6.2%)",
        "F (0.4%)",
        "F (100.0%)",
    ]


def compute_phi_k(n: int, r: int, k: int, chi2: float) -> float:
    return phi_k(*(pd.Series([value]) for value in (n, r, k, chi2)))[0]


def grid_chi_square(rho: float, r: int, k: int) -> float:
    """Compute chi-square against independence for a binned bivariate normal by integrating the conditional distribution."""
    cdf = np.vectorize(lambda z: math.erfc(-z / math.sqrt(2)) / 2)
    x = np.linspace(-5, 5, r + 1)
    y = np.linspace(-5, 5, k + 1)
    independent_probs = np.outer(np.diff(cdf(x)), np.diff(cdf(y)))
    if rho == 1:
        joint_probs = np.diff(np.diff(cdf(np.minimum.outer(x, y)), axis=0), axis=1)
    else:
        nodes, weights = np.polynomial.legendre.leggauss(200)
        scaled_nodes = x[:-1, None] + (nodes + 1) * 5 / r
        weighted_density = (
            np.exp(-scaled_nodes * scaled_nodes / 2)
            / math.sqrt(2 * math.pi)
            * weights
            * 5
            / r
        )
        conditional_probs = np.diff(
            cdf((y - rho * scaled_nodes[..., None]) / math.sqrt(1 - rho * rho))
        )
        joint_probs = (weighted_density[..., None] * conditional_probs).sum(axis=1)
    return ((joint_probs - independent_probs) ** 2 / independent_probs).sum()


@pytest.mark.parametrize(
    ("r", "k"), [(2, 2), (2, 3), (3, 10), (10, 10), (19, 7), (58, 19)]
)
@pytest.mark.parametrize("rho", [0.01, 0.3, 0.7, 0.95])
def test_phi_k_recovers_correlation_of_binned_bivariate_normal(r, k, rho):
    n, dof = 100_000, (r - 1) * (k - 1)
    chi2 = dof + (n * (min(r, k) - 1) - dof) * grid_chi_square(
        rho, r, k
    ) / grid_chi_square(1, r, k)
    assert (
        compute_phi_k(n, r, k, chi2)
        == compute_phi_k(n, k, r, chi2)
        == pytest.approx(rho, abs=1e-5)
    )


def test_phi_k_edge_cases():
    assert compute_phi_k(100, 2, 2, 36.0) == pytest.approx(
        math.sin(math.pi / 2 * math.sqrt(35 / 99)), abs=1e-6
    )
    assert compute_phi_k(100, 3, 4, 6.0) == 0
    assert compute_phi_k(100, 3, 4, 200.0) == 1
    assert math.isnan(compute_phi_k(100, 1, 4, math.nan))
    assert math.isnan(compute_phi_k(0, 0, 0, math.nan))
