import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskframe import presets
from riskframe.functions import pair_kernels
from riskframe.functions.phik import phi_k
from riskframe.operators import association
from riskframe.operators.selection import mark_redundant, rank_by_label
from riskframe.plans import selection, selection_sql
from riskframe.plans.features_sql import FLAT_FEATURES
from riskframe.sources.tables import TableFolder
from tests.support import assert_same_table, make_df, rows, run_sql


def test_chi_square_and_phi_k_match_known_contingency_table(spark):
    data = (
        [(0, "a")] * 40
        + [(0, "b")] * 10
        + [(1, "a")] * 10
        + [(1, "b")] * 40
        + [(None, "c"), (1, None)]
    )
    df = make_df(spark, "x int, y string", *data).selectExpr(
        "*", "5 AS constant", "double(NULL) AS nothing"
    )
    pairs = [("x", "y"), ("constant", "y"), ("nothing", "y")]
    assert rows(association.chi_square(df.repartition(3), pairs)) == [
        ("constant", "y", 101, 1, 3, None),
        ("nothing", "y", 0, 0, 0, None),
        ("x", "y", 100, 2, 2, pytest.approx(36)),
    ]
    matrix = association.phik_matrix(df, pairs)
    assert rows(matrix, "phi_k") == [
        (None,),
        (None,),
        (pytest.approx(0.8040, abs=1e-4),),
    ]


def test_phi_k_approximates_correlation_of_normal_samples(spark):
    samples_df = spark.range(0, 200_000, 1, 4).selectExpr(
        "randn(1) AS x", "randn(200) AS noise"
    )
    correlations = {f"rho_{tenths}": tenths / 10 for tenths in (0, 3, 6, 9)}
    correlated_exprs = (
        f"{rho}D * x + sqrt(1D - {rho * rho}D) * noise AS {name}"
        for name, rho in correlations.items()
    )
    matrix = association.phik_matrix(
        samples_df.selectExpr("x", *correlated_exprs),
        [(name, "x") for name in correlations],
    )
    assert dict(rows(matrix, "col_a", "phi_k")) == pytest.approx(correlations, abs=0.04)


def test_chi_square_is_exact_for_high_cardinality_columns(spark):
    df = spark.range(0, 5000, 1, 2).selectExpr(
        "string(id % 701) AS a", "id * id % 409 AS b"
    )
    observed = pd.crosstab(*(column for _, column in df.toPandas().items())).to_numpy()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / 5000
    assert rows(association.chi_square(df, [("a", "b")], interval=[])) == [
        (
            "a",
            "b",
            5000,
            *observed.shape,
            pytest.approx(((observed - expected) ** 2 / expected).sum()),
        )
    ]


def test_count_cells_respects_block_size_limit(monkeypatch):
    monkeypatch.setattr(pair_kernels, "BLOCK_BYTES", 1)
    batch = pa.record_batch({"a": ["u", "v", None], "b": [0.0, 1.0, 1.0]})
    partials = list(
        pair_kernels.count_cells([batch] * 3, [(0, 1)], [None, (0.0, 1.0)], 10)
    )
    expected_cells = {
        "pair": [0, 0],
        "level_a": ["u", "v"],
        "level_b": ["0", "9"],
        "observed": [1, 1],
    }
    assert [partial.to_pydict() for partial in partials] == [expected_cells] * 3


def test_pearson_matches_pandas_with_nulls_offsets_and_outliers(spark):
    rng = np.random.default_rng(3)
    data = pd.DataFrame({"x": rng.normal(size=900)})
    data["offset"] = 1e9 + data.x + rng.normal(size=900)
    data["sparse"] = (data.x + rng.normal(size=900)).where(data.index % 4 == 0)
    data["outliers"] = data.x.where(data["sparse"].notna() | (data.index % 9 > 0), 1e12)
    data["flat_there"] = data.x.where(data["sparse"].isna(), 0.1)
    data["single"] = pd.Series({7: 1.0})
    data["nothing"] = np.nan
    df = spark.createDataFrame(pa.Table.from_pandas(data)).repartition(5)
    expected = data.corr()
    for row in association.pearson_matrix(
        df, association.distinct_pairs(df.columns)
    ).collect():
        assert row.n == len(data[[row.col_a, row.col_b]].dropna())
        value = expected.loc[row.col_a, row.col_b]
        assert row.pearson == (
            None if np.isnan(value) else pytest.approx(value, abs=1e-6)
        ), row


def test_sum_moments_has_bounded_memory_and_output_size():
    batch = pa.record_batch(
        dict(zip("abcdefgh", np.random.default_rng(1).normal(size=(8, 10_000))))
    )

    def profile_sum_moments(num_batches: int) -> tuple[int, list[int]]:
        tracemalloc.start()
        try:
            partials = pa.Table.from_batches(
                pair_kernels.sum_moments([batch] * num_batches, [(0, 7)])
            )
            return tracemalloc.get_traced_memory()[1], partials["n"].to_pylist()
        finally:
            tracemalloc.stop()

    (baseline_peak_bytes, _), (peak_bytes, counts) = profile_sum_moments(
        2
    ), profile_sum_moments(120)
    assert peak_bytes < 1.5 * baseline_peak_bytes and counts == [1_200_000]


def test_merged_slice_moments_match_full_dataset_moments(monkeypatch):
    monkeypatch.setattr(pair_kernels, "SLICE_VALUES", 21)
    rng = np.random.default_rng(4)
    data = pd.DataFrame({"trend": 1e9 + np.arange(200) + rng.normal(size=200)})
    data["late"] = (data.trend * rng.random(200)).where(data.index > 90)
    data["sparse"] = pd.Series(rng.normal(size=200)).where(data.index % 17 == 0)
    pairs = [(0, 1), (0, 2), (1, 2)]
    [partial] = pair_kernels.sum_moments([pa.RecordBatch.from_pandas(data)], pairs)
    for pair, actual in zip(pairs, partial.to_pylist(), strict=True):
        a, b = data.iloc[:, list(pair)].dropna().to_numpy().T
        x, y = a - a.mean(), b - b.mean()
        expected = [
            len(a),
            a.mean(),
            b.mean(),
            x @ x,
            y @ y,
            x @ y,
            a.min(),
            a.max(),
            b.min(),
            b.max(),
        ]
        assert list(actual.values())[1:] == pytest.approx(expected, rel=1e-11)


def test_ranking_ignores_floating_point_noise_and_sorts_nulls_last(spark):
    schema = "col_a string, col_b string, phi_k double"
    matrix = make_df(
        spark,
        schema,
        ("b", "y", 0.5 + 1e-9),
        ("a", "y", 0.5),
        ("y", "z", 0.0),
        ("c", "y", None),
    )
    ranking = rank_by_label(matrix, "y", top=2)
    assert rows(ranking, "importance_rank", "feature", "selected") == [
        (1, "a", True),
        (2, "b", True),
        (3, "z", False),
        (4, "c", False),
    ]


def test_feature_correlated_with_dropped_feature_is_marked_redundant(spark):
    pairs = [
        ("a", "b", 0.8),
        ("b", "c", 0.9),
        ("a", "c", 0.7),
        ("a", "d", None),
        ("d", "unranked", 1.0),
    ]
    redundancy_df = mark_redundant(
        make_df(spark, "col_a string, col_b string, phi_k double", *pairs), "abcd"
    )
    assert rows(redundancy_df) == [
        ("a", 1, True, None, None),
        ("b", 2, False, "a", 0.8),
        ("c", 3, False, "b", 0.9),
        ("d", 4, True, None, None),
    ]


@pytest.fixture(scope="module")
def square(tables) -> pd.DataFrame:
    """Return the symmetric phi-k matrix built from contingency statistics computed in DuckDB."""
    pairs = run_sql(selection_sql.PAIRWISE_CHI_SQUARE, tables).to_pandas()
    pairs["phi_k"] = phi_k(pairs.n, pairs.r, pairs.k, pairs.chi2)
    upper_triangle = pairs.pivot(index="col_a", columns="col_b", values="phi_k")
    return upper_triangle.combine_first(upper_triangle.T)


@pytest.fixture(scope="module")
def ranked(square) -> list[str]:
    target_phi_k = square["target"].drop("target").round(6).sort_index()
    return target_phi_k.sort_values(ascending=False, kind="stable").index.tolist()


def find_correlated_pairs(
    square: pd.DataFrame, ranked: list[str]
) -> list[tuple[str, str]]:
    top_features = ranked[:41]
    return [
        (a, b)
        for i, a in enumerate(top_features)
        for b in top_features[i + 1 :]
        if square.loc[a, b] > 0.7
    ]


def test_association_matrix_is_saved_and_reused(
    spark, tables, tmp_path, square, ranked
):
    matrix = selection.association_matrix(spark, tables, str(tmp_path))
    actual = matrix.toPandas()
    assert len(actual) == 4950 and (actual.col_a < actual.col_b).all()
    expected = [square.loc[pair] for pair in zip(actual.col_a, actual.col_b)]
    np.testing.assert_allclose(actual.phi_k, expected, atol=1e-6)

    missing_source = str(tmp_path / "absent")
    assert_same_table(
        selection.association_matrix(spark, missing_source, str(tmp_path)), matrix
    )
    curated_df = selection.curated_feature_list(spark, missing_source, str(tmp_path))
    redundant_features = {weaker for _, weaker in find_correlated_pairs(square, ranked)}
    assert rows(
        curated_df, "importance_rank", "feature", "kept_by_list", "kept_by_rule"
    ) == [
        (
            rank,
            name,
            name not in presets.REDUNDANT_FEATURES,
            name not in redundant_features,
        )
        for rank, name in enumerate(ranked[:41], 1)
    ]


def test_features_are_ranked_by_association_with_target(spark, tables, ranked):
    ranking = selection.rank_features_by_target(spark, tables)
    assert rows(ranking, "importance_rank", "feature", "selected") == [
        (rank, name, rank <= 41) for rank, name in enumerate(ranked, 1)
    ]
    assert ranked[0] in presets.EXTERNAL_SCORES


def test_selected_feature_overview_counts_missing_and_distinct_values(
    spark, tables, ranked
):
    features = run_sql(FLAT_FEATURES, tables).to_pandas()
    overview = selection.selected_feature_overview(spark, tables)
    assert rows(overview, "variable", "missing_count", "distinct_values_count") == [
        (name, features[name].isna().sum(), features[name].nunique())
        for name in sorted(ranked[:41])
    ]


def test_selection_computes_only_required_pairs(spark, tables):
    features = spark.createDataFrame(run_sql(FLAT_FEATURES, tables))
    assert selection.selection_associations(features).count() == 99 + 820


def test_correlated_pairs_are_sorted_by_descending_phi_k(spark, tables, square, ranked):
    actual = selection.correlated_feature_pairs(spark, tables).toPandas()
    assert actual.phi_k.is_monotonic_decreasing
    assert sorted(zip(actual.stronger_feature, actual.weaker_feature)) == sorted(
        find_correlated_pairs(square, ranked)
    )
    assert actual.weaker_rank.tolist() == [
        ranked.index(name) + 1 for name in actual.weaker_feature
    ]


def test_pruning_drops_redundant_features_and_writes_selected_features(
    spark, tables, tmp_path, square, ranked
):
    redundancy_df = selection.prune_redundant_features(spark, tables, str(tmp_path))
    redundant_with = {
        weaker: stronger
        for stronger, weaker in reversed(find_correlated_pairs(square, ranked))
    }
    assert redundant_with
    assert (
        dict(rows(redundancy_df, "feature", "redundant_with"))
        == dict.fromkeys(ranked[:41]) | redundant_with
    )
    selected_columns = [name for name in ranked[:41] if name not in redundant_with]
    assert TableFolder(spark, tmp_path).read("selected_features").columns == [
        "sk_id_curr",
        *selected_columns,
        "target",
    ]


def test_external_score_association_returns_square_matrix(spark, tables, square):
    scores = list(presets.EXTERNAL_SCORES)
    actual = (
        selection.external_score_association(spark, tables)
        .toPandas()
        .set_index("variable")
    )
    np.testing.assert_allclose(
        actual.loc[scores, scores], square.loc[scores, scores].fillna(1), atol=1e-6
    )
