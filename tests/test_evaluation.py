import math

import numpy as np
import pytest

from riskframe.models.calibration import PlattScaling
from riskframe.operators import roc
from riskframe.plans import evaluation, evaluation_sql
from tests.support import (
    NAN,
    collect_by_key,
    reference_optimal_threshold,
    make_df,
    reference_roc,
    rank_auc,
    rows,
    run_sql,
    reference_risk_tiers,
)

SCHEMA = "y int, score double"
FOUR_SCORES = [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)]


def test_best_threshold_breaks_ties_by_higher_threshold(spark):
    scored_df = make_df(spark, SCHEMA, *FOUR_SCORES, (1, NAN), (0, None), (None, 0.9))
    points = roc.roc_points(scored_df, "y", "score")
    assert rows(roc.build_roc_curve(points)) == [
        (0, None, 0, 0),
        (1, 0.8, 0, 0.5),
        (2, 0.4, 0.5, 0.5),
        (3, 0.35, 0.5, 1),
        (4, 0.1, 1, 1),
    ]
    assert rows(roc.area_under_curve(scored_df, "y", "score")) == [(2, 2, 0.75)]
    assert rows(roc.find_best_threshold(points)) == [(0.8, 0, 0.5, 0.5)]
    assert rows(roc.find_nearest_point(points, "0.6D")) == [(0.8, 0, 0.5)]
    assert roc.find_nearest_point(points, "NULL").isEmpty()


def test_roc_points_are_numbered_across_small_range_partitions(spark, like_a_cluster):
    labels_by_group = {
        f"{pattern:05b}": [int(bit) for bit in f"{pattern:05b}"]
        for pattern in (1, 3, 6, 10, 24, 30)
    }
    data = [
        (name, y, float(-i))
        for name, labels in labels_by_group.items()
        for i, y in enumerate(labels)
    ]
    points = roc.roc_points(
        make_df(spark, f"g string, {SCHEMA}", *data).repartition(3), "y", "score", ["g"]
    )
    assert rows(points) == [
        (name, position, *point)
        for name, labels in labels_by_group.items()
        for position, point in enumerate(reference_roc(labels, range(0, -5, -1)), 1)
    ]


def test_drop_intermediate_controls_removal_of_collinear_points(spark):
    scored_df = make_df(
        spark, SCHEMA, (1, 0.9), (0, 0.4), (0, 0.3), (0, 0.0), (0, -0.0)
    )
    assert rows(roc.roc_points(scored_df, "y", "score"), "threshold") == [
        (0,),
        (0.3,),
        (0.9,),
    ]
    assert roc.roc_points(scored_df, "y", "score", drop_intermediate=False).count() == 4


def test_single_class_has_no_threshold_and_null_auc(spark):
    scored_df = make_df(spark, SCHEMA, (1, 0.2), (1, 0.3))
    assert roc.find_best_threshold(roc.roc_points(scored_df, "y", "score")).isEmpty()
    assert rows(roc.area_under_curve(scored_df, "y", "score")) == [(2, 0, None)]
    assert rows(roc.approx_roc(scored_df, "y", "score")) == [(2, 0, None, None)]


@pytest.fixture
def uneven_groups(spark):
    """Return rows skewed toward one group, with a third of the scores tied and the rest tightly clustered."""
    samples_df = spark.range(0, 12_000, 1, 4).selectExpr(
        "id", "int(rand(1) < 0.2) AS y", "randn(50) AS noise"
    )
    score_expr = "0.5D + if(id % 3 = 0, 0D, 1e-6 * round(noise + y, 3)) AS score"
    return samples_df.selectExpr(
        "if(id % 10 < 8, 'large', string(id % 10)) AS g", "y", score_expr
    )


def test_distributed_roc_matches_reference_implementation(
    like_a_cluster, uneven_groups
):
    points = roc.roc_points(uneven_groups, "y", "score", ["g"])
    curves = (
        roc.build_roc_curve(points, ["g"]).toPandas().sort_values("point").groupby("g")
    )
    auc_by_group = collect_by_key(
        roc.area_under_curve(uneven_groups, "y", "score", ["g"]), "g"
    )
    best_thresholds = collect_by_key(roc.find_best_threshold(points, ["g"]), "g")
    for name, group in uneven_groups.toPandas().groupby("g"):
        curve = curves.get_group(name)
        assert curve.point.tolist() == list(range(len(curve)))
        np.testing.assert_allclose(
            curve[["threshold", "fpr", "tpr"]][1:], reference_roc(group.y, group.score)
        )
        assert auc_by_group[name].auc == pytest.approx(
            rank_auc(group.y, group.score), abs=1e-12
        )
        assert best_thresholds[name].threshold == reference_optimal_threshold(
            group.y, group.score
        )


def test_multi_category_auc_matches_per_category_auc(like_a_cluster, uneven_groups):
    scored_df = uneven_groups.selectExpr(
        "*", "nullif(string(int(rand(7) * 3)), '0') AS h"
    )
    combined_df = roc.area_under_curve(scored_df, "y", "score", categories=["g", "h"])
    expected = [
        (name, *row)
        for name in "gh"
        for row in rows(roc.area_under_curve(scored_df, "y", "score", [name]))
    ]
    assert rows(combined_df) == expected


def run_auc_by_category(spark, folder, applications, scores):
    category_schema = ", ".join(f"{name} string" for name in evaluation.AUC_CATEGORIES)
    score_schema = "champion_pd double, challenger_pd double"
    inputs = {
        "application_train": make_df(
            spark, f"sk_id_curr long, target int, {category_schema}", *applications
        ),
        "prior_scores": make_df(
            spark, f"sk_id_curr long, {score_schema}, study_fold int", *scores
        ),
    }
    for name, df in inputs.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return evaluation.auc_by_category(spark, str(folder))


def test_auc_by_category_keeps_null_levels_and_duplicate_ids_and_skips_invalid_rows(
    spark, like_a_cluster, tmp_path
):
    # Synthetic applicants: id, label, level for all category columns, champion score, challenger score.
    records = [
        (1, 1, "a", 0.0, 0.5),
        (2, 0, "a", -0.0, NAN),
        (3, 0, "a", -math.inf, 0.7),
        (3, 0, "a", -math.inf, 0.7),
        (4, 1, None, math.inf, 0.2),
        (5, 0, None, math.inf, 0.1),
        (6, 1, "", None, 0.4),
        (7, None, "unlabelled", 0.3, 0.3),
        (None, 1, "no id", 0.3, 0.3),
    ]
    applications = [(key, label, *[level] * 4) for key, label, level, *_ in records]
    scores = [
        (key, champion, challenger, None) for key, *_, champion, challenger in records
    ]
    expected = {
        "challenger": [(None, 1, 1, 1), ("", 1, 0, None), ("a", 1, 4, 0)],
        "champion": [(None, 1, 1, 0.5), ("a", 1, 5, 0.9)],
    }
    assert rows(run_auc_by_category(spark, tmp_path, applications, scores)) == [
        (model, variable, *auc_row)
        for model, auc_rows in expected.items()
        for variable in sorted(evaluation.AUC_CATEGORIES)
        for auc_row in auc_rows
    ]


def test_auc_by_category_is_empty_for_empty_input(spark, tmp_path):
    auc_df = run_auc_by_category(spark, tmp_path, [], [])
    assert (
        auc_df.columns
        == ["model", "variable", "level", "positives", "negatives", "auc"]
        and rows(auc_df) == []
    )


def assert_within_bounds(estimate, labels, scores) -> None:
    def distance(threshold: float) -> float:
        return math.hypot(
            (scores[labels == 0] >= threshold).mean(),
            (scores[labels == 1] < threshold).mean(),
        )

    assert (estimate.positives, estimate.negatives) == (
        (labels == 1).sum(),
        (labels == 0).sum(),
    )
    assert estimate.approx_auc == pytest.approx(rank_auc(labels, scores), abs=0.002)
    assert (
        distance(estimate.approx_threshold)
        <= distance(reference_optimal_threshold(labels, scores)) + 0.005
    )


def test_approx_roc_is_within_error_bounds_with_many_ties(uneven_groups):
    estimates = collect_by_key(roc.approx_roc(uneven_groups, "y", "score", ["g"]), "g")
    for name, group in uneven_groups.toPandas().groupby("g"):
        assert_within_bounds(estimates[name], group.y, group.score)


def test_approx_roc_is_within_error_bounds_on_stored_scores(spark, large_tables):
    estimates = collect_by_key(
        evaluation.approx_roc_summary(spark, large_tables), "model"
    )
    scores = run_sql(f"FROM {evaluation_sql.MODEL_SCORES}", large_tables).to_pandas()
    for name, group in scores.groupby("model"):
        assert_within_bounds(estimates[name], group.target, group.score)


def test_calibration_converges_to_maximum_likelihood(spark, tables):
    calibrated_scores = evaluation.calibrate_scores(spark, tables).toPandas()
    valid_scores_sql = "FROM prior_scores LEFT JOIN application_train USING (sk_id_curr) WHERE NOT isnan(challenger_pd)"
    scores = (
        run_sql(valid_scores_sql, tables).to_pandas().query("0 < challenger_pd < 1")
    )
    assert sorted(calibrated_scores.sk_id_curr) == sorted(scores.sk_id_curr)
    assert calibrated_scores.risk_segment.tolist() == reference_risk_tiers(
        calibrated_scores.calibrated_pd
    )

    train_pdf = scores.dropna(subset=["study_fold", "target"]).merge(
        calibrated_scores, on="sk_id_curr"
    )
    residuals = train_pdf.target - train_pdf.calibrated_pd
    assert residuals.mean() == pytest.approx(0, abs=1e-10)
    log_odds = np.log(train_pdf.challenger_pd / (1 - train_pdf.challenger_pd))
    assert (residuals * log_odds).mean() == pytest.approx(0, abs=1e-10)


@pytest.mark.parametrize(
    "data",
    [
        [],
        [(1, 0.2), (1, 0.7)],
        [(0, 0.4), (1, 0.4)],
        [(0, 0.2), (0, 0.5), (1, 0.5), (1, 0.9), (0, 1.0)],
    ],
    ids=["no rows", "one class", "one score", "separable"],
)
def test_calibration_returns_nulls_without_unique_mle(spark, data):
    model = PlattScaling("score", "y", "p").fit(make_df(spark, SCHEMA, *data))
    assert rows(model.transform(make_df(spark, SCHEMA, (0, 0.3)))) == [
        (0, 0.3, None, None, None)
    ]
