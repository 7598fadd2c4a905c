"""Run the training jobs end to end from raw tables and evaluate them on held-out data."""

from pathlib import Path

import pandas as pd
import pytest

from riskframe import presets
from riskframe.models.base import PROBABILITY, load_model, score
from riskframe.plans import end_to_end, modelling, preparation, scoring
from riskframe.plans.features_sql import LATEST_MESSAGES
from riskframe.sources.tables import TableFolder
from riskframe.streaming.applications import stream_score_applications
from tests.support import (
    reference_optimal_threshold,
    rank_auc,
    rows,
    run_sql,
    reference_risk_tiers,
)


def get_validated_test_predictions(spark, source: str, predictions) -> pd.DataFrame:
    """Run sanity checks on the full prediction table and return its test split."""
    split_df = preparation.stratified_split(spark, source)
    assert rows(predictions, "sk_id_curr", "actual", "split") == rows(split_df)
    predictions_pdf = predictions.toPandas()
    assert predictions_pdf[PROBABILITY].between(0, 1).all()
    if "threshold" in predictions_pdf:
        assert predictions_pdf.threshold.nunique() == 1
        assert (
            predictions_pdf.predicted_class
            == (predictions_pdf[PROBABILITY] >= predictions_pdf.threshold)
        ).all()
    return predictions_pdf[predictions_pdf.split == "test"]


def test_boosted_trees_meet_minimum_auc(spark, large_tables):
    test_pdf = get_validated_test_predictions(
        spark, large_tables, modelling.fit_boosted_trees(spark, large_tables)
    )
    assert rank_auc(test_pdf.actual, test_pdf[PROBABILITY]) >= 0.72


def test_external_scores_rank_high_in_feature_importance(spark, tables):
    ranking = (
        modelling.feature_importance(spark, tables)
        .toPandas()
        .sort_values("importance_rank")
    )
    assert (
        ranking.importance_rank.tolist() == list(range(1, 37))
        and ranking.importance.is_monotonic_decreasing
    )
    assert (ranking.total_splits == ranking.importance.sum()).all()
    assert set(presets.EXTERNAL_SCORES) <= set(ranking.feature[:12])


def test_thresholds_are_computed_from_out_of_fold_scores(spark, large_tables):
    oof_df = modelling.out_of_fold_scores(spark, large_tables)
    assert rows(oof_df, "sk_id_curr", "actual", "fold") == rows(
        preparation.stratified_folds(spark, large_tables).drop("split")
    )
    oof_pdf = oof_df.toPandas()
    assert (
        oof_pdf[oof_pdf.fold.isna()][["held_out_probability", "fold_threshold"]]
        .isna()
        .all(axis=None)
    )
    for _, fold in oof_pdf.groupby("fold"):
        assert (
            fold.fold_threshold
            == reference_optimal_threshold(fold.actual, fold.held_out_probability)
        ).all()
    assert oof_pdf.threshold.unique() == pytest.approx(
        [oof_pdf.groupby("fold").fold_threshold.first().mean()]
    )
    assert (
        rank_auc(oof_pdf.dropna().actual, oof_pdf.dropna().held_out_probability) >= 0.72
    )


def test_model_comparison_reports_consistent_metrics(spark, large_tables):
    comparison = (
        modelling.compare_trained_models(spark, large_tables)
        .toPandas()
        .set_index("metric")
    )
    assert (comparison["difference"] == comparison.boosted - comparison.logistic).all()
    for _, metrics in comparison[["boosted", "logistic"]].items():
        precision = metrics["Precision - Default"]
        recall = metrics["Recall - Default"]
        assert metrics["F1 - Default"] == pytest.approx(
            2 * precision * recall / (precision + recall)
        )
        assert metrics["AUC"] >= 0.72 and recall >= 0.55 and 0 < metrics["Accuracy"] < 1


@pytest.mark.parametrize(
    "job, messages",
    [
        (scoring.score_new_applications, "FROM application_feed"),
        (stream_score_applications, LATEST_MESSAGES),
    ],
    ids=["batch", "stream"],
)
def test_new_application_scores_track_default_rate_and_external_score(
    spark, large_tables, job, messages
):
    scored_pdf = job(spark, large_tables).toPandas()
    feed = run_sql(
        f"SELECT feed_id, ext_source_2 FROM ({messages})", large_tables
    ).to_pandas()
    default_rate = run_sql("SELECT avg(target) FROM application_train", large_tables)[
        0
    ][0].as_py()
    assert sorted(scored_pdf.feed_id) == sorted(feed.feed_id)
    assert scored_pdf.risk_segment.tolist() == reference_risk_tiers(
        scored_pdf[PROBABILITY]
    )
    assert scored_pdf[PROBABILITY].mean() == pytest.approx(default_rate, abs=0.03)
    assert (
        scored_pdf.merge(feed)[[PROBABILITY, "ext_source_2"]]
        .corr("spearman")
        .iloc[0, 1]
        < -0.4
    )


def test_end_to_end_pipeline_produces_calibrated_monotonic_tiers(
    spark, large_tables, tmp_path
):
    output = TableFolder(spark, tmp_path)
    output.write("segment_portfolio", spark.range(3))
    result = end_to_end.raw_to_risk_tiers(spark, large_tables, output.root)
    test_pdf = get_validated_test_predictions(spark, large_tables, result)
    assert rank_auc(test_pdf.actual, test_pdf[PROBABILITY]) >= 0.72
    assert test_pdf[PROBABILITY].mean() == pytest.approx(
        test_pdf.actual.mean(), abs=0.02
    )
    assert test_pdf.risk_segment.tolist() == reference_risk_tiers(test_pdf[PROBABILITY])
    tiers = (
        test_pdf.groupby("risk_segment")[[PROBABILITY, "actual"]]
        .mean()
        .sort_values(PROBABILITY)
    )
    assert len(tiers) == 4 and tiers.actual.is_monotonic_increasing

    rescored_df = score(load_model(output.subfolder("model")), output.read("features"))
    assert rows(rescored_df, "sk_id_curr", PROBABILITY) == rows(
        result, "sk_id_curr", PROBABILITY
    )
    assert output.read("threshold").first().threshold == test_pdf.threshold.iloc[0]
    selected_features = output.read("feature_selection").where("kept")
    assert rows(output.read("feature_importance"), "feature") == rows(
        selected_features, "feature"
    )
    expected_tables = (
        "check_binary_flags",
        "association_ranking",
        "modelling",
        "predictions",
        "tier_numeric_profile",
    )
    assert all(map(output.has, expected_tables))
