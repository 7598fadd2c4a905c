"""Evaluate the champion and challenger models from their stored scores.

Each score row belongs to either a validation fold or the test set of the models' original study.
Thresholds are selected on the validation folds only and then applied to the test set.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sqltext import (
    assign,
    literal,
    map_lookup,
    named_columns,
    explode_rows,
)
from riskframe.models.calibration import PlattScaling
from riskframe.operators import decisions, roc
from riskframe.operators.cleaning import zero_fill
from riskframe.operators.history import attach_label
from riskframe.operators.splitting import TEST_FILTER, TRAIN_FILTER
from riskframe.operators.tiers import assign_tiers
from riskframe.presets import KEY, LABEL, STORED_MODELS
from riskframe.runtime import (
    releases_intermediates,
    run_concurrently,
    create_small_table,
)
from riskframe.sources.csv_files import export_csv, read_keyed_csv
from riskframe.sources.raw import RawTables
from riskframe.sources.tables import TableFolder

CHAMPION = "champion"
CHAMPION_SCORE = STORED_MODELS[CHAMPION]
AUC_CATEGORIES = (
    "name_contract_type",
    "code_gender",
    "name_education_type",
    "organization_type",
)

_MODEL_KEYS = ("model",)
_MODEL_FOLD_KEYS = ("model", "study_fold")


def read_stored_scores(raw: RawTables) -> DataFrame:
    """Return the stored scores with a train/test ``split`` column."""
    return assign(raw.prior_scores, split="if(study_fold IS NULL, 'test', 'train')")


def _unpivot_model_scores(
    raw: RawTables, models: Mapping[str, str] = STORED_MODELS, carry: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the score columns to one ``score`` row per labelled application and ``model``."""
    labelled = read_stored_scores(raw).join(
        raw.applications.select(KEY, LABEL, *carry), KEY
    )
    unpivot_expr = explode_rows(
        {"model": literal(name), "score": column} for name, column in models.items()
    )
    return labelled.selectExpr(LABEL, "split", "study_fold", *carry, unpivot_expr)


def _fill_missing_models(report: DataFrame, counts: Sequence[str]) -> DataFrame:
    """Add a row for each model missing from ``report``, with 0 in ``counts`` and nulls elsewhere."""
    models = create_small_table(
        report.sparkSession, [[name] for name in STORED_MODELS], "model string"
    )
    aggregations = {name: f"max({name})" for name in report.columns if name != "model"}
    padded = report.unionByName(models, allowMissingColumns=True)
    return zero_fill(
        padded.groupBy("model").agg(*named_columns(**aggregations)), counts
    )


def _compute_fold_thresholds(scores: DataFrame) -> DataFrame:
    points = roc.roc_points(
        scores.filter(TRAIN_FILTER), LABEL, "score", _MODEL_FOLD_KEYS
    )
    return roc.find_best_threshold(points, _MODEL_FOLD_KEYS)


def _compute_cv_thresholds(scores: DataFrame) -> dict[str, float]:
    """Return the cross-validated threshold for each model that has one."""
    mean_thresholds = roc.average_threshold(
        _compute_fold_thresholds(scores), _MODEL_KEYS
    )
    return {row.model: row.threshold for row in mean_thresholds.collect()}


def _compute_test_roc_points(scores: DataFrame) -> DataFrame:
    return roc.roc_points(scores.filter(TEST_FILTER), LABEL, "score", _MODEL_KEYS)


def _count_test_outcomes(scores: DataFrame) -> DataFrame:
    prediction_expr = decisions.decide(
        "score", map_lookup("model", _compute_cv_thresholds(scores))
    )
    predictions = assign(
        scores.filter(TEST_FILTER).filter("score IS NOT NULL"),
        predicted=prediction_expr,
    )
    counts = decisions.outcome_counts(predictions, LABEL, "predicted", _MODEL_KEYS)
    return _fill_missing_models(counts, list(decisions.OUTCOMES))


def champion_predictions(raw: RawTables) -> DataFrame:
    """Return the champion's score and predicted class for every application it scored."""
    threshold = _compute_cv_thresholds(
        _unpivot_model_scores(raw, {CHAMPION: CHAMPION_SCORE})
    ).get(CHAMPION)
    scored = read_stored_scores(raw).filter(f"{CHAMPION_SCORE} IS NOT NULL")
    labelled = attach_label(scored, raw.applications, KEY, LABEL)
    return decisions.prediction_rows(labelled, KEY, LABEL, CHAMPION_SCORE, threshold)


def roc_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's exact ROC curve on the test set."""
    return roc.build_roc_curve(
        _compute_test_roc_points(_unpivot_model_scores(RawTables(spark, source))),
        _MODEL_KEYS,
    )


def roc_auc(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's exact ROC AUC on the training and test sets."""
    scores = _unpivot_model_scores(RawTables(spark, source))
    return roc.area_under_curve(scores, LABEL, "score", ["model", "split"])


def auc_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's exact AUC per applicant segment, to find where it ranks risk poorly."""
    scores = _unpivot_model_scores(RawTables(spark, source), carry=AUC_CATEGORIES)
    return roc.area_under_curve(
        scores, LABEL, "score", _MODEL_KEYS, categories=AUC_CATEGORIES
    )


def approx_roc_summary(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each model's AUC (within 0.002) and a near-optimal threshold without sorting its scores."""
    estimates = roc.approx_roc(
        _unpivot_model_scores(RawTables(spark, source)), LABEL, "score", _MODEL_KEYS
    )
    return _fill_missing_models(estimates, ["positives", "negatives"])


def best_threshold_per_fold(spark: SparkSession, source: str) -> DataFrame:
    """Find the threshold whose ROC point is closest to (0, 1) for each model and validation fold."""
    return _compute_fold_thresholds(_unpivot_model_scores(RawTables(spark, source)))


def cv_threshold(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's decision threshold as the mean of its best per-fold thresholds."""
    mean_thresholds = roc.average_threshold(
        best_threshold_per_fold(spark, source), _MODEL_KEYS
    )
    return _fill_missing_models(mean_thresholds, ["folds"])


def operating_point(spark: SparkSession, source: str) -> DataFrame:
    """Find the point on each model's test ROC curve closest to its cross-validated threshold."""
    scores = _unpivot_model_scores(RawTables(spark, source))
    thresholds, points = run_concurrently(
        spark,
        lambda: _compute_cv_thresholds(scores),
        lambda: _compute_test_roc_points(scores),
    )
    threshold_expr = f"double({map_lookup('model', thresholds)})"
    nearest_points = roc.find_nearest_point(points, threshold_expr, _MODEL_KEYS)
    return nearest_points.selectExpr(
        "model", f"{threshold_expr} AS cv_threshold", "threshold", "fpr", "tpr"
    )


@releases_intermediates
def prediction_table(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Export the champion's predictions for the training and test sets as CSV, and return them."""
    predictions = champion_predictions(RawTables(spark, source))
    folder = TableFolder(spark, destination).subfolder("predictions_csv")
    export_csv(predictions, folder, KEY)
    return read_keyed_csv(spark, folder, predictions.schema)


def confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's confusion matrix on the test set."""
    return decisions.confusion_cells(
        _count_test_outcomes(_unpivot_model_scores(RawTables(spark, source))),
        _MODEL_KEYS,
    )


def classification_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each model's precision, recall, F1 and support on the test set, per class and averaged."""
    return decisions.class_report(
        _count_test_outcomes(_unpivot_model_scores(RawTables(spark, source))),
        _MODEL_KEYS,
    )


def compare_scored_models(spark: SparkSession, source: str) -> DataFrame:
    """Compare the champion's and challenger's test metrics side by side."""
    scores = _unpivot_model_scores(RawTables(spark, source))
    test_auc = roc.area_under_curve(
        scores.filter(TEST_FILTER), LABEL, "score", _MODEL_KEYS
    )
    return decisions.compare_models(
        _count_test_outcomes(scores), test_auc, *STORED_MODELS
    )


def calibrate_scores(spark: SparkSession, source: str) -> DataFrame:
    """Calibrate the challenger's class-weighted scores to probabilities with Platt scaling, then assign risk tiers."""
    raw = RawTables(spark, source)
    score_column = STORED_MODELS["challenger"]
    scores = read_stored_scores(raw).filter(
        f"{score_column} > 0 AND {score_column} < 1"
    )
    train_scores = attach_label(
        scores.filter(TRAIN_FILTER), raw.applications, KEY, LABEL
    )
    calibrated = (
        PlattScaling(score_column, LABEL, "calibrated_pd")
        .fit(train_scores)
        .transform(scores)
    )
    tiered = assign_tiers(calibrated, "calibrated_pd")
    return tiered.select(KEY, "intercept", "slope", "calibrated_pd", "risk_segment")
