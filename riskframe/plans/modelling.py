"""Train, tune and compare the loan default models.

All jobs share the same train/test split and cross-validation folds. Test rows are used only for scoring.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sqltext import assign, literal, map_lookup
from riskframe.models.base import PROBABILITY, Learner, Settings, score
from riskframe.models.boosting import (
    TREE_GRID,
    BoostedLearner,
    TreeSettings,
    split_counts,
)
from riskframe.models.logistic import LOGISTIC_GRID, LogisticLearner, LogisticSettings
from riskframe.models.tuning import (
    Search,
    fold_thresholds,
    grid_search,
    held_out_scores,
)
from riskframe.operators import decisions, roc
from riskframe.operators.reshaping import union_all
from riskframe.operators.splitting import TEST_FILTER, TRAIN_FILTER, summarize_split
from riskframe.plans.preparation import (
    ModelInput,
    get_or_build_modelling_table,
    with_split,
)
from riskframe.presets import (
    CATEGORICAL_FEATURES,
    KEY,
    LABEL,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    SEED,
)
from riskframe.runtime import (
    checkpoint,
    new_intermediate_folder,
    releases_intermediates,
    run_concurrently,
    create_small_table,
)
from riskframe.sources.csv_files import export_csv
from riskframe.sources.raw import RawTables
from riskframe.sources.tables import TableFolder, TableBuilder, materialize

PREDICTION_TABLE = "predictions"
IMPORTANCE_TABLE = "feature_importance"
SEARCH_FOLDER = "search"

LOGISTIC_LEARNER = LogisticLearner(NUMERIC_FEATURES, CATEGORICAL_FEATURES, LABEL)
BOOSTED_LEARNER = BoostedLearner(MODEL_FEATURES, LABEL, seed=SEED)

# Default hyperparameters for retraining without a grid search.
DEFAULT_TREE_SETTINGS = TreeSettings()
DEFAULT_LOGISTIC_SETTINGS = LogisticSettings(c=0.1, penalty="l2")


def _load_split_dataset(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Load the modelling table, building it if missing, and add the split and fold columns."""
    tables = TableFolder(spark, destination or new_intermediate_folder(spark))
    return with_split(get_or_build_modelling_table(RawTables(spark, source), tables))


def fit_with_threshold(
    learner: Learner[Settings], train: DataFrame, settings: Settings
) -> tuple[PipelineModel, DataFrame, float | None]:
    """Fit a model on all of ``train`` and return it with the best threshold per fold and their mean."""
    model, (thresholds_df, threshold) = run_concurrently(
        train.sparkSession,
        lambda: learner.fit(train, settings),
        lambda: fold_thresholds(held_out_scores(learner, train, settings, KEY), LABEL),
    )
    return model, thresholds_df, threshold


def predict(
    model: PipelineModel, dataset: DataFrame, threshold: float | None
) -> DataFrame:
    """Return each row's label, split, probability and predicted class, with the threshold applied."""
    predictions = decisions.prediction_rows(
        score(model, dataset), KEY, LABEL, PROBABILITY, threshold
    )
    threshold_expr = f"double({literal(threshold)}) AS threshold"
    return predictions.selectExpr(
        KEY, "actual", "split", PROBABILITY, threshold_expr, "predicted_class"
    )


def evaluation_reports(
    predictions: DataFrame, threshold: float | None
) -> dict[str, TableBuilder]:
    """Return builders for the test set evaluation reports, keyed by output table name."""
    test_df = predictions.filter(TEST_FILTER)
    outcome_counts = decisions.outcome_counts(test_df, "actual", "predicted_class")
    roc_points = roc.roc_points(test_df, "actual", PROBABILITY)
    return {
        "roc_curve": lambda: roc.build_roc_curve(roc_points),
        "operating_point": lambda: roc.find_nearest_point(
            roc_points, literal(threshold)
        ),
        "test_auc": lambda: roc.area_under_curve(test_df, "actual", PROBABILITY),
        "classification_report": lambda: decisions.class_report(outcome_counts),
        "confusion_matrix": lambda: decisions.confusion_cells(outcome_counts),
        "split_summary": lambda: summarize_split(predictions, "actual"),
    }


def _run_and_save_search(
    learner: Learner[Settings],
    dataset: DataFrame,
    grid: Sequence[Settings],
    output: TableFolder,
    with_train_auc: bool = False,
) -> Search:
    """Run and save a grid search, then reload it so the result matches what downstream steps read."""
    search_folder = output.subfolder(SEARCH_FOLDER)
    grid_search(learner, dataset.filter(TRAIN_FILTER), grid, KEY, with_train_auc).save(
        search_folder
    )
    return Search.load(dataset.sparkSession, search_folder)


def write_evaluation(
    search: Search, dataset: DataFrame, output: TableFolder
) -> DataFrame:
    """Write the best model's thresholds, predictions and test reports, and return the predictions."""
    thresholds_df = search.fold_thresholds
    threshold = search.threshold
    predictions = output.write(
        PREDICTION_TABLE, predict(search.model, dataset, threshold)
    )
    output.write_all(
        evaluation_reports(predictions, threshold)
        | {"fold_thresholds": lambda: thresholds_df}
    )
    return predictions


@releases_intermediates
def logistic_coefficients(
    spark: SparkSession, source: str, c: float = 1.0
) -> DataFrame:
    """Fit the logistic baseline on all rows and return its coefficients under L1 and under L2 penalties."""
    train_df = materialize(
        ModelInput(RawTables(spark, source), fill_gaps=False).training
    )
    candidates = [LogisticSettings(c, "l1"), LogisticSettings(c, "l2")]
    return LOGISTIC_LEARNER.coefficients(train_df, candidates).drop("c")


@releases_intermediates
def logistic_grid_search(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    grid: Sequence[LogisticSettings] = LOGISTIC_GRID,
) -> DataFrame:
    """Rank regularization settings by cross-validated AUC, and save the ranking and the refitted best model."""
    output = TableFolder(spark, destination)
    return _run_and_save_search(
        LOGISTIC_LEARNER, _load_split_dataset(spark, source, destination), grid, output
    ).results


@releases_intermediates
def train_logistic_model(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    grid: Sequence[LogisticSettings] = LOGISTIC_GRID,
) -> DataFrame:
    """Tune, save and evaluate the logistic baseline, and return its prediction for every row."""
    dataset = _load_split_dataset(spark, source, destination)
    output = TableFolder(spark, destination)
    search = _run_and_save_search(LOGISTIC_LEARNER, dataset, grid, output)
    feature_counts = [(len(MODEL_FEATURES), len(search.model.stages[0].terms))]
    output.write(
        "feature_counts",
        create_small_table(spark, feature_counts, "width_before int, width_after int"),
    )
    return write_evaluation(search, dataset, output)


@releases_intermediates
def boosted_grid_search(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    grid: Sequence[TreeSettings] = TREE_GRID,
) -> DataFrame:
    """Rank tree hyperparameters by cross-validated AUC, and save the ranking and the refitted best model.

    Training AUC is also reported, since its gap to validation AUC indicates overfitting.
    The default grid trains 40,000 trees, each with one pass per level; use a smaller grid for exploration.
    """
    output = TableFolder(spark, destination)
    search = _run_and_save_search(
        BOOSTED_LEARNER,
        _load_split_dataset(spark, source, destination),
        grid,
        output,
        with_train_auc=True,
    )
    return search.results.drop("fold_aucs")


@releases_intermediates
def train_boosted_model(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    grid: Sequence[TreeSettings] = TREE_GRID,
) -> DataFrame:
    """Tune, save and evaluate the boosted trees, and export their predictions and feature importances."""
    dataset = _load_split_dataset(spark, source, destination)
    output = TableFolder(spark, destination)
    search = _run_and_save_search(
        BOOSTED_LEARNER, dataset, grid, output, with_train_auc=True
    )
    predictions = write_evaluation(search, dataset, output)
    output.write(IMPORTANCE_TABLE, split_counts(spark, search.model))
    export_csv(predictions, output.subfolder("predictions_csv"), KEY)
    return predictions


def fit_boosted_trees(
    spark: SparkSession, source: str, settings: TreeSettings = DEFAULT_TREE_SETTINGS
) -> DataFrame:
    """Fit boosted trees on the training set with fixed hyperparameters, and score every application."""
    dataset = _load_split_dataset(spark, source)
    scored_df = score(
        BOOSTED_LEARNER.fit(dataset.filter(TRAIN_FILTER), settings), dataset
    )
    return scored_df.selectExpr(KEY, f"{LABEL} AS actual", "split", PROBABILITY)


@releases_intermediates
def feature_importance(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Write and return the boosted trees' feature importances, ranked by split count."""
    model = BOOSTED_LEARNER.fit(
        _load_split_dataset(spark, source, destination).filter(TRAIN_FILTER), settings
    )
    return TableFolder(spark, destination).write(
        IMPORTANCE_TABLE, split_counts(spark, model)
    )


def out_of_fold_scores(
    spark: SparkSession, source: str, settings: TreeSettings = DEFAULT_TREE_SETTINGS
) -> DataFrame:
    """Return out-of-fold scores (null for test rows) with the per-fold and mean thresholds."""
    dataset = _load_split_dataset(spark, source)
    out_of_fold_df = held_out_scores(
        BOOSTED_LEARNER, dataset.filter(TRAIN_FILTER), settings, KEY
    )
    thresholds_df, threshold = fold_thresholds(out_of_fold_df, LABEL)
    fold_threshold_expr = map_lookup(
        "fold", dict(thresholds_df.select("fold", "threshold").collect())
    )
    combined_df = out_of_fold_df.unionByName(
        dataset.filter(TEST_FILTER).select(KEY, LABEL), allowMissingColumns=True
    )
    return combined_df.selectExpr(
        KEY,
        f"{LABEL} AS actual",
        "fold",
        f"{PROBABILITY} AS held_out_probability",
        f"double({fold_threshold_expr}) AS fold_threshold",
        f"double({literal(threshold)}) AS threshold",
    )


def compare_trained_models(
    spark: SparkSession,
    source: str,
    trees: TreeSettings = DEFAULT_TREE_SETTINGS,
    penalty: LogisticSettings = DEFAULT_LOGISTIC_SETTINGS,
) -> DataFrame:
    """Train the boosted trees and the logistic baseline on the same split, and compare them on the test set."""
    dataset = _load_split_dataset(spark, source)

    def fit_and_predict(
        model_name: str, learner: Learner[Settings], settings: Settings
    ) -> DataFrame:
        model, _, threshold = fit_with_threshold(
            learner, dataset.filter(TRAIN_FILTER), settings
        )
        return checkpoint(
            assign(
                predict(model, dataset.filter(TEST_FILTER), threshold),
                model=literal(model_name),
            )
        )

    predictions = union_all(
        run_concurrently(
            spark,
            lambda: fit_and_predict("boosted", BOOSTED_LEARNER, trees),
            lambda: fit_and_predict("logistic", LOGISTIC_LEARNER, penalty),
        )
    )
    outcome_counts = decisions.outcome_counts(
        predictions, "actual", "predicted_class", ["model"]
    )
    auc_df = roc.area_under_curve(predictions, "actual", PROBABILITY, ["model"])
    return decisions.compare_models(outcome_counts, auc_df, "boosted", "logistic")
