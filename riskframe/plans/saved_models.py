"""Score, evaluate and publish from saved training artifacts without refitting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sqltext import assign, literal, map_lookup
from riskframe.models.base import PROBABILITY, score
from riskframe.models.boosting import TREE_GRID, TreeSettings, split_counts
from riskframe.models.logistic import LOGISTIC_GRID, LogisticSettings
from riskframe.models.tuning import Search
from riskframe.operators.decisions import decide
from riskframe.operators.reshaping import union_all
from riskframe.plans import modelling, segmentation
from riskframe.plans.preparation import (
    MODELLING_TABLE,
    get_or_build_modelling_table,
    with_split,
)
from riskframe.presets import KEY
from riskframe.runtime import releases_intermediates, run_concurrently
from riskframe.sources.raw import RawTables
from riskframe.sources.tables import TableFolder

_PREDICTION_COLUMNS = (
    KEY,
    "actual",
    "split",
    PROBABILITY,
    "threshold",
    "predicted_class",
)


def score_from_search(search_folder: str, prepared_df: DataFrame) -> DataFrame:
    """Add the saved best model's probability, threshold and predicted class. No label column is required."""
    search = Search.load(prepared_df.sparkSession, search_folder)
    threshold_expr = f"double({literal(search.threshold)})"
    return assign(
        score(search.model, prepared_df),
        threshold=threshold_expr,
        predicted_class=decide(PROBABILITY, threshold_expr),
    )


def evaluate_search(
    search_folder: str, modelling_df: DataFrame, reports: TableFolder
) -> DataFrame:
    """Write the saved best model's hyperparameters, predictions and test reports.

    Returns the predictions with test metrics added. No model is fitted and the saved search is not modified.
    """
    search = Search.load(reports.spark, search_folder)
    predictions = modelling.write_evaluation(search, with_split(modelling_df), reports)
    reports.write("winner", search.results.filter("candidate_rank = 1"))
    confusion_matrix = {
        (row[0], row[1]): row.row_count
        for row in reports.read("confusion_matrix").collect()
    }
    true_positives = confusion_matrix[1, 1]
    false_positives = confusion_matrix[0, 1]
    false_negatives = confusion_matrix[1, 0]
    metrics = {
        "auc": reports.read("test_auc").first().auc,
        "accuracy": (true_positives + confusion_matrix[0, 0])
        / max(sum(confusion_matrix.values()), 1),
        "precision_score": true_positives / max(true_positives + false_positives, 1),
        "recall_score": true_positives / max(true_positives + false_negatives, 1),
        "f1_score": 2
        * true_positives
        / max(2 * true_positives + false_positives + false_negatives, 1),
    }
    return assign(
        predictions,
        **{name: f"double({literal(value)})" for name, value in metrics.items()},
    )


@releases_intermediates
def evaluate_saved_search(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    tree_grid: Sequence[TreeSettings] = TREE_GRID,
    logistic_grid: Sequence[LogisticSettings] = LOGISTIC_GRID,
) -> DataFrame:
    """Score every application and evaluate the best models from both saved searches, without retraining.

    Training artifacts are read from the ``boosted`` and ``logistic`` folders in ``destination``, and
    reports are written to the sibling ``evaluation`` folder. A missing search is run first on its grid.
    """
    output = TableFolder(spark, destination)
    modelling_df = get_or_build_modelling_table(RawTables(spark, source), output)

    def evaluate_model(model_name: str, train_fn, grid: Sequence) -> DataFrame:
        model_output = TableFolder(spark, output.subfolder(model_name))
        search_folder = model_output.subfolder(modelling.SEARCH_FOLDER)
        if not Search.exists(spark, search_folder):
            model_output.read_or_build(MODELLING_TABLE, lambda: modelling_df)
            train_fn(spark, source, model_output.root, grid)
        reports = TableFolder(spark, output.subfolder(f"evaluation/{model_name}"))
        return evaluate_search(search_folder, modelling_df, reports).selectExpr(
            f"{literal(model_name)} AS model", "*"
        )

    return union_all(
        run_concurrently(
            spark,
            lambda: evaluate_model("boosted", modelling.train_boosted_model, tree_grid),
            lambda: evaluate_model(
                "logistic", modelling.train_logistic_model, logistic_grid
            ),
        )
    )


@releases_intermediates
def publish_tuned_segments(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    grid: Sequence[TreeSettings] = TREE_GRID,
) -> DataFrame:
    """Assign risk tiers to the tuned trees' saved predictions and publish the dashboard tables, training only if needed.

    Returns each application's published prediction and risk tier, along with that tier's published metrics.
    """
    output = TableFolder(spark, destination)
    search_folder = output.subfolder(modelling.SEARCH_FOLDER)
    if not (
        Search.exists(spark, search_folder) and output.has(modelling.PREDICTION_TABLE)
    ):
        modelling.train_boosted_model(spark, source, output.root, grid)
    search = Search.load(spark, search_folder)
    run_concurrently(
        spark,
        lambda: segmentation.publish_dashboard_tables(spark, source, output.root),
        lambda: output.write(
            modelling.IMPORTANCE_TABLE, split_counts(spark, search.model)
        ),
    )

    def build_metric_lookup(
        report_name: str, metric_column: str, condition: str = "true"
    ) -> str:
        return map_lookup(
            "risk_segment",
            dict(
                output.read(report_name)
                .filter(condition)
                .select("risk_segment", metric_column)
                .collect()
            ),
        )

    segments = assign(
        output.read(segmentation.SEGMENT_TABLE),
        threshold=f"double({literal(search.threshold)})",
    )
    return assign(
        segments.select(*_PREDICTION_COLUMNS, "risk_segment", "risk_order"),
        tier_applicants=f"bigint({build_metric_lookup('tier_distribution', 'applicants')})",
        tier_default_rate_pct=build_metric_lookup(
            "tier_default_rate", "default_rate_pct", "split = 'all'"
        ),
        tier_mean_credit=f"double({build_metric_lookup('tier_numeric_profile', 'amt_credit')})",
    )
