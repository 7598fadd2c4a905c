"""End-to-end pipeline in a single job, from the raw tables to a portfolio segmented by risk tier."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from riskframe import presets
from riskframe.models.base import save_model
from riskframe.models.boosting import BoostedLearner, TreeSettings, split_counts
from riskframe.operators.cleaning import select_columns
from riskframe.operators.roc import average_threshold
from riskframe.operators.selection import (
    mark_redundant,
    rank_by_label,
    get_ranked_features,
)
from riskframe.operators.splitting import TRAIN_FILTER
from riskframe.plans import modelling, segmentation
from riskframe.plans.features import FEATURE_TABLE, feature_table
from riskframe.plans.preparation import MODELLING_TABLE, fit_preparation, with_split
from riskframe.plans.quality import quality_checks
from riskframe.plans.selection import selection_associations
from riskframe.presets import KEY, LABEL
from riskframe.runtime import releases_intermediates, run_concurrently
from riskframe.sources.raw import RawTables
from riskframe.sources.tables import TableFolder

# The tier profiles describe these columns whether or not the model uses them.
_PROFILE_COLUMNS = (
    *presets.TIER_MEAN_COLUMNS,
    *presets.TIER_MODE_COLUMNS,
    *presets.TIER_BOX_COLUMNS,
)


def _select_features(train: DataFrame, output: TableFolder) -> list[str]:
    matrix_df = output.write("training_association", selection_associations(train))
    ranking_df = output.write("association_ranking", rank_by_label(matrix_df, LABEL))
    selection_df = output.write(
        "feature_selection", mark_redundant(matrix_df, get_ranked_features(ranking_df))
    )
    return get_ranked_features(selection_df, "kept")


@releases_intermediates
def raw_to_risk_tiers(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: TreeSettings = modelling.DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Clean the data, select features, train boosted trees, choose a threshold and assign risk tiers.

    Feature selection, medians, model and threshold are fitted on the training rows only, to avoid leakage
    from the test set. All tables, reports and the model overwrite those of any previous run.
    """
    output = TableFolder(spark, destination)
    features_df = output.write(FEATURE_TABLE, feature_table(RawTables(spark, source)))
    split_df = with_split(features_df)
    selected_features, _ = run_concurrently(
        spark,
        lambda: _select_features(
            split_df.filter(TRAIN_FILTER).drop("split", "fold"), output
        ),
        lambda: output.write_all(quality_checks(features_df)),
    )

    columns = list(dict.fromkeys([*selected_features, *_PROFILE_COLUMNS]))
    selected_df = select_columns(split_df, [KEY, *columns, LABEL, "split", "fold"])
    preprocessor = fit_preparation(selected_df.filter(TRAIN_FILTER), columns)
    modelling_df = output.write(MODELLING_TABLE, preprocessor.transform(selected_df))

    learner = BoostedLearner(selected_features, LABEL, seed=presets.SEED)
    model, fold_thresholds_df, threshold = modelling.fit_with_threshold(
        learner, modelling_df.filter(TRAIN_FILTER), settings
    )
    predictions_df = output.write(
        modelling.PREDICTION_TABLE, modelling.predict(model, modelling_df, threshold)
    )
    tiered_df = segmentation.segment(modelling_df.drop("split", "fold"), predictions_df)
    segments_df = output.write(segmentation.SEGMENT_TABLE, tiered_df)

    reports = segmentation.tier_reports(segments_df) | {
        modelling.IMPORTANCE_TABLE: lambda: split_counts(spark, model),
        "threshold": lambda: average_threshold(fold_thresholds_df),
    }
    run_concurrently(
        spark,
        lambda: save_model(
            PipelineModel([preprocessor, *model.stages]), output.subfolder("model")
        ),
        lambda: output.write_all(reports),
    )
    return segments_df.select(*predictions_df.columns, "risk_segment")
