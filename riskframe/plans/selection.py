"""Feature selection: rank features by association with default and drop redundant ones."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import presets
from riskframe.functions.sqltext import assign, is_in
from riskframe.operators import association, selection
from riskframe.operators.association import distinct_pairs, phik_matrix
from riskframe.operators.cleaning import select_columns
from riskframe.operators.ordering import sort_report
from riskframe.operators.profiling import cardinality_report
from riskframe.plans.features import FEATURE_TABLE, feature_table, read_feature_table
from riskframe.plans.quality import get_columns_by_role
from riskframe.presets import KEY, LABEL
from riskframe.runtime import checkpoint, releases_intermediates
from riskframe.sources.raw import RawTables
from riskframe.sources.tables import TableFolder, materialize

MATRIX_TABLE = "association_matrix"


def _load_features(
    spark: SparkSession, source: str, output: TableFolder | None = None
) -> DataFrame:
    """Return the feature table materialized on disk, because binning and counting each scan it."""
    if output and output.has(FEATURE_TABLE):
        return read_feature_table(output)
    return materialize(feature_table(RawTables(spark, source)))


def _all_pairs(features: DataFrame) -> list[association.Pair]:
    return distinct_pairs([name for name in features.columns if name != KEY])


def _label_associations(features: DataFrame) -> DataFrame:
    return phik_matrix(
        features,
        [tuple(sorted((name, LABEL))) for name in features.drop(KEY, LABEL).columns],
    )


def rank_label_associations(
    features: DataFrame, top: int = selection.TOP_FEATURES
) -> DataFrame:
    """Rank features by association with default, computing only feature-label pairs."""
    return selection.rank_by_label(_label_associations(features), LABEL, top)


def feature_associations(features: DataFrame) -> DataFrame:
    """Compute phi-k for every pair of non-key columns. All feature selection steps can reuse the result."""
    return phik_matrix(features, _all_pairs(features))


def selection_associations(features: DataFrame) -> DataFrame:
    """Compute only the phi-k values needed for selection: feature-label pairs, then pairs of top features."""
    label_associations = checkpoint(_label_associations(features))
    return label_associations.unionByName(
        checkpoint(
            phik_matrix(features, distinct_pairs(_get_top_features(label_associations)))
        )
    )


def _get_top_features(matrix: DataFrame) -> list[str]:
    return selection.get_ranked_features(selection.rank_by_label(matrix, LABEL))


def pairwise_chi_square(spark: SparkSession, source: str) -> DataFrame:
    """Compute chi-square contingency statistics for every pair of feature table columns."""
    features = _load_features(spark, source)
    return association.chi_square(features, _all_pairs(features))


@releases_intermediates
def association_matrix(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Return phi-k for every pair of feature table columns. A matrix already in ``destination`` is reused."""
    output = TableFolder(spark, destination)
    return output.read_or_build(
        MATRIX_TABLE,
        lambda: feature_associations(_load_features(spark, source, output)),
    )


def rank_features_by_target(spark: SparkSession, source: str) -> DataFrame:
    """Rank all features by phi-k with the label and mark the top 41 as selected."""
    return rank_label_associations(_load_features(spark, source))


@releases_intermediates
def correlated_feature_pairs(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Return pairs of selected features with phi-k above 0.7, highest first. A stored matrix is reused."""
    output = TableFolder(spark, destination)
    if output.has(MATRIX_TABLE):
        matrix = output.read(MATRIX_TABLE)
    else:
        matrix = selection_associations(_load_features(spark, source, output))
    pairs = output.write(
        "correlated_feature_pairs",
        selection.rank_correlated_pairs(matrix, _get_top_features(matrix)),
    )
    return sort_report(pairs, F.desc("phi_k"), "stronger_rank", "weaker_rank")


@releases_intermediates
def prune_redundant_features(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Drop selected features redundant with a higher-ranked one, write the pruned table, and return the report."""
    output = TableFolder(spark, destination)
    features = _load_features(spark, source, output)
    matrix = (
        output.read(MATRIX_TABLE)
        if output.has(MATRIX_TABLE)
        else selection_associations(features)
    )
    selection_report = output.write(
        "feature_selection", selection.mark_redundant(matrix, _get_top_features(matrix))
    )
    retained_features = selection.get_ranked_features(selection_report, "kept")
    output.write(
        "selected_features", select_columns(features, [KEY, *retained_features, LABEL])
    )
    return selection_report


def curated_feature_list(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Flag whether each selected feature is retained by the redundancy rule and by the analysts' list.

    Only the association matrix is needed, so no applicant rows are read if it is already stored.
    """
    matrix = association_matrix(spark, source, destination)
    return assign(
        selection.mark_redundant(matrix, _get_top_features(matrix)).withColumnRenamed(
            "kept", "kept_by_rule"
        ),
        kept_by_list=f"NOT {is_in('feature', presets.REDUNDANT_FEATURES)}",
    )


def selected_feature_overview(spark: SparkSession, source: str) -> DataFrame:
    """Report missing values and cardinality for the 41 selected features, to guide preprocessing."""
    features = _load_features(spark, source)
    return cardinality_report(
        features, selection.get_ranked_features(rank_label_associations(features))
    )


def external_score_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Compute the full Pearson correlation matrix of the three external scores to check for redundancy."""
    pairs = list(product(presets.EXTERNAL_SCORES, repeat=2))
    return association.pearson_matrix(RawTables(spark, source).applications, pairs)


def external_score_association(spark: SparkSession, source: str) -> DataFrame:
    """Compute the square phi-k matrix of the three external scores, which also captures non-linear dependence."""
    score_columns = presets.EXTERNAL_SCORES
    matrix = phik_matrix(
        RawTables(spark, source).applications, distinct_pairs(score_columns)
    )
    return association.to_square_matrix(matrix, score_columns, "phi_k")


def numeric_correlated_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Return pairs of continuous features and scores whose Pearson correlation is above 0.7."""
    features = feature_table(RawTables(spark, source))
    pairs = distinct_pairs(get_columns_by_role(features, "continuous", "unit"))
    return selection.find_correlated_pairs(
        association.pearson_matrix(features, pairs), "pearson"
    )
