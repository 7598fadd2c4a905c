"""Feature selection from an association matrix.

Every DataFrame here has one row per feature or feature pair, so its size is bounded by the schema.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.functions.sqltext import (
    array_literal,
    assign,
    ident,
    literal,
    map_lookup,
    named_columns,
)
from riskframe.operators.association import submatrix
from riskframe.operators.ordering import position
from riskframe.runtime import create_small_table

TOP_FEATURES = 41
REDUNDANCY_THRESHOLD = 0.7


def rank_by_label(
    matrix_df: DataFrame, label: str, top: int = TOP_FEATURES
) -> DataFrame:
    """Rank the features by their phi-k with ``label``, and mark the first ``top`` as ``selected``.

    Ties to six decimal places are broken by name, so floating-point noise cannot change the selection.
    """
    label_literal = literal(label)
    features_df = matrix_df.filter(
        f"(col_a = {label_literal}) != (col_b = {label_literal})"
    ).selectExpr(f"if(col_a = {label_literal}, col_b, col_a) AS feature", "phi_k")
    ranking_df = assign(
        features_df,
        importance_rank=position("round(phi_k, 6) DESC NULLS LAST, feature"),
    )
    return assign(ranking_df, selected=f"importance_rank <= {literal(top)}")


def get_ranked_features(
    ranking_df: DataFrame, condition: str = "selected"
) -> list[str]:
    """Return the names of the features that meet ``condition``, in rank order."""
    rows = ranking_df.filter(condition).select("importance_rank", "feature").collect()
    return [feature for _, feature in sorted(rows)]


def find_correlated_pairs(
    matrix_df: DataFrame, metric_col: str, threshold: float = REDUNDANCY_THRESHOLD
) -> DataFrame:
    """Return the pairs of distinct columns whose ``metric_col`` is strictly above ``threshold``."""
    return matrix_df.filter(
        f"col_a != col_b AND {ident(metric_col)} > {literal(threshold)}"
    )


def rank_correlated_pairs(
    matrix_df: DataFrame,
    ranked_features: Sequence[str],
    threshold: float = REDUNDANCY_THRESHOLD,
) -> DataFrame:
    """Return the highly correlated pairs among ``ranked_features``, with the higher-ranked feature first."""
    ranks = {feature: rank for rank, feature in enumerate(ranked_features, start=1)}
    pair_ranks = f"{map_lookup('col_a', ranks)}, {map_lookup('col_b', ranks)}"
    pairs_df = find_correlated_pairs(
        submatrix(matrix_df, ranked_features), "phi_k", threshold
    )
    return assign(
        pairs_df,
        stronger_rank=f"least({pair_ranks})",
        weaker_rank=f"greatest({pair_ranks})",
    ).selectExpr(
        f"element_at({array_literal(ranked_features)}, stronger_rank) AS stronger_feature",
        f"element_at({array_literal(ranked_features)}, weaker_rank) AS weaker_feature",
        "stronger_rank",
        "weaker_rank",
        "phi_k",
    )


def mark_redundant(
    matrix_df: DataFrame,
    ranked_features: Sequence[str],
    threshold: float = REDUNDANCY_THRESHOLD,
) -> DataFrame:
    """Mark each ranked feature as ``kept`` or as redundant with a higher-ranked feature.

    A feature is redundant even if the higher-ranked feature it correlates with is itself redundant.
    """
    agg_exprs = named_columns(
        redundant_with="min_by(stronger_feature, stronger_rank)",
        pair_phi_k="min_by(phi_k, stronger_rank)",
    )
    pairs_df = rank_correlated_pairs(matrix_df, ranked_features, threshold)
    redundant_df = pairs_df.groupBy(*named_columns(feature="weaker_feature")).agg(
        *agg_exprs
    )
    rows = [(feature, rank) for rank, feature in enumerate(ranked_features, start=1)]
    features_df = create_small_table(
        matrix_df.sparkSession, rows, "feature string, importance_rank int"
    )
    return features_df.join(redundant_df, "feature", "left").selectExpr(
        "feature",
        "importance_rank",
        "redundant_with IS NULL AS kept",
        "redundant_with",
        "pair_phi_k",
    )
