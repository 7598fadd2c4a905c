"""Equal-frequency banding of numeric columns, and the population stability index (PSI) for measuring drift."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskframe.functions.scalars import nan_as_null, percent
from riskframe.functions.sqltext import (
    assign,
    ident,
    literal,
    named_columns,
    is_in,
    explode_rows,
)
from riskframe.operators.ordering import percent_of_total
from riskframe.operators.reshaping import count_values

Cuts = Mapping[str, Sequence[float]]

# Lower bound on a band's share of a table, which keeps the PSI logarithm finite.
MIN_SHARE = 0.0001


def assign_band(column: str, cuts: Sequence[float]) -> str:
    """Return SQL for the band: 1 plus the number of ``cuts`` below the value, or null if missing. Ties share a band."""
    value = nan_as_null(column)
    return " + ".join(
        [
            f"if({value} IS NULL, NULL, 1)",
            *(f"int({value} > {literal(cut)})" for cut in cuts),
        ]
    )


def rate_by_band(df: DataFrame, cuts: Cuts, label: str) -> DataFrame:
    """Compute min, max, count, share and default rate per ``feature`` and non-empty ``band`` (0 if missing)."""
    row_exprs = (
        {
            "feature": literal(name),
            "band": f"coalesce({assign_band(name, edges)}, 0)",
            "value": f"{nan_as_null(name)} + 0D",
        }
        for name, edges in cuts.items()
    )
    agg_exprs = named_columns(
        min_value="min(value)",
        max_value="max(value)",
        applicants="count(*)",
        defaults="count_if(_label = 1)",
    )
    bands_df = (
        df.selectExpr(f"{ident(label)} AS _label", explode_rows(row_exprs))
        .groupBy("feature", "band")
        .agg(*agg_exprs)
    )
    return assign(
        bands_df,
        share_pct=percent_of_total("applicants", ["feature"]),
        default_rate_pct=percent("defaults", "applicants"),
    )


def population_stability(
    train_df: DataFrame, feed_df: DataFrame, cuts: Cuts, categorical: Sequence[str]
) -> DataFrame:
    """Compute ``psi`` of ``feed_df`` against ``train_df``, missing rates and ``unseen_rows`` per ``feature``.

    Numeric columns are banded by ``cuts``. Categorical columns get one band per training level and one
    for all unseen levels. Null is always its own band. An empty feed gives a null PSI and feed missing rate.
    """

    def apply_bands(df: DataFrame, is_train: bool) -> DataFrame:
        band_cols = named_columns(
            **{name: assign_band(name, edges) for name, edges in cuts.items()},
            _train=str(is_train),
        )
        return df.select(*map(ident, categorical), *band_cols)

    train_size = train_df.count()
    feed_size = feed_df.count()
    union_df = apply_bands(train_df, True).unionByName(apply_bands(feed_df, False))
    counts_df = count_values(
        union_df,
        [*cuts, *categorical],
        "string",
        train="count_if(_train)",
        feed="count_if(NOT _train)",
    )
    is_unseen = f"{is_in('variable', categorical)} AND train = 0 AND value IS NOT NULL"

    def build_psi_term(train_count: str, feed_count: str) -> str:
        train_share = f"greatest({train_count} / {max(train_size, 1)}D, {MIN_SHARE}D)"
        feed_share = f"greatest({feed_count} / {max(feed_size, 1)}D, {MIN_SHARE}D)"
        return f"({feed_share} - {train_share}) * ln({feed_share} / {train_share})"

    unseen_count = f"sum(if({is_unseen}, feed, 0))"
    psi = f"sum(if({is_unseen}, 0D, {build_psi_term('train', 'feed')})) + {build_psi_term('0', unseen_count)}"
    agg_exprs = named_columns(
        psi=psi if feed_size else "double(NULL)",
        train_missing_pct=percent("sum(if(value IS NULL, train, 0))", f"{train_size}L"),
        feed_missing_pct=percent("sum(if(value IS NULL, feed, 0))", f"{feed_size}L"),
        unseen_rows=unseen_count,
    )
    return counts_df.groupBy(*named_columns(feature="variable")).agg(*agg_exprs)
