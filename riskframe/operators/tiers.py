"""Risk tier assignment and reporting.

The reports read the ``risk_segment`` and ``risk_order`` columns that ``assign_tiers`` adds. A
portfolio may be heavily skewed towards one tier, so each report aggregates on the map side before shuffling.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.scalars import (
    equal_width_bin,
    nan_as_null,
    percent,
    format_with_percent,
)
from riskframe.functions.sqltext import (
    Scalar,
    array_literal,
    assign,
    ident,
    literal,
    named_columns,
    explode_rows,
)
from riskframe.operators.ordering import over, sort_report
from riskframe.operators.reshaping import count_values
from riskframe.runtime import create_small_table

# Inclusive upper bound on the probability of default for each tier.
RISK_TIERS = {
    "Very Low Risk": 0.05,
    "Low Risk": 0.1,
    "Medium Risk": 0.2,
    "High Risk": 1.0,
}
OVERALL = "Overall Population"
TIER_COLUMNS = ("risk_segment", "risk_order")
HAS_TIER_FILTER = "risk_order IS NOT NULL"

Tiers = Mapping[str, float]


def join_predictions(
    features_df: DataFrame, predictions_df: DataFrame, key: str
) -> DataFrame:
    """Left-join predictions on ``key``. Rows without one get nulls, and unmatched predictions are dropped."""
    return features_df.join(predictions_df, key, "left")


def assign_tiers(df: DataFrame, score: str, tiers: Tiers = RISK_TIERS) -> DataFrame:
    """Add ``risk_segment`` and its 1-based ``risk_order``; both are null if the score matches no tier.

    A score on a boundary belongs to the lower tier.
    """
    if list(tiers.values()) != sorted(set(tiers.values())):
        raise ValueError("the upper edges of the tiers must rise")

    def build_case_expr(results: Iterable[Scalar]) -> str:
        branches = zip(tiers.values(), results)
        cases = (
            f"WHEN {ident(score)} <= {literal(bound)} THEN {literal(result)}"
            for bound, result in branches
        )
        return f"CASE WHEN {ident(score)} < 0 THEN NULL {' '.join(cases)} END"

    return assign(
        df,
        risk_segment=build_case_expr(tiers),
        risk_order=build_case_expr(range(1, len(tiers) + 1)),
    )


def sort_by_tier(
    report_df: DataFrame, *secondary_cols: str, tiers: Tiers = RISK_TIERS
) -> DataFrame:
    """Sort a report with the overall portfolio first, then the tiers from lowest to highest risk."""
    return sort_report(
        report_df,
        F.expr(f"array_position({array_literal(tiers)}, risk_segment)"),
        *secondary_cols,
    )


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Count values in equal-width bins between the column's minimum and maximum, including empty bins."""
    values_df = df.selectExpr(f"{nan_as_null(column)} AS value")
    low, high = values_df.selectExpr("min(value)", "max(value)").first()
    if low is None:
        schema = "bin int, lower_edge double, upper_edge double, row_count bigint"
        return create_small_table(df.sparkSession, [], schema)
    if low == high:
        low, high = low - 0.5, high + 0.5
    row_exprs = (
        {
            "bin": str(bin_index + 1),
            "lower_edge": literal(low + bin_index * (high - low) / bins),
            "upper_edge": literal(low + (bin_index + 1) * (high - low) / bins),
            "row_count": f"count_if(slot = {bin_index})",
        }
        for bin_index in range(bins)
    )
    return assign(values_df, slot=equal_width_bin("value", low, high, bins)).selectExpr(
        explode_rows(row_exprs)
    )


def _tier_counts_expr(tiers: Tiers, condition: str = "true") -> str:
    """Build a SQL aggregate for an array of per-tier counts of matching rows, including empty tiers."""
    return f"array({', '.join(f'count_if({condition} AND risk_order = {i + 1})' for i in range(len(tiers)))})"


def _explode_tier_counts(
    counts_df: DataFrame, by: Sequence[str], tiers: Tiers
) -> DataFrame:
    group_cols = [ident(name) for name in by]
    return counts_df.selectExpr(
        *group_cols, "everyone", "posexplode(sizes) AS (slot, applicants)"
    ).selectExpr(
        *group_cols,
        f"{array_literal(tiers)}[slot] AS risk_segment",
        "slot + 1 AS risk_order",
        "applicants",
        f"{percent('applicants', 'everyone')} AS share_pct",
    )


def tier_sizes(
    df: DataFrame, by: Sequence[str] = (), tiers: Tiers = RISK_TIERS
) -> DataFrame:
    """Return each tier's applicant count and its percentage of all rows, including rows without a tier."""
    counts_df = df.groupBy(*map(ident, by)).agg(
        *named_columns(everyone="count(*)", sizes=_tier_counts_expr(tiers))
    )
    return _explode_tier_counts(counts_df, by, tiers)


def tier_sizes_by_split(df: DataFrame, tiers: Tiers = RISK_TIERS) -> DataFrame:
    """Return ``tier_sizes`` for the train and test splits. An empty split has zero counts and null percentages."""
    split_filters = {split: f"split = {split}" for split in ("'train'", "'test'")}
    row_exprs = (
        {
            "split": split,
            "everyone": f"count_if({condition})",
            "sizes": _tier_counts_expr(tiers, condition),
        }
        for split, condition in split_filters.items()
    )
    return _explode_tier_counts(
        df.selectExpr(explode_rows(row_exprs)), ["split"], tiers
    )


def tier_default_rates(df: DataFrame, label: str) -> DataFrame:
    """Return each tier's observed default rate per ``split``, plus a rollup under the split 'all'.

    Results on training rows are optimistically biased, so use the test rows to validate the tiers.
    """
    agg_exprs = named_columns(
        applicants="count(*)", defaults=f"count_if({ident(label)} = 1)"
    )
    split_counts_df = (
        df.filter(HAS_TIER_FILTER).groupBy("split", *TIER_COLUMNS).agg(*agg_exprs)
    )
    totals_df = (
        assign(split_counts_df, split="explode(array('all', split))")
        .groupBy("split", *TIER_COLUMNS)
        .agg(*named_columns(applicants="sum(applicants)", defaults="sum(defaults)"))
    )
    return assign(totals_df, default_rate_pct=percent("defaults", "applicants"))


def _add_overall_group(partial_agg_df: DataFrame) -> DataFrame:
    """Emit each partial aggregate once for the overall portfolio and once for its tier, if it has one."""
    groups_expr = explode_rows(
        [
            {"risk_segment": literal(OVERALL), "risk_order": "0"},
            {"risk_segment": "risk_segment", "risk_order": "risk_order"},
        ]
    )
    measures = (
        ident(name) for name in partial_agg_df.columns if name not in TIER_COLUMNS
    )
    return partial_agg_df.selectExpr(groups_expr, *measures).filter(HAS_TIER_FILTER)


def tier_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's mean to two decimal places, per tier and for the overall portfolio."""
    partial_exprs, mean_exprs = {}, {}
    for i, name in enumerate(columns):
        partial_exprs |= {
            f"sum_{i}": f"sum({nan_as_null(name)})",
            f"count_{i}": f"count({nan_as_null(name)})",
        }
        mean_exprs[name] = f"bround(try_divide(sum(sum_{i}), sum(count_{i})), 2)"
    partial_agg_df = df.groupBy(*TIER_COLUMNS).agg(*named_columns(**partial_exprs))
    return (
        _add_overall_group(partial_agg_df)
        .groupBy(*TIER_COLUMNS)
        .agg(*named_columns(**mean_exprs))
    )


def tier_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's mode and its percentage of rows, per tier and for the overall portfolio.

    Ties go to the first level in code point order. Null is never the mode, but counts towards the group size.
    """
    group_cols = [*TIER_COLUMNS, "variable"]
    level_counts_df = (
        _add_overall_group(count_values(df, columns, "string", TIER_COLUMNS))
        .groupBy(*group_cols, "value")
        .agg(*named_columns(n="sum(row_count)"))
    )
    mode_expr = "min(if(value IS NULL, NULL, struct(-n AS rarity, value, n)))"
    share_pct = percent("winner.n", "everyone")
    return (
        level_counts_df.groupBy(*group_cols)
        .agg(*named_columns(winner=mode_expr, everyone="sum(n)"))
        .selectExpr(
            *group_cols,
            "winner.value AS mode_value",
            f"{share_pct} AS share_pct",
            f"{format_with_percent('winner.value', share_pct)} AS mode_text",
        )
    )


def tier_crosstab(df: DataFrame, column: str, tiers: Tiers = RISK_TIERS) -> DataFrame:
    """Cross-tabulate a column's non-null levels against non-empty tiers, with 0 for absent combinations."""
    level_col = ident(column)
    counts_df = (
        df.filter(f"{HAS_TIER_FILTER} AND {level_col} IS NOT NULL")
        .groupBy(level_col)
        .agg(*named_columns(sizes=_tier_counts_expr(tiers)))
        .selectExpr(level_col, "posexplode(sizes) AS (slot, applicants)")
    )
    return (
        assign(counts_df, tier_size=f"sum(applicants) {over(['slot'])}")
        .filter("tier_size > 0")
        .selectExpr(
            f"{array_literal(tiers)}[slot] AS risk_segment",
            level_col,
            "applicants",
            f"{percent('applicants', 'tier_size')} AS share_pct",
        )
    )
