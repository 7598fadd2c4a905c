"""Exact and approximate quantiles of many columns at once.

Spark's built-in exact ``percentile`` holds all of a group's distinct values in one task's memory. The
exact operators here instead compute value counts, range-partition and sort them, and compute running
totals only in the ranges that contain a target rank.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from riskframe.functions.scalars import nan_as_null
from riskframe.functions.sqltext import (
    array_literal,
    assign,
    ident,
    literal,
    named_columns,
    explode_rows,
)
from riskframe.operators.ordering import (
    sort_and_checkpoint,
    running_totals,
    with_range_totals,
)
from riskframe.operators.reshaping import count_values
from riskframe.runtime import broadcast_if_small

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


def _sorted_value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the sorted distinct values with their frequency ``n``, which is 0 for the null value."""
    counts_df = assign(
        count_values(df, columns, "double", by), n="if(value IS NULL, 0L, row_count)"
    )
    return sort_and_checkpoint(counts_df, [*by, "variable", "value"])


def _running_totals_near_quantiles(
    counts_df: DataFrame, probabilities: Iterable[float], by: Sequence[str]
) -> DataFrame:
    """Compute running totals for ranges within two ranks of a quantile. The margin allows for rounding."""
    predicates = (
        f"{literal(p)} * n_total BETWEEN n_before - 2 AND n_through + 2"
        for p in probabilities
    )
    return running_totals(
        counts_df,
        ["n"],
        [*by, "variable"],
        few_groups=not by,
        only=" OR ".join(predicates) or "true",
    )


def _quantile_expr(probability: float) -> str:
    """Build a SQL aggregate over running totals that interpolates at rank ``probability * (n - 1)``."""
    rank = f"{literal(probability)} * (n_total - 1)"
    lower = f"min(if(n_so_far > floor({rank}), value, NULL))"
    upper = f"min(if(n_so_far > ceil({rank}), value, NULL))"
    fraction = f"max({rank} - floor({rank}))"
    return f"if({lower} = {upper}, {lower}, (1D - {fraction}) * {lower} + {fraction} * {upper})"


def _aggregate_quantiles(
    counts_df: DataFrame, probabilities: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    quantile_exprs = {name: _quantile_expr(p) for name, p in probabilities.items()}
    totals_df = _running_totals_near_quantiles(counts_df, probabilities.values(), by)
    return totals_df.groupBy(*by, "variable").agg(
        *named_columns(value_count="max(n_total)", **quantile_exprs)
    )


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``value_count`` and an interpolated quantile for each named probability, per group and ``variable``."""
    return _aggregate_quantiles(
        _sorted_value_counts(df, columns, by), probabilities, by
    )


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's exact median, or None for a column with no values."""
    if not columns:
        return {}
    rows = exact_quantiles(df, columns, {"median": 0.5}).collect()
    return dict.fromkeys(columns) | {row.variable: row.median for row in rows}


def equal_frequency_cuts(
    df: DataFrame, columns: Sequence[str], bins: int = 10
) -> dict[str, list[float]]:
    """Return each column's cut points at ranks ``ceil(k * n / bins)``, or an empty list if it has no values."""
    totals_df = _running_totals_near_quantiles(
        _sorted_value_counts(df, columns, ()), (k / bins for k in range(1, bins)), ()
    )
    cut_exprs = ", ".join(
        f"min(if({bins} * n_so_far >= {k} * n_total, value, NULL))"
        for k in range(1, bins)
    )
    cuts_by_column = dict(
        totals_df.groupBy("variable")
        .agg(*named_columns(cuts=f"array_compact(array({cut_exprs}))"))
        .collect()
    )
    return {name: cuts_by_column.get(name, []) for name in columns}


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarize each ``variable`` in one scan: counts, mean, min, max, exact median and ``squares``, the
    sum of squared deviations from the mean."""
    counts_df = assign(_sorted_value_counts(df, columns, ()), mass="n * value")
    mean = "try_divide(mass_total, n_total)"
    agg_exprs = named_columns(
        value_count="sum(n)",
        missing_count="sum(row_count - n)",
        mean_value=f"max({mean})",
        squares=f"sum(n * pow(value - {mean}, 2))",
        min_value="min(value)",
        median_value="max(median)",
        max_value="max(value)",
    )
    medians_df = (
        _aggregate_quantiles(counts_df, {"median": 0.5}, ())
        .select("variable", "median")
        .hint("broadcast")
    )
    totals_df = with_range_totals(
        counts_df, ["n", "mass"], ["variable"], few_groups=True
    )
    return totals_df.join(medians_df, "variable").groupBy("variable").agg(*agg_exprs)


def box_stats(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute box plot statistics for every group and ``variable`` that has values.

    Each whisker ends at the furthest value within 1.5 * IQR of the box, and never inside the box.
    """
    group_cols = [*map(ident, by), "variable"]
    join_key = f"struct({', '.join(group_cols)}) AS box"
    counts_df = _sorted_value_counts(df, columns, by)
    quartiles_df = (
        _aggregate_quantiles(counts_df, QUARTILES, by)
        .filter("value_count > 0")
        .selectExpr("*", join_key)
    )
    fence_offset = (
        f"({WHISKER_IQR_MULTIPLIER}D * (q3 - q1) + {literal(FENCE_TOLERANCE)})"
    )
    whisker_exprs = named_columns(
        whisker_low=f"least(q1, min(if(value >= q1 - {fence_offset}, value, NULL)))",
        whisker_high=f"greatest(q3, max(if(value <= q3 + {fence_offset}, value, NULL)))",
    )
    return (
        counts_df.selectExpr(join_key, "value")
        .join(broadcast_if_small(quartiles_df), "box")
        .groupBy(*group_cols, "value_count", *QUARTILES)
        .agg(*whisker_exprs)
        .selectExpr(
            *group_cols, "value_count", "whisker_low", *QUARTILES, "whisker_high"
        )
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Return quantiles with a relative rank error of at most ``rank_error``, plus exact counts.

    Only one small sketch per task, group and column is shuffled. The sketches use four times the
    requested accuracy to allow for the error introduced by merging them.
    """
    accuracy = round(4 / rank_error)
    group_cols = [ident(name) for name in by]
    agg_exprs = {"all_rows": "count(*)"}
    row_exprs = []
    for i, name in enumerate(columns):
        value = nan_as_null(name)
        agg_exprs[f"n_{i}"] = f"count({value})"
        agg_exprs[f"q_{i}"] = (
            f"percentile_approx({value}, {array_literal(probabilities.values())}, {accuracy})"
        )
        count_exprs = {"value_count": f"n_{i}", "missing_count": f"all_rows - n_{i}"}
        quantile_exprs = {
            quantile_name: f"q_{i}[{j}]"
            for j, quantile_name in enumerate(probabilities)
        }
        row_exprs.append({"variable": literal(name), **count_exprs, **quantile_exprs})
    return (
        df.groupBy(*group_cols)
        .agg(*named_columns(**agg_exprs))
        .selectExpr(*group_cols, explode_rows(row_exprs))
    )
