"""Default rates of a 0/1 label, broken down by category, condition and history."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskframe.functions.scalars import percent
from riskframe.functions.sqltext import (
    array_literal,
    assign,
    ident,
    literal,
    named_columns,
)
from riskframe.operators.cleaning import nan_to_null, select_columns
from riskframe.operators.history import attach_label
from riskframe.operators.ordering import over, position, percent_of_total
from riskframe.operators.reshaping import count_values

MISSING_LEVEL = "Other_NULL"


def default_rate(label: str, weight: str = "1L") -> str:
    """Return a SQL aggregate for the percentage of labelled rows that defaulted, optionally weighted."""
    return percent(
        f"sum({weight} * {ident(label)})",
        f"sum(if({ident(label)} IS NULL, 0L, {weight}))",
    )


def label_distribution(df: DataFrame, label: str) -> DataFrame:
    """Return each label value's class name and share of all rows, reporting unlabelled rows separately."""
    label_col = ident(label)
    total_rows = f"sum(labelled + unlabelled) {over()}"
    count_exprs = named_columns(
        labelled=f"count({label_col})", unlabelled=f"count_if({label_col} IS NULL)"
    )
    return (
        df.groupBy(label_col)
        .agg(*count_exprs)
        .selectExpr(
            label_col,
            f"CASE {label_col} WHEN 0 THEN 'non-default' WHEN 1 THEN 'default' END AS response_variable",
            f"round({percent('labelled', total_rows)}, 2) AS pct_total",
            f"round({percent('unlabelled', total_rows)}, 2) AS pct_null",
            "unlabelled AS count_null",
        )
    )


def rate_by_level(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute the default rate and share of each column's levels, including null, ranked by descending rate."""
    level_exprs = {
        name: f"coalesce(string({ident(name)}), {literal(MISSING_LEVEL)})"
        for name in columns
    }
    filled_df = assign(
        nan_to_null(select_columns(df, [*columns, label])), **level_exprs
    )
    return count_values(
        filled_df, columns, "string", default_rate_pct=default_rate(label)
    ).selectExpr(
        "variable",
        "value AS level",
        "row_count",
        "default_rate_pct",
        f"{percent_of_total('row_count', ['variable'])} AS share_pct",
        f"{position('default_rate_pct DESC, value', ['variable'])} AS position",
    )


def rate_by_known_level(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute the default rate of each column's non-null levels."""
    return (
        count_values(df, columns, "string", default_rate_pct=default_rate(label))
        .filter("value IS NOT NULL")
        .selectExpr("variable", "value AS level", "default_rate_pct")
    )


def rate_by_condition(
    df: DataFrame, conditions: Mapping[str, str], label: str
) -> DataFrame:
    """Compute the count and default rate of matching and non-matching rows for each named condition."""
    match_counts = ", ".join(
        f"count(if({condition}, 1, NULL))" for condition in conditions.values()
    )
    agg_exprs = {
        "rows_with": "sum(met)",
        "rows_without": "sum(total - met)",
        "rate_with_pct": default_rate(label, "met"),
        "rate_without_pct": default_rate(label, "(total - met)"),
    }
    return (
        df.groupBy(ident(label))
        .agg(*named_columns(total="count(*)", met=f"array({match_counts})"))
        .selectExpr(ident(label), "total", "posexplode(met) AS (slot, met)")
        .groupBy("slot")
        .agg(*named_columns(**agg_exprs))
        .selectExpr(f"{array_literal(conditions)}[slot] AS variable", *agg_exprs)
    )


def rate_by_history_level(
    history_df: DataFrame,
    labelled_df: DataFrame,
    columns: Sequence[str],
    key: str,
    label: str,
) -> DataFrame:
    """Compute the default rate and share of each history column's levels, weighted by history row count.

    Rows are pre-aggregated per key before the join, so a hot key contributes only a few rows to it.
    """
    key_counts_df = history_df.groupBy(key, *columns).agg(
        *named_columns(records="count(*)")
    )
    levels_df = count_values(
        attach_label(key_counts_df, labelled_df, key, label),
        columns,
        "string",
        records="sum(records)",
        rate=default_rate(label, "records"),
    )
    return levels_df.selectExpr(
        "variable",
        "value AS level",
        "records AS row_count",
        f"round({percent_of_total('records', ['variable'])}, 2) AS pct_total",
        "if(value IS NULL, records, 0L) AS null_count",
        "round(rate, 2) AS pct_default",
    )
