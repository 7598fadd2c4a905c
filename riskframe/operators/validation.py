"""Data quality checks. Failures are returned as report rows and never raise exceptions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.functions.scalars import nan_as_null
from riskframe.functions.sqltext import (
    assign,
    ident,
    literal,
    named_columns,
    explode_rows,
)
from riskframe.operators.ordering import over
from riskframe.operators.reshaping import count_values


def outside(name: str, low: float = 0.0, high: float = 1.0) -> str:
    """Build a SQL predicate that is true for values outside [low, high] and null for missing values."""
    return f"({nan_as_null(name)} NOT BETWEEN {literal(low)} AND {literal(high)})"


def _add_pass_flags(report_df: DataFrame, pass_condition: str) -> DataFrame:
    return assign(
        assign(report_df, passed=pass_condition),
        all_passed=f"bool_and(passed) {over()}",
    )


def check_binary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Check that each ``variable`` contains both 0 and 1 and no other non-null values."""
    agg_exprs = named_columns(
        null_count="sum(if(value IS NULL, row_count, 0L))",
        distinct_count="count(value)",
        min_value="min(value)",
        max_value="max(value)",
    )
    report_df = count_values(df, columns, "double").groupBy("variable").agg(*agg_exprs)
    return _add_pass_flags(
        report_df, "distinct_count = 2 AND min_value = 0 AND max_value = 1"
    )


def check_range(
    df: DataFrame,
    columns: Sequence[str],
    low: float = 0.0,
    high: float = 1.0,
    listwise: bool = True,
) -> DataFrame:
    """Count the values outside [low, high] for each ``variable``, in complete rows and in all rows.

    A row is complete if none of ``columns`` is missing. With ``listwise``, only complete rows can fail the check.
    """
    is_complete = " AND ".join(f"{nan_as_null(name)} IS NOT NULL" for name in columns)
    row_exprs = (
        {
            "variable": literal(name),
            "complete_rows": f"count_if({is_complete})",
            "violations_complete": f"count_if({outside(name, low, high)} AND {is_complete})",
            "value_count": f"count({nan_as_null(name)})",
            "violations_all": f"count_if({outside(name, low, high)})",
        }
        for name in columns
    )
    violations_col = "violations_complete" if listwise else "violations_all"
    return _add_pass_flags(
        df.selectExpr(explode_rows(row_exprs)), f"{violations_col} = 0"
    )


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """Return a single row reporting whether ``key`` has duplicates and how many values are duplicated."""
    key_counts_df = df.groupBy(ident(key)).agg(*named_columns(occurrences="count(*)"))
    return key_counts_df.selectExpr(
        f"{literal(key)} AS key_column",
        "coalesce(sum(occurrences), 0L) AS row_count",
        "count(*) AS distinct_keys",
        "count_if(occurrences > 1) AS repeated_keys",
        "count_if(occurrences > 1) > 0 AS has_duplicates",
    )
