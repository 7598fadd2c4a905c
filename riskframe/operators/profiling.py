"""Table profiling. Each column is read once, and the number of scans does not grow with the column count."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DataType, IntegralType, NumericType

from riskframe.functions.scalars import nan_as_null, percent
from riskframe.functions.sqltext import (
    array_literal,
    assign,
    ident,
    literal,
    map_lookup,
    named_columns,
    is_in,
    explode_rows,
)
from riskframe.operators.cleaning import columns_of_type, select_columns
from riskframe.operators.ordering import over, position
from riskframe.operators.quantiles import numeric_summary
from riskframe.operators.reshaping import count_values, union_all
from riskframe.runtime import create_small_table

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def list_columns(df: DataFrame, prefix: str = "") -> DataFrame:
    """List the name, 1-based position and type of every column whose name starts with ``prefix``."""
    rows = [
        (name, ordinal, data_type)
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
        if name.startswith(prefix)
    ]
    return create_small_table(
        df.sparkSession, rows, "column_name string, position int, data_type string"
    )


def _common_count_type(data_type: DataType) -> str:
    """Return a common type that many columns can be cast to without merging distinct values."""
    if isinstance(data_type, (IntegralType, BooleanType)):
        return "bigint"
    return data_type.simpleString() if isinstance(data_type, NumericType) else "string"


def column_profile(df: DataFrame) -> DataFrame:
    """Report each column's type, exact distinct count, numeric min and max, and missing count and percentage."""
    columns_by_type = defaultdict(list)
    for field in df.schema:
        columns_by_type[_common_count_type(field.dataType)].append(field.name)
    number_expr = f"if({is_in('variable', columns_of_type(df, NumericType))}, double(value), NULL) AS number"
    count_dfs = [
        count_values(df, names, as_type).selectExpr(
            "variable", "row_count", "value IS NULL AS missing", number_expr
        )
        for as_type, names in columns_by_type.items()
    ]
    # Add a zero-count row per column so that an empty table's columns still appear in the profile.
    schema = "variable string, row_count bigint, missing boolean, number double"
    zero_counts_df = create_small_table(
        df.sparkSession, [(name, 0, True, None) for name in df.columns], schema
    )
    agg_exprs = named_columns(
        data_type=map_lookup("variable", dict(df.dtypes)),
        distinct_count="count_if(NOT missing)",
        min_value="min(number)",
        max_value="max(number)",
        null_count="sum(if(missing, row_count, 0L))",
        total_rows="sum(row_count)",
    )
    profile_df = (
        union_all([*count_dfs, zero_counts_df]).groupBy("variable").agg(*agg_exprs)
    )
    with_pct_df = assign(
        profile_df, pct_missing=f"round({percent('null_count', 'total_rows')}, 2)"
    )
    return with_pct_df.withColumnRenamed("variable", "column_name")


def prefix_profile(df: DataFrame, prefix: str) -> DataFrame:
    """Return the ``column_profile`` of the columns whose name starts with ``prefix``."""
    matching_cols = [name for name in df.columns if name.startswith(prefix)]
    return (
        column_profile(select_columns(df, matching_cols))
        if matching_cols
        else column_profile(df).limit(0)
    )


def approx_column_profile(df: DataFrame) -> DataFrame:
    """Report each column's approximate distinct count and exact null count, shuffling only sketches."""
    agg_exprs = {"total_rows": "count(*)"}
    row_exprs = []
    for i, (name, data_type) in enumerate(df.dtypes):
        value = nan_as_null(name, data_type)
        # Hashing lets the sketch handle the other types, as well as empty strings, which it would otherwise skip.
        sketch_input = (
            value
            if data_type in ("int", "bigint")
            else f"if({value} IS NULL, NULL, xxhash64({value}))"
        )
        agg_exprs[f"distinct_{i}"] = (
            f"hll_sketch_estimate(hll_sketch_agg({sketch_input}, {SKETCH_BITS}))"
        )
        agg_exprs[f"known_{i}"] = f"count({value})"
        row_exprs.append(
            {
                "column_name": literal(name),
                "approx_distinct": f"least(distinct_{i}, known_{i})",
                "null_count": f"total_rows - known_{i}",
            }
        )
    return df.agg(*named_columns(**agg_exprs)).selectExpr(
        explode_rows(row_exprs), "total_rows"
    )


def missing_report(
    df: DataFrame, columns: Sequence[str], ascending: bool = False
) -> DataFrame:
    """Report the count and percentage of missing values per ``variable``, highest first by default."""
    dtypes = dict(df.dtypes)
    non_null_counts = ", ".join(
        f"count({nan_as_null(name, dtypes[name])})" for name in columns
    )
    return (
        df.selectExpr("count(*) AS total", f"array({non_null_counts}) AS present")
        .selectExpr("total", "posexplode(present) AS (slot, present)")
        .selectExpr(
            f"{array_literal(columns)}[slot] AS variable",
            "total - present AS missing_count",
            f"bround({percent('total - present', 'total')}, 2) AS missing_percentage",
        )
        .orderBy(["missing_count", "variable"], ascending=[ascending, True])
    )


def table_overview(df: DataFrame) -> DataFrame:
    """Report a table's shape and each column's type, missing values and cardinality, ranked by most missing."""
    return column_profile(df).selectExpr(
        "column_name AS variable",
        "data_type",
        "total_rows - null_count AS non_null_count",
        "null_count AS missing_count",
        f"bround({percent('null_count', 'total_rows')}, 2) AS missing_percentage",
        "distinct_count AS distinct_values_count",
        "total_rows AS row_count",
        f"{len(df.columns)} AS column_count",
        f"{position('null_count DESC, distinct_count DESC, column_name')} AS position",
    )


def cardinality_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``missing_report`` columns plus the distinct count, which breaks ties in the sort order."""
    return (
        table_overview(select_columns(df, columns))
        .orderBy("position")
        .selectExpr(
            "variable", "missing_count", "missing_percentage", "distinct_values_count"
        )
    )


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact median, to two decimal places."""
    return numeric_summary(df, columns).selectExpr(
        "variable",
        "value_count",
        "bround(mean_value, 2) AS mean_value",
        "bround(sqrt(try_divide(squares, value_count - 1)), 2) AS std_value",
        "bround(min_value, 2) AS min_value",
        "bround(median_value, 2) AS median_value",
        "bround(max_value, 2) AS max_value",
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count and proportion of each column's non-null levels, ranked by descending count."""
    counts_df = count_values(df, columns, "string").filter("value IS NOT NULL")
    return assign(
        counts_df.withColumnRenamed("value", "level"),
        proportion=f"row_count / sum(row_count) {over(['variable'])}",
        position=position("row_count DESC, level", ["variable"]),
    )


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, columns and null cells per ``table_name``."""

    def compute_shape(name: str, df: DataFrame) -> DataFrame:
        non_null_counts = ", ".join(f"count({ident(column)})" for column in df.columns)
        return df.selectExpr(
            "count(*) AS row_count", f"array({non_null_counts}) AS filled"
        ).selectExpr(
            f"{literal(name)} AS table_name",
            "row_count",
            "size(filled) AS column_count",
            "aggregate(filled, 0L, (nulls, cells) -> nulls + row_count - cells) AS null_cells",
        )

    return union_all(compute_shape(name, df) for name, df in tables.items())
