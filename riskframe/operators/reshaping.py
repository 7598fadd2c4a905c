"""Reshaping operators: unpivot, union and deduplicate to the latest record per key."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskframe.functions.scalars import nan_as_null
from riskframe.functions.sqltext import (
    array_literal,
    ident,
    literal,
    named_columns,
    explode_rows,
)

CELL = "_cell"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def _aggregate_cells(
    df: DataFrame,
    columns: Sequence[str],
    as_type: str,
    by: Sequence[str],
    measures: Mapping[str, str],
) -> DataFrame:
    """Unpivot ``columns`` into ``CELL`` and aggregate per column index, attaching column names afterwards."""
    dtypes = dict(df.dtypes)
    group_cols = [ident(name) for name in by]
    cast_exprs = ", ".join(
        f"CAST({nan_as_null(name, dtypes[name])} AS {as_type})" for name in columns
    )
    return (
        df.selectExpr("*", f"posexplode(array({cast_exprs})) AS (_slot, {CELL})")
        .groupBy("_slot", *group_cols)
        .agg(*named_columns(**measures))
        .selectExpr(
            f"{array_literal(columns)}[_slot] AS variable",
            *group_cols,
            *map(ident, measures),
        )
    )


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], as_type: str, **measures: str
) -> DataFrame:
    """Apply the same aggregates of ``CELL`` to each column, returning one row per ``variable``.

    Unlike separate aggregates per column, this keeps the generated code small for any number of columns.
    """
    return _aggregate_cells(df, columns, as_type, (), measures)


def count_values(
    df: DataFrame,
    columns: Sequence[str],
    as_type: str,
    by: Sequence[str] = (),
    **measures: str,
) -> DataFrame:
    """Compute value counts for many columns in one scan and one shuffle.

    Returns ``variable``, ``by``, ``value``, ``row_count`` and any additional ``measures``. Missing
    values are grouped into one row with a null value. Map-side partial aggregation means that even
    a heavily skewed value shuffles only one row per task.
    """
    counts_df = _aggregate_cells(
        df, columns, as_type, [*by, CELL], {"row_count": "count(*)", **measures}
    )
    return counts_df.withColumnRenamed(CELL, "value")


def latest_per_key(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_cols`` descending with nulls last.

    Spark also applies the rank limit before the shuffle, so a key with many versions shuffles only
    one row per task.
    """
    window = Window.partitionBy(key).orderBy(*map(F.desc_nulls_last, order_cols))
    return (
        df.withColumn("_age", F.row_number().over(window))
        .filter("_age = 1")
        .drop("_age")
    )


def preview(df: DataFrame, key: str, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows, ordered by ``key`` so that the result is deterministic."""
    return df.orderBy(key).limit(num_rows)


def preview_cells(df: DataFrame, key: str, num_rows: int = 5) -> DataFrame:
    """Unpivot a ``preview`` to one numeric or text value per row, so different tables share a report schema."""
    numeric_flags = {
        field.name: isinstance(field.dataType, NumericType)
        for field in df.schema
        if field.name != key
    }
    row_exprs = (
        {
            "column_name": literal(name),
            "number_value": f"double({ident(name) if is_numeric else 'NULL'})",
            "text_value": f"string({'NULL' if is_numeric else ident(name)})",
        }
        for name, is_numeric in numeric_flags.items()
    )
    preview_df = preview(df, key, num_rows).withColumn(
        "_position", F.row_number().over(Window.orderBy(key))
    )
    return preview_df.selectExpr(
        ident(key), "_position AS row_position", explode_rows(row_exprs)
    )
