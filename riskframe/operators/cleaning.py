"""Row-level cleaning. Each step is a projection or a filter, so all of them support streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType

from riskframe.functions.scalars import FLOATING_TYPES, nan_as_null, percent, years_ago
from riskframe.functions.sqltext import Scalar, assign, ident, literal, map_lookup


def columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    """Return the names of the columns of a given type, such as ``NumericType`` or ``StringType``."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order."""
    return df.selectExpr(*map(ident, names))


def drop_columns(
    df: DataFrame, names: Sequence[str] = (), suffixes: Sequence[str] = ()
) -> DataFrame:
    """Drop the named columns and any column whose name ends in one of ``suffixes``."""
    remaining_cols = [
        name
        for name in df.columns
        if name not in names and not name.endswith(tuple(suffixes))
    ]
    return select_columns(df, remaining_cols)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark would otherwise count NaN as a value and sort it above every number."""
    if not any(data_type in FLOATING_TYPES for _, data_type in df.dtypes):
        return df
    return df.selectExpr(
        *(
            f"{nan_as_null(name, data_type)} AS {ident(name)}"
            for name, data_type in df.dtypes
        )
    )


def sentinel_to_null(df: DataFrame, sentinels: Mapping[str, Scalar]) -> DataFrame:
    """Replace each column's "not applicable" sentinel value with null."""
    nullif_exprs = {
        name: f"nullif({ident(name)}, {literal(sentinel)})"
        for name, sentinel in sentinels.items()
    }
    return assign(df, **nullif_exprs)


def days_to_years(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each negative day offset ``days_x`` with ``years_x``, rounded to one decimal place."""
    year_exprs = {
        name: f"{years_ago(ident(name))} AS {ident('years' + name.removeprefix('days'))}"
        for name in columns
    }
    passthrough_cols = (ident(name) for name in df.columns if name not in year_exprs)
    return df.selectExpr(*passthrough_cols, *year_exprs.values())


def flags_to_int(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast boolean or Y/N flags to 1 and 0, preserving nulls."""
    return assign(df, **{name: f"int(boolean({ident(name)}))" for name in columns})


def fill_missing(df: DataFrame, values: Mapping[str, Scalar]) -> DataFrame:
    """Replace each column's nulls with its fill value, such as a median or an "unknown" level."""
    fill_exprs = {
        name: f"coalesce({ident(name)}, {literal(value)})"
        for name, value in values.items()
    }
    return assign(df, **fill_exprs)


def zero_fill(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls with 0, for counts and sums where a missing value means zero."""
    return fill_missing(df, dict.fromkeys(columns, 0))


def flag_and_fill(
    df: DataFrame, probe: str, columns: Sequence[str], flag: str
) -> DataFrame:
    """Add a 0/1 ``flag`` column indicating whether ``probe`` is null, then zero-fill ``columns``."""
    return zero_fill(assign(df, **{flag: f"int({ident(probe)} IS NULL)"}), columns)


def mask_when(df: DataFrame, column: str, condition: str) -> DataFrame:
    """Set ``column`` to null where ``condition`` is true. A null condition leaves the value unchanged."""
    return assign(df, **{column: f"if({condition}, NULL, {ident(column)})"})


def recode(
    df: DataFrame, recodings: Mapping[str, Mapping[Scalar, Scalar]]
) -> DataFrame:
    """Replace values that exactly match a key in their column's mapping, leaving all others unchanged."""
    recode_exprs = {
        name: f"coalesce({map_lookup(ident(name), mapping)}, {ident(name)})"
        for name, mapping in recodings.items()
    }
    return assign(df, **recode_exprs)


def add_row_completeness(
    df: DataFrame, columns: Sequence[str], count_col: str, pct_col: str
) -> DataFrame:
    """Add each row's count and percentage (to one decimal place) of non-missing values in ``columns``."""
    dtypes = dict(df.dtypes)
    count_expr = " + ".join(
        f"int({nan_as_null(name, dtypes[name])} IS NOT NULL)" for name in columns
    )
    counted_df = assign(df, **{count_col: count_expr or "0"})
    return assign(
        counted_df,
        **{pct_col: f"round({percent(ident(count_col), literal(len(columns)))}, 1)"},
    )


def sample_by_key(df: DataFrame, key: str, modulus: int = 1000) -> DataFrame:
    """Keep rows whose key is divisible by ``modulus``, sampling the same applicants in every table and run."""
    return df.filter(f"{ident(key)} % {literal(modulus)} = 0")


def inspect_rows(
    df: DataFrame, condition: str | Column, columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` from all rows that match ``condition``."""
    return select_columns(df.filter(condition), columns)
