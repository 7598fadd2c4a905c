"""Pairwise column association: chi-square, phi-k and Pearson correlation.

Results are long-format matrices with ``col_a``, ``col_b`` and a value. Each pair uses only the rows
where neither value is missing. Each task pre-aggregates its rows, so the shuffle size grows with the
number of pairs and levels rather than with the row count.
"""

from collections.abc import Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskframe.functions import pair_kernels
from riskframe.functions.phik import phi_k
from riskframe.functions.scalars import nan_as_null
from riskframe.functions.sqltext import assign, ident, named_columns, is_in
from riskframe.operators.cleaning import columns_of_type
from riskframe.operators.ordering import over
from riskframe.operators.reshaping import CELL, aggregate_per_column
from riskframe.runtime import create_small_table

Pair = tuple[str, str]

PAIRS_PER_TASK = 800


def distinct_pairs(columns: Sequence[str]) -> list[Pair]:
    """Return all unordered pairs of distinct columns, with names sorted by code point."""
    return list(combinations(sorted(columns), 2))


def _index_pairs(pairs: Sequence[Pair]) -> tuple[list[str], list[tuple[int, int]]]:
    """Return the columns used by ``pairs``, and each pair as indices into that list."""
    column_index = {
        name: i
        for i, name in enumerate(sorted({name for pair in pairs for name in pair}))
    }
    return list(column_index), [(column_index[a], column_index[b]) for a, b in pairs]


def _attach_pair_names(stats_df: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Replace pair IDs with column names, restoring pairs that have no complete rows with ``n`` = 0."""
    rows = [(pair_id, a, b) for pair_id, (a, b) in enumerate(pairs)]
    names_df = create_small_table(
        stats_df.sparkSession, rows, "pair int, col_a string, col_b string"
    )
    # The statistics have at most one row per pair, so the column count bounds the broadcast size.
    joined_df = names_df.join(F.broadcast(stats_df), "pair", "left")
    return assign(joined_df, n="coalesce(n, 0L)").drop("pair")


def _compute_value_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, pair_kernels.ValueRange]:
    """Return each column's (min, max), or (0.0, 0.0) for a column with no values."""
    if not columns:
        return {}
    range_rows = aggregate_per_column(
        df, columns, "double", low=f"min({CELL})", high=f"max({CELL})"
    ).collect()
    return {row.variable: (row.low or 0.0, row.high or 0.0) for row in range_rows}


def chi_square(
    df: DataFrame,
    pairs: Sequence[Pair],
    interval: Sequence[str] | None = None,
    bins: int = 10,
) -> DataFrame:
    """Compute each pair's row count ``n``, numbers of levels ``r`` and ``k``, and Pearson's ``chi2``.

    ``interval`` columns (all numeric columns by default) are split into equal-width bins over their
    full range. ``chi2`` is null when either column has fewer than two levels.
    """
    columns, pair_indices = _index_pairs(pairs)
    interval = columns_of_type(df, NumericType) if interval is None else interval
    ranges = _compute_value_ranges(df, [name for name in columns if name in interval])
    count_cells = partial(
        pair_kernels.count_cells,
        pairs=pair_indices,
        spans=list(map(ranges.get, columns)),
        bins=bins,
    )
    dtypes = dict(df.dtypes)
    contingency_df = (
        df.selectExpr(
            *(
                ident(name) if name in ranges else nan_as_null(name, dtypes[name])
                for name in columns
            )
        )
        .mapInArrow(count_cells, pair_kernels.CELL_SCHEMA)
        .groupBy("pair", "level_a", "level_b")
        .agg(*named_columns(observed="sum(observed)"))
    )
    proportions_df = assign(
        contingency_df,
        of_row=f"observed / sum(observed) {over(['pair', 'level_a'])}",
        of_column=f"observed / sum(observed) {over(['pair', 'level_b'])}",
    )
    # Proportions sum to 1 per level, so their total counts the levels. Empty cells add 0 in this form of chi-square.
    agg_exprs = named_columns(
        n="sum(observed)",
        r="int(rint(sum(of_row)))",
        k="int(rint(sum(of_column)))",
        chi2="sum(observed) * greatest(sum(of_row * of_column) - 1D, 0D)",
    )
    stats_df = _attach_pair_names(proportions_df.groupBy("pair").agg(*agg_exprs), pairs)
    return assign(
        stats_df, r="nvl(r, 0)", k="nvl(k, 0)", chi2="if(r > 1 AND k > 1, chi2, NULL)"
    )


def phik_matrix(
    df: DataFrame,
    pairs: Sequence[Pair],
    interval: Sequence[str] | None = None,
    bins: int = 10,
) -> DataFrame:
    """Compute each pair's ``phi_k``, an association measure from 0 to 1 for numeric and categorical columns."""
    phi_k_udf = F.pandas_udf(phi_k, "double")
    # The solver's cost is per contingency table shape, so partition by shape.
    stats_df = chi_square(df, pairs, interval, bins).repartition(
        len(pairs) // PAIRS_PER_TASK + 1, "r", "k"
    )
    return stats_df.select(
        "col_a", "col_b", phi_k_udf("n", "r", "k", "chi2").alias("phi_k")
    )


def pearson_matrix(df: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Compute each pair's row count ``n`` and ``pearson``, which is null if either column is constant on those rows."""
    columns, pair_indices = _index_pairs(pairs)
    values_df = df.selectExpr(
        *(f"{nan_as_null(name)} AS value_{i}" for i, name in enumerate(columns))
    )
    moments_df = values_df.mapInArrow(
        partial(pair_kernels.sum_moments, pairs=pair_indices),
        pair_kernels.MOMENT_SCHEMA,
    )
    # Partial sums are centred on their own mean; re-centre them using its difference from the overall mean.
    pair_window = over(["pair"])
    mean_deltas = {
        f"gap_{x}": f"mean_{x} - sum(n * mean_{x}) {pair_window} / sum(n) {pair_window}"
        for x in "ab"
    }
    denominator = " * ".join(
        f"sqrt(sum(squares_{x} + n * gap_{x} * gap_{x}))" for x in "ab"
    )
    agg_exprs = named_columns(
        n="sum(n)",
        varies="min(min_a) < max(max_a) AND min(min_b) < max(max_b)",
        ratio=f"try_divide(sum(products + n * gap_a * gap_b), {denominator})",
    )
    stats_df = _attach_pair_names(
        assign(moments_df, **mean_deltas).groupBy("pair").agg(*agg_exprs), pairs
    )
    pearson_expr = """CASE WHEN NOT nvl(varies, false) THEN NULL WHEN col_a = col_b THEN 1D
        WHEN abs(ratio) > 1 THEN signum(ratio) ELSE ratio END"""
    return stats_df.selectExpr("col_a", "col_b", "n", f"{pearson_expr} AS pearson")


def submatrix(matrix_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Filter a long-format matrix to the pairs whose columns are both in ``columns``."""
    return matrix_df.where(f"{is_in('col_a', columns)} AND {is_in('col_b', columns)}")


def to_square_matrix(
    matrix_df: DataFrame, columns: Sequence[str], value_col: str
) -> DataFrame:
    """Pivot to a symmetric matrix with one row and one column per name, and 1 on the diagonal."""
    mirrored_pairs = (
        "inline(array(struct(col_a, col_b), struct(col_b AS col_a, col_a AS col_b)))"
    )
    cells_df = submatrix(matrix_df, columns).selectExpr(
        f"{mirrored_pairs} AS (variable, other)", ident(value_col)
    )
    pivot_exprs = {
        name: f"max(CASE WHEN {is_in('variable', [name])} THEN 1D "
        f"WHEN {is_in('other', [name])} THEN {ident(value_col)} END)"
        for name in columns
    }
    return cells_df.groupBy("variable").agg(*named_columns(**pivot_exprs))
