"""Shared test helpers for building small DataFrames, querying DuckDB views and comparing results."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskframe.runtime import create_small_table

RAW_TABLES = (
    "application_train",
    "application_feed",
    "bureau",
    "previous_application",
    "prior_scores",
    "raw_lines",
    "columns_info",
)
NAN = math.nan


def make_df(spark: SparkSession, schema: str, *data: tuple) -> DataFrame:
    """Create a DataFrame from the given rows."""
    return create_small_table(spark, data, schema)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first so the order is independent of the query plan."""
    collected_rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, collected_rows), key=_sort_key)


def collect_by_key(df: DataFrame, key_col: str) -> dict:
    """Collect rows into a dict keyed by ``key_col``, asserting that the keys are unique."""
    collected_rows = df.collect()
    rows_by_key = {row[key_col]: row for row in collected_rows}
    assert len(rows_by_key) == len(collected_rows)
    return rows_by_key


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def run_sql(query: str, source_dir: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``source_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return (1, [_sort_key(item) for item in value])
    return (0, 0) if value is None else (1, value)


def _values_match(got, expected) -> bool:
    if isinstance(expected, (tuple, list)):
        return (
            got is not None
            and len(got) == len(expected)
            and all(map(_values_match, got, expected))
        )
    if isinstance(expected, float) and isinstance(got, float):
        return math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-9)
    return got == expected


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (f.name, [f.type.value_type] if pa.types.is_list(f.type) else f.type)
        for f in table.schema
    ]


def assert_same_table(
    got: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    got, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (got, expected)
    )
    assert _get_column_types(got) == _get_column_types(expected)
    assert got.num_rows == expected.num_rows
    sort_columns = sorted(
        got.column_names, key=lambda name: "double" in str(got.schema.field(name).type)
    )
    got_rows, expected_rows = (
        sorted(zip(*table.select(sort_columns).to_pydict().values()), key=_sort_key)
        for table in (got, expected)
    )
    for got_row, expected_row in zip(got_rows, expected_rows):
        mismatches = {
            name: (a, b)
            for name, a, b in zip(sort_columns, got_row, expected_row)
            if not _values_match(a, b)
        }
        assert not mismatches, f"row {got_row[:3]} has (got, expected) {mismatches}"


def assert_matches_sql(got: DataFrame, query: str, source_dir: str) -> None:
    """Assert that a job's output matches its reference DuckDB query on the same tables."""
    assert_same_table(got, run_sql(query, source_dir))


def rank_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute the area under the ROC curve using the rank-sum formula."""
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    n_positive = is_positive.sum()
    return (ranks[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~is_positive).sum()
    )


def reference_roc(
    labels: Sequence[int], scores: Sequence[float]
) -> list[tuple[float, float, float]]:
    """Return ROC points as (threshold, FPR, TPR) tuples, dropping redundant intermediate points."""
    counts = pd.crosstab(np.asarray(scores), np.asarray(labels)).sort_index(
        ascending=False
    )
    steps = counts.to_numpy().tolist()
    rates = (counts.cumsum() / counts.sum()).to_numpy()
    return [
        (threshold, *rates[i])
        for i, threshold in enumerate(counts.index)
        if i in (0, len(steps) - 1) or steps[i] != steps[i + 1]
    ]


def reference_optimal_threshold(
    labels: Sequence[int], scores: Sequence[float]
) -> float:
    """Return the threshold of the retained ROC point closest to (0, 1), choosing the highest on ties."""
    return min(
        reference_roc(labels, scores),
        key=lambda point: round(math.hypot(point[1], 1 - point[2]), 12),
    )[0]


def reference_risk_tiers(scores: pd.Series) -> list[str]:
    """Map each probability to its risk tier."""
    tier_names = ["Very Low Risk", "Low Risk", "Medium Risk", "High Risk"]
    return pd.cut(scores, [-1, 0.05, 0.1, 0.2, 1], labels=tier_names).tolist()
