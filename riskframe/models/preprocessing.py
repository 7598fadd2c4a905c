"""Preprocessing stages that are fitted on training data and can then transform any dataset.

MLlib's built-in stages differ in ways that change results: its imputer uses approximate medians and
does not support strings, its scaler divides by the sample standard deviation, and its encoder cannot
encode both the first level and an unseen level as all zeros.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql.types import IntegralType, NumericType

from riskframe.functions.sqltext import (
    Scalar,
    array_literal,
    assign,
    ident,
    literal,
    map_lookup,
    named_columns,
    is_in,
)
from riskframe.models.base import FEATURES, FittedStage
from riskframe.operators.cleaning import columns_of_type, fill_missing, recode
from riskframe.operators.quantiles import compute_medians, numeric_summary
from riskframe.operators.reshaping import count_values
from riskframe.runtime import collect_bounded, run_concurrently

MAX_LEVELS = 10_000


class FeaturePreparation(Estimator):
    """Recodes placeholders and rare levels, and learns medians to impute unintentionally missing values.

    Rules for columns that are not in ``features`` are ignored.
    """

    def __init__(
        self,
        features: Sequence[str],
        recodings: Mapping[str, Mapping[str, str]],
        median_filled: Sequence[str],
    ):
        super().__init__()
        self.recodings = {
            name: dict(recodings[name]) for name in features if name in recodings
        }
        self.median_filled = [name for name in features if name in median_filled]

    def _fit(self, dataset: DataFrame) -> "PreparationModel":
        return PreparationModel(
            recodings=self.recodings, fills=compute_medians(dataset, self.median_filled)
        )


class PreparationModel(FittedStage):
    """Applies fixed ``recodings`` and then replaces nulls with the learned ``fills``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return fill_missing(
            recode(dataset, self.state["recodings"]), self.state["fills"]
        )


def _level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per non-null ``level``, a struct that sorts numbers numerically and strings by code point."""
    is_numeric = is_in("variable", columns_of_type(df, NumericType))
    level_expr = (
        f"struct(if({is_numeric}, double(value), NULL) AS number, value AS text)"
    )
    return assign(
        count_values(df, columns, "string").filter("value IS NOT NULL"),
        level=level_expr,
    )


def _parse_level_value(df: DataFrame, row: Row) -> Scalar:
    if isinstance(df.schema[row.variable].dataType, IntegralType):
        return int(row.level.text)
    return row.level.text if row.level.number is None else row.level.number


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, Scalar]:
    """Return each column's most frequent non-null value (the smallest on ties), or None if it has none."""
    if not columns:
        return {}
    mode_agg = named_columns(level="min(struct(-row_count AS rarity, level)).level")
    mode_rows = _level_counts(df, columns).groupBy("variable").agg(*mode_agg).collect()
    return dict.fromkeys(columns) | {
        row.variable: _parse_level_value(df, row) for row in mode_rows
    }


class MissingValueImputer(Estimator):
    """Learns exact medians for ``numeric`` columns and modes for ``categorical`` ones."""

    def __init__(self, numeric: Sequence[str] = (), categorical: Sequence[str] = ()):
        super().__init__()
        self.numeric = numeric
        self.categorical = categorical

    def _fit(self, dataset: DataFrame) -> PreparationModel:
        medians, modes = run_concurrently(
            dataset.sparkSession,
            lambda: compute_medians(dataset, self.numeric),
            lambda: compute_modes(dataset, self.categorical),
        )
        return PreparationModel(recodings={}, fills=medians | modes)


class Scaling(NamedTuple):
    """Imputation and standardisation parameters for one numeric column."""

    column: str
    median: float | None = None
    mean: float = 0.0
    deviation: float = 1.0

    @classmethod
    def from_summary(cls, summary: Row) -> "Scaling":
        """Derive the imputed column's mean and standard deviation from a summary of its non-null values."""
        value_count = summary.value_count
        missing_count = summary.missing_count
        median = summary.median_value
        if not value_count:
            return cls(summary.variable)
        if summary.min_value == summary.max_value:
            return cls(summary.variable, median, median)
        row_count = value_count + missing_count
        offset = median - summary.mean_value
        sum_squares = (
            summary.squares + offset * offset * value_count * missing_count / row_count
        )
        mean = summary.mean_value + offset * missing_count / row_count
        return cls(
            summary.variable, median, mean, math.sqrt(sum_squares / row_count) or 1.0
        )

    def standardized(self) -> str:
        if self.median is None:
            return "0D"
        imputed = f"coalesce(double({ident(self.column)}), {literal(self.median)})"
        return f"({imputed} - {literal(self.mean)}) * {literal(1 / self.deviation)}"


class IndicatorEncoding(NamedTuple):
    """One-hot encoding of a categorical column. ``levels`` omits the smallest, which is the reference level."""

    column: str
    mode: Scalar
    levels: list[Scalar]

    @property
    def names(self) -> list[str]:
        return [f"{self.column}={level}" for level in self.levels]

    def _filled(self) -> str:
        value = (
            f"string({ident(self.column)})"
            if isinstance(self.mode, str)
            else ident(self.column)
        )
        return f"coalesce({value}, {literal(self.mode)})"

    def active_name(self) -> str:
        return map_lookup(self._filled(), dict(zip(self.levels, self.names)))

    def active_place(self) -> str:
        return f"double(array_position({array_literal(self.levels)}, {self._filled()}))"

    def values(self) -> list[str]:
        return [f"double({self._filled()} = {literal(level)})" for level in self.levels]


class DesignMatrix(Estimator):
    """Fits the design matrix of a linear model: standardised numeric columns, then one-hot indicators.

    Every level becomes a coefficient, so exceeding ``max_levels`` is treated as an error.
    """

    def __init__(
        self,
        numeric: Sequence[str] = (),
        categorical: Sequence[str] = (),
        passthrough: Sequence[str] = (),
        max_levels: int = MAX_LEVELS,
    ):
        super().__init__()
        self.max_levels = max_levels
        self.numeric = numeric
        self.categorical = categorical
        self.passthrough = list(passthrough)

    def _scalings(self, df: DataFrame) -> list[Scaling]:
        summaries = numeric_summary(df, self.numeric).collect() if self.numeric else []
        scaling_by_column = {
            summary.variable: Scaling.from_summary(summary) for summary in summaries
        }
        return [scaling_by_column.get(name, Scaling(name)) for name in self.numeric]

    def _indicators(self, df: DataFrame) -> list[IndicatorEncoding]:
        if not self.categorical:
            return []
        counts = {name: {} for name in self.categorical}
        for row in collect_bounded(
            _level_counts(df, self.categorical), self.max_levels, "levels (max_levels)"
        ):
            counts[row.variable][_parse_level_value(df, row)] = row.row_count
        return [
            IndicatorEncoding(
                name, max(sorted(levels), key=levels.get), sorted(levels)[1:]
            )
            for name, levels in counts.items()
            if len(levels) > 1
        ]

    def _fit(self, dataset: DataFrame) -> "DesignModel":
        scalings, indicators = run_concurrently(
            dataset.sparkSession,
            lambda: self._scalings(dataset),
            lambda: self._indicators(dataset),
        )
        return DesignModel(
            scalings=scalings, indicators=indicators, passthrough=self.passthrough
        )


class DesignModel(FittedStage):
    """Adds the design matrix as a ``features`` vector and exposes its components separately."""

    @property
    def scalings(self) -> list[Scaling]:
        return [Scaling(*values) for values in self.state["scalings"]]

    @property
    def indicators(self) -> list[IndicatorEncoding]:
        return [IndicatorEncoding(*values) for values in self.state["indicators"]]

    @property
    def terms(self) -> list[str]:
        """The feature names, in vector order."""
        indicator_names = (
            name for encoding in self.indicators for name in encoding.names
        )
        return [
            *(s.column for s in self.scalings),
            *indicator_names,
            *self.state["passthrough"],
        ]

    def standardize(self, df: DataFrame) -> DataFrame:
        """Replace each numeric column with its imputed and standardised value."""
        return assign(
            df, **{scaling.column: scaling.standardized() for scaling in self.scalings}
        )

    def active_indicators(self) -> str:
        """Return a SQL expression for the sorted names of a row's active indicators."""
        names = ", ".join(
            ["string(NULL)", *(encoding.active_name() for encoding in self.indicators)]
        )
        return f"sort_array(array_except(array({names}), array(string(NULL))))"

    def as_array(self) -> str:
        """Return a SQL expression for a design matrix row as an array of doubles."""
        elements = [
            *(scaling.standardized() for scaling in self.scalings),
            *(value for encoding in self.indicators for value in encoding.values()),
            *(f"double({ident(name)})" for name in self.state["passthrough"]),
        ]
        return f"array({', '.join(elements)})"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        size_metadata = {"ml_attr": {"num_attrs": len(self.terms)}}
        dense_vector = array_to_vector(*named_columns(row=self.as_array())).alias(
            "_dense", metadata=size_metadata
        )
        # The assembler stores mostly zero rows as sparse vectors, which shrinks MLlib's training cache.
        assembler = VectorAssembler(inputCols=["_dense"], outputCol=FEATURES)
        return assembler.transform(dataset.select("*", dense_vector)).drop("_dense")
