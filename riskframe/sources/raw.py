"""The lender's raw tables."""

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.cleaning import nan_to_null
from riskframe.runtime import run_concurrently
from riskframe.sources.tables import TableFolder


class LoanTables(NamedTuple):
    """The three tables that features are built from."""

    application_train: DataFrame
    bureau: DataFrame
    previous_application: DataFrame


class RawTables:
    """Lazily loaded tables from one folder, with column names lowercased and NaN converted to null."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.folder = TableFolder(spark, source)

    def _open(self, name: str) -> DataFrame:
        df = self.folder.read(name)
        lowercase_columns = [column.lower() for column in df.columns]
        return nan_to_null(
            df if lowercase_columns == df.columns else df.toDF(*lowercase_columns)
        )

    @cached_property
    def applications(self) -> DataFrame:
        """One row per labelled application."""
        return self._open("application_train")

    @cached_property
    def feed(self) -> DataFrame:
        """One row per incoming application message, including duplicates, corrections and out-of-order arrivals."""
        return self._open("application_feed")

    @cached_property
    def bureau(self) -> DataFrame:
        """One row per credit reported by other lenders."""
        return self._open("bureau")

    @cached_property
    def previous(self) -> DataFrame:
        """One row per previous application to this lender."""
        return self._open("previous_application")

    @cached_property
    def prior_scores(self) -> DataFrame:
        """Scores from two earlier models, with each row's fold assignment from their evaluation."""
        return self._open("prior_scores")

    @cached_property
    def dictionary(self) -> DataFrame:
        """The manually maintained data dictionary of column descriptions."""
        return self._open("columns_info")

    @cached_property
    def landed_lines(self) -> DataFrame:
        """The raw lines of the files in the landing folder."""
        return self._open("raw_lines")

    @property
    def loan_tables(self) -> LoanTables:
        """The three loan tables, loaded concurrently because file listing and schema reads are slow."""
        loaders = (
            lambda: self.applications,
            lambda: self.bureau,
            lambda: self.previous,
        )
        return LoanTables(*run_concurrently(self.spark, *loaders))
