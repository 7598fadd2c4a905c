"""Ingest landed CSV files into typed tables."""

from pyspark.sql import DataFrame, Row, SparkSession

from riskframe.functions.sqltext import ident, literal, explode_rows
from riskframe.runtime import (
    map_concurrently,
    releases_intermediates,
    create_small_table,
)
from riskframe.sources.landing import CSV_SUFFIX, LoadResult, load_lines, read_lines
from riskframe.sources.raw import RawTables
from riskframe.sources.tables import TableFolder

_REPORT_SCHEMA = (
    "table_name string, column_name string, position int, data_type string, row_count bigint, "
    "rejected_lines bigint, null_count bigint, value_sum double"
)

# Expression summed for a column's control total, keyed by data type.
_CONTROL_TOTAL_EXPRS = {
    "bigint": "CAST({} AS decimal(38, 0))",
    "double": "{}",
    "boolean": "int({})",
    "string": "length({})",
}


def _build_load_report(result: LoadResult) -> DataFrame:
    """Compute counts and control totals of the loaded tables for reconciliation with the source system."""
    spark = result.rejected.sparkSession
    rejected_counts = dict(result.rejected.groupBy("file_name").count().collect())

    def collect_column_stats(table_name: str) -> list[Row]:
        df = result.tables[table_name]
        stat_exprs = (
            {
                "table_name": literal(table_name),
                "column_name": literal(name),
                "position": literal(position),
                "data_type": literal(data_type),
                "row_count": "count(*)",
                "rejected_lines": f"{rejected_counts.get(table_name + CSV_SUFFIX, 0)}L",
                "null_count": f"count_if({ident(name)} IS NULL)",
                "value_sum": f"double(sum({_CONTROL_TOTAL_EXPRS[data_type].format(ident(name))}))",
            }
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        )
        return df.selectExpr(explode_rows(stat_exprs)).collect()

    stats_per_table = map_concurrently(
        spark, collect_column_stats, sorted(result.tables)
    )
    return create_small_table(
        spark,
        [row for table_stats in stats_per_table for row in table_stats],
        _REPORT_SCHEMA,
    )


@releases_intermediates
def load_csv_folder(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Load each CSV file in the landed lines into a table of the same name, and return a per-column report.

    Schemas are inferred from all rows, existing tables are overwritten, and malformed lines are
    quarantined with their source file name.
    """
    lines = RawTables(spark, source).landed_lines
    return _build_load_report(load_lines(lines, TableFolder(spark, destination)))


@releases_intermediates
def load_csv_files(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Like ``load_csv_folder``, but read CSV files directly. The output tables can be another job's source."""
    return _build_load_report(
        load_lines(read_lines(spark, source), TableFolder(spark, destination))
    )
