"""Exploratory analysis of the raw tables: column profiles, distributions and default rates."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from riskframe import presets
from riskframe.functions.sqltext import assign, ident, literal, named_columns
from riskframe.operators import cleaning, default_rates, profiling
from riskframe.operators.history import roll_up
from riskframe.operators.ordering import percent_of_total, sort_report
from riskframe.operators.reshaping import union_all
from riskframe.plans.features import BUREAU_AGGREGATIONS, PREVIOUS_AGGREGATIONS
from riskframe.presets import KEY, LABEL
from riskframe.sources.raw import RawTables
from riskframe.sources.tables import TableFolder, TableBuilder

_PROFILE_ORDER = ("data_type", "column_name")


def _write_profile_reports(
    df: DataFrame,
    profile_name: str,
    reports: Mapping[str, TableBuilder],
    destination: str | None,
) -> DataFrame:
    """Write the column profile as ``profile_name`` along with the other ``reports``, and return the profile."""
    profile = {
        profile_name: lambda: sort_report(profiling.column_profile(df), *_PROFILE_ORDER)
    }
    written_tables = TableFolder(df.sparkSession, destination).write_all(
        profile | reports
    )
    return sort_report(written_tables[profile_name], *_PROFILE_ORDER)


def explore_applications(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Profile every application column, and write reports on the label, housing and day counts."""
    reports = {
        "target_distribution": lambda: target_distribution(spark, source),
        "housing_completeness": lambda: housing_completeness(spark, source),
        "days_column_profile": lambda: days_column_profile(spark, source),
    }
    return _write_profile_reports(
        RawTables(spark, source).applications,
        "application_profile",
        reports,
        destination,
    )


def explore_bureau(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Profile every bureau column, and write default rates by status and a preview of the rollup."""
    bureau = RawTables(spark, source).bureau
    reports = {
        "bureau_status_default_rate": lambda: bureau_status_default_rate(spark, source),
        "bureau_rollup_preview": lambda: roll_up(
            cleaning.sample_by_key(bureau, KEY), KEY, BUREAU_AGGREGATIONS
        ),
    }
    return _write_profile_reports(bureau, "bureau_profile", reports, destination)


def explore_previous_applications(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Profile the previous applications, and write their default rates and a preview of the rollup."""
    previous = RawTables(spark, source).previous
    sample = cleaning.sample_by_key(previous, KEY)
    reports = {
        "previous_contract_default_rate": lambda: previous_contract_default_rate(
            spark, source
        ),
        "previous_rollup_preview": lambda: roll_up(sample, KEY, PREVIOUS_AGGREGATIONS),
    }
    return _write_profile_reports(
        previous, "previous_application_profile", reports, destination
    )


def _normalize_name(column: str) -> str:
    """Build SQL to trim and ASCII-lowercase a name, since the data dictionary is maintained by hand."""
    return f"translate(trim({column}), '{ascii_uppercase}', '{ascii_lowercase}')"


def column_catalog(spark: SparkSession, source: str) -> DataFrame:
    """List each raw column with its type, position, day-count flag and first data dictionary entry."""
    raw = RawTables(spark, source)
    columns = union_all(
        assign(profiling.list_columns(df), table_name=literal(name))
        for name, df in raw.loan_tables._asdict().items()
    )
    join_keys = named_columns(
        table_name=_normalize_name("table_name"),
        column_name=_normalize_name("column_name"),
    )
    descriptions = raw.dictionary.groupBy(*join_keys).agg(
        *named_columns(description="min_by(description, entry_id)")
    )
    return columns.join(descriptions, ["table_name", "column_name"], "left").selectExpr(
        "table_name",
        "column_name",
        "position",
        "data_type",
        f"startswith(column_name, {literal(presets.DAY_COUNT_PREFIX)}) AS is_day_count",
        "description",
    )


def days_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the day-count columns. The never-employed sentinel value appears as a maximum."""
    return profiling.prefix_profile(
        RawTables(spark, source).applications, presets.DAY_COUNT_PREFIX
    )


def approx_distinct_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile all three loan tables, using approximate distinct counts to reduce cost."""
    return union_all(
        profiling.approx_column_profile(df).selectExpr(
            f"{literal(name)} AS table_name", "*"
        )
        for name, df in RawTables(spark, source).loan_tables._asdict().items()
    )


def history_key_sample(spark: SparkSession, source: str) -> DataFrame:
    """Sample one in 1,000 applicants by key, and return all their records from both history tables."""
    raw = RawTables(spark, source)
    history_tables = (
        ("bureau", raw.bureau, "sk_id_bureau", "credit_active"),
        ("previous_application", raw.previous, "sk_id_prev", "name_contract_status"),
    )
    return union_all(
        cleaning.sample_by_key(df, KEY).selectExpr(
            f"{literal(name)} AS table_name",
            KEY,
            f"{id_column} AS record_id",
            f"{status_column} AS status",
        )
        for name, df, id_column, status_column in history_tables
    )


def unknown_gender_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return the applications that have the unknown-gender placeholder, with their labels."""
    return cleaning.inspect_rows(
        RawTables(spark, source).applications,
        f"code_gender = {literal(presets.UNKNOWN_GENDER)}",
        [KEY, "code_gender", LABEL],
    )


def target_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Report the class balance and null rate of the default label."""
    return default_rates.label_distribution(
        RawTables(spark, source).applications, LABEL
    )


def category_value_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return value counts for the companion type, education and label columns, most frequent first."""
    columns = ["name_type_suite", "name_education_type", LABEL]
    return profiling.value_counts(RawTables(spark, source).applications, columns)


def category_default_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compute the default rate and row share per level of seven categorical columns, highest rate first."""
    applications = RawTables(spark, source).applications
    return default_rates.rate_by_level(
        applications, presets.DEFAULT_RATE_CATEGORIES, LABEL
    )


def group_default_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compute the default rate by gender and by education, excluding null levels."""
    columns = ["code_gender", "name_education_type"]
    return default_rates.rate_by_known_level(
        RawTables(spark, source).applications, columns, LABEL
    )


def bureau_status_default_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compute the default rate by bureau credit status, counting each credit once."""
    raw = RawTables(spark, source)
    rates = default_rates.rate_by_history_level(
        raw.bureau, raw.applications, ["credit_active"], KEY, LABEL
    )
    return rates.drop("variable").withColumnRenamed("level", "credit_active")


def previous_contract_default_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compute the default rate by contract status and by contract type of previous applications."""
    raw = RawTables(spark, source)
    columns = ["name_contract_status", "name_contract_type"]
    return default_rates.rate_by_history_level(
        raw.previous, raw.applications, columns, KEY, LABEL
    )


def missingness_default_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compare default rates for null and non-null values of each raw column, to find informative missingness."""
    applications = cleaning.sentinel_to_null(
        RawTables(spark, source).applications, presets.SENTINELS
    )
    null_conditions = {
        name: f"{ident(name)} IS NULL"
        for name in applications.columns
        if name not in (KEY, LABEL)
    }
    return default_rates.rate_by_condition(
        applications, null_conditions, LABEL
    ).selectExpr(
        "variable",
        "rows_with AS missing_count",
        "rows_without AS present_count",
        "rate_with_pct AS default_rate_missing_pct",
        "rate_without_pct AS default_rate_present_pct",
    )


def _with_housing_completeness(applications: DataFrame) -> DataFrame:
    housing_columns = [
        name
        for name in applications.columns
        if name.endswith(presets.HOUSING_COMPLETENESS_SUFFIX)
    ]
    return cleaning.add_row_completeness(
        applications, housing_columns, "fields_present", "housing_info_pct"
    )


def housing_completeness(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the sparse housing columns as the count and percentage populated for each applicant."""
    applications = _with_housing_completeness(RawTables(spark, source).applications)
    return applications.select(KEY, "fields_present", "housing_info_pct")


def housing_default_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compute the default rate by completeness of the housing columns."""
    return (
        _with_housing_completeness(RawTables(spark, source).applications)
        .groupBy("fields_present", "housing_info_pct")
        .agg(
            *named_columns(row_count="count(*)", rate=default_rates.default_rate(LABEL))
        )
        .selectExpr(
            "fields_present",
            "housing_info_pct",
            "row_count",
            f"{percent_of_total('row_count')} AS share_pct",
            "rate AS default_rate_pct",
        )
    )
