"""Data quality checks to run on the feature table before training."""

from pyspark.sql import DataFrame, SparkSession

from riskframe import presets
from riskframe.functions.scalars import percent
from riskframe.functions.sqltext import assign, ident, literal, map_lookup
from riskframe.operators import default_rates, profiling, validation
from riskframe.operators.ordering import position
from riskframe.operators.reshaping import union_all
from riskframe.plans.features import (
    FEATURE_TABLE,
    feature_table,
    get_or_build_feature_table,
)
from riskframe.presets import KEY, LABEL
from riskframe.runtime import releases_intermediates
from riskframe.sources.raw import RawTables
from riskframe.sources.tables import TableFolder, TableBuilder


def infer_column_roles(features: DataFrame) -> dict[str, str]:
    """Map each feature to its role: 'binary', 'unit' (values in [0, 1]), 'categorical' or 'continuous'."""

    def infer_role(name: str, data_type: str) -> str:
        if name.startswith(presets.FLAG_PREFIXES) or name.endswith(
            presets.FLAG_SUFFIXES
        ):
            return "binary"
        if name in presets.UNIT_RANGE_COLUMNS:
            return "unit"
        return "categorical" if data_type == "string" else "continuous"

    return {
        name: infer_role(name, data_type)
        for name, data_type in features.dtypes
        if name not in (KEY, LABEL)
    }


def get_columns_by_role(features: DataFrame, *roles: str) -> list[str]:
    """Return the names of the feature columns whose role is in ``roles``."""
    return [
        name for name, role in infer_column_roles(features).items() if role in roles
    ]


def gaps_by_role(features: DataFrame) -> DataFrame:
    """Report missing values per feature and cardinality per categorical feature, ranked within each role."""
    numeric_report = profiling.missing_report(
        features, get_columns_by_role(features, "binary", "unit", "continuous")
    )
    categorical_report = profiling.cardinality_report(
        features, get_columns_by_role(features, "categorical")
    )
    role_expr = map_lookup("variable", infer_column_roles(features))
    rank_expr = position(
        "missing_count DESC, distinct_values_count DESC, variable", ["role"]
    )
    return (
        numeric_report.unionByName(categorical_report, allowMissingColumns=True)
        .selectExpr("variable", f"{role_expr} AS role", "* EXCEPT (variable)")
        .selectExpr("*", f"{rank_expr} AS rank_in_role")
    )


def _check_flag_columns(features: DataFrame) -> DataFrame:
    report = validation.check_binary(features, get_columns_by_role(features, "binary"))
    return assign(report, min_value="int(min_value)", max_value="int(max_value)")


def quality_checks(features: DataFrame) -> dict[str, TableBuilder]:
    """Return builders for the table shape report and the three validation checks, keyed by output table name."""
    return {
        "feature_table_shape": lambda: profiling.table_shapes(
            {FEATURE_TABLE: features}
        ),
        "check_binary_flags": lambda: _check_flag_columns(features),
        "check_unit_range": lambda: validation.check_range(
            features, presets.UNIT_RANGE_COLUMNS
        ),
        "check_duplicate_keys": lambda: validation.check_unique(features, KEY),
    }


@releases_intermediates
def feature_quality_report(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Write all checks and summaries for the saved feature table, and return missing values by column role."""
    output = TableFolder(spark, destination)
    features = get_or_build_feature_table(RawTables(spark, source), output)
    continuous_columns = get_columns_by_role(features, "continuous")
    categorical_columns = presets.DEFAULT_RATE_CATEGORIES
    reports = {
        "describe_continuous": lambda: profiling.describe_numeric(
            features, continuous_columns
        ),
        "gaps_by_role": lambda: gaps_by_role(features),
        "label_counts": lambda: profiling.value_counts(features, [LABEL]),
        "category_default_rate": lambda: default_rates.rate_by_level(
            features, categorical_columns, LABEL
        ),
    }
    return output.write_all(reports | quality_checks(features))["gaps_by_role"]


def describe_continuous(spark: SparkSession, source: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact median of each continuous feature."""
    features = feature_table(RawTables(spark, source))
    return profiling.describe_numeric(
        features, get_columns_by_role(features, "continuous")
    )


def check_binary_flags(spark: SparkSession, source: str) -> DataFrame:
    """Report which flag columns in the feature table are binary (0/1) and which are constant or invalid."""
    return _check_flag_columns(feature_table(RawTables(spark, source)))


def check_unit_range(spark: SparkSession, source: str) -> DataFrame:
    """Check that the normalized scores lie in [0, 1], both on complete rows and per column."""
    return validation.check_range(
        RawTables(spark, source).applications, presets.UNIT_RANGE_COLUMNS
    )


def check_duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Count duplicate business keys in each input table."""
    raw = RawTables(spark, source)
    tables_to_check = (
        ("application_train", raw.applications, KEY),
        ("application_feed", raw.feed, KEY),
        ("bureau", raw.bureau, "sk_id_bureau"),
        ("previous_application", raw.previous, "sk_id_prev"),
    )
    return union_all(
        validation.check_unique(df, key).selectExpr(
            f"{literal(table_name)} AS table_name", "*"
        )
        for table_name, df, key in tables_to_check
    )


def history_feature_signal(spark: SparkSession, source: str) -> DataFrame:
    """For each sparse history feature, count applicants with a positive value and compare default rates with the rest."""
    features = feature_table(RawTables(spark, source))
    history_columns = [
        name for name in features.columns if name.startswith(presets.HISTORY_PREFIXES)
    ]
    positive_conditions = {name: f"{ident(name)} > 0" for name in history_columns}
    return default_rates.rate_by_condition(
        features, positive_conditions, LABEL
    ).selectExpr(
        "variable AS feature",
        "rows_with AS applicants_with",
        f"{percent('rows_with', 'rows_with + rows_without')} AS share_with_pct",
        "rate_with_pct AS default_rate_with_pct",
        "rate_without_pct AS default_rate_without_pct",
    )
