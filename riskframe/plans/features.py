"""Build the feature table from raw applications, bureau credits and previous applications."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StringType

from riskframe import presets
from riskframe.functions.sqltext import ident
from riskframe.operators import cleaning, history
from riskframe.operators.history import count_where, max_or_zero, roll_up, sum_or_zero
from riskframe.operators.reshaping import latest_per_key
from riskframe.presets import FEED_KEY, KEY, LABEL
from riskframe.runtime import broadcast_if_small
from riskframe.sources.csv_files import export_csv, read_keyed_csv
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.raw import RawTables
from riskframe.sources.tables import TableFolder, materialize

FEATURE_TABLE = "features"

BUREAU_AGGREGATIONS = {
    **{
        name: count_where(credit_active=status)
        for name, status in presets.BUREAU_STATUS_COUNTS.items()
    },
    "bur_sum_max_overdue": sum_or_zero("amt_credit_max_overdue"),
    "bur_max_single_overdue": max_or_zero("amt_credit_max_overdue"),
    "bur_sum_debt": sum_or_zero("amt_credit_sum_debt"),
}
PREVIOUS_AGGREGATIONS = {
    f"prev_cnt_{type_key}_{status_key}": count_where(
        name_contract_type=contract_type, name_contract_status=status
    )
    for type_key, contract_type in presets.CONTRACT_TYPES.items()
    for status_key, status in presets.CONTRACT_STATUSES.items()
}

# Cleaned and derived columns, which the compact view keeps as top-level columns.
_DISPLAY_COLUMNS = (
    *(name.replace("days", "years") for name in presets.DAY_COUNT_COLUMNS),
    *presets.OWNERSHIP_FLAGS,
    "bur_has_history",
    "prev_has_history",
    *BUREAU_AGGREGATIONS,
    *PREVIOUS_AGGREGATIONS,
    "amt_req_credit_bureau_flag_na",
    "amt_req_credit_bureau_mon",
    "amt_req_credit_bureau_year",
    "occupation_type",
    "own_car_age",
)


def build_history_rollups(
    bureau: DataFrame, previous: DataFrame
) -> dict[str, DataFrame]:
    """Aggregate both history tables per applicant, and return them keyed by their has-history flag name."""
    return {
        "bur_has_history": roll_up(bureau, KEY, BUREAU_AGGREGATIONS),
        "prev_has_history": roll_up(previous, KEY, PREVIOUS_AGGREGATIONS),
    }


def _clean_fields(applications: DataFrame) -> DataFrame:
    """Apply the cleaning rules shared by training rows, feed messages and streams.

    Housing columns are dropped because most applicants leave them blank. Day offsets are converted to
    years. Missing enquiry counts are filled with 0 and flagged, since their missingness is informative.
    """
    return (
        cleaning.drop_columns(applications, suffixes=presets.HOUSING_SUFFIXES)
        .transform(cleaning.sentinel_to_null, presets.SENTINELS)
        .transform(cleaning.days_to_years, presets.DAY_COUNT_COLUMNS)
        .transform(cleaning.flags_to_int, presets.OWNERSHIP_FLAGS)
        .transform(
            cleaning.flag_and_fill,
            probe="amt_req_credit_bureau_year",
            columns=presets.ENQUIRY_COUNT_COLUMNS,
            flag="amt_req_credit_bureau_flag_na",
        )
        .transform(
            cleaning.fill_missing, {"occupation_type": presets.MISSING_OCCUPATION}
        )
        .transform(cleaning.mask_when, "own_car_age", "flag_own_car = 0")
    )


def clean_applications(
    applications: DataFrame, rollups: Mapping[str, DataFrame]
) -> DataFrame:
    """Clean the applications and join the credit history rollups. Expects one row per application."""
    return history.attach_history(_clean_fields(applications), rollups, KEY)


def clean_messages(messages: DataFrame, rollups: Mapping[str, DataFrame]) -> DataFrame:
    """Clean the feed messages and join the credit history rollups. Allows multiple messages per application."""
    return history.attach_history_to_events(
        _clean_fields(messages), rollups, KEY, FEED_KEY
    )


def feature_table(raw: RawTables) -> DataFrame:
    """Return the feature table as a lazy plan; Spark prunes the history joins if their columns are unused."""
    applications, bureau, previous = raw.loan_tables
    return clean_applications(applications, build_history_rollups(bureau, previous))


def write_feature_table(
    applications: DataFrame,
    bureau: DataFrame,
    previous: DataFrame,
    destination: TableFolder,
) -> DataFrame:
    """Build the feature table from the three raw tables and write it, overwriting any existing table."""
    features = clean_applications(
        cleaning.nan_to_null(applications), build_history_rollups(bureau, previous)
    )
    return destination.write(FEATURE_TABLE, features)


def compact_view(
    features: DataFrame, first: Sequence[str] = (KEY, LABEL), last: Sequence[str] = ()
) -> DataFrame:
    """Return a narrower, more readable view of the wide feature table.

    Pass-through columns are sorted by name and packed into the array columns
    ``other_numbers`` and ``other_texts``.
    """
    display_columns = [*first, *_DISPLAY_COLUMNS, *last]
    numeric_columns, string_columns = (
        [
            ident(name)
            for name in sorted(
                set(cleaning.columns_of_type(features, data_type))
                - set(display_columns)
            )
        ]
        for data_type in (NumericType, StringType)
    )
    return features.selectExpr(
        *display_columns,
        f"array({', '.join(f'double({name})' for name in numeric_columns)}) AS other_numbers",
        f"array({', '.join(string_columns)}) AS other_texts",
    )


def _open_feature_updates(output: TableFolder) -> KeyedTable:
    """Open the table of feed upserts. It is nested in the feature table's directory, so a rebuild deletes it."""
    return KeyedTable(
        output.spark,
        f"{output.path(FEATURE_TABLE)}/_amendments",
        KEY,
        presets.FEED_RECENCY_COLUMNS,
    )


def read_feature_table(output: TableFolder) -> DataFrame:
    """Read the stored feature table with all merged updates applied."""
    base_features = output.read(FEATURE_TABLE)
    updates_table = _open_feature_updates(output)
    if not updates_table.exists():
        return base_features
    updates = cleaning.select_columns(updates_table.read(), base_features.columns)
    return updates.unionByName(
        base_features.join(updates.select(KEY), KEY, "left_anti")
    )


def get_or_build_feature_table(raw: RawTables, output: TableFolder) -> DataFrame:
    """Return the stored feature table, building it first if it does not exist."""
    return (
        read_feature_table(output)
        if output.has(FEATURE_TABLE)
        else output.write(FEATURE_TABLE, feature_table(raw))
    )


def merge_messages(
    output: TableFolder, feed: DataFrame, rollups: Mapping[str, DataFrame]
) -> DataFrame:
    """Upsert each application's latest message into the stored feature table, and return that table.

    A row is written only if its message is newer than any already merged. Existing labels are preserved.
    ``feed_id`` and ``merge_action`` record the result for each row; a stale message leaves it as 'kept'.
    """
    existing = read_feature_table(output)
    updates_table = _open_feature_updates(output)
    version_expr = f"struct({', '.join(presets.FEED_RECENCY_COLUMNS)})"
    merged_versions = (
        updates_table.read() if updates_table.exists() else feed.limit(0)
    ).selectExpr(KEY, f"{version_expr} AS _merged")
    messages = materialize(
        latest_per_key(feed, KEY, presets.FEED_RECENCY_COLUMNS)
        .join(merged_versions, KEY, "left")
        .filter(f"_merged IS NULL OR {version_expr} >= _merged")
    )
    keys = broadcast_if_small(messages.select(KEY))
    matched = materialize(
        existing.join(keys, KEY, "left_semi").selectExpr(
            KEY, LABEL, "'updated' AS merge_action"
        )
    )
    labelled = cleaning.fill_missing(
        messages.join(matched, KEY, "left"), {"merge_action": "inserted"}
    )
    updates = clean_applications(
        labelled.filter(f"NOT {version_expr} <=> _merged"),
        history.filter_rollups_by_keys(keys, rollups, KEY),
    )
    updates_table.upsert(
        cleaning.select_columns(
            updates, [*existing.columns, *presets.FEED_RECENCY_COLUMNS]
        )
    )
    actions = labelled.select(KEY, FEED_KEY, "merge_action")
    return cleaning.fill_missing(
        read_feature_table(output).join(actions, KEY, "left"), {"merge_action": "kept"}
    )


def bureau_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate bureau credits per applicant: counts by status, overdue amounts and outstanding debt."""
    return roll_up(RawTables(spark, source).bureau, KEY, BUREAU_AGGREGATIONS)


def previous_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Count each applicant's previous applications by contract type and status."""
    return roll_up(RawTables(spark, source).previous, KEY, PREVIOUS_AGGREGATIONS)


def build_feature_table(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Write the flat feature table, one row per application, and return its compact view."""
    raw = RawTables(spark, source)
    output = TableFolder(spark, destination)
    return compact_view(write_feature_table(*raw.loan_tables, output))


def export_feature_csv(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Export the feature table as CSV for the next stage, then read it back and return its compact view."""
    output = TableFolder(spark, destination)
    features = get_or_build_feature_table(RawTables(spark, source), output)
    folder = output.subfolder("features_csv")
    export_csv(features, folder, KEY)
    return compact_view(read_keyed_csv(spark, folder, features.schema))


def merge_feed_into_features(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Upsert new and updated applications into the stored feature table, without rebuilding it.

    The table is built first if it does not exist. It stays readable during the merge, even if interrupted.
    """
    raw = RawTables(spark, source)
    output = TableFolder(spark, destination)
    get_or_build_feature_table(raw, output)
    merged = merge_messages(
        output, raw.feed, build_history_rollups(raw.bureau, raw.previous)
    )
    return compact_view(merged, last=(FEED_KEY, "merge_action"))
