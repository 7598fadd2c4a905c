"""DuckDB SQL queries for the feature table's data quality checks."""

from riskframe import presets
from riskframe.plans.features_sql import FLAT_FEATURES
from riskframe.plans.shared_sql import (
    unpivot_sql,
    expand_template,
    half_even_ratio,
    round_two_places,
)

UNPIVOTED_FEATURES = f"""(
    SELECT *, CASE WHEN regexp_matches(variable, '^(flag|reg|live)_|_has_history$|_flag_na$') THEN 'binary'
        WHEN regexp_matches(variable, '^ext_source_|^region_population_relative$') THEN 'unit'
        WHEN data_type = 'string' THEN 'categorical' ELSE 'continuous' END AS role
    FROM {unpivot_sql(FLAT_FEATURES, "sk_id_curr", "target")}
)"""

MISSING_VALUES_BY_ROLE = f"""
SELECT *, row_number() OVER (
    PARTITION BY role ORDER BY missing_count DESC, distinct_values_count DESC, variable)::INT AS rank_in_role
FROM (
    SELECT variable, role, count(*) - count(text) AS missing_count,
        {half_even_ratio("100 * missing_count", "count(*)", 2)} AS missing_percentage,
        CASE WHEN role = 'categorical' THEN count(DISTINCT text) END AS distinct_values_count
    FROM {UNPIVOTED_FEATURES} GROUP BY variable, role
)
"""

CONTINUOUS_SUMMARY = f"""
SELECT variable, count(number) AS value_count, {round_two_places("avg(number)")} AS mean_value,
    {round_two_places("stddev_samp(number)")} AS std_value, {round_two_places("min(number)")} AS min_value,
    {round_two_places("median(number)")} AS median_value, {round_two_places("max(number)")} AS max_value
FROM {UNPIVOTED_FEATURES} WHERE role = 'continuous' GROUP BY variable
"""

BINARY_FLAG_CHECK = f"""
SELECT *, bool_and(passed) OVER () AS all_passed FROM (
    SELECT variable, count(*) - count(number) AS null_count, count(DISTINCT number) AS distinct_count,
        min(number)::INT AS min_value, max(number)::INT AS max_value,
        list_sort(list_distinct(list(number))) = [0, 1] AS passed
    FROM {UNPIVOTED_FEATURES} WHERE role = 'binary' GROUP BY variable
)
"""

_UNPIVOTED_UNIT_COLUMNS = unpivot_sql(
    f"SELECT sk_id_curr, {expand_template('@', presets.UNIT_RANGE_COLUMNS)} FROM application_train",
    "sk_id_curr",
)
UNIT_RANGE_CHECK = f"""
SELECT *, bool_and(passed) OVER () AS all_passed FROM (
    SELECT variable, count(*) FILTER (complete) AS complete_rows,
        count(*) FILTER (complete AND violates) AS violations_complete, count(number) AS value_count,
        count(*) FILTER (violates) AS violations_all, violations_complete = 0 AS passed
    FROM (
        SELECT *, number < 0 OR number > 1 AS violates,
            count(number) OVER (PARTITION BY sk_id_curr) = 4 AS complete
        FROM {_UNPIVOTED_UNIT_COLUMNS}
    ) GROUP BY variable
)
"""

DUPLICATE_KEY_CHECK = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS row_count,
        count(DISTINCT {key}) AS distinct_keys, count(DISTINCT {key}) FILTER (n > 1) AS repeated_keys,
        repeated_keys > 0 AS has_duplicates
    FROM (SELECT {key}, count(*) OVER (PARTITION BY {key}) AS n FROM {table})
    """
    for table, key in {
        "application_train": "sk_id_curr",
        "application_feed": "sk_id_curr",
        "bureau": "sk_id_bureau",
        "previous_application": "sk_id_prev",
    }.items()
)

HISTORY_FEATURE_SIGNAL = f"""
SELECT variable AS feature, count(*) FILTER (number > 0) AS applicants_with,
    100 * applicants_with / count(*) AS share_with_pct,
    100 * avg(target) FILTER (number > 0) AS default_rate_with_pct,
    100 * avg(target) FILTER (number <= 0) AS default_rate_without_pct
FROM {UNPIVOTED_FEATURES} WHERE regexp_matches(variable, '^(bur|prev)_') GROUP BY variable
"""
