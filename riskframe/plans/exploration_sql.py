"""DuckDB SQL for the exploratory reports on the raw tables."""

from riskframe import presets
from riskframe.plans.shared_sql import unpivot_sql, expand_template, half_up_percent


def profile_sql(query: str) -> str:
    """Build a query that profiles each column returned by ``query``."""
    return f"""
    SELECT variable AS column_name, data_type, count(DISTINCT text) AS distinct_count,
        min(number) AS min_value, max(number) AS max_value,
        count(*) - count(text) AS null_count, count(*) AS total_rows,
        {half_up_percent("null_count", "total_rows")} AS pct_missing
    FROM {unpivot_sql(query)} GROUP BY variable, data_type
    """


def _unpivot_with_label_sql(columns: str) -> str:
    return unpivot_sql(f"SELECT target, {columns} FROM application_train", "target")


def _history_default_rates_sql(table: str, columns: str) -> str:
    join_query = f"SELECT target, {columns} FROM {table} h JOIN application_train USING (sk_id_curr)"
    return f"""
    SELECT variable, text AS level, count(*) AS row_count,
        {half_up_percent("count(*)", "sum(count(*)) OVER (PARTITION BY variable)")} AS pct_total,
        count(*) - count(text) AS null_count, {half_up_percent("sum(target)", "count(*)")} AS pct_default
    FROM {unpivot_sql(join_query, "target")} GROUP BY variable, text
    """


APPLICATION_PROFILE = profile_sql("FROM application_train")
BUREAU_PROFILE = profile_sql("FROM bureau")
PREVIOUS_APPLICATION_PROFILE = profile_sql("FROM previous_application")
DAY_COUNT_PROFILE = profile_sql("SELECT COLUMNS('^days') FROM application_train")

_TABLE_SCHEMAS = expand_template(
    "SELECT '@' AS table_name, *, row_number() OVER ()::INT AS position FROM (DESCRIBE @)",
    ("application_train", "bureau", "previous_application"),
    " UNION ALL ",
)
COLUMN_CATALOG = f"""
SELECT table_name, column_name, position,
    replace(replace(lower(column_type), 'varchar', 'string'), 'integer', 'int') AS data_type,
    column_name LIKE 'days%' AS is_day_count,
    (SELECT description FROM columns_info i
     WHERE lower(trim(i.table_name, ' ')) = c.table_name AND lower(trim(i.column_name, ' ')) = c.column_name
     ORDER BY entry_id LIMIT 1) AS description
FROM ({_TABLE_SCHEMAS}) c
"""

HISTORY_KEY_SAMPLE = """
SELECT * FROM (
    SELECT 'bureau' AS table_name, sk_id_curr, sk_id_bureau AS record_id, credit_active AS status FROM bureau
    UNION ALL
    SELECT 'previous_application', sk_id_curr, sk_id_prev, name_contract_status FROM previous_application
) WHERE sk_id_curr % 1000 = 0
"""

UNKNOWN_GENDER_ROWS = """
SELECT sk_id_curr, code_gender, target FROM application_train WHERE code_gender = 'XNA'
"""

TARGET_DISTRIBUTION = f"""
SELECT target, ['non-default', 'default'][target + 1] AS response_variable,
    {half_up_percent("count(target)", "sum(count(*)) OVER ()")} AS pct_total,
    {half_up_percent("count(*) - count(target)", "sum(count(*)) OVER ()")} AS pct_null,
    count(*) - count(target) AS count_null
FROM application_train GROUP BY target
"""

CATEGORY_VALUE_COUNTS = f"""
SELECT variable, text AS level, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY variable) AS proportion,
    row_number() OVER (PARTITION BY variable ORDER BY count(*) DESC, text)::INT AS position
FROM {unpivot_sql("SELECT name_type_suite, name_education_type, target FROM application_train")}
WHERE text IS NOT NULL GROUP BY variable, text
"""

CATEGORY_DEFAULT_RATE = f"""
SELECT *, row_number() OVER (PARTITION BY variable ORDER BY default_rate_pct DESC, level)::INT AS position
FROM (
    SELECT variable, coalesce(text, 'Other_NULL') AS level, count(*) AS row_count,
        100 * sum(target) / count(*) AS default_rate_pct,
        100 * count(*) / (SELECT count(*) FROM application_train) AS share_pct
    FROM {_unpivot_with_label_sql(expand_template("@", presets.DEFAULT_RATE_CATEGORIES))} GROUP BY 1, 2
)
"""

GROUP_DEFAULT_RATE = f"""
SELECT variable, text AS level, 100 * avg(target) AS default_rate_pct
FROM {_unpivot_with_label_sql("code_gender, name_education_type")} WHERE text IS NOT NULL GROUP BY 1, 2
"""

BUREAU_STATUS_DEFAULT_RATE = f"""
SELECT level AS credit_active, * EXCLUDE (variable, level) FROM ({_history_default_rates_sql("bureau", "credit_active")})
"""

PREVIOUS_CONTRACT_DEFAULT_RATE = _history_default_rates_sql(
    "previous_application", "h.name_contract_status, h.name_contract_type"
)

MISSINGNESS_DEFAULT_RATE = f"""
SELECT variable, count(*) FILTER (gap) AS missing_count, count(*) FILTER (NOT gap) AS present_count,
    100 * avg(target) FILTER (gap) AS default_rate_missing_pct,
    100 * avg(target) FILTER (NOT gap) AS default_rate_present_pct
FROM (
    SELECT *, text IS NULL OR (variable = 'days_employed' AND text = '365243') AS gap
    FROM {_unpivot_with_label_sql("* EXCLUDE (sk_id_curr, target)")}
) GROUP BY variable
"""

HOUSING_COMPLETENESS = f"""
SELECT sk_id_curr, count(text)::INT AS fields_present, round(100 * count(text) / 19, 1) AS housing_info_pct
FROM {unpivot_sql("SELECT sk_id_curr, COLUMNS('_mode$') FROM application_train", "sk_id_curr")} GROUP BY sk_id_curr
"""

HOUSING_DEFAULT_RATE = f"""
SELECT fields_present, housing_info_pct, count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER () AS share_pct, 100 * avg(target) AS default_rate_pct
FROM ({HOUSING_COMPLETENESS}) JOIN application_train USING (sk_id_curr) GROUP BY 1, 2
"""
