"""DuckDB SQL for the history rollups and the feature table."""

from riskframe import presets
from riskframe.plans.shared_sql import expand_template, nan_to_null
from riskframe.sources.schemas import APPLICATION_FIELDS

_STATUS_CONDITIONS = {
    name: f"credit_active = '{status}'"
    for name, status in presets.BUREAU_STATUS_COUNTS.items()
}
_CONTRACT_CONDITIONS = {
    f"prev_cnt_{type_key}_{status_key}": f"name_contract_type = '{contract_type}' AND name_contract_status = '{status}'"
    for type_key, contract_type in presets.CONTRACT_TYPES.items()
    for status_key, status in presets.CONTRACT_STATUSES.items()
}
_HISTORY_COLUMNS = (
    *_STATUS_CONDITIONS,
    "bur_sum_max_overdue",
    "bur_max_single_overdue",
    "bur_sum_debt",
    *_CONTRACT_CONDITIONS,
)
_DISPLAY_NUMERIC_COLUMNS = (
    "amt_req_credit_bureau_mon",
    "amt_req_credit_bureau_year",
    "own_car_age",
)
_OTHER_NUMERIC_COLUMNS = sorted(
    {*APPLICATION_FIELDS["int"], *APPLICATION_FIELDS["double"]}
    - {*_DISPLAY_NUMERIC_COLUMNS}
)
_OTHER_STRING_COLUMNS = sorted({*APPLICATION_FIELDS["string"]} - {"occupation_type"})


def _conditional_counts_sql(conditions: dict[str, str]) -> str:
    return ", ".join(
        f"count(*) FILTER ({condition}) AS {name}"
        for name, condition in conditions.items()
    )


BUREAU_ROLLUP = f"""
SELECT sk_id_curr, {_conditional_counts_sql(_STATUS_CONDITIONS)},
    coalesce(sum({nan_to_null("amt_credit_max_overdue")}), 0) AS bur_sum_max_overdue,
    coalesce(max({nan_to_null("amt_credit_max_overdue")}), 0) AS bur_max_single_overdue,
    coalesce(sum({nan_to_null("amt_credit_sum_debt")}), 0) AS bur_sum_debt
FROM bureau GROUP BY sk_id_curr
"""

PREVIOUS_ROLLUP = f"""
SELECT sk_id_curr, {_conditional_counts_sql(_CONTRACT_CONDITIONS)} FROM previous_application GROUP BY sk_id_curr
"""


def flat_features_sql(table: str, id_columns: str) -> str:
    """Build a query that selects ``id_columns`` followed by the flat features of an application table."""
    double_columns = [
        name
        for name in APPLICATION_FIELDS["double"]
        if not name.startswith(("amt_req", "own_car"))
    ]
    day_count_suffixes = ("id_publish", "birth", "registration", "last_phone_change")
    return f"""
    SELECT {id_columns}, {expand_template("@", [*_OTHER_STRING_COLUMNS, *APPLICATION_FIELDS["int"]])},
        {expand_template(nan_to_null("@") + " AS @", double_columns)},
        {expand_template("round(days_@ / -365e0, 1) + 0e0 AS years_@", day_count_suffixes)},
        round(nullif(days_employed, 365243) / -365e0, 1) + 0e0 AS years_employed,
        {expand_template("@::INT AS @", presets.OWNERSHIP_FLAGS)},
        (b.sk_id_curr IS NOT NULL)::INT AS bur_has_history,
        (p.sk_id_curr IS NOT NULL)::INT AS prev_has_history,
        {expand_template("coalesce(@, 0) AS @", _HISTORY_COLUMNS)},
        ({nan_to_null("a.amt_req_credit_bureau_year")} IS NULL)::INT AS amt_req_credit_bureau_flag_na,
        {expand_template(f"coalesce({nan_to_null('@')}, 0) AS @", presets.ENQUIRY_COUNT_COLUMNS)},
        coalesce(occupation_type, 'Not Provided') AS occupation_type,
        CASE WHEN a.flag_own_car IS NOT FALSE THEN {nan_to_null("own_car_age")} END AS own_car_age
    FROM {table} a
    LEFT JOIN ({BUREAU_ROLLUP}) b USING (sk_id_curr)
    LEFT JOIN ({PREVIOUS_ROLLUP}) p USING (sk_id_curr)
    """


def compact_view_sql(
    features_query: str, first: str = "sk_id_curr, target", last: str = ""
) -> str:
    """Build a query for the compact view of the flat features returned by ``features_query``."""
    return f"""
    SELECT {first}, years_id_publish, years_birth, years_registration, years_last_phone_change,
        years_employed, flag_own_car, flag_own_realty, bur_has_history, prev_has_history,
        {expand_template("@", _HISTORY_COLUMNS)}, amt_req_credit_bureau_flag_na, amt_req_credit_bureau_mon,
        amt_req_credit_bureau_year, occupation_type, own_car_age, {last}
        [{expand_template("@::DOUBLE", _OTHER_NUMERIC_COLUMNS)}] AS other_numbers, [{expand_template("@", _OTHER_STRING_COLUMNS)}] AS other_texts
    FROM ({features_query})
    """


FLAT_FEATURES = flat_features_sql("application_train", "sk_id_curr, target")
FLAT_FEED_FEATURES = flat_features_sql("application_feed", "feed_id, sk_id_curr")

FEATURE_TABLE = compact_view_sql(FLAT_FEATURES)

_EMPTY_AS_NULL = expand_template("nullif(@, '') AS @", APPLICATION_FIELDS["string"])
FEATURE_TABLE_FROM_CSV = compact_view_sql(
    f"SELECT * REPLACE ({_EMPTY_AS_NULL}) FROM ({FLAT_FEATURES})"
)

LATEST_MESSAGES = """
SELECT * FROM application_feed
QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY submitted_at DESC NULLS LAST, feed_id DESC) = 1
"""

MERGED_FEATURES = compact_view_sql(
    f"""
    SELECT m.*, t.target, if(t.sk_id_curr IS NULL, 'inserted', 'updated') AS merge_action
    FROM ({flat_features_sql(f"({LATEST_MESSAGES})", "feed_id, sk_id_curr")}) m
    LEFT JOIN application_train t USING (sk_id_curr)
    UNION ALL BY NAME
    SELECT *, 'kept' AS merge_action FROM ({FLAT_FEATURES}) ANTI JOIN application_feed USING (sk_id_curr)
    """,
    last="feed_id, merge_action,",
)
