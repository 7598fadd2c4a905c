"""Lender-specific column names and business constants, kept separate from the generic operators."""

KEY = "sk_id_curr"
LABEL = "target"
SEED = 12

# Ordering columns that determine the latest feed message for an application.
FEED_KEY = "feed_id"
FEED_RECENCY_COLUMNS = ("submitted_at", FEED_KEY)

# Raw application columns.
DAY_COUNT_PREFIX = "days"
DAY_COUNT_COLUMNS = (
    "days_id_publish",
    "days_birth",
    "days_registration",
    "days_last_phone_change",
    "days_employed",
)
SENTINELS = {"days_employed": 365243}
HOUSING_SUFFIXES = ("_avg", "_medi", "_mode")
HOUSING_COMPLETENESS_SUFFIX = "_mode"
OWNERSHIP_FLAGS = ("flag_own_car", "flag_own_realty")
ENQUIRY_COUNT_COLUMNS = tuple(
    f"amt_req_credit_bureau_{period}"
    for period in ("hour", "day", "week", "mon", "qrt", "year")
)
EXTERNAL_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")
UNIT_RANGE_COLUMNS = (*EXTERNAL_SCORES, "region_population_relative")
FLAG_PREFIXES = ("flag_", "reg_", "live_")
FLAG_SUFFIXES = ("_has_history", "_flag_na")
UNKNOWN_GENDER = "XNA"
MISSING_OCCUPATION = "Not Provided"

# Credit history categories, keyed by the name used in their count columns.
BUREAU_STATUS_COUNTS = {
    "bur_cnt_closed": "Closed",
    "bur_cnt_active": "Active",
    "bur_cnt_sold": "Sold",
    "bur_bad_debt_count": "Bad debt",
}
CONTRACT_TYPES = {
    "cash": "Cash loans",
    "revolving": "Revolving loans",
    "consumer": "Consumer loans",
    "xna": "XNA",
}
CONTRACT_STATUSES = {
    "approved": "Approved",
    "refused": "Refused",
    "canceled": "Canceled",
    "unused": "Unused offer",
}
HISTORY_PREFIXES = ("bur_", "prev_")

# The 36 model features.
NUMERIC_FEATURES = (
    *EXTERNAL_SCORES,
    "years_employed",
    "own_car_age",
    "years_birth",
    "years_registration",
    "years_id_publish",
    "years_last_phone_change",
    "region_population_relative",
    "amt_credit",
    "amt_annuity",
    "hour_appr_process_start",
    "region_rating_client_w_city",
    "bur_cnt_active",
    "prev_cnt_consumer_approved",
    "prev_cnt_revolving_refused",
    "prev_cnt_revolving_canceled",
    "prev_cnt_cash_refused",
)
TEXT_FEATURES = (
    "occupation_type",
    "organization_type",
    "name_income_type",
    "name_family_status",
    "name_housing_type",
    "name_contract_type",
    "name_education_type",
    "code_gender",
)
FLAG_FEATURES = (
    "reg_city_not_work_city",
    "reg_city_not_live_city",
    "flag_document_3",
    "flag_document_6",
    "flag_work_phone",
    "flag_phone",
    "flag_own_car",
    "bur_has_history",
    "prev_has_history",
)
CATEGORICAL_FEATURES = TEXT_FEATURES + FLAG_FEATURES
MODEL_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# Features that analysts identified as redundant with a stronger predictor.
REDUNDANT_FEATURES = (
    "amt_goods_price",
    "amt_req_credit_bureau_flag_na",
    "flag_emp_phone",
    "region_rating_client",
    "live_city_not_work_city",
)

# Categories with too few rows to estimate a default rate.
RARE_INCOME_TYPES = ("Unemployed", "Maternity leave", "Student", "Businessman")
RARE_ORGANIZATION_TYPES = (
    "Industry: type 2",
    "Industry: type 6",
    "Industry: type 10",
    "Industry: type 12",
    "Industry: type 13",
    "Trade: type 1",
    "Trade: type 4",
    "Trade: type 5",
    "Transport: type 1",
    "Religion",
    "Cleaning",
    "Legal Services",
    "Mobile",
    "Culture",
    "Realtor",
    "Advertising",
)

# Replace placeholder values with the mode and group rare categories as "Other".
RECODINGS = {
    "code_gender": {UNKNOWN_GENDER: "F"},
    "name_family_status": {"Unknown": "Married"},
    "name_income_type": dict.fromkeys(RARE_INCOME_TYPES, "Other"),
    "organization_type": dict.fromkeys(RARE_ORGANIZATION_TYPES, "Other"),
}

# Nulls in these columns are incidental. Nulls in other features are predictive of risk and are preserved.
MEDIAN_IMPUTED_COLUMNS = ("years_last_phone_change", "amt_annuity")

# One quarter of the negative-to-positive class ratio at the typical default rate of 8%.
DEFAULT_CLASS_WEIGHT = 2.875

# Maps each model name to its score column in prior_scores.
STORED_MODELS = {"champion": "champion_pd", "challenger": "challenger_pd"}

# Columns used in the standard reports.
DEFAULT_RATE_CATEGORIES = (
    "name_contract_type",
    "code_gender",
    "name_education_type",
    "name_type_suite",
    "name_housing_type",
    "name_family_status",
    "name_income_type",
)
EDUCATION_ORDER = (
    "Lower secondary",
    "Secondary",
    "Some college",
    "Higher education",
    "Academic degree",
)
TIER_MEAN_COLUMNS = (
    "years_birth",
    "years_employed",
    "own_car_age",
    "amt_credit",
    "bur_cnt_active",
    "prev_cnt_consumer_approved",
    "prev_cnt_cash_refused",
)
TIER_MODE_COLUMNS = (
    "code_gender",
    "name_education_type",
    "name_family_status",
    "organization_type",
    "occupation_type",
)
TIER_BOX_COLUMNS = (
    "years_birth",
    "years_employed",
    "amt_credit",
    "bur_cnt_active",
    "prev_cnt_cash_refused",
)
