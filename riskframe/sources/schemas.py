"""Explicit schemas for the streaming sources. A stream cannot infer one from files that have not arrived.

Only the columns that the jobs use are declared, so the others are never read.
"""

from riskframe import presets

# Application columns by data type, excluding ids, the label and housing fields.
APPLICATION_FIELDS = {
    "bigint": presets.DAY_COUNT_COLUMNS,
    "string": (*presets.TEXT_FEATURES, "name_type_suite", "weekday_appr_process_start"),
    "boolean": presets.OWNERSHIP_FLAGS,
    "int": (
        *(
            f"flag_{channel}"
            for channel in (
                "mobil",
                "emp_phone",
                "work_phone",
                "cont_mobile",
                "phone",
                "email",
            )
        ),
        *(f"flag_document_{number}" for number in range(2, 22)),
        *(
            f"{address}_{area}_not_{other_address}_{area}"
            for area in ("region", "city")
            for address, other_address in (
                ("reg", "live"),
                ("reg", "work"),
                ("live", "work"),
            )
        ),
        "hour_appr_process_start",
        "region_rating_client",
        "region_rating_client_w_city",
    ),
    "double": (
        *presets.UNIT_RANGE_COLUMNS,
        *presets.ENQUIRY_COUNT_COLUMNS,
        *(
            f"amt_{amount_type}"
            for amount_type in ("income_total", "credit", "annuity", "goods_price")
        ),
        *(
            f"{count_type}_{days}_cnt_social_circle"
            for days in (30, 60)
            for count_type in ("obs", "def")
        ),
        "cnt_children",
        "cnt_fam_members",
        "own_car_age",
    ),
}

STREAM_SCHEMAS = {
    "application_feed": (
        "feed_id bigint, submitted_at timestamp_ntz, sk_id_curr bigint, "
        + ", ".join(
            f"{name} {data_type}"
            for data_type, names in APPLICATION_FIELDS.items()
            for name in names
        )
    ),
    "bureau": (
        "sk_id_curr bigint, credit_active string, amt_credit_max_overdue double, amt_credit_sum_debt double"
    ),
    "prior_scores": "sk_id_curr bigint, champion_pd double",
}
