"""DuckDB SQL for the expected output of the streaming jobs once all input has been processed."""

from riskframe import presets
from riskframe.plans.features_sql import FLAT_FEED_FEATURES, compact_view_sql
from riskframe.plans.shared_sql import expand_template, nan_to_null, tier_columns_sql

FEATURE_LOG = compact_view_sql(FLAT_FEED_FEATURES, first="feed_id, sk_id_curr")

TIER_SUMMARY = f"""
SELECT coalesce(s.risk_segment, 'Untiered') AS risk_segment, count(*) AS scored,
    avg(champion_pd) FILTER (risk_order IS NOT NULL) AS mean_score, count(target) AS labelled,
    count(*) FILTER (target = 1) AS defaults, 100 * avg(target) AS default_rate_pct
FROM (SELECT *, {tier_columns_sql("champion_pd")} FROM prior_scores) s
LEFT JOIN application_train USING (sk_id_curr) GROUP BY 1
"""

_SCORES = expand_template(nan_to_null("@"), presets.UNIT_RANGE_COLUMNS)
_FLAGS = "*COLUMNS('^(flag|reg|live)_')"

DAILY_QUALITY = f"""
SELECT submitted_at::DATE AS submitted_on, count(*) AS messages,
    {expand_template(f"count(*) - count({nan_to_null('@')}) AS missing_@", presets.EXTERNAL_SCORES)},
    count(*) FILTER (least({_SCORES}) < 0 OR greatest({_SCORES}) > 1) AS out_of_range,
    count(*) FILTER (lowest_flag < 0 OR highest_flag > 1) AS bad_flags,
    count(*) FILTER (code_gender = 'XNA') AS unknown_gender
FROM (SELECT *, least({_FLAGS}) AS lowest_flag, greatest({_FLAGS}) AS highest_flag FROM application_feed)
GROUP BY 1
"""
