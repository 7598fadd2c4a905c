"""DuckDB reference queries for the segment table, its reports and the shapes of the stored tables."""

from riskframe import presets
from riskframe.plans.evaluation_sql import PREDICTIONS
from riskframe.plans.features_sql import FLAT_FEATURES
from riskframe.plans.preparation_sql import MODELLING_TABLE
from riskframe.plans.shared_sql import (
    unpivot_sql,
    expand_template,
    half_even_ratio,
    tier_columns_sql,
    round_two_places,
)

SEGMENTS = f"""
SELECT *, {tier_columns_sql("predicted_probability")}
FROM ({MODELLING_TABLE}) LEFT JOIN ({PREDICTIONS}) USING (sk_id_curr)
"""

_TIER_GROUP_CTES = f"""
WITH segments AS MATERIALIZED ({SEGMENTS}),
tiered AS (SELECT * FROM segments WHERE risk_order IS NOT NULL),
grouped AS (
    SELECT * FROM tiered
    UNION ALL SELECT * REPLACE ('Overall Population' AS risk_segment, 0 AS risk_order) FROM segments
)"""

SCORE_HISTOGRAM = f"""
WITH scores AS (SELECT predicted_probability AS x FROM ({PREDICTIONS})),
bins AS (
    SELECT unnest(range(1, 11))::INT AS bin, lo - pad AS lo, hi + pad AS hi
    FROM (SELECT min(x) AS lo, max(x) AS hi, if(lo = hi, 0.5e0, 0e0) AS pad FROM scores HAVING count(*) > 0)
)
SELECT bin, lo + (bin - 1) * (hi - lo) / 10 AS lower_edge, lo + bin * (hi - lo) / 10 AS upper_edge,
    (SELECT count(*) FROM scores WHERE 1 + least(9, floor(10 * (x - lo) / (hi - lo))) = bin) AS row_count
FROM bins
"""

TIER_SIZES = f"""
{_TIER_GROUP_CTES}
SELECT risk_segment, risk_order, count(sk_id_curr) AS applicants,
    100 * applicants / (SELECT count(*) FROM application_train) AS share_pct
FROM (SELECT {tier_columns_sql("edge")} FROM unnest([0.05e0, 0.1e0, 0.2e0, 1e0]) edges(edge))
LEFT JOIN tiered USING (risk_segment, risk_order) GROUP BY risk_segment, risk_order
"""

TIER_SIZES_BY_SPLIT = f"""
{_TIER_GROUP_CTES}
SELECT split, risk_segment, risk_order, count(sk_id_curr) AS applicants,
    100 * applicants / (SELECT nullif(count(*), 0) FROM segments WHERE segments.split = sides.split) AS share_pct
FROM (
    SELECT unnest(['train', 'test']) AS split, {tier_columns_sql("edge")} FROM unnest([0.05e0, 0.1e0, 0.2e0, 1e0]) edges(edge)
) sides
LEFT JOIN tiered USING (split, risk_segment, risk_order) GROUP BY split, risk_segment, risk_order
"""

DECLARED_ORDER_CODES = f"""
SELECT sk_id_curr, risk_segment, risk_order - 1 AS risk_code,
    if(place IS NULL, NULL, name_education_type) AS name_education_type, place - 1 AS education_code
FROM (
    SELECT sk_id_curr, {tier_columns_sql("champion_pd")}, name_education_type,
        list_position({list(presets.EDUCATION_ORDER)}, name_education_type) AS place
    FROM application_train LEFT JOIN prior_scores USING (sk_id_curr)
)
"""


def _preview_sql(table_name: str, query: str, num_rows: int) -> str:
    return f"""
    SELECT '{table_name}' AS table_name, sk_id_curr, dense_rank() OVER (ORDER BY sk_id_curr)::INT AS row_position,
        variable AS column_name, number AS number_value, if(data_type = 'string', text, NULL) AS text_value
    FROM {unpivot_sql(f"FROM ({query}) ORDER BY sk_id_curr LIMIT {num_rows}", "sk_id_curr")}
    """


STAGE_PREVIEWS = f"""
{_preview_sql("build_feature_table", FLAT_FEATURES, 3)} UNION ALL {_preview_sql("prepare_features", MODELLING_TABLE, 3)}
UNION ALL {_preview_sql("prediction_table", PREDICTIONS, 5)} UNION ALL {_preview_sql("segment_portfolio", SEGMENTS, 5)}
"""

TIER_DEFAULT_RATES = f"""
{_TIER_GROUP_CTES}
SELECT coalesce(split, 'all') AS split, risk_segment, risk_order, count(*) AS applicants,
    sum(target)::BIGINT AS defaults, 100 * avg(target) AS default_rate_pct
FROM tiered GROUP BY risk_segment, risk_order, ROLLUP (tiered.split)
"""

TIER_MEANS = f"""
{_TIER_GROUP_CTES}
SELECT *, '$' || format('{{:,}}', round_even(amt_credit, 0)::BIGINT) AS amt_credit_text FROM (
    SELECT risk_segment, risk_order, {expand_template(round_two_places("avg(@)") + " AS @", presets.TIER_MEAN_COLUMNS)}
    FROM grouped GROUP BY risk_segment, risk_order
)
"""

_TIER_MODE_INPUT = f"SELECT risk_segment, risk_order, {expand_template('@', presets.TIER_MODE_COLUMNS)} FROM grouped"
TIER_MODES = f"""
{_TIER_GROUP_CTES}
SELECT risk_segment, risk_order, variable, text AS mode_value,
    if(text IS NULL, NULL, 100 * n / everyone) AS share_pct,
    text || printf(' (%.1f%%)', {half_even_ratio("100 * n", "everyone", 1)}) AS mode_text
FROM (
    SELECT risk_segment, risk_order, variable, text, count(*) AS n,
        sum(count(*)) OVER (PARTITION BY risk_order, variable) AS everyone
    FROM {unpivot_sql(_TIER_MODE_INPUT, "risk_segment", "risk_order")} GROUP BY 1, 2, 3, 4
)
QUALIFY row_number() OVER (PARTITION BY risk_order, variable ORDER BY text IS NULL, n DESC, text) = 1
"""

_TIER_BOX_INPUT = (
    f"SELECT risk_segment, {expand_template('@', presets.TIER_BOX_COLUMNS)} FROM tiered"
)
TIER_BOX_STATS = f"""
{_TIER_GROUP_CTES},
known AS (SELECT * FROM {unpivot_sql(_TIER_BOX_INPUT, "risk_segment")} WHERE number IS NOT NULL),
boxes AS (
    SELECT risk_segment, variable, quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.5) AS q2,
        quantile_cont(number, 0.75) AS q3, 1.5 * (q3 - q1) + 1e-9 AS reach
    FROM known GROUP BY risk_segment, variable
)
SELECT risk_segment, variable, count(*) AS value_count,
    least(q1, min(number) FILTER (number BETWEEN q1 - reach AND q3 + reach)) AS whisker_low, q1, q2, q3,
    greatest(q3, max(number) FILTER (number BETWEEN q1 - reach AND q3 + reach)) AS whisker_high
FROM known JOIN boxes USING (risk_segment, variable) GROUP BY risk_segment, variable, q1, q2, q3
"""

TIER_GENDER_MIX = f"""
{_TIER_GROUP_CTES},
used AS (SELECT * FROM tiered WHERE code_gender IS NOT NULL)
SELECT risk_segment, code_gender, count(sk_id_curr) AS applicants,
    100 * count(sk_id_curr) / sum(count(sk_id_curr)) OVER (PARTITION BY risk_segment) AS share_pct
FROM (
    SELECT risk_segment, unnest((SELECT list(DISTINCT code_gender) FROM used)) AS code_gender
    FROM (SELECT DISTINCT risk_segment FROM used)
)
LEFT JOIN used USING (risk_segment, code_gender) GROUP BY risk_segment, code_gender
"""


def _shape_sql(query: str, label_exprs: str) -> str:
    return f"""
    SELECT {label_exprs}, row_count, len(filled)::INT AS column_count,
        (row_count * len(filled) - list_sum(filled))::BIGINT AS null_cells
    FROM (
        SELECT all_rows AS row_count, list_value(*COLUMNS(* EXCLUDE (all_rows))) AS filled
        FROM (SELECT count(*) AS all_rows, count(COLUMNS(*)) FROM ({query}))
    )
    """


PUBLISHED_TABLES = {
    "segment_portfolio": SEGMENTS,
    "score_histogram": SCORE_HISTOGRAM,
    "tier_distribution": TIER_SIZES,
    "tier_default_rate": TIER_DEFAULT_RATES,
    "tier_numeric_profile": TIER_MEANS,
    "tier_categorical_profile": TIER_MODES,
    "tier_box_stats": TIER_BOX_STATS,
    "tier_gender_crosstab": TIER_GENDER_MIX,
}

PUBLISHED_SHAPES = " UNION ALL ".join(
    _shape_sql(query, f"'{name}' AS table_name")
    for name, query in PUBLISHED_TABLES.items()
)

STAGE_TABLES = {
    "build_feature_table": FLAT_FEATURES,
    "prepare_features": MODELLING_TABLE,
    "prediction_table": PREDICTIONS,
    "segment_portfolio": SEGMENTS,
}

STAGE_SHAPES = " UNION ALL ".join(
    _shape_sql(query, f"'{name}' AS stage, {order} AS stage_order")
    for order, (name, query) in enumerate(STAGE_TABLES.items(), start=1)
)
