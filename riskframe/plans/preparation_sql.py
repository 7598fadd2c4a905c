"""DuckDB SQL queries for the modelling table, feature preprocessing and related reports."""

from riskframe import presets
from riskframe.plans.exploration_sql import profile_sql
from riskframe.plans.features_sql import (
    LATEST_MESSAGES,
    FLAT_FEATURES,
    FLAT_FEED_FEATURES,
)
from riskframe.plans.shared_sql import unpivot_sql, expand_template, half_even_ratio
from riskframe.presets import CATEGORICAL_FEATURES, MODEL_FEATURES, NUMERIC_FEATURES


def _prepare_feature_sql(name: str) -> str:
    if name in presets.MEDIAN_IMPUTED_COLUMNS:
        return f"coalesce({name}, (SELECT median({name}) FROM features)) AS {name}"
    when_clauses = " ".join(
        f"WHEN '{old}' THEN '{new}'"
        for old, new in presets.RECODINGS.get(name, {}).items()
    )
    return (
        f"CASE {name} {when_clauses} ELSE {name} END AS {name}"
        if when_clauses
        else name
    )


_PREPARED_COLUMNS = ", ".join(map(_prepare_feature_sql, MODEL_FEATURES))
_MEDIAN_IMPUTE_TEMPLATE = "coalesce(@, (SELECT median(@::DOUBLE) FROM training)) AS @"
_MODE_IMPUTE_TEMPLATE = """coalesce(@, (
    SELECT @ FROM training WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1)) AS @"""
_IMPUTED_COLUMNS = f"{expand_template(_MEDIAN_IMPUTE_TEMPLATE, NUMERIC_FEATURES)}, {expand_template(_MODE_IMPUTE_TEMPLATE, CATEGORICAL_FEATURES)}"
_STANDARDIZE_TEMPLATE = """coalesce((@ - (SELECT favg(@) FROM filled_training))
    / (SELECT if(min(@) = max(@), 1, stddev_pop(@)) FROM filled_training), 0)"""
_CATEGORICAL_COLUMNS = expand_template("@", CATEGORICAL_FEATURES)

_PREPARATION_CTES = f"""
WITH features AS MATERIALIZED ({FLAT_FEATURES}),
training AS MATERIALIZED (SELECT sk_id_curr, {_PREPARED_COLUMNS}, target FROM features),
incoming AS (SELECT feed_id, sk_id_curr, {_PREPARED_COLUMNS} FROM ({FLAT_FEED_FEATURES}))
"""
_IMPUTATION_CTES = f"""{_PREPARATION_CTES},
filled_training AS MATERIALIZED (SELECT sk_id_curr, target, {_IMPUTED_COLUMNS} FROM training),
filled_incoming AS MATERIALIZED (SELECT feed_id, {_IMPUTED_COLUMNS} FROM incoming)
"""
_INDICATOR_CTES = f"""{_IMPUTATION_CTES},
training_levels AS {unpivot_sql(f"SELECT sk_id_curr, {_CATEGORICAL_COLUMNS} FROM filled_training", "sk_id_curr")},
indicators AS (
    SELECT coalesce(list(variable || '=' || text
        ORDER BY list_position({list(CATEGORICAL_FEATURES)}, variable), number, text), []) AS names
    FROM (
        SELECT * FROM (SELECT DISTINCT variable, number, text FROM training_levels WHERE text IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY variable ORDER BY number, text) > 1
    )
)
"""

MODELLING_TABLE = f"{_PREPARATION_CTES} SELECT * FROM training"
FEED_FEATURES = f"{_PREPARATION_CTES} SELECT * FROM incoming"
IMPUTED_FEED = f"{_IMPUTATION_CTES} SELECT * FROM filled_incoming"

STANDARDIZED_FEED = f"""
{_IMPUTATION_CTES} SELECT feed_id, {expand_template(_STANDARDIZE_TEMPLATE + " AS @", NUMERIC_FEATURES)} FROM filled_incoming
"""

FEED_INDICATORS = f"""
{_INDICATOR_CTES}
SELECT feed_id, list_sort(list_intersect(list(variable || '=' || text), (FROM indicators))) AS active,
    len((FROM indicators))::INT AS width
FROM {unpivot_sql(f"SELECT feed_id, {_CATEGORICAL_COLUMNS} FROM filled_incoming", "feed_id")} GROUP BY feed_id
"""

DESIGN_MATRIX = f"""
{_INDICATOR_CTES}
SELECT sk_id_curr, target,
    numbers || [list_contains(own, name)::DOUBLE FOR name IN names] AS features,
    36 AS width_before, (19 + len(names))::INT AS width_after
FROM (SELECT sk_id_curr, target, [{expand_template(_STANDARDIZE_TEMPLATE, NUMERIC_FEATURES)}] AS numbers FROM filled_training)
JOIN (
    SELECT sk_id_curr, list(variable || '=' || text) AS own, (FROM indicators) AS names
    FROM training_levels GROUP BY sk_id_curr
) USING (sk_id_curr)
"""

MODELLING_OVERVIEW = f"""
SELECT column_name AS variable, data_type, total_rows - null_count AS non_null_count,
    null_count AS missing_count, {half_even_ratio("100 * null_count", "total_rows", 2)} AS missing_percentage,
    distinct_count AS distinct_values_count, total_rows AS row_count, count(*) OVER ()::INT AS column_count,
    row_number() OVER (ORDER BY null_count DESC, distinct_count DESC, column_name)::INT AS position
FROM ({profile_sql(f"SELECT * EXCLUDE (sk_id_curr) FROM ({MODELLING_TABLE})")})
"""

_COLLAPSE_RARE_TEMPLATE = (
    "if(@ IS NOT NULL AND count(*) OVER (PARTITION BY @) < 500, 'Other', @) AS @"
)
COLLAPSED_LEVELS = f"""
SELECT sk_id_curr, {expand_template(_COLLAPSE_RARE_TEMPLATE, ("name_income_type", "organization_type"))} FROM application_train
"""

_CATEGORY_CODE_TEMPLATE = (
    "if(@ IS NULL, NULL, dense_rank() OVER (ORDER BY @ NULLS LAST) - 1)::INT AS @"
)
CATEGORY_CODES = f"{_PREPARATION_CTES} SELECT sk_id_curr, {expand_template(_CATEGORY_CODE_TEMPLATE, presets.TEXT_FEATURES)} FROM training"

_FEATURE_COLUMNS = expand_template("@", MODEL_FEATURES)
_LATEST_FEED_FEATURES = f"SELECT sk_id_curr, {_FEATURE_COLUMNS} FROM incoming SEMI JOIN ({LATEST_MESSAGES}) USING (feed_id)"
_BAND_CTES = f"""{_PREPARATION_CTES},
training_cells AS MATERIALIZED {unpivot_sql(f"SELECT target, {_FEATURE_COLUMNS} FROM training", "target")},
deciles AS (
    SELECT variable, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT variable, list(number ORDER BY number) AS sorted FROM training_cells WHERE number NOTNULL GROUP BY 1)
)
"""
_BAND_EXPR = "if(number IS NULL, 0, 1 + coalesce(len([cut FOR cut IN cuts IF cut < number]), 0))::INT"

BAND_DEFAULT_RATES = f"""
{_BAND_CTES}
SELECT variable AS feature, {_BAND_EXPR} AS band, min(number) AS min_value, max(number) AS max_value,
    count(*) AS applicants, sum(target)::BIGINT AS defaults,
    100 * applicants / (SELECT count(*) FROM training) AS share_pct, 100 * avg(target) AS default_rate_pct
FROM training_cells LEFT JOIN deciles USING (variable) WHERE variable IN {tuple(NUMERIC_FEATURES)} GROUP BY 1, 2
"""

FEED_DRIFT = f"""
{_BAND_CTES},
sides AS (
    SELECT variable, text, number, true AS trains FROM training_cells
    UNION ALL SELECT variable, text, number, false FROM {unpivot_sql(_LATEST_FEED_FEATURES, "sk_id_curr")}
), banded AS (
    SELECT variable, trains, CASE WHEN text IS NULL THEN 'missing'
        WHEN variable IN {tuple(NUMERIC_FEATURES)} THEN {_BAND_EXPR}::VARCHAR
        WHEN bool_or(trains) OVER (PARTITION BY variable, text) THEN '=' || text ELSE 'unseen' END AS band
    FROM sides LEFT JOIN deciles USING (variable)
), shares AS (
    SELECT variable, band, count(*) FILTER (NOT trains) AS feed_rows,
        count(*) FILTER (trains) / (SELECT count(*) FROM training) AS t,
        feed_rows / (SELECT count(DISTINCT sk_id_curr) FROM application_feed) AS f
    FROM banded GROUP BY variable, band
)
SELECT variable AS feature,
    sum((greatest(f, 1e-4) - greatest(t, 1e-4)) * ln(greatest(f, 1e-4) / greatest(t, 1e-4))) AS psi,
    100 * sum(if(band = 'missing', t, 0)) AS train_missing_pct,
    100 * sum(if(band = 'missing', f, 0)) AS feed_missing_pct,
    sum(if(band = 'unseen', feed_rows, 0))::BIGINT AS unseen_rows
FROM shares GROUP BY variable
"""

SPLIT_SUMMARY = f"""
SELECT split, sum(size)::BIGINT AS row_count, sum(size * target)::BIGINT AS defaults,
    {half_even_ratio("sum(size * target)", "sum(size)", 4)} AS default_rate
FROM (
    SELECT target, round(count(*) / 5)::BIGINT AS test, count(*) - test AS train
    FROM application_train GROUP BY target
) UNPIVOT (size FOR split IN (test, train))
GROUP BY split HAVING sum(size) > 0
"""

CLASS_WEIGHTS = """
SELECT sk_id_curr, target, count(*) OVER () / (2 * count(*) OVER (PARTITION BY target)) AS balanced_weight,
    if(target = 1, 2.875e0, 1e0) AS fixed_weight
FROM application_train
"""
