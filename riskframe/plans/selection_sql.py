"""DuckDB reference queries for pairwise chi-square and Pearson correlation."""

from riskframe.plans.features_sql import FLAT_FEATURES
from riskframe.plans.quality_sql import UNPIVOTED_FEATURES
from riskframe.plans.shared_sql import unpivot_sql

PAIRWISE_CHI_SQUARE = f"""
WITH levels AS (
    SELECT sk_id_curr, variable, CASE WHEN number IS NULL THEN text WHEN lo = hi THEN 'constant'
        ELSE least(9, floor(10 * (number - lo) / (hi - lo)))::VARCHAR END AS level
    FROM (
        SELECT *, min(number) OVER whole AS lo, max(number) OVER whole AS hi
        FROM {unpivot_sql(FLAT_FEATURES, "sk_id_curr")} WINDOW whole AS (PARTITION BY variable)
    )
),
counted AS (
    SELECT a.variable AS col_a, b.variable AS col_b, a.level AS x, b.level AS y, count(*) AS observed
    FROM levels a JOIN levels b ON a.sk_id_curr = b.sk_id_curr AND a.variable < b.variable GROUP BY ALL
),
seen AS (SELECT * FROM counted WHERE x IS NOT NULL AND y IS NOT NULL),
grid AS (
    SELECT *, row_total * column_total / total AS expected
    FROM (SELECT col_a, col_b, sum(observed) AS total FROM seen GROUP BY ALL)
    JOIN (SELECT col_a, col_b, x, sum(observed) AS row_total FROM seen GROUP BY ALL) USING (col_a, col_b)
    JOIN (SELECT col_a, col_b, y, sum(observed) AS column_total FROM seen GROUP BY ALL) USING (col_a, col_b)
    LEFT JOIN seen USING (col_a, col_b, x, y)
)
SELECT col_a, col_b, coalesce(sum(observed), 0)::BIGINT AS n,
    count(DISTINCT x)::INT AS r, count(DISTINCT y)::INT AS k,
    CASE WHEN r > 1 AND k > 1 THEN sum((coalesce(observed, 0) - expected) ** 2 / expected) END AS chi2
FROM (SELECT DISTINCT col_a, col_b FROM counted) LEFT JOIN grid USING (col_a, col_b) GROUP BY col_a, col_b
"""


def _pearson_sql(unpivoted_query: str) -> str:
    return f"""
    WITH known AS (SELECT sk_id_curr, variable, number FROM {unpivoted_query} WHERE number IS NOT NULL)
    SELECT a.variable AS col_a, b.variable AS col_b, count(*) AS n,
        CASE WHEN min(a.number) < max(a.number) AND min(b.number) < max(b.number)
            THEN corr(a.number, b.number) END AS pearson
    FROM known a JOIN known b USING (sk_id_curr) GROUP BY 1, 2
    """


EXTERNAL_SCORE_CORRELATION = _pearson_sql(
    unpivot_sql(
        "SELECT sk_id_curr, COLUMNS('^ext_source_') FROM application_train",
        "sk_id_curr",
    )
)

_NUMERIC_VALUES = (
    f"(SELECT * FROM {UNPIVOTED_FEATURES} WHERE role IN ('continuous', 'unit'))"
)
NUMERIC_CORRELATED_PAIRS = f"SELECT * FROM ({_pearson_sql(_NUMERIC_VALUES)}) WHERE col_a < col_b AND pearson > 0.7"
