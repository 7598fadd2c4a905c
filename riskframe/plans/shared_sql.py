"""Shared helpers for the DuckDB reference queries used to verify the Spark jobs in tests.

The queries run against views named after the raw tables. They favour simplicity over performance,
using full-table windows and self-joins, and share no logic with the Spark jobs.
"""

from collections.abc import Iterable


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def nan_to_null(expr: str) -> str:
    """Return SQL that replaces NaN with null in a double expression."""
    return f"if(isnan({expr}), NULL, {expr})"


def half_up_percent(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio of counts in percent, rounded half up to two decimals using integer arithmetic."""
    return f"((20000 * ({numerator}) + ({denominator})) // (2 * nullif({denominator}, 0))) / 100e0"


def half_even_ratio(numerator: str, denominator: str, decimals: int) -> str:
    """Return SQL for a ratio of counts, rounded half to even to ``decimals`` places using integer arithmetic."""
    scaled = f"({10**decimals} * ({numerator})::HUGEINT)"
    divisor = f"nullif({denominator}, 0)"
    quotient = f"({scaled} // {divisor})"
    return f"({quotient} + (2 * ({scaled} % {divisor}) + {quotient} % 2 > {divisor})::INT) / 1e{decimals}"


def round_two_places(expr: str) -> str:
    """Return SQL that rounds a double to two decimals, half to even, ignoring floating-point noise near ties."""
    return f"round_even(round(100 * {expr}, 7), 0) / 100"


def unpivot_sql(query: str, *id_columns: str) -> str:
    """Return SQL that unpivots ``query`` to one row per cell: ``variable``, ``data_type``, ``text``, ``number``."""
    value_columns = (
        f"COLUMNS(* EXCLUDE ({', '.join(id_columns)}))" if id_columns else "COLUMNS(*)"
    )
    return f"""(
        WITH wide AS ({query}),
        kinds AS (
            SELECT variable,
                replace(replace(lower(kind), 'varchar', 'string'), 'integer', 'int') AS data_type
            FROM (SELECT typeof(first({value_columns})) AS "\\0" FROM wide)
            UNPIVOT (kind FOR variable IN (COLUMNS(*)))
        )
        SELECT {expand_template("@, ", id_columns, "")} variable, data_type,
            CASE WHEN data_type <> 'double' THEN raw WHEN raw = '-0.0' THEN '0.0'
                WHEN raw NOT LIKE '%nan' THEN raw END AS text,
            CASE WHEN data_type IN ('bigint', 'int', 'double') THEN try_cast(text AS DOUBLE) END AS number
        FROM (SELECT {expand_template("@, ", id_columns, "")} {value_columns}::VARCHAR FROM wide)
        UNPIVOT INCLUDE NULLS (raw FOR variable IN ({value_columns}))
        JOIN kinds USING (variable)
    )"""


def tier_columns_sql(score: str) -> str:
    """Return the SELECT expressions that derive ``risk_segment`` and ``risk_order`` from a score."""
    order_expr = f"""CASE WHEN {nan_to_null(score)} BETWEEN 0 AND 1
        THEN 1 + ({score} > 0.05e0)::INT + ({score} > 0.1e0)::INT + ({score} > 0.2e0)::INT END"""
    tier_names = "['Very Low Risk', 'Low Risk', 'Medium Risk', 'High Risk']"
    return f"{tier_names}[{order_expr}] AS risk_segment, {order_expr} AS risk_order"
