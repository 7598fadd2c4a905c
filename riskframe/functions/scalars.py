"""Scalar expressions shared by the operators. Expressions are passed and returned as SQL strings."""

from riskframe.functions.sqltext import ident, literal

FLOATING_TYPES = ("double", "float")


def nan_as_null(name: str, data_type: str = "double") -> str:
    """Replace NaN with null in the named column, since both represent a missing value."""
    if data_type not in FLOATING_TYPES:
        return ident(name)
    return f"nanvl({ident(name)}, CAST(NULL AS {data_type}))"


def percent(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is zero.

    Multiplying before dividing incurs only one rounding error, so exact decimal ties are still
    treated as ties by ``round`` and ``bround``.
    """
    return f"try_divide(100D * ({numerator}), {denominator})"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 if the denominator is zero."""
    return f"coalesce(try_divide(double({numerator}), {denominator}), 0D)"


def years_ago(days: str) -> str:
    """Convert a negative day offset to years, to one decimal place. Adding zero normalizes -0.0 to 0.0."""
    return f"rint({days} / -36.5D) / 10D + 0D"


def equal_width_bin(value: str, low: float, high: float, bins: int) -> str:
    """Return the zero-based equal-width bin of ``value`` over [low, high]. The last bin includes ``high``."""
    scaled = f"{bins}D * (double({value}) - {literal(low)}) / {literal(high - low)}"
    return f"if({value} IS NULL, NULL, int(least({bins - 1}D, {scaled})))"


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1D / (1D + exp(-({log_odds}))))"


def logit(probability: str) -> str:
    """Convert a probability to log-odds, returning null unless it is strictly between 0 and 1."""
    return f"ln(try_divide({probability}, 1D - {probability}))"


def format_dollars(amount: str) -> str:
    """Format as whole dollars with thousands separators, rounding half to even: ``$612,345``."""
    return f"concat('$', format_number({amount}, 0))"


def format_with_percent(value: str, percentage: str) -> str:
    """Format a value with its percentage to one decimal place, rounding half to even: ``F (62.5%)``."""
    return f"concat({value}, ' (', format_number(bround({percentage}, 1), 1), '%)')"
