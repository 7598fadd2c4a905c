"""Helpers for building Spark expressions as SQL strings.

The tables have over a hundred columns. Building that many expressions with the Column API takes
thousands of JVM calls, while SQL strings take one call per expression and yield the same plan.
Always escape names with ``ident`` and values with ``literal``.
"""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Scalar = str | int | float | bool | None

# The dollar sign is escaped because Spark would substitute ${...} inside a string.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def ident(name: str) -> str:
    """Quote a column name."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar | list) -> str:
    """Format a Python value as a SQL literal. Floats become doubles, never decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.translate(_STRING_ESCAPES) + "'"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, int):
        return f"({value})"
    if isinstance(value, list):
        return array_literal(value)
    raise TypeError(f"no SQL literal for a value of type {type(value).__name__}")


def array_literal(values: Iterable[Scalar]) -> str:
    """Format Python values as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def is_in(value: str, choices: Iterable[Scalar]) -> str:
    """Build an ``IN`` predicate for ``value``, or ``false`` if ``choices`` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def map_lookup(value: str, mapping: Mapping[Scalar, Scalar]) -> str:
    """Build an expression that looks up ``value`` in ``mapping``, returning null for a missing key."""
    entries = ", ".join(
        f"{literal(key)}, {literal(item)}" for key, item in mapping.items()
    )
    return f"try_element_at(map({entries}), {value})" if entries else "NULL"


def explode_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Build a SQL generator that explodes each input row into the given rows of named expressions."""
    structs = (
        ", ".join(f"{literal(name)}, {sql}" for name, sql in row.items())
        for row in rows
    )
    return (
        f"inline(array({', '.join(f'named_struct({fields})' for fields in structs)}))"
    )


def named_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select`` or ``agg``, aliasing each expression to its keyword."""
    return [F.expr(f"{sql} AS {ident(name)}") for name, sql in expressions.items()]


def assign(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the original column values."""
    if not expressions:
        return df
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})
