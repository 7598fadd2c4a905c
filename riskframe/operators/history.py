"""Aggregation of history tables, with any number of rows per key, into one feature row per key.

History tables are always aggregated before they are joined, so a hot key produces only one
partial aggregate row per task.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskframe.functions.scalars import nan_as_null
from riskframe.functions.sqltext import Scalar, assign, ident, literal, named_columns
from riskframe.operators.cleaning import zero_fill

NUM_SALTS = 4096


def count_where(**values: Scalar) -> str:
    """Return a SQL aggregate counting the rows where every named column equals its given value (null-safe)."""
    predicates = (
        f"{ident(name)} <=> {literal(value)}" for name, value in values.items()
    )
    return f"count(if({' AND '.join(predicates)}, 1, NULL))"


def sum_or_zero(column: str) -> str:
    """Return a SQL aggregate for the sum of the non-missing values, or 0 if there are none."""
    return f"coalesce(sum({nan_as_null(column)}), 0D)"


def max_or_zero(column: str) -> str:
    """Return a SQL aggregate for the maximum non-missing value, or 0 if there is none."""
    return f"coalesce(max({nan_as_null(column)}), 0D)"


def roll_up(history_df: DataFrame, key: str, agg_exprs: Mapping[str, str]) -> DataFrame:
    """Compute the named aggregates per key. On a streaming DataFrame they are updated incrementally."""
    return history_df.groupBy(key).agg(*named_columns(**agg_exprs))


def filter_rollups_by_keys(
    df: DataFrame, rollups: Mapping[str, DataFrame], key: str
) -> dict[str, DataFrame]:
    """Filter each rollup to the keys present in ``df``.

    When the key set is small enough to broadcast, Spark filters the history before aggregating it.
    """
    keys_df = df.select(key).distinct()
    return {
        flag: rollup.join(keys_df, key, "left_semi") for flag, rollup in rollups.items()
    }


def attach_history(
    entities_df: DataFrame, rollups: Mapping[str, DataFrame], *keys: str
) -> DataFrame:
    """Left-join each rollup to ``entities_df`` (one row per key), zero-filling where there is no history.

    ``rollups`` is keyed by the name of a 0/1 flag column that distinguishes filled zeros from real ones.
    """
    joined_df, added_cols = entities_df, []
    for flag, rollup in rollups.items():
        flagged_df = assign(rollup, **{flag: "1"})
        joined_df = joined_df.join(flagged_df, list(keys), "left")
        added_cols += [name for name in flagged_df.columns if name not in keys]
    return zero_fill(joined_df, added_cols)


def attach_history_to_events(
    events_df: DataFrame, rollups: Mapping[str, DataFrame], key: str, event_id: str
) -> DataFrame:
    """Apply ``attach_history`` with a salted join, for rows whose key may repeat any number of times.

    Events are salted by their ID, and each rollup row is replicated once per salt that occurs for its key.
    This spreads a hot key over many tasks and drops keys without events early. For a small input,
    such as a micro-batch, Spark broadcasts the event keys and the rollups are only scanned.
    """
    salted_df = assign(
        events_df, _salt=f"pmod(xxhash64({ident(event_id)}), {NUM_SALTS})"
    )
    salts_df = salted_df.select(key, "_salt").distinct()
    salted_rollups = {
        flag: rollup.join(salts_df, key)
        for flag, rollup in filter_rollups_by_keys(events_df, rollups, key).items()
    }
    return attach_history(salted_df, salted_rollups, key, "_salt").drop("_salt")


def attach_label(
    df: DataFrame, labelled_df: DataFrame, key: str, label: str
) -> DataFrame:
    """Inner-join the label on ``key``, dropping rows that have no match in ``labelled_df``."""
    return df.join(labelled_df.select(key, label), key)
