"""Ranks, percentages of totals and running totals.

A plain window processes a whole group in one task. That is fine for already aggregated reports, which
is what ``percent_of_total`` and ``position`` are for. Anything that grows with the data should use
``sort_and_checkpoint`` and ``running_totals``, which distribute each group over many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from riskframe.functions.scalars import percent
from riskframe.functions.sqltext import assign, ident, named_columns
from riskframe.runtime import broadcast_if_small, checkpoint

RANGE_ID = "_range"
ROW_POSITION = "_place"

CUMULATIVE_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
CUMULATIVE_RANGE_FRAME = "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PEER_ROWS_FRAME = "RANGE BETWEEN CURRENT ROW AND CURRENT ROW"


def over(by: Sequence[str] = (), order: str = "", frame: str = "") -> str:
    """Build a SQL ``OVER`` clause."""
    partition_clause = f"PARTITION BY {', '.join(map(ident, by))}" if by else ""
    return f"OVER ({partition_clause} {f'ORDER BY {order}' if order else ''} {frame})"


def percent_of_total(count: str, by: Sequence[str] = ()) -> str:
    """Return a SQL expression for a report row's ``count`` as a percentage of its group's total."""
    return percent(count, f"sum({count}) {over(by)}")


def position(order: str, by: Sequence[str] = ()) -> str:
    """Return a SQL expression for the 1-based row number within a report group. ``order`` must break all ties."""
    return f"row_number() {over(by, order)}"


def sort_report(report_df: DataFrame, *order: str | Column) -> DataFrame:
    """Sort a report of bounded size in a single partition, avoiding the sampling pass of a global sort."""
    return report_df.repartition(1).sortWithinPartitions(*order)


def assign_ranges(df: DataFrame, order: Sequence[int | str | Column]) -> DataFrame:
    """Range-partition by ``order`` and store the partition ID, which follows that order, in ``RANGE_ID``.

    Range boundaries are sampled and differ between runs, so the result must have only one consumer.
    As with ``repartitionByRange``, a leading integer in ``order`` sets the number of partitions.
    """
    return assign(df.repartitionByRange(*order), **{RANGE_ID: "spark_partition_id()"})


def partition_by_range_id(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Apply ``assign_ranges`` before rows are exploded, so a later window by ``RANGE_ID`` needs no shuffle.

    There is one range per shuffle partition of the session. AQE is prevented from coalescing small
    partitions, since it would use their size before the rows are exploded.
    """
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
    return assign_ranges(df, [num_partitions, *order]).repartitionById(
        num_partitions, RANGE_ID
    )


def sort_and_checkpoint(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Sort and checkpoint ``df`` for reuse across ``running_totals`` calls.

    ``order`` starts with the grouping columns and should be unique, so aggregate ties first. The
    checkpoint keeps each row's range ID and position stable, even if an executor is lost.
    """
    sorted_df = assign_ranges(df, order).sortWithinPartitions(*order)
    return checkpoint(
        assign(sorted_df, **{ROW_POSITION: "monotonically_increasing_id()"})
    )


def _range_group_key(by: Sequence[str]) -> str:
    """Build a null-safe join key from the range ID and the grouping columns."""
    return f"struct({', '.join([RANGE_ID, *map(ident, by)])})"


def with_positions(
    sorted_df: DataFrame, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 0-based row number per group to the output of ``sort_and_checkpoint``, without shuffling its rows.

    ``ROW_POSITION`` is consecutive within a range, so one offset per range and group gives the row number.
    """
    ranges_df = sorted_df.groupBy(RANGE_ID, *by).agg(
        *named_columns(_rows="count(*)", _first=f"min({ROW_POSITION})")
    )
    offset_expr = (
        f"sum(_rows) {over(by, RANGE_ID, CUMULATIVE_ROWS_FRAME)} - _rows - _first"
    )
    offsets_df = broadcast_if_small(
        ranges_df.select(
            *named_columns(_stretch=_range_group_key(by), _shift=offset_expr)
        )
    )
    joined_df = assign(sorted_df, _stretch=_range_group_key(by)).join(
        offsets_df, "_stretch"
    )
    return assign(joined_df, **{output_col: f"{ROW_POSITION} + _shift"}).drop(
        "_stretch", "_shift"
    )


def with_range_totals(
    sorted_df: DataFrame,
    value_cols: Sequence[str],
    by: Sequence[str] = (),
    few_groups: bool = False,
) -> DataFrame:
    """Add three per-group sums of each value column ``x`` to the output of ``sort_and_checkpoint``.

    ``x_before`` covers the preceding ranges, ``x_through`` also the current range, and ``x_total`` all
    ranges; ``x_after`` is the next range's first value. These are computed as one row per range and group
    and joined back. Their row count is checked before broadcasting, unless the caller sets
    ``few_groups``, for example when there is one group per column of a table.
    """
    join_key = _range_group_key(by)
    agg_exprs = {}
    window_exprs = {}
    for x in value_cols:
        cumsum, total = (
            f"sum({x}) {over(by, RANGE_ID, frame)}"
            for frame in (CUMULATIVE_ROWS_FRAME, UNBOUNDED_FRAME)
        )
        agg_exprs |= {x: f"sum({x})", f"{x}_first": f"min_by({x}, {ROW_POSITION})"}
        window_exprs |= {
            f"{x}_before": f"{cumsum} - {x}",
            f"{x}_through": cumsum,
            f"{x}_total": total,
        }
        window_exprs[f"{x}_after"] = f"lead({x}_first) {over(by, RANGE_ID)}"
    ranges_df = (
        sorted_df.groupBy(RANGE_ID, *by)
        .agg(*named_columns(**agg_exprs))
        .select(*named_columns(_stretch=join_key, **window_exprs))
    )
    ranges_df = (
        ranges_df.hint("broadcast") if few_groups else broadcast_if_small(ranges_df)
    )
    return (
        assign(sorted_df, _stretch=join_key)
        .join(ranges_df, "_stretch")
        .drop("_stretch")
    )


def running_totals(
    sorted_df: DataFrame,
    value_cols: Sequence[str],
    by: Sequence[str] = (),
    few_groups: bool = False,
    only: str = "true",
) -> DataFrame:
    """Extend ``with_range_totals`` with the inclusive running total ``x_so_far`` and next value ``x_next``.

    The window never spans more than one range. ``only`` is a predicate on the range totals; rows in
    ranges that fail it still count towards the sums, but are neither shuffled nor returned.
    """
    cumsum_exprs = {
        f"{x}_so_far": f"{x}_before + sum({x}) {over([RANGE_ID, *by], ROW_POSITION, CUMULATIVE_ROWS_FRAME)}"
        for x in value_cols
    }
    lead_exprs = {
        f"{x}_next": f"coalesce(lead({x}) {over([RANGE_ID, *by], ROW_POSITION)}, {x}_after)"
        for x in value_cols
    }
    return assign(
        with_range_totals(sorted_df, value_cols, by, few_groups).filter(only),
        **cumsum_exprs,
        **lead_exprs,
    )
