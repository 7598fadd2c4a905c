"""Stratified splits, folds and class weights.

Rows are randomized by a seeded hash of their key, so a split is independent of row order and file
layout. Exact sizes require only the few hashes at the split and fold boundaries. Once those are
found, each row is assigned by comparison: the table is never sorted, shuffled or joined.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskframe.functions.sqltext import (
    Scalar,
    assign,
    ident,
    literal,
    map_lookup,
    named_columns,
    is_in,
)
from riskframe.runtime import collect_bounded

TRAIN_FILTER = "split = 'train'"
TEST_FILTER = "split = 'test'"

MAX_CLASSES = 100
BITS_PER_PASS = 10


class _RankPosition(NamedTuple):
    """The position of a rank, as an ``offset`` among the ``rows`` whose hash starts with ``prefix``."""

    prefix: int
    offset: int
    rows: int


def _count_hash_prefixes(
    hashed_df: DataFrame, shift: int, limit: int
) -> dict[Scalar, list[tuple[int, int]]]:
    counts_df = hashed_df.groupBy(
        "stratum", *named_columns(prefix=f"shiftright(draw, {shift})")
    ).count()
    histograms = defaultdict(list)
    for stratum, prefix, row_count in collect_bounded(
        counts_df, limit, "hash ranges of label values"
    ):
        histograms[stratum].append((prefix, row_count))
    return histograms


def _locate_rank(histogram: Sequence[tuple[int, int]], offset: int) -> _RankPosition:
    for prefix, row_count in sorted(histogram):
        if offset < row_count:
            return _RankPosition(prefix, offset, row_count)
        offset -= row_count
    raise RuntimeError("the table changed while it was being split")


def _find_hashes_at_ranks(
    hashed_df: DataFrame, get_ranks: Callable[[int], Sequence[int]]
) -> dict[Scalar, list[int]]:
    """Find the hashes at ranks ``get_ranks(n)`` for each stratum of n rows, using radix selection.

    Each pass resolves ten more bits of the hash ranges that contain a target rank, so a million rows
    take two scans of the key and label, and a trillion rows take four.
    """
    fan_out, shift = 1 << BITS_PER_PASS, 64 - BITS_PER_PASS
    positions_by_stratum = {
        stratum: [
            _locate_rank(histogram, rank)
            for rank in get_ranks(sum(row_count for _, row_count in histogram))
        ]
        for stratum, histogram in _count_hash_prefixes(
            hashed_df, shift, MAX_CLASSES * fan_out
        ).items()
    }
    while shift and (
        pending := [
            pos for positions in positions_by_stratum.values() for pos in positions
        ]
    ):
        prefix_filter = " OR ".join(
            f"stratum <=> {literal(stratum)} AND "
            + is_in(f"shiftright(draw, {shift})", (pos.prefix for pos in positions))
            for stratum, positions in positions_by_stratum.items()
        )
        can_collect_hashes = all(pos.rows <= fan_out for pos in pending)
        step = shift if can_collect_hashes else min(shift, BITS_PER_PASS)
        shift -= step
        histograms = _count_hash_prefixes(
            hashed_df.filter(prefix_filter), shift, len(pending) * fan_out
        )
        for stratum, positions in positions_by_stratum.items():
            for i, pos in enumerate(positions):
                sub_buckets = [
                    bucket
                    for bucket in histograms[stratum]
                    if bucket[0] >> step == pos.prefix
                ]
                positions[i] = _locate_rank(sub_buckets, pos.offset)
    return {
        stratum: [pos.prefix for pos in positions]
        for stratum, positions in positions_by_stratum.items()
    }


def stratify(
    df: DataFrame,
    key: str,
    label: str,
    test_share: float = 0.2,
    folds: int = 5,
    seed: int = 12,
) -> DataFrame:
    """Add the columns ``split`` ('train' or 'test') and ``fold`` (1-based, null for test rows).

    Within each class, ``test_share`` of the rows, rounded to the nearest row, go to the test set, and
    fold sizes differ by at most one. Rows with the same key get the same split and fold.
    """
    if not 0 <= test_share <= 1 or folds < 1:
        raise ValueError(
            "test_share must lie in [0, 1] and there must be at least one fold"
        )

    def get_fold_start_ranks(row_count: int) -> list[int]:
        test_count = math.floor(Fraction(str(test_share)) * row_count + Fraction(1, 2))
        start_ranks = (
            test_count + math.ceil(Fraction(i * (row_count - test_count), folds))
            for i in range(folds)
        )
        return [rank for rank in start_ranks if rank < row_count]

    hash_expr = f"xxhash64({literal(seed)}, {ident(key)})"
    boundaries = _find_hashes_at_ranks(
        df.select(*named_columns(stratum=ident(label), draw=hash_expr)),
        get_fold_start_ranks,
    )
    cases = [
        f"WHEN {ident(label)} <=> {literal(stratum)} AND _draw >= {literal(start_hash)} THEN {fold}"
        for stratum, start_hashes in boundaries.items()
        for fold, start_hash in reversed(list(enumerate(start_hashes, start=1)))
    ]
    folds_df = assign(
        assign(df, _draw=hash_expr),
        _fold=f"CASE {' '.join(cases)} END" if cases else "NULL",
    )
    split_df = assign(
        folds_df, split="if(_fold IS NULL, 'test', 'train')", fold="int(_fold)"
    )
    return split_df.drop("_draw", "_fold")


def summarize_split(df: DataFrame, label: str) -> DataFrame:
    """Return the row count, default count and default rate of each ``split``."""
    default_count = f"count_if({ident(label)} = 1)"
    agg_exprs = named_columns(
        row_count="count(*)",
        defaults=default_count,
        default_rate=f"bround({default_count} / count(*), 4)",
    )
    return df.groupBy("split").agg(*agg_exprs)


def class_counts(df: DataFrame, label: str) -> dict[Scalar, int]:
    """Return the row count for each non-null label value."""
    counts_df = df.filter(f"{ident(label)} IS NOT NULL").groupBy(ident(label)).count()
    return dict(sorted(collect_bounded(counts_df, MAX_CLASSES, "label values")))


def balanced_weight(counts: dict[Scalar, int], label: str) -> str:
    """Build a sample weight expression that gives each of two classes a total weight of half the row count."""
    total = sum(counts.values())
    weights = {value: total / (2 * row_count) for value, row_count in counts.items()}
    return f"double({map_lookup(ident(label), weights)})"


def positive_weight_expr(weight: float, label: str) -> str:
    """Build a sample weight expression: ``weight`` for the positive class (defaults) and 1 otherwise."""
    return f"if({ident(label)} = 1, {literal(float(weight))}, 1D)"
