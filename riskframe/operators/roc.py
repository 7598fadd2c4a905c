"""ROC curves, AUC and decision thresholds.

The input has a 0/1 ``label`` and a ``score``; rows missing either are dropped. With ``by``, any
number of models, folds or applicant groups are evaluated in one job. Tied scores are aggregated on
the map side and the result is range-partitioned, so no task has to hold an entire group.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.scalars import nan_as_null
from riskframe.functions.sqltext import (
    array_literal,
    assign,
    ident,
    literal,
    named_columns,
    explode_rows,
)
from riskframe.operators.ordering import (
    RANGE_ID,
    CUMULATIVE_ROWS_FRAME,
    CUMULATIVE_RANGE_FRAME,
    PEER_ROWS_FRAME,
    UNBOUNDED_FRAME,
    assign_ranges,
    over,
    partition_by_range_id,
)
from riskframe.runtime import broadcast_if_small, checkpoint, collect_bounded

MAX_SKETCHED_GROUPS = 100

_CORNER_DISTANCE = "sqrt(fpr * fpr + (1D - tpr) * (1D - tpr))"
_CLASS_COUNTS = {
    "positives": "count_if(actual = 1)",
    "negatives": "count_if(actual != 1)",
}
_CLASS_TOTALS = {"positives": "sum(positives)", "negatives": "sum(negatives)"}


def _filter_valid_scores(
    scored_df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    """Keep rows that have both a label and a score. Adding zero normalizes -0.0 to 0.0."""
    normalized_df = scored_df.select(
        *by, *named_columns(actual=ident(label), threshold=f"{nan_as_null(score)} + 0D")
    )
    return normalized_df.filter("actual IS NOT NULL AND threshold IS NOT NULL")


def _score_counts(
    scored_df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    return (
        _filter_valid_scores(scored_df, label, score, by)
        .groupBy(*by, "threshold")
        .agg(*named_columns(**_CLASS_COUNTS))
    )


def _select_nearest_point(
    points_df: DataFrame, distance_expr: str, by: Sequence[str]
) -> DataFrame:
    """Return each group's point minimizing ``distance_expr``; ties to 12 decimals go to the highest threshold."""
    point_struct = "struct(threshold, fpr, tpr, distance)"
    return (
        assign(points_df, distance=distance_expr)
        .filter("distance IS NOT NULL")
        .groupBy(*by)
        .agg(
            *named_columns(
                best=f"min_by({point_struct}, struct(rint(distance * 1e12), -threshold))"
            )
        )
        .filter("best IS NOT NULL")
        .select(*by, "best.*")
    )


def roc_points(
    scored_df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    drop_intermediate: bool = True,
) -> DataFrame:
    """Compute ``fpr`` and ``tpr`` with each distinct score as ``threshold``, for groups with both classes.

    ``point`` is a 1-based index in descending threshold order. ``drop_intermediate`` omits interior scores
    whose class counts equal those of the next lower score, since those points are collinear.

    Cumulative class and point counts are computed once within each score range. Offsets from the other
    ranges, one row per range, are then joined to the checkpointed scores, by broadcast if small enough.
    """
    ranged_df = assign_ranges(
        _score_counts(scored_df, label, score, by), [*by, F.desc("threshold")]
    )
    range_window = partial(over, [RANGE_ID, *by], "threshold DESC")
    counts_struct = "struct(positives, negatives)"
    lead_df = assign(ranged_df, following=f"lead({counts_struct}) {range_window()}")
    is_vertex = f"(NOT {counts_struct} <=> following OR NOT {drop_intermediate})"
    local_sums = {
        f"{name}_so_far": f"sum({name}) {range_window(CUMULATIVE_ROWS_FRAME)}"
        for name in _CLASS_COUNTS
    }
    join_key = f"struct({', '.join([RANGE_ID, *map(ident, by)])})"
    prior_vertex_count = f"count_if({is_vertex}) {range_window(CUMULATIVE_ROWS_FRAME)} - int({is_vertex})"
    local_totals_df = checkpoint(
        assign(
            lead_df, **local_sums, earlier_bends=prior_vertex_count, _stretch=join_key
        )
    )

    offsets_df = broadcast_if_small(
        _compute_range_offsets(local_totals_df, by, drop_intermediate)
    )
    global_sums = {
        f"{name}_so_far": f"{name}_so_far + {name}_before" for name in _CLASS_COUNTS
    }
    points_df = assign(
        local_totals_df.join(offsets_df, "_stretch"),
        **global_sums,
        following="coalesce(following, next_counts)",
    )
    is_highest = "positives_so_far = positives AND negatives_so_far = negatives"
    output_cols = named_columns(
        point=f"if({is_highest}, 1L, points_before + earlier_bends + 1)",
        threshold="threshold",
        fpr="try_divide(negatives_so_far, negatives_total)",
        tpr="try_divide(positives_so_far, positives_total)",
    )
    return points_df.filter(
        f"positives_total > 0 AND negatives_total > 0 AND ({is_highest} OR {is_vertex})"
    ).select(*by, *output_cols)


def _compute_range_offsets(
    local_totals_df: DataFrame, by: Sequence[str], drop_intermediate: bool
) -> DataFrame:
    """Return class and point offsets, class totals and the next score's counts for each group and range."""
    agg_exprs = named_columns(
        **_CLASS_TOTALS,
        inner_bends="max(earlier_bends)",
        first_counts="max_by(struct(positives, negatives), threshold)",
        second_counts="max_by(following, threshold)",
        last_counts="min_by(struct(positives, negatives), threshold)",
    )
    range_stats_df = local_totals_df.groupBy("_stretch", RANGE_ID, *by).agg(*agg_exprs)
    range_stats_df = assign(
        range_stats_df, next_counts=f"lead(first_counts) {over(by, RANGE_ID)}"
    )
    vertex_count = f"(inner_bends + int(NOT last_counts <=> next_counts OR NOT {drop_intermediate}))"
    # The highest score is always kept as a point, even if it is collinear.
    first_is_collinear = f"int(first_counts <=> coalesce(second_counts, next_counts) AND {drop_intermediate})"
    running_window = over(by, RANGE_ID, CUMULATIVE_ROWS_FRAME)
    offset_exprs = {
        "points_before": f"sum({vertex_count}) {running_window} - {vertex_count} + first({first_is_collinear}) {running_window}"
    }
    for name in _CLASS_COUNTS:
        offset_exprs[f"{name}_before"] = f"sum({name}) {running_window} - {name}"
        offset_exprs[f"{name}_total"] = (
            f"sum({name}) {over(by, RANGE_ID, UNBOUNDED_FRAME)}"
        )
    return range_stats_df.select(
        "_stretch", "next_counts", *named_columns(**offset_exprs)
    )


def build_roc_curve(points_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Prepend the origin, as ``point`` 0, to the output of ``roc_points``."""
    origin_struct = (
        "struct(0L AS point, double(NULL) AS threshold, 0D AS fpr, 0D AS tpr)"
    )
    point_struct = "struct(point, threshold, fpr, tpr)"
    return points_df.selectExpr(
        *map(ident, by),
        f"inline(if(point = 1, array({origin_struct}, {point_struct}), array({point_struct})))",
    )


def find_best_threshold(points_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's ROC point nearest the top-left corner (0, 1), with its ``distance``."""
    return _select_nearest_point(points_df, _CORNER_DISTANCE, by)


def find_nearest_point(
    points_df: DataFrame, threshold: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's ROC point whose threshold is nearest the SQL expression ``threshold``."""
    return _select_nearest_point(points_df, f"abs(threshold - {threshold})", by).drop(
        "distance"
    )


def average_threshold(
    fold_thresholds_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the unweighted mean, minimum and maximum of the best thresholds across folds."""
    agg_exprs = named_columns(
        folds="int(count(threshold))",
        threshold="round(avg(threshold), 12)",
        min_threshold="min(threshold)",
        max_threshold="max(threshold)",
    )
    return fold_thresholds_df.groupBy(*by).agg(*agg_exprs)


def area_under_curve(
    scored_df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    categories: Sequence[str] = (),
) -> DataFrame:
    """Return class counts and ``auc``, the probability that a positive scores higher than a negative.

    Concordant pairs (``wins``) are counted within each score range, then across ranges. Ties count as half.

    ``categories`` are low-cardinality columns of the same type. Each one splits the groups independently,
    giving one row per ``variable`` and ``level``, with null as its own level. They share the same ranges,
    so each row is shuffled once and exploded per category only in the task that counts its pairs.
    """
    counts_df = _score_counts(scored_df, label, score, [*by, *categories])
    order_cols = [*by, "threshold"]
    if categories:
        levels_expr = explode_rows(
            {"variable": literal(name), "level": ident(name)} for name in categories
        )
        ranged_df = partition_by_range_id(counts_df, order_cols).select(
            RANGE_ID, *order_cols, *_CLASS_COUNTS, F.expr(levels_expr)
        )
        by = [*by, "variable", "level"]
        # Tied scores within a level span multiple rows when the other categories differ.
        range_window = partial(over, [RANGE_ID, *by], "threshold")
        negatives_below = f"sum(negatives) {range_window(CUMULATIVE_RANGE_FRAME)} - sum(negatives) {range_window(PEER_ROWS_FRAME)} / 2D"
    else:
        ranged_df = assign_ranges(counts_df, order_cols)
        negatives_below = f"sum(negatives) {over([RANGE_ID, *by], 'threshold', CUMULATIVE_ROWS_FRAME)} - negatives / 2D"
    range_stats_df = (
        assign(ranged_df, wins=f"positives * ({negatives_below})")
        .groupBy(RANGE_ID, *by)
        .agg(*named_columns(**_CLASS_TOTALS, wins="sum(wins)"))
    )
    lower_range_negatives = f"double(sum(negatives) {over(by, RANGE_ID, CUMULATIVE_ROWS_FRAME)} - negatives)"
    auc = "try_divide(sum(wins), double(sum(positives)) * sum(negatives))"
    return (
        assign(range_stats_df, wins=f"wins + positives * {lower_range_negatives}")
        .groupBy(*by)
        .agg(*named_columns(**_CLASS_TOTALS, auc=auc))
    )


def approx_roc(
    scored_df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    bins: int = 400,
) -> DataFrame:
    """Return exact class counts, ``approx_auc`` and ``approx_threshold`` without sorting the scores.

    Scores are binned at quantiles of the negatives, and each edge gets its own bin so that heavily
    tied scores stay exact. No other bin holds more than ``1.1 / bins`` of the negatives. That fraction
    bounds the threshold's extra distance from the corner (0, 1), and half of it bounds the AUC error.
    """
    valid_df = _filter_valid_scores(scored_df, label, score, by)
    probabilities = array_literal(step / bins for step in range(bins + 1))
    sketch_exprs = named_columns(
        edges=f"percentile_approx(threshold, {probabilities}, {25 * bins})"
    )
    sketches_df = valid_df.filter("actual != 1").groupBy(*by).agg(*sketch_exprs)
    sketch_rows = collect_bounded(sketches_df, MAX_SKETCHED_GROUPS, "groups of scores")
    edges = {edge for row in sketch_rows for edge in row.edges or ()}
    splits = {
        -math.inf,
        0.0,
        math.inf,
        *edges,
        *(math.nextafter(edge, math.inf) for edge in edges),
    }

    binned_df = Bucketizer(
        splits=sorted(splits), inputCol="threshold", outputCol="bin"
    ).transform(valid_df)
    counts_df = binned_df.groupBy(*by, "bin").agg(
        *named_columns(threshold="min(threshold)", **_CLASS_COUNTS)
    )
    running_window = over(by, "bin DESC", CUMULATIVE_ROWS_FRAME)
    full_window = over(by, "bin DESC", UNBOUNDED_FRAME)
    curve_df = assign(
        counts_df,
        fpr=f"try_divide(sum(negatives) {running_window}, sum(negatives) {full_window})",
        tpr=f"try_divide(sum(positives) {running_window}, sum(positives) {full_window})",
        wins=f"negatives * (sum(positives) {running_window} - positives / 2D)",
    )
    agg_exprs = named_columns(
        **_CLASS_TOTALS,
        approx_auc="try_divide(sum(wins), double(sum(positives)) * sum(negatives))",
        approx_threshold=f"min_by(threshold, {_CORNER_DISTANCE})",
    )
    return curve_df.groupBy(*by).agg(*agg_exprs)
