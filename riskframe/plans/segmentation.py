"""Segment the portfolio into risk tiers, profile each tier, and publish the reports."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskframe import presets
from riskframe.functions.scalars import format_dollars
from riskframe.functions.sqltext import assign
from riskframe.models.base import PROBABILITY
from riskframe.operators import tiers
from riskframe.operators.categories import add_ordinal_codes
from riskframe.operators.cleaning import recode
from riskframe.operators.profiling import table_shapes
from riskframe.operators.quantiles import QUARTILES, approx_quantiles, box_stats
from riskframe.plans.evaluation import (
    CHAMPION_SCORE,
    champion_predictions,
    read_stored_scores,
)
from riskframe.plans.modelling import PREDICTION_TABLE
from riskframe.plans.preparation import (
    ModelInput,
    resolve_modelling_table,
    get_or_build_modelling_table,
)
from riskframe.presets import KEY, LABEL
from riskframe.runtime import map_concurrently, releases_intermediates, run_concurrently
from riskframe.sources.raw import RawTables
from riskframe.sources.tables import TableFolder, TableBuilder

SEGMENT_TABLE = "segment_portfolio"

_PREDICTION_COLUMNS = (KEY, "actual", PROBABILITY, "predicted_class", "split")


def segment(modelling: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join predictions to the modelling table and assign risk tiers. Unscored applications get nulls."""
    return tiers.assign_tiers(
        tiers.join_predictions(modelling, predictions, KEY), PROBABILITY
    )


def _default_rates(segments: DataFrame) -> DataFrame:
    return tiers.sort_by_tier(tiers.tier_default_rates(segments, LABEL), "split")


def _numeric_profile(segments: DataFrame) -> DataFrame:
    means = tiers.tier_means(segments, presets.TIER_MEAN_COLUMNS)
    return tiers.sort_by_tier(
        assign(means, amt_credit_text=format_dollars("amt_credit"))
    )


def _categorical_profile(segments: DataFrame) -> DataFrame:
    return tiers.sort_by_tier(
        tiers.tier_modes(segments, presets.TIER_MODE_COLUMNS), "variable"
    )


def _box_stats(segments: DataFrame) -> DataFrame:
    stats = box_stats(
        segments.filter(tiers.HAS_TIER_FILTER),
        presets.TIER_BOX_COLUMNS,
        ["risk_segment"],
    )
    return tiers.sort_by_tier(stats, "variable")


def _gender_distribution(segments: DataFrame) -> DataFrame:
    return tiers.sort_by_tier(
        tiers.tier_crosstab(segments, "code_gender"), "code_gender"
    )


_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "tier_box_stats": _box_stats,
    "score_histogram": partial(tiers.histogram, column=PROBABILITY),
    "tier_distribution": tiers.tier_sizes,
    "tier_default_rate": _default_rates,
    "tier_numeric_profile": _numeric_profile,
    "tier_categorical_profile": _categorical_profile,
    "tier_gender_crosstab": _gender_distribution,
}


def tier_reports(segments: DataFrame) -> dict[str, TableBuilder]:
    """Return the dashboard report builders for a segment table, keyed by output table name."""
    return {name: partial(report, segments) for name, report in _REPORTS.items()}


def _resolve_predictions(raw_tables: RawTables, output: TableFolder) -> DataFrame:
    """Return the stored predictions from any model, falling back to a plan for the champion's predictions."""
    predictions = (
        output.read(PREDICTION_TABLE)
        if output.has(PREDICTION_TABLE)
        else champion_predictions(raw_tables)
    )
    return predictions.select(*_PREDICTION_COLUMNS)


@releases_intermediates
def segment_portfolio(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Join the stored modelling and prediction tables, assign risk tiers, and write the segment table.

    Existing inputs are not modified. Missing inputs are built first, using the champion model for predictions.
    """
    raw_tables = RawTables(spark, source)
    output = TableFolder(spark, destination)
    modelling, predictions = run_concurrently(
        spark,
        lambda: get_or_build_modelling_table(raw_tables, output),
        lambda: output.read_or_build(
            PREDICTION_TABLE, lambda: champion_predictions(raw_tables)
        ),
    )
    return output.write(
        SEGMENT_TABLE, segment(modelling, predictions.select(*_PREDICTION_COLUMNS))
    )


@releases_intermediates
def publish_dashboard_tables(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Write the segment table and its seven reports, then read them back and return their shapes.

    A modelling or prediction table in the destination is used in place of the raw tables.
    """
    raw_tables = RawTables(spark, source)
    output = TableFolder(spark, destination)
    modelling, predictions = run_concurrently(
        spark,
        lambda: resolve_modelling_table(raw_tables, output),
        lambda: _resolve_predictions(raw_tables, output),
    )
    reports = tier_reports(output.write(SEGMENT_TABLE, segment(modelling, predictions)))
    table_names = [SEGMENT_TABLE, *output.write_all(reports)]
    return table_shapes(
        dict(zip(table_names, map_concurrently(spark, output.read, table_names)))
    )


def _build_tiered_features(
    spark: SparkSession, source: str, features: Sequence[str] = ()
) -> DataFrame:
    """Build a minimal segment table for one report, computing only ``features`` and no decision threshold."""
    raw_tables = RawTables(spark, source)
    applications = (
        ModelInput(raw_tables, features).training
        if features
        else raw_tables.applications
    )
    scores = read_stored_scores(raw_tables).selectExpr(
        KEY, f"{CHAMPION_SCORE} AS {PROBABILITY}", "split"
    )
    return segment(applications, scores)


def score_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Return a histogram of the champion model's default probabilities with ten equal-width bins."""
    return tiers.histogram(_build_tiered_features(spark, source), PROBABILITY)


def tier_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and share of applicants in each risk tier."""
    return tiers.tier_sizes(_build_tiered_features(spark, source))


def tier_distribution_by_split(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and share of scored applicants in each risk tier, by train/test split."""
    return tiers.tier_sizes_by_split(
        _build_tiered_features(spark, source).filter(f"{PROBABILITY} IS NOT NULL")
    )


def encode_declared_order(spark: SparkSession, source: str) -> DataFrame:
    """Ordinal-encode each application's risk tier and education level using their declared order."""
    category_orders = {
        "risk_segment": tuple(tiers.RISK_TIERS),
        "name_education_type": presets.EDUCATION_ORDER,
    }
    code_columns = {
        "risk_segment": "risk_code",
        "name_education_type": "education_code",
    }
    return add_ordinal_codes(
        _build_tiered_features(spark, source).select(KEY, *category_orders),
        category_orders,
        code_columns,
    )


def tier_default_rate(spark: SparkSession, source: str) -> DataFrame:
    """Return each tier's observed default rate, overall and by train/test split."""
    return _default_rates(_build_tiered_features(spark, source))


def tier_numeric_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return mean age, tenure, car age, credit and history counts per tier and for the whole portfolio."""
    return _numeric_profile(
        _build_tiered_features(spark, source, presets.TIER_MEAN_COLUMNS)
    )


def tier_categorical_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return the mode of gender, education, family status, employer type and occupation per tier."""
    return _categorical_profile(
        _build_tiered_features(spark, source, presets.TIER_MODE_COLUMNS)
    )


def tier_box_stats(spark: SparkSession, source: str) -> DataFrame:
    """Return exact quartiles and whiskers per tier for age, tenure, credit and two history counts."""
    return _box_stats(_build_tiered_features(spark, source, presets.TIER_BOX_COLUMNS))


def approx_tier_quartiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate quartiles per tier in a single pass, with at most 0.5% rank error."""
    columns = presets.TIER_BOX_COLUMNS
    segments = _build_tiered_features(spark, source, columns).filter(
        tiers.HAS_TIER_FILTER
    )
    quartiles = approx_quantiles(
        segments, columns, QUARTILES, ["risk_segment"], rank_error=0.005
    )
    return quartiles.filter("value_count > 0").drop("missing_count")


def tier_gender_crosstab(spark: SparkSession, source: str) -> DataFrame:
    """Return the gender distribution within each tier, in percent."""
    return _gender_distribution(
        recode(
            _build_tiered_features(spark, source),
            {"code_gender": presets.RECODINGS["code_gender"]},
        )
    )
