"""Streaming aggregations: bureau features, tier sizes and the feed's daily data quality.

None of them uses a watermark, because late rows must always be counted. Their state is one row per
applicant, tier or day.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from riskframe import presets
from riskframe.functions.sqltext import assign, literal, named_columns
from riskframe.operators.cleaning import columns_of_type, fill_missing
from riskframe.operators.default_rates import default_rate
from riskframe.operators.history import attach_label, roll_up
from riskframe.operators.tiers import HAS_TIER_FILTER, assign_tiers
from riskframe.operators.validation import outside
from riskframe.plans.evaluation import CHAMPION_SCORE
from riskframe.plans.features import BUREAU_AGGREGATIONS
from riskframe.presets import KEY, LABEL
from riskframe.runtime import cached
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.raw import RawTables
from riskframe.sources.tables import TableFolder
from riskframe.streaming.runner import AVAILABLE_NOW, Pace, upsert_stream, open_stream


def _open_keyed_table(
    spark: SparkSession, destination: str | None, name: str, key: str, **layout: int
) -> KeyedTable:
    return KeyedTable(
        spark, TableFolder(spark, destination).subfolder(name), key, **layout
    )


def tier_summary(scores: DataFrame, applications: DataFrame) -> DataFrame:
    """Compute each tier's score count, mean score and default rate among labelled rows.

    Labels are unioned in as extra rows from an inner join, for which Spark can broadcast a small
    micro-batch. A left join would shuffle all applications on every batch.
    """
    tiered_df = fill_missing(
        assign_tiers(scores, CHAMPION_SCORE), {"risk_segment": "Untiered"}
    )
    labels = attach_label(tiered_df, applications, KEY, LABEL).select(
        "risk_segment", LABEL
    )
    aggregations = named_columns(
        scored=f"count({KEY})",
        mean_score=f"avg(if({HAS_TIER_FILTER}, {CHAMPION_SCORE}, NULL))",
        labelled=f"count({LABEL})",
        defaults=f"count_if({LABEL} = 1)",
        default_rate_pct=default_rate(LABEL),
    )
    return (
        tiered_df.unionByName(labels, allowMissingColumns=True)
        .groupBy("risk_segment")
        .agg(*aggregations)
    )


def daily_quality(feed: DataFrame) -> DataFrame:
    """Count messages with missing values, out-of-range scores or invalid flags per submission date."""
    flag_columns = [
        name
        for name in columns_of_type(feed, IntegralType)
        if name.startswith(presets.FLAG_PREFIXES)
    ]
    quality_metrics = named_columns(
        messages="count(*)",
        **{
            f"missing_{name}": f"count_if({name} IS NULL)"
            for name in presets.EXTERNAL_SCORES
        },
        out_of_range=f"count_if({' OR '.join(map(outside, presets.UNIT_RANGE_COLUMNS))})",
        bad_flags=f"count_if({' OR '.join(f'{flag} NOT IN (0, 1)' for flag in flag_columns)})",
        unknown_gender=f"count_if(code_gender = {literal(presets.UNKNOWN_GENDER)})",
    )
    return (
        assign(feed, submitted_on="date(submitted_at)")
        .groupBy("submitted_on")
        .agg(*quality_metrics)
    )


def stream_bureau_rollup(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update each applicant's bureau features as credit reports arrive."""
    rollup = roll_up(
        open_stream(spark, source, "bureau", pace), KEY, BUREAU_AGGREGATIONS
    )
    return upsert_stream(
        rollup, _open_keyed_table(spark, destination, "bureau_rollup", KEY), pace
    )


def stream_tier_monitor(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update each tier's size, mean score and observed default rate as scores arrive."""
    scores = open_stream(spark, source, "prior_scores", pace)
    table = _open_keyed_table(
        spark, destination, "tier_monitor", "risk_segment", buckets=1
    )
    with cached(RawTables(spark, source).applications.select(KEY, LABEL)) as labels:
        return upsert_stream(tier_summary(scores, labels), table, pace)


def stream_daily_quality(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update the feed's daily data quality metrics; a late message counts towards its submission date."""
    daily_metrics = daily_quality(open_stream(spark, source, "application_feed", pace))
    return upsert_stream(
        daily_metrics,
        _open_keyed_table(
            spark, destination, "daily_quality", "submitted_on", buckets=1
        ),
        pace,
    )
