"""Streaming jobs that clean and score incoming applications."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from riskframe.models.base import PROBABILITY, has_model, load_model, save_model
from riskframe.models.boosting import TreeSettings
from riskframe.operators.reshaping import latest_per_key
from riskframe.plans.features import clean_messages, compact_view, build_history_rollups
from riskframe.plans.modelling import DEFAULT_TREE_SETTINGS
from riskframe.plans.scoring import fit_scoring_model, score_and_tier
from riskframe.presets import FEED_KEY, FEED_RECENCY_COLUMNS, KEY
from riskframe.runtime import releases_intermediates, run_concurrently
from riskframe.sources import files
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.raw import RawTables
from riskframe.sources.tables import TableFolder
from riskframe.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    append_to_log,
    upsert_stream,
    open_stream,
)


def _refresh_rollups(raw: RawTables, output: TableFolder) -> dict[str, DataFrame]:
    """Return the history rollups, recomputing a stored one at startup only if its source files have changed."""
    history = TableFolder(raw.spark, output.subfolder("history"))
    rollups = build_history_rollups(raw.bureau, raw.previous)

    def refresh_rollup(rollup_name: str, source_table: str) -> DataFrame:
        source_metadata = {
            "aggregated_from": files.fingerprint(
                raw.spark, raw.folder.path(source_table)
            )
        }
        if (
            history.has(rollup_name)
            and (stored_df := history.read(rollup_name)).schema[KEY].metadata
            == source_metadata
        ):
            return stored_df
        return history.write(
            rollup_name, rollups[rollup_name].withMetadata(KEY, source_metadata)
        )

    tasks = (
        partial(refresh_rollup, *pair)
        for pair in zip(rollups, ("bureau", "previous_application"))
    )
    return dict(zip(rollups, run_concurrently(raw.spark, *tasks)))


def _load_or_train_model(
    raw: RawTables, output: TableFolder, settings: TreeSettings
) -> PipelineModel:
    """Load the stream's model, training it only on the first run so scores are consistent across restarts."""
    path = output.subfolder("model")
    if not has_model(raw.spark, path):
        save_model(fit_scoring_model(raw, settings), path)
    return load_model(path)


def stream_clean_applications(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Clean each incoming message, enrich it with credit history and append it to a feature log."""
    output = TableFolder(spark, destination)
    rollups = _refresh_rollups(RawTables(spark, source), output)
    feed = open_stream(spark, source, "application_feed", pace).drop("submitted_at")
    feature_log = append_to_log(
        feed, output.path("feature_log"), pace, partial(clean_messages, rollups=rollups)
    )
    return compact_view(feature_log, first=(FEED_KEY, KEY))


@releases_intermediates
def stream_score_applications(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Upsert each application's latest probability and tier; a late message never overwrites a newer version."""
    raw = RawTables(spark, source)
    output = TableFolder(spark, destination)
    artifacts = TableFolder(spark, output.subfolder("scoring"))
    model, rollups = run_concurrently(
        spark,
        lambda: _load_or_train_model(raw, artifacts, settings),
        lambda: _refresh_rollups(raw, artifacts),
    )

    def score_latest_messages(messages: DataFrame) -> DataFrame:
        scored_df = score_and_tier(
            model,
            clean_messages(
                latest_per_key(messages, KEY, FEED_RECENCY_COLUMNS), rollups
            ),
        )
        return scored_df.select(KEY, *FEED_RECENCY_COLUMNS, PROBABILITY, "risk_segment")

    feed = open_stream(spark, source, "application_feed", pace)
    table = KeyedTable(
        spark, output.subfolder("current_scores"), KEY, FEED_RECENCY_COLUMNS
    )
    return upsert_stream(feed, table, pace, score_latest_messages).drop("submitted_at")
