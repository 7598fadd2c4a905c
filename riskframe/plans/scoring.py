"""Score incoming applications with a saved model."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from riskframe.models.base import PROBABILITY, load_model, save_model, score
from riskframe.models.boosting import TreeSettings
from riskframe.operators.tiers import assign_tiers
from riskframe.plans.features import clean_messages, build_history_rollups
from riskframe.plans.modelling import BOOSTED_LEARNER, DEFAULT_TREE_SETTINGS
from riskframe.plans.preparation import ModelInput
from riskframe.presets import FEED_KEY, KEY
from riskframe.runtime import releases_intermediates
from riskframe.sources.raw import RawTables
from riskframe.sources.tables import TableFolder, materialize


def fit_scoring_model(
    raw: RawTables, settings: TreeSettings = DEFAULT_TREE_SETTINGS
) -> PipelineModel:
    """Fit a preprocessing and boosted tree pipeline on all labelled rows. The pipeline expects cleaned input."""
    model_input = ModelInput(raw)
    boosted_model = BOOSTED_LEARNER.fit(materialize(model_input.training), settings)
    return PipelineModel([model_input.preparation, *boosted_model.stages])


def score_and_tier(model: PipelineModel, cleaned_df: DataFrame) -> DataFrame:
    """Add the probability of default and the risk tier to a batch or streaming DataFrame."""
    return assign_tiers(score(model, cleaned_df), PROBABILITY)


@releases_intermediates
def score_new_applications(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Train and save a model, then reload it to score every feed message and assign risk tiers."""
    raw = RawTables(spark, source)
    output = TableFolder(spark, destination)
    save_model(fit_scoring_model(raw, settings), output.subfolder("model"))

    cleaned_df = clean_messages(
        raw.feed, build_history_rollups(raw.bureau, raw.previous)
    )
    scored_df = score_and_tier(load_model(output.subfolder("model")), cleaned_df)
    return output.write(
        "scored_feed", scored_df.select(FEED_KEY, KEY, PROBABILITY, "risk_segment")
    )
