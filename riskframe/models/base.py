"""Shared model components: persistable pipeline stages, the learner interface and scoring."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from typing import Any, Generic, TypeVar

from pyspark.ml import Model, PipelineModel, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.pipeline import PipelineSharedReadWrite
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sqltext import ident, explode_rows
from riskframe.runtime import checkpoint, map_concurrently, create_small_table
from riskframe.sources.files import (
    SUCCESS_MARKER_OPTIONS,
    is_finished,
    validate_folder_contents,
)

FEATURES = "features"
PROBABILITY = "predicted_probability"

Settings = TypeVar("Settings")


class _StageWriter(DefaultParamsWriter):
    """Saves a stage or a pipeline of stages in MLlib's format.

    Replaces the default writer, which writes metadata files sequentially and starts one Python
    worker per core for each file.
    """

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        stages = getattr(self.instance, "stages", [])
        pipeline_params = (
            {"stageUids": [stage.uid for stage in stages], "language": "Python"}
            if stages
            else None
        )
        metadata = self._get_metadata_to_save(
            self.instance, spark, paramMap=pipeline_params
        )

        def save_stage(index: int) -> None:
            stage = stages[index]
            stage.save(
                PipelineSharedReadWrite.getStagePath(
                    stage.uid, index, len(stages), f"{path}/stages"
                )
            )

        map_concurrently(spark, save_stage, range(len(stages)))
        # Write the metadata last so that its presence indicates a complete save.
        writer = create_small_table(spark, [[metadata]], "value string").write
        writer.options(**SUCCESS_MARKER_OPTIONS).text(f"{path}/metadata")


class FittedStage(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage whose state is fully JSON-serializable, so MLlib can save and load it.

    Transforming triggers no Spark action, so a fitted stage also works on streaming DataFrames.
    """

    learned = Param(
        Params._dummy(), "learned", "what the stage learned from its training rows"
    )

    def __init__(self, **learned: Any):
        super().__init__()
        self._set(learned=learned)

    @property
    def state(self) -> dict[str, Any]:
        return self.getOrDefault(self.learned)

    def write(self) -> _StageWriter:
        return _StageWriter(self)


class Learner(ABC, Generic[Settings]):
    """Base class for a family of default-risk models.

    The encoder and classifier are fitted separately so that tuning candidates can share an encoder.
    """

    label: str

    @abstractmethod
    def fit_encoder(self, df: DataFrame) -> Transformer:
        """Fit the stage that assembles all model inputs into the ``FEATURES`` column."""

    @abstractmethod
    def fit_classifier(
        self, encoded: DataFrame, settings: Settings
    ) -> list[Transformer]:
        """Fit the stages that add the ``PROBABILITY`` column."""

    @abstractmethod
    def trial_scores(
        self,
        encoded: DataFrame,
        candidates: Sequence[Settings],
        train_filter: str,
        score_filter: str,
    ) -> DataFrame:
        """Fit each candidate on rows matching ``train_filter`` and score rows matching ``score_filter``.

        The result is materialized and has the schema produced by ``stack_trials``.
        """

    def fold_encoders(self, df: DataFrame) -> Callable[[str], Transformer]:
        """Return a function that takes a SQL predicate on ``fold`` and fits an encoder on the matching rows."""
        return lambda train_filter: self.fit_encoder(df.filter(train_filter))

    def encode(
        self, encoder: Transformer, df: DataFrame, train_filter: str
    ) -> DataFrame:
        """Add ``FEATURES`` for training, using an encoder fitted on the rows matching ``train_filter``."""
        return encoder.transform(df)

    def fit(self, df: DataFrame, settings: Settings) -> PipelineModel:
        """Fit a single model and its preprocessing using only ``df``."""
        encoder = self.fit_encoder(df)
        encoded = self.encode(encoder, df, "true").select(FEATURES, self.label)
        return PipelineModel([encoder, *self.fit_classifier(encoded, settings)])


def trial_column(candidate: int) -> str:
    """Return the name of the predicted probability column for a candidate index."""
    return f"_trial_{candidate}"


def stack_trials(
    predictions: DataFrame,
    encoded: DataFrame,
    candidates: Collection[int],
    is_materialized: bool = False,
) -> DataFrame:
    """Unpivot the trial columns into one row per input row and ``candidate``, with its ``PROBABILITY``.

    All columns of ``encoded`` except ``FEATURES`` are passed through. The predictions are
    checkpointed first unless ``is_materialized`` is set.
    """
    passthrough_columns = [ident(name) for name in encoded.columns if name != FEATURES]
    materialized = (
        predictions
        if is_materialized
        else checkpoint(
            predictions.selectExpr(*passthrough_columns, *map(trial_column, candidates))
        )
    )
    trials = (
        {"candidate": str(candidate), PROBABILITY: trial_column(candidate)}
        for candidate in candidates
    )
    # Always true, but the equality predicates let Spark prune this table when querying another candidate.
    candidate_filter = " OR ".join(
        f"candidate = {candidate}" for candidate in candidates
    )
    return materialized.selectExpr(*passthrough_columns, explode_rows(trials)).filter(
        candidate_filter
    )


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add each row's probability of default. No action is triggered, so ``df`` may be a streaming DataFrame."""
    return model.transform(df).drop(FEATURES)


def save_model(model: PipelineModel, path: str) -> None:
    """Save a model with its fitted preprocessing, overwriting any existing model at ``path``."""
    writer = _StageWriter(model)
    validate_folder_contents(writer.sparkSession, path, "metadata", "stages")
    writer.overwrite().save(path)


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a complete model written by ``save_model``."""
    return is_finished(spark, f"{path}/metadata")


def load_model(path: str) -> PipelineModel:
    """Load a model written by ``save_model``."""
    return PipelineModel.load(path)
