"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are fitted on a bounded sample
using FTRL-Proximal with elastic-net penalties (McMahan et al., 2013): in each epoch every shard of the
sample is trained online from the same state, and Spark averages the updates. Scores are calibrated
into probabilities by temperature scaling on a held-out set.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.arrays import (
    lengths_to_offsets,
    split_batches,
    value_counts,
    text_slices,
)
from riskframe.llm.frames import broadcast_model, text_or_empty, with_struct_fields
from riskframe.runtime import collect_bounded
from riskframe.sources.scratch import Scratch

UNDETERMINED = "und"

# N-grams are hashed to this many bits. The rest of a 32-bit sort key holds the text's index in its slice.
FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS

_TEMPERATURES = np.geomspace(0.01, 100, 161)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the language classifier.

    About ``sample_per_language`` labelled texts per language are sampled by text hash, and one in
    ``calibrate_one_in`` of them is held out for temperature calibration. Having more than
    ``max_languages`` labels raises an error, since the model stores one weight per language and
    n-gram.
    """

    longest_ngram: int = 3
    sample_per_language: int = 2500
    calibrate_one_in: int = 5
    max_languages: int = 256
    epochs: int = 3
    shards: int = 4
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.005
    l2: float = 0.01

    def weights(self, linear: np.ndarray, squared_grads: np.ndarray) -> np.ndarray:
        """Compute weights from the two FTRL accumulators. Weights are zero where ``abs(linear) <= l1``."""
        thresholded = np.clip(linear, -self.l1, self.l1) - linear
        return thresholded / (
            (self.beta + np.sqrt(squared_grads)) / self.alpha + self.l2
        )


class _SparseRows(NamedTuple):
    """A sparse matrix in CSR format with no empty rows."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = [
            np.add.reduceat(weight_col[self.columns] * self.values, self.offsets[:-1])
            for weight_col in weights.T
        ]
        return np.column_stack(sums).astype(np.float64)


def _ngram_counts(texts: pa.Array, longest: int) -> _SparseRows:
    """Count the hashed n-grams in each text, after lower-casing it and padding both ends with a space."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    row_prefixes = np.arange(len(padded) + 1, dtype=np.uint32) << FEATURE_BITS
    char_prefixes = np.repeat(row_prefixes[:-1], [len(text) for text in padded])
    keys = []
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for offset in range(longest):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[offset:]
        ) * _HASH_MULTIPLIER
        start_prefixes = char_prefixes[: len(hashes)]
        keys.append(
            (start_prefixes | hashes >> 32 - FEATURE_BITS)[
                start_prefixes == char_prefixes[offset:]
            ]
        )
    distinct, counts = value_counts(np.concatenate(keys))
    return _SparseRows(
        np.searchsorted(distinct, row_prefixes),
        (distinct & NUM_FEATURES - 1).astype(np.int32),
        counts,
    )


class TfIdf(NamedTuple):
    """TF-IDF vectoriser. ``slots`` maps n-grams seen in training to 1-based indices and unseen ones to 0."""

    longest_ngram: int
    idf: np.ndarray
    slots: np.ndarray

    def vectors(self, texts: pa.Array) -> _SparseRows:
        """Return L2-normalised TF-IDF vectors with sublinear (logarithmic) term frequencies."""
        offsets, features, counts = _ngram_counts(texts, self.longest_ngram)
        values = (1 + np.log(counts.astype(np.float32))) * self.idf[features]
        norms = np.sqrt(np.add.reduceat(values * values, offsets[:-1]))
        return _SparseRows(
            offsets, self.slots[features], values / np.repeat(norms, np.diff(offsets))
        )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``weights`` has one row per feature slot and one column per language."""

    languages: tuple[str, ...]
    tf_idf: TfIdf
    weights: np.ndarray
    temperature: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the calibrated probability of each language for each text. Texts must not be null."""
        logits = [
            self.tf_idf.vectors(texts[rows]).times(self.weights)
            for rows in text_slices(texts, 1 << 18)
        ]
        return np.exp(_log_softmax(np.concatenate(logits) / self.temperature))

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred`` and its probability, ``score``, replacing any columns with those names.

        Each row is classified independently from its full text, so duplicate rows get the same prediction
        and ``docs`` may be a streaming DataFrame. Ties go to the first language in sort order. Texts that
        are null or contain no letter get ``und`` with score 0, as do all texts if the model had no
        training data.
        """
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return with_struct_fields(docs, undetermined)
        model_bc = broadcast_model(docs.sparkSession, self)

        @F.arrow_udf("lang_pred string, score double")
        def identify_language(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
            is_valid = has_letter.to_numpy(zero_copy_only=False)
            probs = model_bc.value.probabilities(texts)
            labels = pa.array([UNDETERMINED, *model_bc.value.languages]).take(
                is_valid * (probs.argmax(axis=1) + 1)
            )
            return pa.StructArray.from_arrays(
                [labels, is_valid * probs.max(axis=1)], ["lang_pred", "score"]
            )

        # Mark the UDF nondeterministic so that a downstream filter on the result does not evaluate it twice.
        predict_udf = identify_language.asNondeterministic()
        return with_struct_fields(
            docs, predict_udf(text_or_empty(text), _has_letter(text_or_empty(text)))
        )


def _document_frequencies(
    batches: Iterable[pa.RecordBatch], longest: int
) -> Iterator[pa.RecordBatch]:
    """Count a partition's documents per feature. The extra feature ``NUM_FEATURES`` holds its total count."""
    doc_freq = np.zeros(NUM_FEATURES + 1, np.int64)
    for batch in split_batches(batches, "text"):
        doc_freq += np.bincount(
            _ngram_counts(batch["text"], longest).columns, minlength=NUM_FEATURES + 1
        )
        doc_freq[NUM_FEATURES] += batch.num_rows
    yield pa.record_batch(
        {"feature": np.flatnonzero(doc_freq), "docs": doc_freq[doc_freq > 0]}
    )


def _fit_tf_idf(labelled: DataFrame, longest: int) -> TfIdf:
    count_docs = partial(_document_frequencies, longest=longest)
    partial_counts = labelled.select("text").mapInArrow(
        count_docs, "feature bigint, docs bigint"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("docs").alias("docs")).toArrow()
    )
    doc_freq = np.zeros(NUM_FEATURES + 1)
    doc_freq[totals["feature"].to_numpy()] = totals["docs"].to_numpy()
    idf = 1 + np.log((1 + doc_freq[NUM_FEATURES]) / (1 + doc_freq[:NUM_FEATURES]))
    seen = doc_freq[:NUM_FEATURES] > 0
    return TfIdf(
        longest, idf.astype(np.float32), (np.cumsum(seen) * seen).astype(np.int32)
    )


def _vectorise(
    batches: Iterable[pa.RecordBatch], tf_idf: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        offsets, *arrays = tf_idf.value.vectors(batch["text"])
        slots, values = (pa.ListArray.from_arrays(offsets, array) for array in arrays)
        yield batch.drop_columns("text").append_column("slots", slots).append_column(
            "values", values
        )


def _sample_examples(
    labelled: DataFrame,
    lang_counts: dict[str, int],
    tf_idf: TfIdf,
    training: TrainingConfig,
) -> DataFrame:
    """Sample, deduplicate and vectorise texts, adding a ``label`` index and a pseudo-random hash, ``draw``."""
    label = F.array_position(F.lit(list(lang_counts)), F.col("lang")).cast("int") - 1
    is_sampled = (
        F.pmod(F.xxhash64("text"), F.lit(list(lang_counts.values()))[label])
        < training.sample_per_language
    )
    texts = (
        labelled.filter(is_sampled)
        .select(label.alias("label"), F.hash("text").alias("draw"), "text")
        .distinct()
    )
    vectorise = partial(
        _vectorise, tf_idf=broadcast_model(labelled.sparkSession, tf_idf)
    )
    return texts.mapInArrow(
        vectorise, "label int, draw int, slots array<int>, values array<float>"
    )


def _train_epoch(
    examples: DataFrame, state: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Run one epoch over ``examples`` and return the two updated FTRL accumulators."""
    state_bc = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        linear, squared_grads = local_state = state_bc.value.copy()
        shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
        for label, slots, values in zip(
            shard["label"].to_pylist(), shard["slots"], shard["values"]
        ):
            slots = slots.values.to_numpy()
            values = values.values.to_numpy()
            old_squared = squared_grads[slots]
            weights = training.weights(linear[slots], old_squared)
            errors = np.exp(_log_softmax(values @ weights))
            errors[label] -= 1
            gradient = np.outer(values, errors)
            squared_grads[slots] = new_squared = old_squared + gradient**2
            linear[slots] += (
                gradient
                - (np.sqrt(new_squared) - np.sqrt(old_squared))
                / training.alpha
                * weights
            )
        delta = (local_state - state_bc.value).ravel()
        return pa.table({"cell": np.flatnonzero(delta), "change": delta[delta != 0]})

    sharded = examples.withColumn(
        "shard", F.pmod(F.hash("draw"), F.lit(training.shards))
    )
    shards = sharded.repartitionById(training.shards, "shard").groupBy("shard")
    deltas = shards.applyInArrow(train_shard, "cell bigint, change float")
    totals = deltas.groupBy("cell").agg(F.sum("change").alias("change")).toArrow()
    state_bc.destroy()
    new_state = state.copy()
    new_state.reshape(-1)[totals["cell"].to_numpy()] += (
        totals["change"].to_numpy() / training.shards
    )
    return new_state


def _compute_log_losses(
    batches: Iterable[pa.RecordBatch], weights: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Compute each batch's log loss per temperature, against both the true labels and uniform labels."""
    for batch in batches:
        offsets = lengths_to_offsets(batch["slots"].value_lengths().to_numpy())
        vectors = _SparseRows(
            offsets,
            batch["slots"].flatten().to_numpy(),
            batch["values"].flatten().to_numpy(),
        )
        logits, targets = vectors.times(weights.value), (
            np.arange(batch.num_rows),
            batch["label"].to_numpy(),
        )
        log_probs = (
            _log_softmax(logits / temperature) for temperature in _TEMPERATURES
        )
        label_loss, uniform_loss = np.array(
            [(-logp[targets].sum(), -logp.mean(axis=1).sum()) for logp in log_probs]
        ).T
        counts = np.full(len(_TEMPERATURES), batch.num_rows)
        yield pa.record_batch(
            {
                "temperature": _TEMPERATURES,
                "labelled": label_loss,
                "uniform": uniform_loss,
                "docs": counts,
            }
        )


def _fit_temperature(examples: DataFrame, weights: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 if there are no examples.

    Label smoothing with the weight of one example keeps a perfect classifier from driving the temperature to zero.
    """
    compute_losses = partial(
        _compute_log_losses,
        weights=examples.sparkSession.sparkContext.broadcast(weights),
    )
    losses = examples.mapInArrow(
        compute_losses,
        "temperature double, labelled double, uniform double, docs bigint",
    )
    totals = losses.groupBy("temperature").agg(
        F.expr("sum(labelled) + sum(uniform) / sum(docs) AS loss")
    )
    return min(
        ((row.loss, row.temperature) for row in totals.collect()), default=(0, 1.0)
    )[1]


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train a language classifier on the rows with a non-null ``label`` and at least one letter in the text.

    Texts are never truncated. Duplicate texts all count towards document frequencies but are deduplicated
    for fitting the weights. Other columns are ignored. If there are no valid rows, the model has no languages.
    """
    rows = docs.select(
        F.col(label).cast("string").alias("lang"), text_or_empty(text).alias("text")
    )
    labelled = rows.filter(F.isnotnull("lang") & _has_letter(F.col("text")))
    lang_counts = dict(
        sorted(
            collect_bounded(
                labelled.groupBy("lang").count(), training.max_languages, "languages"
            )
        )
    )
    tf_idf = _fit_tf_idf(labelled, training.longest_ngram)
    state = np.zeros((2, tf_idf.slots.max() + 1, len(lang_counts)), np.float32)
    if not lang_counts:
        return LanguageModel((), tf_idf, state[0], 1.0)
    # Skip the holdout for languages with very few texts, which need all of them for training.
    can_hold_out = F.lit(
        [count >= 2 * training.calibrate_one_in for count in lang_counts.values()]
    )[F.col("label")]
    is_holdout = can_hold_out & (F.pmod("draw", F.lit(training.calibrate_one_in)) == 0)
    with Scratch(docs.sparkSession) as scratch:
        examples = scratch.store(
            _sample_examples(labelled, lang_counts, tf_idf, training)
        )
        for _ in range(training.epochs):
            state = _train_epoch(examples.filter(~is_holdout), state, training)
        weights = np.asfortranarray(training.weights(*state))
        return LanguageModel(
            tuple(lang_counts),
            tf_idf,
            weights,
            _fit_temperature(examples.filter(is_holdout), weights),
        )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, text: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Run ``model.identify`` and keep rows with an identified language and a score of at least ``min_score``."""
    return model.identify(docs, text).filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
