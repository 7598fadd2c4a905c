"""Quality rules with adaptive thresholds per language and source.

Every signal is summarised per group in a quantile sketch with logarithmic bins (Masson et al.,
"DDSketch", 2019). Sketches merge by adding counts, so skewed sources are aggregated map-side, small
groups can fall back to a parent group's merged sketch, and results are independent of partitioning.
Thresholds are interquartile range (IQR) fences, so they reject nothing in a group without outliers.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm import arrays
from riskframe.llm.frames import (
    broadcast_if_small,
    filter_by_keys,
    row_key,
    text_or_empty,
    with_struct_fields,
)
from riskframe.sources.scratch import store

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capital_words",
    "n_letter_words",
    "n_echo_words",
)

# Quantile estimates have at most 1% relative error. Values below _MIN_SKETCH_VALUE share its bin.
_BIN_RATIO = 1.01 / 0.99
_MIN_SKETCH_VALUE = 1e-6


@dataclass(frozen=True)
class QualitySignal:
    """A non-negative SQL expression over ``COUNTS``. High outliers fail, as do low ones if ``two_sided``.

    ``min_spread`` is a lower bound on the IQR, which would otherwise be 0 when most texts score 0.
    """

    name: str
    value: str
    min_spread: float
    two_sided: bool = False


SIGNALS = (
    QualitySignal("word_length", "word_chars / n_words", 0.5, two_sided=True),
    QualitySignal("symbols", "n_symbols / n_words", 0.04),
    # Smooth the denominator so that a single duplicate line does not fail a two- or three-line text.
    QualitySignal("duplicate_lines", "n_dup_lines / (n_lines + 4)", 0.1),
    QualitySignal("repeated_words", "n_repeat_words / n_words", 0.08),
    QualitySignal("echoed_words", "n_echo_words / n_words", 0.08),
    QualitySignal("capital_words", "n_capital_words / n_words", 0.1),
    QualitySignal("letterless_words", "1 - n_letter_words / n_words", 0.08),
)


@dataclass(frozen=True)
class QualityRules:
    """Two fixed base rules, plus outlier thresholds ``reach`` IQRs beyond each signal's quartiles.

    A group with fewer than ``min_group_docs`` documents falls back to its parent group's sketch.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    signals: tuple[QualitySignal, ...] = SIGNALS
    reach: float = 3.0
    min_group_docs: int = 100


def _count_repeated_ngram_words(words: arrays.TokenizedTexts) -> np.ndarray:
    """Count the words covered by repeated n-grams within each text. Hash matches are verified exactly."""
    starts = words.window_starts(REPEAT_WINDOW)
    text_ids = words.owners()
    hashes = arrays.rolling_hashes(
        arrays.mix64(text_ids << 32 | words.ids), REPEAT_WINDOW
    )[starts]
    unique_hashes, counts = arrays.value_counts(hashes)
    candidates = starts[
        pc.is_in(hashes, pa.array(unique_hashes[counts > 1])).to_numpy(
            zero_copy_only=False
        )
    ]
    ngrams = np.column_stack(
        [
            text_ids[candidates],
            *(words.ids[candidates + k] for k in range(REPEAT_WINDOW)),
        ]
    )
    ngram_bytes = ngrams.astype(np.int32).view(f"V{4 * (REPEAT_WINDOW + 1)}").ravel()
    _, inverse, counts = np.unique(ngram_bytes, return_inverse=True, return_counts=True)
    dup_starts = candidates[counts[inverse] > 1]
    return arrays.run_sums(
        arrays.coverage_mask(dup_starts, dup_starts + REPEAT_WINDOW, len(words.ids)),
        words.offsets,
    )


def _count_consecutive_repeats(words: arrays.TokenizedTexts) -> np.ndarray:
    """Count the words in each text that equal the preceding word."""
    starts = words.window_starts(2)
    return np.diff(
        np.searchsorted(
            starts[words.ids[starts] == words.ids[starts + 1]], words.offsets
        )
    )


def _count(texts: pa.Array) -> pa.StructArray:
    words = arrays.split_words(texts)
    lines_per_text = [
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.cast(pa.binary()).to_pylist()
    ]

    def sum_per_text(word_values: pa.Array) -> np.ndarray:
        return arrays.run_sums(
            word_values.to_numpy(zero_copy_only=False)[words.ids], words.offsets
        )

    counts = {
        "n_words": np.diff(words.offsets),
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary)),
        "n_symbols": sum_per_text(pc.count_substring_regex(words.vocabulary, SYMBOLS)),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_capital_words": sum_per_text(pc.utf8_is_upper(words.vocabulary)),
        "n_letter_words": sum_per_text(
            pc.match_substring_regex(words.vocabulary, r"\pL")
        ),
        "n_echo_words": _count_consecutive_repeats(words),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in COUNTS], COUNTS
    )


def text_counts(text: str) -> Column:
    """Return a struct of the ``COUNTS`` for a text column. Blank lines are not counted."""

    @F.arrow_udf(", ".join(f"{name} bigint" for name in COUNTS))
    def count_text(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_count(texts[rows]) for rows in arrays.text_slices(texts)]
        )

    return count_text(text_or_empty(text))


def build_sketches(values: DataFrame) -> DataFrame:
    """Aggregate ``group``, ``signal`` and ``value`` rows into a ``docs`` count per logarithmic ``bin``."""
    bin_index = F.ceil(
        F.log(F.greatest("value", F.lit(_MIN_SKETCH_VALUE))) / math.log(_BIN_RATIO)
    )
    return values.groupBy("group", "signal", bin_index.alias("bin")).agg(
        F.count("*").alias("docs")
    )


def _explode_group_prefixes(group: str) -> Column:
    """Explode the ``group`` array into one row per prefix, including the empty and full arrays."""
    return F.explode(
        F.transform(
            F.sequence(F.lit(0), F.size(group)), lambda size: F.slice(group, 1, size)
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Return the sketches of all groups, plus a merged sketch for every group prefix."""
    exploded = sketches.select(
        _explode_group_prefixes("group").alias("group"), "signal", "bin", "docs"
    )
    return exploded.groupBy("group", "signal", "bin").agg(F.sum("docs").alias("docs"))


def estimate_quartiles(sketches: DataFrame) -> DataFrame:
    """Return ``docs``, ``q1`` and ``q3`` per group and signal. A sketch has at most a few thousand bins."""
    quartile_bins = sketches.groupBy("group", "signal").agg(
        F.sum("docs").alias("docs"),
        F.percentile("bin", [0.25, 0.75], F.col("docs")).alias("bins"),
    )
    q1, q3 = (
        2 * F.pow(_BIN_RATIO, F.col("bins")[i]) / (_BIN_RATIO + 1) for i in (0, 1)
    )
    return quartile_bins.select(
        "group", "signal", "docs", q1.alias("q1"), q3.alias("q3")
    )


def fit_thresholds(
    doc_stats: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Fit ``low`` and ``high`` thresholds per ``group``, one column per signal. Documents must contain words."""
    values = doc_stats.select(
        "group", *(F.expr(s.value).cast("double").alias(s.name) for s in rules.signals)
    )
    sketches = roll_up_sketches(
        build_sketches(values.unpivot("group", None, "signal", "value"))
    )
    eligible = estimate_quartiles(sketches).filter(
        (F.col("docs") >= rules.min_group_docs) | (F.size("group") == 0)
    )
    scopes = (
        doc_stats.select("group")
        .distinct()
        .withColumn("scope", _explode_group_prefixes("group"))
    )

    def compute_bounds(signal: QualitySignal) -> Column:
        margin = rules.reach * F.greatest(
            F.col("q3") - F.col("q1"), F.lit(signal.min_spread)
        )
        low = F.col("q1") - margin if signal.two_sided else F.lit(-math.inf)
        scope_depth = F.when(F.col("signal") == signal.name, F.size("scope"))
        return F.max_by(
            F.struct(low.alias("low"), (F.col("q3") + margin).alias("high")),
            scope_depth,
        )

    return (
        scopes.join(eligible.withColumnRenamed("group", "scope"), "scope")
        .groupBy("group")
        .agg(*(compute_bounds(signal).alias(signal.name) for signal in rules.signals))
    )


def evaluate_quality(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    by: Sequence[str] = ("lang", "source"),
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each row's id, ``row_key``, ``COUNTS``, ``base_failed``, ``failed_signals`` and ``kept``.

    Thresholds are fitted on all documents that pass the base rules, grouped by the ``by`` columns.
    Null is treated as a regular value in those columns and in the id. Thresholds are inclusive.
    Texts are never truncated; null or empty texts have no words and fail the base rules. Duplicate
    rows are all counted and returned. Other columns are ignored, and empty input gives empty output.
    """
    rows = docs.select(
        row_key(id_column, text).alias("row_key"),
        F.array(*(F.col(name).cast("string") for name in by))
        .cast("array<string>")
        .alias("group"),
        F.col(text).alias("text"),
    )
    too_short = F.col("n_words") < max(rules.min_words, 1)
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    doc_stats = store(with_struct_fields(rows, text_counts("text")).drop("text"))
    doc_stats = doc_stats.withColumn("base_failed", too_short | too_repetitive)
    thresholds = store(fit_thresholds(doc_stats.filter("NOT base_failed"), rules))

    def name_if_failed(signal: QualitySignal) -> Column:
        in_bounds = F.expr(signal.value).between(
            F.col(signal.name)["low"], F.col(signal.name)["high"]
        )
        return F.when(F.col("base_failed"), None).when(~in_bounds, signal.name)

    failed_signals = F.array_compact(F.array(*map(name_if_failed, rules.signals)))
    return doc_stats.join(broadcast_if_small(thresholds), "group", "left").select(
        F.col("row_key.id").alias(id_column),
        "row_key",
        *COUNTS,
        "base_failed",
        failed_signals.alias("failed_signals"),
        (~F.col("base_failed") & (F.size(failed_signals) == 0)).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    by: Sequence[str] = ("lang", "source"),
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns.

    Rows with the same id and text are all dropped if any of them is rejected.
    """
    rejected_keys = (
        evaluate_quality(docs, id_column, text, by, rules)
        .filter("NOT kept")
        .select("row_key")
    )
    return filter_by_keys(docs, row_key(id_column, text), store(rejected_keys), "anti")
