"""Exact substring deduplication using relative Lempel-Ziv (RLZ) parsing against reference blocks.

Factorizing a document is only useful against blocks that share a long match with it, so an anchor
index routes each part of a document to the relevant block. A window's anchor is its minimizer (the
word n-gram with the smallest hash), so identical windows have identical anchors. A passage is a run
of windows with the same anchor, and all passages for an anchor go to the same block. Only passages
with a repeated anchor are shuffled, and identical passages are parsed once. Factors at least one
window long become duplicate spans.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.llm import arrays
from riskframe.llm.frames import (
    broadcast_if_small,
    row_key,
    text_or_empty,
    temp_column_name,
    with_struct_fields,
)
from riskframe.llm.lz_parse import find_long_factors
from riskframe.sources.scratch import Scratch, store

_BLOCK_BYTES = 1 << 20
_WORD_AND_WHITESPACE = re.compile(rb"\S+\s*")


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _find_anchor_runs(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``anchor`` and word range ``[start, stop)`` of every passage in each text."""
    anchor_words = max(window // 3, min(window, 4))
    for batch in arrays.split_batches(batches, "text"):
        words = arrays.split_words(batch["text"])
        vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64
        )[words.ids]
        starts = words.window_starts(window)
        ngram_hashes = arrays.rolling_hashes(word_hashes, anchor_words)
        doc_indices = words.owners()[starts]
        anchors = _sliding_minimum(ngram_hashes, window - anchor_words + 1)[starts]
        # Also end a passage at any window that starts with its anchor. This keeps passages short in
        # periodic text and ensures that none contains the same window twice.
        anchor_ends = np.flatnonzero(ngram_hashes[starts] == anchors) + 1
        boundaries, _ = arrays.value_counts(
            np.concatenate(
                [
                    arrays.run_offsets(anchors),
                    arrays.run_offsets(doc_indices),
                    anchor_ends,
                ]
            )
        )
        first, last = boundaries[:-1], boundaries[1:] - 1
        doc_offsets = words.offsets[doc_indices[first]]
        runs = {
            "owner": batch["owner"].take(doc_indices[first]),
            "anchor": anchors[first].view(np.int64),
            "start": (starts[first] - doc_offsets).astype(np.int32),
            "stop": (starts[last] - doc_offsets + window).astype(np.int32),
        }
        yield pa.record_batch(runs)


def _extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text"):
        runs = batch["runs"].flatten()
        run_counts = batch["runs"].value_lengths().to_numpy()
        passage_texts = []
        word_slices = map(
            slice, runs.field("start").to_numpy(), runs.field("stop").to_numpy()
        )
        for text, run_count in zip(
            batch["text"].cast(pa.binary()).to_pylist(), run_counts
        ):
            words = text.split()
            passage_texts += (
                b" ".join(words[word_slice])
                for word_slice in islice(word_slices, run_count)
            )
        passages = {
            "owner": batch["owner"].take(
                np.repeat(np.arange(batch.num_rows), run_counts)
            ),
            "anchor": runs.field("anchor"),
            "start": runs.field("start"),
            "passage": pa.array(passage_texts, pa.string()),
        }
        yield pa.record_batch(passages)


def _find_candidate_passages(
    texts: DataFrame, window: int, scratch: Scratch
) -> DataFrame:
    """Return the ``owner``, ``anchor``, ``start`` and text of every passage with a repeated anchor."""

    def schema_with_owner(ddl: str) -> StructType:
        return StructType([texts.schema["owner"], *StructType.fromDDL(ddl)])

    find_runs = partial(_find_anchor_runs, window=window)
    runs = scratch.store(
        texts.mapInArrow(
            find_runs, schema_with_owner("anchor bigint, start int, stop int")
        )
    )
    repeated_anchors = scratch.store(
        runs.groupBy("anchor").count().filter("count > 1").drop("count")
    )
    runs_by_doc = runs.join(repeated_anchors, "anchor").groupBy("owner")
    candidate_runs = scratch.store(
        runs_by_doc.agg(
            F.expr("sort_array(collect_set(struct(start, stop, anchor))) AS runs")
        )
    )
    passages = texts.join(candidate_runs, "owner").mapInArrow(
        _extract_passages, schema_with_owner("anchor bigint, start int, passage string")
    )
    return passages.withColumn("copies", F.lit(1))


def _parse_blocks(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for block in arrays.rebatch_by_key(batches, "anchor", _BLOCK_BYTES):
        passage_indices, starts, stops = find_long_factors(
            arrays.split_words(block["passage"]), window
        )
        yield pa.record_batch(
            {
                "digest": block["digest"].take(passage_indices),
                "first": starts,
                "after": stops,
            }
        )


def _explode_windows(passages: DataFrame, window: int) -> DataFrame:
    """Explode passages into one passage per window, using the hash of the whole window as its anchor."""
    windows = (
        passages.selectExpr("digest AS owner", "copies", "split(passage, ' ') AS words")
        .selectExpr("*", f"explode(sequence(0, size(words) - {window})) AS start")
        .selectExpr(
            "owner",
            "copies",
            "start",
            f"concat_ws(' ', slice(words, start + 1, {window})) AS passage",
        )
    )
    return windows.withColumn("anchor", F.xxhash64("passage"))


def _factorize_passages(
    passages: DataFrame, window: int, max_passages: int | None, scratch: Scratch
) -> DataFrame:
    """Return the ``owner``, ``start`` and ``stop`` of every factor of at least ``window`` words.

    A skewed anchor, with more than ``max_passages`` distinct passages, would produce an unbounded block.
    Its passages are split into windows instead, which spreads them across partitions without losing matches.
    """
    passages = scratch.store(passages)
    digest = F.substring(F.unhex(F.sha2("passage", 256)), 1, 16)
    passage_counts = passages.groupBy("anchor", "passage").agg(
        F.sum("copies").alias("copies")
    )
    distinct_passages = scratch.store(passage_counts.withColumn("digest", digest))
    # A duplicated passage is a single factor. It needs no parsing itself, but other passages may match it.
    word_count = F.size(F.split("passage", " ")).cast("bigint")
    factors = distinct_passages.filter("copies > 1").select(
        "digest", F.lit(0).alias("first"), word_count.alias("after")
    )

    anchor_stats = distinct_passages.groupBy("anchor").agg(
        F.count("*").alias("size"), F.min("copies").alias("fewest")
    )
    anchors_to_parse = scratch.store(anchor_stats.filter("size > 1 AND fewest = 1"))
    if (
        max_passages
        and not (
            skewed_anchors := anchors_to_parse.filter(F.col("size") > max_passages)
        ).isEmpty()
    ):
        skewed_anchors = broadcast_if_small(skewed_anchors)
        windows = _explode_windows(
            distinct_passages.join(skewed_anchors, "anchor", "semi"), window
        )
        factors = factors.union(_factorize_passages(windows, window, None, scratch))
        distinct_passages = distinct_passages.join(skewed_anchors, "anchor", "anti")
    blocks = (
        distinct_passages.join(anchors_to_parse, "anchor", "semi")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    parse = partial(_parse_blocks, window=window)
    factors = factors.union(
        blocks.mapInArrow(parse, "digest binary, first bigint, after bigint")
    )

    occurrences = passages.select("owner", "start", digest.alias("digest")).join(
        scratch.store(factors), "digest"
    )
    return occurrences.selectExpr(
        "owner", "start + first AS start", "start + after AS stop"
    )


def _select_keyed_texts(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    return docs.select(
        row_key(id_column, text).alias("owner"), text_or_empty(text).alias("text")
    )


def find_duplicate_spans(
    docs: DataFrame,
    window: int = 35,
    id_column: str = "doc_id",
    text: str = "text",
    max_passages: int = 500,
) -> DataFrame:
    """Return the row key (``owner``) and sorted duplicate ``spans`` of each document that has any.

    Spans are word index ranges ``[start, stop)`` and may overlap. ``max_passages`` only affects
    performance, not the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    with Scratch(docs.sparkSession) as scratch:
        passages = _find_candidate_passages(
            _select_keyed_texts(docs, id_column, text), window, scratch
        )
        spans = _factorize_passages(passages, window, max_passages, scratch).groupBy(
            "owner"
        )
        return store(
            spans.agg(F.expr("sort_array(collect_set(struct(start, stop))) AS spans"))
        )


def _remove_spans(text: bytes, spans: list[dict] | None) -> tuple[bytes, int, int]:
    if not spans:
        return text, len(text.split()), 0
    words = _WORD_AND_WHITESPACE.findall(text)
    kept_words = []
    cursor = 0
    for span in spans:
        kept_words += words[cursor : span["start"]]
        cursor = max(cursor, span["stop"])
    kept_words += words[cursor:]
    return b"".join(kept_words).rstrip(), len(words), len(words) - len(kept_words)


def _remove_spans_from_column(text: Column, spans: str) -> Column:
    @F.arrow_udf("kept_text string, n_words bigint, n_removed bigint")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"kept_text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
        )
        return pa.array(
            [
                _remove_spans(doc.as_py(), doc_spans.as_py())
                for doc, doc_spans in zip(texts, spans)
            ],
            result_type,
        )

    # Mark the UDF as nondeterministic so a downstream filter on its result does not evaluate it twice.
    return remove_spans_udf.asNondeterministic()(text.cast("binary"), spans)


def remove_duplicate_spans(
    docs: DataFrame,
    window: int = 35,
    id_column: str = "doc_id",
    text: str = "text",
    max_passages: int = 500,
) -> DataFrame:
    """Remove duplicate spans, adding or replacing ``kept_text``, ``n_words`` and ``n_removed``.

    A word is removed if it is part of ``window`` consecutive words that also occur at any other
    position in the input, including the same document. All occurrences are removed. Words are
    compared exactly, and retained words keep their trailing whitespace.

    Text without duplicates is unchanged regardless of length, and null text is treated as empty.
    Duplicate rows match each other and are all returned. IDs may be null. Empty input produces
    empty output.
    """
    key_column = temp_column_name()
    spans_column = temp_column_name()
    duplicate_spans = find_duplicate_spans(
        docs, window, id_column, text, max_passages
    ).toDF(key_column, spans_column)
    docs_with_spans = docs.join(
        duplicate_spans, row_key(id_column, text) == F.col(key_column), "left"
    )
    return with_struct_fields(
        docs_with_spans, _remove_spans_from_column(text_or_empty(text), spans_column)
    ).drop(key_column, spans_column)
