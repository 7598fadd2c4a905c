"""Pack documents into training sequences so that each sequence contains lexically related texts.

The corpus is partitioned into size-bounded shards, co-locating documents with the same MinHash of
their terms. Each shard has a BM25 inverted index over its tokens, weighted by corpus-wide
statistics. Each sequence starts with a seed document and is filled with its highest-scoring unused
neighbours. Overflow from the last document seeds the next sequence, so only the last sequence of a
shard needs padding.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.llm import arrays
from riskframe.llm.frames import broadcast_model, text_or_empty
from riskframe.llm.tokenizing import TextEncoder
from riskframe.sources.scratch import store

_PIECE_FIELDS = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"

# Minimum token count per document when sizing shards; this also bounds the documents per shard.
_MIN_LOAD = 256

_TEXT_BYTES_PER_BATCH = 16 << 20


@dataclass(frozen=True)
class Bm25:
    """Corpus statistics, the standard BM25 parameters, and the maximum number of query terms per seed."""

    idf: np.ndarray
    mean_length: float
    k1: float = 1.2
    b: float = 0.75
    query_terms: int = 24


def _build_postings(
    docs: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return postings as parallel term, document index and term frequency arrays, sorted by term."""
    keys = np.concatenate(docs, dtype=np.int64)
    keys <<= 32
    keys |= np.repeat(np.arange(len(docs), dtype=np.int32), [len(ids) for ids in docs])
    unique_keys, frequencies = arrays.value_counts(keys)
    return unique_keys >> 32, unique_keys & 0xFFFFFFFF, frequencies


class InvertedIndex:
    """BM25 weights for one shard's documents, indexed by term."""

    def __init__(self, docs: list[np.ndarray], bm25: Bm25):
        terms, self._docs, frequencies = _build_postings(docs)
        norms = bm25.k1 * (
            1
            - bm25.b
            + bm25.b * np.array([len(ids) for ids in docs]) / bm25.mean_length
        )
        self._weights = (
            bm25.idf[terms]
            * frequencies
            * (bm25.k1 + 1)
            / (frequencies + norms[self._docs])
        )
        self._sizes = np.bincount(terms, minlength=len(bm25.idf))
        self._starts = arrays.lengths_to_offsets(self._sizes)
        self._bm25, self._count = bm25, len(docs)

    def scores(self, seed_ids: np.ndarray) -> np.ndarray:
        """Score every document against the seed's top-weighted terms that also occur in other documents."""
        terms, frequencies = arrays.value_counts(seed_ids)
        term_weights = (
            self._bm25.idf[terms]
            * frequencies
            / (frequencies + self._bm25.k1)
            * (self._sizes[terms] > 1)
        )
        query = terms[
            np.argsort(-term_weights, kind="stable")[: self._bm25.query_terms]
        ]
        posting_indices = arrays.concat_ranges(self._starts[query], self._sizes[query])
        return np.bincount(
            self._docs[posting_indices], self._weights[posting_indices], self._count
        )


class DocumentSegment(NamedTuple):
    """A span of ``length`` tokens from ``start`` in a document, placed at ``offset`` in a sequence."""

    doc: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_sequences(
    docs: list[np.ndarray], bm25: Bm25, window: int
) -> Iterator[DocumentSegment]:
    """Pack all tokens of ``docs``, which must each be non-empty. Score ties go to the first document."""
    index = InvertedIndex(docs, bm25)
    unused = np.ones(len(docs), bool)
    n_packed, scores = 0, None
    for _ in docs:
        doc = int(
            np.argmax(np.where(unused, scores, -1) if n_packed % window else unused)
        )
        ids, start, unused[doc] = docs[doc], 0, False
        while start < len(ids):
            segment = DocumentSegment(
                doc,
                start,
                min(len(ids) - start, window - n_packed % window),
                *divmod(n_packed, window),
            )
            start = start + segment.length
            n_packed = n_packed + segment.length
            if segment.offset == 0 and segment.length < window:
                scores = index.scores(ids[-window:])
            yield segment


def _tokenise(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's token ``ids``, token count and ``topic`` (the MinHash of its terms)."""
    encoder = shared.value
    permutation = np.argsort(arrays.mix64(np.arange(encoder.vocabulary_size))).astype(
        np.int32
    )
    permutation[end_id] = encoder.vocabulary_size
    for block in arrays.coalesce_batches(
        arrays.split_batches(batches, "text"), _TEXT_BYTES_PER_BATCH
    ):
        for rows, id_lists in encoder.encode(block["text"]):
            lengths = id_lists.value_lengths().to_numpy().astype(np.int64) + 1
            ids, starts = (
                np.insert(id_lists.flatten(), np.cumsum(lengths - 1), end_id),
                np.cumsum(lengths) - lengths,
            )
            id_bytes = [token_ids.tobytes() for token_ids in np.split(ids, starts[1:])]
            topics = np.minimum.reduceat(permutation[ids], starts)
            yield pa.record_batch(
                {
                    "id": block["id"][rows],
                    "topic": topics,
                    "doc_tokens": lengths,
                    "ids": id_bytes,
                }
            )


def _unpack_token_ids(batch: pa.RecordBatch, dtype: np.dtype) -> list[np.ndarray]:
    return [np.frombuffer(ids, dtype) for ids in batch["ids"].to_pylist()]


def _count_terms(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype, terms: int
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(terms, np.int64)
    for batch in arrays.split_batches(batches, "ids"):
        for ids in _unpack_token_ids(batch, dtype):
            # NumPy increments each distinct index once, so repeated terms count once per document.
            doc_freqs[ids] += 1
    yield pa.record_batch(
        {"term": np.flatnonzero(doc_freqs), "docs": doc_freqs[doc_freqs > 0]}
    )


def _fit_bm25(tokenised: DataFrame, encoder: TextEncoder) -> Bm25:
    count_terms = partial(
        _count_terms, dtype=encoder.dtype, terms=encoder.vocabulary_size
    )
    partial_counts = tokenised.select("ids").mapInArrow(
        count_terms, "term bigint, docs bigint"
    )
    term_counts = (
        partial_counts.groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    )
    doc_freqs = np.bincount(
        term_counts["term"].to_numpy(),
        term_counts["docs"].to_numpy(),
        encoder.vocabulary_size,
    )
    n_docs, mean_length = tokenised.select(F.count("*"), F.avg("doc_tokens")).first()
    return Bm25(
        np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)), mean_length or 1.0
    )


def _assign_shards(tokenised: DataFrame, shard_tokens: int) -> DataFrame:
    """Assign shards by cumulative token load per topic, spreading skewed topics across multiple shards.

    The number of topics is bounded by the vocabulary size, regardless of corpus size.
    """
    load = F.sum(F.greatest("doc_tokens", F.lit(_MIN_LOAD))).alias("load")
    topics = tokenised.groupBy("topic").agg(load).toArrow().sort_by("topic")
    topic_offsets = topics.append_column(
        "before", [arrays.lengths_to_offsets(topics["load"].to_numpy())[:-1]]
    )
    with_offsets = tokenised.join(
        F.broadcast(tokenised.sparkSession.createDataFrame(topic_offsets)), "topic"
    )
    return with_offsets.selectExpr(
        "id",
        "ids",
        f"(before + pmod(xxhash64(id, ids), load)) DIV {shard_tokens} AS shard",
    )


def _pack_block(
    block: pa.RecordBatch, dtype: np.dtype, bm25: Bm25, window: int, first_id: int
) -> pa.RecordBatch:
    block = block.sort_by([("id", "ascending"), ("ids", "ascending")])
    docs = _unpack_token_ids(block, dtype)
    segments = list(pack_sequences(docs, bm25, window))
    doc, start, length, sequence, offset = np.array(segments, np.int64).T
    columns = {
        "id": block["id"].take(doc),
        "start": start,
        "length": length,
        "doc_tokens": np.array([len(ids) for ids in docs])[doc],
        "sequence_id": first_id + sequence,
        "offset": offset,
        "ids": [
            docs[seg.doc][seg.start : seg.start + seg.length].astype("<u4").tobytes()
            for seg in segments
        ],
    }
    return pa.record_batch(columns)


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 2048,
    id_column: str = "doc_id",
    text: str = "text",
    shard_tokens: int = 3 << 20,
) -> DataFrame:
    """Pack all texts, each followed by ``end_id``, into sequences of at most ``window`` tokens.

    Returns one row per segment: the document id, the segment's ``start`` and ``length`` within the
    document's ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as
    little-endian unsigned 32-bit integers. Every token is in exactly one segment, and sequences
    have no gaps.

    Null or empty texts encode to just ``end_id``, and long texts span consecutive sequences. Score
    ties go to the smallest document id, so the result is independent of partitioning. Duplicate rows
    and rows with null ids are all packed. Other columns are ignored, and empty input gives empty output.
    """
    encoder = TextEncoder(tokenizer_file)
    spark = docs.sparkSession
    if not 0 <= end_id < encoder.vocabulary_size or window < 1:
        raise ValueError(
            "end_id must be in the vocabulary, and a window must hold at least one id"
        )
    rows = docs.select(F.col(id_column).alias("id"), text_or_empty(text).alias("text"))

    def schema_with_id(fields: str) -> StructType:
        return StructType([rows.schema["id"], *StructType.fromDDL(fields)]).toNullable()

    tokenise = partial(_tokenise, shared=broadcast_model(spark, encoder), end_id=end_id)
    tokenised = store(
        rows.mapInArrow(
            tokenise, schema_with_id("topic int, doc_tokens bigint, ids binary")
        )
    )
    bm25 = broadcast_model(spark, _fit_bm25(tokenised, encoder))
    dtype = encoder.dtype

    def pack_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_id = key[0].as_py() << 32
        # Only a heavily duplicated row can overflow a shard, which is then packed in multiple blocks.
        for block in arrays.coalesce_batches(
            batches, max(2 * shard_tokens * dtype.itemsize, 8 << 20)
        ):
            segments = _pack_block(block, dtype, bm25.value, window, next_id)
            next_id = segments["sequence_id"][-1].as_py() + 1
            yield segments

    shards = _assign_shards(tokenised, shard_tokens).groupBy("shard")
    return shards.applyInArrow(
        pack_shard, schema_with_id(_PIECE_FIELDS)
    ).withColumnRenamed("id", id_column)
