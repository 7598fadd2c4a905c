"""Byte-level BPE that encodes each distinct word of the corpus once.

Each block of documents is split into pre-tokens (called words here) and dictionary-encoded. The
dictionary indices (slots) are stored as one compressed column, so only one row per block and distinct
word is shuffled. This limits skew: even the most frequent word has at most one row per block. The
distinct words of the corpus are encoded, their token ids are joined back, and each block is
reassembled by position. Decoding looks up the ids in a table of token bytes.
"""

import base64
import json
import sys
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.llm import arrays
from riskframe.llm.frames import text_or_empty, temp_column_name
from riskframe.sources.scratch import store

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BLOCK_SCHEMA = "block bigint, words array<string>, docs binary, positions binary"
_ENCODED_BATCH_BYTES = 32 << 20


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Load a mapping of token bytes to ids from a file with one base64 token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def _pack_positions(slots: np.ndarray) -> bytes:
    """Serialize slots as byte planes, which compress well because frequent words have small slots."""
    planes = slots.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T
    return arrays.serialize_batch(
        pa.record_batch({f"byte_{i}": plane for i, plane in enumerate(planes)})
    )


def _unpack_positions(blob: pa.Scalar) -> np.ndarray:
    return (
        np.column_stack(
            [plane.to_numpy() for plane in arrays.deserialize_batch(blob).columns]
        )
        .view("<u4")
        .ravel()
    )


def _find_tiktoken_unassigned_chars() -> str:
    """Return letters and digits that ``regex`` recognizes but tiktoken's older Unicode version does not."""
    pattern = r"[\p{L}\p{N}]+"
    byte_ranks = {bytes([value]): value for value in range(256)}
    regex_chars = "".join(
        regex.findall(pattern, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    probe = tiktoken.Encoding(
        "probe", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return "".join(
        sorted(set(regex_chars) - set(probe.decode(probe.encode_ordinary(regex_chars))))
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space followed by a visible ASCII character. Return the chunks and their count per text.

    ``SPLIT_PATTERN`` always starts a word at these boundaries, so it only needs to run once per distinct chunk.
    """
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    text_offsets = arrays.lengths_to_offsets(pc.binary_length(texts).to_numpy())
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (
        (data[:-1] == ord(" ")) & (data[1:] > ord(" ")) & (data[1:] <= ord("~"))
    )
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    return chunks, np.diff(np.searchsorted(chunk_offsets, text_offsets))


def _pretokenize(chunks: pa.Array, unassigned: str) -> pa.Array:
    """Split each chunk into words, treating ``unassigned`` characters as neither letters nor digits."""
    pattern = regex.compile(SPLIT_PATTERN)
    texts = chunks.to_numpy(zero_copy_only=False)
    replacements = dict.fromkeys(
        map(ord, set(unassigned).intersection("".join(texts))),
        "\N{REPLACEMENT CHARACTER}",
    )

    def split_masked(text: str) -> list[str]:
        return [
            text[slice(*match.span())]
            for match in pattern.finditer(text.translate(replacements))
        ]

    split = split_masked if replacements else pattern.findall
    mask = pc.match_substring_regex(chunks, "^ ?[A-Za-z]+$").to_numpy(
        zero_copy_only=False
    )
    return pa.array(
        ([text] if is_word else split(text) for text, is_word in zip(texts, mask)),
        pa.list_(pa.string()),
    )


def _dictionary_encode_words(
    texts: pa.Array, unassigned: str
) -> tuple[pa.Array, pa.Array]:
    """Return a dictionary of distinct words and each text as a list of indices into it."""
    chunks, lengths = zip(
        *(_split_into_chunks(texts[rows]) for rows in arrays.text_slices(texts))
    )
    chunks = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
    pretokens = [
        _pretokenize(chunks.dictionary[rows], unassigned)
        for rows in arrays.text_slices(chunks.dictionary)
    ]
    pretokens = pa.chunked_array(pretokens, pa.list_(pa.string())).combine_chunks()
    words = pretokens.flatten().dictionary_encode()
    indices_by_chunk = pa.ListArray.from_arrays(
        arrays.lengths_to_offsets(pretokens.value_lengths()), words.indices
    )
    index_batches = arrays.gather_lists(
        chunks.indices.to_numpy(), np.concatenate(lengths), indices_by_chunk
    )
    return words.dictionary, pa.concat_arrays([lists for _, lists in index_batches])


def _index_block(block: pa.RecordBatch, unassigned: str) -> dict[str, list | pa.Array]:
    """Build a block's word dictionary, most frequent first, and record the slot at each word position."""
    words, indices_by_doc = _dictionary_encode_words(block["text"], unassigned)
    word_indices = indices_by_doc.flatten().to_numpy()
    frequency_order = np.argsort(-np.bincount(word_indices), kind="stable")
    return {
        "words": pa.ListArray.from_arrays([0, len(words)], words.take(frequency_order)),
        "docs": [
            arrays.serialize_batch(
                pa.record_batch(
                    {"id": block["id"], "words": indices_by_doc.value_lengths()}
                )
            )
        ],
        "positions": [
            _pack_positions(np.argsort(frequency_order).astype(np.uint32)[word_indices])
        ],
    }


def _index_blocks(
    batches: Iterable[pa.RecordBatch], unassigned: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    blocks = arrays.coalesce_batches(arrays.split_batches(batches, "text"), block_bytes)
    for block_id, block in enumerate(
        blocks, start=TaskContext.get().partitionId() << 32
    ):
        yield pa.record_batch({"block": [block_id], **_index_block(block, unassigned)})


def encode_words(words: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add an ``ids`` column by BPE-encoding each ``word`` as a single pre-token."""
    encoder = tiktoken.Encoding(
        "whole_words",
        pat_str=r"[\s\S]+",
        mergeable_ranks=dict(ranks),
        special_tokens={},
    )
    enc_bc = words.sparkSession.sparkContext.broadcast(encoder)

    @F.arrow_udf("array<int>")
    def merge_byte_pairs(batch: pa.Array) -> pa.Array:
        return pa.array(
            map(enc_bc.value.encode_ordinary, batch.to_numpy(zero_copy_only=False)),
            pa.list_(pa.int32()),
        )

    return words.withColumn("ids", merge_byte_pairs("word"))


def _serialize_by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each coalesced batch of encoded words into one compressed row per block."""
    for batch in arrays.coalesce_batches(batches, _ENCODED_BATCH_BYTES):
        sorted_batch = batch.sort_by([("block", "ascending"), ("slot", "ascending")])
        offsets, payload = arrays.run_offsets(
            sorted_batch["block"].to_numpy()
        ), sorted_batch.select(["slot", "ids"])
        bundles = [
            arrays.serialize_batch(_delta_encode(payload[a:b]))
            for a, b in zip(offsets, offsets[1:])
        ]
        yield pa.record_batch(
            {"block": sorted_batch["block"].take(offsets[:-1]), "answers": bundles}
        )


def _delta_encode(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Pack slot deltas, token counts and token ids into one row. Deltas are smaller and compress better."""
    columns = {
        "steps": pa.array(np.diff(batch["slot"].to_numpy(), prepend=np.int32(0))),
        "counts": batch["ids"].value_lengths(),
        "ids": batch["ids"].flatten(),
    }
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(col)], col)
            for name, col in columns.items()
        }
    )


def _decode_ids_by_slot(bundles: pa.ChunkedArray) -> pa.Array:
    if not len(bundles):
        return pa.array([], pa.list_(pa.int32()))
    batch = pa.concat_batches([arrays.deserialize_batch(bundle) for bundle in bundles])
    slots = np.concatenate(
        [np.cumsum(deltas.values.to_numpy()) for deltas in batch["steps"]]
    )
    ids = pa.ListArray.from_arrays(
        arrays.lengths_to_offsets(batch["counts"].flatten()), batch["ids"].flatten()
    )
    return ids.take(np.argsort(slots))


def _reassemble_documents(block: pa.Table, bundles: pa.Table) -> pa.Table:
    docs = arrays.deserialize_batch(block["docs"][0])
    slots = _unpack_positions(block["positions"][0])
    encoded = arrays.gather_lists(
        slots, docs["words"].to_numpy(), _decode_ids_by_slot(bundles["answers"])
    )
    return pa.Table.from_batches(
        [pa.record_batch({"id": docs["id"][rows], "ids": ids}) for rows, ids in encoded]
    )


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Return each document's id and token ``ids``, BPE-encoding each ``SPLIT_PATTERN`` match independently.

    No special tokens are used. Null or empty texts produce an empty array, and long texts are not truncated.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input produces an
    empty result. ``block_bytes`` trades task memory against shuffle size and does not affect the result.
    """
    input_df = docs.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    index_partition = partial(
        _index_blocks,
        unassigned=_find_tiktoken_unassigned_chars(),
        block_bytes=block_bytes,
    )
    # Bucket by join key to avoid reshuffling the positions and the vocabulary.
    blocks = store(
        input_df.mapInArrow(index_partition, _BLOCK_SCHEMA), bucket_by="block"
    )
    block_words = blocks.select("block", F.posexplode("words").alias("slot", "word"))
    vocabulary = store(
        encode_words(block_words.select("word").distinct(), ranks), bucket_by="word"
    )
    encoded_words = block_words.join(vocabulary, "word").drop("word")
    bundles = encoded_words.mapInArrow(
        _serialize_by_block, "block bigint, answers binary"
    )
    cogrouped = blocks.drop("words").groupBy("block").cogroup(bundles.groupBy("block"))
    schema = (
        StructType()
        .add("id", input_df.schema["id"].dataType)
        .add(vocabulary.schema["ids"])
    )
    return cogrouped.applyInArrow(_reassemble_documents, schema).withColumnRenamed(
        "id", id_column
    )


def token_table(ranks: Mapping[bytes, int]) -> Column:
    """Build a constant array of token bytes indexed by id. Its size depends on the vocabulary, not the corpus."""
    tokens_by_id = {
        rank: base64.b64encode(token).decode() for token, rank in ranks.items()
    }
    tokens = [
        tokens_by_id.get(rank) for rank in range(max(tokens_by_id, default=0) + 1)
    ]
    # Spark parses the JSON once at planning time; a list literal would need one JVM call per token.
    return F.from_json(F.lit(json.dumps(tokens)), "array<binary>")


def decode(
    encoded: DataFrame, ranks: Mapping[bytes, int], ids_column: str = "ids"
) -> DataFrame:
    """Decode the token ids in ``ids_column`` into a binary ``decoded`` column, replacing it if it exists.

    An empty array decodes to empty bytes. A null array, or one with a null or unknown id, decodes to null.
    The token table is sent to every task for per-array lookups: exploding to one row per token would cost
    more than the entire encoding, and a UDF would add a second Python worker to the tasks of ``encode``.
    """
    tokens = token_table(ranks)
    temp_column = temp_column_name()
    # array_join only accepts strings. The casts preserve the bytes, even if they are not valid UTF-8.
    token_strings = F.transform(
        ids_column,
        lambda token_id: F.get(tokens, token_id.try_cast("int")).cast("string"),
    )
    decoded = F.when(
        F.forall(temp_column, F.isnotnull), F.array_join(temp_column, "").cast("binary")
    )
    return (
        encoded.withColumn(temp_column, token_strings)
        .withColumn("decoded", decoded)
        .drop(temp_column)
    )
