import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from riskframe.llm.packing import Bm25, InvertedIndex, pack_sequences, pack_by_retrieval
from riskframe.llm.queries import (
    PACKING_TOKENIZER,
    packing_layout,
    resolve_tokenizer_path,
)
from riskframe.llm.tokenizing import TextEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    to_multiset,
    create_df,
    generate_random_text,
    with_conflicting_columns,
)


def reference_token_ids(texts, tokenizer_name=PACKING_TOKENIZER):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def pack_docs(docs, **kwargs):
    return pack_by_retrieval(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), end_id=1, **kwargs
    )


def group_contiguous_pieces(pieces, key_col, position_col):
    """Group pieces by ``key_col`` and assert that each group is contiguous from position 0."""
    grouped = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[position_col]):
        grouped[piece[key_col]].append(piece)
    for group in grouped.values():
        assert [piece[position_col] for piece in group] == list(
            accumulate((piece.length for piece in group[:-1]), initial=0)
        )
    return grouped


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(name):
    rng = random.Random(0)
    encoder = TextEncoder(resolve_tokenizer_path(name))
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices("".join(EDGE_CASE_TEXTS[1:]), k=60)) for _ in range(500)),
    ]
    texts += [
        "<|ENDOFTEXT|>. J\N{COMBINING CARON}, ÀB!? Straße... IT'S.",
        "".join(rng.choices("aBÉÿ.,!? ", k=3000)),
    ]
    for batch in (texts[:300], texts[200:], texts[:50], [""]):
        actual = [
            ids
            for _, id_lists in encoder.encode(pa.array(batch))
            for ids in id_lists.to_pylist()
        ]
        assert actual == reference_token_ids(batch, name)


def test_inverted_index_scores_match_bm25_formula():
    rng = np.random.default_rng(0)
    docs = [rng.integers(0, 12, size) for size in rng.integers(1, 40, 30)]
    idf = rng.uniform(0.1, 3, 12)

    def reference_score(doc):
        term_counts = np.bincount(doc, minlength=12)
        return (
            idf
            * term_counts
            * 2.2
            / (term_counts + 1.2 * (0.25 + 0.75 * len(doc) / 20))
        )[np.unique(docs[0])].sum()

    assert np.allclose(
        InvertedIndex(docs, Bm25(idf, 20.0)).scores(docs[0]),
        [reference_score(doc) for doc in docs],
    )


def test_packs_nearest_unused_neighbour_and_carries_overflow_to_next_sequence():
    docs = [np.array(ids) for ids in ([0, 0], [5, 5], [3, 4], [0, 3, 3], [5, 5])]
    expected = [
        (0, 0, 2, 0, 0),
        (3, 0, 2, 0, 2),
        (3, 2, 1, 1, 0),
        (2, 0, 2, 1, 1),
        (1, 0, 1, 1, 3),
    ]
    assert list(pack_sequences(docs, Bm25(np.ones(6), 2.0), 4)) == [
        *expected,
        (1, 1, 1, 2, 0),
        (4, 0, 2, 2, 1),
    ]


def test_packs_related_documents_together_regardless_of_partitioning(spark):
    rng = random.Random(1)
    topics = [
        "cat dog horse sheep goat",
        "red green blue pink brown",
        "bread milk rice soup cake",
    ]
    rows = [
        (doc_id, " ".join(rng.choices(topics[doc_id % 3].split(), k=15)))
        for doc_id in range(120)
    ]
    pieces = pack_docs(create_df(spark, rows, TEXT_SCHEMA), window=64).collect()
    assert all(
        len({piece.doc_id % 3 for piece in sequence}) == 1
        for sequence in group_contiguous_pieces(
            pieces, "sequence_id", "offset"
        ).values()
    )
    assert sorted(
        pack_docs(create_df(spark, rows[::-1], TEXT_SCHEMA, 1), window=64).collect()
    ) == sorted(pieces)


def test_edge_case_tokens_are_packed_exactly_once_across_shards(spark, like_a_cluster):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_random_text(random.Random(2), 60_000),
        *["one hot text"] * 200,
    ]
    docs = with_conflicting_columns(
        create_df(spark, enumerate(texts), TEXT_SCHEMA), "ids", "shard", "offset", "id"
    )
    pieces = pack_docs(docs, window=128, shard_tokens=10_000).collect()
    pieces_by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, ids in enumerate(reference_token_ids(texts)):
        assert np.frombuffer(
            b"".join(piece.ids for piece in pieces_by_doc[doc_id]), "<u4"
        ).tolist() == [*ids, 1]
    assert all(
        sequence[-1].offset + sequence[-1].length <= 128
        for sequence in group_contiguous_pieces(
            pieces, "sequence_id", "offset"
        ).values()
    )
    assert (
        len(
            {
                piece.sequence_id >> 32
                for piece in pieces
                if piece.doc_id > len(EDGE_CASE_TEXTS)
            }
        )
        >= 5
    )


@pytest.mark.parametrize("rows", [[], [(1, "cat"), (1, "cat"), (None, "dog")]])
def test_handles_empty_input_duplicate_rows_and_null_ids(spark, rows):
    assert to_multiset(
        pack_docs(create_df(spark, rows, TEXT_SCHEMA)).select("doc_id", "length")
    ) == to_multiset((doc_id, 2) for doc_id, _ in rows)


def test_job_packs_all_tokens_with_low_padding(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").collect()
    pieces = packing_layout(spark, tables).collect()
    pieces_by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset")
    for doc, ids in zip(docs, reference_token_ids(row.text for row in docs)):
        ids = np.array([*ids, 1], "<u4")
        assert sum(piece.length for piece in pieces_by_doc[doc.doc_id]) == len(ids)
        for piece in pieces_by_doc[doc.doc_id]:
            assert piece.doc_tokens == len(ids)
            assert piece.ids_crc32 == zlib.crc32(
                ids[piece.start : piece.start + piece.length]
            )
    assert max(piece.offset + piece.length for piece in pieces) == 2048
    assert sum(piece.length for piece in pieces) > 0.995 * 2048 * len(sequences)
