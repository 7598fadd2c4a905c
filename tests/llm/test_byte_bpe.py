import random
import re
from hashlib import sha256

import pytest
import tiktoken

from riskframe.llm.byte_bpe import SPLIT_PATTERN, decode, encode, read_ranks
from riskframe.llm.queries import (
    BYTE_RANKS,
    byte_bpe_round_trip,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    to_multiset,
    create_df,
    get_executed_plan,
    generate_random_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(BYTE_RANKS))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_edge_cases_match_tiktoken_and_round_trip_with_small_blocks(
    spark, like_a_cluster, ranks, library
):
    rng = random.Random(1)
    alphabet = "".join(filter(None, EDGE_CASE_TEXTS))
    texts = [
        *EDGE_CASE_TEXTS,
        generate_random_text(rng, 200_000),
        "x" * 20_000,
        " " * 5000,
        "the " * 9000,
    ]
    texts += ["".join(rng.choices(alphabet, k=80)) for _ in range(200)]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    encoded = encode(
        with_conflicting_columns(
            create_df(spark, rows, TEXT_SCHEMA), "ids", "block", "id"
        ),
        ranks,
        block_bytes=1000,
    )
    decoded = decode(with_conflicting_columns(encoded, "decoded"), ranks)
    expected = [
        (doc_id, str(library.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    ]
    assert to_multiset(
        (row.doc_id, str(row.ids), bytes(row.decoded)) for row in decoded.collect()
    ) == to_multiset(expected)


def test_code_point_splitting_matches_tiktoken(spark, ranks, library):
    chars = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    rows = [
        (start, "".join(f"{char}'s" for char in chars[start : start + 512]))
        for start in range(0, len(chars), 512)
    ]
    encoded = dict(encode(create_df(spark, rows, TEXT_SCHEMA), ranks).collect())
    assert [
        doc_id
        for doc_id, text in rows
        if encoded[doc_id] != library.encode_ordinary(text)
    ] == []


def test_decode_handles_edge_case_ids_without_shuffle(spark, ranks):
    id_lists = [[ranks[b"a"], ranks[b"\xff"]], [], None, [1, None], [1, 10**6]]
    decoded = decode(
        spark.createDataFrame(list(enumerate(id_lists)), "row int, ids array<int>"),
        ranks,
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(decoded)
    assert dict(decoded.drop("ids").collect()) == {
        0: b"a\xff",
        1: b"",
        2: None,
        3: None,
        4: None,
    }


def test_decode_adds_no_python_operators_to_encode_plan(spark, ranks):
    def get_python_operators(df):
        return re.findall(r"\w+(?:EvalPython|InArrow|InPandas)", get_executed_plan(df))

    encoded = encode(create_df(spark, [(1, "one café")], TEXT_SCHEMA), ranks)
    assert (
        get_python_operators(decode(encoded, ranks))
        == get_python_operators(encoded)
        != []
    )


def test_decode_parses_sparse_vocabulary_once_and_preserves_partial_utf8(spark):
    ids_df = spark.range(-1, 4).selectExpr("id", "array(0L, id) AS ids")
    decoded = decode(ids_df, {b"\xc3": 0, b"\xa9": 2})
    assert "from_json" not in get_executed_plan(decoded)
    assert dict(decoded.drop("ids").collect()) == {
        -1: None,
        0: b"\xc3\xc3",
        1: None,
        2: b"\xc3\xa9",
        3: None,
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_round_trip_handles_empty_and_null_input(spark, ranks, rows):
    decoded = decode(encode(create_df(spark, rows, TEXT_SCHEMA), ranks), ranks)
    assert dict(decoded.drop("ids").collect()) == {doc_id: b"" for doc_id, _ in rows}


def test_job_matches_tiktoken(spark, tables, library):
    def build_expected_row(row):
        ids = library.encode_ordinary(row.text)
        return (
            row.doc_id,
            len(ids),
            *(
                sha256(x.encode()).hexdigest()
                for x in (" ".join(map(str, ids)), row.text)
            ),
        )

    docs = spark.read.parquet(f"{tables}/documents.parquet").collect()
    assert to_multiset(byte_bpe_round_trip(spark, tables)) == to_multiset(
        map(build_expected_row, docs)
    )
