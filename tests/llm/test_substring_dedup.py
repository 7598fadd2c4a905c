import random
from hashlib import sha256

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.arrays import split_words
from riskframe.llm.lz_parse import find_long_factors
from riskframe.llm.queries import repeated_passages
from riskframe.llm.substring_dedup import remove_duplicate_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    to_multiset,
    create_df,
    generate_random_text,
    find_repeated_positions,
    with_conflicting_columns,
    words_of,
)


def reference_substring_dedup(rows, window):
    word_lists = [words_of(text) for _, text in rows]
    for (doc_id, _), words, duplicate_positions in zip(
        rows, word_lists, find_repeated_positions(word_lists, window)
    ):
        yield doc_id, len(words), len(duplicate_positions), " ".join(
            word for i, word in enumerate(words) if i not in duplicate_positions
        )


def collect_dedup_results(df):
    return to_multiset(
        (row.doc_id, row.n_words, row.n_removed, " ".join(words_of(row.kept_text)))
        for row in df.collect()
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abc", min_size=1, max_size=30), min_size=1, max_size=6),
    st.integers(1, 7),
)
def test_greedy_parse_with_boundary_checks_covers_all_long_matches(passages, min_words):
    actual_positions = [set() for _ in passages]
    for passage_index, start, stop in zip(
        *find_long_factors(split_words(pa.array(map(" ".join, passages))), min_words)
    ):
        actual_positions[passage_index].update(range(start, stop))
    assert actual_positions == find_repeated_positions(passages, min_words)


def test_handles_injected_duplicates_periodic_texts_and_edge_cases(
    spark, like_a_cluster
):
    rng = random.Random(3)
    span_at_threshold = generate_random_text(rng, 35)
    span_below_threshold = generate_random_text(rng, 34)
    intra_doc_span = generate_random_text(rng, 60)
    long_text = generate_random_text(rng, 250_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 35,
        "b " * 36,
        "c d e " * 400,
        long_text,
        long_text[70_000:71_000],
        f"{intra_doc_span} x\n{intra_doc_span}",
    ]
    texts += [
        f"{generate_random_text(rng, i)}\t{shared_span} {generate_random_text(rng, 9 - i)}"
        for shared_span in (span_at_threshold, span_below_threshold)
        for i in range(10)
    ]
    rows = [
        *enumerate(texts),
        (None, span_at_threshold),
        (0, intra_doc_span.upper()),
        *[(99, generate_random_text(rng, 50))] * 2,
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, TEXT_SCHEMA), "owner", "spans", "n_words"
    )
    deduplicated_df = remove_duplicate_spans(docs)
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "owner",
        "spans",
        "kept_text",
        "n_words",
        "n_removed",
    ]
    assert collect_dedup_results(deduplicated_df) == to_multiset(
        reference_substring_dedup(rows, 35)
    )


def test_finds_all_matches_with_skewed_anchors(spark):
    rng = random.Random(4)
    rows = [(doc_id, " ".join(rng.choices("ab", k=60))) for doc_id in range(60)]
    expected = list(reference_substring_dedup(rows, 14))
    assert 0.2 < sum(n_removed for _, _, n_removed, _ in expected) / 3600 < 0.9
    assert collect_dedup_results(
        remove_duplicate_spans(
            create_df(spark, rows, TEXT_SCHEMA), window=14, max_passages=30
        )
    ) == to_multiset(expected)


def test_preserves_whitespace_in_retained_text(spark):
    rows = [
        (1, "first\n\nline a b c\tlast  one\n"),
        (2, "a\nb c"),
        (3, " left\talone \n"),
    ]
    deduplicated_df = remove_duplicate_spans(
        create_df(spark, rows, TEXT_SCHEMA), window=3
    ).orderBy("doc_id")
    assert [row.kept_text for row in deduplicated_df.collect()] == [
        "first\n\nline last  one",
        "",
        " left\talone \n",
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(create_df(spark, [], TEXT_SCHEMA)).count() == 0


def test_job_matches_brute_force(spark, tables):
    rows = (
        spark.read.parquet(f"{tables}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*id_and_counts, sha256(kept_text.encode()).hexdigest())
        for *id_and_counts, kept_text in reference_substring_dedup(rows, 35)
    ]
    assert to_multiset(repeated_passages(spark, tables)) == to_multiset(expected)
