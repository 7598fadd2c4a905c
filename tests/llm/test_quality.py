import random
import re

import numpy as np

from riskframe.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    roll_up_sketches,
    estimate_quartiles,
    build_sketches,
)
from riskframe.llm.queries import quality_verdicts
from riskframe.llm.queries_sql import BASE_QUALITY_COUNTS
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    to_multiset,
    create_df,
    generate_random_text,
    find_repeated_positions,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_matches_sql

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(doc_id, text):
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    n_repeat_words = len(find_repeated_positions([words], 8)[0])
    joined_words = "".join(words)
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", joined_words)), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len(joined_words),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_reference_for_edge_cases_long_texts_and_duplicates(spark):
    rng = random.Random(1)
    phrase = generate_random_text(rng, 9)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\n \n \nx\nx \nx\n<#*$%&|>",
        generate_random_text(rng, 19),
        generate_random_text(rng, 20),
    ]
    texts += [
        f"{phrase} {generate_random_text(rng, n_gap_words)} {phrase}"
        for n_gap_words in (41, 42, 250_000)
    ]
    rows = [*enumerate(texts), (3, "one"), (None, texts[-2])]
    result_df = evaluate_quality(
        with_conflicting_columns(
            create_df(spark, rows, DOCUMENT_SCHEMA), "n_words", "group", "kept"
        )
    )
    assert to_multiset(result_df.select(BASE_COLUMNS)) == to_multiset(
        reference_counts(*row) for row in rows
    )
    assert result_df.filter("kept IS NULL OR kept AND base_failed").count() == 0


def test_merged_sketches_estimate_quartiles_within_one_percent(spark):
    values_by_group = {
        "a": np.random.default_rng(0).lognormal(size=900),
        "b": np.arange(1.0, 101),
    }
    rows = [
        ([group], "signal", value)
        for group, values in values_by_group.items()
        for value in values
    ]
    sketches = roll_up_sketches(
        build_sketches(
            create_df(spark, rows, "group array<string>, signal string, value double")
        )
    )
    quartiles = {
        "".join(row.group): (row.q1, row.q3)
        for row in estimate_quartiles(sketches).collect()
    }
    for group, values in (
        values_by_group | {"": np.concatenate([*values_by_group.values()])}
    ).items():
        assert np.allclose(
            quartiles[group], np.quantile(values, [0.25, 0.75]), rtol=0.0101
        )


def test_thresholds_are_per_source_with_language_fallback_for_small_groups(
    spark, like_a_cluster
):
    rng = random.Random(2)

    def generate_code_like_text():
        return generate_random_text(rng, 60).replace(" ", "* ", 30)

    rows = [
        (doc_id, generate_random_text(rng, 60), "en", "news") for doc_id in range(400)
    ]
    rows += [
        (doc_id, generate_code_like_text(), "en", None) for doc_id in range(400, 510)
    ]
    low_quality_rows = [
        (600, generate_code_like_text(), "en", "news"),
        (601, generate_code_like_text(), "en", "tiny"),
        (None, "too short", "en", "news"),
    ]
    low_quality_rows += [
        (
            602,
            " ".join(
                word for word in generate_random_text(rng, 9).split() for _ in range(7)
            ),
            "en",
            "news",
        )
    ]
    filtered_df = drop_low_quality(
        with_conflicting_columns(
            create_df(spark, rows + low_quality_rows, DOCUMENT_SCHEMA), "row_key"
        )
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(510))


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(create_df(spark, [], DOCUMENT_SCHEMA)).count() == 0


def test_job_matches_sql_and_quality_labels(spark, tables):
    result_df = quality_verdicts(spark, tables)
    assert_matches_sql(result_df.select(BASE_COLUMNS), BASE_QUALITY_COUNTS, tables)
    labelled_df = result_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{tables}/labels.parquet"), "doc_id"
    )
    pass_rate_by_label = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rate_by_label[1] >= 0.98 and pass_rate_by_label[0] <= 0.05
