import random

import pytest

import corpus_pipeline
from riskframe.sources.scratch import store
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_df,
    generate_random_text,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    clean_texts = {
        doc_id: generate_random_text(
            rng, 80, "aeiklmnpst" if doc_id % 2 else "oubdgrvwxz"
        )
        for doc_id in range(40)
    }
    passage = generate_random_text(rng, 60, "oubdgrvwxz")
    long_text = generate_random_text(rng, 60_000, "oubdgrvwxz")
    texts = clean_texts | {
        0: f"{clean_texts[0]} {passage}",
        2: f"{passage} {clean_texts[2]}",
        40: long_text,
    }
    # Add a near duplicate, an exact duplicate, synthetic spam, and a document containing only a shared passage.
    texts |= {
        42: f"{long_text} word",
        44: clean_texts[4],
        46: clean_texts[6].replace(" ", "$$$ "),
        48: passage,
    }
    rows = [
        (doc_id, text, "odd" if doc_id % 2 else "even", None, len(text))
        for doc_id, text in texts.items()
    ]
    rows += [
        rows[5],
        (50, generate_random_text(rng, 80, "oubdgrvwxz")),
        *((100 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS[:5])),
    ]
    docs, ids_by_stage = (
        with_conflicting_columns(
            create_df(spark, rows, DOCUMENT_SCHEMA), "score", "kept"
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, ""))
        assert (
            docs.schema.simpleString()
            == create_df(spark, [], DOCUMENT_SCHEMA).schema.simpleString()
        )
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert {*texts, 50} <= set(ids_by_stage[0]) and not {100, 101, 102} & set(
        ids_by_stage[0]
    )
    assert ids_by_stage[1:] == [
        sorted([*range(41), 5, 42, 44, 48, 50]),
        [*range(41), 48, 50],
        [*range(41), 50],
    ]
    final_docs = {row.doc_id: row for row in docs.collect()}
    assert all(
        (final_docs[doc_id].text, final_docs[doc_id].n_chars) == (text, len(text))
        for doc_id, text in clean_texts.items()
    )
    assert final_docs[50].lang == "even"
    assert {
        row.doc_id for row in corpus_pipeline.pack_sequences(spark, docs, "").collect()
    } == set(final_docs)


@pytest.mark.parametrize("rows", [[], [(None,)]])
def test_corpus_without_valid_documents_returns_no_rows(spark, tmp_path, rows):
    create_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
