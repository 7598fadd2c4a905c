import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    filter_by_language_score,
)
from riskframe.llm.queries import identify_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    create_df,
    generate_random_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"

# Synthetic languages, each with a different alphabet.
ALPHABETS = {"aa": "aeiklmnpst", "bb": "aeoubdgrst", "cc": "aeéèçchqst"}


def make_labelled_rows(seed, rows_per_language, n_words):
    rng = random.Random(seed)
    return [
        (generate_random_text(rng, n_words, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for _ in range(rows_per_language)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labelled_rows(1, 60, 30),
        (None, "aa"),
        ("123", "digits"),
        ("no label", None),
    ]
    return fit_language_model(
        with_conflicting_columns(
            create_df(spark, rows + rows[:1] * 90, LABELLED_SCHEMA), "label", "draw"
        )
    )


def test_edge_case_texts_get_valid_predictions(spark, model):
    rng = random.Random(2)
    mixed_language_text = f"{generate_random_text(rng, 3000, ALPHABETS['aa'])} {generate_random_text(rng, 200_000, ALPHABETS['cc'])}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "12 ... 34 ½"),
        (21, mixed_language_text),
        *[(None, "bodu grub")] * 2,
    ]
    result_df = model.identify(
        with_conflicting_columns(create_df(spark, rows, TEXT_SCHEMA), "score", "other")
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "other",
        "lang_pred",
        "score",
    ] and result_df.count() == len(rows)
    predictions = {
        row.doc_id: (row.lang_pred, row.score) for row in result_df.collect()
    }
    assert {
        doc_id for doc_id, prediction in predictions.items() if prediction == ("und", 0)
    } == {0, 1, 2, 20}
    assert all(
        lang in ALPHABETS and 1 / 3 <= score <= 1
        for lang, score in map(predictions.get, range(3, 9))
    )
    assert (predictions[21][0], predictions[None][0]) == ("cc", "bb")


def test_filters_out_unknown_scripts_and_non_alphabetic_texts(spark, model):
    rng = random.Random(3)
    rows = [
        (1, generate_random_text(rng, 30, ALPHABETS["bb"])),
        (2, generate_random_text(rng, 30, "жщфыдл")),
        (3, "!!!"),
        (4, None),
    ]
    assert [
        row.doc_id
        for row in filter_by_language_score(
            create_df(spark, rows, TEXT_SCHEMA), model
        ).collect()
    ] == [1]


def test_temperature_scaling_calibrates_confidence_on_noisy_labels(spark):
    rng = random.Random(4)
    noisy_rows = [
        (text, rng.choice([lang, lang, *ALPHABETS]))
        for text, lang in make_labelled_rows(5, 1200, 8)
    ]
    rng.shuffle(noisy_rows)
    fitted_model = fit_language_model(
        create_df(spark, noisy_rows[:2400], LABELLED_SCHEMA),
        training=TrainingConfig(l1=0.2, epochs=2),
    )
    texts, labels = zip(*noisy_rows[2400:])
    probabilities = fitted_model.probabilities(pa.array(texts))
    accuracy = np.mean(
        np.array(fitted_model.languages)[probabilities.argmax(axis=1)] == labels
    )
    assert accuracy > 0.55 and abs(probabilities.max(axis=1).mean() - accuracy) < 0.06
    assert np.mean(fitted_model.weights == 0) > 0.5


def test_empty_training_set_predicts_undetermined_and_empty_input_returns_no_rows(
    spark, model
):
    empty_model = fit_language_model(create_df(spark, [], LABELLED_SCHEMA))
    assert empty_model.identify(create_df(spark, [(1, "words")], TEXT_SCHEMA)).first()[
        2:
    ] == ("und", 0)
    assert model.identify(create_df(spark, [], TEXT_SCHEMA)).count() == 0


def test_job_is_accurate_on_held_out_documents_with_masked_labels(
    spark, tables, tmp_path
):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    masked_df = docs.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 3 = 1, 'hidden', lang) AS lang"
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = (
        identify_languages(spark, str(tmp_path)).join(docs, "doc_id").collect()
    )
    assert len(predictions) == docs.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        >= 0.98
    )
