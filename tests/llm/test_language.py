"""Tests for language identification on two synthetic languages and held-out sample documents."""

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import SYLLABLES, create_docs_df, make_edge_case_rows, prose
from tillhouse.errors import ConfigError
from tillhouse.llm import language, queries

LABELLED_ROWS = [
    (n, prose(n, 80, lang), lang, "web") for lang in SYLLABLES for n in range(40)
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    return language.train_dictionaries(create_docs_df(spark, LABELLED_ROWS))


def collect_predictions(spark, texts, dictionaries) -> list:
    prediction_col = language.predict_language(spark, col("text"), dictionaries)
    rows = (
        create_docs_df(spark, list(enumerate(texts)))
        .select("doc_id", prediction_col)
        .collect()
    )
    return [prediction for _, prediction in sorted(rows)]


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = queries.language_id(spark, sample_dir).join(labels_df, "doc_id").collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == labels_df.count() and 0.25 < len(held_out) / len(rows) < 0.42
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.97 * len(held_out)
    assert sum(row.rejected for row in held_out) <= 0.03 * len(held_out)
    assert all(0 <= row.score <= 1 for row in rows)


def test_prediction_uses_full_text_and_ignores_case(spark, dictionaries):
    mixed_language_text = f"{prose(100, 3000, 'aa')} {prose(101, 30_000, 'zz')}"
    uppercase_text = prose(102, 30, "aa").upper().replace(" ", "!! ")
    predictions = collect_predictions(
        spark, [mixed_language_text, uppercase_text], dictionaries
    )
    assert [(pred.lang, pred.rejected) for pred in predictions] == [
        ("zz", False),
        ("aa", False),
    ]


def test_tied_prediction_is_rejected_but_returns_a_language(spark, dictionaries):
    assert collect_predictions(spark, ["日本語のテキスト"], dictionaries) == [
        ("aa", 0.0, True)
    ]


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    assert (
        collect_predictions(spark, [None, "", "12 ?! ½"], dictionaries)
        == [("und", 0.0, True)] * 3
    )


def test_single_language_model_uses_no_dictionary_baseline(spark, dictionaries):
    texts = [prose(100, 40, lang) for lang in SYLLABLES]
    known_lang_pred, unknown_lang_pred = collect_predictions(
        spark, texts, {"aa": dictionaries["aa"]}
    )
    assert (
        known_lang_pred.margin > unknown_lang_pred.margin and unknown_lang_pred.rejected
    )


def test_training_ignores_duplicates_row_order_and_unlabelled_rows(spark, dictionaries):
    noisy_rows = [
        *reversed(LABELLED_ROWS),
        *LABELLED_ROWS[:1] * 50,
        (1, prose(1), None, "web"),
        (2, "1", "n", ""),
    ]
    assert (
        language.train_dictionaries(create_docs_df(spark, noisy_rows, 5))
        == dictionaries
    )


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ConfigError):
        language.train_dictionaries(create_docs_df(spark, LABELLED_ROWS))


def test_empty_training_set_identifies_no_documents(spark):
    assert language.train_dictionaries(create_docs_df(spark, [])) == {}
    assert (
        language.drop_unidentified(
            create_docs_df(spark, make_edge_case_rows()), {}
        ).count()
        == 0
    )
