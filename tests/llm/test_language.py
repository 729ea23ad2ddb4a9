import random

import numpy as np
import pytest
from pyspark.sql.functions import col, count, count_if, lit

from tests.llm.made_up import collect_by_id, make_documents
from wellcast.llm import language
from wellcast.llm.jobs import document_languages
from wellcast.llm.language import LanguageModel, identify_language, train_language_model

# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {
    "ab": ["ka", "lo", "mi", "su"],
    "ba": ["kk", "ao", "ml", "ius"],
    "el": ["λο", "γι", "κα", "μη"],
}


def generate_text(lang, seed, n_words=30):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def labelled():
    rows = [
        (seed, generate_text(lang, seed), lang)
        for seed, lang in enumerate(list(SYLLABLES) * 20)
    ]
    return [
        *rows,
        (100, None, "xx"),
        (101, "1234", "yy"),
        (102, generate_text("ab", 102), None),
        rows[0],
    ]


@pytest.fixture(scope="module")
def model(spark, labelled):
    return train_language_model(make_documents(spark, labelled), steps_per_language=40)


def test_training_ignores_rows_without_label_or_letters(model):
    assert model.languages == ["ab", "ba", "el"]


def test_identifies_unseen_texts_and_marks_non_alphabetic_texts_undetermined(
    spark, model
):
    rows = [
        (i, generate_text(lang, 1000 + i, 6), "wrong")
        for i, lang in enumerate(list(SYLLABLES) * 10)
    ]
    edge_cases = [
        (50, None),
        (51, ""),
        (52, "12 + 3 ² \N{ROMAN NUMERAL FOUR}"),
        (None, generate_text("el", 1).upper(), None, None),
    ]
    predictions = collect_by_id(
        identify_language(make_documents(spark, rows + edge_cases), model)
    )
    assert [predictions[i].lang_pred for i in range(30)] == list(SYLLABLES) * 10
    assert {(predictions[i].lang_pred, predictions[i].score) for i in (50, 51, 52)} == {
        ("und", 0.0)
    }
    assert predictions[None].lang_pred == "el"
    assert all(0 <= row.score <= 1 for row in predictions.values())


def test_prediction_uses_full_text_of_long_document(spark, model):
    text = f"{generate_text('ab', 1, 20_000)} {generate_text('ba', 2, 60_000)}"
    row = identify_language(make_documents(spark, [(1, text)]), model).first()
    assert row.lang_pred == "ba" and row.score == pytest.approx(0.75, abs=0.05)


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark, model):
    docs = make_documents(spark, [(1, generate_text("ab", 1))] * 2).withColumns(
        {"score": lit("x"), "prediction": lit(7)}
    )
    assert (
        identify_language(docs, model).select("lang_pred", "prediction").collect()
        == [("ab", 7)] * 2
    )
    empty_df = make_documents(spark, [])
    assert identify_language(empty_df, model).count() == 0
    assert (
        identify_language(docs, train_language_model(empty_df)).first().lang_pred
        == "und"
    )


def test_training_is_independent_of_row_order_and_partitioning(spark, labelled, model):
    retrained = train_language_model(
        make_documents(spark, labelled[::-1], partitions=7), steps_per_language=40
    )
    assert np.array_equal(retrained.weights, model.weights)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    filter_banks = [rng.normal(size=(width, 256, 2)) for width in (2, 3, 4)]
    model = LanguageModel(
        ["a", "b"], filter_banks, rng.normal(size=(6, 2)) / 5, rng.normal(size=2)
    )
    windows = rng.integers(0, 20, (5, language._WINDOW_BYTES))
    labels = np.array([0, 1, 1, 0, 1])

    def compute_loss():
        return -np.log(
            model.probabilities(language._max_pool(model.responses(windows)))[
                range(5), labels
            ]
        ).mean()

    for parameter, gradient in zip(
        [*filter_banks, model.weights, model.bias],
        language._compute_gradients(model, windows, labels),
    ):
        index = np.abs(gradient).argmax()
        loss_before = compute_loss()
        parameter.flat[index] += 1e-7
        assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
            gradient.flat[index], rel=1e-3
        )


def test_accuracy_on_held_out_documents(spark, small):
    held_out_df = document_languages(spark, small).filter("held_out")
    evaluation_df = held_out_df.join(
        spark.read.parquet(f"{small}/documents.parquet"), "doc_id"
    )
    n_rows, n_correct = evaluation_df.agg(
        count("*"), count_if(col("lang") == col("lang_pred"))
    ).first()
    assert n_rows > 100 and n_correct >= 0.98 * n_rows
