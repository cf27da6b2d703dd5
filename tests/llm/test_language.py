import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    index_by_id,
    dataset,
    random_words,
    with_conflicting_columns,
)
from tests.support.rows import evaluate_expression, make_df, read_rows, collect_tuples
from tidewheel.llm.language import LanguageModel, OneVsOneClassifier, filter_by_language
from tidewheel.llm.queries import document_languages

# Synthetic languages. The first three alphabets differ by only one letter.
ALPHABETS = {
    "da": "aeiklmnrstø",
    "nb": "aeiklmnrstå",
    "sv": "aeiklmnrstö",
    "es": "aeocdlpqruñ",
    "xx": "абвгдежзик",
}


def make_sentence(lang, seed, length=30):
    return " ".join(random_words((lang, seed), length, ALPHABETS[lang]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (None, make_sentence(lang, seed), lang)
        for lang in ALPHABETS
        for seed in range(60)
    ]
    edge_case_rows = [
        (1, None, "da"),
        (2, "123", "fi"),
        (3, "some words", None),
        *[(4, "aei", "da")] * 200,
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows + edge_case_rows)
    )
    return LanguageModel.fit(docs, max_examples=50)


def predict_languages(spark, model, texts):
    return evaluate_expression(spark, model.predict("x"), "string", texts)


def test_languages_are_compared_only_within_their_family(model):
    assert model.families.classes == ("germanic", "romance", "xx")
    assert [classifier.classes for classifier in model.languages] == [
        ("da", "nb", "sv"),
        ("es",),
        ("xx",),
    ]
    assert [
        classifier.weights.shape[1] for classifier in (model.families, *model.languages)
    ] == [3, 3, 0, 0]


def test_distinguishes_related_languages_on_unseen_text_regardless_of_case(
    spark, model
):
    langs = [lang for lang in ALPHABETS for _ in range(20)]
    texts = [make_sentence(lang, f"unseen{i}") for i, lang in enumerate(langs)]
    predictions = predict_languages(
        spark, model, texts + [text.upper() for text in texts]
    )
    assert [row["lang"] for row in predictions] == langs * 2
    assert all(0.5 < row["score"] <= 1 for row in predictions)


def test_long_text_is_classified_without_truncation(spark, model):
    text = f"{make_sentence('es', 0, 3000)} {make_sentence('sv', 0, 90_000)}"
    assert predict_languages(spark, model, [text])[0]["lang"] == "sv"


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = predict_languages(
        spark, model, [None, "", " \n", "12 ?!", "😀", "́", "海"]
    )
    assert [(row["lang"], row["score"]) for row in predictions[:-1]] == [
        ("und", 0.0)
    ] * 6
    assert predictions[-1]["lang"] in ALPHABETS


def test_tie_resolves_to_first_class():
    predicted_class, score = OneVsOneClassifier(("a", "b"), np.zeros((4, 1))).decide(
        np.ones((1, 4))
    )
    assert (predicted_class.tolist(), score.tolist()) == ([0], [0.5])


def test_filter_by_language_returns_matching_rows_unchanged(spark, model):
    greek = " ".join(random_words(1, 200, "αβγδεζηθικλ"))
    rows = [(1, make_sentence("es", 1))] * 2 + [
        (2, None),
        (3, greek),
        (None, make_sentence("da", 1)),
    ]
    docs = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    filtered_df = filter_by_language(docs, model)
    assert collect_tuples(filtered_df, "doc_id", "score") == [
        (1, "own"),
        (1, "own"),
        (None, "own"),
    ]
    assert collect_tuples(
        filter_by_language(docs, model, languages=["da"]), "doc_id"
    ) == [(None,)]


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(1, "word"), (2, "?")])
    empty_model = LanguageModel.fit(docs)
    assert predict_languages(spark, empty_model, ["word"]) == [
        {"lang": "und", "family": "und", "score": 0.0}
    ]
    assert collect_tuples(filter_by_language(docs, empty_model), "doc_id") == [(1,)]


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_mask = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(30)]
    rows = [
        (n, make_sentence("es", n), "zz" if is_held_out else "es")
        for n, is_held_out in enumerate(held_out_mask)
    ]
    predictions = collect_tuples(document_languages(spark, dataset(tmp_path, rows)))
    assert [row[1:3] for row in predictions] == [
        (is_held_out, "es") for is_held_out in held_out_mask
    ]


def test_held_out_accuracy_on_medium_dataset(spark, medium_dir):
    predictions = index_by_id(document_languages(spark, medium_dir))
    held_out_rows = [
        row
        for row in read_rows(medium_dir, "documents")
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [
                predictions[row["doc_id"]]["lang_pred"] == row["lang"]
                for row in held_out_rows
            ]
        )
        >= 0.98
    )
