from pyspark.sql.functions import lit

from tests.support.rows import evaluate_expression
from tidewheel.functions.text import (
    ascii_words,
    contains_phrase,
    has_content,
    render_template,
    split_on_whitespace,
    strip_whitespace,
    unicode_words,
)


def test_strips_all_unicode_whitespace(spark):
    texts = [
        "\u00a0\t a \n b\u3000\x85",
        "\u2003",
        "\u200bx",
        "x" + " " * 100_000 + "y ",
        None,
    ]
    assert evaluate_expression(spark, strip_whitespace("x"), "string", texts) == [
        "a \n b",
        "",
        "\u200bx",
        texts[3][:-1],
        None,
    ]
    assert evaluate_expression(spark, has_content("x"), "string", texts[:2]) == [
        True,
        False,
    ]
    assert evaluate_expression(
        spark, split_on_whitespace("x"), "string", texts[:2]
    ) == [["a", "b"], []]


def test_ascii_words_drops_non_alphanumerics_and_splits_only_on_spaces_and_newlines(
    spark,
):
    texts = ["Don't stop", "a\tb  C\r\nd_é", "é !"]
    assert evaluate_expression(spark, ascii_words("x"), "string", texts) == [
        ["dont", "stop"],
        ["a\tb", "c\r", "d"],
        [],
    ]


def test_unicode_words_splits_on_non_word_characters(spark):
    texts = ["Don't stop", "ÉTÉ e\u0301_1\u200dx² ΟΔΟΣ İ"]
    assert evaluate_expression(spark, unicode_words("x"), "string", texts) == [
        ["don", "t", "stop"],
        ["été", "e\u0301_1\u200dx", "οδος", "i\u0307"],
    ]


def test_contains_phrase_matches_literally_at_word_boundaries(spark):
    expected = {
        "hi": True,
        "(hi)": True,
        "this": False,
        "éhi": False,
        "hi_": False,
        "hi²": False,
    }
    expected |= {"a.b c": True, "axb c": False}
    actual = evaluate_expression(
        spark, contains_phrase("x", ["hi", "a.b c"]), "string", list(expected)
    )
    assert actual == list(expected.values())


def test_render_template_propagates_nulls(spark):
    rendered = render_template("{{{x}}} of {total}", total=lit(3))
    assert evaluate_expression(spark, rendered, "int", [1, None]) == ["{1} of 3", None]
