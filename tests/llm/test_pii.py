"""Test PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support.rows import evaluate_expression, make_df, read_rows, collect_tuples
from tidewheel.llm.pii import PiiTagger
from tidewheel.llm.pii_examples import generate_examples
from tidewheel.llm.pii_patterns import pattern_spans
from tidewheel.llm.queries import personal_data
from tidewheel.llm.random_field import Graph, RandomField
from tidewheel.llm.spans import redact

FILLER_TEXT = " ".join(random_words(1, 40))
TEXT_FRAGMENTS = [
    *"@.-_+ ()aé0129",
    "a@b.c",
    "1.2.",
    "255",
    "256",
    "4111 1111 ",
    "+1 555 ",
    "00000000",
]


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(digits):
    doubled = (digit * (1 + pos % 2) for pos, digit in enumerate(reversed(digits)))
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    sentences = [
        f"{' '.join(random_words(seed % 150, 9)).capitalize()}." for seed in range(900)
    ]
    texts = [" ".join(sentences[start : start + 5]) for start in range(0, 900, 3)]
    return PiiTagger.bootstrap(
        with_conflicting_columns(documents(spark, texts + EDGE_CASE_TEXTS))
    )


def extract_mentions(spark, tagger, *texts):
    spans_per_text = evaluate_expression(
        spark, tagger.spans("x"), "string", list(texts)
    )
    return [
        [(span["kind"], text[span["start"] : span["end"]]) for span in spans]
        for text, spans in zip(texts, spans_per_text)
    ]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert pattern_spans(text) == find_reference_spans(text)


def test_pattern_spans_takes_linear_time_on_long_character_runs():
    assert pattern_spans("a" * 500_000 + "@ " + "1" * 500_000 + ".1.1.1") == []


def test_belief_propagation_is_exact_on_chain_and_approximate_on_loopy_graph():
    rng = np.random.default_rng(3)
    field = RandomField(rng.normal(size=(3, 5)), 0.5 * rng.normal(size=(2, 3, 3)))
    chain_edges = np.arange(4), np.arange(1, 5)
    for skip_edges, tolerance in (([], 0.005), ([(0, 4)], 0.02)):
        graph = Graph(
            np.arange(5)[None],
            [chain_edges, tuple(np.array(skip_edges, int).reshape(-1, 2).T)],
        )
        exact = np.zeros((3, 5))
        for labels in map(np.array, product(range(3), repeat=5)):
            edge_labels = [(labels[left], labels[right]) for left, right in graph.edges]
            pairwise_score = sum(
                potentials[pair].sum()
                for potentials, pair in zip(field.pairwise, edge_labels)
            )
            exact[labels, range(5)] += np.exp(
                field.unary[labels, range(5)].sum() + pairwise_score
            )
        assert field.marginals(graph) == pytest.approx(
            exact / exact.sum(axis=0), abs=tolerance
        )


def test_name_label_propagates_to_distant_mentions_only_within_document(spark, tagger):
    without_cue = f"{FILLER_TEXT} Okafor {FILLER_TEXT}"
    with_cue = f"{without_cue} {' '.join(random_words(2, 50_000))} ask Dr. Okafor {without_cue} {without_cue}"
    assert extract_mentions(spark, tagger, without_cue, with_cue, without_cue) == [
        [],
        [("name", "Okafor")] * 4,
        [],
    ]


def test_phone_label_propagates_to_same_digits_in_different_format(spark, tagger):
    without_cue = f"{FILLER_TEXT} 5550104477 {FILLER_TEXT}"
    assert extract_mentions(
        spark, tagger, without_cue, f"call me at 555 010 4477 {without_cue}"
    ) == [
        [],
        [("phone", "555 010 4477"), ("phone", "5550104477")],
    ]


def test_detects_pii_missed_by_patterns_and_ignores_hard_negatives(spark, tagger):
    mentions = extract_mentions(
        spark,
        tagger,
        f"😀 {FILLER_TEXT} (555) 010-4477 {FILLER_TEXT} jo [at] example [dot] com {FILLER_TEXT}",
        f"{FILLER_TEXT} card number 4111 1111 1111 1112 {FILLER_TEXT} my name is Zoë Brandt {FILLER_TEXT}",
        f"{FILLER_TEXT} order number 4111 1111 1111 1112 {FILLER_TEXT} 2024-05-01 {FILLER_TEXT} in Paris {FILLER_TEXT}",
    )
    assert mentions == [
        [("email", "jo [at] example [dot] com"), ("phone", "(555) 010-4477")],
        [("card", "4111 1111 1111 1112"), ("name", "Zoë Brandt")],
        [],
    ]


def test_exact_span_precision_and_recall_on_held_out_examples(spark, tagger):
    passages = [" ".join(random_words(f"unseen{seed}", 40)) for seed in range(500)]
    texts, gold_spans = zip(*list(generate_examples(passages, 3500))[3000:])
    expected = {(i, *span) for i, spans in enumerate(gold_spans) for span in spans}
    actual = {
        (i, span["kind"], span["start"], span["end"])
        for i, spans in enumerate(
            evaluate_expression(spark, tagger.spans("x"), "string", texts)
        )
        for span in spans
    }
    assert len(actual & expected) >= 0.9 * max(len(actual), len(expected))


def test_handles_edge_case_and_duplicate_texts(spark, tagger):
    mentions = extract_mentions(
        spark, tagger, *EDGE_CASE_TEXTS, "Reed " * 500, "-@-.-", *["é a@b.c"] * 2
    )
    assert mentions == [[]] * 12 + [[("email", "-@-.-")], *[[("email", "a@b.c")]] * 2]


def test_fit_learns_new_context_cue_from_annotations(spark):
    def make_example(seed, cue):
        name = random_words(seed, 1)[0].capitalize() + "son"
        spans = [{"kind": "name", "start": 12, "end": 12 + len(name)}]
        return f"the {cue} {name} left", spans if cue == "patient" else None

    rows = [
        make_example(seed, cue) for seed in range(40) for cue in ("patient", "product")
    ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    trained_tagger = PiiTagger.fit(make_df(spark, schema, [*rows, (None, None)]))
    assert extract_mentions(
        spark, trained_tagger, "a patient Ilse left", "a product Ilse left"
    ) == [
        [("name", "Ilse")],
        [],
    ]


def test_redaction_covers_overlapping_spans(spark, tagger):
    docs = with_conflicting_columns(
        documents(spark, ["é a@b.c and +4111111111111 9.", "none", None])
    )
    spans = tagger.spans("text")
    assert collect_tuples(docs.select("doc_id", redact("text", spans))) == [
        (0, "é [email] and [phone]."),
        (1, "none"),
        (2, None),
    ]


def test_personal_data_includes_all_pattern_spans_and_flags_few_extra_documents(
    spark, medium_dir
):
    results_by_id = index_by_id(personal_data(spark, medium_dir))
    n_extra_docs = 0
    for document in read_rows(medium_dir, "documents"):
        row, spans = results_by_id[document["doc_id"]], find_reference_spans(
            document["text"]
        )
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == [s[0] for s in spans].count(kind)
            for kind in REFERENCE_RULES
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        n_extra_docs += bool(row["spans"]) and not spans
    assert n_extra_docs <= 0.005 * len(results_by_id)
