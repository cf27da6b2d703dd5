from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    index_by_id,
    random_words,
    with_conflicting_columns,
)
from tests.support.rows import make_df, records, collect_tuples
from tidewheel.llm.mixing import PowerSmoothing, Mixture, rake
from tidewheel.llm.queries import source_mixture
from tidewheel.llm.topics import profile_documents

SIZED_DOCS_SCHEMA = "doc_id long, source string, lang string, topic int, n_tokens long"
TARGETS = {
    "source": {"web": 5, "books": 3, None: 2},
    "lang": {"en": 0.6, "de": 0.4, "absent": 0.3},
    "topic": PowerSmoothing(0),
}


@pytest.fixture(scope="module")
def docs(spark):
    """Return a skewed corpus where one source has most tokens and the language mix varies by source."""
    rng, rows = Random(1), []
    for doc_id in range(30_000):
        source = rng.choices(["web", "books", None, "spam"], [12, 4, 3, 1])[0]
        lang = "en" if rng.random() < (0.85 if source == "web" else 0.4) else "de"
        topic = rng.choices(range(3), [3, 2, 2])[0]
        rows.append((doc_id, source, lang, topic, rng.randint(1, 200)))
    return with_conflicting_columns(make_df(spark, SIZED_DOCS_SCHEMA, rows))


def compute_shares(rows, dimension, weight_fn):
    totals = Counter()
    for row in rows:
        totals[row[dimension]] += row["n_tokens"] * weight_fn(row)
    return {value: total / totals.total() for value, total in totals.items() if total}


def test_raking_matches_both_marginals_and_preserves_odds_ratio():
    masses = np.array([60.0, 10, 10, 20])
    marginals = [
        (np.array(codes), np.array([0.5, 0.5]))
        for codes in ([0, 0, 1, 1], [0, 1, 0, 1])
    ]
    probabilities, deviation = rake(masses, marginals, 0.2)
    a, b, c, d = masses * probabilities
    assert [a + b, c + d, a + c, a * d / (b * c)] == pytest.approx([10, 10, 10, 12])
    assert deviation < 1e-6


def test_raking_redistributes_shortfall_of_exhausted_stratum():
    masses = np.array([40.0, 20, 30, 10])
    marginals = [
        (np.array(codes), np.array([0.5, 0.5]))
        for codes in ([0, 0, 1, 1], [0, 1, 0, 1])
    ]
    probabilities, _ = rake(masses, marginals, 0.5)
    assert masses * probabilities == pytest.approx([10, 15, 15, 10], abs=1e-3)


def test_expected_and_sampled_token_shares_match_all_targets(docs):
    rows = records(Mixture.fit(docs, TARGETS, budget=0.3).draw(docs.drop("mix")))
    target_shares = {
        "source": {"web": 0.5, "books": 0.3, None: 0.2},
        "lang": {"en": 0.6, "de": 0.4},
        "topic": dict.fromkeys(range(3), 1 / 3),
    }
    for dimension, target in target_shares.items():
        expected = compute_shares(
            rows, dimension, lambda row: row["mix"]["probability"]
        )
        sampled = compute_shares(rows, dimension, lambda row: row["mix"]["sampled"])
        assert expected == pytest.approx(target, abs=1e-5)
        assert sampled == pytest.approx(target, abs=0.02)
    sampled = sum(row["n_tokens"] for row in rows if row["mix"]["sampled"])
    assert sampled / sum(row["n_tokens"] for row in rows) == pytest.approx(
        0.3, abs=0.01
    )


def test_sample_is_deterministic_per_seed_and_preserves_columns(docs):
    mixture = Mixture.fit(docs, TARGETS, budget=0.01)
    sample_df = mixture.sample(docs)
    assert sample_df.columns == docs.columns
    assert collect_tuples(sample_df) == collect_tuples(
        mixture.sample(docs.repartition(5))
    )
    assert collect_tuples(sample_df) != collect_tuples(mixture.sample(docs, seed=1))


def test_warns_on_infeasible_target(docs):
    with pytest.warns(UserWarning, match="cannot meet"):
        mixture = Mixture.fit(docs, {"source": {"spam": 1, "web": 1}}, budget=0.5)
    assert max(collect_tuples(mixture.strata, "probability")) == (1,)
    assert mixture.deviation == pytest.approx(0.4, abs=0.02)


def test_rejects_negative_weights(docs):
    with pytest.raises(ValueError, match="negative"):
        Mixture.fit(docs, {"source": {"web": -1}}, budget=0.5)


def test_distributed_raking_matches_local_raking(docs):
    local, distributed = (
        Mixture.fit(docs, TARGETS, budget=0.3, local_strata=n) for n in (100, 3)
    )
    actual = collect_tuples(distributed.strata)
    expected = collect_tuples(local.strata)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], abs=1e-12
    )
    assert distributed.deviation == pytest.approx(local.deviation, abs=1e-12)
    assert collect_tuples(distributed.sample(docs), "doc_id") == collect_tuples(
        local.sample(docs), "doc_id"
    )


def test_sample_handles_null_token_counts_null_ids_and_duplicate_rows(spark):
    rows = [(1, "a", None, 0, None), (1, "a", None, 0, None), (None, "a", None, 0, 9)]
    edge_case_df = make_df(spark, SIZED_DOCS_SCHEMA, rows)
    assert (
        collect_tuples(
            Mixture.fit(edge_case_df, {"lang": PowerSmoothing(1)}, budget=1).sample(
                edge_case_df
            )
        )
        == rows
    )


@pytest.mark.parametrize("n_tokens", [None, 9])
def test_distributed_raking_handles_nulls_and_zero_token_strata(spark, n_tokens):
    edge_case_df = make_df(
        spark,
        SIZED_DOCS_SCHEMA,
        [(1, "a", None, 0, -1), (None, None, None, 0, n_tokens)] * 2,
    )
    targets = {"source": PowerSmoothing(0), "lang": {None: 1}}
    local, distributed = (
        Mixture.fit(edge_case_df, targets, budget=0.5, local_strata=n) for n in (100, 0)
    )
    assert collect_tuples(distributed.strata) == collect_tuples(local.strata)


def test_assigns_topics_by_vocabulary_and_handles_edge_case_texts(spark):
    rng = Random(2)
    vocabularies = [
        [f"{word}{topic}xyz" for word in random_words(topic, 30)] for topic in range(2)
    ]
    texts = [
        " ".join(rng.choices(vocabularies[doc_id % 2], k=40)) for doc_id in range(60)
    ]
    rows = [(doc_id, text, "en") for doc_id, text in enumerate(texts)]
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, rows + list(enumerate(EDGE_CASE_TEXTS, start=60))
    )
    profiles = index_by_id(profile_documents(with_conflicting_columns(docs), topics=2))
    assert [profiles[doc_id]["topic"] for doc_id in range(60)] in (
        [0, 1] * 30,
        [1, 0] * 30,
    )
    assert [profiles[doc_id]["n_tokens"] for doc_id in (0, 60, 61, 62, 63)] == [
        40,
        0,
        0,
        0,
        1,
    ]
    assert {row["topic"] for row in profiles.values()} == {0, 1}


def test_source_mixture_matches_power_smoothed_shares_in_expectation(spark, medium_dir):
    rows = records(source_mixture(spark, medium_dir))
    for dimension, power in (("source", 0.7), ("lang", 0.7), ("topic", 0.5)):
        smoothed = {
            key: share**power
            for key, share in compute_shares(rows, dimension, lambda _: 1).items()
        }
        target = {
            key: weight / sum(smoothed.values()) for key, weight in smoothed.items()
        }
        assert compute_shares(
            rows, dimension, lambda row: row["probability"]
        ) == pytest.approx(target, abs=1e-4)
