"""Test Jaccard near-duplicate clustering against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
    words,
)
from tests.support.rows import assert_same_rows, make_df, run_sql, collect_tuples
from tidewheel.llm import jaccard
from tidewheel.llm.frames import MAX_BROADCAST_IDS_KEY
from tidewheel.llm.jaccard import (
    JaccardRule,
    drop_near_duplicates,
    similarity_classes,
    similarity_join,
)
from tidewheel.llm.queries import near_duplicate_classes, reference_sql


def shingle_set(text, rule):
    tokens = [word.encode().lower() for word in words(text)]
    starts = range(max(len(tokens) - rule.words + 1, bool(tokens)))
    return frozenset(tuple(tokens[start : start + rule.words]) for start in starts)


def find_similar_pairs(shingle_sets, rule):
    return [
        (i, j, len(left & right) / len(left | right))
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= rule.percent * len(left | right)
    ]


def brute_force_clusters(texts, rule=JaccardRule()):
    shingle_sets, labels = [shingle_set(text, rule) for text in texts], list(
        range(len(texts))
    )
    for i, j, _ in find_similar_pairs(shingle_sets, rule):
        low, high = sorted((labels[i], labels[j]))
        labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles), labels[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def apply_random_edits(rng, original, n_edits):
    edited = list(original)
    for pos in rng.sample(range(len(edited)), n_edits):
        edited[pos] = f"edit{rng.randrange(10**9)}"
    return " ".join(edited)


def test_clustering_handles_threshold_boundaries_transitive_chains_and_edge_cases(
    spark,
):
    base_words = random_words(1, 104)
    chain_words = random_words(2, 150)
    long_words = random_words(3, 60_000)
    texts = [
        *(" ".join(base_words[:length]) for length in (104, 84)),
        *(" ".join(random_words(4, 104)[:length]) for length in (104, 83)),
        *(" ".join(chain_words[start : start + 100]) for start in (40, 0, 20, 30, 10)),
        *("A b\tC", "a B\nc ", "a b c d", "É", "é", "a a a a a", "a " * 50, "a a a a"),
        *(
            " ".join(long_words),
            " ".join(long_words[5000:]),
            " ".join(long_words[:30_000] + random_words(5, 30_000)),
        ),
        *EDGE_CASE_TEXTS * 2,
    ]
    expected = brute_force_clusters(texts)
    assert [row[2] for row in expected[:9]] == [0, 0, 2, 3, 4, 4, 4, 4, 4]
    assert_same_rows(
        similarity_classes(with_conflicting_columns(documents(spark, texts))), expected
    )


@pytest.mark.parametrize("rule", [JaccardRule(1, 80, 3), JaccardRule(2, 55, 1)])
def test_clusters_dense_overlaps_with_broadcast_disabled(spark, configure, rule):
    configure(
        {MAX_BROADCAST_IDS_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    rng = Random(rule.words)
    vocabulary = random_words(6, 18 if rule.words == 1 else 5)
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(1, 16))) for _ in range(250)
    ]
    expected = brute_force_clusters(texts, rule)
    assert 20 < len({row[2] for row in expected}) < 240
    assert_same_rows(similarity_classes(documents(spark, texts), rule), expected)


def test_large_cluster_and_shared_passage_produce_few_candidate_pairs(
    spark, monkeypatch
):
    rng = Random(7)
    original = random_words(8, 150)
    passage = " ".join(random_words(9, 82))
    texts = [apply_random_edits(rng, original, 2) for _ in range(300)] + [
        " ".join(original)
    ]
    texts += [
        f"{passage} {' '.join(random_words(seed, 16))}" for seed in range(100, 400)
    ]
    pair_counts, original_links = [], jaccard._links

    def links_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_links(pairs, *args)

    monkeypatch.setattr(jaccard, "_links", links_spy)
    assert_same_rows(
        similarity_classes(documents(spark, texts)), brute_force_clusters(texts)
    )
    assert 300 <= sum(pair_counts) < 3 * len(texts)


def test_similarity_join_finds_all_links_between_distinct_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_HOLDERS_PER_BLOCK", 8)
    rng = Random(3)
    rule = JaccardRule(words=1)
    vocabulary = random_words(6, 12)
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(0, 14))) for _ in range(200)
    ]
    shingle_sets = [shingle_set(text, rule) for text in texts]
    links = find_similar_pairs(shingle_sets, rule)
    canonical_ids = {shingle_sets.index(shingles) for shingles in shingle_sets}

    joined = similarity_join(documents(spark, texts), rule)
    assert_same_rows(
        joined.links, [link for link in links if {*link[:2]} <= canonical_ids]
    )
    degrees = [
        (doc_id, sum(doc_id in link[:2] for link in links)) for doc_id in range(200)
    ]
    assert collect_tuples(joined.link_counts(), "doc_id", "n_links") == degrees


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = " ".join(random_words(1, 40))
    rows = [
        *[(5, text)] * 2,
        (9, f"{text} more"),
        (None, text),
        (1, None),
        (2, None),
        (-3, "x"),
    ]
    docs = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_tuples(deduplicated_df, "doc_id", "component_id") == [
        (n, "own") for n in (-3, 1, 2, 5)
    ]


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="percent"):
        JaccardRule(percent=0)


def test_near_duplicate_classes_matches_reference_sql(spark, medium_dir):
    expected = run_sql(medium_dir, reference_sql("near_duplicate_classes"))
    assert_same_rows(near_duplicate_classes(spark, medium_dir), expected)
