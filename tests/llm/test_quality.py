"""Test text statistics against a Python reference, and both quality classifiers on known ground truth."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    dataset,
    random_words,
    with_conflicting_columns,
    words,
)
from tests.support.rows import area_under_roc, make_df, read_rows, collect_tuples
from tidewheel.llm import kernel_ridge
from tidewheel.llm.decision_lists import Condition, DecisionList
from tidewheel.llm.kernel_ridge import (
    RandomFourierFeatures,
    KernelClassifier,
    isotonic_regression,
)
from tidewheel.llm.queries import quality_scores, quality_verdicts

POINTS_SCHEMA = "doc_id long, x double, y double, noise double, good int"
FEATURES = ["x", "y", "noise"]


def reference_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 10
        or 100 * len(repeated_positions) > 20 * len(tokens),
    }


def make_labeled_points(spark, label_fn, n_rows, seed=0, wrong=0.0):
    rng = np.random.default_rng(seed)
    values = rng.random((n_rows, 3))
    labels = label_fn(values[:, 0], values[:, 1]) ^ (rng.random(n_rows) < wrong)
    rows = [
        (n, *row, int(label))
        for n, (row, label) in enumerate(zip(values.tolist(), labels))
    ]
    return with_conflicting_columns(make_df(spark, POINTS_SCHEMA, rows).repartition(3))


def outside_two_boxes(x, y):
    return ~((x > 0.8) | ((x <= 0.3) & (y > 0.5)))


def inside_circle(x, y):
    return (x - 0.5) ** 2 + (y - 0.5) ** 2 < 0.12


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    ngram = random_words(0, 5)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(" ".join(random_words(1, count)) for count in (9, 10, 80_000)),
        *(" ".join(ngram + random_words(2, gap) + ngram) for gap in (39, 40)),
        *(
            " ".join(ngram),
            " ".join(ngram),
            "a a a a a a",
            "<a> #b\n<a> #b\n<a> #b \n\n\n",
        ),
    ]
    labels = [(0, 0), (1, None), (23, 1), (24, 1), (999, 1), (None, 0)]
    return dataset(
        tmp_path_factory.mktemp("quality"), list(enumerate(texts)), labels=labels
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_counts_and_base_verdicts_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    verdicts = index_by_id(quality_verdicts(spark, data_dir))
    for document in read_rows(data_dir, "documents"):
        row = verdicts.pop(document["doc_id"])
        assert reference_counts(document["text"]).items() <= row.items()
        assert row["kept"] == (not row["base_failed"] and row["rejected_by"] is None)
    assert not verdicts


def test_learned_rules_generalize_to_held_out_labels(spark, medium_dir, tmp_path):
    labels = read_rows(medium_dir, "labels")
    train_dir = dataset(
        tmp_path, read_rows(medium_dir, "documents"), labels=labels[0::2]
    )
    verdicts = index_by_id(quality_verdicts(spark, train_dir))
    eval_rows = [
        row for row in labels[1::2] if not verdicts[row["doc_id"]]["base_failed"]
    ]
    assert (
        np.mean(
            [verdicts[row["doc_id"]]["kept"] == row["quality"] for row in eval_rows]
        )
        >= 0.97
    )


def test_sequential_covering_recovers_short_rules_from_noisy_labels(spark):
    model = DecisionList.fit(
        make_labeled_points(spark, outside_two_boxes, 3000, wrong=0.03),
        FEATURES,
        "good",
    )
    test_df = make_labeled_points(spark, outside_two_boxes, 1000, seed=1)
    verdicts = collect_tuples(test_df.select("good", model.rejected_by().isNull()))
    assert np.mean([label == predicted for label, predicted in verdicts]) >= 0.97
    assert 2 <= len(model.rules) <= 4 and max(map(len, model.rules)) <= 4


def test_rejected_by_returns_first_matching_rule_and_nulls_never_match(spark):
    high_x = Condition("x", True, 0.5)
    low_y = Condition("y", False, 0.1)
    model = DecisionList(((high_x, low_y), (high_x,)))
    df = make_df(
        spark,
        POINTS_SCHEMA,
        [(0, 0.6, 0.1), (1, 0.6, None), (2, 0.5, 0.0), (3, None, 0.0)],
    )
    actual = collect_tuples(df.select("doc_id", model.rejected_by()))
    assert actual == [(0, "x > 0.5 AND y <= 0.1"), (1, "x > 0.5"), (2, None), (3, None)]
    assert str(model).splitlines()[1:] == ["reject if x > 0.5", "else keep"]


@pytest.mark.parametrize(
    "labels",
    [[], [1] * 9, [0] * 9, [None] * 9, [0, 1] * 9],
    ids="none good bad null tied".split(),
)
def test_learns_no_rules_from_uninformative_data(spark, labels):
    train_df = make_df(
        spark, POINTS_SCHEMA, [(1, 0.5, 0.5, 0.5, label) for label in labels]
    )
    assert DecisionList.fit(train_df, FEATURES, "good").rules == ()


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(30, 4))
    features = RandomFourierFeatures.draw(np.zeros(4), np.ones(4), 8000, 0.2)(points)[
        :, :-1
    ]
    kernel = np.exp(-0.2 * ((points[:, None] - points) ** 2).sum(axis=2))
    assert np.abs(features @ features.T - kernel).max() < 0.05


def test_isotonic_regression_pools_adjacent_violators_by_weight():
    assert isotonic_regression(
        [0.2, 0.8, 0.4, 0.1, 0.9], [1, 1, 2, 1, 5]
    ) == pytest.approx([0.2, 0.425, 0.425, 0.425, 0.9])


def test_partitioned_ridge_fit_matches_closed_form_solution(spark, monkeypatch):
    monkeypatch.setattr(kernel_ridge, "_ROWS_PER_TASK", 100)
    train_df = make_labeled_points(spark, inside_circle, 400)
    model = KernelClassifier.fit(train_df, FEATURES, "good", waves=32, ridge=0.5)
    data = np.array(collect_tuples(train_df, *FEATURES, "good"))
    design_matrix = model.fourier(data[:, :3])
    expected = np.linalg.solve(
        design_matrix.T @ design_matrix + 0.5 * np.eye(33), design_matrix.T @ data[:, 3]
    )
    assert model.weights == pytest.approx(expected)


def test_learns_circular_decision_boundary_with_calibrated_scores(spark):
    model = KernelClassifier.fit(
        make_labeled_points(spark, inside_circle, 4000, wrong=0.1), FEATURES, "good"
    )
    test_df = make_labeled_points(spark, inside_circle, 4000, seed=1, wrong=0.1)
    scores, labels = np.array(collect_tuples(test_df.select(model.score(), "good"))).T
    assert np.mean((scores > 0.5) == labels) > 0.86
    for mask in (scores < 0.2, scores > 0.8):
        assert labels[mask].mean() == pytest.approx(scores[mask].mean(), abs=0.03)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([1, 1, None], 1.0), ([0], 0.0)]
)
def test_score_handles_missing_classes_and_missing_features(spark, labels, score):
    train_df = make_df(
        spark, POINTS_SCHEMA, [(1, 0.5, None, math.nan, label) for label in labels]
    )
    model = KernelClassifier.fit(train_df, FEATURES, "good", waves=8)
    edge_case_df = make_df(
        spark, POINTS_SCHEMA, [(1, None, math.inf, math.nan), (2, 0.0, 0.0, 0.0)]
    )
    assert collect_tuples(edge_case_df.select(model.score())) == [(score,)] * 2


def test_held_out_labels_do_not_leak_into_quality_scores(spark, medium_dir, tmp_path):
    labels = read_rows(medium_dir, "labels")
    held_out_rows = [
        row for row in labels if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    flipped_labels = [
        row | {"quality": 1 - row["quality"]} if row in held_out_rows else row
        for row in labels
    ]
    flipped_dir = dataset(
        tmp_path, read_rows(medium_dir, "documents"), labels=flipped_labels
    )
    predictions = index_by_id(quality_scores(spark, flipped_dir))
    assert [
        row for row in labels if predictions[row["doc_id"]]["held_out"]
    ] == held_out_rows
    assert all(
        row["predicted"] == (row["score"] >= 0.7) for row in predictions.values()
    )
    scores = [predictions[row["doc_id"]]["score"] for row in held_out_rows]
    assert (
        area_under_roc(scores, [row["quality"] == 1 for row in held_out_rows]) >= 0.95
    )
    baseline = index_by_id(quality_scores(spark, medium_dir))
    assert scores == pytest.approx(
        [baseline[row["doc_id"]]["score"] for row in held_out_rows], abs=1e-4
    )


def test_edge_case_texts_get_valid_scores(spark, odd_dir):
    scores = [
        row["score"] for row in index_by_id(quality_scores(spark, odd_dir)).values()
    ]
    assert len(scores) == 31 and all(0 <= score <= 1 for score in scores)
