import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support.rows import make_df, read_rows, records, collect_tuples
from tidewheel.llm.decontamination import LeakRule, drop_contaminated, find_leaks
from tidewheel.llm.queries import LEAK_RULE, benchmark_leaks
from tidewheel.llm.simhash import HammingIndex, SlidingSimHash

BENCHMARK_ITEMS = [
    random_words(f"item{length}", length) for length in (5, 6, 13, 20, 37, 59, 64, 300)
]


@pytest.fixture
def benchmark(spark):
    edge_case_rows = [
        (90, None),
        (91, ""),
        (92, "too short"),
        (None, " ".join(random_words("stray", 20))),
    ]
    return make_df(
        spark,
        BENCHMARK_SCHEMA,
        [*enumerate(map(" ".join, BENCHMARK_ITEMS))] * 2 + edge_case_rows,
    )


def inside(passage, seed=0, margin=30):
    return " ".join(
        [
            *random_words(f"left{seed}", margin),
            *passage,
            *random_words(f"right{seed}", margin),
        ]
    )


@pytest.mark.parametrize("size", [1, 7, 63, 64, 200])
def test_sliding_simhash_matches_per_window_fingerprints(size):
    rng = np.random.default_rng(size)
    hashes = rng.integers(2**64, size=900, dtype=np.uint64)
    weights = rng.integers(1, 5, 900)
    votes = (
        2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int) - 1
    ).T * weights
    bits = [
        votes[:, start : start + size].sum(axis=1) > 0 for start in range(901 - size)
    ]
    actual = SlidingSimHash(hashes, weights, 4 * size).windows(size)
    assert np.array_equal(actual, np.packbits(bits).view(np.uint64))


@pytest.mark.parametrize("radius", [0, 2, 3, 6, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(200)]
    bit_flips = (rng.sample(range(64), radius + i % 2) for i in range(2000))
    queries = [
        rng.choice(fingerprints) ^ sum(1 << bit for bit in bits) for bits in bit_flips
    ]
    fingerprints, queries = np.array(fingerprints, np.uint64), np.array(
        queries, np.uint64
    )
    query_idx, entry_idx, _ = HammingIndex(fingerprints, radius).search(queries)
    within_radius = np.bitwise_count(queries[:, None] ^ fingerprints) <= radius
    assert (
        set(zip(query_idx, entry_idx)) == set(zip(*np.nonzero(within_radius)))
        and within_radius.sum() == 1000
    )


@pytest.mark.parametrize("block_bytes", [3000, 1 << 20])
def test_finds_items_of_varying_length_with_exact_spans(spark, benchmark, block_bytes):
    texts = [f"é😀 {inside(item, n)}" for n, item in enumerate(BENCHMARK_ITEMS)] + [
        *map(" ".join, BENCHMARK_ITEMS)
    ]
    leaks_df = find_leaks(
        documents(spark, texts), benchmark, LeakRule(block_bytes=block_bytes)
    )
    leaks_by_id = index_by_id(leaks_df)
    assert len(leaks_by_id) == len(texts)
    for doc_id, leak in leaks_by_id.items():
        assert (leak["item_id"], leak["distance"], leak["similarity"]) == (
            doc_id % 8,
            0,
            1.0,
        )
        assert texts[doc_id][leak["start"] : leak["end"]] == " ".join(
            BENCHMARK_ITEMS[doc_id % 8]
        )


def test_detects_modified_copies_and_ignores_clean_texts(spark, benchmark):
    item = BENCHMARK_ITEMS[4]
    contaminated = [
        inside([f"“{word.upper()}”,\n" for word in item]),
        inside([*item[:18], "changed", *item[19:]]),
        inside([*item[:18], "inserted", *item[18:]]),
        inside(item, margin=60_000),
    ]
    clean = [
        inside(Random(1).sample(item, len(item))),
        inside(item[:8]),
        " ".join(item[:18]),
        " ".join(item[18:]),
        inside(["too", "short", *random_words("stray", 20)]),
        *EDGE_CASE_TEXTS,
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, enumerate(contaminated + clean)).coalesce(1)
    actual = collect_tuples(
        find_leaks(docs, benchmark), "doc_id", "item_id", "similarity"
    )
    assert actual == [(0, 4, 1.0), (1, 4, 32 / 38), (2, 4, 32 / 38), (3, 4, 1.0)]


@pytest.mark.parametrize("rule", [LeakRule(), LEAK_RULE])
def test_template_shared_by_all_items_is_not_flagged(spark, rule):
    template = random_words("template", 24)
    items = [
        (item_id, " ".join(template + random_words(item_id, 4)))
        for item_id in range(30)
    ]
    texts = [inside(template + random_words("other", 4)), inside(items[7][1].split())]
    leaks_df = find_leaks(
        documents(spark, texts), make_df(spark, BENCHMARK_SCHEMA, items), rule
    )
    assert collect_tuples(leaks_df, "doc_id", "item_id") == [(1, 7)]


def test_reports_first_occurrence_once_for_duplicate_rows(spark, benchmark):
    text = " ".join(BENCHMARK_ITEMS[2] * 3)
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, text), (1, text), (None, text), (2, None), (3, "fine")],
    )
    assert collect_tuples(find_leaks(docs, benchmark), "doc_id", "start") == [(1, 0)]
    clean_df = drop_contaminated(with_conflicting_columns(docs), benchmark)
    assert collect_tuples(clean_df, "doc_id", "item_id") == [(2, "own"), (3, "own")]


def test_empty_benchmark_returns_no_leaks(spark):
    assert find_leaks(
        documents(spark, EDGE_CASE_TEXTS), make_df(spark, BENCHMARK_SCHEMA, [])
    ).isEmpty()


def test_benchmark_leaks_agrees_with_brute_force_trigram_overlap(spark, medium_dir):
    def extract_trigrams(row):
        terms = re.findall(r"[^\W_]+", row["text"].casefold())
        return set(zip(terms, terms[1:], terms[2:]))

    item_trigrams = [
        extract_trigrams(item) for item in read_rows(medium_dir, "benchmark")
    ]
    doc_trigrams = {
        row["doc_id"]: extract_trigrams(row)
        for row in read_rows(medium_dir, "documents")
    }
    report = records(benchmark_leaks(spark, medium_dir))
    assert len(report) == len(doc_trigrams) and any(
        row["contaminated"] for row in report
    )
    for row in report:
        max_overlap = max(
            len(item & doc_trigrams[row["doc_id"]]) / len(item)
            for item in item_trigrams
        )
        assert max_overlap > 0.5 if row["contaminated"] else max_overlap < 0.9


def test_results_are_independent_of_benchmark_block_size(spark):
    items = [
        random_words(f"template{item_id % 3}", 12) + random_words(item_id, 18)
        for item_id in range(24)
    ]
    texts = [
        inside([*item[:20], "changed", *item[21:]], n) for n, item in enumerate(items)
    ]
    docs = documents(spark, texts)
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    single_block, multi_block = (
        index_by_id(find_leaks(docs, benchmark_df, LeakRule(block_bytes=n)))
        for n in (1 << 20, 1500)
    )
    assert single_block == multi_block and len(single_block) >= 22


def test_excerpt_requires_thirteen_consecutive_words(spark, benchmark):
    item = BENCHMARK_ITEMS[4]
    long_item = BENCHMARK_ITEMS[7]
    contaminated = [
        inside(item),
        inside(item[:13]),
        inside(item[-13:]).upper(),
        inside(long_item[100:140]),
    ]
    clean = [
        inside(item[5:17]),
        inside([*item[:7], "changed", *item[8:15]]),
        inside(item[:13][::-1]),
        " ".join(item[:7]),
        " ".join(item[7:14]),
        *EDGE_CASE_TEXTS,
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, enumerate(contaminated + clean)).coalesce(1)
    leaks_by_id = index_by_id(find_leaks(docs, benchmark, LEAK_RULE))
    actual = {
        doc_id: (leak["item_id"], leak["is_excerpt"])
        for doc_id, leak in leaks_by_id.items()
    }
    assert actual == {0: (4, False), 1: (4, True), 2: (4, True), 3: (7, True)}
    assert contaminated[3][leaks_by_id[3]["start"] : leaks_by_id[3]["end"]] == " ".join(
        long_item[100:113]
    )


def test_recall_on_edited_items_is_close_to_brute_force(spark, medium_dir):
    def count_shingles(terms):
        return Counter(zip(terms, terms[1:], terms[2:]))

    rows = read_rows(medium_dir, "benchmark")
    items = [re.findall(r"[^\W_]+", row["text"].casefold()) for row in rows]
    doc_freq = Counter(shingle for item in items for shingle in count_shingles(item))

    def weighted_jaccard(passage, item):
        def idf_weight(shingle):
            count = doc_freq[shingle] if shingle in item else 1
            return math.ceil(1000 * (1 - math.log(count, len(items) + 2)))

        intersection = (passage & item).elements()
        union = (passage | item).elements()
        return sum(map(idf_weight, intersection)) / sum(map(idf_weight, union))

    rng, texts, expected = Random(0), [], {}
    for doc_id, item in enumerate(items * 12):
        edited = list(item)
        for pos in rng.sample(range(len(item)), rng.randint(1, 1 + len(item) // 8)):
            edited[pos] = rng.choice(["", f"other{pos}", f"{item[pos]} more{pos}"])
        texts.append(inside(edited, doc_id, margin=10))
        terms = texts[-1].split()
        windows = (
            terms[start : start + len(item)]
            for start in range(len(terms) - len(item) + 1)
        )
        max_similarity = max(
            weighted_jaccard(count_shingles(window), count_shingles(item))
            for window in windows
        )
        if max_similarity >= LEAK_RULE.min_similarity:
            expected[doc_id, doc_id % len(items)] = max_similarity

    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    leaks = records(find_leaks(documents(spark, texts), benchmark_df, LEAK_RULE))
    actual = {(leak["doc_id"], leak["item_id"]): leak for leak in leaks}
    full_matches = {pair for pair, leak in actual.items() if not leak["is_excerpt"]}
    assert len(actual.keys() & expected.keys()) >= 0.9 * len(expected) > 300
    assert all(
        actual[pair]["similarity"] <= expected[pair] + 1e-9 for pair in full_matches
    )
