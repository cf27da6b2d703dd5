"""Compare secret scanning with a brute-force regex scan. All credentials are fake."""

import hashlib
import re
from random import Random

import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    index_by_id,
    dataset,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support.rows import assert_same_rows, make_df, read_rows, collect_tuples
from tidewheel.llm.frames import materialize
from tidewheel.llm.queries import exposed_secrets
from tidewheel.llm.secret_scan import (
    DEFAULT_RULES,
    FORMAT_RULES,
    SecretRule,
    find_candidate_rules,
    find_secrets,
    build_trigram_postings,
)
from tidewheel.llm.trigrams import MATCH_ALL, build_trigram_query

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
TEXT_FRAGMENTS = [
    *"=: \"'\né😀",
    *(
        "token",
        "PassWd",
        "api_key",
        "APIKEY",
        "toKen",
        "secret=",
        "abcde",
        "AKIA",
        "X7X7X7X7",
    ),
    "0123456789ab",
]


def matches_query(query, text):
    matches = (
        part in text if isinstance(part, str) else matches_query(part, text)
        for part in query.parts
    )
    return all(matches) if query.needs_all else any(matches)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    rng = Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 30))) for _ in range(1500)
    ]
    texts += ["." * offset + "token=abcdef" for offset in range(1015, 1028)]
    texts += [
        "token=token : abcdefg",
        "AKIA" + "X" * 15,
        "AKIA" + "X" * 16,
        "f" * 23,
        "f" * 24,
    ]
    texts += [
        " ".join(random_words(1, 80_000)) + " secret: 'é' secret: 'abcdef'",
        "token=abcdef " * 5000,
    ]
    return dataset(
        tmp_path_factory.mktemp("secrets"), list(enumerate(texts + EDGE_CASE_TEXTS * 2))
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_exposed_secrets_matches_full_scan(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for document in read_rows(data_dir, "documents"):
        spans = sorted(
            (match.start(), rule_index, kind, match.end())
            for rule_index, (kind, pattern, group, min_length) in enumerate(
                REFERENCE_RULES
            )
            for match in re.finditer(pattern, document["text"] or "")
            if len(match[group]) >= min_length
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, end in spans
        )
        counts = (
            [span[1] for span in spans].count(rule_index) for rule_index in range(3)
        )
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((document["doc_id"], *counts, digest, serialized_spans))
    assert_same_rows(exposed_secrets(spark, data_dir), expected)


def test_builds_trigram_query_from_regex():
    query = build_trigram_query(r"(?i)Key(ID|_no)?\d+(abc){2,}")
    assert query.trigrams() == {
        "key",
        "eyi",
        "yid",
        "ey_",
        "y_n",
        "_no",
        "abc",
        "bca",
        "cab",
    }
    assert matches_query(query, "key abcabc") and not matches_query(query, "key abc")
    for pattern in (
        "[0-9a-f]{24,}",
        "ab",
        "abc|x",
        "(abc)?",
        "(abc)*",
        r"\p{L}abc",
        "[a[b]cde]",
    ):
        assert build_trigram_query(pattern) == MATCH_ALL
    full_scan_kinds = [
        rule.kind
        for rule in DEFAULT_RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ]
    assert full_scan_kinds == ["hex"]


def test_trigram_query_has_no_false_negatives():
    rng = Random(2)
    atoms = [
        "a",
        "b",
        "C",
        "ab",
        "bca",
        "[ab]",
        "[^a]",
        ".",
        r"\b",
        "(?=a)",
        "(?!b)",
        "[a-c]",
    ]

    def random_pattern(depth):
        if depth == 0:
            return "".join(rng.choices(atoms, k=rng.randint(1, 3)))
        alternation = "|".join(
            random_pattern(depth - 1) for _ in range(rng.randint(1, 2))
        )
        quantifier = rng.choice(["", "", "?", "*", "+", "{2}", "{4}", "{1,2}?"])
        return f"{random_pattern(0)}(?:{alternation}){quantifier}{random_pattern(0)}"

    texts = ["".join(rng.choices("aabbcC ", k=16)) for _ in range(300)]
    pruned_count = 0
    for pattern in (random_pattern(rng.randint(0, 2)) for _ in range(400)):
        query = build_trigram_query(pattern)
        for text in (text for text in texts if not matches_query(query, text.lower())):
            pruned_count += 1
            assert not re.search(pattern, text), (pattern, text)
    assert pruned_count > 10_000


def test_candidates_must_contain_all_required_trigrams(spark):
    docs_df = documents(
        spark, ["a TOKEN", "tok oke", "tok oke ken", "akia passwd", None]
    )
    candidates_df = find_candidate_rules(build_trigram_postings(docs_df), DEFAULT_RULES)
    assert collect_tuples(candidates_df) == [(0, [0]), (2, [0]), (3, [0, 1])]


def test_detects_each_documented_format(spark):
    texts = [
        "-----BEGIN RSA PRIVATE KEY-----\nAAAA\n",
        "ghp_" + "X" * 36,
        "xoxb-" + "X" * 12,
        "AIza" + "X" * 35,
        "sk_live_" + "X" * 24,
        "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
        "Authorization: Bearer " + "X" * 16,
        "://user:made-up@",
    ]
    findings = index_by_id(find_secrets(documents(spark, texts)))
    assert [
        (findings[n]["kind"], findings[n]["start"], findings[n]["end"])
        for n in range(8)
    ] == [(rule.kind, 0, len(text)) for rule, text in zip(FORMAT_RULES, texts)]


def test_prebuilt_index_supports_new_rules_with_duplicates_and_conflicting_columns(
    spark,
):
    rows = [
        (1, "é PIN 1234"),
        (1, "é PIN 1234"),
        (None, "PIN 1234"),
        (2, "77"),
        (3, None),
    ]
    docs_df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    index_df = materialize(build_trigram_postings(docs_df).distinct())
    rules = [SecretRule("pin", r"PIN \d+"), SecretRule("pair", "77")]
    assert collect_tuples(find_secrets(docs_df, rules, index_df)) == [
        (1, 0, "pin", 2, 10),
        (2, 1, "pair", 0, 2),
    ]
    assert collect_tuples(find_secrets(docs_df, rules[1:]), "doc_id") == [(2,)]


def test_plan_has_no_python_udfs_or_cartesian_products(spark, small_dir, capsys):
    exposed_secrets(spark, small_dir).explain()
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    find_candidate_rules(build_trigram_postings(docs_df), DEFAULT_RULES).explain()
    assert not re.search("Python|Arrow|Pandas|Cartesian", capsys.readouterr().out)
