"""The stages one by one and together, and every dataset query on empty tables."""

from itertools import accumulate

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    dataset,
    random_words,
    with_conflicting_columns,
)
from tests.support.rows import make_df, collect_tuples
from tidewheel.llm import queries
from tidewheel.llm.frames import materialize

ALPHABETS = {"en": "aehinorstw", "fr": "éèuclmpqvx"}
QUERIES = [
    queries.source_mixture,
    queries.personal_data,
    queries.benchmark_leaks,
    queries.document_languages,
    queries.quality_verdicts,
    queries.document_token_counts,
    queries.token_records,
    queries.quality_scores,
    queries.exposed_secrets,
    queries.near_duplicate_classes,
    corpus_pipeline.run,
]


def text(lang, seed, length=60):
    return " ".join(random_words(seed, length, ALPHABETS[lang]))


def test_each_stage_removes_what_it_should_and_hands_on_whole_rows(spark, tmp_path):
    item = text("en", "item", 20)
    langs = ["en", "en", "fr"] * 60
    clean = [(n, text(lang, n), lang, f"s{n % 2}") for n, lang in enumerate(langs)]
    clean += [
        (200, text("en", 200), None, None),
        (201, text("fr", 201, 30_000), "fr", "s0"),
    ]
    unidentified = [(300, None), (301, ""), (302, "12 ?!")]
    copies = [
        clean[0],
        (400, *clean[1][1:]),
        (401, f"{clean[3][1]} here"),
        (None, text("en", "x")),
    ]
    leaking = [(500, f"{text('en', 500)} {item.upper()}", "en", "s0")]
    rows = clean + unidentified + copies + leaking
    data_dir = dataset(tmp_path, rows, benchmark=[(0, item)])

    docs = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    everything, kept = set(collect_tuples(docs)), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert set(collect_tuples(docs)) <= everything
        kept.append([doc_id for (doc_id,) in collect_tuples(docs, "doc_id")])
    clean_ids = [row[0] for row in clean]
    assert kept[0] == [0, *clean_ids, 400, 401, 500, None]
    assert kept[1:3] == [[*clean_ids, 500], clean_ids]
    assert set() < set(kept[3]) < set(clean_ids)

    written = collect_tuples(
        corpus_pipeline.write_records(spark, docs, data_dir).drop("dataset")
    )
    ids, starts, lengths, _ = zip(*written)
    assert list(ids) == kept[3] and list(starts) == list(
        accumulate(lengths[:-1], initial=0)
    )
    assert (
        collect_tuples(corpus_pipeline.run(spark, data_dir).drop("dataset")) == written
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_give_empty_results(spark, tmp_path, side_by_side, query):
    def is_empty(query):
        assert query(spark, dataset(tmp_path / query.__name__, [])).collect() == []

    side_by_side(is_empty)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_rows_of_nulls_are_accepted(spark, tmp_path, side_by_side, query):
    def names_known_ids(query):
        tables = [(None,), (1,), (1,)], [(None,)], [(None,), (1,)]
        found = query(spark, dataset(tmp_path / query.__name__, *tables)).collect()
        assert {row.doc_id for row in found} <= {None, 1}

    side_by_side(names_known_ids)
