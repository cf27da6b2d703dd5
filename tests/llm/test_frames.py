from random import Random

import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA, with_conflicting_columns
from tests.support.rows import make_df, collect_tuples
from tidewheel.llm.components import connected_components
from tidewheel.llm.frames import (
    MAX_BROADCAST_IDS_KEY,
    ScratchDir,
    deduplicate_by_id,
    anti_join_ids,
)


def test_deduplicate_by_id_keeps_row_with_max_text(spark):
    rows = [
        (1, "a", "x"),
        (1, "b", "y"),
        (1, None),
        (2, None),
        (2, None),
        (None, "c"),
        (3, "d"),
    ]
    docs = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    deduplicated_df = deduplicate_by_id(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(1, "b", "y"), (2, None, None), (3, "d", None)]
    assert collect_tuples(deduplicated_df, "doc_id", "text", "lang") == expected


@pytest.mark.parametrize(("limit", "is_broadcast"), [("3", True), ("2", False)])
def test_anti_join_broadcasts_ids_only_within_limit(
    spark, configure, capsys, limit, is_broadcast
):
    configure(
        {MAX_BROADCAST_IDS_KEY: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    unmatched_df = anti_join_ids(
        spark.range(5).toDF("doc_id"), spark.range(3).toDF("doc_id")
    )
    unmatched_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
    assert collect_tuples(unmatched_df) == [(3,), (4,)]


def test_connected_components_handles_shuffled_chain_star_and_self_loop(spark):
    chain = Random(1).sample(range(-5, 35), 40)
    star = [(199, leaf) for leaf in range(100, 199)]
    edges_df = make_df(
        spark, "left long, right long", [*zip(chain, chain[1:]), *star, *star, (77, 77)]
    )
    with ScratchDir(spark) as scratch:
        roots = collect_tuples(connected_components(edges_df, scratch))
    assert roots == [(n, -5) for n in range(-4, 35)] + [
        (n, 100) for n in range(101, 200)
    ]
