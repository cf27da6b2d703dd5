from collections import Counter
from itertools import permutations
from operator import add
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support.rows import assert_same_rows, make_df, collect_tuples
from tidewheel.operators import folds
from tidewheel.operators.compare import reconcile
from tidewheel.operators.cooccurrence import build_block_pairs, top_cooccurring_items
from tidewheel.operators.folds import Fold, fold_by_key, register_fold
from tidewheel.operators.latest import changelog_snapshot, latest_by_key

SUM_OF_SQUARES = Fold(
    "squares", "bigint", start=0, add=lambda acc, x: acc + x * x, merge=add
)


def test_snapshot_excludes_deleted_keys_until_reinserted(spark):
    changes = [
        ("a", 1, False),
        ("a", 2, True),
        ("b", 3, True),
        ("b", 4, False),
        (None, 5, False),
    ]
    changelog_df = make_df(spark, "key string, n int, gone boolean", changes)
    assert collect_tuples(changelog_snapshot(changelog_df, ["key"], ["n"], "gone")) == [
        ("b", 4),
        (None, 5),
    ]


def test_latest_by_key_applies_partial_limit_before_shuffle(spark, capsys):
    latest_by_key(
        spark.range(9).selectExpr("id % 2 AS key", "id"), ["key"], ["id"]
    ).explain()
    assert "row_number(), 1, Partial" in capsys.readouterr().out


def test_reconcile_uses_null_safe_comparison(spark):
    schema = "key string, a int, b string"
    old_df = make_df(
        spark, schema, [("same", None, ""), (None, 1, None), ("gone", None, None)]
    )
    new_df = make_df(
        spark, schema, [("same", None, ""), (None, 2, ""), ("new", None, None)]
    )
    diff_df = reconcile(old_df, new_df, ["key"], ["a", "b"])
    assert collect_tuples(diff_df, "key", "difference", "changed_columns") == [
        ("gone", "MISSING", None),
        ("new", "EXTRA", None),
        (None, "CHANGED", ["a", "b"]),
    ]


@pytest.fixture(scope="module")
def numbers(spark):
    return spark.range(0, 500, 1, 4).selectExpr("nullif(id % 7, 0) AS key", "id")


def test_fold_result_is_independent_of_partial_state_flushes(numbers, monkeypatch):
    expected_df = (
        numbers.selectExpr("key", "id * id AS square").groupBy("key").sum("square")
    )
    assert_same_rows(fold_by_key(numbers, ["key"], ["id"], SUM_OF_SQUARES), expected_df)
    monkeypatch.setattr(folds, "_MAX_OPEN_STATES", 2)
    assert_same_rows(fold_by_key(numbers, ["key"], ["id"], SUM_OF_SQUARES), expected_df)


@pytest.mark.parametrize(
    "query",
    [
        "SELECT key, squares(id) FROM {numbers} GROUP BY key",
        """SELECT key, squares_merge(part)
           FROM (SELECT key, squares(id) AS part FROM {numbers} GROUP BY key, id % 5)
           GROUP BY key""",
    ],
)
def test_registered_fold_is_callable_from_sql(spark, numbers, query):
    register_fold(spark, SUM_OF_SQUARES)
    assert_same_rows(
        spark.sql(query, numbers=numbers),
        fold_by_key(numbers, ["key"], ["id"], SUM_OF_SQUARES),
    )


@pytest.mark.parametrize("small_basket", [0, 6, 1000])
def test_top_cooccurring_items_are_exact_for_any_basket_size_threshold(
    spark, small_basket
):
    rng = Random(3)
    items = [f"i{n:02}" for n in range(60)]
    baskets = [rng.sample(items, size) for size in (60, 40, 25, 9, *[1, 2, 3, 6] * 8)]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    ranked = sorted(
        (item, -count, other) for (item, other), count in pair_counts.items()
    )
    expected = [
        (item, other, -count)
        for target_item in items
        for item, count, other in [
            entry for entry in ranked if entry[0] == target_item
        ][:5]
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result_df = top_cooccurring_items(
        make_df(spark, "basket int, item string", basket_items), 5, small_basket
    )
    assert_same_rows(result_df, expected)


def max_partition_share(df):
    counts = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(counts) / sum(counts)


def test_pair_counts_are_exact_with_over_1000_large_baskets(spark):
    rng = Random(5)
    baskets = [rng.sample(range(12), 4) for _ in range(1200)]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result_df = top_cooccurring_items(
        make_df(spark, "basket int, item int", basket_items), 11, small_basket=2
    )
    assert_same_rows(result_df, [(*pair, count) for pair, count in pair_counts.items()])


def test_large_basket_pairs_are_distributed_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "8"})
    blocks_df = build_block_pairs(
        spark.range(3000).selectExpr("0 AS basket", "id AS item"), 100
    )
    sizes = blocks_df.selectExpr(
        "sum(size(items) * size(companions))", "max(size(items))"
    ).first()
    assert sizes[0] == 3000**2 and sizes[1] < 200
    assert max_partition_share(blocks_df) < 0.25


def test_sql_fold_partially_aggregates_hot_key_in_each_partition(spark):
    register_fold(spark, SUM_OF_SQUARES, key_type="int")
    df = spark.range(0, 4000, 1, 4).selectExpr("IF(id = 9, NULL, 0) AS key", "id")
    partials_df = spark.sql("SELECT * FROM squares_parts(TABLE({rows}))", rows=df)
    assert collect_tuples(partials_df, "key") == [*[(0,)] * 4, (None,)]
    merged_df = spark.sql(
        "SELECT key, squares_merge(state) FROM {parts} GROUP BY key", parts=partials_df
    )
    assert collect_tuples(merged_df) == [
        (0, sum(n * n for n in range(4000)) - 81),
        (None, 81),
    ]
