"""Check that sliced scans match native window functions and split hot keys."""

from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lag, last, lead

from tests.support.rows import assert_same_rows, at, make_df, collect_tuples
from tidewheel.functions.time import SECOND
from tidewheel.operators import ordered
from tidewheel.operators.ordered import KeyedOrdering
from tidewheel.operators.percentiles import (
    count_and_rank,
    interpolated_percentile,
    nearest_rank_percentile,
)
from tidewheel.operators.sequences import match_sequence
from tidewheel.operators.slices import SLICE, SliceBoundaries

SCHEMA = "key string, time timestamp, n bigint, value decimal(10,2)"


@pytest.fixture
def in_order(spark):
    return Window.partitionBy("key").orderBy("time", "n")


@pytest.fixture(scope="module")
def rows(spark):
    """Return rows with two hot keys (one null) and values so sparse that some slices are all null."""
    rng = Random(1)
    keys = ["hot", "hot", "hot", None, None, "", "a", "b"]
    values = [*[None] * 30, Decimal("1.50"), Decimal("-7.00")]
    data = [
        (rng.choice(keys), at(rng.randrange(50)), n, rng.choice(values))
        for n in range(900)
    ]
    return make_df(spark, SCHEMA, [*data, ("alone", at(0), 900, None)])


@pytest.fixture(params=["the same rows", "other rows"])
def scanned(request, rows):
    """Return the fitted rows, or a subset that leaves some slices empty and others with one row."""
    return rows if request.param == "the same rows" else rows.filter("n % 23 = 0")


@pytest.fixture
def order(rows, tiny_slices):
    ordering = KeyedOrdering.fit(rows, ["key"], ["time", "n"])
    assert ordering.slices.cut_count > 2
    return ordering


def test_scans_match_native_window_functions(order, scanned, in_order):
    running_window = in_order.rowsBetween(Window.unboundedPreceding, 0)
    cases = {
        "sum": (ordered.running_sum("value"), F.sum("value").over(running_window)),
        "max": (ordered.running_max("value"), F.max("value").over(running_window)),
        "last": (
            ordered.running_last("value"),
            last("value", True).over(running_window),
        ),
        "lag": (ordered.previous_value("n"), lag("n").over(in_order)),
        "lead": (ordered.next_value("n"), lead("n").over(in_order)),
        "total": (
            ordered.key_total("value"),
            F.sum("value").over(Window.partitionBy("key")),
        ),
    }
    assert_same_rows(
        order.scan(scanned, **{name: scan for name, (scan, _) in cases.items()}),
        scanned.withColumns(
            {name: expected_col for name, (_, expected_col) in cases.items()}
        ),
    )


def test_preceding_rows_span_slice_boundaries(order, scanned, in_order):
    expected_col = collect_list("n").over(in_order.rowsBetween(-4, -1))
    assert_same_rows(
        order.preceding(scanned, col("n"), 4, "before"),
        scanned.withColumn("before", expected_col),
    )


def test_hot_key_is_split_even_with_identical_timestamps(spark, configure):
    configure({"spark.sql.shuffle.partitions": "8"})
    skewed_df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 5000) AS key", "0 AS time", "id"
    )
    sliced_df = SliceBoundaries.choose(skewed_df, ["key"], ["time", "id"]).label(
        skewed_df
    )
    max_slice_size = (
        sliced_df.groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size < 300_000 / 12
    assert sliced_df.filter(f"key <> -1 AND {SLICE} IS NOT NULL").isEmpty()


def test_uniformly_distributed_keys_are_not_split(spark):
    uniform_df = spark.range(100_000).selectExpr("id % 5000 AS key", "id")
    assert SliceBoundaries.choose(uniform_df, ["key"], ["id"]) is None


def test_percentiles_match_numpy(spark, tiny_slices):
    rng = Random(2)
    groups = {"hot": [round(rng.gauss(0, 9), 1) for _ in range(800)], "one": [4.0]}
    groups |= {
        "two": [1.0, 2.0],
        "stuck": [3.0] * 300,
        "five": [5.0, 4.0, 3.0, 2.0, 1.0],
    }
    data = [(key, value) for key, values in groups.items() for value in [*values, None]]
    ranked_df = count_and_rank(
        make_df(spark, "key string, x double", data), ["key"], "x"
    )
    percentiles_df = ranked_df.groupBy("key").agg(
        interpolated_percentile("x", 0.95).alias("linear"),
        nearest_rank_percentile("x", 0.6).alias("nearest"),
    )
    expected = [
        (
            key,
            np.quantile(values, 0.95),
            np.quantile(values, 0.6, method="inverted_cdf"),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(percentiles_df, expected)


def test_sequence_matches_are_consecutive_may_overlap_and_respect_time_limit(spark):
    amounts = [(0, 1), (1, 1), (2, 1), (3, None), (4, 1), (14, 1), (24.001, 1)]
    data = [
        ("k", at(second), n, x and Decimal(x)) for n, (second, x) in enumerate(amounts)
    ]
    steps = [lambda event: event["value"] == 1] * 2
    matches_df = match_sequence(
        make_df(spark, SCHEMA, data), ["key"], "time", "n", steps, 10 * SECOND
    )
    assert collect_tuples(matches_df.select("events.n")) == [
        ([0, 1],),
        ([1, 2],),
        ([4, 5],),
    ]
