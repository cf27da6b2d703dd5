"""Test time-based joins and windows, using nested loops as the join reference."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import session_window

from tests.support.datasets import deliver
from tests.support.rows import (
    make_arrow_table,
    assert_same_rows,
    at,
    make_df,
    collect_tuples,
)
from tidewheel.functions.time import MINUTE, SECOND, ZERO
from tidewheel.operators.joins import interval_join, join_lookup
from tidewheel.operators.sessions import aggregate_sessions, event_span, merge_panes
from tidewheel.operators.windows import assign_windows
from tidewheel.sources import read_stream

SCHEMA = "key string, time timestamp, n bigint"


def events(seed, count):
    rng = Random(seed)
    keys = ["hot", "hot", "hot", "a", "b", None, f"only-{seed}"]
    return [(rng.choice(keys), at(rng.randrange(60)), n) for n in range(count)]


LEFT, RIGHT = events(1, 300), events(2, 120)


def get_right_matches(key):
    return [
        (time, n)
        for right_key, time, n in RIGHT
        if key is not None and right_key == key
    ]


@pytest.mark.parametrize(("before", "after"), [(2 * SECOND, 5 * SECOND), (ZERO, ZERO)])
def test_interval_join(spark, before, after):
    right_df = make_df(spark, "key string, other timestamp, m bigint", RIGHT)
    joined_df = interval_join(
        make_df(spark, SCHEMA, LEFT), right_df, ["key"], "time", "other", before, after
    )
    expected = [
        (n, m)
        for key, left_time, n in LEFT
        for right_time, m in get_right_matches(key)
        if left_time - before <= right_time <= left_time + after
    ]
    assert_same_rows(joined_df.select("n", "m"), expected)


def test_interval_join_on_watermarked_streams_evicts_old_rows(spark, tmp_path):
    join_inputs = []
    for schema, rows in (
        (SCHEMA, LEFT),
        ("key string, other timestamp, m bigint", RIGHT),
    ):
        stream_df = read_stream(
            spark,
            deliver(tmp_path / str(len(rows)), make_arrow_table(schema, rows)),
            schema,
        )
        join_inputs.append(
            (
                stream_df.withWatermark(stream_df.columns[1], "1 second"),
                make_df(spark, schema, rows),
            )
        )
    stream_join_df, batch_join_df = (
        interval_join(*pair, ["key"], "time", "other", SECOND, SECOND)
        for pair in zip(*join_inputs)
    )
    writer = stream_join_df.writeStream.trigger(availableNow=True)
    query = writer.start(f"{tmp_path}/pairs", checkpointLocation=f"{tmp_path}/restart")
    query.awaitTermination()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/pairs"), batch_join_df)
    assert query.lastProgress.stateOperators[0].numRowsTotal < len(LEFT) / 5


def test_lookup_join_to_aggregate_uses_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, -1, id % 999) AS key", "id"
    )
    joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("second", "end_included", "starts"),
    [(0, False, [-60, 0]), (0, True, [-120, -60, 0]), (0.001, True, [-60, 0])],
)
def test_inclusive_end_also_assigns_boundary_row_to_ending_window(
    spark, second, end_included, starts
):
    df = make_df(spark, "time timestamp", [(at(second),)])
    windowed_df = assign_windows(df, "time", 2 * MINUTE, MINUTE, end_included)
    assert collect_tuples(windowed_df, "window_start") == [
        (at(start),) for start in starts
    ]


def test_sessions_from_panes_match_native_session_window(spark):
    df, gap = make_df(spark, SCHEMA, LEFT), 2 * SECOND
    panes_df = merge_panes(
        df.select("key", "n", *event_span("time")), ["key"], gap, n=F.sum("n")
    )
    expected_df = df.groupBy("key", session_window("time", "2 seconds")).agg(
        F.min("time"), F.max("time"), F.sum("n")
    )
    assert_same_rows(
        aggregate_sessions(panes_df, ["key"], gap, n=F.sum("n")),
        expected_df.drop("session_window"),
    )
