"""Validate approximate results and model outputs against exact values and held-out labels."""

import math

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from tests.support.rows import (
    area_under_roc,
    at,
    make_df,
    read_rows,
    records,
    collect_tuples,
)
from tidewheel.jobs.fraud import scoring
from tidewheel.jobs.sensors.prediction import equipment_failure_scores
from tidewheel.jobs.sensors.shapes import (
    find_recurring_patterns,
    sensor_pattern_extraction,
    encode_sax_patterns,
)
from tidewheel.jobs.web.products import estimate_audience

FAILURE_CASES_SQL = """
WITH cases AS (
    SELECT
        device_id, sensor_type, time_bucket(INTERVAL 5 MINUTE, reading_timestamp) AS opened,
        count(*) AS n,
        count(*) FILTER (sensor_value NOT BETWEEN critical_min AND critical_max) AS bad
    FROM sensor_readings JOIN devices USING (device_id)
    JOIN sensor_thresholds USING (sensor_type, asset_type)
    WHERE isfinite(sensor_value)
    GROUP BY ALL
)
SELECT device_id, sensor_type, opened, cases.n, later.bad >= 3
FROM cases
LEFT JOIN (SELECT * REPLACE (opened - INTERVAL 5 MINUTE AS opened) FROM cases) AS later
    USING (device_id, sensor_type, opened)
WHERE opened >= TIMESTAMPTZ '2025-04-30 23:30:00+00'
"""


def compute_failure_auc(data_dir, scores):
    labels = {
        row["log_offset"]: row["is_fraud"]
        for row in read_rows(data_dir, "transactions")
    }
    return area_under_roc(
        *zip(
            *(
                (score, labels[offset])
                for offset, score in scores
                if labels[offset] is not None
            )
        )
    )


def test_high_cardinality_audience_estimate_is_within_five_percent(spark):
    events_df = spark.range(400_000).selectExpr(
        "'p' AS product_id",
        "string(id % 150000) AS session_id",
        "string(NULL) AS user_id",
        "timestamp_seconds(0) AS event_timestamp",
    )
    for sessions, viewers in collect_tuples(
        estimate_audience(events_df), "approx_sessions", "approx_viewers"
    ):
        assert (sessions, viewers) == (pytest.approx(150_000, rel=0.05), 0)


def test_fraud_model_auc_on_holdout_period(spark, medium_dir):
    scores = collect_tuples(scoring.fraud_model_scores(spark, medium_dir))
    holdout_keys = [
        (row["log_offset"], row["transaction_id"])
        for row in read_rows(medium_dir, "transactions")
        if row["transaction_time"] >= scoring.REPLAY_SCORING_START
    ]
    assert [row[:2] for row in scores] == sorted(holdout_keys)
    assert all(
        0 <= p <= 1 and (decision == "BLOCK") == (p >= 0.5)
        for *_, p, decision in scores
    )
    assert (
        compute_failure_auc(medium_dir, [(offset, p) for offset, _, p, _ in scores])
        > 0.85
    )


def test_anomaly_score_auc_against_fraud_labels(spark, medium_dir):
    scores = collect_tuples(
        scoring.transaction_anomaly_scores(spark, medium_dir),
        "log_offset",
        "anomaly_score",
    )
    assert compute_failure_auc(medium_dir, scores) > 0.8


def test_failure_model_auc_on_holdout_period(spark, medium_dir):
    scores_df = equipment_failure_scores(spark, medium_dir).dropna()
    assert (
        area_under_roc(
            *zip(*collect_tuples(scores_df, "failure_probability", "failed_next"))
        )
        > 0.93
    )


def test_sax_patterns_are_offset_and_scale_invariant(spark):
    pulse = [0, 0, 5, 5, 5, 5, 0, 0]
    ramp = list(range(8))
    segments = [pulse, [100 + 7 * x for x in pulse], ramp, [3] * 8, [4] * 8, pulse[:7]]
    values = [float(value) for segment in segments for value in segment]
    schema = (
        "device_id string, sensor_type string, grid_time timestamp, sensor_value double"
    )
    patterns_df = encode_sax_patterns(
        make_df(
            spark, schema, [("d", "t", at(30 * n), x) for n, x in enumerate(values)]
        )
    )
    sax_words = [
        word for _, word in collect_tuples(patterns_df, "window_start", "pattern")
    ]
    assert sax_words == ["acca", "acca", "aacc", "constant", "constant"]
    assert collect_tuples(
        find_recurring_patterns(patterns_df),
        "pattern",
        "occurrences",
        "share",
        "last_seen",
    ) == [
        ("acca", 2, 0.4, at(240)),
        ("constant", 2, 0.4, at(960)),
    ]


def test_finds_recurring_patterns_in_captured_series(spark, medium_dir):
    rows = records(sensor_pattern_extraction(spark, medium_dir))
    assert len({row["pattern"] for row in rows}) > 5
    assert all(row["occurrences"] >= 2 and 0 < row["share"] <= 1 for row in rows)
    # Cleaning removes the -999 sentinel value that marks a sensor fault.
    assert min(row["avg_level"] for row in rows) > -50
