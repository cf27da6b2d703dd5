"""Tests for health history at the hour boundary, where windows are split between tasks."""

from tests.support.rows import assert_same_rows, at, make_df
from tidewheel.jobs.sensors.health import health_history

EVALUATED_READINGS_SCHEMA = """
    sensor_type string, reading_timestamp timestamp, value_sum double, violations bigint,
    critical bigint, value_count bigint, device_id string, asset_id string, asset_type string,
    device_name string, reported_asset_id string, location string
"""


def test_windows_and_their_endpoints_span_hour_boundary(spark):
    readings = [
        ("TEMPERATURE", at(-270), 10.0, 0, 0),
        ("TEMPERATURE", at(0), 90.0, 1, 0),
        ("VIBRATION", at(240), 7.0, 1, 1),
    ]
    history_df = health_history(
        make_df(spark, EVALUATED_READINGS_SCHEMA, [(*row, 1, "D1") for row in readings])
    )
    expected = [
        *((minute, 100, 10.0, None) for minute in range(-9, -5)),
        (-5, 90, 10.0, None),
        *((minute, 90, 90.0, None) for minute in range(-4, -1)),
        (-1, 70, 90.0, None),
        (0, 70, 90.0, 7.0),
        *((minute, 70, None, 7.0) for minute in range(1, 5)),
    ]
    assert_same_rows(
        history_df.select(
            "window_start", "health_score", "avg_temperature", "avg_vibration"
        ),
        [(at(60 * minute), *metrics) for minute, *metrics in expected],
    )
