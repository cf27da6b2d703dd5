import math
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.support.rows import at, evaluate_expression
from tidewheel.functions.columns import lookup_by_label, first_match
from tidewheel.functions.numbers import (
    finite_or_null,
    from_cents,
    great_circle_km,
    rounded_ratio,
    format_double,
    to_cents,
)
from tidewheel.functions.time import (
    DAY,
    MINUTE,
    elapsed_units,
    floor_time,
    format_utc,
    parse_utc,
    get_run_time,
    shift_time,
    utc_date,
)


def test_pre_epoch_timestamps_round_down(spark):
    timestamps = [datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)]
    minute_start = datetime(1969, 12, 31, 23, 59, tzinfo=UTC)
    assert evaluate_expression(
        spark, floor_time("x", MINUTE), "timestamp", timestamps
    ) == [minute_start]
    assert evaluate_expression(spark, utc_date("x"), "timestamp", timestamps) == [
        date(1969, 12, 31)
    ]


def test_session_time_zone_dst_does_not_affect_results(spark):
    before_dst = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    assert evaluate_expression(
        spark, shift_time("x", DAY), "timestamp", [before_dst]
    ) == [before_dst + DAY]
    assert evaluate_expression(
        spark, format_utc("x", "MMMM dd, HH:mm"), "timestamp", [before_dst, None]
    ) == [
        "March 09, 02:30",
        None,
    ]


def test_elapsed_counts_whole_units(spark):
    minutes = elapsed_units(lit(at(0)), "x", MINUTE)
    assert evaluate_expression(
        spark, minutes, "timestamp", [at(59.999), at(60), None]
    ) == [0, 1, None]


def test_parse_utc_requires_exact_format(spark):
    texts = [
        "2025-04-30 12:00:01.500",
        "2025-04-30 12:00:01",
        "2025-04-30T12:00:01.500",
    ]
    texts += [
        "2025-02-30 12:00:01.500",
        "2025-04-30 24:00:00.000",
        "2025-04-30 12:00:01.500\n",
    ]
    assert evaluate_expression(spark, parse_utc("x"), "string", texts) == [
        at(1.5),
        *[None] * 5,
    ]


def test_get_run_time_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        get_run_time(datetime(2025, 5, 1))


def test_ratio_rounds_half_away_from_zero_and_is_null_on_overflow(spark):
    ratio = rounded_ratio("x", lit(200), "decimal(5,2)")
    assert evaluate_expression(spark, ratio, "bigint", [201, -201, 200_000]) == [
        Decimal("1.01"),
        Decimal("-1.01"),
        None,
    ]
    assert evaluate_expression(
        spark, rounded_ratio(lit(1), "x", "decimal(5,2)"), "int", [0]
    ) == [None]


def test_cents_round_trip(spark):
    amounts = [Decimal("99999999.99"), Decimal("-0.01"), None]
    assert (
        evaluate_expression(spark, from_cents(to_cents("x")), "decimal(10,2)", amounts)
        == amounts
    )


def test_non_finite_values_become_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate_expression(spark, finite_or_null("x"), "double", values) == [
        1.5,
        *[None] * 4,
    ]


def test_format_double_uses_shortest_representation(spark):
    texts = [
        "80.0",
        "-999.0",
        "0.001",
        "9.0E-4",
        "9999999.0",
        "1.0E7",
        "2.0E23",
        "1.25E100",
    ]
    values = [*map(float, texts), None]
    assert evaluate_expression(spark, format_double("x"), "double", values) == [
        *texts,
        None,
    ]


def test_distance_across_date_line_and_to_antipode(spark):
    distance = great_circle_km(lit(0), lit(179.5), lit(0), "x")
    assert evaluate_expression(spark, distance, "double", [-179.5, -0.5, None]) == [
        pytest.approx(6371 * math.pi / 180),
        pytest.approx(6371 * math.pi),
        None,
    ]


def test_first_matching_rule_takes_precedence(spark):
    label = first_match({"large": col("x") > 9, "positive": col("x") > 0})
    values = [10, 1, 0, None]
    assert evaluate_expression(spark, label, "int", values) == [
        "large",
        "positive",
        None,
        None,
    ]
    negated_if_large = lookup_by_label(label, {"large": -col("x")})
    assert evaluate_expression(spark, negated_if_large, "int", values[:2]) == [
        -10,
        None,
    ]
