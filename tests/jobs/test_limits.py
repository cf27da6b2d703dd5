"""Boundary tests for business rule thresholds, with hand-computed expected results."""

from datetime import timedelta
from decimal import Decimal

import pytest

from tests.support.rows import at, make_df, collect_tuples
from tidewheel import schemas
from tidewheel.jobs.customers import activity
from tidewheel.jobs.fraud.alerts import FraudRules, detect_fraud, find_duplicates
from tidewheel.jobs.inventory.replenishment import build_stock_dashboard
from tidewheel.jobs.inventory.stock import hourly_totals, to_movement_totals
from tidewheel.jobs.orders.warehouse import enrich_orders
from tidewheel.jobs.sensors.alerts import find_violations
from tidewheel.jobs.sensors.cleaning import resample
from tidewheel.jobs.services import anomalies
from tidewheel.jobs.web.sessions import abandoned_carts_view, cart_events
from tidewheel.operators.joins import union_by_name
from tidewheel.replay import CAPTURED_AT


def make_transactions(spark, *times_and_amounts):
    rows = [
        {"log_offset": n, "transaction_id": f"t{n}", "user_id": "u", "merchant_id": "m"}
        | {"transaction_time": at(second), "amount": Decimal(amount)}
        for n, (second, amount) in enumerate(times_and_amounts)
    ]
    return make_df(spark, schemas.TRANSACTIONS, rows)


def get_fraud_verdicts(spark, transactions_df, rules=FraudRules()):
    alerts_df = detect_fraud(
        transactions_df, make_df(spark, schemas.CUSTOMERS, []), rules
    )
    return collect_tuples(alerts_df, "fraud_reason", "risk_level")


@pytest.mark.parametrize(
    ("count", "level"), [(10, None), (11, "HIGH"), (21, "CRITICAL")]
)
def test_velocity_thresholds(spark, count, level):
    burst_df = make_transactions(spark, *((n + 1, n + 1) for n in range(count)))
    assert get_fraud_verdicts(spark, burst_df) == (
        [("HIGH_VELOCITY", level)] * count if level else []
    )


def test_boundary_transaction_alerts_twice_only_if_previous_window_is_nonempty(spark):
    large_txn = (300, "10000.01")
    alert = ("HIGH_AMOUNT", "HIGH")
    assert get_fraud_verdicts(spark, make_transactions(spark, large_txn)) == [alert]
    assert get_fraud_verdicts(spark, make_transactions(spark, large_txn, (240, 1))) == [
        alert,
        alert,
    ]
    assert (
        get_fraud_verdicts(
            spark, make_transactions(spark, large_txn), FraudRules(high_amount=20_000)
        )
        == []
    )


@pytest.mark.parametrize(("apart", "counts"), [(120, [(2,), (2,)]), (120.001, [])])
def test_duplicate_window_boundary(spark, apart, counts):
    assert (
        collect_tuples(
            find_duplicates(make_transactions(spark, (0, 5), (apart, 5))),
            "duplicate_count",
        )
        == counts
    )


def test_reports_first_order_issue_and_does_not_flag_null_quantity(spark):
    orders = [
        (1, "a", "unknown", "p", 0, Decimal(1)),
        (2, "b", "c", "p", None, Decimal(1)),
    ]
    enriched_df = enrich_orders(
        make_df(spark, schemas.RAW_ORDERS, orders),
        make_df(spark, schemas.CUSTOMERS, [("c",)]),
        make_df(spark, schemas.PRODUCTS, [("p",)]),
    )
    assert collect_tuples(enriched_df, "issue_type", "total_amount") == [
        ("INVALID_QUANTITY", 0),
        (None, None),
    ]


def test_metrics_for_customer_with_only_an_open_ticket(spark):
    ticket = b'{"customer_id":"c","status":"OPEN","created_timestamp":"2025-01-01 00:00:00.000"}'
    channel_dfs = activity.build_channel_measures(
        make_df(spark, schemas.CLICKSTREAM, []),
        make_df(spark, schemas.TRANSACTIONS, []),
        make_df(
            spark, schemas.TOPIC_RECORDS, [(1, "support-tickets", None, ticket, at(0))]
        ),
    )
    daily_df = activity.aggregate_daily_activity(
        activity.merge_touchpoints(union_by_name(*channel_dfs))
    )
    metric_columns = [
        "customer_health_score",
        "engagement_score",
        "days_since_last_purchase",
        "churn_risk_flag",
    ]
    assert collect_tuples(
        activity.build_customer_records(daily_df, CAPTURED_AT), *metric_columns
    ) == [(27, 0, 9999, False)]


def test_steady_traffic_is_flagged_as_drop_only_with_overlapping_baseline(spark):
    steady_requests = [
        (None, "s", "/", 80, 200, None, at(60 * minute)) for minute in range(60)
    ]
    minute_totals_df = anomalies.minute_totals(
        anomalies.request_totals(make_df(spark, schemas.APP_METRICS, steady_requests))
    )
    expected_flags = {
        anomalies.compare_with_overlapping: True,
        anomalies.compare_with_trailing: False,
    }
    for compare, is_drop in expected_flags.items():
        scored_df = compare(minute_totals_df).filter("baseline_requests = 30")
        assert set(collect_tuples(scored_df, "z_score", "is_traffic_drop_anomaly")) == {
            (None, is_drop)
        }


def test_stock_status_thresholds(spark):
    expected = {
        -1: "LOW_STOCK",
        0: "OUT_OF_STOCK",
        10: "NORMAL",
        30: "NORMAL",
        31: "OVERSTOCK",
    }
    movements = [
        (n, None, f"WH-{n}", "p", "RESTOCK", stock, at(0))
        for n, stock in enumerate(expected)
    ]
    hourly_df = hourly_totals(
        to_movement_totals(make_df(spark, schemas.INVENTORY_TRANSACTIONS, movements))
    )
    products_df = make_df(
        spark, schemas.PRODUCTS, [{"product_id": "p", "min_stock_level": 10}]
    )
    dashboard_df = build_stock_dashboard(hourly_df, products_df)
    assert (
        dict(collect_tuples(dashboard_df, "current_stock", "stock_status")) == expected
    )


def test_abandoned_carts_alert_from_11_to_60_idle_minutes_unless_purchased(spark):
    events = [
        (f"s{idle_minutes}", "ADD_TO_CART", idle_minutes)
        for idle_minutes in (10.99, 11, 30, 60.99, 61)
    ]
    clicks = [
        {
            "session_id": session_id,
            "event_type": event_type,
            "event_timestamp": CAPTURED_AT - timedelta(minutes=idle_minutes),
        }
        for session_id, event_type, idle_minutes in [*events, ("s30", "PURCHASE", 500)]
    ]
    carts_df = cart_events(make_df(spark, schemas.CLICKSTREAM, clicks))
    alerts_df = abandoned_carts_view(as_of=CAPTURED_AT).over(carts_df)
    assert collect_tuples(alerts_df, "minutes_abandoned") == [(11,), (60,)]


def test_value_equal_to_threshold_does_not_violate_it(spark):
    violations_df = find_violations(
        make_df(
            spark,
            schemas.SENSOR_READINGS,
            [("d", "T", value) for value in (70.0, 80.0, 80.5)],
        ),
        make_df(spark, schemas.DEVICES, [("d", None, None, "PUMP")]),
        make_df(
            spark, schemas.SENSOR_THRESHOLDS, [("T", "PUMP", 30.0, 70.0, 20.0, 80.0)]
        ),
    )
    assert dict(collect_tuples(violations_df, "sensor_value", "severity")) == {
        80: "WARNING",
        80.5: "CRITICAL",
    }


def test_resample_interpolates_across_long_gap(spark):
    endpoints = [
        ("d", "T", float(step), None, None, None, at(30 * step)) for step in (0, 25_000)
    ]
    resampled_df = resample(make_df(spark, schemas.SENSOR_READINGS, endpoints))
    values = [
        value for _, value in collect_tuples(resampled_df, "grid_time", "sensor_value")
    ]
    assert values == pytest.approx(range(25_001))
