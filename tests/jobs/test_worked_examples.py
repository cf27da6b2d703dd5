"""Hand-computed results for boundaries, ties and nulls, with input split across three files."""

import math
from decimal import Decimal

import pytest

from tests.support.avro import ReferenceAvroCodec
from tests.support.datasets import deliver
from tests.support.feeds import JobHarness
from tests.support.rows import make_arrow_table, at, collect_tuples
from tidewheel import schemas
from tidewheel.jobs import get_replays
from tidewheel.jobs.orders.topics import ORDER_FIELDS
from tidewheel.replay import CAPTURED_AT

REPLAYS = get_replays()
STUCK_VALUES = [round(30.73 + 0.37 * i, 2) for i in range(200)]


@pytest.fixture
def replay(spark, tmp_path):
    def run_replay(job_name, **tables):
        for table_name, rows in tables.items():
            for part in range(3):
                part_table = make_arrow_table(
                    schemas.SCHEMAS_BY_TABLE[table_name], rows[part::3]
                )
                deliver(tmp_path / job_name / f"{table_name}.parquet", part_table)
        return REPLAYS[job_name](spark, str(tmp_path / job_name))

    return run_replay


def make_reading(device_id, value, second, sensor_type="TEMPERATURE", location=None):
    return (device_id, sensor_type, value, None, location, None, at(second))


def make_click(offset, session_id, second, page_url=None, **extra_fields):
    fields = {
        "session_id": session_id,
        "page_url": page_url,
        "event_timestamp": at(second),
    }
    return {"log_offset": offset, **fields, **extra_fields}


def run_in_two_batches(spark, job, work_dir, extra_rows=()):
    harness = JobHarness(spark, job, work_dir)
    stuck_readings = [
        make_reading(f"d{i}", value, 17.123) for i, value in enumerate(STUCK_VALUES)
    ]
    for copies in (3, 2):
        for _ in range(3):
            harness.deliver("sensor_readings", stuck_readings * copies)
        output = harness.send(list(extra_rows) if copies == 2 else [], lateness=None)
    return output.read()


def test_equipment_health_dashboard(replay):
    asset_by_device = {
        "a": "calm",
        "b": "warned",
        "c": "failing",
        "d": "failing",
        "e": None,
    }
    readings = [
        ("a", 99.0, 0),
        ("a", 20.0, 60),
        ("b", 30.0, 0),
        ("c", 30.5, 0),
        ("d", -1.0, 0),
    ]
    result_df = replay(
        "equipment_health_dashboard",
        sensor_readings=[
            make_reading(*row) for row in [*readings, ("e", 99.0, 0), ("x", 99.0, 0)]
        ],
        devices=[
            (device, "probe", asset, "PUMP")
            for device, asset in asset_by_device.items()
        ],
        sensor_thresholds=[("TEMPERATURE", "PUMP", 10.0, 20.0, 0.0, 30.0)],
    )
    columns = "asset_id", "health_score", "status", "avg_temperature", "avg_vibration"
    assert collect_tuples(result_df, *columns) == [
        ("calm", 100, "HEALTHY", 20.0, None),
        ("failing", 40, "WARNING", 14.75, None),
        ("warned", 90, "HEALTHY", 30.0, None),
    ]


def test_funnel_analytics(replay):
    events = [
        make_click(1, "a", 3000, page_type="PRODUCT"),
        make_click(2, "a", 4800, event_type="ADD_TO_CART"),
        make_click(3, "b", 0, page_type="PRODUCT"),
        make_click(4, "b", 1800.001, event_type="PURCHASE"),
        make_click(5, "c", 3599.999),
        make_click(6, None, 3600),
    ]
    result_df = replay("funnel_analytics", clickstream=events)
    expected_rates = {
        "cart_to_checkout_rate": Decimal(0),
        "checkout_to_purchase_rate": None,
        "home_to_product_rate": Decimal("0.6667"),
        "overall_conversion_rate": Decimal("0.3333"),
        "product_to_cart_rate": Decimal("0.5"),
    }
    assert collect_tuples(result_df, "window_start", "metric_name", "metric_value") == [
        *((at(0), name, rate) for name, rate in expected_rates.items()),
        *((at(3600), name, None) for name in expected_rates),
    ]


def test_store_performance(replay):
    sales = [
        ("b", 10, 0),
        ("a", 4, 1),
        ("a", 6, 299.999),
        ("a", None, 2),
        (None, 10, 3),
    ]
    sales += [("c", None, 4), ("d", -5, 5), ("d", 1, 300)]
    rows = [
        {
            "merchant_id": store,
            "amount": amount and Decimal(amount),
            "transaction_time": at(second),
        }
        for store, amount, second in sales
    ]
    result_df = replay("store_performance", transactions=rows)
    assert collect_tuples(
        result_df, "window_start", "revenue_rank", "store_id", "sales_count", "avg_sale"
    ) == [
        (at(0), 1, "a", 3, 5.0),
        (at(0), 2, "b", 1, 10.0),
        (at(0), 3, None, 1, 10.0),
        (at(0), 4, "d", 1, -5.0),
        (at(0), 5, "c", 1, None),
        (at(300), 1, "d", 1, 1.0),
    ]


def test_exit_page_analysis(replay):
    events = [
        *(
            make_click(1, "a", 0, "/in"),
            make_click(3, "a", 10.9, "/out"),
            make_click(2, "a", 10.9, "/tie"),
        ),
        *(make_click(4, "b", 1799.999, "/out"), make_click(5, None, 0, "/anonymous")),
        *(make_click(7, "c", -86_400, "/in"), make_click(6, "c", 1800, None)),
    ]
    assert collect_tuples(replay("exit_page_analysis", clickstream=events)) == [
        ("/out", None, 2, 5.0, at(0)),
        (None, None, 1, 88_200.0, at(1800)),
    ]


def test_views_by_region(replay):
    versions = [
        (2, 10, "north"),
        (1, 10, "tied"),
        (3, 20, None),
        (5, 30, "south"),
        (4, 40, "gone"),
    ]
    changes = [
        {
            "log_offset": offset,
            "customer_id": "u",
            "changed_at": at(second),
            "region": region,
        }
        | {"is_deleted": region == "gone"}
        for offset, second, region in versions
    ]
    views = [("u", second) for second in (9.999, 10, 10, 19.999, 20, 30, 40)] + [
        (None, 15)
    ]
    events = [
        make_click(0, "s", second, user_id=user, event_type="PAGE_VIEW")
        for user, second in views
    ]
    result_df = replay("views_by_region", clickstream=events, profile_changes=changes)
    assert collect_tuples(result_df) == [
        (region, at(start), at(start + 300), count)
        for region, count in (("north", 3), ("south", 1))
        for start in range(-240, 1, 60)
    ]


def test_top_news_per_industry(replay):
    views = [("/z", 0), ("/z", 3599.999), ("/é", 1), ("/b", 2), (None, 3), ("/b", 3600)]
    events = [
        make_click(0, "s", second, page, flags="VIDEO|ARTICLE")
        for page, second in views
    ]
    events += [make_click(0, "s", 0, "/lower", flags="article")]
    events += [
        make_click(0, "s", 0, f"/{n:03}", flags="ARTICLE", industry="tech")
        for n in range(101)
    ]
    assert collect_tuples(
        replay("top_news_per_industry", clickstream=events).drop("window_end")
    ) == [
        ("tech", at(0), "\n".join(f"/{n:03}" for n in range(100))),
        (None, at(0), "/z\n/b\n/é"),
        (None, at(3600), "/b"),
    ]


def test_shipment_topic_upsert(replay):
    # The malformed records are synthetic.
    messages = [
        (b"a", b'{"carrier": "x"}'),
        (b"a", b""),
        (b"b", b"{}"),
        (b"b", None),
        (b"\xff", b"{}"),
    ]
    messages += [(b"a ", None), (b"a ", b'{"carrier": 7, "order_id": "other"}')]
    rows = [
        (offset, "shipments", *message, at(-offset))
        for offset, message in enumerate(messages)
    ]
    assert collect_tuples(
        replay("shipment_topic_upsert", topic_records=rows).drop("record_time")
    ) == [
        (0, "a", "CURRENT", "x"),
        (1, "a", "REJECTED", None),
        (3, "b", "DELETED", None),
        (4, None, "REJECTED", None),
        (6, "a ", "CURRENT", None),
    ]


def test_order_fulfilment_status(replay):
    overdue_cutoff = (CAPTURED_AT - at(3600)).total_seconds()
    order_events = [
        ("prompt", "CREATED", 0),
        ("prompt", "SHIPPED", 3600),
        ("slow", "CREATED", 0),
    ]
    order_events += [
        ("void", "CREATED", 0),
        ("void", "FAILED", 0),
        ("never made", "SHIPPED", 0),
    ]
    order_events += [
        ("due", "CREATED", overdue_cutoff - 0.001),
        ("waiting", "CREATED", overdue_cutoff),
    ]
    payments = [(2, "t", 9), (1, "t", 1), (3, None, 2), (4, None, 2)]
    result_df = replay(
        "order_fulfilment_status",
        raw_orders=[
            (offset, order_id, "c", "p", 2, None, status, at(second))
            for offset, (order_id, status, second) in enumerate(order_events)
        ],
        transactions=[
            {
                "log_offset": offset,
                "transaction_id": txn_id,
                "amount": Decimal(amount),
                "order_id": "slow",
            }
            for offset, txn_id, amount in payments
        ],
        topic_records=[(0, "shipments", None, b'{"order_id": "slow"}', at(3600.001))],
    )
    assert collect_tuples(result_df, "order_id", "paid_amount", "shipping_status") == [
        ("due", 0, "OVERDUE"),
        ("prompt", 0, "ON_TIME"),
        ("slow", 5, "LATE"),
        ("void", 0, "VOID"),
        ("waiting", 0, "PENDING"),
    ]


def test_order_avro_topic(replay):
    orders = [
        (0, " É海 ", "C007", -(2**31), Decimal("-99999999.99"), ""),
        (1, "", "C" + "9" * 18, 2**31 - 1, Decimal("0.07"), "created"),
        (2, None, "C" + "9" * 19, 0, Decimal(0), None),
        (3, "o", "C1\n", None, None, "SHIPPED"),
    ]
    rows = [(*order[:3], "p", *order[3:], at(order[0])) for order in orders]
    codec = ReferenceAvroCodec({6: ORDER_FIELDS})
    expected = []
    customer_numbers = 7, 10**18 - 1, None, None
    for (offset, order_id, _, quantity, price, status), customer_number in zip(
        orders, customer_numbers
    ):
        values = (
            order_id,
            customer_number,
            quantity,
            price if price is None else float(price),
            status,
        )
        frame = codec.write(
            6, **{field.name: value for field, value in zip(ORDER_FIELDS, values)}
        )
        expected.append((offset, at(offset), frame.hex().upper(), *values))
    assert collect_tuples(replay("order_avro_topic", raw_orders=rows)) == expected
