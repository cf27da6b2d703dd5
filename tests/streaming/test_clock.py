"""Test results that change as processing time advances, without new input."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from decimal import Decimal

from tests.support.events import clicks, payment
from tests.support.feeds import JobHarness, Recorder
from tests.support.rows import at, collect_tuples
from tidewheel.functions.time import DAY, HOUR, MINUTE, SECOND
from tidewheel.jobs.customers.activity import run_customer_360
from tidewheel.jobs.customers.churn import run_churn_risk_changes
from tidewheel.jobs.orders.fulfilment import run_order_fulfilment_status
from tidewheel.jobs.web.carts import run_cart_idle_timeouts
from tidewheel.jobs.web.sessions import run_cart_abandonment_alerts
from tidewheel.streaming.job import JobConfig


def start_feed(spark, job, work_dir, **rows_by_table):
    """Run the job once as of noon and return its harness and output. Omitted inputs are empty."""
    harness = JobHarness(spark, job, work_dir, as_of=at(0), compact_every=1)
    for table in harness.streams:
        harness.deliver(table, rows_by_table.get(table, []))
    return harness, harness.run()


def run_at(harness, as_of):
    harness.job = replace(harness.job, as_of=as_of)
    return harness.run()


def test_inactive_customer_is_flagged_after_ninety_days(spark, tmp_path):
    payments = [payment(1, "silent", -86_400, 5), payment(2, "recent", 0, 5)]
    harness, _ = start_feed(spark, run_customer_360, tmp_path, transactions=payments)
    assert run_at(harness, at(0) + HOUR).batch(1).isEmpty()
    columns = "days_since_last_purchase", "churn_risk_flag"
    assert collect_tuples(run_at(harness, at(0) + 90 * DAY).read(), *columns) == [
        (90, False),
        (91, True),
    ]


def test_churn_risk_is_set_by_inactivity_cleared_by_views_and_retracted_by_late_purchase(
    spark, tmp_path
):
    midnight = at(12 * 3600)
    payments = [payment(1, "u", 0, 5)]
    views = clicks("CLICK", *[100 * 86_400] * 5)
    harness, changes = start_feed(
        spark,
        run_churn_risk_changes,
        tmp_path,
        transactions=payments,
        clickstream=views,
    )
    assert changes.read().isEmpty()
    assert collect_tuples(run_at(harness, midnight + 130 * DAY).read()) == [
        ("u", midnight + 91 * DAY, True, 91, 0),
        ("u", midnight + 100 * DAY, False, 100, 5),
        ("u", midnight + 130 * DAY, True, 130, 0),
    ]
    harness.deliver("transactions", [payment(2, "u", 60 * 86_400, 5)])
    assert harness.run().read().isEmpty()


def test_order_becomes_overdue_even_if_previous_batch_is_replayed(spark, tmp_path):
    order = (1, "o", "c", "p", 2, Decimal(3), "CREATED", at(0))
    harness, _ = start_feed(
        spark, run_order_fulfilment_status, tmp_path, raw_orders=[order]
    )
    assert collect_tuples(run_at(harness, at(3600)).read(), "shipping_status") == [
        ("PENDING",)
    ]
    harness.lose_last_commit()
    assert collect_tuples(run_at(harness, at(3601)).read(), "shipping_status") == [
        ("OVERDUE",)
    ]


def test_idle_gaps_raise_alerts_that_late_events_retract(spark, tmp_path):
    events = [*clicks("ADD_TO_CART", -4000), *clicks("CLICK", -3340, -2000, -60)]
    harness, alerts = start_feed(
        spark, run_cart_idle_timeouts, tmp_path, clickstream=events
    )
    assert collect_tuples(alerts.read(), "idle_since") == [(at(-3340),), (at(-2000),)]
    assert collect_tuples(run_at(harness, at(600)).batch(1), "alert_timestamp") == [
        (at(600),)
    ]
    alerts = harness.send([*clicks("CLICK", -2900, -2500), *clicks("PURCHASE", 601)])
    assert collect_tuples(alerts.read(), "idle_since") == [(at(-2000),), (at(-60),)]


def test_running_job_emits_cart_alert_without_new_events(spark, tmp_path, monkeypatch):
    def wait_until(condition):
        deadline = time.monotonic() + 90
        while not condition():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    mirror, clock = Recorder(), [at(0)]
    monkeypatch.setattr(JobConfig, "now", lambda _: clock[0])
    harness = JobHarness(
        spark,
        run_cart_abandonment_alerts,
        tmp_path,
        as_of=None,
        trigger=SECOND,
        mirrors=[mirror],
    )
    harness.deliver("clickstream", clicks("ADD_TO_CART", 0))
    with ThreadPoolExecutor(1) as pool:
        pool.submit(harness.run)
        try:
            wait_until(lambda: 1 in mirror.batches)
            assert mirror.batches[0] == mirror.batches[1] == []
            clock[0] += 11 * MINUTE
            wait_until(lambda: any(mirror.batches.copy().values()))
        finally:
            for query in spark.streams.active:
                query.stop()
    assert [row["minutes_abandoned"] for row in mirror.rows()] == [11]
