"""Streaming job behaviour as seen by consumers: late data, retractions, bounded state, restarts."""

import threading
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.support.events import clicks, payment, profile
from tests.support.feeds import JobHarness, Recorder
from tests.support.rows import at, collect_tuples
from tidewheel.functions.time import HOUR, MINUTE
from tidewheel.jobs.customers.profiles import (
    run_customers_per_region,
    run_profile_snapshot,
)
from tidewheel.jobs.fraud.features import run_user_spend_expiring_state
from tidewheel.jobs.orders.validation import run_order_validations_running
from tidewheel.jobs.web.engagement import run_play_events_per_session
from tidewheel.jobs.web.lateness import read_open_page_counts, run_page_counts
from tidewheel.jobs.web.sessions import IdleRange, run_cart_abandonment_alerts
from tidewheel.sinks import DELETED
from tidewheel.sinks.tables import open_table


def test_late_event_merges_sessions_without_watermark(spark, tmp_path):
    harness = JobHarness(spark, run_play_events_per_session, tmp_path)
    harness.send(clicks("PLAY", 0, 3600, 5400.001), lateness=None)
    sessions = harness.send(clicks("PLAY", 1800), lateness=None)
    assert collect_tuples(sessions.read(), "session_start", "play_count") == [
        (at(0), 3),
        (at(5400.001), 1),
    ]
    assert collect_tuples(sessions.batch(1), "session_start", DELETED) == [
        (at(0), False),
        (at(3600), True),
    ]


def test_watermark_appends_closed_sessions_and_drops_late_events(spark, tmp_path):
    harness = JobHarness(spark, run_play_events_per_session, tmp_path)
    assert harness.send(clicks("PLAY", 0, 100)).read().isEmpty()
    sessions = harness.send(clicks("PLAY", -1705.001, 94.999, 95, 9000))
    assert collect_tuples(sessions.read(), "session_end", "play_count") == [
        (at(1900), 4)
    ]


def test_closed_windows_are_appended_once_and_evicted_from_state(spark, tmp_path):
    harness = JobHarness(spark, run_page_counts, tmp_path)
    for seconds in ([10, 100], [20, 70]):
        closed_windows = harness.send(clicks("PAGE_VIEW", *seconds))
        harness.lose_last_commit()
    harness.run()
    assert collect_tuples(closed_windows.read(), "window_start", "event_count") == [
        (at(0), 1)
    ]
    assert collect_tuples(
        read_open_page_counts(spark, harness.job), "window_start", "event_count"
    ) == [(at(60), 2)]


def test_spend_state_is_compacted_per_user_and_evicted_on_expiry(spark, tmp_path):
    harness = JobHarness(
        spark, run_user_spend_expiring_state, tmp_path, compact_every=1
    )
    history = [
        payment(1, "idle", 0, 9),
        payment(2, "busy", 0, 1),
        payment(3, "busy", 3000, 2),
    ]
    harness.send([*history, payment(4, "clock", 4000, 0)], expiry=HOUR)
    state_df = open_table(spark, f"{harness.job.checkpoint}/input").read()
    assert collect_tuples(state_df, "user_id", "state_count") == [
        ("busy", 2),
        ("clock", 1),
    ]

    output = harness.send(
        [payment(5, "idle", 5000, 5), payment(6, "busy", 6600, 4)], expiry=HOUR
    )
    assert collect_tuples(
        output.batch(1), "user_id", "state_count", "state_total", "state_since"
    ) == [
        ("busy", 3, 7, at(0)),
        ("idle", 1, 5, at(5000)),
    ]


def test_late_order_reroutes_subsequent_order_to_other_branch(spark, tmp_path):
    harness = JobHarness(spark, run_order_validations_running, tmp_path)
    for offset, second, price in ((1, 60, 500), (2, 0, 1500)):
        order = (
            offset,
            f"o{offset}",
            "c",
            "p",
            1,
            Decimal(price),
            "CREATED",
            at(second),
        )
        branches = harness.send([order], lateness=None).tables
    assert collect_tuples(
        branches["below"].read(), "order_id", "validation_result"
    ) == [("o2", "PASS")]
    assert collect_tuples(
        branches["above"].read(), "order_id", "validation_result"
    ) == [("o1", "FAIL")]


def test_empty_group_is_retracted(spark, tmp_path):
    harness = JobHarness(spark, run_customers_per_region, tmp_path)
    harness.send(
        [profile(1, "a", "north"), profile(2, "b", "north"), profile(3, "c", "west")]
    )
    counts = harness.send([profile(4, "a", "south"), profile(5, "b", None)])
    assert collect_tuples(counts.batch(1), "region", DELETED) == [
        ("north", True),
        ("south", False),
    ]


def test_profile_changelog_is_compacted_to_one_record_per_customer(spark, tmp_path):
    harness = JobHarness(spark, run_profile_snapshot, tmp_path)
    harness.send([profile(1, "a", "north"), profile(2, "b", "north")])
    harness.send([profile(3, "a", "south"), profile(4, "b", None)])
    compacted_df = spark.read.parquet(f"{harness.job.output}/_compacted/batch_id=1")
    assert collect_tuples(compacted_df.selectExpr("string(key)", "value IS NULL")) == [
        ('{"customer_id":"a"}', False),
        ('{"customer_id":"b"}', True),
    ]


def test_cart_abandonment_alert_fires_and_expires_without_new_events(spark, tmp_path):
    harness = JobHarness(spark, run_cart_abandonment_alerts, tmp_path, as_of=at(300))
    assert harness.send(clicks("ADD_TO_CART", 0)).read().isEmpty()
    for idle_minutes, expected in ((20, [(20,)]), (61, [])):
        harness.job = replace(harness.job, as_of=at(0) + idle_minutes * MINUTE)
        assert collect_tuples(harness.run().read(), "minutes_abandoned") == expected


def test_idle_sessions_are_evicted_from_state_after_ttl(spark, tmp_path):
    harness = JobHarness(
        spark, run_cart_abandonment_alerts, tmp_path, as_of=at(9000), compact_every=1
    )
    idle_clicks = [{**click, "session_id": "silent"} for click in clicks("CLICK", 0)]
    harness.send(
        [*idle_clicks, *clicks("CLICK", 0, 8000)], idle=IdleRange(forget_after=2 * HOUR)
    )
    state_df = open_table(spark, f"{harness.job.checkpoint}/input").read()
    assert collect_tuples(state_df, "session_id") == [("s",)]


def test_restart_can_change_allowed_lateness_but_not_disable_it(spark, tmp_path):
    harness = JobHarness(spark, run_play_events_per_session, tmp_path)
    assert harness.send(clicks("PLAY", 0, 2000)).read().count() == 1
    sessions = harness.send(clicks("PLAY", 9000), lateness=HOUR)
    assert collect_tuples(sessions.batch(1), "session_start") == [(at(2000),)]
    with pytest.raises(ValueError, match="on or off"):
        harness.run(lateness=None)


@pytest.mark.parametrize("moved", ["output", "checkpoint"])
def test_rejects_mismatched_output_and_checkpoint(spark, tmp_path, moved):
    harness = JobHarness(spark, run_customers_per_region, tmp_path)
    harness.send([profile(1, "a", "north")])
    harness.job = replace(harness.job, **{moved: str(tmp_path / "elsewhere")})
    with pytest.raises(ValueError, match="was not written with"):
        harness.run()


def test_job_with_trigger_interval_processes_new_input_until_stopped(spark, tmp_path):
    batch_written = threading.Semaphore(0)

    class NotifyingMirror(Recorder):
        def write(self, rows, batch_id):
            super().write(rows, batch_id)
            batch_written.release()

    mirror = NotifyingMirror()
    harness = JobHarness(
        spark,
        run_customers_per_region,
        tmp_path,
        trigger=timedelta(seconds=0.1),
        mirrors=[mirror],
    )
    harness.deliver("profile_changes", [profile(1, "a", "north")])
    job_thread = threading.Thread(target=harness.run)
    job_thread.start()
    try:
        assert batch_written.acquire(timeout=60)
        harness.deliver("profile_changes", [profile(2, "b", "north")])
        assert batch_written.acquire(timeout=60)
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        job_thread.join()
    assert [row["customer_count"] for row in mirror.rows()] == [1, 2]
