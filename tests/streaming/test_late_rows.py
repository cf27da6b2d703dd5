"""Check that, with the lateness limit enabled, late rows update every result not yet finalized."""

from decimal import Decimal

import pytest

from tests.support.events import clicks, payment, profile
from tests.support.feeds import JobHarness, Recorder
from tests.support.rows import at, collect_tuples
from tidewheel.functions.time import HOUR
from tidewheel.jobs.fraud.features import (
    run_transaction_rolling_features,
    run_user_spend_expiring_state,
)
from tidewheel.jobs.fraud.patterns import (
    run_card_testing_sequences,
    run_new_device_transactions,
)
from tidewheel.jobs.sales.dashboard import (
    run_revenue_by_region,
    run_sales_dashboard_metrics,
)
from tidewheel.jobs.web.engagement import run_play_events_per_session
from tidewheel.jobs.web.regions import run_views_by_region
from tidewheel.sinks.tables import open_table


def sales(*seconds):
    return [
        {"transaction_time": at(second), "amount": Decimal(1)} for second in seconds
    ]


def test_both_sales_jobs_count_late_sales_until_window_closes(spark, tmp_path):
    outputs = []
    for job in (run_revenue_by_region, run_sales_dashboard_metrics):
        harness = JobHarness(spark, job, tmp_path / job.__name__, compact_every=2)
        for seconds in ([30], [20, 70], [71], [10, 900]):
            output = harness.send(sales(*seconds))
        outputs.append(output.read())
    revenue_df, metrics_df = outputs
    region_metrics_df = metrics_df.filter("metric_name = 'revenue_by_region'")
    minute_counts = [(at(0), 2), (at(60), 2)]
    assert collect_tuples(revenue_df, "window_start", "transaction_count") == [
        *minute_counts,
        (at(900), 1),
    ]
    assert (
        collect_tuples(region_metrics_df, "window_start", "metric_count")
        == minute_counts
    )
    sliding_counts = collect_tuples(
        metrics_df.subtract(region_metrics_df), "window_end", "metric_count"
    )
    assert sliding_counts[:2] == [(at(60), 2), (at(120), 5)]


@pytest.mark.parametrize("compact_every", [1, 20])
def test_late_play_event_merges_only_into_open_sessions(spark, tmp_path, compact_every):
    mirror = Recorder()
    settings = {"compact_every": compact_every, "mirrors": [mirror]}
    harness = JobHarness(spark, run_play_events_per_session, tmp_path, **settings)
    harness.send(clicks("PLAY", 0, 3000))
    harness.send(clicks("PLAY", 10, 1800, 1801, 2500, 9000))
    sessions = [(row["session_start"], row["play_count"]) for row in mirror.rows()]
    assert sessions == [(at(0), 1), (at(1801), 3)]


def test_late_payment_updates_running_state(spark, tmp_path):
    harness = JobHarness(
        spark, run_user_spend_expiring_state, tmp_path, compact_every=1
    )
    harness.send([payment(1, "u", 0, 1), payment(2, "u", 600, 2)], expiry=HOUR)
    states = harness.send(
        [payment(3, "u", 300, 4), payment(4, "u", -4000, 8)], expiry=HOUR
    )
    assert collect_tuples(states.read(), "log_offset", "state_total") == [
        (1, 1),
        (2, 7),
        (3, 5),
    ]


def test_late_payment_gets_features_and_updates_subsequent_features(spark, tmp_path):
    harness = JobHarness(
        spark, run_transaction_rolling_features, tmp_path, compact_every=1
    )
    harness.send([payment(1, "u", 0, 1), payment(2, "u", 600, 2)])
    features = harness.send([payment(3, "u", 300, 4)])
    assert collect_tuples(features.read(), "log_offset", "sum_1h") == [
        (1, 0),
        (2, 5),
        (3, 1),
    ]


def test_late_payment_completes_card_testing_sequence(spark, tmp_path):
    harness = JobHarness(spark, run_card_testing_sequences, tmp_path, compact_every=1)
    harness.send(
        [payment(1, "u", 0, 1), payment(2, "u", 10, 1), payment(3, "other", 300, 9)]
    )
    assert collect_tuples(
        harness.send([payment(4, "u", 20, 900)]).read(), "last_offset"
    ) == [(4,)]


def test_late_payment_from_new_device_is_reported(spark, tmp_path):
    def make_device_payment(offset, second, device_id):
        return payment(offset, "u", second, 1) | {"device_id": device_id}

    harness = JobHarness(spark, run_new_device_transactions, tmp_path, compact_every=1)
    harness.send([make_device_payment(1, 0, "old"), make_device_payment(2, 600, "old")])
    output = harness.send([make_device_payment(3, 300, "new")])
    assert collect_tuples(output.read(), "device_id", "transaction_time") == [
        ("new", at(300))
    ]


def test_idle_changelog_does_not_block_state_eviction(spark, tmp_path):
    harness = JobHarness(spark, run_views_by_region, tmp_path, compact_every=1)
    harness.deliver("profile_changes", [profile(1, "u", "north")])
    harness.deliver("clickstream", clicks("PAGE_VIEW", *range(0, 360_000, 3600)))
    assert harness.run().read().count() == 500
    state_df = open_table(spark, f"{harness.job.checkpoint}/input").read()
    assert collect_tuples(state_df, "event_timestamp") == [
        (at(0),),
        (at(352_800),),
        (at(356_400),),
    ]

    harness.deliver("profile_changes", [profile(2, "u", "south")])
    region_counts_df = harness.run().read().groupBy("region").count()
    assert collect_tuples(region_counts_df) == [("north", 490), ("south", 10)]
