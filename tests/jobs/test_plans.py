"""Check the physical plans of batch transforms for pushdown and redundant scans or shuffles."""

import re

import pytest

from tidewheel.jobs import get_replays
from tidewheel.jobs.fraud.alerts import detect_fraud
from tidewheel.jobs.ingest.tickets import decode_valid_tickets
from tidewheel.replay import load


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_health_history_scans_once_and_shuffles_windows_only_to_aggregate(
    spark, small_dir, plan_of
):
    plan = plan_of(get_replays()["equipment_health"](spark, small_dir))
    assert len(re.findall("ReadSchema: .*sensor_value", plan)) == 1
    plan_after_explode = plan.partition("Generate")[0]
    assert plan_after_explode.count("Exchange") == 1


def test_fraud_detection_pushes_down_filter_and_prunes_columns(
    spark, small_dir, plan_of
):
    input_dfs = (
        load(spark, small_dir, table) for table in ("transactions", "customers")
    )
    plan = plan_of(detect_fraud(*input_dfs))
    assert "GreaterThan(risk_score,80)" in plan
    assert "card_number" not in plan and "email" not in plan


def test_topic_filter_is_pushed_down_and_json_is_parsed_once(spark, small_dir, plan_of):
    tickets_df = decode_valid_tickets(load(spark, small_dir, "topic_records"))
    plan = plan_of(tickets_df.filter("priority = 'HIGH' AND customer_id IS NOT NULL"))
    assert "EqualTo(topic,support-tickets)" in plan
    assert plan.count("from_json") == 1
