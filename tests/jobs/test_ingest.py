"""Tests for data lake ingestion, archiving and quarantine. The malformed records are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.feeds import JobHarness
from tests.support.rows import at, collect_tuples
from tidewheel.jobs.ingest.topics import run_json_topic_ingest, run_topic_archive
from tidewheel.replay import load
from tidewheel.sinks.tables import Table

RECORDS = [
    (1, "counts", b"a", b'{"n": 1}', at(0)),
    (2, "counts", b"\xff", b'{"n": ', at(1)),
    (3, "other", None, None, at(2)),
]


def test_archives_selected_topics_from_start_offset(spark, tmp_path):
    archive = JobHarness(spark, run_topic_archive, tmp_path).send(
        RECORDS, topics=["counts"], start_offset=2
    )
    assert collect_tuples(archive.read().drop("record_date")) == [RECORDS[1]]
    assert list(tmp_path.glob("output/*/*/topic=counts/record_date=2025-04-30"))


def test_malformed_records_are_quarantined_with_raw_bytes(spark, tmp_path):
    tables = JobHarness(spark, run_json_topic_ingest, tmp_path).send(
        RECORDS, topic="counts", schema="n int"
    )
    assert collect_tuples(tables.decoded.read()) == [(1, at(0), 1)]
    assert collect_tuples(tables.quarantine.read()) == [RECORDS[1]]


def test_strict_mode_fails_on_malformed_record_and_writes_nothing(spark, tmp_path):
    harness = JobHarness(spark, run_json_topic_ingest, tmp_path)
    with pytest.raises(
        StreamingQueryException, match="unreadable record at offset 2 of topic counts"
    ):
        harness.send(RECORDS, topic="counts", schema="n int", strict=True)
    assert Table(spark, f"{harness.job.output}/decoded").batch_ids() == []
