"""Connector tests that need no external services: embedded Derby, and Kafka without a broker."""

import uuid

import pytest

from tests.support.avro import ReferenceAvroCodec
from tests.support.datasets import deliver
from tests.support.rows import make_arrow_table, at, make_df, collect_tuples
from tidewheel import cli, schemas
from tidewheel.functions.avro import AvroField
from tidewheel.sinks.kafka import KafkaSink
from tidewheel.sinks.tables import open_table
from tidewheel.sources.files import WRITE_OPTIONS, FileSource
from tidewheel.sources.kafka import KafkaTopic

ENTRY_SCHEMA = "shop string, n bigint, note string, amount decimal(10,2)"
KAFKA_MESSAGE_SCHEMA = """
    key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp
"""


def test_decodes_kafka_messages_to_raw_records_or_typed_rows(spark):
    messages_df = make_df(
        spark,
        KAFKA_MESSAGE_SCHEMA,
        [(b"k", b'{"n": 1}', "t", 1, 0, at(0)), (None, b"?", "t", 0, 1, at(1))],
    )
    assert collect_tuples(
        KafkaTopic("broker", "t").decode(messages_df, schemas.TOPIC_RECORDS)
    ) == [
        (1, "t", b"k", b'{"n": 1}', at(0)),
        (65536, "t", None, b"?", at(1)),
    ]
    timestamped_topic = KafkaTopic("broker", "t", time_column="seen")
    assert collect_tuples(
        timestamped_topic.decode(messages_df, "n int, seen timestamp")
    ) == [(1, at(0))]


def test_changelog_round_trips_through_kafka_sink_and_source(spark):
    schema = "id string, seen timestamp, _deleted boolean"
    rows = [("a", at(0.000001), False), ("b", None, True)]
    encoded_df = KafkaSink("broker", "t", ["id"], raw_key=True).encode(
        make_df(spark, schema, rows)
    )
    sql_timestamp_message = (b"c", b'{"seen": "2025-04-30 12:00:01"}')
    messages_df = make_df(
        spark,
        KAFKA_MESSAGE_SCHEMA,
        [*collect_tuples(encoded_df), sql_timestamp_message],
    )
    topic = KafkaTopic("broker", "t", key_column="id", deleted_column="_deleted")
    assert collect_tuples(topic.decode(messages_df, schema)) == [
        *rows,
        ("c", at(1), False),
    ]


def test_decodes_framed_avro_to_typed_rows(spark):
    avro_schemas = {9: [AvroField("page"), AvroField("extra")]}
    values = [ReferenceAvroCodec(avro_schemas).write(9, page="/a", extra=""), b"{}"]
    messages_df = make_df(
        spark, KAFKA_MESSAGE_SCHEMA, [(None, value) for value in values]
    )
    topic = KafkaTopic("broker", "t", avro_schemas=avro_schemas)
    assert collect_tuples(topic.decode(messages_df, "page string, user string")) == [
        ("/a", None)
    ]


def test_kafka_settings_map_to_source_options():
    topic = KafkaTopic(
        "broker", "a,b", "latest", 10, client_options={"security.protocol": "SSL"}
    )
    assert topic.options() == {
        "kafka.bootstrap.servers": "broker",
        "kafka.security.protocol": "SSL",
        "subscribe": "a,b",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "10",
    }


def test_encodes_rows_as_kafka_records(spark):
    df = make_df(spark, "word string, _deleted boolean", [("a", False), ("b", True)])
    keyed_df = KafkaSink("broker", "t", ["word"], raw_key=True).encode(df)
    assert collect_tuples(keyed_df) == [(b"a", b'{"word":"a"}'), (b"b", None)]
    assert collect_tuples(KafkaSink("broker", "t").encode(keyed_df)) == collect_tuples(
        keyed_df
    )
    assert collect_tuples(KafkaSink("broker", "t").encode(spark.range(1))) == [
        (b'{"id":0}',)
    ]


def test_csv_round_trip_distinguishes_null_from_null_like_strings(spark, tmp_path):
    rows = list(enumerate(["\ufdd0", "", None, "null", "\\N"]))
    df = make_df(spark, "n int, text string", rows)
    df.write.save(f"{tmp_path}/t", "csv", **WRITE_OPTIONS["csv"])
    assert (
        collect_tuples(
            FileSource(f"{tmp_path}/t", "csv").read(spark, "n int, text string")
        )
        == rows
    )


@pytest.mark.parametrize(
    ("options", "key"), [("", b"b"), ("?key_format=json", b'{"customer_id":"b"}')]
)
def test_cli_applies_tombstones_and_quarantines_malformed_records(
    spark, tmp_path, monkeypatch, options, key
):
    # Mock the broker with a file stream of synthetic messages.
    records = [(None, b'{"customer_id": "a"}'), (key, b"{}"), (key, None), (key, b"{")]
    messages = [
        (*record, "profiles", 0, offset, at(0)) for offset, record in enumerate(records)
    ]
    topic_dir = deliver(
        tmp_path / "topic", make_arrow_table(KAFKA_MESSAGE_SCHEMA, messages)
    )
    read_mock_topic = spark.readStream.schema(KAFKA_MESSAGE_SCHEMA).parquet
    monkeypatch.setattr(KafkaTopic, "messages", lambda *_: read_mock_topic(topic_dir))
    path_args = f"--output {tmp_path}/out --checkpoint {tmp_path}/restart"
    cli.main(
        f"run profile_snapshot --changes kafka://broker/profiles{options} {path_args}".split()
    )
    profiles_df = open_table(spark, f"{tmp_path}/out").read()
    assert collect_tuples(profiles_df, "customer_id", "changed_at") == [("a", at(0))]
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/_quarantine/changes")
    assert collect_tuples(quarantined_df, "record_key", "record_value") == [(key, b"{")]
