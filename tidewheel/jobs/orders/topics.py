"""Publish order events to an Avro topic and materialize the keyed shipments topic as a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract, when

from tidewheel import schemas
from tidewheel.functions.avro import AvroField, encode_frame
from tidewheel.jobs.ingest.topics import run_topic_upsert
from tidewheel.jobs.orders.events import TIME
from tidewheel.jobs.orders.matching import SHIPMENTS_TOPIC
from tidewheel.operators.joins import union_by_name
from tidewheel.replay import Replay
from tidewheel.sinks import DELETED
from tidewheel.sinks.tables import Table
from tidewheel.sources import StreamSource, read_stream
from tidewheel.sources.records import READABLE, decode_avro
from tidewheel.streaming.job import JobConfig
from tidewheel.streaming.publish import append_stream

ORDER_SCHEMA_ID = 6
ORDER_FIELDS = (
    AvroField("order_id", "string", nullable=True),
    AvroField("customer_id", "long", nullable=True),
    AvroField("quantity", "int", nullable=True),
    AvroField("price", "double", nullable=True),
    AvroField("state", "string", nullable=True),
)


def build_order_messages(orders: DataFrame) -> DataFrame:
    """Convert `customer_id` to a number and add the `price` and `state` fields for Avro encoding."""
    numeric_customer_id = regexp_extract(
        "customer_id", r"\AC([0-9]{1,18})\z", 1
    ).try_cast("bigint")
    price = col("unit_price").cast("double")
    state = col("order_status")
    return orders.withColumns(
        {"customer_id": numeric_customer_id, "price": price, "state": state}
    )


def read_order_topic(
    topic: DataFrame,
    fields: Sequence[AvroField] = ORDER_FIELDS,
    schema_id: int = ORDER_SCHEMA_ID,
) -> DataFrame:
    """Decode Avro records into typed columns, using the record timestamp as `event_time`."""
    records = topic.selectExpr(
        "log_offset", "timestamp AS event_time", "value AS record_value"
    )
    return (
        decode_avro(records, None, {schema_id: fields}).filter(READABLE).drop(READABLE)
    )


def run_order_avro_publish(
    spark: SparkSession,
    orders: StreamSource,
    job: JobConfig,
    record_schema: Sequence[AvroField] = ORDER_FIELDS,
    schema_id: int = ORDER_SCHEMA_ID,
) -> Table:
    """Publish order events as Avro in Schema Registry wire format, timestamped with event time."""
    records = build_order_messages(
        read_stream(spark, orders, schemas.RAW_ORDERS)
    ).select(
        "log_offset",
        col("order_id").cast("binary").alias("key"),
        encode_frame(schema_id, record_schema).alias("value"),
        col(TIME).alias("timestamp"),
    )
    return append_stream(records, job)


def order_avro_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip a dataset's order events through Avro, returning the fields and hex payload."""
    with Replay(spark, data_dir) as replay:
        topic = run_order_avro_publish(spark, replay["raw_orders"], replay.job)
    return read_order_topic(topic.read()).select(
        "log_offset",
        "event_time",
        F.hex("record_value").alias("value_hex"),
        *(field.name for field in ORDER_FIELDS),
    )


def shipment_topic_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset's latest shipment record or tombstone per order, plus rejected records."""
    with Replay(spark, data_dir) as replay:
        topic_options = {
            "topic": SHIPMENTS_TOPIC,
            "schema": "carrier string",
            "key_column": "order_id",
        }
        table, quarantine = run_topic_upsert(
            spark, replay["topic_records"], replay.job, **topic_options
        )
    outcome = when(col(DELETED), "DELETED").otherwise("CURRENT")
    return union_by_name(
        table.latest().withColumn("outcome", outcome),
        quarantine.read().withColumn("outcome", lit("REJECTED")),
    ).select("log_offset", "order_id", "outcome", "carrier", "record_time")
