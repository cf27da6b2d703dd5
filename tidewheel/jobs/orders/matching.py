"""Interval joins of order events with payments and shipments."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidewheel import schemas
from tidewheel.functions.time import HOUR, MINUTE
from tidewheel.jobs.orders.events import LATENESS, TIME, order_value
from tidewheel.operators.joins import interval_join
from tidewheel.plans.view import TimeBounds, IncrementalView
from tidewheel.replay import Replay
from tidewheel.sinks.tables import KeyedTable
from tidewheel.sources import StreamSource, read_stream
from tidewheel.sources.records import readable_json
from tidewheel.streaming.job import JobConfig
from tidewheel.streaming.maintain import maintain_views

SHIPMENTS_TOPIC = "shipments"
SHIPMENT_SCHEMA = "order_id string, carrier string"

_JOIN_KEY = ["order_id"]


def _run_interval_join(
    orders: DataFrame,
    right_stream: DataFrame,
    right_offset_col: str,
    right_time_col: str,
    job: JobConfig,
    tolerance: timedelta,
    lateness: timedelta | None,
) -> KeyedTable:
    """Append each matched pair as soon as both sides have arrived.

    Spark's stream-stream join would put all duplicates of a frequently resent order in one state
    partition. Joining the stored rows per batch lets adaptive query execution split skewed keys.
    """

    def join_events(df: DataFrame) -> DataFrame:
        left = df.dropna(subset=["order_offset"]).select(*orders.columns)
        right = df.dropna(subset=[right_offset_col]).select(*right_stream.columns)
        return interval_join(
            left,
            right,
            _JOIN_KEY,
            TIME,
            right_time_col,
            before=tolerance,
            after=tolerance,
        )

    streams = [
        df.dropna(subset=_JOIN_KEY).withColumn("event_time", col(time_col))
        for df, time_col in ((orders, TIME), (right_stream, right_time_col))
    ]
    time_bounds = TimeBounds("event_time", TIME, before=tolerance, after=tolerance)
    view = IncrementalView(
        join_events, _JOIN_KEY, ["order_offset", right_offset_col, TIME], time_bounds
    )
    return maintain_views(streams, job, view, time="event_time", lateness=lateness)


def run_order_payment_match(
    spark: SparkSession,
    orders: StreamSource,
    transactions: StreamSource,
    job: JobConfig,
    tolerance: timedelta = 5 * MINUTE,
    lateness: timedelta | None = LATENESS,
) -> KeyedTable:
    """Join each order event to that order's payments at most `tolerance` before or after it."""
    events = read_stream(spark, orders, schemas.RAW_ORDERS).select(
        col("log_offset").alias("order_offset"),
        *_JOIN_KEY,
        order_value().alias("order_amount"),
        TIME,
    )
    payments = read_stream(spark, transactions, schemas.TRANSACTIONS).selectExpr(
        "log_offset AS payment_offset",
        *_JOIN_KEY,
        "transaction_id AS payment_id",
        "transaction_time AS payment_time",
    )
    return _run_interval_join(
        events, payments, "payment_offset", "payment_time", job, tolerance, lateness
    )


def run_order_shipment_match(
    spark: SparkSession,
    orders: StreamSource,
    records: StreamSource,
    job: JobConfig,
    tolerance: timedelta = HOUR,
    lateness: timedelta | None = LATENESS,
) -> KeyedTable:
    """Join each order event to that order's shipments at most `tolerance` before or after it.

    Shipment payloads have no timestamp, so the record timestamp is used as the event time.
    """
    events = read_stream(spark, orders, schemas.RAW_ORDERS).selectExpr(
        "log_offset AS order_offset", *_JOIN_KEY, "order_status", TIME
    )
    raw_records = read_stream(spark, records, schemas.TOPIC_RECORDS)
    shipments = readable_json(raw_records, SHIPMENTS_TOPIC, SHIPMENT_SCHEMA).selectExpr(
        "log_offset AS shipment_offset",
        *_JOIN_KEY,
        "carrier",
        "record_time AS shipped_at",
    )
    return _run_interval_join(
        events, shipments, "shipment_offset", "shipped_at", job, tolerance, lateness
    )


def order_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matched order-payment pairs in a dataset."""
    with Replay(spark, data_dir) as replay:
        sources = replay["raw_orders"], replay["transactions"]
        matches = run_order_payment_match(spark, *sources, replay.job, lateness=None)
    return matches.read().select(
        "order_offset",
        "payment_offset",
        *_JOIN_KEY,
        "order_amount",
        "payment_id",
        TIME,
        "payment_time",
    )


def order_shipment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matched order-shipment pairs in a dataset."""
    with Replay(spark, data_dir) as replay:
        sources = replay["raw_orders"], replay["topic_records"]
        matches = run_order_shipment_match(spark, *sources, replay.job, lateness=None)
    return matches.read().select(
        "order_offset",
        "shipment_offset",
        *_JOIN_KEY,
        "order_status",
        TIME,
        "carrier",
        "shipped_at",
    )
