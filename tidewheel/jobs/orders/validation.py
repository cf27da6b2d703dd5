"""Validate each customer's order total per shopping session against a spending limit."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from tidewheel import schemas
from tidewheel.functions.time import HOUR
from tidewheel.jobs.orders.events import LATENESS, TIME, filter_new_orders, order_value
from tidewheel.operators.sessions import (
    FIRST_EVENT,
    LAST_EVENT,
    SESSION_START,
    event_span,
)
from tidewheel.plans.sessions import COUNTED_AT, expiring_totals_view, session_view
from tidewheel.replay import Replay
from tidewheel.sinks.tables import RoutingSink, KeyedTable, Layout
from tidewheel.sources import StreamSource, read_stream
from tidewheel.streaming.job import JobConfig
from tidewheel.streaming.maintain import maintain_views

SPENDING_LIMIT = 2000
SESSION_GAP = HOUR

_CUSTOMER_KEY = ["customer_id"]
_TOTAL_TYPE = "decimal(38,2)"


def _validate_total(total_col: str, limit: int) -> Column:
    return (
        when(col(total_col) >= limit, "FAIL")
        .otherwise("PASS")
        .alias("validation_result")
    )


def run_order_validations(
    spark: SparkSession,
    orders: StreamSource,
    job: JobConfig,
    limit: int = SPENDING_LIMIT,
    gap: timedelta = SESSION_GAP,
    lateness: timedelta | None = LATENESS,
) -> KeyedTable:
    """Append a validation result for each session's last order.

    Validation fails if the session total reaches `limit`.
    """

    def validate_sessions(sessions: DataFrame) -> DataFrame:
        return sessions.select(
            "last_order.order_id",
            lit("FRAUD_CHECK").alias("validation_type"),
            _validate_total("total_value", limit),
            *_CUSTOMER_KEY,
            SESSION_START,
            "total_value",
            LAST_EVENT,
        )

    events = filter_new_orders(read_stream(spark, orders, schemas.RAW_ORDERS)).select(
        *_CUSTOMER_KEY,
        *event_span(TIME),
        order_value().cast(_TOTAL_TYPE).alias("total_value"),
        struct(TIME, "log_offset", "order_id").alias("last_order"),
    )
    aggregations = {
        "total_value": F.sum("total_value"),
        "last_order": F.max("last_order"),
    }
    return maintain_views(
        events,
        job,
        session_view(_CUSTOMER_KEY, gap, aggregations, validate_sessions),
        time=FIRST_EVENT,
        lateness=lateness,
        closed_only=True,
        layout=Layout.JSON_LINES,
    )


def run_order_validations_running(
    spark: SparkSession,
    orders: StreamSource,
    job: JobConfig,
    limit: int = SPENDING_LIMIT,
    gap: timedelta = SESSION_GAP,
    lateness: timedelta | None = LATENESS,
) -> RoutingSink:
    """Validate each order's running session total and route to `<output>/above` or `<output>/below`.

    The branch is part of the result key, so if a late-arriving order pushes a subsequent order over
    the limit, that order's result is retracted from one output and added to the other.
    `<output>/verdicts` contains both branches.
    """

    def validate_orders(df: DataFrame) -> DataFrame:
        branch = when(col("session_total") >= limit, "above").otherwise("below")
        results = df.select(
            "*", branch.alias("branch"), _validate_total("session_total", limit)
        )
        return results.drop(SESSION_START)

    events = (
        filter_new_orders(read_stream(spark, orders, schemas.RAW_ORDERS))
        .dropna(subset=_CUSTOMER_KEY)
        .select(
            "log_offset",
            "order_id",
            *_CUSTOMER_KEY,
            zeroifnull(order_value()).cast(_TOTAL_TYPE).alias("session_total"),
            col(TIME).alias(SESSION_START),
            col(TIME).alias(COUNTED_AT),
            TIME,
        )
    )
    view = expiring_totals_view(
        _CUSTOMER_KEY,
        "log_offset",
        gap,
        ["session_total"],
        validate_orders,
        ["log_offset", "branch"],
    )
    routing_sink = RoutingSink(
        {
            name: KeyedTable(spark, f"{job.output}/{name}", view.keys)
            for name in ("above", "below")
        }
    )
    routing_job = replace(
        job, output=f"{job.output}/verdicts", mirrors=[routing_sink, *job.mirrors]
    )
    maintain_views(
        events, routing_job, view, time=TIME, lateness=lateness, closed_only=True
    )
    return routing_sink


def order_validations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for every shopping session in a dataset."""
    with Replay(spark, data_dir) as replay:
        results = run_order_validations(
            spark, replay["raw_orders"], replay.job, lateness=None
        )
    return results.read().drop(LAST_EVENT)


def order_validations_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for every new order in a dataset, from both branches."""
    with Replay(spark, data_dir) as replay:
        orders = replay["raw_orders"]
        routing_sink = run_order_validations_running(
            spark, orders, replay.job, lateness=None
        )
    return routing_sink.read().drop(TIME, COUNTED_AT)
