"""Session analytics: cart abandonment alerts and exit page analysis."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    struct,
    unix_seconds,
)

from tidewheel.functions.text import render_template
from tidewheel.functions.time import (
    MINUTE,
    SECOND,
    elapsed_units,
    is_due_between,
    floor_time,
    get_run_time,
    shift_time,
)
from tidewheel.jobs.web.events import TIME, read_clicks
from tidewheel.jobs.web.funnel import VISITOR_KEYS
from tidewheel.operators.joins import join_null_safe
from tidewheel.plans.view import IncrementalView
from tidewheel.replay import Replay
from tidewheel.sinks.tables import KeyedTable, Layout
from tidewheel.sources import StreamSource
from tidewheel.streaming.job import JobConfig
from tidewheel.streaming.maintain import maintain_views, maintain_view_by_clock

EXIT_WINDOW = 30 * MINUTE


@dataclass(frozen=True)
class IdleRange:
    """Inclusive range of idle time, in whole minutes, in which a cart counts as abandoned.

    A session with no cart or purchase is evicted from state as soon as it is too old to alert.
    Other sessions are evicted once idle for longer than `forget_after`, or never if it is None.
    """

    min_idle_minutes: int = 11
    max_idle_minutes: int = 60
    forget_after: timedelta | None = None


def cart_events(clicks: DataFrame) -> DataFrame:
    """Project click events to the cart columns that `abandoned_carts_view` expects."""
    return clicks.selectExpr(
        *VISITOR_KEYS,
        "IF(event_type = 'ADD_TO_CART', product_id, NULL) AS cart_product",
        "event_type <=> 'ADD_TO_CART' AS has_cart",
        "event_type <=> 'PURCHASE' AS has_purchase",
        f"{TIME} AS last_event",
    )


def filter_active_sessions(carts: DataFrame, cutoff: Column) -> DataFrame:
    """Return all rows of sessions that have an event after `cutoff`."""
    active_keys = (
        carts.filter(col("last_event") > cutoff).select(*VISITOR_KEYS).distinct()
    )
    return join_null_safe(carts, active_keys, VISITOR_KEYS, "left_semi")


def abandoned_carts_view(
    idle: IdleRange = IdleRange(),
    as_of: datetime | None = None,
    counts_minutes: bool = True,
) -> IncrementalView:
    """Emit an alert for each session with a cart, no purchase and an idle time within range.

    If `counts_minutes` is False, an active alert is not republished when only its idle time changes.
    """
    min_idle = idle.min_idle_minutes * MINUTE
    idle_timeout = (idle.max_idle_minutes + 1) * MINUTE

    def aggregate_state(
        df: DataFrame, keys: list[str], *extra_aggs: Column
    ) -> DataFrame:
        state_cols = ("has_cart", "has_purchase", "last_event")
        return df.groupBy(*keys).agg(
            *(F.max(name).alias(name) for name in state_cols), *extra_aggs
        )

    def evict_expired(carts: DataFrame) -> DataFrame:
        cutoff = shift_time(
            get_run_time(as_of), -max(idle.forget_after or idle_timeout, idle_timeout)
        )
        carts = filter_active_sessions(carts, cutoff) if idle.forget_after else carts
        return carts.filter(
            expr("has_cart OR has_purchase") | (col("last_event") > cutoff)
        )

    def filter_due_for_refresh(
        carts: DataFrame, since: Column, now: Column
    ) -> DataFrame:
        if counts_minutes:
            return carts.filter(
                col("last_event").between(shift_time(since, -idle_timeout), now)
            )
        alert_starts, alert_ends = (
            is_due_between("last_event", delay, since, now)
            for delay in (min_idle, idle_timeout)
        )
        return carts.filter(alert_starts | alert_ends)

    def build_alerts(carts: DataFrame) -> DataFrame:
        now = get_run_time(as_of)
        idle_minutes = elapsed_units("last_event", now, MINUTE)
        candidates = filter_active_sessions(carts, shift_time(now, -idle_timeout))
        return (
            aggregate_state(
                candidates,
                VISITOR_KEYS,
                count_distinct("cart_product").alias("products"),
            )
            .filter("has_cart AND NOT has_purchase")
            .filter(idle_minutes >= idle.min_idle_minutes)
            .select(
                render_template("{session_id}-{epoch}", epoch=unix_seconds(now)).alias(
                    "alert_id"
                ),
                "user_id",
                "session_id",
                col("products").cast("int").alias("products_in_cart"),
                idle_minutes.cast("int").alias("minutes_abandoned"),
                now.alias("alert_timestamp"),
            )
        )

    return IncrementalView(
        build_alerts,
        scope=VISITOR_KEYS,
        combine=lambda df: aggregate_state(df, [*VISITOR_KEYS, "cart_product"]),
        prune=evict_expired,
        woken=filter_due_for_refresh,
        stamps=[
            "alert_id",
            "alert_timestamp",
            *([] if counts_minutes else ["minutes_abandoned"]),
        ],
    )


def exit_views() -> tuple[IncrementalView, IncrementalView]:
    """Return two chained views: each session's exit page, then exits per page and half hour."""

    def aggregate_sessions(df: DataFrame) -> DataFrame:
        return df.groupBy("session_id").agg(
            F.min(TIME).alias(TIME), F.max("exit").alias("exit")
        )

    def extract_exits(sessions: DataFrame) -> DataFrame:
        return sessions.select(
            "session_id",
            col("exit.page_url").alias("exit_page"),
            "exit.page_type",
            floor_time(f"exit.{TIME}", EXIT_WINDOW).alias("window_start"),
            elapsed_units(TIME, f"exit.{TIME}", SECOND).alias("seconds"),
        )

    page_keys = ["exit_page", "page_type"]

    def aggregate_by_page(exits: DataFrame) -> DataFrame:
        duration_col = "avg_session_duration_seconds"
        return (
            exits.groupBy(*page_keys, "window_start")
            .agg(count("*").alias("exit_count"), avg("seconds").alias(duration_col))
            .select(*page_keys, "exit_count", duration_col, "window_start")
        )

    return IncrementalView(
        extract_exits, ["session_id"], combine=aggregate_sessions
    ), IncrementalView(aggregate_by_page, [*page_keys, "window_start"])


def run_cart_abandonment_alerts(
    spark: SparkSession,
    clicks: StreamSource,
    job: JobConfig,
    idle: IdleRange = IdleRange(),
) -> KeyedTable:
    """Publish a JSON alert when a cart is abandoned, and retract it when it no longer applies."""
    view_factory = partial(
        abandoned_carts_view, idle, counts_minutes=job.as_of is not None
    )
    events = cart_events(read_clicks(spark, clicks))
    return maintain_view_by_clock(events, job, view_factory, layout=Layout.JSON_LINES)


def run_exit_page_analysis(
    spark: SparkSession, clicks: StreamSource, job: JobConfig
) -> KeyedTable:
    """Maintain exit counts per page, retracting a session's previous exit if it continues."""
    events = (
        read_clicks(spark, clicks)
        .dropna(subset=["session_id"])
        .select(
            "session_id",
            TIME,
            struct(TIME, "log_offset", "page_url", "page_type").alias("exit"),
        )
    )
    return maintain_views(events, job, *exit_views())


def cart_abandonment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return the cart abandonment alerts active at its end."""
    with Replay(spark, data_dir) as replay:
        return run_cart_abandonment_alerts(
            spark, replay["clickstream"], replay.job
        ).read()


def exit_page_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return its exit page metrics."""
    with Replay(spark, data_dir) as replay:
        return run_exit_page_analysis(spark, replay["clickstream"], replay.job).read()
