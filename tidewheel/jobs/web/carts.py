"""Idle cart alerts, triggered by a clock-based timeout rather than by the next event."""

from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, lit, unix_seconds

from tidewheel.functions.text import render_template
from tidewheel.functions.time import DAY, MINUTE, is_due_between, shift_time
from tidewheel.jobs.web.events import read_clicks
from tidewheel.jobs.web.funnel import LATENESS, VISITOR_KEYS
from tidewheel.jobs.web.sessions import filter_active_sessions, cart_events
from tidewheel.operators.joins import union_by_name
from tidewheel.operators.sessions import FIRST_EVENT, LAST_EVENT, merge_panes
from tidewheel.plans.view import TimeBounds, IncrementalView
from tidewheel.replay import CAPTURED_AT, Replay
from tidewheel.sinks.tables import KeyedTable, Layout
from tidewheel.sources import StreamSource
from tidewheel.streaming.job import JobConfig
from tidewheel.streaming.maintain import maintain_view_by_clock

IDLE_TIMEOUT = 11 * MINUTE
# A replay advances the clock ten minutes past the captured logs, with no new events.
REPLAY_END = CAPTURED_AT + 10 * MINUTE


def idle_carts_view(
    idle: timedelta, memory: timedelta, now: datetime
) -> IncrementalView:
    """Build a view with one alert per inactivity gap longer than `idle`.

    A gap counts only if the session had a cart and no purchase at that point. Events are
    pre-aggregated into panes of length `idle`, which are too short to contain such a gap.
    """
    flag_aggregates = {name: F.max(name) for name in ("has_cart", "has_purchase")}

    def build_alerts(carts: DataFrame) -> DataFrame:
        first_adds = (
            carts.filter("cart_product IS NOT NULL")
            .groupBy(*VISITOR_KEYS, "cart_product")
            .agg(F.min(FIRST_EVENT).alias(FIRST_EVENT), lit(1).alias("added"))
        )
        combined = union_by_name(carts, first_adds)
        panes = merge_panes(
            combined, VISITOR_KEYS, idle, added=count("added"), **flag_aggregates
        )
        running_window = Window.partitionBy(*VISITOR_KEYS).orderBy(FIRST_EVENT)
        timeout_at = shift_time(LAST_EVENT, idle)
        return (
            panes.withColumns(
                {
                    name: agg.over(running_window)
                    for name, agg in flag_aggregates.items()
                }
            )
            .withColumn("products", F.sum("added").over(running_window))
            .withColumn("resumed_at", lead(FIRST_EVENT).over(running_window))
            .filter("has_cart AND NOT has_purchase")
            .filter(col("resumed_at").isNull() | (col("resumed_at") > timeout_at))
            .filter(timeout_at <= lit(now))
            .select(
                render_template(
                    "{session_id}-{epoch}", epoch=unix_seconds(timeout_at)
                ).alias("alert_id"),
                "user_id",
                "session_id",
                col("products").cast("int").alias("products_in_cart"),
                col(LAST_EVENT).alias("idle_since"),
                timeout_at.alias("alert_timestamp"),
            )
        )

    def drop_expired_events(
        events: DataFrame, watermark: Column, _: DataFrame
    ) -> DataFrame:
        return events.filter(col(LAST_EVENT) >= shift_time(watermark, -memory))

    return IncrementalView(
        build_alerts,
        scope=VISITOR_KEYS,
        identity=["idle_since"],
        horizon=TimeBounds(FIRST_EVENT, "idle_since", before=None, after=idle),
        combine=lambda df: merge_panes(
            df, [*VISITOR_KEYS, "cart_product"], idle, **flag_aggregates
        ),
        retain=lambda carts, watermark: filter_active_sessions(
            carts, shift_time(watermark, -memory - idle)
        ),
        admit=drop_expired_events,
        closes_at=shift_time("idle_since", memory),
        woken=lambda carts, since, until: carts.filter(
            is_due_between(LAST_EVENT, idle, since, until)
        ),
    )


def run_cart_idle_timeouts(
    spark: SparkSession,
    clicks: StreamSource,
    job: JobConfig,
    idle: timedelta = IDLE_TIMEOUT,
    memory: timedelta = 30 * DAY,
    lateness: timedelta | None = LATENESS,
) -> KeyedTable:
    """Publish a JSON alert when a cart goes idle, and retract it if a late event invalidates it.

    When `lateness` is set, a session's state is evicted once it has been inactive for `memory`.
    """
    events = cart_events(read_clicks(spark, clicks)).withColumn(
        FIRST_EVENT, col(LAST_EVENT)
    )
    view_factory = partial(idle_carts_view, idle, max(memory, idle))
    return maintain_view_by_clock(
        events, job, view_factory, LAST_EVENT, lateness, Layout.JSON_LINES
    )


def cart_idle_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return all idle cart alerts due up to ten minutes after it ends."""
    with Replay(spark, data_dir) as replay:
        for job in (replay.job, replace(replay.job, as_of=REPLAY_END)):
            alerts = run_cart_idle_timeouts(
                spark, replay["clickstream"], job, lateness=None
            )
    return alerts.read()
