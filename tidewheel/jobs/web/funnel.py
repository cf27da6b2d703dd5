"""Funnel analysis: sessionized visits, the steps they reach and hourly conversion rates."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, greatest

from tidewheel.functions.numbers import rounded_ratio
from tidewheel.functions.time import HOUR, MINUTE, SECOND, floor_time, shift_time
from tidewheel.jobs.web.events import TIME, read_clicks
from tidewheel.operators.joins import join_lookup
from tidewheel.operators.sessions import (
    FIRST_EVENT,
    LAST_EVENT,
    SESSION_START,
    event_span,
    assign_sessions_to_details,
    merge_panes,
)
from tidewheel.plans.sessions import of_open_sessions, recent_sessions, session_view
from tidewheel.plans.view import TimeBounds, IncrementalView
from tidewheel.replay import Replay, load
from tidewheel.sinks.tables import KeyedTable
from tidewheel.sources import StreamSource
from tidewheel.streaming.job import JobConfig
from tidewheel.streaming.maintain import maintain_views

LATENESS = 10 * SECOND
VISIT_GAP = 30 * MINUTE
VISITOR_KEYS = ["session_id", "user_id"]

# A visit reaches a step if any of its events meets the condition, regardless of event order.
FUNNEL_STEPS = {
    "visited_home": "page_type = 'HOME'",
    "visited_product": "page_type = 'PRODUCT'",
    "added_to_cart": "event_type = 'ADD_TO_CART'",
    "started_checkout": "page_type = 'CHECKOUT'",
    "completed_purchase": "event_type = 'PURCHASE'",
}

# The numerator and denominator of each conversion rate.
CONVERSION_RATES = {
    "overall_conversion_rate": ("completed_purchase", "total_sessions"),
    "home_to_product_rate": ("visited_product", "total_sessions"),
    "product_to_cart_rate": ("added_to_cart", "visited_product"),
    "cart_to_checkout_rate": ("started_checkout", "added_to_cart"),
    "checkout_to_purchase_rate": ("completed_purchase", "started_checkout"),
}


def flag_funnel_steps(clicks: DataFrame) -> DataFrame:
    """Add a 0/1 flag per funnel step to each event, as input to the views below."""
    flags = (
        expr(f"IF({condition}, 1, 0) AS {step}")
        for step, condition in FUNNEL_STEPS.items()
    )
    return clicks.select(
        *VISITOR_KEYS, "page_url", *event_span(TIME), expr("1L AS total_events"), *flags
    )


def visit_details_view(gap: timedelta = VISIT_GAP) -> IncrementalView:
    """Build a view of each visit's time range, event and page counts, and funnel steps.

    Page URLs are kept in state to compute the distinct page count.
    """

    def summarize_visits(pages: DataFrame) -> DataFrame:
        return (
            assign_sessions_to_details(pages, VISITOR_KEYS, gap)
            .groupBy(
                *VISITOR_KEYS, SESSION_START, col("session_last").alias("session_end")
            )
            .agg(
                F.sum("total_events").alias("total_events"),
                count_distinct("page_url").alias("unique_pages_viewed"),
                *(agg.alias(step) for step, agg in _step_aggregates().items()),
            )
        )

    def merge_pages(df: DataFrame) -> DataFrame:
        aggregates = {"total_events": F.sum("total_events"), **_step_aggregates()}
        return merge_panes(df, [*VISITOR_KEYS, "page_url"], gap, **aggregates)

    return IncrementalView(
        summarize_visits,
        scope=VISITOR_KEYS,
        identity=[SESSION_START],
        horizon=TimeBounds(FIRST_EVENT, "session_end", before=None, after=gap),
        combine=merge_pages,
        retain=partial(recent_sessions, keys=VISITOR_KEYS, gap=gap),
        admit=partial(of_open_sessions, keys=VISITOR_KEYS, gap=gap),
    )


def visit_steps_view(gap: timedelta = VISIT_GAP) -> IncrementalView:
    """Build a view of each visit's funnel steps and the hourly window in which it started."""

    def add_start_hour(visits: DataFrame) -> DataFrame:
        return visits.withColumn("window_start", floor_time(SESSION_START, HOUR))

    return session_view(VISITOR_KEYS, gap, _step_aggregates(), add_start_hour)


def hourly_funnel(visits: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Count the distinct sessions and the visits that reached each step, per hour.

    An hour's counts are final at `settled_at`, once every visit that could have started in that
    hour has ended.
    """
    window_end = shift_time("window_start", HOUR)
    return visits.groupBy("window_start").agg(
        window_end.alias("window_end"),
        count_distinct("session_id").alias("total_sessions"),
        *(F.sum(step).alias(step) for step in FUNNEL_STEPS),
        shift_time(greatest(window_end, F.max(LAST_EVENT)), gap).alias("settled_at"),
    )


def conversion_rates_view(gap: timedelta = VISIT_GAP) -> IncrementalView:
    """Build a view of hourly conversion rates over `visit_steps_view`, unpivoted to name/value rows."""

    def compute_rates(visits: DataFrame) -> DataFrame:
        rates = {
            name: rounded_ratio(*operands, "decimal(18,4)")
            for name, operands in CONVERSION_RATES.items()
        }
        id_columns = ["window_start", "window_end", "settled_at"]
        return (
            hourly_funnel(visits, gap)
            .withColumns(rates)
            .unpivot(id_columns, list(CONVERSION_RATES), "metric_name", "metric_value")
            .select("metric_name", "metric_value", *id_columns)
        )

    def filter_to_open_hours(visits: DataFrame, watermark: Column) -> DataFrame:
        open_hours = hourly_funnel(visits, gap).filter(col("settled_at") >= watermark)
        return join_lookup(
            visits, open_hours.select("window_start"), ["window_start"], "left_semi"
        )

    return IncrementalView(
        compute_rates,
        ["window_start"],
        ["metric_name"],
        retain=filter_to_open_hours,
        closes_at="settled_at",
    )


def _step_aggregates() -> dict[str, Column]:
    return {step: F.max(step) for step in FUNNEL_STEPS}


def run_session_funnel(
    spark: SparkSession,
    clicks: StreamSource,
    job: JobConfig,
    gap: timedelta = VISIT_GAP,
    lateness: timedelta | None = LATENESS,
) -> KeyedTable:
    """Incrementally maintain a summary of each visit. A late event can merge two visits into one."""
    events = flag_funnel_steps(read_clicks(spark, clicks))
    return maintain_views(
        events, job, visit_details_view(gap), time=FIRST_EVENT, lateness=lateness
    )


def run_funnel_analytics(
    spark: SparkSession,
    clicks: StreamSource,
    job: JobConfig,
    gap: timedelta = VISIT_GAP,
    lateness: timedelta | None = LATENESS,
) -> KeyedTable:
    """Append the five conversion rates of each hour to a table."""
    events = flag_funnel_steps(read_clicks(spark, clicks)).drop(
        "page_url", "total_events"
    )
    views = visit_steps_view(gap), conversion_rates_view(gap)
    return maintain_views(
        events, job, *views, time=FIRST_EVENT, lateness=lateness, closed_only=True
    )


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return a summary of each visit."""
    with Replay(spark, data_dir) as replay:
        return run_session_funnel(
            spark, replay["clickstream"], replay.job, lateness=None
        ).read()


def funnel_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return its hourly conversion rates."""
    with Replay(spark, data_dir) as replay:
        rates = run_funnel_analytics(
            spark, replay["clickstream"], replay.job, lateness=None
        )
    return rates.read().drop("settled_at")


def funnel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset's hourly funnel counts, which give the sample size of each conversion rate."""
    visits = visit_steps_view().over(
        flag_funnel_steps(load(spark, data_dir, "clickstream"))
    )
    return hourly_funnel(visits).drop("settled_at")
