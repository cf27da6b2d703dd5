"""Product page audience metrics over one-hour windows that slide every 15 minutes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    when,
    xxhash64,
)

from tidewheel.functions.numbers import safe_divide
from tidewheel.functions.time import HOUR, MINUTE
from tidewheel.jobs.web.events import TIME, read_clicks
from tidewheel.jobs.web.funnel import LATENESS, VISITOR_KEYS
from tidewheel.operators.windows import aggregate_windows, merge_by_pane
from tidewheel.plans.view import TimeBounds, IncrementalView
from tidewheel.replay import Replay
from tidewheel.sinks.tables import KeyedTable
from tidewheel.sources import StreamSource
from tidewheel.streaming.job import JobConfig, apply_watermark
from tidewheel.streaming.maintain import maintain_views
from tidewheel.streaming.publish import upsert_stream

WINDOW_SIZE = HOUR
WINDOW_SLIDE = 15 * MINUTE
# 2^13 registers give a standard error of about 1.2% in at most 8 KB per sketch.
SKETCH_BITS = 13

_PRODUCT_KEYS = ["product_id"]


def product_events(clicks: DataFrame) -> DataFrame:
    """Filter to product page events and add event and add-to-cart counters."""
    return clicks.filter("page_type = 'PRODUCT' AND product_id IS NOT NULL").selectExpr(
        *_PRODUCT_KEYS,
        *VISITOR_KEYS,
        TIME,
        "1L AS events",
        "bigint(event_type <=> 'ADD_TO_CART') AS cart_adds",
    )


def exact_audience_view() -> IncrementalView:
    """Build a view of exact distinct session and viewer counts per product and window.

    IDs are stored as separate rows, so a group's IDs are never collected into a single set.
    """

    def compute_audience(visitors: DataFrame) -> DataFrame:
        return aggregate_windows(
            visitors,
            _PRODUCT_KEYS,
            TIME,
            WINDOW_SIZE,
            WINDOW_SLIDE,
            view_count=count_distinct("session_id"),
            unique_viewers=count_distinct("user_id"),
            add_to_cart_count=F.sum("cart_adds"),
            cart_add_rate=safe_divide(F.sum("cart_adds"), F.sum("events")),
        ).drop("window_end")

    def merge_counts(df: DataFrame) -> DataFrame:
        aggregates = {"events": F.sum("events"), "cart_adds": F.sum("cart_adds")}
        return merge_by_pane(
            df, [*_PRODUCT_KEYS, *VISITOR_KEYS], TIME, WINDOW_SLIDE, **aggregates
        )

    time_bounds = TimeBounds(TIME, "window_start", after=WINDOW_SIZE)
    return IncrementalView(
        compute_audience,
        _PRODUCT_KEYS,
        ["window_start"],
        time_bounds,
        combine=merge_counts,
    )


def estimate_audience(events: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Estimate distinct sessions and viewers using bounded-size HyperLogLog sketches."""

    def estimate_distinct_count(column: str) -> Column:
        # IDs are hashed first because the sketch would skip an empty string.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return hll_sketch_estimate(hll_sketch_agg(hashed, sketch_bits))

    return aggregate_windows(
        events,
        _PRODUCT_KEYS,
        TIME,
        WINDOW_SIZE,
        WINDOW_SLIDE,
        event_count=count("*"),
        approx_sessions=estimate_distinct_count("session_id"),
        approx_viewers=estimate_distinct_count("user_id"),
    ).select(
        *_PRODUCT_KEYS,
        "window_start",
        "event_count",
        "approx_sessions",
        "approx_viewers",
    )


def run_popular_browsed_products(
    spark: SparkSession,
    clicks: StreamSource,
    job: JobConfig,
    lateness: timedelta | None = LATENESS,
) -> KeyedTable:
    """Incrementally maintain each product's exact audience counts and add-to-cart rate."""
    events = product_events(read_clicks(spark, clicks))
    return maintain_views(
        events, job, exact_audience_view(), time=TIME, lateness=lateness
    )


def run_product_viewers_approx(
    spark: SparkSession,
    clicks: StreamSource,
    job: JobConfig,
    lateness: timedelta | None = LATENESS,
) -> KeyedTable:
    """Upsert approximate audience counts per product and window."""
    events = apply_watermark(product_events(read_clicks(spark, clicks)), TIME, lateness)
    return upsert_stream(
        estimate_audience(events), job, [*_PRODUCT_KEYS, "window_start"]
    )


def popular_browsed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return exact audience counts per browsed product and window."""
    with Replay(spark, data_dir) as replay:
        return run_popular_browsed_products(
            spark, replay["clickstream"], replay.job, None
        ).read()


def product_viewers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return approximate audience counts per browsed product and window."""
    with Replay(spark, data_dir) as replay:
        return run_product_viewers_approx(
            spark, replay["clickstream"], replay.job, None
        ).read()
