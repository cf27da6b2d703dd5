"""Late data handling: a batch audit of what a watermark would drop, and watermarked page counts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tidewheel.functions.time import (
    MILLISECOND,
    MINUTE,
    SECOND,
    elapsed_units,
    floor_time,
    shift_time,
)
from tidewheel.jobs.web.events import TIME, read_clicks
from tidewheel.operators.ordered import KeyedOrdering, running_max
from tidewheel.operators.windows import aggregate_windows
from tidewheel.replay import load
from tidewheel.sinks.tables import Table
from tidewheel.sources import StreamSource
from tidewheel.streaming.job import JobConfig, apply_watermark, get_query_checkpoint_dir
from tidewheel.streaming.publish import append_stream

ALLOWED_LATENESS = 10 * SECOND


def audit_lateness(
    events: DataFrame,
    time_col: str = TIME,
    allowance: timedelta = ALLOWED_LATENESS,
    size: timedelta = MINUTE,
) -> DataFrame:
    """Count the records per window that a watermark delay of `allowance` would keep and drop.

    The watermark advances after every record. A record is dropped if the maximum event time seen
    before it arrived had already closed its window.
    """
    arrival_order = KeyedOrdering.fit(events, [], ["log_offset"])
    records = arrival_order.scan(
        events.select("log_offset", time_col).distinct(),
        high_mark=running_max(time_col),
    )
    max_event_time = col("high_mark")
    is_dropped = max_event_time >= shift_time(
        floor_time(time_col, size), size + allowance
    )
    is_out_of_order = max_event_time > col(time_col)
    aggregates = {
        "kept_count": count("*") - count_if(is_dropped),
        "dropped_count": count_if(is_dropped),
        "out_of_order_count": count_if(is_out_of_order),
        "max_lag_ms": F.max(
            when(
                is_out_of_order, elapsed_units(time_col, max_event_time, MILLISECOND)
            ).otherwise(0)
        ),
    }
    return aggregate_windows(records, [], time_col, size, **aggregates).select(
        "window_start", "window_end", *aggregates
    )


def run_page_counts(
    spark: SparkSession,
    clicks: StreamSource,
    job: JobConfig,
    allowance: timedelta = ALLOWED_LATENESS,
) -> Table:
    """Append event counts per page type and minute once the window closes, and evict its state."""
    events = apply_watermark(read_clicks(spark, clicks), TIME, allowance)
    counts = aggregate_windows(
        events, ["page_type"], TIME, MINUTE, event_count=count("*")
    )
    return append_stream(
        counts.select("page_type", "window_start", "window_end", "event_count"), job
    )


def read_open_page_counts(spark: SparkSession, job: JobConfig) -> DataFrame:
    """Read the windows that `run_page_counts` has not closed yet from its state store."""
    state = spark.read.format("statestore").load(get_query_checkpoint_dir(job))
    return state.selectExpr(
        "key.page_type",
        "key.window.start AS window_start",
        "key.window.end AS window_end",
        "value.count AS event_count",
    )


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the effect of a ten-second watermark delay on each minute of a dataset's clickstream."""
    return audit_lateness(load(spark, data_dir, "clickstream"))
