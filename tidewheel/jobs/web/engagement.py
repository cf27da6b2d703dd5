"""User engagement metrics: click bursts, listening sessions and most viewed articles."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    desc,
    expr,
    sort_array,
    struct,
    unix_millis,
)

from tidewheel.functions.text import render_template
from tidewheel.functions.time import HOUR, MINUTE, SECOND, floor_time, shift_time
from tidewheel.jobs.web.events import TIME, filter_by_event_type, read_clicks
from tidewheel.operators.latest import top_n
from tidewheel.operators.sessions import (
    FIRST_EVENT,
    LAST_EVENT,
    SESSION_START,
    event_span,
)
from tidewheel.operators.windows import aggregate_windows, merge_by_pane
from tidewheel.plans.sessions import session_view
from tidewheel.plans.view import TimeBounds, IncrementalView
from tidewheel.replay import Replay
from tidewheel.sinks.tables import KeyedTable, Layout
from tidewheel.sources import StreamSource
from tidewheel.streaming.job import JobConfig, apply_watermark
from tidewheel.streaming.maintain import maintain_views
from tidewheel.streaming.publish import upsert_stream

LATENESS = 5 * SECOND


def find_click_bursts(clicks: DataFrame, min_clicks: int = 3) -> DataFrame:
    """Find one-minute tumbling windows in which a logged-in user has at least `min_clicks` clicks."""
    user_clicks = filter_by_event_type(clicks, "CLICK").filter(
        col("user_id").isNotNull()
    )
    click_counts = aggregate_windows(
        user_clicks, ["user_id"], TIME, MINUTE, click_count=count("*")
    )
    return click_counts.filter(col("click_count") >= min_clicks).selectExpr(
        "user_id AS username", "window_start", "window_end", "click_count"
    )


def listening_sessions_view(gap: timedelta) -> IncrementalView:
    """Build a view of play counts per user and session. A session ends `gap` after its last play."""

    def format_sessions(sessions: DataFrame) -> DataFrame:
        bounds_ms = {
            "start": unix_millis(SESSION_START),
            "last": unix_millis(LAST_EVENT),
        }
        return sessions.select(
            "user_id",
            SESSION_START,
            shift_time(LAST_EVENT, gap).alias("session_end"),
            col(LAST_EVENT).alias("last_play"),
            "play_count",
            render_template("{user_id}@{start}->{last}", **bounds_ms).alias(
                "session_key"
            ),
        )

    return session_view(
        ["user_id"],
        gap,
        {"play_count": F.sum("play_count")},
        format_sessions,
        "last_play",
    )


def top_articles_view(limit: int) -> IncrementalView:
    """Build a view of the `limit` most viewed pages per industry and hour.

    Each list is a newline-separated string of URLs, with ties broken by ascending URL.
    """

    def rank_articles(page_views: DataFrame) -> DataFrame:
        group_keys = ["industry", "window_start"]
        hourly_views = page_views.withColumn("window_start", floor_time(TIME, HOUR))
        ranked_urls = sort_array(collect_list(struct("place", "page_url")))["page_url"]
        return (
            top_n(hourly_views, group_keys, [desc("views"), "page_url"], limit, "place")
            .groupBy(*group_keys)
            .agg(
                shift_time("window_start", HOUR).alias("window_end"),
                array_join(ranked_urls, "\n").alias("top_articles"),
            )
        )

    def sum_page_views(df: DataFrame) -> DataFrame:
        return merge_by_pane(
            df, ["industry", "page_url"], TIME, HOUR, views=F.sum("views")
        )

    time_bounds = TimeBounds(TIME, "window_start", after=HOUR)
    return IncrementalView(
        rank_articles,
        ["industry"],
        ["window_start"],
        time_bounds,
        combine=sum_page_views,
    )


def run_anomalous_users(
    spark: SparkSession,
    clicks: StreamSource,
    job: JobConfig,
    min_clicks: int = 3,
    lateness: timedelta | None = LATENESS,
) -> KeyedTable:
    """Upsert click bursts by user and minute, with a JSON key and value."""
    bursts = find_click_bursts(
        apply_watermark(read_clicks(spark, clicks), TIME, lateness), min_clicks
    )
    return upsert_stream(bursts, job, ["username", "window_start"], Layout.JSON_RECORDS)


def run_play_events_per_session(
    spark: SparkSession,
    clicks: StreamSource,
    job: JobConfig,
    gap: timedelta = 30 * MINUTE,
    lateness: timedelta | None = LATENESS,
) -> KeyedTable:
    """Append closed listening sessions as JSON records."""
    plays = (
        filter_by_event_type(read_clicks(spark, clicks), "PLAY")
        .filter(col("user_id").isNotNull())
        .select("user_id", *event_span(TIME), expr("1L AS play_count"))
    )
    return maintain_views(
        plays,
        job,
        listening_sessions_view(gap),
        time=FIRST_EVENT,
        lateness=lateness,
        closed_only=True,
        layout=Layout.JSON_LINES,
    )


def run_top_news_per_industry(
    spark: SparkSession,
    clicks: StreamSource,
    job: JobConfig,
    limit: int = 100,
    lateness: timedelta | None = LATENESS,
) -> KeyedTable:
    """Append the most viewed articles per industry and hour as JSON records."""
    page_views = (
        read_clicks(spark, clicks)
        .filter(col("page_url").isNotNull() & col("flags").contains("ARTICLE"))
        .selectExpr("industry", "page_url", TIME, "1L AS views")
    )
    view = top_articles_view(limit)
    return maintain_views(
        page_views,
        job,
        view,
        time=TIME,
        lateness=lateness,
        closed_only=True,
        layout=Layout.JSON_LINES,
    )


def anomalous_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return each user and minute with three or more clicks."""
    with Replay(spark, data_dir) as replay:
        return run_anomalous_users(
            spark, replay["clickstream"], replay.job, lateness=None
        ).read()


def play_events_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return all listening sessions."""
    with Replay(spark, data_dir) as replay:
        clicks = replay["clickstream"]
        return run_play_events_per_session(
            spark, clicks, replay.job, lateness=None
        ).read()


def top_news_per_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return the 100 most viewed articles per industry and hour."""
    with Replay(spark, data_dir) as replay:
        clicks = replay["clickstream"]
        return run_top_news_per_industry(
            spark, clicks, replay.job, lateness=None
        ).read()
