"""Page views by user region, using either the point-in-time region or the current one."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tidewheel import schemas
from tidewheel.functions.time import MINUTE, SECOND, floor_time, shift_time
from tidewheel.jobs.customers.profiles import enrich_from_profiles
from tidewheel.jobs.web.events import TIME, filter_by_event_type, read_clicks
from tidewheel.operators.joins import join_lookup
from tidewheel.operators.latest import latest_by_key
from tidewheel.operators.ordered import KeyedOrdering, running_last
from tidewheel.operators.windows import aggregate_windows
from tidewheel.plans.view import TimeBounds, IncrementalView
from tidewheel.replay import Replay
from tidewheel.sinks.tables import KeyedTable, Layout, Table
from tidewheel.sources import LookupLog, StreamSource, read_stream
from tidewheel.streaming.job import JobConfig
from tidewheel.streaming.maintain import maintain_views

LATENESS = 5 * SECOND
WINDOW = 5 * MINUTE

_USER_KEYS = ["user_id"]


def user_region_counts_view() -> IncrementalView:
    """Count page views per user, region and minute from the union of views and profile versions.

    A late-arriving profile version reassigns subsequent page views to its region. Each batch reads
    all profile versions for its users, but only the page views from the batch's earliest minutes
    onward. A minute stays open as long as any window containing it is open.
    """
    is_view = col("is_view")

    def count_by_region(df: DataFrame) -> DataFrame:
        ordering = KeyedOrdering.fit(df, _USER_KEYS, [TIME, "is_view", "log_offset"])
        return (
            ordering.scan(df, version=running_last(when(~is_view, struct("region"))))
            .filter(is_view & col("version.region").isNotNull())
            .groupBy(
                *_USER_KEYS, "version.region", floor_time(TIME, MINUTE).alias("minute")
            )
            .agg(F.sum("views").alias("views"))
        )

    def merge_duplicates(df: DataFrame) -> DataFrame:
        group_cols = [name for name in df.columns if name != "views"]
        return df.groupBy(*group_cols).agg(F.sum("views").alias("views"))

    def evict_expired(df: DataFrame, watermark: Column) -> DataFrame:
        is_expired = col(TIME) < floor_time(shift_time(watermark, -WINDOW), MINUTE)
        latest_versions = latest_by_key(
            df.filter(is_expired & ~is_view), _USER_KEYS, [TIME, "log_offset"]
        )
        return df.filter(~is_expired).unionByName(latest_versions)

    time_bounds = TimeBounds(
        TIME, "minute", before=None, after=WINDOW, lasting="NOT is_view"
    )
    return IncrementalView(
        count_by_region,
        _USER_KEYS,
        ["region", "minute"],
        time_bounds,
        combine=merge_duplicates,
        retain=evict_expired,
    )


def region_windows_view() -> IncrementalView:
    """Roll up `user_region_counts_view` by region into five-minute windows sliding every minute."""

    def sum_by_window(minute_counts: DataFrame) -> DataFrame:
        return aggregate_windows(
            minute_counts,
            ["region"],
            "minute",
            WINDOW,
            MINUTE,
            view_count=F.sum("views"),
        ).select("region", "window_start", "window_end", "view_count")

    return IncrementalView(
        sum_by_window,
        ["region"],
        ["window_start"],
        TimeBounds("minute", "window_start", after=WINDOW),
    )


def with_current_region(views: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left-join page views to current user profiles, adding `has_profile` and `region`."""
    regions = profiles.selectExpr(
        "customer_id AS user_id", "true AS has_profile", "region"
    )
    return join_lookup(views, regions, _USER_KEYS, "left").fillna(
        {"has_profile": False}
    )


def run_views_by_region(
    spark: SparkSession,
    clicks: StreamSource,
    changes: StreamSource,
    job: JobConfig,
    lateness: timedelta | None = LATENESS,
) -> KeyedTable:
    """Upsert sliding-window page view counts per region as JSON key-value records."""
    views = (
        filter_by_event_type(read_clicks(spark, clicks), "PAGE_VIEW")
        .dropna(subset=_USER_KEYS)
        .selectExpr(*_USER_KEYS, TIME, "true AS is_view", "1L AS views")
    )
    profile_versions = read_stream(spark, changes, schemas.PROFILE_CHANGES).selectExpr(
        "customer_id AS user_id",
        f"changed_at AS {TIME}",
        "log_offset",
        "false AS is_view",
        "IF(is_deleted, NULL, region) AS region",
    )
    stages = user_region_counts_view(), region_windows_view()
    return maintain_views(
        [views, profile_versions],
        job,
        *stages,
        time=TIME,
        lateness=lateness,
        layout=Layout.JSON_RECORDS,
    )


def run_page_views_current_region(
    spark: SparkSession, clicks: StreamSource, changes: LookupLog, job: JobConfig
) -> Table:
    """Append each page view, enriched with the user's region at processing time."""
    views = filter_by_event_type(read_clicks(spark, clicks), "PAGE_VIEW")
    views = views.select("event_id", *_USER_KEYS, "page_url", TIME)
    return enrich_from_profiles(
        views, "user_id", changes, ["region"], job, with_current_region
    )


def views_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return sliding-window page view counts by point-in-time region."""
    with Replay(spark, data_dir) as replay:
        sources = replay["clickstream"], replay["profile_changes"]
        return run_views_by_region(spark, *sources, replay.job, lateness=None).read()


def page_views_current_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return its page views with each user's latest region."""
    with Replay(spark, data_dir) as replay:
        sources = replay["clickstream"], replay["profile_changes"]
        return run_page_views_current_region(spark, *sources, replay.job).read()
