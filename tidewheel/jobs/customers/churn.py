"""Track changes in each customer's churn risk flag.

Churn risk is defined at each UTC midnight. The flag can change only at the first midnight after an
event, when that day's views leave the lookback window, or when a purchase exceeds the idle
threshold. Only those midnights are evaluated, and the state is one row per customer and active day.
"""

from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    expr,
    inline,
    lag,
    lit,
    struct,
    when,
)

from tidewheel import schemas
from tidewheel.functions.time import (
    DAY,
    MICROSECOND,
    ZERO,
    elapsed_units,
    is_due_between,
    floor_time,
    shift_time,
)
from tidewheel.jobs.customers.activity import CHURN_IDLE_DAYS, CHURN_MIN_VIEWS, LATENESS
from tidewheel.plans.view import IncrementalView
from tidewheel.replay import Replay
from tidewheel.sinks.tables import KeyedTable, Layout
from tidewheel.sources import StreamSource, read_stream
from tidewheel.streaming.job import JobConfig
from tidewheel.streaming.maintain import maintain_view_by_clock

# Replays simulate a month of inactivity after the end of the captured logs.
REPLAY_END_TIME = datetime(2025, 6, 1, tzinfo=UTC)

_CHANGE_COLUMNS = [
    "customer_id",
    "changed_at",
    "churn_risk_flag",
    "days_since_last_purchase",
    "page_views",
]


@dataclass(frozen=True)
class ChurnRules:
    """Churn risk thresholds.

    A customer is at risk if their last purchase was more than `idle_days` ago and they have fewer
    than `min_views` page views in the last `view_days`.
    """

    idle_days: int = CHURN_IDLE_DAYS
    min_views: int = CHURN_MIN_VIEWS
    view_days: int = 30


def extract_activity_events(
    clicks: DataFrame, transactions: DataFrame
) -> list[DataFrame]:
    """Return events with a customer ID, adding `midnight`: the event time rounded up to a UTC day."""

    def normalize_events(events: DataFrame, time_col: str, views: int) -> DataFrame:
        return events.filter("user_id IS NOT NULL").select(
            col("user_id").alias("customer_id"),
            col(time_col).alias("event_time"),
            floor_time(shift_time(time_col, DAY - MICROSECOND), DAY).alias("midnight"),
            lit(views).cast("bigint").alias("views"),
            lit(views == 0).alias("has_purchase"),
        )

    return [
        normalize_events(clicks, "event_timestamp", 1),
        normalize_events(transactions, "transaction_time", 0),
    ]


def churn_changes_view(rules: ChurnRules, now: datetime) -> IncrementalView:
    """Build an incremental view with one row per change in a customer's flag, up to `now`."""
    view_ttl = rules.view_days * DAY
    purchase_ttl = (rules.idle_days + 1) * DAY

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        aggregates = F.sum("views").alias("views"), bool_or("has_purchase").alias(
            "has_purchase"
        )
        return df.groupBy("customer_id", "midnight").agg(*aggregates)

    def build_evaluation_point(
        delay: timedelta, views_delta: Column, purchase_time: Column
    ) -> Column:
        changed_at = shift_time("midnight", delay).alias("changed_at")
        return struct(
            changed_at, views_delta.alias("views"), purchase_time.alias("purchase")
        )

    def detect_flag_changes(daily_activity: DataFrame) -> DataFrame:
        evaluation_points = array(
            build_evaluation_point(
                ZERO, col("views"), when(col("has_purchase"), col("midnight"))
            ),
            build_evaluation_point(view_ttl, -col("views"), lit(None)),
            build_evaluation_point(purchase_ttl, lit(0), lit(None)),
        )
        customer_window = Window.partitionBy("customer_id").orderBy("changed_at")
        idle_days = elapsed_units(
            F.max("purchase").over(customer_window), "changed_at", DAY
        ).cast("int")
        is_at_risk = expr(
            f"(days_since_last_purchase > {rules.idle_days} AND page_views < {rules.min_views})"
            " IS TRUE"
        )
        return (
            daily_activity.select("customer_id", inline(evaluation_points))
            .filter(col("changed_at") <= lit(now))
            .groupBy("customer_id", "changed_at")
            .agg(F.sum("views").alias("views"), F.max("purchase").alias("purchase"))
            .withColumn("days_since_last_purchase", idle_days)
            .withColumn("page_views", F.sum("views").over(customer_window))
            .withColumn("churn_risk_flag", is_at_risk)
            .withColumn(
                "former_flag",
                lag("churn_risk_flag", default=False).over(customer_window),
            )
            .filter("churn_risk_flag <> former_flag")
            .select(*_CHANGE_COLUMNS)
        )

    def filter_due_for_evaluation(
        daily_activity: DataFrame, since: Column, until: Column
    ) -> DataFrame:
        day_ended, views_expired, purchase_expired = (
            is_due_between("midnight", delay, since, until)
            for delay in (ZERO, view_ttl, purchase_ttl)
        )
        return daily_activity.filter(day_ended | views_expired | purchase_expired)

    def drop_expired_views(
        events: DataFrame, watermark: Column, _: DataFrame
    ) -> DataFrame:
        return events.filter(
            col("has_purchase") | (shift_time("midnight", view_ttl) >= watermark)
        )

    return IncrementalView(
        detect_flag_changes,
        scope=["customer_id"],
        identity=["changed_at"],
        combine=aggregate_by_day,
        admit=drop_expired_views,
        woken=filter_due_for_evaluation,
    )


def run_churn_risk_changes(
    spark: SparkSession,
    clicks: StreamSource,
    transactions: StreamSource,
    job: JobConfig,
    rules: ChurnRules = ChurnRules(),
    lateness: timedelta | None = LATENESS,
) -> KeyedTable:
    """Publish each change in a customer's churn risk, including those caused by inactivity alone.

    Records are keyed by customer and midnight, and retracted if a late event invalidates them.
    """
    streams = extract_activity_events(
        read_stream(spark, clicks, schemas.CLICKSTREAM),
        read_stream(spark, transactions, schemas.TRANSACTIONS),
    )
    view_factory = partial(churn_changes_view, rules)
    return maintain_view_by_clock(
        streams, job, view_factory, "event_time", lateness, Layout.JSON_RECORDS
    )


def churn_risk_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset followed by a month of inactivity and return all churn risk changes."""
    with Replay(spark, data_dir) as replay:
        sources = replay["clickstream"], replay["transactions"]
        for job in (replay.job, replace(replay.job, as_of=REPLAY_END_TIME)):
            changes = run_churn_risk_changes(spark, *sources, job, lateness=None)
    return changes.read()
