"""Build a customer 360 view from web visits, purchases and support tickets."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, zeroifnull

from tidewheel import schemas
from tidewheel.functions.numbers import decimal_literal, safe_divide, rounded_ratio
from tidewheel.functions.time import (
    DAY,
    SECOND,
    elapsed_units,
    floor_time,
    get_run_time,
    shift_time,
    utc_date,
)
from tidewheel.jobs.ingest.tickets import decode_valid_tickets
from tidewheel.operators.joins import join_lookup, union_by_name
from tidewheel.operators.latest import latest_by_key
from tidewheel.operators.windows import merge_by_pane
from tidewheel.plans.view import IncrementalView
from tidewheel.replay import CAPTURED_AT, Replay, load
from tidewheel.sinks.tables import KeyedTable, Layout
from tidewheel.sources import StreamSource, read_stream
from tidewheel.streaming.job import JobConfig
from tidewheel.streaming.maintain import maintain_view_by_clock

LATENESS = 10 * SECOND
WEB_LOOKBACK = 30 * DAY
# Sentinel for the days-since columns when there is no purchase or ticket timestamp.
NO_ACTIVITY_DAYS = 9999
CHURN_IDLE_DAYS = 90
CHURN_MIN_VIEWS = 5

_TIME_COLUMN = "active_at"
_MEASURE_AGGREGATES = {
    "page_views": F.sum,
    "transaction_count": F.sum,
    "priced_count": F.sum,
    "total_spend": F.sum,
    "max_transaction": F.max,
    "last_transaction_time": F.max,
    "total_tickets": F.sum,
    "high_priority_tickets": F.sum,
    "open_tickets": F.sum,
    "last_ticket_time": F.max,
}
_COUNT_COLUMNS = [
    "page_views",
    "transaction_count",
    "total_tickets",
    "high_priority_tickets",
    "open_tickets",
]


def build_channel_measures(
    clicks: DataFrame,
    transactions: DataFrame,
    records: DataFrame,
    as_of: datetime | None = None,
) -> list[DataFrame]:
    """Project web, purchase and support events to measures, returning one DataFrame per channel.

    Unioning and aggregating them replaces a three-way outer join and needs only one shuffle.
    """
    is_recent = col("event_timestamp") > shift_time(get_run_time(as_of), -WEB_LOOKBACK)
    web = clicks.filter(is_recent).selectExpr(
        "user_id AS customer_id",
        f"event_timestamp AS {_TIME_COLUMN}",
        "session_id",
        "1L AS page_views",
    )
    purchases = transactions.selectExpr(
        "user_id AS customer_id",
        f"transaction_time AS {_TIME_COLUMN}",
        "product_category",
        "1L AS transaction_count",
        "bigint(amount IS NOT NULL) AS priced_count",
        "amount AS total_spend",
        "amount AS max_transaction",
        "transaction_time AS last_transaction_time",
    )
    support = decode_valid_tickets(records).selectExpr(
        "customer_id",
        f"created_timestamp AS {_TIME_COLUMN}",
        "1L AS total_tickets",
        "bigint(priority = 'HIGH') AS high_priority_tickets",
        "bigint(status = 'OPEN') AS open_tickets",
        "created_timestamp AS last_ticket_time",
    )
    return [
        df.dropna(subset=["customer_id", _TIME_COLUMN])
        for df in (web, purchases, support)
    ]


def merge_touchpoints(rows: DataFrame) -> DataFrame:
    """Pre-aggregate to one row per customer, day and session or product category.

    Session and category stay in the grouping key so their distinct counts can be computed later.
    """
    keys = ["customer_id", "session_id", "product_category"]
    measures = {
        name: aggregate(name) for name, aggregate in _MEASURE_AGGREGATES.items()
    }
    touchpoints = merge_by_pane(rows, keys, _TIME_COLUMN, DAY, **measures)
    return touchpoints.withColumn(
        "total_spend", col("total_spend").cast("decimal(20,2)")
    )


def aggregate_daily_activity(touchpoints: DataFrame) -> DataFrame:
    """Aggregate to one row per customer and UTC day with activity in any channel."""
    return (
        touchpoints.groupBy(
            "customer_id", utc_date(_TIME_COLUMN).alias("activity_date")
        )
        .agg(
            count("session_id").alias("sessions"),
            count("product_category").alias("categories_purchased"),
            *(
                aggregate(name).alias(name)
                for name, aggregate in _MEASURE_AGGREGATES.items()
            ),
        )
        .fillna(0, _COUNT_COLUMNS)
    )


def build_customer_records(
    daily_activity: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Compute engagement, health and churn indicators from each customer's latest active day."""
    now = get_run_time(as_of)
    views = col("page_views")
    spend = zeroifnull("total_spend")
    avg_order_value = rounded_ratio(
        spend, greatest("priced_count", lit(1)), "decimal(10,2)"
    )
    active_days = (views > 0).cast("int")
    engagement = least(lit(100), views * decimal_literal(0.1) + col("sessions") * 2)
    health = (
        spend * decimal_literal(0.004)
        + active_days * decimal_literal(0.6)
        + 30
        - col("open_tickets") * 3
    )
    is_lapsed = elapsed_units("last_transaction_time", now, DAY) > CHURN_IDLE_DAYS

    def days_since(time_col: str) -> Column:
        return coalesce(elapsed_units(time_col, now, DAY), lit(NO_ACTIVITY_DAYS)).cast(
            "int"
        )

    return latest_by_key(daily_activity, ["customer_id"], ["activity_date"]).select(
        "customer_id",
        views.alias("total_page_views"),
        col("sessions").alias("total_sessions"),
        active_days.alias("active_days"),
        "transaction_count",
        spend.try_cast("decimal(18,2)").alias("total_lifetime_value"),
        avg_order_value.alias("avg_order_value"),
        col("categories_purchased").cast("int"),
        days_since("last_transaction_time").alias("days_since_last_purchase"),
        col("total_tickets").alias("total_support_tickets"),
        "high_priority_tickets",
        "open_tickets",
        days_since("last_ticket_time").alias("days_since_last_ticket"),
        engagement.cast("decimal(5,2)").alias("engagement_score"),
        health.try_cast("decimal(5,2)").alias("customer_health_score"),
        coalesce(is_lapsed & (views < CHURN_MIN_VIEWS), lit(False)).alias(
            "churn_risk_flag"
        ),
        now.alias("last_updated"),
    )


def customer_view(now: datetime) -> IncrementalView:
    """Build an incremental view of customer records as of `now`.

    Only each customer's latest active day is aggregated and retained in state.
    """

    def filter_latest_day(touchpoints: DataFrame) -> DataFrame:
        with_day = touchpoints.withColumn("_day", floor_time(_TIME_COLUMN, DAY))
        latest_days = with_day.groupBy("customer_id").agg(F.max("_day").alias("_day"))
        return join_lookup(
            with_day, latest_days, ["customer_id", "_day"], "left_semi"
        ).drop("_day")

    def filter_recency_changed(
        touchpoints: DataFrame, since: Column, until: Column
    ) -> DataFrame:
        purchase_recency_changed, ticket_recency_changed = (
            elapsed_units(time_col, since, DAY) != elapsed_units(time_col, until, DAY)
            for time_col in ("last_transaction_time", "last_ticket_time")
        )
        return touchpoints.filter(purchase_recency_changed | ticket_recency_changed)

    return IncrementalView(
        lambda touchpoints: build_customer_records(
            aggregate_daily_activity(filter_latest_day(touchpoints)), now
        ),
        scope=["customer_id"],
        combine=merge_touchpoints,
        prune=filter_latest_day,
        admit=lambda rows, watermark, _: rows.filter(
            col(_TIME_COLUMN) >= floor_time(watermark, DAY)
        ),
        woken=filter_recency_changed,
    )


def run_customer_360(
    spark: SparkSession,
    clicks: StreamSource,
    transactions: StreamSource,
    records: StreamSource,
    job: JobConfig,
    lateness: timedelta | None = LATENESS,
) -> KeyedTable:
    """Upsert a customer's JSON record on new activity or when a days-since value increases."""
    streams = build_channel_measures(
        read_stream(spark, clicks, schemas.CLICKSTREAM),
        read_stream(spark, transactions, schemas.TRANSACTIONS),
        read_stream(spark, records, schemas.TOPIC_RECORDS),
        job.as_of,
    )
    return maintain_view_by_clock(
        streams, job, customer_view, _TIME_COLUMN, lateness, Layout.JSON_RECORDS
    )


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return the final record for each customer."""
    with Replay(spark, data_dir) as replay:
        sources = replay["clickstream"], replay["transactions"], replay["topic_records"]
        return run_customer_360(spark, *sources, replay.job, lateness=None).read()


def customer_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset's web, purchase and support metrics per customer and day."""
    sources = (
        load(spark, data_dir, name)
        for name in ("clickstream", "transactions", "topic_records")
    )
    return aggregate_daily_activity(
        merge_touchpoints(union_by_name(*build_channel_measures(*sources, CAPTURED_AT)))
    ).select(
        "customer_id",
        "activity_date",
        "page_views",
        "sessions",
        "transaction_count",
        col("total_spend").cast("decimal(20,2)"),
        safe_divide("total_spend", "priced_count").alias("avg_transaction_value"),
        "max_transaction",
        "categories_purchased",
        "last_transaction_time",
        "total_tickets",
        "high_priority_tickets",
        "open_tickets",
        "last_ticket_time",
    )
