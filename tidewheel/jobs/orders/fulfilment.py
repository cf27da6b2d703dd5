"""Track each order's payment and shipping SLA status from its events, payments and shipments."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, zeroifnull

from tidewheel import schemas
from tidewheel.functions.columns import first_match
from tidewheel.functions.time import HOUR, is_due_between, shift_time
from tidewheel.jobs.orders.events import TIME, order_value
from tidewheel.jobs.orders.matching import SHIPMENTS_TOPIC
from tidewheel.plans.view import IncrementalView
from tidewheel.replay import Replay
from tidewheel.sinks.tables import KeyedTable
from tidewheel.sources import StreamSource, read_stream
from tidewheel.sources.records import readable_json
from tidewheel.streaming.job import JobConfig
from tidewheel.streaming.maintain import maintain_view_by_clock

VOID_STATUSES = ("CANCELLED", "FAILED")

_MONEY_TYPE = "decimal(20,2)"


def extract_order_facts(
    orders: DataFrame, transactions: DataFrame, records: DataFrame
) -> list[DataFrame]:
    """Project each input to per-order facts that can be merged regardless of arrival order."""
    status = col("order_status")
    creation = struct(TIME, "log_offset", "customer_id", order_value().alias("amount"))
    events = orders.select(
        "order_id",
        when(status == "CREATED", creation).alias("creation"),
        struct(TIME, "log_offset", status).alias("latest"),
        when(status == "SHIPPED", col(TIME)).alias("shipped_at"),
    )
    payments = transactions.selectExpr(
        "order_id",
        "transaction_id",
        "IF(transaction_id IS NULL, NULL, struct(log_offset, amount)) AS payment",
        "IF(transaction_id IS NULL, amount, NULL) AS paid_without_id",
    )
    shipments = readable_json(records, SHIPMENTS_TOPIC, "order_id string").selectExpr(
        "order_id", "record_time AS shipped_at"
    )
    return [df.filter("order_id IS NOT NULL") for df in (events, payments, shipments)]


def fulfilment_view(ship_within: timedelta, now: datetime) -> IncrementalView:
    """Build a view with one row per created order. Payments are deduplicated by transaction ID."""

    def build_lifecycle_aggs() -> list[Column]:
        earliest_aggs = [F.min(name).alias(name) for name in ("creation", "shipped_at")]
        return [*earliest_aggs, F.max("latest").alias("latest")]

    def merge_facts(facts: DataFrame) -> DataFrame:
        return facts.groupBy("order_id", "transaction_id").agg(
            *build_lifecycle_aggs(),
            F.min("payment").alias("payment"),
            F.sum("paid_without_id").cast(_MONEY_TYPE).alias("paid_without_id"),
        )

    def compute_fulfilment_status(facts: DataFrame) -> DataFrame:
        paid_amount = zeroifnull(F.sum(coalesce("payment.amount", "paid_without_id")))
        deadline = shift_time(f"creation.{TIME}", ship_within)
        status_conditions = {
            "ON_TIME": col("shipped_at") <= deadline,
            "LATE": col("shipped_at") > deadline,
            "VOID": col("latest.order_status").isin(*VOID_STATUSES),
            "OVERDUE": deadline < lit(now),
        }
        return (
            facts.groupBy("order_id")
            .agg(
                *build_lifecycle_aggs(),
                paid_amount.cast(_MONEY_TYPE).alias("paid_amount"),
            )
            .filter("creation IS NOT NULL")
            .select(
                "order_id",
                "creation.customer_id",
                col(f"creation.{TIME}").alias("created_at"),
                col("creation.amount").alias("order_amount"),
                "latest.order_status",
                "paid_amount",
                "shipped_at",
                first_match(status_conditions, default="PENDING").alias(
                    "shipping_status"
                ),
            )
        )

    def filter_due_orders(facts: DataFrame, since: Column, until: Column) -> DataFrame:
        return facts.filter(
            is_due_between(f"creation.{TIME}", ship_within, since, until)
        )

    return IncrementalView(
        compute_fulfilment_status,
        ["order_id"],
        combine=merge_facts,
        woken=filter_due_orders,
    )


def run_order_fulfilment_status(
    spark: SparkSession,
    orders: StreamSource,
    transactions: StreamSource,
    records: StreamSource,
    job: JobConfig,
    ship_within: timedelta = HOUR,
) -> KeyedTable:
    """Upsert each order's payment and shipping status.

    A pending order becomes overdue once its deadline passes, even if it receives no new events.
    """
    streams = extract_order_facts(
        read_stream(spark, orders, schemas.RAW_ORDERS),
        read_stream(spark, transactions, schemas.TRANSACTIONS),
        read_stream(spark, records, schemas.TOPIC_RECORDS),
    )
    return maintain_view_by_clock(streams, job, partial(fulfilment_view, ship_within))


def order_fulfilment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final fulfilment status of every order in a dataset."""
    with Replay(spark, data_dir) as replay:
        sources = replay["raw_orders"], replay["transactions"], replay["topic_records"]
        return run_order_fulfilment_status(spark, *sources, replay.job).read()
