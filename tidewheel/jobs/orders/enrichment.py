"""Enrich orders with current or point-in-time customer, product and activity data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from tidewheel import schemas
from tidewheel.functions.numbers import from_cents, to_cents
from tidewheel.functions.time import DAY, HOUR
from tidewheel.jobs.customers.profiles import enrich_from_profiles, with_profile_as_of
from tidewheel.jobs.orders.events import TIME, filter_new_orders
from tidewheel.operators.joins import join_lookup
from tidewheel.operators.temporal import RangeSum, look_up, range_sums, versions
from tidewheel.replay import Replay, load, get_table_path
from tidewheel.session import new_scratch_path
from tidewheel.sinks.tables import Table, store
from tidewheel.sources import (
    LookupLog,
    StreamSource,
    TableSource,
    read_stream,
    read_table,
)
from tidewheel.streaming.job import JobConfig

_CUSTOMER_KEY = ["customer_id"]
_ORDER_COLUMNS = ["log_offset", "order_id", *_CUSTOMER_KEY]
_ORDER_LINE_COLUMNS = [*_ORDER_COLUMNS, "product_id", "quantity", TIME]
_PROFILE_COLUMNS = ["customer_name", "segment", "region"]


def enrich_with_current(
    orders: DataFrame, profiles: DataFrame, products: DataFrame
) -> DataFrame:
    """Join order events to their current customer profile and product, dropping unmatched rows."""
    return (
        join_lookup(
            orders, profiles.select(*_CUSTOMER_KEY, *_PROFILE_COLUMNS), _CUSTOMER_KEY
        )
        .join(products, "product_id")
        .select(*_ORDER_LINE_COLUMNS, *_PROFILE_COLUMNS, "product_name", "category")
    )


def enrich_as_of(orders: DataFrame, profile_changes: DataFrame) -> DataFrame:
    """Join each order event to the customer profile version valid at its event time."""
    events = orders.select(*_ORDER_COLUMNS, TIME)
    return with_profile_as_of(
        events, profile_changes, "customer_id", TIME, ["customer_name", "segment"]
    )


def build_point_in_time_features(
    orders: DataFrame,
    clicks: DataFrame,
    transactions: DataFrame,
    profile_changes: DataFrame,
) -> DataFrame:
    """Compute customer features as of the time each order was placed, without leaking future data.

    The three histories are merged with the orders into one timeline and read in a single pass.
    """
    is_cart_add = col("event_type").eqNullSafe("ADD_TO_CART")
    click_features = range_sums(
        clicks.withColumnRenamed("user_id", "customer_id"),
        _CUSTOMER_KEY,
        "event_timestamp",
        web_events_1h=RangeSum(lit(1), HOUR),
        cart_adds_1h=RangeSum(is_cart_add.cast("int"), HOUR),
    )
    payment_features = range_sums(
        transactions.withColumnRenamed("user_id", "customer_id"),
        _CUSTOMER_KEY,
        "transaction_time",
        "log_offset",
        payments_30d=RangeSum(lit(1), 30 * DAY),
        spend_30d=RangeSum(to_cents("amount"), 30 * DAY),
    )
    profile = struct(when(~col("is_deleted"), col("segment")).alias("segment"))
    profile_versions = versions(
        profile_changes, _CUSTOMER_KEY, "changed_at", "log_offset", "profile", profile
    )

    new_orders = (
        filter_new_orders(orders)
        .dropna(subset=_CUSTOMER_KEY)
        .select(*_ORDER_COLUMNS, TIME)
    )
    return look_up(
        new_orders,
        _CUSTOMER_KEY,
        TIME,
        click_features,
        payment_features,
        profile_versions,
        row_id="log_offset",
    ).select(
        *_ORDER_COLUMNS,
        "web_events_1h",
        "cart_adds_1h",
        "payments_30d",
        from_cents("spend_30d").alias("spend_30d"),
        "profile.segment",
    )


def run_global_order_enrichment(
    spark: SparkSession,
    orders: StreamSource,
    profile_changes: LookupLog,
    products: TableSource,
    job: JobConfig,
) -> Table:
    """Append enriched orders. Spark broadcasts a lookup table only while it is small enough."""

    def enrich_batch(batch: DataFrame, profiles: DataFrame) -> DataFrame:
        return enrich_with_current(
            batch, profiles, read_table(spark, products, schemas.PRODUCTS)
        )

    stream = read_stream(spark, orders, schemas.RAW_ORDERS).select(*_ORDER_LINE_COLUMNS)
    return enrich_from_profiles(
        stream, "customer_id", profile_changes, _PROFILE_COLUMNS, job, enrich_batch
    )


def run_order_point_in_time_features(
    spark: SparkSession,
    orders: TableSource,
    clicks: TableSource,
    transactions: TableSource,
    profile_changes: TableSource,
    output_path: str,
) -> DataFrame:
    """Write the point-in-time features of every new order to a new feature table."""
    features = build_point_in_time_features(
        read_table(spark, orders, schemas.RAW_ORDERS),
        read_table(spark, clicks, schemas.CLICKSTREAM),
        read_table(spark, transactions, schemas.TRANSACTIONS),
        read_table(spark, profile_changes, schemas.PROFILE_CHANGES),
    )
    return store(features, output_path)


def global_order_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset's order events enriched with the final customer profile and the product."""
    with Replay(spark, data_dir) as replay:
        sources = replay["raw_orders"], replay["profile_changes"], replay["products"]
        return run_global_order_enrichment(spark, *sources, replay.job).read()


def orders_customer_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset's order events enriched with the customer profile as of event time."""
    return enrich_as_of(
        load(spark, data_dir, "raw_orders"), load(spark, data_dir, "profile_changes")
    )


def order_point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time features of every new order in a dataset."""
    table_names = ("raw_orders", "clickstream", "transactions", "profile_changes")
    sources = (get_table_path(data_dir, name) for name in table_names)
    return run_order_point_in_time_features(spark, *sources, new_scratch_path(spark))
