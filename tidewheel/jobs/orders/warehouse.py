"""Validate and enrich order events, load valid records and report data quality issues."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds

from tidewheel import schemas
from tidewheel.functions.columns import lookup_by_label, first_match
from tidewheel.functions.text import render_template
from tidewheel.functions.time import get_run_time
from tidewheel.jobs.orders.events import TIME, order_value
from tidewheel.operators.latest import latest_by_key
from tidewheel.replay import Replay, load
from tidewheel.session import cached
from tidewheel.sinks.tables import KeyedTable, Layout, Table
from tidewheel.sources import StreamSource, TableSource, read_stream, read_table
from tidewheel.streaming.job import JobConfig, run_stream
from tidewheel.streaming.publish import append_stream

# Description template for each issue type, showing the invalid value.
ISSUE_DESCRIPTIONS = {
    "INVALID_QUANTITY": "Quantity: {quantity}",
    "INVALID_PRICE": "Price: {unit_price}",
    "UNKNOWN_CUSTOMER": "Customer ID: {customer_id}",
    "UNKNOWN_PRODUCT": "Product ID: {product_id}",
}

_CUSTOMER_COLUMNS = ["customer_id", "customer_name", "email", "segment", "country"]
_PRODUCT_COLUMNS = ["product_id", "product_name", "category", "brand"]
_MONEY_TYPE = "decimal(10,2)"


def enrich_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich order events with customer and product details, amounts and an `issue_type`.

    `issue_type` is the first failed check, or null if none fails. A null quantity or price passes
    validation and results in null amounts.
    """
    issue_type = first_match(
        {
            "INVALID_QUANTITY": col("quantity") <= 0,
            "INVALID_PRICE": col("unit_price") <= 0,
            "UNKNOWN_CUSTOMER": col("known_customer").isNull(),
            "UNKNOWN_PRODUCT": col("known_product").isNull(),
        }
    )
    profit = col("quantity") * (col("unit_price") - col("cost"))
    return (
        orders.join(
            customers.selectExpr(*_CUSTOMER_COLUMNS, "true AS known_customer"),
            "customer_id",
            "left",
        )
        .join(
            products.selectExpr(*_PRODUCT_COLUMNS, "cost", "true AS known_product"),
            "product_id",
            "left",
        )
        .select(
            "log_offset",
            "order_id",
            TIME,
            *_CUSTOMER_COLUMNS,
            *_PRODUCT_COLUMNS,
            "quantity",
            "unit_price",
            order_value().try_cast(_MONEY_TYPE).alias("total_amount"),
            profit.try_cast(_MONEY_TYPE).alias("profit"),
            "order_status",
            issue_type.alias("issue_type"),
        )
    )


def filter_valid_orders(enriched_df: DataFrame) -> DataFrame:
    """Return the events that passed validation and have a non-null `order_id`."""
    return enriched_df.filter("issue_type IS NULL AND order_id IS NOT NULL").drop(
        "issue_type"
    )


def describe_issues(enriched_df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return one data quality issue record for each invalid event."""
    run_time = get_run_time(as_of)
    descriptions = {
        issue_type: render_template(template)
        for issue_type, template in ISSUE_DESCRIPTIONS.items()
    }
    return enriched_df.filter("issue_type IS NOT NULL").select(
        render_template("{order_id}-{epoch}", epoch=unix_seconds(run_time)).alias(
            "issue_id"
        ),
        "order_id",
        "issue_type",
        lookup_by_label("issue_type", descriptions).alias("issue_description"),
        run_time.alias("detected_at"),
    )


def _enrich_batch(
    batch_df: DataFrame, customers: TableSource, products: TableSource
) -> DataFrame:
    return enrich_orders(
        batch_df,
        read_table(batch_df.sparkSession, customers, schemas.CUSTOMERS),
        read_table(batch_df.sparkSession, products, schemas.PRODUCTS),
    )


def run_order_warehouse_load(
    spark: SparkSession,
    orders: StreamSource,
    customers: TableSource,
    products: TableSource,
    job: JobConfig,
) -> KeyedTable:
    """Upsert valid events into `<output>/facts` by order ID; append issues to `<output>/issues`."""
    fact_table = job.keyed_output(spark, ["order_id"], name="facts")
    issue_table = Table(spark, f"{job.output}/issues", layout=Layout.JSON_LINES)

    def deduplicate_orders(df: DataFrame) -> DataFrame:
        return latest_by_key(df, ["order_id"], ["log_offset"])

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_enrich_batch(batch_df, customers, products)) as enriched_df:
            fact_table.merge(
                filter_valid_orders(enriched_df), batch_id, deduplicate_orders
            )
            issue_table.write(describe_issues(enriched_df, job.as_of), batch_id)

    run_stream(read_stream(spark, orders, schemas.RAW_ORDERS), job, load_batch)
    return fact_table


def run_order_quality_issues(
    spark: SparkSession,
    orders: StreamSource,
    customers: TableSource,
    products: TableSource,
    job: JobConfig,
) -> Table:
    """Publish only the data quality issues as JSON, to monitor a feed without loading it."""

    def detect_issues(batch_df: DataFrame) -> DataFrame:
        return describe_issues(_enrich_batch(batch_df, customers, products), job.as_of)

    stream = read_stream(spark, orders, schemas.RAW_ORDERS)
    return append_stream(stream, job, detect_issues, Layout.JSON_LINES)


def order_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset's orders and return the resulting fact table."""
    with Replay(spark, data_dir) as replay:
        sources = replay["raw_orders"], replay["customers"], replay["products"]
        return (
            run_order_warehouse_load(spark, *sources, replay.job)
            .read()
            .drop("log_offset")
        )


def order_quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset's orders and return their data quality issues."""
    with Replay(spark, data_dir) as replay:
        sources = replay["raw_orders"], replay["customers"], replay["products"]
        return run_order_quality_issues(spark, *sources, replay.job).read()


def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all of a dataset's order events after enrichment, including invalid ones."""
    tables = (
        load(spark, data_dir, name) for name in ("raw_orders", "customers", "products")
    )
    return enrich_orders(*tables)
