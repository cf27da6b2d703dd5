"""Maintain the latest state of each order, by event time or by arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from tidewheel import schemas
from tidewheel.jobs.orders.events import TIME
from tidewheel.operators.compare import reconcile
from tidewheel.operators.latest import latest_by_key
from tidewheel.replay import Replay, load
from tidewheel.sinks.tables import KeyedTable, store
from tidewheel.sources import StreamSource, TableSource, read_stream, read_table
from tidewheel.streaming.job import JobConfig
from tidewheel.streaming.publish import merge_stream

KEY = ["order_id"]
VALUE_COLUMNS = [
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "order_status",
    TIME,
]


def look_up_orders(table: KeyedTable, requests: DataFrame) -> DataFrame:
    """Return the stored state for each order ID in `requests`, omitting unknown IDs."""
    return table.read(among=requests.select(*KEY).dropna().distinct()).drop(
        "log_offset"
    )


def compare_order_tables(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the orders that differ between two job outputs, to check a migration before cutover."""
    return reconcile(old, new, KEY, VALUE_COLUMNS).select(
        *KEY,
        "difference",
        array_join("changed_columns", ",").alias("changed_columns"),
        col("old.order_status").alias("old_status"),
        col("new.order_status").alias("new_status"),
    )


def run_orders_dedup_latest(
    spark: SparkSession, orders: StreamSource, job: JobConfig
) -> KeyedTable:
    """Deduplicate orders by event time, so a late older version never overwrites a newer one."""
    stream = read_stream(spark, orders, schemas.RAW_ORDERS).select(
        *KEY, *VALUE_COLUMNS, "log_offset"
    )
    return merge_stream(
        stream, job, KEY, lambda df: latest_by_key(df, KEY, [TIME, "log_offset"])
    )


def run_orders_materialized(
    spark: SparkSession, orders: StreamSource, job: JobConfig
) -> KeyedTable:
    """Upsert each order's latest state by log offset into a table `look_up_orders` can query."""
    stream = (
        read_stream(spark, orders, schemas.RAW_ORDERS)
        .dropna(subset=KEY)
        .selectExpr(*KEY, "customer_id", "order_status AS state", "log_offset")
    )
    return merge_stream(
        stream, job, KEY, lambda df: latest_by_key(df, KEY, ["log_offset"])
    )


def run_order_reconciliation(
    spark: SparkSession, old: TableSource, new: TableSource, output_path: str
) -> DataFrame:
    """Write the differences between two tables of current orders to a new table."""
    tables = (read_table(spark, source, schemas.RAW_ORDERS) for source in (old, new))
    return store(compare_order_tables(*tables), output_path)


def orders_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of every order in a dataset."""
    with Replay(spark, data_dir) as replay:
        return run_orders_dedup_latest(spark, replay["raw_orders"], replay.job).read()


def orders_materialized_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final state of the orders referenced by a dataset's transactions."""
    with Replay(spark, data_dir) as replay:
        table = run_orders_materialized(spark, replay["raw_orders"], replay.job)
    return look_up_orders(table, load(spark, data_dir, "transactions"))
