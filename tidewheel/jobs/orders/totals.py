"""Aggregations over the order log: a running sum and a user-defined aggregate."""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from tidewheel import schemas
from tidewheel.functions.numbers import safe_divide
from tidewheel.jobs.orders.events import TIME, filter_new_orders
from tidewheel.operators.folds import Fold, fold_by_key, merge_by_key, register_fold
from tidewheel.replay import Replay, load
from tidewheel.sinks.tables import KeyedTable
from tidewheel.sources import StreamSource, read_stream
from tidewheel.streaming.job import JobConfig, run_stream
from tidewheel.streaming.publish import upsert_stream

_PRODUCT_KEY = ["product_id"]


def _merge_value_states(left: tuple, right: tuple) -> tuple:
    """Sum the order count, units and value, and keep the latest order's time, offset and ID."""
    if not (left[0] and right[0]):
        return left if left[0] else right
    latest = left if left[3:5] >= right[3:5] else right
    return left[0] + right[0], left[1] + right[1], left[2] + right[2], *latest[3:]


def _add_order(state: tuple, quantity: int, price: Decimal, *order: object) -> tuple:
    return _merge_value_states(state, (1, quantity, quantity * price, *order))


ORDER_VALUE = Fold(
    name="order_value",
    state_type="""
        order_count bigint, units bigint, total_value decimal(38,2),
        last_micros bigint, last_offset bigint, last_order_id string
    """,
    start=(0, 0, Decimal(0), None, None, None),
    add=_add_order,
    merge=_merge_value_states,
)


def select_value_inputs(orders: DataFrame) -> DataFrame:
    """Select the product key and the `ORDER_VALUE` input columns for each valid new order."""
    valid_orders = filter_new_orders(orders).filter(
        "product_id IS NOT NULL AND quantity > 0 AND unit_price > 0"
    )
    micros = unix_micros(TIME).alias("micros")
    return valid_orders.select(
        *_PRODUCT_KEY, "quantity", "unit_price", micros, "log_offset", "order_id"
    )


def aggregate_value_states(orders: DataFrame) -> DataFrame:
    """Aggregate valid new orders into one `ORDER_VALUE` state per product."""
    inputs = select_value_inputs(orders)
    return fold_by_key(inputs, _PRODUCT_KEY, inputs.columns[1:], ORDER_VALUE)


def finalize_product_values(states: DataFrame) -> DataFrame:
    """Derive the totals, quantity-weighted price and last order ID from each product's state."""
    return states.select(
        *_PRODUCT_KEY,
        "state.order_count",
        "state.units",
        "state.total_value",
        safe_divide("state.total_value", "state.units").alias("weighted_price"),
        "state.last_order_id",
    )


def run_order_value_states(
    spark: SparkSession, orders: StreamSource, job: JobConfig
) -> KeyedTable:
    """Merge each batch's partial aggregates into the stored per-product state."""
    table = job.keyed_output(spark, _PRODUCT_KEY)
    merge_states = partial(merge_by_key, keys=_PRODUCT_KEY, fold=ORDER_VALUE)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(aggregate_value_states(batch), batch_id, merge_states)

    run_stream(read_stream(spark, orders, schemas.RAW_ORDERS), job, process_batch)
    return table


def run_sum_odd_numbers(
    spark: SparkSession, orders: StreamSource, job: JobConfig
) -> KeyedTable:
    """Upsert the running sum of all odd quantities, including negative ones, under a single key."""
    odd_quantity_orders = read_stream(spark, orders, schemas.RAW_ORDERS).filter(
        col("quantity") % 2 != 0
    )
    total = odd_quantity_orders.agg(F.sum("quantity").alias("odd_sum")).withColumn(
        "total", lit("odd")
    )
    return upsert_stream(total, job, ["total"])


def sum_odd_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of the odd quantities in a dataset as a single row."""
    with Replay(spark, data_dir) as replay:
        return (
            run_sum_odd_numbers(spark, replay["raw_orders"], replay.job)
            .read()
            .drop("total")
        )


def order_value_custom_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a dataset's order value per product by calling the `order_value` aggregate in SQL."""
    register_fold(spark, ORDER_VALUE)
    states = spark.sql(
        """SELECT key AS product_id, order_value_merge(state) AS state
           FROM order_value_parts(TABLE({inputs})) GROUP BY key""",
        inputs=select_value_inputs(load(spark, data_dir, "raw_orders")),
    )
    return finalize_product_values(states)
