"""Helpers for the order event log, which has one row per status change."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tidewheel.functions.time import SECOND

TIME = "order_timestamp"
LATENESS = 5 * SECOND


def filter_new_orders(orders: DataFrame) -> DataFrame:
    """Return only the order creation events."""
    return orders.filter(col("order_status") == "CREATED")


def order_value() -> Column:
    """Return quantity times unit price without rounding, or null if either is null."""
    return col("quantity") * col("unit_price")
