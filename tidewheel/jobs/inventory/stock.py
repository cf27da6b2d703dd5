"""Compute stock levels and demand from the stock movement log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from tidewheel import schemas
from tidewheel.functions.time import DAY, HOUR, floor_time
from tidewheel.operators.ordered import KeyedOrdering, running_max, running_sum
from tidewheel.operators.windows import assign_windows
from tidewheel.replay import Replay, load
from tidewheel.session import cached
from tidewheel.sinks.tables import KeyedTable, Layout, Table
from tidewheel.sources import StreamSource, read_stream
from tidewheel.streaming.job import JobConfig, run_stream
from tidewheel.streaming.publish import upsert_stream

ITEM_KEY = ["warehouse_id", "product_id"]
INBOUND_TYPES = ("RESTOCK", "RETURN")
OUTBOUND_TYPES = ("SALE", "ADJUSTMENT")

# Demand is the units sold in a one-day window, divided by the window length in hours.
DEMAND_WINDOW = DAY
DEMAND_WINDOW_HOURS = DEMAND_WINDOW // HOUR

_STOCK_LEVEL_COLUMNS = ["current_stock", "transaction_count", "last_update_time"]


def to_movement_totals(movements: DataFrame) -> DataFrame:
    """Convert each movement to a partial aggregate, dropping rows with a null item key.

    `sale_hour` and `units_sold` are set only for sales.
    """
    transaction_type = col("transaction_type")
    quantity = zeroifnull("quantity").cast("bigint")
    stock_delta = when(transaction_type.isin(*INBOUND_TYPES), quantity).when(
        transaction_type.isin(*OUTBOUND_TYPES), -quantity
    )
    is_sale = transaction_type.eqNullSafe("SALE")
    return movements.dropna(subset=ITEM_KEY).select(
        "log_offset",
        *ITEM_KEY,
        stock_delta.otherwise(0).alias("current_stock"),
        lit(1).cast("bigint").alias("transaction_count"),
        col("transaction_timestamp").alias("last_update_time"),
        when(is_sale, floor_time("transaction_timestamp", HOUR)).alias("sale_hour"),
        when(is_sale, quantity).alias("units_sold"),
    )


def hourly_totals(totals: DataFrame) -> DataFrame:
    """Aggregate totals by item and sale hour. Non-sale movements are grouped under a null hour."""
    return _aggregate_totals(
        totals, [*ITEM_KEY, "sale_hour"], F.sum("units_sold").alias("units_sold")
    )


def stock_levels(totals: DataFrame) -> DataFrame:
    """Return each item's stock, movement count and latest movement time."""
    return _aggregate_totals(totals, ITEM_KEY)


def aggregate_demand_windows(hourly_stats: DataFrame) -> DataFrame:
    """Aggregate each item's sales over one-day windows that slide hourly, omitting empty ones."""
    sales = hourly_stats.filter(col("sale_hour").isNotNull())
    return (
        assign_windows(sales, "sale_hour", DEMAND_WINDOW, HOUR)
        .groupBy(*ITEM_KEY, "window_start")
        .agg(
            F.sum("units_sold").alias("units_sold"),
            F.sum("transaction_count").alias("sale_count"),
        )
    )


def compute_running_levels(
    totals: DataFrame, initial_levels: DataFrame | None = None
) -> DataFrame:
    """Return the stock level after each movement in log order, starting from `initial_levels`."""
    df = totals.select(
        "log_offset",
        *ITEM_KEY,
        col("current_stock").alias("stock_change"),
        *_STOCK_LEVEL_COLUMNS,
    )
    if initial_levels is not None:
        # An initial level has a null offset, so it sorts before the item's movements.
        df = df.unionByName(initial_levels, allowMissingColumns=True)
    levels = KeyedOrdering.fit(df, ITEM_KEY, ["log_offset"]).scan(
        df,
        current_stock=running_sum("current_stock"),
        transaction_count=running_sum("transaction_count"),
        last_update_time=running_max("last_update_time"),
    )
    return levels.filter(col("log_offset").isNotNull())


def _aggregate_totals(
    totals: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    return totals.groupBy(*keys).agg(
        F.sum("current_stock").alias("current_stock"),
        F.sum("transaction_count").alias("transaction_count"),
        F.max("last_update_time").alias("last_update_time"),
        *extra_aggs,
    )


def run_current_inventory(
    spark: SparkSession, movements: StreamSource, job: JobConfig
) -> KeyedTable:
    """Upsert each item's current stock level. Late movements are never dropped."""
    totals = to_movement_totals(
        read_stream(spark, movements, schemas.INVENTORY_TRANSACTIONS)
    )
    return upsert_stream(stock_levels(totals), job, ITEM_KEY)


def run_inventory_stock_changelog(
    spark: SparkSession, movements: StreamSource, job: JobConfig
) -> Table:
    """Publish one keyed record with the updated stock level for every movement.

    The only state is each item's current level, so batches must arrive in log order.
    """
    changelog = Table(
        spark, job.output, ITEM_KEY, Layout.JSON_RECORDS, mirrors=job.mirrors
    )
    level_state = job.keyed_state(spark, "levels", ITEM_KEY)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            item_keys = batch.select(*ITEM_KEY).distinct()
            initial_levels = (
                level_state.read(batch_id - 1, among=item_keys)
                if batch_id > 0
                else None
            )
            changelog.write(compute_running_levels(batch, initial_levels), batch_id)
            level_state.merge(batch, batch_id, stock_levels)

    totals = to_movement_totals(
        read_stream(spark, movements, schemas.INVENTORY_TRANSACTIONS)
    )
    run_stream(
        totals.select("log_offset", *ITEM_KEY, *_STOCK_LEVEL_COLUMNS),
        job,
        process_batch,
    )
    return changelog


def inventory_stock_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock level after every movement in a dataset."""
    with Replay(spark, data_dir) as replay:
        movements = replay["inventory_transactions"]
        return run_inventory_stock_changelog(spark, movements, replay.job).read()


def current_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final stock of every item in a dataset, including items not in the catalogue."""
    return stock_levels(
        to_movement_totals(load(spark, data_dir, "inventory_transactions"))
    )


def demand_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sliding-window demand for every item in a dataset."""
    hourly_stats = hourly_totals(
        to_movement_totals(load(spark, data_dir, "inventory_transactions"))
    )
    return aggregate_demand_windows(hourly_stats).withColumn(
        "avg_daily_demand", col("units_sold") / DEMAND_WINDOW_HOURS
    )
