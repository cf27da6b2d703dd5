"""Reorder alerts and the stock dashboard."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    unix_seconds,
    when,
    zeroifnull,
)

from tidewheel import schemas
from tidewheel.functions.columns import first_match
from tidewheel.functions.numbers import decimal_literal, rounded_ratio
from tidewheel.functions.text import render_template
from tidewheel.functions.time import HOUR, SECOND, floor_time, get_run_time, shift_time
from tidewheel.jobs.inventory.stock import (
    DEMAND_WINDOW_HOURS,
    DEMAND_WINDOW,
    ITEM_KEY,
    aggregate_demand_windows,
    hourly_totals,
    to_movement_totals,
    stock_levels,
)
from tidewheel.plans.view import IncrementalView
from tidewheel.replay import Replay, load
from tidewheel.sinks.tables import KeyedTable, Layout, Transform
from tidewheel.sources import StreamSource, TableSource, read_stream, read_table
from tidewheel.streaming.job import JobConfig
from tidewheel.streaming.maintain import maintain_view_by_clock

LATENESS = 5 * SECOND
# The days of supply reported for an item without demand.
MAX_DAYS_OF_SUPPLY = 999

_REPORT_DECIMAL_TYPE = "decimal(10,2)"
_TIME_COLUMN = "last_update_time"


@dataclass(frozen=True)
class StockRules:
    """Thresholds for alert priority, overstock and reorder quantity.

    With `latest_demand_only`, an item gets a single alert based on its latest completed demand
    window, instead of one alert for every window in which it was sold.
    """

    urgent_days: float = 2
    high_priority_days: float = 5
    days_to_cover: int = 7
    overstock_factor: int = 3
    latest_demand_only: bool = False


def get_stock_with_latest_demand(
    hourly_stats: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return each item's stock and units sold in its latest non-empty window ended by `as_of`."""
    current_hour = floor_time(get_run_time(as_of), HOUR)
    past_sale_hour = when(col("sale_hour") < current_hour, col("sale_hour"))
    last_sale_hour = F.max(past_sale_hour).over(Window.partitionBy(*ITEM_KEY))
    window_start = when(
        last_sale_hour.isNotNull(),
        least(last_sale_hour, shift_time(current_hour, -DEMAND_WINDOW)),
    )
    in_window = past_sale_hour >= col("window_start")
    return (
        hourly_stats.withColumn("window_start", window_start)
        .groupBy(*ITEM_KEY, "window_start")
        .agg(
            F.sum("current_stock").alias("current_stock"),
            F.sum(when(in_window, col("units_sold")).otherwise(0)).alias("units_sold"),
        )
    )


def recommend_reorders(
    hourly_stats: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    rules: StockRules = StockRules(),
    as_of: datetime | None = None,
) -> DataFrame:
    """Return prioritised reorder alerts for items below their minimum stock level.

    Items with an unknown product or warehouse are excluded.
    """

    def filter_low_stock(levels: DataFrame) -> DataFrame:
        enriched_levels = levels.join(products, "product_id").join(
            warehouses, "warehouse_id"
        )
        return enriched_levels.filter(col("current_stock") < col("min_stock_level"))

    if rules.latest_demand_only:
        low_stock_demand = filter_low_stock(
            get_stock_with_latest_demand(hourly_stats, as_of)
        )
    else:
        low_stock_items = filter_low_stock(stock_levels(hourly_stats))
        demand = aggregate_demand_windows(
            hourly_stats.join(low_stock_items, ITEM_KEY, "left_semi")
        )
        low_stock_demand = low_stock_items.join(demand, ITEM_KEY, "left").fillna(
            {"units_sold": 0}
        )

    def is_supply_below(days: float) -> Column:
        units_sold = col("units_sold")
        is_below_threshold = (
            col("current_stock") * DEMAND_WINDOW_HOURS
            < decimal_literal(days) * units_sold
        )
        return when(units_sold > 0, is_below_threshold).otherwise(
            MAX_DAYS_OF_SUPPLY < days
        )

    now = get_run_time(as_of)
    projected_demand = expr(
        f"units_sold * {rules.days_to_cover} div {DEMAND_WINDOW_HOURS}"
    )
    priority = first_match(
        {
            "URGENT": is_supply_below(rules.urgent_days),
            "HIGH": is_supply_below(rules.high_priority_days),
        },
        default="NORMAL",
    )
    return low_stock_demand.select(
        render_template(
            "{warehouse_id}-{product_id}-{epoch}", epoch=unix_seconds(now)
        ).alias("alert_id"),
        "warehouse_id",
        "warehouse_name",
        "product_id",
        "product_name",
        "current_stock",
        "min_stock_level",
        greatest(zeroifnull("reorder_quantity"), projected_demand).alias(
            "recommended_quantity"
        ),
        _days_of_supply().alias("days_until_stockout"),
        priority.alias("priority"),
        now.alias("created_at"),
        "window_start",
    )


def build_stock_dashboard(
    hourly_stats: DataFrame,
    products: DataFrame,
    rules: StockRules = StockRules(),
    as_of: datetime | None = None,
) -> DataFrame:
    """Return stock, demand, days of supply and status for each item in the product catalogue."""
    stock = col("current_stock")
    min_stock = col("min_stock_level").cast("bigint")
    status = first_match(
        {
            "OUT_OF_STOCK": stock == 0,
            "LOW_STOCK": stock < min_stock,
            "OVERSTOCK": stock > min_stock * rules.overstock_factor,
        },
        default="NORMAL",
    )
    return (
        get_stock_with_latest_demand(hourly_stats, as_of)
        .join(products, "product_id")
        .select(
            *ITEM_KEY,
            "current_stock",
            rounded_ratio(
                "units_sold", lit(DEMAND_WINDOW_HOURS), _REPORT_DECIMAL_TYPE
            ).alias("avg_daily_demand"),
            _days_of_supply().alias("days_of_supply"),
            status.alias("stock_status"),
            get_run_time(as_of).alias("last_updated"),
        )
    )


def _days_of_supply() -> Column:
    days = rounded_ratio(
        col("current_stock") * DEMAND_WINDOW_HOURS, "units_sold", _REPORT_DECIMAL_TYPE
    )
    return when(col("units_sold") > 0, days).otherwise(
        lit(MAX_DAYS_OF_SUPPLY).cast(_REPORT_DECIMAL_TYPE)
    )


def _stock_view(compute: Transform, **view_options: object) -> IncrementalView:
    """Build an incremental view over per-item totals.

    Stock is not windowed, so a movement counts towards it no matter how late it arrives.
    """

    def nullify_late_demand(
        totals: DataFrame, watermark: Column, _: DataFrame
    ) -> DataFrame:
        is_window_open = shift_time("sale_hour", DEMAND_WINDOW) >= watermark
        demand_columns = {
            name: when(is_window_open, col(name))
            for name in ("sale_hour", "units_sold")
        }
        return totals.withColumns(demand_columns)

    def filter_affected_hours(
        hourly_stats: DataFrame, since: Column, now: Column
    ) -> DataFrame:
        since = floor_time(since, HOUR)
        now = floor_time(now, HOUR)
        sale_hour = col("sale_hour")
        return hourly_stats.filter(
            (since < now)
            & (sale_hour >= shift_time(since, -DEMAND_WINDOW))
            & (sale_hour < now)
        )

    return IncrementalView(
        compute,
        scope=ITEM_KEY,
        combine=hourly_totals,
        admit=nullify_late_demand,
        woken=filter_affected_hours,
        **view_options,
    )


def _read_movement_totals(spark: SparkSession, movements: StreamSource) -> DataFrame:
    stream = read_stream(spark, movements, schemas.INVENTORY_TRANSACTIONS)
    return to_movement_totals(stream).drop("log_offset")


def run_inventory_reorder_alerts(
    spark: SparkSession,
    movements: StreamSource,
    products: TableSource,
    warehouses: TableSource,
    job: JobConfig,
    rules: StockRules = StockRules(),
    lateness: timedelta | None = LATENESS,
) -> KeyedTable:
    """Publish reorder alerts as JSON records, and retract them when the item is restocked."""

    def build_alerts_view(now: datetime) -> IncrementalView:
        def compute_alerts(hourly_stats: DataFrame) -> DataFrame:
            product_lookup = read_table(spark, products, schemas.PRODUCTS)
            warehouse_lookup = read_table(spark, warehouses, schemas.WAREHOUSES)
            return recommend_reorders(
                hourly_stats, product_lookup, warehouse_lookup, rules, now
            )

        return _stock_view(
            compute_alerts, identity=["window_start"], stamps=["alert_id", "created_at"]
        )

    totals = _read_movement_totals(spark, movements)
    return maintain_view_by_clock(
        totals, job, build_alerts_view, _TIME_COLUMN, lateness, Layout.JSON_LINES
    )


def run_inventory_dashboard(
    spark: SparkSession,
    movements: StreamSource,
    products: TableSource,
    job: JobConfig,
    rules: StockRules = StockRules(),
    lateness: timedelta | None = LATENESS,
) -> KeyedTable:
    """Upsert an item's dashboard row on each stock movement or when its demand window advances."""

    def build_dashboard_view(now: datetime) -> IncrementalView:
        def compute_dashboard(hourly_stats: DataFrame) -> DataFrame:
            return build_stock_dashboard(
                hourly_stats, read_table(spark, products, schemas.PRODUCTS), rules, now
            )

        return _stock_view(compute_dashboard)

    return maintain_view_by_clock(
        _read_movement_totals(spark, movements),
        job,
        build_dashboard_view,
        _TIME_COLUMN,
        lateness,
    )


def _load_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive one warehouse per row of the dataset's `nation` table."""
    return load(spark, data_dir, "nation").select(
        render_template("WH-{n_nationkey}").alias("warehouse_id"),
        col("n_name").alias("warehouse_name"),
    )


def inventory_reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reorder alerts active at the end of a dataset, one per item and demand window."""
    return _replay_alerts(spark, data_dir, StockRules())


def reorder_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset's final recommendation for each low-stock item, using its latest demand."""
    return _replay_alerts(spark, data_dir, StockRules(latest_demand_only=True))


def _replay_alerts(spark: SparkSession, data_dir: str, rules: StockRules) -> DataFrame:
    with Replay(spark, data_dir) as replay:
        sources = (
            replay["inventory_transactions"],
            replay["products"],
            _load_warehouses(spark, data_dir),
        )
        alerts = run_inventory_reorder_alerts(
            spark, *sources, replay.job, rules, lateness=None
        )
    return alerts.read().drop("window_start")


def inventory_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final stock dashboard for a dataset."""
    with Replay(spark, data_dir) as replay:
        sources = replay["inventory_transactions"], replay["products"]
        return run_inventory_dashboard(
            spark, *sources, replay.job, lateness=None
        ).read()
