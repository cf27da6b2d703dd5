"""Revenue per region, category, payment method and store. Includes refunds; ignores currency."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tidewheel import schemas
from tidewheel.functions.numbers import safe_divide
from tidewheel.functions.time import (
    MINUTE,
    SECOND,
    floor_time,
    get_run_time,
    shift_time,
)
from tidewheel.operators.ordered import KeyedOrdering, running_sum
from tidewheel.operators.windows import aggregate_windows, merge_by_pane
from tidewheel.plans.view import TimeBounds, IncrementalView
from tidewheel.replay import Replay, load
from tidewheel.sinks.tables import KeyedTable
from tidewheel.sources import StreamSource, read_stream
from tidewheel.streaming.job import JobConfig, apply_watermark
from tidewheel.streaming.maintain import maintain_views
from tidewheel.streaming.publish import upsert_stream

TIME = "transaction_time"
LATENESS = 5 * SECOND
CATEGORY_WINDOW = 5 * MINUTE
STORE_WINDOW = 5 * MINUTE


def aggregate_region_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate transaction count, revenue, average value and units sold per region and minute."""
    return aggregate_windows(
        sales,
        ["region"],
        TIME,
        MINUTE,
        transaction_count=count("*"),
        total_revenue=F.sum("amount"),
        avg_transaction_value=safe_divide(F.sum("amount"), count("amount")),
        total_units_sold=F.sum("quantity"),
    )


def aggregate_category_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate revenue and count per category over five-minute windows sliding every minute."""
    return aggregate_windows(
        sales,
        ["product_category"],
        TIME,
        CATEGORY_WINDOW,
        MINUTE,
        category_revenue=F.sum("amount"),
        sales_count=count("*"),
    )


def aggregate_payment_methods(sales: DataFrame) -> DataFrame:
    """Aggregate transaction count and total amount per payment method and minute."""
    return aggregate_windows(
        sales,
        ["payment_method"],
        TIME,
        MINUTE,
        transaction_count=count("*"),
        total_amount=F.sum("amount"),
    ).drop("window_end")


def to_sale_totals(sales: DataFrame) -> DataFrame:
    """Convert each sale to a partial aggregate for `dashboard_view` and `store_ranking_view`."""
    return sales.select(
        col("merchant_id").alias("store_id"),
        "region",
        "product_category",
        TIME,
        lit(1).cast("bigint").alias("sales_count"),
        col("amount").isNotNull().cast("bigint").alias("priced_count"),
        col("amount").alias("total_revenue"),
        col("amount").alias("max_sale"),
    )


def dashboard_view(as_of: datetime | None = None) -> IncrementalView:
    """Build a long-format view of region and category revenue from shared per-minute totals."""

    def build_metric(
        totals: DataFrame, name: str, dimension_key: str, column: str, window: timedelta
    ) -> DataFrame:
        revenue = F.sum("total_revenue").cast("decimal(18,2)")
        return aggregate_windows(
            totals,
            [column],
            TIME,
            window,
            MINUTE,
            value=revenue,
            count=F.sum("sales_count"),
        ).select(
            lit(name).alias("metric_name"),
            lit(dimension_key).alias("dimension_key"),
            col(column).alias("dimension_value"),
            col("value").alias("metric_value"),
            col("count").alias("metric_count"),
            "window_start",
            "window_end",
            get_run_time(as_of).alias("updated_at"),
        )

    def compute_metrics(totals: DataFrame) -> DataFrame:
        return build_metric(
            totals, "revenue_by_region", "region", "region", MINUTE
        ).unionByName(
            build_metric(
                totals,
                "top_categories",
                "category",
                "product_category",
                CATEGORY_WINDOW,
            )
        )

    return IncrementalView(
        compute_metrics,
        scope=[],
        identity=["metric_name", "dimension_value", "window_start"],
        horizon=TimeBounds(TIME, "window_end", before=CATEGORY_WINDOW),
        combine=lambda totals: _aggregate_totals(
            totals, ["region", "product_category"], MINUTE
        ),
        stamps=["updated_at"],
    )


def store_ranking_view() -> IncrementalView:
    """Build a view ranking all stores by revenue, across regions, in each five-minute window."""

    def rank_stores(store_totals: DataFrame) -> DataFrame:
        store_totals = store_totals.withColumn(
            "window_start", floor_time(TIME, STORE_WINDOW)
        )
        sort_keys = [-col("total_revenue"), col("store_id"), col("region")]
        nulls_last_keys = [expr for key in sort_keys for expr in (key.isNull(), key)]
        ordering = KeyedOrdering.fit(store_totals, ["window_start"], nulls_last_keys)
        return ordering.scan(store_totals, revenue_rank=running_sum(lit(1))).select(
            "store_id",
            "region",
            "sales_count",
            "total_revenue",
            safe_divide("total_revenue", "priced_count").alias("avg_sale"),
            "max_sale",
            "revenue_rank",
            "window_start",
            shift_time("window_start", STORE_WINDOW).alias("window_end"),
        )

    return IncrementalView(
        rank_stores,
        scope=[],
        identity=["store_id", "region", "window_start"],
        horizon=TimeBounds(TIME, "window_start", after=STORE_WINDOW),
        combine=lambda totals: _aggregate_totals(
            totals, ["store_id", "region"], STORE_WINDOW
        ),
    )


def _aggregate_totals(
    totals: DataFrame, keys: list[str], pane_size: timedelta
) -> DataFrame:
    return merge_by_pane(
        totals,
        keys,
        TIME,
        pane_size,
        sales_count=F.sum("sales_count"),
        priced_count=F.sum("priced_count"),
        total_revenue=F.sum("total_revenue").cast("decimal(20,2)"),
        max_sale=F.max("max_sale"),
    )


def run_sales_dashboard_metrics(
    spark: SparkSession,
    sales: StreamSource,
    job: JobConfig,
    lateness: timedelta | None = LATENESS,
) -> KeyedTable:
    """Append revenue per region and sliding-window revenue per category to one metrics table."""
    totals = to_sale_totals(read_stream(spark, sales, schemas.TRANSACTIONS)).drop(
        "store_id"
    )
    view = dashboard_view(job.as_of)
    return maintain_views(
        totals, job, view, time=TIME, lateness=lateness, closed_only=True
    )


def run_revenue_by_region(
    spark: SparkSession,
    sales: StreamSource,
    job: JobConfig,
    lateness: timedelta | None = LATENESS,
) -> KeyedTable:
    """Upsert per-minute sales metrics for each region."""
    stream = apply_watermark(
        read_stream(spark, sales, schemas.TRANSACTIONS), TIME, lateness
    )
    return upsert_stream(
        aggregate_region_revenue(stream), job, ["region", "window_start"]
    )


def run_payment_distribution(
    spark: SparkSession,
    sales: StreamSource,
    job: JobConfig,
    lateness: timedelta | None = LATENESS,
) -> KeyedTable:
    """Upsert per-minute sales metrics for each payment method."""
    stream = apply_watermark(
        read_stream(spark, sales, schemas.TRANSACTIONS), TIME, lateness
    )
    return upsert_stream(
        aggregate_payment_methods(stream), job, ["payment_method", "window_start"]
    )


def run_store_performance(
    spark: SparkSession,
    sales: StreamSource,
    job: JobConfig,
    lateness: timedelta | None = LATENESS,
) -> KeyedTable:
    """Incrementally maintain the store ranking for each five-minute window."""
    totals = to_sale_totals(read_stream(spark, sales, schemas.TRANSACTIONS)).drop(
        "product_category"
    )
    return maintain_views(
        totals, job, store_ranking_view(), time=TIME, lateness=lateness
    )


def sales_dashboard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return the final metrics table."""
    with Replay(spark, data_dir) as replay:
        return run_sales_dashboard_metrics(
            spark, replay["transactions"], replay.job, None
        ).read()


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return sales metrics per region and minute."""
    with Replay(spark, data_dir) as replay:
        return run_revenue_by_region(
            spark, replay["transactions"], replay.job, None
        ).read()


def payment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return sales metrics per payment method and minute."""
    with Replay(spark, data_dir) as replay:
        return run_payment_distribution(
            spark, replay["transactions"], replay.job, None
        ).read()


def store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return the store ranking for each five-minute window."""
    with Replay(spark, data_dir) as replay:
        return run_store_performance(
            spark, replay["transactions"], replay.job, None
        ).read()


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset's sliding-window revenue for all categories; callers select the top N."""
    return aggregate_category_revenue(load(spark, data_dir, "transactions"))
