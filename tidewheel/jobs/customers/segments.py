"""Customer lifetime value and RFM (recency, frequency, monetary value) segmentation."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, lit, zeroifnull

from tidewheel.functions.time import DAY, elapsed_units, get_run_time
from tidewheel.operators.percentiles import count_and_rank, nearest_rank_percentile
from tidewheel.replay import CAPTURED_AT, load
from tidewheel.session import materialize

QUINTILES = (0.2, 0.4, 0.6, 0.8)

_RFM_COLUMNS = ["recency_days", "frequency", "lifetime_value"]


def segment_customers(
    transactions: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Score each RFM measure from 1 to 5 using exact quintiles. Ties get the same score."""
    now = get_run_time(as_of)
    customers = materialize(
        transactions.filter(
            col("user_id").isNotNull() & (col("transaction_time") <= now)
        )
        .groupBy(col("user_id").alias("customer_id"))
        .agg(
            zeroifnull(F.sum("amount")).alias("lifetime_value"),
            count("*").alias("frequency"),
            elapsed_units(F.max("transaction_time"), now, DAY)
            .cast("int")
            .alias("recency_days"),
        )
    )
    measure_values = customers.unpivot([], _RFM_COLUMNS, "measure", "value")
    # Safe to collect: four cut points for each of three measures, regardless of customer count.
    cut_points = dict(
        count_and_rank(measure_values, ["measure"], "value")
        .groupBy("measure")
        .agg(
            array(
                *(nearest_rank_percentile("value", quantile) for quantile in QUINTILES)
            )
        )
        .collect()
    )

    def count_cut_points_below(measure: str) -> Column:
        exceeded_flags = (
            (col(measure) > cut_point).cast("int")
            for cut_point in cut_points.get(measure, ())
        )
        return sum(exceeded_flags, lit(0))

    scores = {
        "recency_score": len(QUINTILES) + 1 - count_cut_points_below("recency_days"),
        "frequency_score": 1 + count_cut_points_below("frequency"),
        "spend_score": 1 + count_cut_points_below("lifetime_value"),
    }
    return customers.withColumns(scores).withColumn("segment", concat(*scores))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lifetime value and RFM segment of each paying customer in a dataset."""
    return segment_customers(load(spark, data_dir, "transactions"), CAPTURED_AT)
