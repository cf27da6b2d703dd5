"""Revenue over caller-defined windows; by default trading shifts and calendar months."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array, coalesce, count, lit, trunc, when

from tidewheel import schemas
from tidewheel.functions.time import (
    DAY,
    HOUR,
    floor_time,
    shift_time,
    utc_date,
    utc_midnight,
)
from tidewheel.operators.windows import (
    WindowAssigner,
    aggregate_custom_windows,
    named_window,
)
from tidewheel.replay import Replay
from tidewheel.sinks.tables import KeyedTable
from tidewheel.sources import StreamSource, read_stream
from tidewheel.streaming.job import JobConfig
from tidewheel.streaming.publish import upsert_stream

# Start and end of each shift, in hours after midnight UTC on the date its trading day begins.
SHIFTS = {"MORNING": (6, 11), "DAY": (11, 17), "EVENING": (17, 23), "NIGHT": (23, 30)}


def shift_and_month(time: Column) -> Column:
    """Assign a timestamp to its trading shift and calendar month. Implements `WindowAssigner`."""
    day_start_offset = min(start for start, _ in SHIFTS.values()) * HOUR
    trading_day = floor_time(shift_time(time, -day_start_offset), DAY)
    shift_windows = []
    for name, hours in SHIFTS.items():
        start, end = (shift_time(trading_day, hour * HOUR) for hour in hours)
        shift_windows.append(when(time < end, named_window(lit(name), start, end)))

    month_start = trunc(utc_date(time), "month")
    month_bounds = utc_midnight(month_start), utc_midnight(add_months(month_start, 1))
    return array(coalesce(*shift_windows), named_window(lit("MONTH"), *month_bounds))


def run_revenue_custom_windows(
    spark: SparkSession,
    sales: StreamSource,
    job: JobConfig,
    assigner: WindowAssigner = shift_and_month,
) -> KeyedTable:
    """Upsert each region's transaction count and total amount for the windows from `assigner`."""
    revenue = aggregate_custom_windows(
        read_stream(spark, sales, schemas.TRANSACTIONS),
        ["region"],
        "transaction_time",
        assigner,
        transaction_count=count("*"),
        total_amount=F.sum("amount"),
    )
    return upsert_stream(
        revenue, job, ["region", "window_name", "window_start", "window_end"]
    )


def revenue_custom_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return sales per region for each shift and month."""
    with Replay(spark, data_dir) as replay:
        return run_revenue_custom_windows(
            spark, replay["transactions"], replay.job
        ).read()
