"""Prepare sensor time series for analysis: remove outliers and resample onto a regular grid."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tidewheel.functions.time import SECOND, micros
from tidewheel.jobs.sensors.readings import SENSOR, TIME, VALUE, usable
from tidewheel.operators.joins import join_null_safe
from tidewheel.operators.ordered import KeyedOrdering, next_value
from tidewheel.operators.percentiles import count_and_rank, interpolated_percentile
from tidewheel.operators.ranges import explode_range
from tidewheel.replay import load

RESAMPLE_INTERVAL = 30 * SECOND
# Widen the IQR fences by this much so that floating-point error cannot produce false outliers.
_TOLERANCE = 1e-9


def remove_outliers(readings: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return valid readings within `iqr_multiplier` * IQR of their sensor's exact quartiles."""
    readings = usable(readings)
    q1, q3 = (interpolated_percentile(VALUE, quantile) for quantile in (0.25, 0.75))
    margin = iqr_multiplier * (q3 - q1) + _TOLERANCE
    bounds_df = (
        count_and_rank(readings, SENSOR, VALUE)
        .groupBy(*SENSOR)
        .agg((q1 - margin).alias("low_fence"), (q3 + margin).alias("high_fence"))
    )
    within_bounds = col(VALUE).between(col("low_fence"), col("high_fence"))
    return join_null_safe(readings, bounds_df, SENSOR, "left_semi", within_bounds)


def resample(readings: DataFrame, interval: timedelta = RESAMPLE_INTERVAL) -> DataFrame:
    """Resample each sensor at every multiple of `interval` between its first and last reading.

    Readings with the same timestamp are averaged, and values in between are linearly interpolated.
    """
    readings = usable(readings).select(*SENSOR, unix_micros(TIME).alias("at"), VALUE)
    points = readings.groupBy(*SENSOR, "at").agg(avg(VALUE).alias("value"))
    segments = KeyedOrdering.fit(readings, SENSOR, ["at"]).scan(
        points, following=next_value(struct("at", "value"))
    )

    # Each point generates the grid timestamps from its own (inclusive) to the next (exclusive).
    ts, value, next_point, grid_ts = map(col, ("at", "value", "following", "tick"))
    interval_us = micros(interval)
    start = ts + pmod(-ts, lit(interval_us))
    end = coalesce(next_point["at"] - 1, ts)
    delta = (next_point["value"] - value) * ((grid_ts - ts) / (next_point["at"] - ts))
    return explode_range(segments, "tick", start, end, interval_us).select(
        *SENSOR,
        timestamp_micros(grid_ts).alias("grid_time"),
        when(grid_ts > ts, value + delta).otherwise(value).alias(VALUE),
        (grid_ts > ts).alias("is_interpolated"),
    )


def sensor_outlier_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset's readings with outliers removed."""
    return remove_outliers(load(spark, data_dir, "sensor_readings"))


def sensor_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset's readings resampled to thirty-second intervals."""
    return resample(load(spark, data_dir, "sensor_readings"))
