"""Score each asset's health from its devices' sliding-window statistics and violations."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)

from tidewheel import schemas
from tidewheel.functions.columns import first_match
from tidewheel.functions.numbers import finite_or_null, safe_divide
from tidewheel.functions.time import floor_time, get_run_time, shift_time
from tidewheel.jobs.sensors.readings import (
    LATENESS,
    SENSOR,
    TIME,
    VALUE,
    outside_critical,
    outside_normal,
    read_equipment,
    with_limits,
)
from tidewheel.jobs.sensors.statistics import SLIDE, WINDOW
from tidewheel.operators.joins import join_lookup
from tidewheel.operators.latest import first_by_key
from tidewheel.operators.windows import assign_windows, merge_by_pane
from tidewheel.plans.view import IncrementalView
from tidewheel.replay import Replay, load
from tidewheel.session import get_parallelism
from tidewheel.sinks.tables import KeyedTable
from tidewheel.sources import StreamSource, TableSource, read_stream
from tidewheel.streaming.job import JobConfig
from tidewheel.streaming.maintain import maintain_views

MAX_HEALTH_SCORE = 100
VIOLATION_PENALTY = 10
CRITICAL_PENALTY = 20
# Minimum score for each status; anything lower is CRITICAL.
STATUS_THRESHOLDS = {"HEALTHY": 80, "DEGRADED": 60, "WARNING": 40}

# Health is grouped by the device's registered asset, not the asset reported in its readings.
_EQUIPMENT_KEYS = ["asset_id", "asset_type", "device_name"]
_SENSOR_LOCATION_KEYS = [*SENSOR, "reported_asset_id", "location"]
_SUM_COLUMNS = ("value_sum", "value_count", "violations", "critical")
# A single task computes all of a device's windows that start in the same time bucket.
_TIME_BUCKET_SIZE = 12 * WINDOW


def classify_readings(
    readings: DataFrame, devices: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Convert each reading from a known device to additive value and violation metrics."""
    cleaned_df = readings.withColumn(VALUE, finite_or_null(VALUE))
    renames = {"asset_id": "reported_asset_id", "registered_asset_id": "asset_id"}
    enriched_df = with_limits(
        cleaned_df, devices, thresholds, required=False
    ).withColumnsRenamed(renames)
    return enriched_df.select(
        *_EQUIPMENT_KEYS,
        *_SENSOR_LOCATION_KEYS,
        TIME,
        col(VALUE).alias("value_sum"),
        col(VALUE).isNotNull().cast("bigint").alias("value_count"),
        outside_normal().cast("bigint").alias("violations"),
        (outside_normal() & outside_critical()).cast("bigint").alias("critical"),
    )


def health_history(classified_df: DataFrame) -> DataFrame:
    """Compute health scores per asset, device name, location and window.

    The window end is inclusive when counting violations.
    """
    sensor_stats = _aggregate_sensor_windows(classified_df)
    device_window = Window.partitionBy("device_id", "stretch", "window_start")
    violation_count, critical_count = (
        F.sum(name).over(device_window) for name in ("violations", "critical")
    )
    weighted_df = sensor_stats.select(
        "*",
        when(violation_count > 0, violation_count).alias("weight"),
        when(violation_count > 0, critical_count > 0).alias("is_critical"),
    )
    return _compute_health_scores(weighted_df.filter(~col("at_end")), "stretch")


def _aggregate_sensor_windows(classified_df: DataFrame) -> DataFrame:
    """Sum metrics per sensor and window, with separate `at_end` rows for readings at window end.

    Panes are repartitioned by device and time bucket (`stretch`) before being exploded into
    windows, so the exploded rows aggregate without another shuffle. The partition count is explicit
    because these wide keys compress so well that partitions sized by shuffle bytes would hold far
    too many rows.
    """
    num_partitions = get_parallelism(classified_df.sparkSession)
    keys = [*_EQUIPMENT_KEYS, *_SENSOR_LOCATION_KEYS, "on_boundary"]
    pane_start = floor_time(TIME, SLIDE)
    flagged_df = classified_df.withColumn(
        "on_boundary", col(TIME) == pane_start
    ).repartition(num_partitions, *keys, pane_start)
    panes = merge_by_pane(
        flagged_df, keys, TIME, SLIDE, **{name: F.sum(name) for name in _SUM_COLUMNS}
    )
    bucketed_df = assign_windows(
        panes, TIME, _TIME_BUCKET_SIZE + WINDOW, _TIME_BUCKET_SIZE, name="stretch"
    )
    partitioned_df = bucketed_df.repartition(num_partitions, "device_id", "stretch")
    windowed_df = (
        assign_windows(partitioned_df, TIME, WINDOW, SLIDE, end_included=True)
        .filter(floor_time("window_start", _TIME_BUCKET_SIZE) == col("stretch"))
        .withColumn("at_end", col(TIME) == shift_time("window_start", WINDOW))
    )
    return _sum_metrics(windowed_df, "stretch", "at_end")


def dashboard_view(as_of: datetime | None = None) -> IncrementalView:
    """Build a view of each asset's lowest-scoring row in its latest window.

    Input rows must have `window_start` set to the reading time truncated to the minute. An asset's
    latest window starts in the minute of its last reading, so it only contains data for that
    minute. Earlier windows need not be computed, and earlier minutes can be pruned from state.
    """

    def filter_latest_minute(minute_stats: DataFrame) -> DataFrame:
        latest_windows = minute_stats.groupBy("asset_id").agg(
            F.max("window_start").alias("window_start")
        )
        return join_lookup(
            minute_stats, latest_windows, ["asset_id", "window_start"], "left_semi"
        )

    def build_dashboard(minute_stats: DataFrame) -> DataFrame:
        latest_stats = filter_latest_minute(minute_stats)
        sort_columns = ("health_score", "device_name", "location", "asset_type")
        sort_order = [asc_nulls_last(column) for column in sort_columns]
        conditions = {
            status: col("health_score") >= min_score
            for status, min_score in STATUS_THRESHOLDS.items()
        }
        return (
            first_by_key(
                _compute_health_scores(_with_violations(latest_stats)),
                ["asset_id"],
                sort_order,
            )
            .withColumn("status", first_match(conditions, default="CRITICAL"))
            .withColumn("last_updated", get_run_time(as_of))
            .drop("window_start")
        )

    def filter_open_windows(
        classified_df: DataFrame, watermark: Column, _: DataFrame
    ) -> DataFrame:
        return classified_df.filter(shift_time("window_start", WINDOW) >= watermark)

    return IncrementalView(
        build_dashboard,
        ["asset_id"],
        combine=_sum_metrics,
        prune=filter_latest_minute,
        admit=filter_open_windows,
    )


def _sum_metrics(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(
        *_EQUIPMENT_KEYS, *_SENSOR_LOCATION_KEYS, "window_start", *keys
    ).agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))


def _with_violations(sensor_stats: DataFrame) -> DataFrame:
    """Add `weight` (violation count) and `is_critical` per device and window; null if none."""
    device_violations = (
        sensor_stats.filter(col("violations") > 0)
        .groupBy("device_id", "window_start")
        .agg(
            F.sum("violations").alias("weight"),
            bool_or(col("critical") > 0).alias("is_critical"),
        )
    )
    return join_lookup(
        sensor_stats, device_violations, ["device_id", "window_start"], "left"
    )


def _compute_health_scores(sensor_stats: DataFrame, *partition_cols: str) -> DataFrame:
    """Compute health scores from `sensor_stats` with device-level `weight` and `is_critical`.

    To avoid a shuffle, pass any columns the input is already partitioned by, other than device and
    window, as `partition_cols`.
    """
    weight = when(col("value_count") > 0, coalesce("weight", lit(1)))
    sensor_types = {"temperature": "TEMPERATURE", "vibration": "VIBRATION"}
    weights = {
        name: when(col("sensor_type") == sensor_type, weight)
        for name, sensor_type in sensor_types.items()
    }
    mean = safe_divide("value_sum", "value_count")

    group_keys = [*_EQUIPMENT_KEYS, "location", "window_start"]
    device_stats = sensor_stats.groupBy(
        *group_keys, *partition_cols, "device_id", "is_critical"
    ).agg(
        *(
            F.sum(weight_col * mean).alias(f"{name}_sum")
            for name, weight_col in weights.items()
        ),
        *(
            F.sum(weight_col).alias(f"{name}_weight")
            for name, weight_col in weights.items()
        ),
    )

    def weighted_mean(name: str) -> Column:
        return safe_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_weight")).alias(
            f"avg_{name}"
        )

    devices_with_issues = count("is_critical")
    penalty = VIOLATION_PENALTY * devices_with_issues + CRITICAL_PENALTY * count_if(
        "is_critical"
    )
    return device_stats.groupBy(*group_keys).agg(
        (MAX_HEALTH_SCORE - penalty).cast("int").alias("health_score"),
        *map(weighted_mean, sensor_types),
        count("*").cast("int").alias("active_sensors"),
        devices_with_issues.cast("int").alias("devices_with_issues"),
    )


def run_equipment_health_dashboard(
    spark: SparkSession,
    readings: StreamSource,
    devices: TableSource,
    thresholds: TableSource,
    job: JobConfig,
    lateness: timedelta | None = LATENESS,
) -> KeyedTable:
    """Upsert the current health of each asset, one row per asset."""

    def classify_batch(batch_df: DataFrame) -> DataFrame:
        classified_df = classify_readings(
            batch_df, *read_equipment(spark, devices, thresholds)
        )
        asset_readings = classified_df.dropna(subset=["asset_id"])
        return asset_readings.withColumn("window_start", floor_time(TIME, SLIDE))

    stream = read_stream(spark, readings, schemas.SENSOR_READINGS).drop("unit")
    view = dashboard_view(job.as_of)
    return maintain_views(
        stream, job, view, time=TIME, per_batch=classify_batch, lateness=lateness
    )


def equipment_health_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return the final health of each asset."""
    with Replay(spark, data_dir) as replay:
        sources = (
            replay["sensor_readings"],
            replay["devices"],
            replay["sensor_thresholds"],
        )
        return run_equipment_health_dashboard(
            spark, *sources, replay.job, lateness=None
        ).read()


def equipment_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset's equipment health history across all windows."""
    table_names = ("sensor_readings", "devices", "sensor_thresholds")
    return health_history(
        classify_readings(*(load(spark, data_dir, name) for name in table_names))
    )
