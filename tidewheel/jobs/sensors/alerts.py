"""Threshold alerts for critical readings and sustained alerts for repeated range violations.

Both alert types share a schema. Run their jobs with the same output directory and separate
checkpoints to read them together with `read_sensor_alerts`.
"""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds, when

from tidewheel import schemas
from tidewheel.functions.numbers import format_double
from tidewheel.functions.text import render_template
from tidewheel.functions.time import MINUTE, floor_time, get_run_time
from tidewheel.jobs.sensors.readings import (
    LATENESS,
    SENSOR,
    TIME,
    VALUE,
    outside_critical,
    outside_normal,
    read_equipment,
    usable,
    with_limits,
)
from tidewheel.operators.joins import union_by_name
from tidewheel.operators.windows import merge_by_pane
from tidewheel.plans.view import TimeBounds, IncrementalView
from tidewheel.replay import Replay, load
from tidewheel.sinks.tables import KeyedTable, Layout, Table, open_tables
from tidewheel.sources import StreamSource, TableSource, read_stream
from tidewheel.streaming.job import JobConfig
from tidewheel.streaming.maintain import maintain_views
from tidewheel.streaming.publish import append_stream

# A sensor triggers a sustained alert when it exceeds this many violations in one window.
MAX_TOLERATED_VIOLATIONS = 5
SUSTAINED_WINDOW = 10 * MINUTE

# Templates for the text columns of each alert type.
THRESHOLD_ALERT_TEMPLATES = {
    "alert_id": "{device_id}-{sensor_type}-{epoch}",
    "expected_range": "{low} - {high} {unit}",
    "message": "{sensor_type} reading of {value} {unit} is outside normal range for {asset_type}",
}
SUSTAINED_ALERT_TEMPLATES = {
    "alert_id": "{device_id}-{sensor_type}-sustained-{epoch}",
    "expected_range": "{violations} violations in {minutes} minutes",
    "message": (
        "Sustained high {sensor_type} readings detected. "
        "{violations} violations in {minutes} minutes."
    ),
}

ALERT_COLUMNS = [
    "alert_id",
    "device_id",
    "device_name",
    "sensor_type",
    "alert_type",
    "severity",
    "current_value",
    "expected_range",
    "message",
    "created_at",
]

_SENSOR_ASSET_KEY = [*SENSOR, "asset_id"]
_VIOLATION_COLUMNS = [
    *SENSOR,
    "device_name",
    "asset_id",
    "asset_type",
    VALUE,
    "unit",
    TIME,
    "severity",
]


def find_violations(
    readings: DataFrame, devices: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Return readings outside their normal range, with their thresholds and a `severity`."""
    severity = when(outside_critical(), "CRITICAL").otherwise("WARNING")
    enriched_df = with_limits(usable(readings), devices, thresholds)
    return enriched_df.filter(outside_normal()).withColumn("severity", severity)


def threshold_alerts(violations: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return one alert for each critical violation."""
    critical_df = violations.filter("severity = 'CRITICAL'").withColumn(
        "current_value", col(VALUE)
    )
    params = {
        "epoch": unix_seconds(TIME),
        "low": format_double("min_normal_value"),
        "high": format_double("max_normal_value"),
        "value": format_double(VALUE),
    }
    return _format_alerts(
        critical_df, "THRESHOLD_VIOLATION", THRESHOLD_ALERT_TEMPLATES, params, as_of
    ).select(*ALERT_COLUMNS)


def violation_counts(violations: DataFrame) -> DataFrame:
    """Convert each violation to a partial aggregate for `aggregate_violations`."""
    return violations.selectExpr(
        *_SENSOR_ASSET_KEY,
        TIME,
        f"{TIME} AS last_time",
        "1L AS violations",
        f"{VALUE} AS total",
    )


def aggregate_violations(
    totals: DataFrame, window: timedelta = SUSTAINED_WINDOW
) -> DataFrame:
    """Merge partial aggregates into one row per sensor, asset and window."""
    sums = {"violations": F.sum("violations"), "total": F.sum("total")}
    return merge_by_pane(
        totals, _SENSOR_ASSET_KEY, TIME, window, last_time=F.max("last_time"), **sums
    )


def sustained_windows(
    totals: DataFrame,
    max_violations: int = MAX_TOLERATED_VIOLATIONS,
    window: timedelta = SUSTAINED_WINDOW,
) -> DataFrame:
    """Return windows exceeding `max_violations`, counting both high and low readings."""
    return totals.filter(col("violations") > max_violations).select(
        *_SENSOR_ASSET_KEY,
        floor_time(TIME, window).alias("window_start"),
        "violations",
        (col("total") / col("violations")).alias("avg_value"),
        col(TIME).alias("first_violation"),
        col("last_time").alias("last_violation"),
    )


def sustained_alerts_view(
    max_violations: int, window: timedelta, as_of: datetime | None = None
) -> IncrementalView:
    """Build a view with one alert for each row returned by `sustained_windows`."""

    def build_alerts(totals: DataFrame) -> DataFrame:
        sustained_df = sustained_windows(totals, max_violations, window).selectExpr(
            "*", "string(NULL) AS device_name", "avg_value AS current_value"
        )
        params = {
            "epoch": unix_seconds("window_start"),
            "minutes": lit(f"{window / MINUTE:g}"),
        }
        return _format_alerts(
            sustained_df, "SUSTAINED_HIGH", SUSTAINED_ALERT_TEMPLATES, params, as_of
        ).select(*ALERT_COLUMNS, "asset_id", "window_start")

    return IncrementalView(
        build_alerts,
        scope=_SENSOR_ASSET_KEY,
        identity=["window_start"],
        horizon=TimeBounds(TIME, "window_start", after=window),
        combine=lambda totals: aggregate_violations(totals, window),
        stamps=["created_at"],
    )


def _format_alerts(
    df: DataFrame,
    alert_type: str,
    templates: dict[str, str],
    params: dict[str, Column],
    as_of: datetime | None,
) -> DataFrame:
    return df.withColumns(
        {
            **{
                name: render_template(template, **params)
                for name, template in templates.items()
            },
            "alert_type": lit(alert_type),
            "severity": lit("CRITICAL"),
            "created_at": get_run_time(as_of),
        }
    )


def run_sensor_violations(
    spark: SparkSession,
    readings: StreamSource,
    devices: TableSource,
    thresholds: TableSource,
    job: JobConfig,
) -> Table:
    """Append every reading outside its normal range with its severity, including warnings."""

    def detect_violations(batch_df: DataFrame) -> DataFrame:
        equipment_tables = read_equipment(spark, devices, thresholds)
        return find_violations(batch_df, *equipment_tables).select(*_VIOLATION_COLUMNS)

    return append_stream(
        read_stream(spark, readings, schemas.SENSOR_READINGS), job, detect_violations
    )


def run_sensor_threshold_alerts(
    spark: SparkSession,
    readings: StreamSource,
    devices: TableSource,
    thresholds: TableSource,
    job: JobConfig,
) -> Table:
    """Append a JSON alert to `<output>/threshold` for each critical reading."""

    def build_alerts(batch_df: DataFrame) -> DataFrame:
        violations = find_violations(
            batch_df, *read_equipment(spark, devices, thresholds)
        )
        return threshold_alerts(violations, job.as_of)

    stream = read_stream(spark, readings, schemas.SENSOR_READINGS).drop(
        "location", "asset_id"
    )
    threshold_job = replace(job, output=f"{job.output}/threshold")
    return append_stream(stream, threshold_job, build_alerts, Layout.JSON_LINES)


def run_sensor_sustained_alerts(
    spark: SparkSession,
    readings: StreamSource,
    devices: TableSource,
    thresholds: TableSource,
    job: JobConfig,
    max_violations: int = MAX_TOLERATED_VIOLATIONS,
    window: timedelta = SUSTAINED_WINDOW,
    lateness: timedelta | None = LATENESS,
) -> KeyedTable:
    """Append a JSON alert to `<output>/sustained` for each window exceeding `max_violations`."""

    def to_violation_counts(batch_df: DataFrame) -> DataFrame:
        equipment_tables = read_equipment(spark, devices, thresholds)
        return violation_counts(find_violations(batch_df, *equipment_tables))

    return maintain_views(
        read_stream(spark, readings, schemas.SENSOR_READINGS).drop("location", "unit"),
        replace(job, output=f"{job.output}/sustained"),
        sustained_alerts_view(max_violations, window, job.as_of),
        time=TIME,
        per_batch=to_violation_counts,
        lateness=lateness,
        closed_only=True,
        layout=Layout.JSON_LINES,
    )


def read_sensor_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the union of all alert tables in a shared output directory."""
    return union_by_name(
        *(
            table.read().select(*ALERT_COLUMNS)
            for table in open_tables(spark, output_dir)
        )
    )


def sensor_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return the alerts for its critical readings."""
    with Replay(spark, data_dir) as replay:
        sources = (
            replay["sensor_readings"],
            replay["devices"],
            replay["sensor_thresholds"],
        )
        return run_sensor_threshold_alerts(spark, *sources, replay.job).read()


def sensor_sustained_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return alerts for sensors with over five violations in ten minutes."""
    with Replay(spark, data_dir) as replay:
        sources = (
            replay["sensor_readings"],
            replay["devices"],
            replay["sensor_thresholds"],
        )
        alert_table = run_sensor_sustained_alerts(
            spark, *sources, replay.job, lateness=None
        )
    return alert_table.read().select(*ALERT_COLUMNS)


def sensor_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all of a dataset's out-of-range readings, including warnings that raise no alert."""
    table_names = ("sensor_readings", "devices", "sensor_thresholds")
    return find_violations(
        *(load(spark, data_dir, name) for name in table_names)
    ).select(*_VIOLATION_COLUMNS)


def sustained_high_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows that trigger a dataset's sustained alerts, with asset and time range."""
    return sustained_windows(
        aggregate_violations(violation_counts(sensor_violations(spark, data_dir)))
    )
