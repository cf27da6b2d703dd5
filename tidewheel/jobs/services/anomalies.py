"""Detect anomalies by comparing each endpoint's per-minute metrics with its baselines."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, unix_seconds

from tidewheel import schemas
from tidewheel.functions.columns import lookup_by_label, first_match
from tidewheel.functions.numbers import (
    deviation,
    decimal_literal,
    safe_divide,
    rounded_ratio,
)
from tidewheel.functions.text import render_template
from tidewheel.functions.time import MINUTE, floor_time, get_run_time, shift_time
from tidewheel.jobs.services.baselines import (
    BASELINE_SIZE,
    BASELINE_SLIDE,
    ENDPOINT_KEYS,
    LATENCY_COLUMN,
    LATENESS,
    TIME,
    latency_moments,
    request_counts,
    sample_stddev,
)
from tidewheel.operators.windows import aggregate_windows, assign_windows, merge_by_pane
from tidewheel.plans.view import TimeBounds, IncrementalView
from tidewheel.replay import Replay, load
from tidewheel.sinks.tables import KeyedTable, Layout
from tidewheel.sources import StreamSource, read_stream
from tidewheel.streaming.job import JobConfig, apply_watermark
from tidewheel.streaming.maintain import maintain_views
from tidewheel.streaming.publish import upsert_stream

_SUM_COLUMNS = ("requests", "errors", "timed", "latency_sum", "latency_squares")
_OUTPUT_DECIMAL_TYPE = "decimal(10,2)"


@dataclass(frozen=True)
class AnomalyRules:
    """Thresholds for the mean latency z-score, the error rate and traffic relative to baseline."""

    high_z: float = 3
    critical_z: float = 5
    min_error_rate: float = 0.05
    error_rate_factor: float = 2
    high_error_rate: float = 0.1
    critical_error_rate: float = 0.2
    traffic_share: float = 0.3


def request_totals(metrics: DataFrame) -> DataFrame:
    """Convert each request to additive measures, dropping rows with a null service or endpoint."""
    counts = request_counts(metrics.dropna(subset=ENDPOINT_KEYS))
    return counts.withColumns(latency_moments()).drop(LATENCY_COLUMN)


def minute_totals(totals: DataFrame) -> DataFrame:
    """Sum the output of `request_totals` per endpoint and minute."""
    return merge_by_pane(
        totals,
        ENDPOINT_KEYS,
        TIME,
        MINUTE,
        **{name: F.sum(name) for name in _SUM_COLUMNS},
    )


def compute_minute_metrics(metrics: DataFrame) -> DataFrame:
    """Compute request count, mean latency and errors per non-null endpoint and minute."""
    return aggregate_windows(
        request_totals(metrics),
        ENDPOINT_KEYS,
        TIME,
        MINUTE,
        request_count=F.sum("requests"),
        avg_response_time=safe_divide(F.sum("latency_sum"), F.sum("timed")),
        error_count=F.sum("errors"),
        error_rate=safe_divide(F.sum("errors"), F.sum("requests")),
    ).select(
        *ENDPOINT_KEYS,
        "window_start",
        "request_count",
        "avg_response_time",
        "error_count",
        "error_rate",
    )


def compare_with_overlapping(
    minutes: DataFrame, rules: AnomalyRules = AnomalyRules()
) -> DataFrame:
    """Compare each minute with every baseline window that contains its start (end inclusive).

    The minute's request count is compared with the total for the whole baseline window, so steady
    traffic is flagged as a drop. `compare_with_trailing` does not have this limitation.
    """
    assigned_minutes = assign_windows(
        minutes.withColumn("window_start", floor_time(TIME, MINUTE)),
        "window_start",
        BASELINE_SIZE,
        BASELINE_SLIDE,
        end_included=True,
        name="baseline_start",
    )
    return _flag_anomalies(assigned_minutes, minutes, rules, traffic_scale=1)


def compare_with_trailing(
    minutes: DataFrame, rules: AnomalyRules = AnomalyRules()
) -> DataFrame:
    """Compare each minute with only the latest completed baseline, which it cannot have skewed."""
    assigned_minutes = minutes.withColumns(
        {
            "window_start": floor_time(TIME, MINUTE),
            "baseline_start": shift_time(
                floor_time(TIME, BASELINE_SLIDE), -BASELINE_SIZE
            ),
        }
    )
    return _flag_anomalies(
        assigned_minutes, minutes, rules, traffic_scale=BASELINE_SIZE // MINUTE
    )


def _flag_anomalies(
    assigned_minutes: DataFrame,
    minutes: DataFrame,
    rules: AnomalyRules,
    traffic_scale: int,
) -> DataFrame:
    baselines = (
        assign_windows(
            minutes, TIME, BASELINE_SIZE, BASELINE_SLIDE, name="baseline_start"
        )
        .groupBy(*ENDPOINT_KEYS, "baseline_start")
        .agg(*(F.sum(name).alias(f"baseline_{name}") for name in _SUM_COLUMNS))
    )
    count, total, sum_squares = (col(f"baseline_{name}") for name in latency_moments())
    latency_delta = safe_divide("latency_sum", "timed") - safe_divide(total, count)
    comparisons = assigned_minutes.join(
        baselines, [*ENDPOINT_KEYS, "baseline_start"]
    ).withColumns(
        {
            "error_rate": safe_divide("errors", "requests"),
            "baseline_error_rate": safe_divide("baseline_errors", "baseline_requests"),
            "z_score": safe_divide(
                latency_delta, sample_stddev(count, total, sum_squares)
            ),
        }
    )
    error_threshold = greatest(
        lit(rules.min_error_rate), rules.error_rate_factor * col("baseline_error_rate")
    )
    traffic_threshold = decimal_literal(rules.traffic_share) * col("baseline_requests")
    return comparisons.withColumns(
        {
            "is_latency_anomaly": coalesce(
                deviation("z_score") > rules.high_z, lit(False)
            ),
            "is_error_rate_anomaly": col("error_rate") > error_threshold,
            "is_traffic_drop_anomaly": col("requests") * traffic_scale
            < traffic_threshold,
        }
    )


def build_alerts(
    comparisons: DataFrame,
    rules: AnomalyRules = AnomalyRules(),
    as_of: datetime | None = None,
) -> DataFrame:
    """Build one alert per anomalous comparison, prioritizing latency, then errors, then traffic."""
    deviation_score = deviation("z_score")
    error_rate = col("error_rate")
    anomaly_type = first_match(
        {
            "LATENCY_SPIKE": col("is_latency_anomaly"),
            "ERROR_RATE_SPIKE": col("is_error_rate_anomaly"),
            "TRAFFIC_DROP": col("is_traffic_drop_anomaly"),
        }
    )
    severity = first_match(
        {
            "CRITICAL": (deviation_score > rules.critical_z)
            | (error_rate > rules.critical_error_rate),
            "HIGH": (deviation_score > rules.high_z)
            | (error_rate > rules.high_error_rate),
        },
        default="MEDIUM",
    )

    def get_metric_value(prefix: str) -> Column:
        mean_latency = rounded_ratio(
            f"{prefix}latency_sum", f"{prefix}timed", _OUTPUT_DECIMAL_TYPE
        )
        error_percent = rounded_ratio(
            col(f"{prefix}errors") * 100, f"{prefix}requests", _OUTPUT_DECIMAL_TYPE
        )
        zero = lit(0).cast(_OUTPUT_DECIMAL_TYPE)
        return lookup_by_label(
            "anomaly_type",
            {
                "LATENCY_SPIKE": mean_latency,
                "ERROR_RATE_SPIKE": error_percent,
                "TRAFFIC_DROP": zero,
            },
        )

    alert_id = render_template(
        "{service_name}-{endpoint}-{epoch}", epoch=unix_seconds("window_start")
    )
    return (
        comparisons.withColumn("anomaly_type", anomaly_type)
        .filter(col("anomaly_type").isNotNull())
        .select(
            alert_id.alias("alert_id"),
            *ENDPOINT_KEYS,
            "anomaly_type",
            severity.alias("severity"),
            get_metric_value("").alias("current_value"),
            get_metric_value("baseline_").alias("baseline_value"),
            deviation_score.try_cast(_OUTPUT_DECIMAL_TYPE).alias("deviation_score"),
            get_run_time(as_of).alias("detected_at"),
            "window_start",
            "baseline_start",
        )
    )


def _select_anomaly_columns(comparisons: DataFrame, *extra_columns: str) -> DataFrame:
    return comparisons.select(
        *ENDPOINT_KEYS,
        "window_start",
        *extra_columns,
        col("requests").alias("request_count"),
        col("baseline_requests").alias("baseline_count"),
        "error_rate",
        "baseline_error_rate",
        "z_score",
        "is_latency_anomaly",
        "is_error_rate_anomaly",
        "is_traffic_drop_anomaly",
    )


def run_current_metrics(
    spark: SparkSession,
    metrics: StreamSource,
    job: JobConfig,
    lateness: timedelta | None = LATENESS,
) -> KeyedTable:
    """Upsert request count, mean latency and errors per endpoint and minute."""
    stream = apply_watermark(
        read_stream(spark, metrics, schemas.APP_METRICS), TIME, lateness
    )
    return upsert_stream(
        compute_minute_metrics(stream), job, [*ENDPOINT_KEYS, "window_start"]
    )


def run_service_anomaly_alerts(
    spark: SparkSession,
    metrics: StreamSource,
    job: JobConfig,
    rules: AnomalyRules = AnomalyRules(),
    lateness: timedelta | None = LATENESS,
) -> KeyedTable:
    """Publish latency, error and traffic alerts as JSON records."""
    view = IncrementalView(
        lambda minutes: build_alerts(
            compare_with_overlapping(minutes, rules), rules, job.as_of
        ),
        scope=ENDPOINT_KEYS,
        identity=["window_start", "baseline_start"],
        horizon=TimeBounds(TIME, "baseline_start", after=BASELINE_SIZE + MINUTE),
        combine=minute_totals,
        stamps=["detected_at"],
    )
    totals = request_totals(read_stream(spark, metrics, schemas.APP_METRICS))
    return maintain_views(
        totals,
        job,
        view,
        time=TIME,
        lateness=lateness,
        closed_only=True,
        layout=Layout.JSON_LINES,
    )


def run_service_anomalies_trailing(
    spark: SparkSession,
    metrics: StreamSource,
    job: JobConfig,
    rules: AnomalyRules = AnomalyRules(),
    lateness: timedelta | None = LATENESS,
) -> KeyedTable:
    """Append each minute's anomaly flags as soon as its window closes."""
    view = IncrementalView(
        lambda minutes: _select_anomaly_columns(compare_with_trailing(minutes, rules)),
        scope=ENDPOINT_KEYS,
        identity=["window_start"],
        horizon=TimeBounds(
            TIME, "window_start", before=BASELINE_SIZE + BASELINE_SLIDE, after=MINUTE
        ),
        combine=minute_totals,
    )
    totals = request_totals(read_stream(spark, metrics, schemas.APP_METRICS))
    return maintain_views(
        totals, job, view, time=TIME, lateness=lateness, closed_only=True
    )


def service_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return all service anomaly alerts."""
    with Replay(spark, data_dir) as replay:
        alerts = run_service_anomaly_alerts(
            spark, replay["app_metrics"], replay.job, lateness=None
        )
    return alerts.read().drop("baseline_start")


def service_anomalies_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every minute in a dataset with its latest completed baseline."""
    minutes = minute_totals(request_totals(load(spark, data_dir, "app_metrics")))
    return _select_anomaly_columns(compare_with_trailing(minutes))


def anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all baseline comparisons for a dataset, anomalous or not, for tuning alert thresholds."""
    minutes = minute_totals(request_totals(load(spark, data_dir, "app_metrics")))
    return _select_anomaly_columns(compare_with_overlapping(minutes), "baseline_start")


def current_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset's request count, mean latency and errors per non-null endpoint and minute."""
    return compute_minute_metrics(load(spark, data_dir, "app_metrics"))
