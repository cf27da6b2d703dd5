"""Per-endpoint baselines over 30-minute sliding windows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, percentile_approx, sqrt, when

from tidewheel import schemas
from tidewheel.functions.numbers import safe_divide
from tidewheel.functions.time import MINUTE, SECOND, shift_time
from tidewheel.operators.ordered import KeyedOrdering
from tidewheel.operators.percentiles import interpolated_percentile, rank_values
from tidewheel.operators.windows import aggregate_windows, assign_windows, merge_by_pane
from tidewheel.plans.view import TimeBounds, IncrementalView
from tidewheel.replay import Replay
from tidewheel.sinks.tables import KeyedTable
from tidewheel.sources import StreamSource, read_stream
from tidewheel.streaming.job import JobConfig, apply_watermark
from tidewheel.streaming.maintain import maintain_views
from tidewheel.streaming.publish import upsert_stream

ENDPOINT_KEYS = ["service_name", "endpoint"]
TIME = "metric_timestamp"
LATENCY_COLUMN = "response_time_ms"
LATENESS = 5 * SECOND
BASELINE_SIZE = 30 * MINUTE
BASELINE_SLIDE = 5 * MINUTE
MIN_ERROR_STATUS = 500


def request_counts(metrics: DataFrame) -> DataFrame:
    """Convert each request to request and error counters, the input to this package's views."""
    is_error = coalesce(col("status_code") >= MIN_ERROR_STATUS, lit(False))
    return metrics.select(
        *ENDPOINT_KEYS,
        TIME,
        LATENCY_COLUMN,
        lit(1).cast("bigint").alias("requests"),
        is_error.cast("bigint").alias("errors"),
    )


def latency_moments() -> dict[str, Column]:
    """Return the latency count, sum and sum of squares for a `request_counts` row.

    The moments are exact integers, so their sums do not depend on aggregation order and constant
    latency has exactly zero variance.
    """
    latency = col(LATENCY_COLUMN).cast("bigint")
    return {
        "timed": when(latency.isNotNull(), col("requests")).otherwise(0),
        "latency_sum": latency * col("requests"),
        "latency_squares": (latency * latency).cast("decimal(19,0)") * col("requests"),
    }


def sample_stddev(count: Column, total: Column, sum_squares: Column) -> Column:
    """Compute the sample standard deviation from exact moments; null for fewer than two values."""
    total = total.cast("decimal(19,0)")
    return sqrt(
        safe_divide(
            count * sum_squares - total * total, count.cast("double") * (count - 1)
        )
    )


def baselines_view() -> IncrementalView:
    """Build a view of traffic, errors and latency per endpoint and window, with exact percentiles."""

    def build_histogram(counts: DataFrame) -> DataFrame:
        aggregates = {"requests": F.sum("requests"), "errors": F.sum("errors")}
        return merge_by_pane(
            counts, [*ENDPOINT_KEYS, LATENCY_COLUMN], TIME, BASELINE_SLIDE, **aggregates
        )

    def compute_baselines(panes: DataFrame) -> DataFrame:
        keys = [*ENDPOINT_KEYS, "window_start"]
        windowed = assign_windows(panes, TIME, BASELINE_SIZE, BASELINE_SLIDE).drop(TIME)
        ordering = KeyedOrdering.fit(windowed, keys, [LATENCY_COLUMN])
        moments = latency_moments()
        count, total, sum_squares = map(F.sum, moments.values())
        return (
            rank_values(windowed, ordering, moments["timed"])
            .groupBy(*keys)
            .agg(
                F.sum("requests").alias("request_count"),
                safe_divide(total, count).alias("avg_response_time"),
                sample_stddev(count, total, sum_squares).alias("stddev_response_time"),
                interpolated_percentile(LATENCY_COLUMN, 0.95).alias(
                    "p95_response_time"
                ),
                interpolated_percentile(LATENCY_COLUMN, 0.99).alias(
                    "p99_response_time"
                ),
                F.sum("errors").alias("error_count"),
                safe_divide(F.sum("errors"), F.sum("requests")).alias("error_rate"),
            )
            .selectExpr("* EXCEPT (window_start)", "window_start")
            .withColumn("window_end", shift_time("window_start", BASELINE_SIZE))
        )

    return IncrementalView(
        compute_baselines,
        scope=ENDPOINT_KEYS,
        identity=["window_start"],
        horizon=TimeBounds(TIME, "window_start", after=BASELINE_SIZE),
        combine=build_histogram,
    )


def estimate_percentiles(metrics: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p95 and p99 per endpoint and baseline window, with relative rank error `1 / accuracy`."""
    estimates = percentile_approx(
        col(LATENCY_COLUMN).cast("double"), [0.95, 0.99], accuracy
    )
    return aggregate_windows(
        metrics.filter(col(LATENCY_COLUMN).isNotNull()),
        ENDPOINT_KEYS,
        TIME,
        BASELINE_SIZE,
        BASELINE_SLIDE,
        value_count=F.count("*"),
        estimates=estimates,
    ).select(
        *ENDPOINT_KEYS,
        "window_start",
        "window_end",
        "value_count",
        get("estimates", 0).alias("p95_response_time"),
        get("estimates", 1).alias("p99_response_time"),
    )


def run_service_baselines(
    spark: SparkSession,
    metrics: StreamSource,
    job: JobConfig,
    lateness: timedelta | None = LATENESS,
) -> KeyedTable:
    """Incrementally maintain exact baselines. State holds a latency histogram, not raw requests."""
    counts = request_counts(read_stream(spark, metrics, schemas.APP_METRICS))
    return maintain_views(counts, job, baselines_view(), time=TIME, lateness=lateness)


def run_service_percentiles_approx(
    spark: SparkSession,
    metrics: StreamSource,
    job: JobConfig,
    lateness: timedelta | None = LATENESS,
    accuracy: int = 2000,
) -> KeyedTable:
    """Upsert approximate percentiles, keeping one bounded-size sketch per open window."""
    stream = apply_watermark(
        read_stream(spark, metrics, schemas.APP_METRICS), TIME, lateness
    )
    return upsert_stream(
        estimate_percentiles(stream, accuracy), job, [*ENDPOINT_KEYS, "window_start"]
    )


def service_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return all baselines."""
    with Replay(spark, data_dir) as replay:
        return run_service_baselines(
            spark, replay["app_metrics"], replay.job, None
        ).read()


def service_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return all approximate latency percentiles."""
    with Replay(spark, data_dir) as replay:
        return run_service_percentiles_approx(
            spark, replay["app_metrics"], replay.job, None
        ).read()
