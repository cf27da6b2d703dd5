"""Predictive maintenance: the probability that a sensor turns critical in the next five minutes."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lead,
    least,
    lit,
    log1p,
    struct,
    try_divide,
    when,
)

from tidewheel import schemas
from tidewheel.functions.numbers import finite_or_null
from tidewheel.functions.time import MINUTE, get_run_time
from tidewheel.jobs.sensors.readings import (
    SENSOR,
    TIME,
    VALUE,
    outside_critical,
    outside_normal,
    read_equipment,
    usable,
    with_limits,
)
from tidewheel.operators.classifier import (
    fit_classifier,
    load_classifier,
    with_probability,
)
from tidewheel.operators.windows import aggregate_windows
from tidewheel.replay import CAPTURED_AT, get_table_path
from tidewheel.session import materialize, new_scratch_path
from tidewheel.sinks.tables import store
from tidewheel.sources import TableSource, read_table

EXAMPLE_WINDOW = 5 * MINUTE
# A window with at least this many critical readings is labeled a failure.
MIN_FAILURE_READINGS = 3
# Replays train on the data before this cutoff and score the rest.
REPLAY_SCORING_START = CAPTURED_AT - 30 * MINUTE

FEATURES = [
    "mean_strain",
    "last_strain",
    "critical_share",
    "abnormal_share",
    "log_critical",
]


def build_failure_examples(
    readings: DataFrame, devices: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Build one example per sensor and window, labeled by whether the next window failed.

    `FEATURES` are computed from the current window only.
    """
    enriched_df = with_limits(usable(readings), devices, thresholds).withColumn(
        "strain", _normalized_strain()
    )
    critical_count = count_if(outside_critical())
    examples = aggregate_windows(
        enriched_df,
        SENSOR,
        TIME,
        EXAMPLE_WINDOW,
        reading_count=count("*"),
        failed=critical_count >= MIN_FAILURE_READINGS,
        mean_strain=avg("strain"),
        last_strain=F.max(struct(TIME, "strain"))["strain"],
        critical_share=critical_count / count("*"),
        abnormal_share=count_if(outside_normal()) / count("*"),
        log_critical=log1p(critical_count),
    )
    # Each sensor's partition has at most one row per five minutes, regardless of sampling rate.
    sensor_window = Window.partitionBy(*SENSOR).orderBy("window_start")
    next_is_adjacent = lead("window_start").over(sensor_window) == col("window_end")
    return examples.withColumn(
        "failed_next", when(next_is_adjacent, lead("failed").over(sensor_window))
    )


def _normalized_strain() -> Column:
    """Normalize readings to a scale shared by all sensors: 0 at a normal bound, 1 at a critical one.

    The result is clipped so that a fault code such as -999 does not outweigh other bad readings.
    """

    def scale_between(normal_col: str, critical_col: str) -> Column:
        gap = col(critical_col) - col(normal_col)
        return finite_or_null(try_divide(col(VALUE) - col(normal_col), gap))

    deviations = scale_between("min_normal_value", "critical_min"), scale_between(
        "max_normal_value", "critical_max"
    )
    return least(greatest(*deviations, lit(-1.0)), lit(1.5))


def run_equipment_failure_scores(
    spark: SparkSession,
    readings: TableSource,
    devices: TableSource,
    thresholds: TableSource,
    output: str,
    scoring_start: datetime,
) -> DataFrame:
    """Train on examples before `scoring_start`, save to `<output>/model` and score the rest."""
    history = read_table(spark, readings, schemas.SENSOR_READINGS)
    examples = materialize(
        build_failure_examples(history, *read_equipment(spark, devices, thresholds))
    )
    in_scoring_period = col("window_start") >= get_run_time(scoring_start)

    fit_classifier(
        examples.filter(~in_scoring_period), FEATURES, "failed_next", f"{output}/model"
    )
    model = load_classifier(f"{output}/model")
    scores = with_probability(
        examples.filter(in_scoring_period), model, FEATURES, "failure_probability"
    )
    columns = [
        *SENSOR,
        "window_start",
        "reading_count",
        "failed_next",
        "failure_probability",
    ]
    return store(scores.select(*columns), f"{output}/scores")


def equipment_failure_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure scores for a dataset's last 30 minutes, training on the earlier data."""
    table_names = ("sensor_readings", "devices", "sensor_thresholds")
    sources = (get_table_path(data_dir, name) for name in table_names)
    return run_equipment_failure_scores(
        spark, *sources, new_scratch_path(spark), REPLAY_SCORING_START
    )
