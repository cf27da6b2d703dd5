"""Extract recurring patterns from sensor time series as features for predictive maintenance.

Each window of a cleaned series is encoded as a short word using Symbolic Aggregate approXimation
(SAX; Lin et al., 2003): `abbc` is a rise, `cbba` a fall and `acca` a peak. Windows are z-normalized,
so words are comparable across sensors and motif discovery reduces to counting them.
"""

from datetime import timedelta
from statistics import NormalDist
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, count, lit, stddev_pop, substr, when

from tidewheel.functions.time import elapsed_units, floor_time
from tidewheel.jobs.sensors.cleaning import RESAMPLE_INTERVAL, remove_outliers, resample
from tidewheel.jobs.sensors.readings import SENSOR, TIME, VALUE
from tidewheel.replay import load
from tidewheel.session import materialize

# Pattern assigned to a window with no variation, which often indicates a stuck sensor.
CONSTANT_PATTERN = "constant"

_NOISE_TOLERANCE = 1e-9


def encode_sax_patterns(
    resampled_df: DataFrame,
    interval: timedelta = RESAMPLE_INTERVAL,
    word_length: int = 4,
    points_per_segment: int = 2,
    alphabet_size: int = 3,
) -> DataFrame:
    """Encode each complete tumbling window of a resampled series as a SAX `pattern`.

    The output also includes the window's mean (`level`) and standard deviation (`swing`).
    """
    window_size = interval * points_per_segment * word_length
    window_start = floor_time("grid_time", window_size)
    segment_index = elapsed_units(
        window_start, "grid_time", interval * points_per_segment
    )
    mean, stddev = avg(VALUE), stddev_pop(VALUE)
    # These breakpoints make all symbols equally likely for normally distributed values.
    breakpoints = [
        NormalDist().inv_cdf(i / alphabet_size) for i in range(1, alphabet_size)
    ]

    def encode_segment(index: int) -> Column:
        deviation = avg(when(segment_index == index, col(VALUE))) - mean
        symbol_index = sum(
            ((deviation > z * stddev).cast("int") for z in breakpoints), lit(1)
        )
        return substr(lit(ascii_lowercase), symbol_index, lit(1))

    word = when(
        stddev > _NOISE_TOLERANCE, concat(*map(encode_segment, range(word_length)))
    ).otherwise(CONSTANT_PATTERN)
    return (
        resampled_df.groupBy(*SENSOR, window_start.alias("window_start"))
        .agg(
            word.alias("pattern"),
            mean.alias("level"),
            stddev.alias("swing"),
            count("*").alias("n"),
        )
        .filter(col("n") == points_per_segment * word_length)
        .drop("n")
    )


def find_recurring_patterns(patterns: DataFrame, min_occurrences: int = 2) -> DataFrame:
    """Summarize each sensor's recurring patterns: count, share, average statistics and time range."""
    # Partitions stay small: after aggregation, a sensor has at most one row per possible pattern.
    total_windows = F.sum("occurrences").over(Window.partitionBy(*SENSOR))
    return (
        patterns.groupBy(*SENSOR, "pattern")
        .agg(
            count("*").alias("occurrences"),
            avg("level").alias("avg_level"),
            avg("swing").alias("avg_swing"),
            F.min("window_start").alias("first_seen"),
            F.max("window_start").alias("last_seen"),
        )
        .withColumn("share", col("occurrences") / total_windows)
        .filter(col("occurrences") >= min_occurrences)
    )


def sensor_pattern_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recurring four-minute patterns for each sensor in a dataset."""
    readings = load(spark, data_dir, "sensor_readings").select(*SENSOR, TIME, VALUE)
    return find_recurring_patterns(
        encode_sax_patterns(resample(materialize(remove_outliers(readings))))
    )
