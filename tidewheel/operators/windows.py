"""Time window operators for both batch and streaming DataFrames."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    inline,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
)

from tidewheel.functions.time import (
    MICROSECOND,
    floor_time,
    format_interval,
    micros,
    shift_time,
)

WindowAssigner = Callable[[Column], Column]


def aggregate_windows(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    size: timedelta,
    slide: timedelta | None = None,
    **measures: Column,
) -> DataFrame:
    """Aggregate `measures` per key and clock-aligned window `[window_start, window_end)`.

    Uses tumbling windows by default, or sliding windows if `slide` is given.
    """
    window = F.window(time, format_interval(size), format_interval(slide or size))
    return (
        rows.groupBy(*keys, window)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .drop("window")
    )


def merge_by_pane(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    pane_size: timedelta,
    **measures: Column,
) -> DataFrame:
    """Pre-aggregate to one row per key and clock-aligned pane, keeping the earliest `time`.

    All rows of a pane fall into the same windows, so sliding windows can be built from panes at a
    fraction of the cost. The output can be re-aggregated by this function if the measures can.
    """
    return (
        rows.groupBy(*keys, floor_time(time, pane_size).alias("_pane"))
        .agg(
            F.min(time).alias(time),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .drop("_pane")
    )


def assign_windows(
    rows: DataFrame,
    time: str,
    size: timedelta,
    slide: timedelta | None = None,
    end_included: bool = False,
    name: str = "window_start",
) -> DataFrame:
    """Explode each row into one row per containing window, with the window start in column `name`.

    An equi-join on the window start replaces a range join between events and windows, which would
    compare every event of a key with every window of that key. With `end_included`, a row exactly
    on a boundary also belongs to the window that ends there.
    """
    slide = slide or size
    if slide > size:
        raise ValueError("windows must not slide further than they are long")
    effective_size = size + MICROSECOND if end_included else size
    first_start = unix_micros(
        floor_time(shift_time(time, slide - effective_size), slide)
    )
    last_start = unix_micros(floor_time(time, slide))
    starts = sequence(first_start, last_start, lit(micros(slide)).cast("bigint"))
    return rows.withColumn(name, explode(starts)).withColumn(
        name, timestamp_micros(name)
    )


def named_window(name: Column, start: Column, end: Column) -> Column:
    """Build a window struct for use in the array returned by a `WindowAssigner`."""
    return struct(
        name.alias("window_name"), start.alias("window_start"), end.alias("window_end")
    )


def aggregate_custom_windows(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    assigner: WindowAssigner,
    **measures: Column,
) -> DataFrame:
    """Aggregate `measures` per key and custom window.

    `assigner` maps a timestamp to an array of `named_window` structs.
    """
    return (
        rows.select("*", inline(assigner(col(time))))
        .groupBy(*keys, "window_name", "window_start", "window_end")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
