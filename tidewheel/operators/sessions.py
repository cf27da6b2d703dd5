"""Sessionization: group each key's events into sessions separated by an inactivity gap.

Events are first pre-aggregated into panes, which are clock-aligned intervals one gap long. A pane
can never contain a session boundary, so sessions are computed over panes. A key has at most one
pane per interval, regardless of its event count.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tidewheel.functions.time import floor_time, shift_time
from tidewheel.operators.joins import join_null_safe
from tidewheel.operators.ordered import (
    KeyedOrdering,
    previous_value,
    running_last,
    running_sum,
)
from tidewheel.operators.windows import merge_by_pane

FIRST_EVENT = "first_event"
LAST_EVENT = "last_event"
SESSION_START = "session_start"


def event_span(time_col: str) -> tuple[Column, Column]:
    """Return the `first_event` and `last_event` columns that represent one event as a pane."""
    return col(time_col).alias(FIRST_EVENT), col(time_col).alias(LAST_EVENT)


def merge_panes(
    panes: DataFrame, keys: Sequence[str], gap: timedelta, **measures: Column
) -> DataFrame:
    """Aggregate events with an `event_span`, or earlier results, into one row per key and pane."""
    return merge_by_pane(
        panes, keys, FIRST_EVENT, gap, last_event=F.max(LAST_EVENT), **measures
    )


def assign_sessions_to_panes(
    panes: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add `session_start` to the result of `merge_panes` over the same keys."""
    window = Window.partitionBy(*keys).orderBy(FIRST_EVENT, LAST_EVENT)
    previous_end = F.max(LAST_EVENT).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = when(
        previous_end.isNull() | (col(FIRST_EVENT) > shift_time(previous_end, gap)),
        col(FIRST_EVENT),
    )
    return panes.withColumn(SESSION_START, new_session_start).withColumn(
        SESSION_START, F.max(SESSION_START).over(window)
    )


def assign_sessions_to_details(
    details: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add `session_start` and `session_last` to detail rows, allowing any number per pane."""
    sessions = assign_sessions_to_panes(
        merge_panes(details, keys, gap), keys, gap
    ).select(
        *keys,
        floor_time(FIRST_EVENT, gap).alias("_pane"),
        SESSION_START,
        F.max(LAST_EVENT)
        .over(Window.partitionBy(*keys, SESSION_START))
        .alias("session_last"),
    )
    details = details.withColumn("_pane", floor_time(FIRST_EVENT, gap))
    return join_null_safe(details, sessions, [*keys, "_pane"], "left").drop("_pane")


def aggregate_sessions(
    panes: DataFrame, keys: Sequence[str], gap: timedelta, **measures: Column
) -> DataFrame:
    """Aggregate merged panes into sessions with `session_start`, `last_event` and `measures`."""
    return (
        assign_sessions_to_panes(panes, keys, gap)
        .groupBy(*keys, SESSION_START)
        .agg(
            F.max(LAST_EVENT).alias(LAST_EVENT),
            *(measure.alias(name) for name, measure in measures.items()),
        )
    )


def running_session_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sequence_col: str,
    gap: timedelta,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Replace the non-null columns `sum_cols` with their running sums within each session.

    On input, `session_start` is the row's own time; on output, it is taken from the session's first
    row. An output row can therefore represent its entire session so far in a later call.
    """
    ordering = KeyedOrdering.fit(df, keys, [time_col, sequence_col])
    with_running_sums = ordering.scan(
        ordering.keep_slices(df),
        _previous=previous_value(time_col),
        **{f"_all_{name}": running_sum(name) for name in sum_cols},
    )
    is_new_session = col("_previous").isNull() | (
        col(time_col) > shift_time("_previous", gap)
    )
    session_baseline = struct(
        SESSION_START,
        *((col(f"_all_{name}") - col(name)).alias(name) for name in sum_cols),
    )
    session_totals = {
        name: (col(f"_all_{name}") - col("_opening")[name]).cast(
            df.schema[name].dataType
        )
        for name in sum_cols
    }
    return (
        ordering.scan(
            with_running_sums,
            _opening=running_last(when(is_new_session, session_baseline)),
        )
        .withColumns({**session_totals, SESSION_START: col("_opening")[SESSION_START]})
        .select(*df.columns)
    )
