"""Incremental session views whose state expires after a key's inactivity timeout."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from tidewheel.functions.time import shift_time
from tidewheel.operators.joins import join_null_safe
from tidewheel.operators.latest import latest_by_key
from tidewheel.operators.sessions import (
    FIRST_EVENT,
    LAST_EVENT,
    SESSION_START,
    aggregate_sessions,
    assign_sessions_to_details,
    merge_panes,
    running_session_totals,
)
from tidewheel.plans.view import TimeBounds, IncrementalView

# Timestamp used to order a key's events: the event time, or the watermark for late events.
COUNTED_AT = "counted_at"


def recent_sessions(
    panes: DataFrame, watermark: Column, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Return the panes of open sessions and of closed sessions a late event could still adjoin."""
    sessionized = assign_sessions_to_details(panes, keys, gap)
    return sessionized.filter(shift_time("session_last", 2 * gap) >= watermark).select(
        *panes.columns
    )


def of_open_sessions(
    events: DataFrame,
    watermark: Column,
    stored: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
) -> DataFrame:
    """Keep events that belong to an open session or start one, without reopening a closed one."""
    event_time = col(FIRST_EVENT)
    late_events = events.filter(event_time < watermark)
    stored_panes = join_null_safe(
        stored, late_events.select(*keys).distinct(), keys, "left_semi"
    )
    is_open = shift_time(LAST_EVENT, gap) >= watermark
    session_bounds = (
        aggregate_sessions(merge_panes(stored_panes, keys, gap), keys, gap)
        .groupBy(*keys)
        .agg(
            F.min(when(is_open, col(SESSION_START))).alias("_open_from"),
            F.max(when(~is_open, shift_time(LAST_EVENT, gap))).alias("_closed_until"),
        )
    )
    in_open_range = event_time >= least("_open_from", shift_time(watermark, -gap))
    reopens_session = coalesce(event_time <= col("_closed_until"), lit(False))
    accepted_late_events = join_null_safe(
        late_events, session_bounds, keys, "left"
    ).filter(in_open_range & ~reopens_session)
    return events.filter(event_time >= watermark).unionByName(
        accepted_late_events.select(*events.columns)
    )


def clamp_to_watermark(events: DataFrame, watermark: Column) -> DataFrame:
    """Clamp `counted_at` to the watermark, so late events sort after all finalized results."""
    return events.withColumn(COUNTED_AT, greatest(COUNTED_AT, watermark))


def session_view(
    keys: Sequence[str],
    gap: timedelta,
    measures: Mapping[str, Column],
    format_output: Callable[[DataFrame], DataFrame],
    last_event_col: str = LAST_EVENT,
) -> IncrementalView:
    """Build a view with one row per session from events with an `event_span`.

    Each measure must aggregate the column of the same name and be able to re-aggregate its own
    output. `format_output` transforms the sessions for output, and `last_event_col` is the output
    column that holds a session's latest event time.
    """
    return IncrementalView(
        compute=lambda panes: format_output(
            aggregate_sessions(panes, keys, gap, **measures)
        ),
        scope=keys,
        identity=[SESSION_START],
        horizon=TimeBounds(FIRST_EVENT, last_event_col, before=None, after=gap),
        combine=lambda panes: merge_panes(panes, keys, gap, **measures),
        retain=partial(recent_sessions, keys=keys, gap=gap),
        admit=partial(of_open_sessions, keys=keys, gap=gap),
    )


def expiring_totals_view(
    keys: Sequence[str],
    sequence_col: str,
    ttl: timedelta,
    sum_cols: Sequence[str],
    format_output: Callable[[DataFrame], DataFrame],
    identity_cols: Sequence[str] | None = None,
) -> IncrementalView:
    """Build a view of `running_session_totals` with one row per event, in `counted_at` order.

    Events older than the watermark are compacted into one state row per key, which is evicted once
    the key has been idle for longer than `ttl`. A late event is added to the current state, unless
    the event itself would already have expired.
    """
    time_col = COUNTED_AT

    def admit_unexpired(
        events: DataFrame, watermark: Column, _: DataFrame
    ) -> DataFrame:
        return clamp_to_watermark(
            events.filter(shift_time(time_col, ttl) >= watermark), watermark
        )

    def compute_totals(df: DataFrame) -> DataFrame:
        return running_session_totals(df, keys, time_col, sequence_col, ttl, sum_cols)

    def compact_state(df: DataFrame, watermark: Column) -> DataFrame:
        is_final = col(time_col) < watermark
        state = latest_by_key(
            compute_totals(df.filter(is_final)), keys, [time_col, sequence_col]
        )
        return state.filter(shift_time(time_col, ttl) >= watermark).unionByName(
            df.filter(~is_final)
        )

    return IncrementalView(
        compute=lambda df: format_output(compute_totals(df)),
        scope=keys,
        identity=identity_cols or [sequence_col],
        horizon=TimeBounds(time_col, time_col, before=None),
        retain=compact_state,
        admit=admit_unexpired,
    )
