"""Pattern matching over consecutive events."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, get, size, struct

from tidewheel.functions.time import shift_time
from tidewheel.operators.ordered import KeyedOrdering

StepPredicate = Callable[[Column], Column]


def match_sequence(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sequence_col: str,
    steps: Sequence[StepPredicate],
    max_duration: timedelta,
) -> DataFrame:
    """Find strictly consecutive events of a key that satisfy `steps` in order.

    Each step is a predicate on an event struct. The last event must occur at most `max_duration`
    after the first. Returns the keys and `events`, an array of the matched events. Matches may
    overlap.
    """
    if len(steps) < 2:
        raise ValueError("a sequence has at least two steps")
    event = struct(*(column for column in events.columns if column not in keys))
    ordering = KeyedOrdering.fit(events, keys, [time_col, sequence_col])
    candidates = (
        ordering.preceding(events, event, len(steps) - 1, "events")
        .filter(steps[-1](event) & (size("events") == len(steps) - 1))
        .select(*keys, array_append("events", event).alias("events"))
    )
    step_events = [get("events", index) for index in range(len(steps))]
    within_duration = step_events[-1][time_col] <= shift_time(
        step_events[0][time_col], max_duration
    )
    return candidates.filter(
        reduce(
            and_, (step(e) for step, e in zip(steps[:-1], step_events)), within_duration
        )
    )
