"""Batch computations with the metadata a streaming job needs to update them incrementally."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tidewheel.functions.columns import ColumnLike, as_column
from tidewheel.functions.time import ZERO, shift_time


@dataclass(frozen=True)
class TimeBounds:
    """The input time range that a result depends on: `[anchor - before, anchor + after]`.

    `time` is an input column and `anchor` is a result column. `before=None` removes the lower bound
    for input rows that satisfy the SQL predicate `lasting`, which by default matches all rows.
    """

    time: str
    anchor: str
    before: timedelta | None = ZERO
    after: timedelta = ZERO
    lasting: str = "true"

    def matters_from(self, timestamp: Column) -> Column:
        """Return whether an input row can affect a result that depends on `timestamp` or later."""
        if self.before is None:
            return expr(self.lasting) | (
                col(self.time) >= shift_time(timestamp, -self.after)
            )
        return col(self.time) >= shift_time(timestamp, -(self.before + self.after))


@dataclass(frozen=True)
class IncrementalView:
    """A view that `maintain_views` keeps equal to `compute` over all input so far.

    Attributes:
        compute: The batch transformation from pre-aggregated input to result rows.
        scope: Key columns shared by the input and the result. A result depends only on input rows
            with the same scope values.
        identity: Additional columns that uniquely identify a result within its scope.
        horizon: Further restricts the input that a result depends on to a time range.
        combine: Pre-aggregates streaming rows before they are stored. It must be able to
            re-aggregate its own output, and keep the earliest time of the rows that it merges.
        prune: Removes stored input that can never affect a result again, even with arbitrarily
            late data.
        retain: Given the stored input and the watermark, returns the input that open results still
            need. Derived from the horizon by default.
        admit: Given new rows, the watermark and the stored input, returns the rows to accept.
            Defaults to all rows that can affect an open result.
        closes_at: The time after which a result is final. Defaults to the end of the horizon;
            with neither set, results are never final.
        woken: Given the stored input and two clock times, returns the rows whose scope may have a
            different result at the second time.
        stamps: Result columns derived from the clock, which are excluded from change detection.
    """

    compute: Callable[[DataFrame], DataFrame]
    scope: Sequence[str]
    identity: Sequence[str] = ()
    horizon: TimeBounds | None = None
    combine: Callable[[DataFrame], DataFrame] | None = None
    prune: Callable[[DataFrame], DataFrame] | None = None
    retain: Callable[[DataFrame, Column], DataFrame] | None = None
    admit: Callable[[DataFrame, Column, DataFrame], DataFrame] | None = None
    closes_at: ColumnLike | None = None
    woken: Callable[[DataFrame, Column, Column], DataFrame] | None = None
    stamps: Sequence[str] = ()

    @property
    def keys(self) -> list[str]:
        """The primary key columns of the result."""
        return [*self.scope, *self.identity]

    def summarise(self, df: DataFrame) -> DataFrame:
        """Pre-aggregate the input into its stored form using `combine`, if set."""
        return self.combine(df) if self.combine else df

    def over(self, df: DataFrame) -> DataFrame:
        """Compute the view over a bounded table in batch mode."""
        return self.compute(self.summarise(df))

    def is_open(self, watermark: Column | None) -> Column:
        """Return whether a result may still change."""
        if watermark is not None and self.closes_at is not None:
            return as_column(self.closes_at) >= watermark
        if watermark is not None and self.horizon:
            return col(self.horizon.anchor) >= shift_time(
                watermark, -self.horizon.after
            )
        return lit(True)

    def admitted(
        self, df: DataFrame, watermark: Column, stored: DataFrame
    ) -> DataFrame:
        """Return the new rows that the view accepts at the given watermark."""
        return (
            self.admit(df, watermark, stored)
            if self.admit
            else self._open(df, watermark)
        )

    def still_needed(self, df: DataFrame, watermark: Column | None) -> DataFrame:
        """Compact the stored input to the minimum needed to keep all open results correct."""
        df = self.summarise(df)
        df = self.prune(df) if self.prune else df
        if watermark is None:
            return df
        return self.retain(df, watermark) if self.retain else self._open(df, watermark)

    def _open(self, df: DataFrame, watermark: Column) -> DataFrame:
        return df.filter(self.horizon.matters_from(watermark)) if self.horizon else df
