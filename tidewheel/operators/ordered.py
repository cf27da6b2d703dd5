"""Skew-resistant window functions over each key's ordered rows.

`Window.partitionBy(key)` sorts all rows of a key in one task. This module range-partitions hot keys
into slices instead. Window functions run within each slice, and a summary with one row per slice
carries the result across slice boundaries. Other keys are not split, and all rows are shuffled only
once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    lag,
    last,
    lead,
    least,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from tidewheel.functions.columns import ColumnLike, as_column
from tidewheel.operators.joins import join_null_safe
from tidewheel.operators.latest import top_n
from tidewheel.operators.slices import SLICE, SliceBoundaries, as_sort_key

_FRAME_THROUGH_CURRENT = (Window.unboundedPreceding, Window.currentRow)
_FRAME_BEFORE_CURRENT = (Window.unboundedPreceding, -1)
_FRAME_UNBOUNDED = (Window.unboundedPreceding, Window.unboundedFollowing)

_WindowFunction = Callable[[Column, WindowSpec], Column]


@dataclass(frozen=True)
class Scan:
    """A window function that can be computed slice by slice.

    Attributes:
        value: The input expression.
        inside: The window function applied within a slice.
        summarise: Aggregates a slice into a summary, given each row's value and sort key.
        across: The window function over the summaries that computes each slice's carry, i.e. the
            contribution from other slices.
        join: Combines a row's carry, which may be null, with its slice-local result.
    """

    value: Column
    inside: _WindowFunction
    summarise: Callable[[Column, Column], Column]
    across: _WindowFunction
    join: Callable[[Column, Column], Column]


def running_sum(value: ColumnLike) -> Scan:
    """Build a scan for the sum of non-null values up to and including the current row."""
    return Scan(
        as_column(value),
        inside=_make_window_function(F.sum, _FRAME_THROUGH_CURRENT),
        summarise=lambda value, _: F.sum(value),
        across=_make_window_function(F.sum, _FRAME_BEFORE_CURRENT),
        join=lambda carry, local: coalesce(carry + local, carry, local),
    )


def running_max(value: ColumnLike) -> Scan:
    """Build a scan for the maximum value up to and including the current row."""
    return Scan(
        as_column(value),
        inside=_make_window_function(F.max, _FRAME_THROUGH_CURRENT),
        summarise=lambda value, _: F.max(value),
        across=_make_window_function(F.max, _FRAME_BEFORE_CURRENT),
        join=greatest,
    )


def running_last(value: ColumnLike) -> Scan:
    """Build a scan for the last non-null value up to and including the current row."""

    def last_non_null(column: Column) -> Column:
        return last(column, ignorenulls=True)

    return Scan(
        as_column(value),
        inside=_make_window_function(last_non_null, _FRAME_THROUGH_CURRENT),
        summarise=lambda value, sort_key: max_by(
            value, when(value.isNotNull(), sort_key)
        ),
        across=_make_window_function(last_non_null, _FRAME_BEFORE_CURRENT),
        join=_coalesce_with_carry,
    )


def previous_value(value: ColumnLike) -> Scan:
    """Build a scan equivalent to `lag`. `value` must never be null."""
    return Scan(
        as_column(value),
        _make_window_function(lag),
        max_by,
        _make_window_function(lag),
        _coalesce_with_carry,
    )


def next_value(value: ColumnLike) -> Scan:
    """Build a scan equivalent to `lead`. `value` must never be null."""
    return Scan(
        as_column(value),
        _make_window_function(lead),
        min_by,
        _make_window_function(lead),
        _coalesce_with_carry,
    )


def key_total(value: ColumnLike) -> Scan:
    """Build a scan for the sum over all rows of the key."""
    unbounded_sum = _make_window_function(F.sum, _FRAME_UNBOUNDED)
    return Scan(
        as_column(value),
        unbounded_sum,
        lambda value, _: F.sum(value),
        unbounded_sum,
        coalesce,
    )


@dataclass(frozen=True)
class KeyedOrdering:
    """An ascending sort by `order` within each key. Without keys, the ordering is global."""

    keys: Sequence[str]
    order: Sequence[ColumnLike]
    slices: SliceBoundaries | None

    @classmethod
    def fit(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
    ) -> Self:
        """Eagerly sample `rows` to choose the slice boundaries.

        Boundaries affect only load balancing, never results. `rows` can therefore be any cheap
        proxy with roughly the same distribution as the rows that are scanned later.
        """
        return cls(keys, order_by, SliceBoundaries.choose(rows, keys, order_by))

    def keep_slices(self, rows: DataFrame) -> DataFrame:
        """Add the slice ID column if needed, so that consecutive scans share one shuffle."""
        return (
            self.slices.label(rows)
            if self.slices and SLICE not in rows.columns
            else rows
        )

    def scan(self, rows: DataFrame, **scans: Scan) -> DataFrame:
        """Add or replace one column per scan."""
        local = {
            name: scan.inside(scan.value, self._inside())
            for name, scan in scans.items()
        }
        if self.slices is None:
            return rows.withColumns(local)

        sort_key = as_sort_key(self.order)
        summaries = (
            self._hot(rows)
            .groupBy(*self.keys, SLICE)
            .agg(
                *(
                    scan.summarise(scan.value, sort_key).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        carries = {
            name: scan.across(col(name), self._across()) for name, scan in scans.items()
        }
        combiners = {name: scan.join for name, scan in scans.items()}
        return self._stitch(rows, local, summaries.withColumns(carries), combiners)

    def preceding(
        self, rows: DataFrame, value: Column, n: int, output_col: str
    ) -> DataFrame:
        """Add an array of the non-null `value` from up to `n` preceding rows, oldest first."""
        collect_preceding = _make_window_function(collect_list, (-n, -1))
        local = {output_col: collect_preceding(value, self._inside())}
        if self.slices is None:
            return rows.withColumns(local)

        def prepend_carry(carry: Column, local_values: Column) -> Column:
            num_missing = least(n - size(local_values), size(carry))
            combined = concat(F.slice(carry, -num_missing, num_missing), local_values)
            return when(carry.isNotNull() & (num_missing > 0), combined).otherwise(
                local_values
            )

        descending_order = [as_column(column).desc() for column in self.order]
        entries = sort_array(
            collect_list(struct("_age", value.alias("value"))), asc=False
        )
        slice_tails = (
            top_n(self._hot(rows), [*self.keys, SLICE], descending_order, n, "_age")
            .groupBy(*self.keys, SLICE)
            .agg(entries["value"].alias(output_col))
        )
        carries = slice_tails.withColumn(
            output_col, flatten(collect_preceding(col(output_col), self._across()))
        )
        return self._stitch(rows, local, carries, {output_col: prepend_carry})

    def _hot(self, rows: DataFrame) -> DataFrame:
        return self.keep_slices(rows.filter(self.slices.is_hot))

    def _inside(self) -> WindowSpec:
        partition_cols = [*self.keys, SLICE] if self.slices else self.keys
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE)

    def _stitch(
        self,
        rows: DataFrame,
        local: dict[str, Column],
        carries: DataFrame,
        combiners: dict[str, Callable[[Column, Column], Column]],
    ) -> DataFrame:
        """Combine slice-local results with `carries`, which is broadcast (one row per slice)."""
        carry_aliases = {name: f"_carry_{name}" for name in local}
        joined = join_null_safe(
            self.keep_slices(rows).withColumns(local),
            broadcast(carries.withColumnsRenamed(carry_aliases)),
            [*self.keys, SLICE],
            "left",
        )
        results = {
            name: combine(col(carry_aliases[name]), col(name))
            for name, combine in combiners.items()
        }
        return joined.withColumns(results).select(
            *dict.fromkeys([*rows.columns, *local])
        )


def _make_window_function(
    function: Callable[[Column], Column], frame: tuple[int, int] | None = None
) -> _WindowFunction:
    return lambda value, window: function(value).over(
        window.rowsBetween(*frame) if frame else window
    )


def _coalesce_with_carry(carry: Column, local: Column) -> Column:
    return coalesce(local, carry)
