"""Incrementally refresh a view by recomputing only the results that an input batch can affect."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
)

from tidewheel.functions.time import shift_time
from tidewheel.operators.compare import reconcile
from tidewheel.operators.joins import join_null_safe
from tidewheel.plans.view import IncrementalView
from tidewheel.session import cached
from tidewheel.sinks import DELETED
from tidewheel.sinks.tables import KeyedTable, Table


def refresh_view(
    view: IncrementalView,
    source: Table,
    target: KeyedTable,
    batch_id: int,
    watermark: Column | None = None,
    due_df: DataFrame | None = None,
) -> None:
    """Write the changes caused by batch `batch_id` of `source` to `target`.

    `due_df` holds `source` rows that are due for recomputation because the clock advanced; they
    also count as changed. Results closed by `watermark` are not updated.
    """
    if target.has_batch(batch_id):
        target.send_to_mirrors(batch_id)
        return
    if batch_id == 0:
        target.write(view.compute(source.read(batch_id)), batch_id)
        return

    with cached(_find_affected_scopes(view, source, batch_id, due_df)) as scopes_df:
        scope_filter = _AffectedScopeFilter(view, scopes_df, watermark)
        if scope_filter.count == 0:
            target.write(target.nothing(), batch_id)
            return
        source_df = source.read(batch_id, near=scope_filter.scope_keys)
        with cached(view.summarise(scope_filter.needed_input(source_df))) as input_df:
            old_df = scope_filter.affected(
                target.read(batch_id - 1, among=scope_filter.scope_keys)
            )
            new_df = scope_filter.affected(view.compute(input_df))
            target.write(
                compute_changes(old_df, new_df, view.keys, view.stamps), batch_id
            )


def publish_snapshot(
    table: KeyedTable, snapshot_df: DataFrame, stamps: Sequence[str] = ()
) -> None:
    """Replace the table's contents with `snapshot_df` by writing the diff as its next batch."""
    batch_id = max(table.batch_ids(), default=-1) + 1
    changes_df = (
        compute_changes(table.read(), snapshot_df, table.keys, stamps)
        if batch_id
        else snapshot_df
    )
    table.write(changes_df, batch_id)


def compute_changes(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    ignore_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the upserts and deletes that turn `old_df` into `new_df` in a keyed table."""
    compare_cols = [
        name for name in new_df.columns if name not in (*keys, *ignore_cols)
    ]
    diff_df = reconcile(old_df.select(*new_df.columns), new_df, keys, compare_cols)
    return diff_df.select(
        coalesce("new", "old").alias("row"), col("new").isNull().alias(DELETED)
    ).select("row.*", DELETED)


def _find_affected_scopes(
    view: IncrementalView, source: Table, batch_id: int, due_df: DataFrame | None
) -> DataFrame:
    """Return each scope and its time range for a batch's rows, the rows they replace and `due_df`."""
    changed_df = source.batch(batch_id).drop(DELETED)
    if isinstance(source, KeyedTable):
        changed_df = changed_df.unionByName(
            source.read(batch_id - 1, among=changed_df.select(*source.keys))
        )
    if due_df is not None:
        changed_df = changed_df.unionByName(due_df)
    event_time = col(view.horizon.time) if view.horizon else lit(None).cast("timestamp")
    return changed_df.groupBy(*view.scope).agg(
        F.min(event_time).alias("_from"), F.max(event_time).alias("_to")
    )


class _AffectedScopeFilter:
    """Filters a view's input and results to the affected scopes and surrounding time ranges."""

    def __init__(
        self, view: IncrementalView, scopes_df: DataFrame, watermark: Column | None
    ) -> None:
        self._view = view
        self._scopes = scopes_df
        self._is_open = view.is_open(watermark)
        self.scope_keys = scopes_df.select(*view.scope) if view.scope else None
        bound_exprs = unix_micros(F.min("_from")), unix_micros(F.max("_to"))
        self.count, *bounds = scopes_df.agg(count("*"), *bound_exprs).first()
        self._from, self._to = (
            timestamp_micros(lit(bound).cast("bigint")) for bound in bounds
        )

    def needed_input(self, df: DataFrame) -> DataFrame:
        """Return the stored input rows needed to recompute the affected results."""
        horizon = self._view.horizon
        if horizon is None:
            return self._with_span(df).drop("_from", "_to")
        # The global lower bound is a literal, so predicate pushdown skips older batches' Parquet files.
        recent_df = df.filter(horizon.matters_from(self._from))
        in_range = horizon.matters_from(col("_from"))
        if horizon.before is not None:
            in_range &= col(horizon.time) <= shift_time(
                "_to", horizon.before + horizon.after
            )
        return self._with_span(recent_df).filter(in_range).drop("_from", "_to")

    def affected(self, results_df: DataFrame) -> DataFrame:
        """Filter the affected scopes' results to open ones whose horizon overlaps the changed range."""
        horizon = self._view.horizon
        results_df = results_df.filter(self._is_open)
        if horizon is None:
            return results_df
        anchor = col(horizon.anchor)
        recent_df = results_df.filter(anchor >= shift_time(self._from, -horizon.after))
        in_range = anchor >= shift_time("_from", -horizon.after)
        if horizon.before is not None:
            in_range &= anchor <= shift_time("_to", horizon.before)
        return self._with_span(recent_df).filter(in_range).drop("_from", "_to")

    def _with_span(self, df: DataFrame) -> DataFrame:
        if not self._view.scope:
            return df.withColumns({"_from": self._from, "_to": self._to})
        return join_null_safe(df, self._scopes, self._view.scope)
