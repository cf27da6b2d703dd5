"""Incrementally maintain chained views over a stream.

Spark's streaming operators do not support retractions, so they cannot chain rankings, sessions
merged by late rows, or events joined to their own windows. Instead, each micro-batch

1. is pre-aggregated and stored,
2. has the batch logic rerun for only the affected scopes and time ranges, and
3. publishes the resulting inserts, updates and deletes.

The allowed lateness sets Spark's watermark, with the same semantics as Spark's own windows: a
result is final once the watermark has passed its end, and a late row still contributes to every
open result. State that no open result needs is evicted.
"""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_millis

from tidewheel.filesystem import FileSystem
from tidewheel.functions.time import MILLISECOND, ZERO, from_epoch_millis
from tidewheel.operators.joins import join_null_safe, union_by_name
from tidewheel.plans.view import IncrementalView
from tidewheel.sinks import DELETED
from tidewheel.sinks.tables import KeyedTable, Layout, Table, Transform
from tidewheel.streaming.job import (
    JobConfig,
    read_batch_watermark,
    apply_watermark,
    run_stream,
)
from tidewheel.streaming.refresh import refresh_view

_TICK = "_tick"


def maintain_views(
    streams: DataFrame | Sequence[DataFrame],
    job: JobConfig,
    *views: IncrementalView,
    time: str | None = None,
    per_batch: Transform | None = None,
    lateness: timedelta | None = None,
    closed_only: bool = False,
    layout: Layout = Layout.PARQUET,
) -> KeyedTable:
    """Run `views`, each reading the previous one, and maintain the last result in the output table.

    Multiple streams are unioned by column name, with nulls for missing columns. `time` is their
    shared event-time column, to which `lateness` applies. `per_batch` transforms each micro-batch
    into the first view's input, so any lookup tables it reads are reloaded for every batch.

    When `lateness` is set, `closed_only` appends each result once, when it is final. Otherwise no
    result is ever final, so results are published immediately and updated if late rows change them.
    """
    source = _CombinedInput(streams, job, time, lateness)
    chain = _ViewChain(
        source.spark, job, views, layout, closed_only and lateness is not None
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        watermark = source.watermark(batch_df, batch_id)
        chain.add(
            views, per_batch(batch_df) if per_batch else batch_df, batch_id, watermark
        )

    run_stream(source.stream, job, process_batch)
    return chain.output


def maintain_view_by_clock(
    streams: DataFrame | Sequence[DataFrame],
    job: JobConfig,
    view_factory: Callable[[datetime], IncrementalView],
    time: str | None = None,
    lateness: timedelta | None = None,
    layout: Layout = Layout.PARQUET,
) -> KeyedTable:
    """Like `maintain_views`, for a view whose results also depend on processing time.

    Spark's rate source forces a micro-batch on every trigger and every run, even with no new input.
    That batch recomputes the scopes that the view's `woken` method reports as due since the
    previous batch.
    """
    source = _CombinedInput(streams, job, time, lateness)
    chain = _ViewChain(
        source.spark, job, [view_factory(job.now())], layout, holds_back=False
    )
    clock = _BatchClock(source.spark, job)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        input_df = batch_df.filter(col(_TICK).isNull()).drop(_TICK)
        clock_advance = clock.advance(batch_id)
        # Cap the watermark at the clock time so no result is finalized before the clock reaches it.
        time_pairs = zip(source.watermark(input_df, batch_id), clock_advance)
        watermark = _TimeAdvance(
            *(wm and now and min(wm, now) for wm, now in time_pairs)
        )
        chain.add(
            [view_factory(clock_advance.after)],
            input_df,
            batch_id,
            watermark,
            clock_advance,
        )

    ticks_df = source.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    run_stream(
        union_by_name(source.stream, ticks_df.select(col("value").alias(_TICK))),
        job,
        process_batch,
    )
    return chain.output


def read_pending_results(output_table: KeyedTable, job: JobConfig) -> DataFrame:
    """Return the results that a `closed_only` job has computed but not yet published."""
    pending_df = job.keyed_state(
        output_table.spark, "pending", output_table.keys
    ).read()
    return join_null_safe(
        pending_df,
        output_table.read().select(*output_table.keys),
        output_table.keys,
        "left_anti",
    )


class _TimeAdvance(NamedTuple):
    """A watermark or clock time before and after one batch; each is None if not yet set."""

    before: datetime | None = None
    after: datetime | None = None

    def columns(self) -> list[Column | None]:
        return [None if timestamp is None else lit(timestamp) for timestamp in self]


class _CombinedInput:
    """The union of a job's streams, with a single watermark that an idle stream cannot stall."""

    def __init__(
        self,
        streams: DataFrame | Sequence[DataFrame],
        job: JobConfig,
        time: str | None,
        lateness: timedelta | None,
    ) -> None:
        streams = [streams] if isinstance(streams, DataFrame) else streams
        lag = job.input_lag if len(streams) > 1 else ZERO
        self._job, self._time = job, time
        self._delay = None if lateness is None else lateness + lag
        self.spark = streams[0].sparkSession
        self.stream = apply_watermark(union_by_name(*streams), time, self._delay)
        lateness_mode = "off" if lateness is None else "on"
        fs = FileSystem(self.spark, job.checkpoint)
        if (
            fs.settle_text(f"{job.checkpoint}/_lateness_limit", lateness_mode)
            != lateness_mode
        ):
            raise ValueError(
                "turning the lateness limit on or off needs a new checkpoint"
            )

    def watermark(self, batch_df: DataFrame, batch_id: int) -> _TimeAdvance:
        """Return Spark's watermark for this batch and the one it will derive for the next batch."""
        if self._delay is None:
            return _TimeAdvance()
        before_ms = read_batch_watermark(self.spark, self._job, batch_id)
        max_event_time_ms = batch_df.agg(F.max(unix_millis(self._time))).first()[0] or 0
        after_ms = max(before_ms, max_event_time_ms - self._delay // MILLISECOND)
        return _TimeAdvance(
            *(from_epoch_millis(ms) if ms else None for ms in (before_ms, after_ms))
        )


class _BatchClock:
    """The job's clock, checkpointed per batch so that a replay uses the first attempt's time."""

    def __init__(self, spark: SparkSession, job: JobConfig) -> None:
        self._job = job
        self._files = FileSystem(spark, job.checkpoint)

    def advance(self, batch_id: int) -> _TimeAdvance:
        """Return the previous and current batch's clock times. The clock never moves backwards."""
        self._files.remove_own_folder(self._folder(batch_id - 2))
        now = self._job.now()
        previous_time = self._note(batch_id - 1, now) if batch_id > 0 else None
        return _TimeAdvance(
            previous_time, self._note(batch_id, max(now, previous_time or now))
        )

    def _note(self, batch_id: int, now: datetime) -> datetime:
        self._files.create_folder(self._folder(batch_id))
        time_path = f"{self._folder(batch_id)}/time"
        return datetime.fromisoformat(
            self._files.settle_text(time_path, str(now.astimezone(UTC)))
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self._job.checkpoint}/clock/{batch_id}"


class _ViewChain:
    """The stored input and one result table per view, the last of which feeds the output."""

    def __init__(
        self,
        spark: SparkSession,
        job: JobConfig,
        views: Sequence[IncrementalView],
        layout: Layout,
        holds_back: bool,
    ) -> None:
        def create_result_table(view: IncrementalView, name: str) -> KeyedTable:
            return KeyedTable(
                spark, f"{job.checkpoint}/{name}", view.keys, bucket_by=view.scope
            )

        *upstream_views, last_view = views
        self._job = job
        self._history = Table(
            spark, f"{job.checkpoint}/input", bucket_by=views[0].scope
        )
        self._pending = (
            create_result_table(last_view, "pending") if holds_back else None
        )
        if holds_back:
            # This output is append-only, so it does not need compaction.
            self.output = KeyedTable(
                spark, job.output, last_view.keys, layout, job.mirrors
            )
        else:
            self.output = job.keyed_output(
                spark, last_view.keys, layout, bucket_by=last_view.scope
            )
        intermediate_tables = [
            create_result_table(view, f"view-{i}")
            for i, view in enumerate(upstream_views)
        ]
        self._tables = [
            self._history,
            *intermediate_tables,
            self._pending or self.output,
        ]

    def add(
        self,
        views: Sequence[IncrementalView],
        batch_df: DataFrame,
        batch_id: int,
        watermark: _TimeAdvance,
        clock_advance: _TimeAdvance = _TimeAdvance(),
    ) -> None:
        """Store a batch and refresh each view, using the given watermark and clock advances."""
        first_view, last_view = views[0], views[-1]
        previous_watermark, current_watermark = watermark.columns()
        if previous_watermark is not None:
            batch_df = first_view.admitted(
                batch_df, previous_watermark, self._history.read(batch_id - 1)
            )
        self._history.write(first_view.summarise(batch_df), batch_id)

        due_df = None
        if clock_advance.before not in (None, clock_advance.after):
            due_df = first_view.woken(
                self._history.read(batch_id - 1), *clock_advance.columns()
            )
        for view, source, target in zip(views, self._tables, self._tables[1:]):
            refresh_view(view, source, target, batch_id, previous_watermark, due_df)
        if self._pending:
            is_newly_closed = last_view.is_open(
                previous_watermark
            ) & ~last_view.is_open(current_watermark)
            self.output.write(
                self._pending.read(batch_id).filter(is_newly_closed), batch_id
            )
        if self._job.compacts_after(batch_id) or self._history.has_outgrown_buckets(
            batch_id
        ):
            self._compact(views, batch_id, current_watermark)

    def _compact(
        self, views: Sequence[IncrementalView], batch_id: int, watermark: Column | None
    ) -> None:
        for view, source in zip(views, self._tables):
            _compact_state(
                source, batch_id, partial(view.still_needed, watermark=watermark)
            )
        if self._pending:
            is_open = views[-1].is_open(watermark)
            _compact_state(self._pending, batch_id, lambda df: df.filter(is_open))


def _compact_state(table: Table, batch_id: int, prune: Transform) -> None:
    """Compact a table that only this job reads, retaining the data needed to replay the batch."""

    def rewrite(df: DataFrame) -> DataFrame:
        active_df = (
            df.filter(~col(DELETED)).drop(DELETED) if DELETED in df.columns else df
        )
        return prune(active_df)

    table.compact(batch_id, rewrite)
    table.release(batch_id - 1)
