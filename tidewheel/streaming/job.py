"""Streaming job configuration and the micro-batch query runner."""

import json
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tidewheel.filesystem import FileSystem
from tidewheel.functions.time import HOUR, format_interval
from tidewheel.session import get_parallelism
from tidewheel.sinks import Sink
from tidewheel.sinks.tables import KeyedTable, Layout

STATE_DEFAULTS = {
    # Spark's default timestamp encoding (INT96) has no statistics, so scans cannot skip old files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep keyed state on local disk rather than on the heap, and checkpoint only its changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class JobConfig:
    """Output, checkpoint and trigger settings for a streaming job.

    Attributes:
        output: Directory for the job's output tables.
        checkpoint: Directory for offsets and state. Rerun with the same two directories to resume.
        as_of: Override for the current time. Defaults to the wall clock.
        trigger: Micro-batch interval. By default the job processes all available data and exits.
        mirrors: Secondary sinks, such as a topic or a database, for each batch of the main output.
        compact_every: Number of batches between compactions of keyed tables and stored state.
        input_lag: In a multi-stream job, how far one input may lag the most recent, in addition to
            the allowed lateness. Increase it when processing a backlog under a rate limit.
    """

    output: str
    checkpoint: str
    as_of: datetime | None = None
    trigger: timedelta | None = None
    mirrors: Sequence[Sink] = ()
    compact_every: int = 20
    input_lag: timedelta = HOUR

    def now(self) -> datetime:
        """Return `as_of` if set, otherwise the current UTC time."""
        return self.as_of or datetime.now(UTC)

    def keyed_output(
        self,
        spark: SparkSession,
        keys: Sequence[str],
        layout: Layout = Layout.PARQUET,
        name: str = "",
        bucket_by: Sequence[str] = (),
    ) -> KeyedTable:
        """Return the main output as a keyed table, in subdirectory `name` for multi-output jobs."""
        path = f"{self.output}/{name}"
        return KeyedTable(
            spark, path, keys, layout, self.mirrors, self.compact_every, bucket_by
        )

    def keyed_state(
        self, spark: SparkSession, name: str, keys: Sequence[str]
    ) -> KeyedTable:
        """Return a keyed table for internal job state, stored in the checkpoint directory."""
        path = f"{self.checkpoint}/{name}"
        return KeyedTable(
            spark, path, keys, compact_every=self.compact_every, is_private=True
        )

    def pace(self) -> dict[str, object]:
        """Return the keyword arguments for `DataStreamWriter.trigger`."""
        if self.trigger:
            return {"processingTime": format_interval(self.trigger)}
        return {"availableNow": True}

    def compacts_after(self, batch_id: int) -> bool:
        """Return whether compaction is due after the given batch."""
        return (batch_id + 1) % self.compact_every == 0


def apply_watermark(
    stream: DataFrame, time_col: str, lateness: timedelta | None
) -> DataFrame:
    """Add a watermark with delay `lateness`. If None, windows stay open for all late data."""
    return (
        stream
        if lateness is None
        else stream.withWatermark(time_col, format_interval(lateness))
    )


def run_stream(
    stream: DataFrame,
    job: JobConfig,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call `process_batch` on each micro-batch, blocking until the query finishes or is stopped."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .trigger(**job.pace())
        .foreachBatch(process_batch)
    )
    spark = stream.sparkSession
    _bind_output_to_checkpoint(spark, job)
    shuffle_conf = {"spark.sql.shuffle.partitions": str(get_parallelism(spark))}
    with _QUERY_START_LOCK, _temporary_conf_defaults(
        spark, STATE_DEFAULTS | shuffle_conf
    ):
        query = writer.start(checkpointLocation=get_query_checkpoint_dir(job))
    try:
        query.awaitTermination()
    finally:
        query.stop()


def get_query_checkpoint_dir(job: JobConfig) -> str:
    """Return the checkpoint location for the query's offsets and state store."""
    return f"{job.checkpoint}/stream"


def read_batch_watermark(spark: SparkSession, job: JobConfig, batch_id: int) -> int:
    """Read a batch's watermark from Spark's offset log, in epoch milliseconds (0 if unset)."""
    offset_path = f"{get_query_checkpoint_dir(job)}/offsets/{batch_id}"
    _, metadata, *_ = FileSystem(spark, offset_path).read_text(offset_path).splitlines()
    return json.loads(metadata)["batchWatermarkMs"]


def _bind_output_to_checkpoint(spark: SparkSession, job: JobConfig) -> None:
    """Tag the output and checkpoint with a shared job ID, and raise if they do not match.

    A new checkpoint restarts batch IDs at zero, so an existing output would skip those batches as
    replays. An existing checkpoint would leave a new output missing all previously processed input.
    """
    checkpoint_fs = FileSystem(spark, job.checkpoint)
    output_fs = FileSystem(spark, job.output)
    checkpoint_marker = f"{job.checkpoint}/_job_id"
    output_marker = f"{job.output}/_job_id"
    job_id = checkpoint_fs.settle_text(checkpoint_marker, uuid.uuid4().hex)
    if not output_fs.exists(output_marker) and not checkpoint_fs.exists(
        get_query_checkpoint_dir(job)
    ):
        output_fs.create_text(output_marker, job_id)
    if (
        not output_fs.exists(output_marker)
        or output_fs.read_text(output_marker) != job_id
    ):
        raise ValueError(
            f"output {job.output} was not written with checkpoint {job.checkpoint}"
        )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, so that a starting query inherits them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
