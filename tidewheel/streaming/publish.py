"""Write a stream directly to tables by appending, upserting, merging or routing its rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from tidewheel.functions.columns import first_match
from tidewheel.session import cached
from tidewheel.sinks.tables import RoutingSink, KeyedTable, Layout, Table, Transform
from tidewheel.streaming.job import JobConfig, run_stream


def append_stream(
    stream_df: DataFrame,
    job: JobConfig,
    batch_transform: Transform | None = None,
    layout: Layout = Layout.PARQUET,
    keys: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> Table:
    """Append every row to the output table exactly once.

    `batch_transform` runs on each micro-batch, so any lookup tables it reads are reloaded each time.
    """
    table = Table(
        stream_df.sparkSession, job.output, keys, layout, partition_by, job.mirrors
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        _consume_if_replayed(batch_df, batch_id, table)
        table.write(
            batch_transform(batch_df) if batch_transform else batch_df, batch_id
        )

    run_stream(stream_df, job, append_batch)
    return table


def upsert_stream(
    aggregated_df: DataFrame,
    job: JobConfig,
    keys: Sequence[str],
    layout: Layout = Layout.PARQUET,
) -> KeyedTable:
    """Upsert the results of a streaming aggregation into a keyed table."""
    table = job.keyed_output(aggregated_df.sparkSession, keys, layout)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        _consume_if_replayed(batch_df, batch_id, table)
        table.write(batch_df, batch_id)

    run_stream(aggregated_df, job, upsert_batch, "update")
    return table


def merge_stream(
    stream_df: DataFrame, job: JobConfig, keys: Sequence[str], combine: Transform
) -> KeyedTable:
    """Merge each batch into a keyed table with `KeyedTable.merge`. The table is the only state."""
    table = job.keyed_output(stream_df.sparkSession, keys)
    run_stream(
        stream_df,
        job,
        lambda batch_df, batch_id: table.merge(batch_df, batch_id, combine),
    )
    return table


def route_stream(
    stream_df: DataFrame,
    job: JobConfig,
    rules: Mapping[str, Column],
    columns: Sequence[str],
) -> RoutingSink:
    """Append each row to `<output>/<branch>` for its first matching rule, dropping unmatched rows.

    `columns` lists the columns to write and must include `branch`.
    """
    spark = stream_df.sparkSession
    sink = RoutingSink(
        {
            name: Table(spark, f"{job.output}/{name}", mirrors=job.mirrors)
            for name in rules
        }
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            sink.write(batch_df, batch_id)

    routed_df = stream_df.withColumn("branch", first_match(rules)).dropna(
        subset=["branch"]
    )
    run_stream(routed_df.select(*columns), job, route_batch)
    return sink


def _consume_if_replayed(batch_df: DataFrame, batch_id: int, table: Table) -> None:
    """Force evaluation of a replayed batch that the table has already stored.

    Spark commits keyed state only for batches that are evaluated.
    """
    if table.has_batch(batch_id):
        batch_df.write.format("noop").mode("append").save()
