"""Decode or archive raw topics."""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    length,
    lit,
    when,
    zeroifnull,
)

from tidewheel import schemas
from tidewheel.functions.text import render_template
from tidewheel.functions.time import utc_date
from tidewheel.operators.joins import union_by_name
from tidewheel.operators.latest import latest_by_key
from tidewheel.session import cached
from tidewheel.sinks import DELETED
from tidewheel.sinks.tables import Table
from tidewheel.sources import StreamSource, read_stream
from tidewheel.sources.records import READABLE, decode_json, of_topic, record_key
from tidewheel.streaming.job import JobConfig, run_stream
from tidewheel.streaming.publish import append_stream

_RAW_COLUMNS = ["topic", "record_key", "record_value"]


class IngestOutputs(NamedTuple):
    """The decoded and quarantine tables written by a topic ingestion job."""

    decoded: Table
    quarantine: Table

    def outcomes(
        self, column: str, accepted_label: str, rejected_label: str = "REJECTED"
    ) -> DataFrame:
        """Return all records with their outcome in `column`; rejected records have null fields."""
        return union_by_name(
            self.decoded.read().withColumn(column, lit(accepted_label)),
            self.quarantine.read()
            .drop(*_RAW_COLUMNS)
            .withColumn(column, lit(rejected_label)),
        )


def ingest_decoded(
    records: DataFrame, job: JobConfig, strict: bool = False
) -> IngestOutputs:
    """Write valid records to `<output>/decoded` and malformed ones, raw, to `<output>/quarantine`.

    With `strict`, a malformed record fails the job instead, and nothing from its batch is written.
    """
    spark = records.sparkSession
    decoded = Table(spark, f"{job.output}/decoded", mirrors=job.mirrors)
    quarantine = Table(spark, f"{job.output}/quarantine")
    if strict:
        error_message = render_template(
            "unreadable record at offset {log_offset} of topic {topic}"
        )
        records = records.filter(assert_true(col(READABLE), error_message).isNull())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            decoded.write(
                batch.filter(READABLE).drop(READABLE, *_RAW_COLUMNS), batch_id
            )
            rejected = batch.filter(~col(READABLE))
            quarantine.write(
                rejected.select("log_offset", *_RAW_COLUMNS, "record_time"), batch_id
            )

    # Keep raw bytes only for rejected records, which halves the size of the cached batch.
    raw_if_rejected = {name: when(~col(READABLE), col(name)) for name in _RAW_COLUMNS}
    run_stream(records.withColumns(raw_if_rejected), job, write_batch)
    return IngestOutputs(decoded, quarantine)


def run_json_topic_ingest(
    spark: SparkSession,
    records: StreamSource,
    job: JobConfig,
    topic: str,
    schema: str,
    strict: bool = False,
) -> IngestOutputs:
    """Decode a JSON topic into a table with `schema`, and quarantine malformed records."""
    stream = of_topic(read_stream(spark, records, schemas.TOPIC_RECORDS), topic)
    return ingest_decoded(decode_json(stream, schema), job, strict)


def run_topic_upsert(
    spark: SparkSession,
    records: StreamSource,
    job: JobConfig,
    topic: str,
    schema: str,
    key_column: str,
    key_format: str = "raw",
    start_offset: int | None = None,
) -> IngestOutputs:
    """Upsert a keyed JSON topic into `<output>/current`, treating null values as tombstones.

    `key_column` is decoded from the record key, and the `schema` fields from the record value. The
    record with the highest offset wins for each key. Records with a malformed key or value are
    written raw to `<output>/quarantine`.
    """
    current = job.keyed_output(spark, [key_column], name="current")
    quarantine = replace(job, mirrors=()).keyed_output(
        spark, ["log_offset"], name="quarantine"
    )
    is_valid = col(key_column).isNotNull() & (col(READABLE) | col(DELETED))

    def get_latest_records(df: DataFrame) -> DataFrame:
        return latest_by_key(df, [key_column], ["log_offset"])

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            current.merge(
                batch.filter(is_valid).drop(READABLE, *_RAW_COLUMNS),
                batch_id,
                get_latest_records,
            )
            rejected = batch.filter(~is_valid).select(
                "log_offset", *_RAW_COLUMNS, "record_time", key_column
            )
            quarantine.merge(rejected, batch_id, lambda df: df.distinct())

    stream = of_topic(read_stream(spark, records, schemas.TOPIC_RECORDS), topic)
    if start_offset is not None:
        stream = stream.filter(col("log_offset") >= start_offset)
    metadata = {
        key_column: record_key(key_format, key_column),
        DELETED: isnull("record_value"),
    }
    run_stream(decode_json(stream, schema).withColumns(metadata), job, upsert_batch)
    return IngestOutputs(current, quarantine)


def run_topic_archive(
    spark: SparkSession,
    records: StreamSource,
    job: JobConfig,
    topics: Sequence[str] = (),
    start_offset: int | None = None,
) -> Table:
    """Archive raw records exactly once, partitioned by topic and date. Defaults to all topics."""
    stream = read_stream(spark, records, schemas.TOPIC_RECORDS)
    if topics:
        stream = stream.filter(col("topic").isin(*topics))
    if start_offset is not None:
        stream = stream.filter(col("log_offset") >= start_offset)
    with_date = stream.withColumn("record_date", utc_date("record_time"))
    return append_stream(with_date, job, partition_by=["topic", "record_date"])


def audit_archive(archive: DataFrame) -> DataFrame:
    """Compute metrics per topic and date to detect lost, duplicated or truncated records."""
    # Every record has a topic, but an empty partition value is read back as null.
    filled = archive.fillna({"topic": ""})
    return filled.groupBy("topic", "record_date").agg(
        count("*").alias("record_count"),
        count_distinct("log_offset").alias("distinct_offsets"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        count_if(col("record_value").isNull()).alias("null_values"),
        zeroifnull(F.sum(length("record_key"))).alias("key_bytes"),
        zeroifnull(F.sum(length("record_value"))).alias("value_bytes"),
    )
