"""Load log files from the landing zone into a data lake partitioned by date."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    zeroifnull,
)

from tidewheel import schemas
from tidewheel.functions.time import utc_date
from tidewheel.operators.joins import union_by_name
from tidewheel.sinks.tables import Table
from tidewheel.sources.files import FileSource
from tidewheel.streaming.job import JobConfig
from tidewheel.streaming.publish import append_stream


def run_lake_ingest(
    spark: SparkSession,
    landing_dirs: Mapping[str, str],
    job: JobConfig,
    schema: str = schemas.CLICKSTREAM,
    time_column: str = "event_timestamp",
) -> Table:
    """Load each new file once from its format's landing directory, adding `source_format`."""

    def read_source(file_format: str) -> DataFrame:
        stream = FileSource(landing_dirs[file_format], file_format).stream(
            spark, schema
        )
        return stream.withColumn("source_format", lit(file_format))

    with_date = union_by_name(*map(read_source, landing_dirs)).withColumn(
        "event_date", utc_date(time_column)
    )
    return append_stream(with_date, job, partition_by=["event_date"])


def audit_clickstream_lake(lake: DataFrame) -> DataFrame:
    """Compute metrics per format and date to detect lost rows, null/empty mix-ups and corrupt text."""
    return lake.groupBy("source_format", "event_date").agg(
        count("*").alias("row_count"),
        count_distinct("event_id").alias("event_count"),
        count_if(col("flags").isNull()).alias("null_flags"),
        count_if(col("flags") == "").alias("empty_flags"),
        zeroifnull(F.sum(length("referrer_url"))).alias("referrer_chars"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
    )
