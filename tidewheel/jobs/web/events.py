"""Read the clickstream and deduplicate redelivered or resent events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidewheel import schemas
from tidewheel.operators.latest import first_by_key
from tidewheel.replay import Replay
from tidewheel.sinks.tables import KeyedTable
from tidewheel.sources import StreamSource, read_stream
from tidewheel.streaming.job import JobConfig
from tidewheel.streaming.publish import merge_stream

TIME = "event_timestamp"

_OUTPUT_COLUMNS = [
    "log_offset",
    "event_id",
    "user_id",
    "session_id",
    "page_url",
    "event_type",
    TIME,
]
_DEDUP_KEYS = ["event_id", "anonymous_offset"]


def read_clicks(spark: SparkSession, clicks: StreamSource) -> DataFrame:
    """Read the clickstream as a streaming DataFrame with its declared schema."""
    return read_stream(spark, clicks, schemas.CLICKSTREAM)


def filter_by_event_type(clicks: DataFrame, event_type: str) -> DataFrame:
    """Return the events whose type exactly matches `event_type`."""
    return clicks.filter(col("event_type") == event_type)


def run_clickstream_dedup_first(
    spark: SparkSession, clicks: StreamSource, job: JobConfig
) -> KeyedTable:
    """Append the first record to arrive for each event ID, however late its duplicates are.

    The output table also serves as the deduplication state. Events without an ID are deduplicated
    by log offset, which removes only redelivered records.
    """
    events = read_clicks(spark, clicks).selectExpr(
        *_OUTPUT_COLUMNS, "IF(event_id IS NULL, log_offset, NULL) AS anonymous_offset"
    )
    return merge_stream(
        events,
        job,
        _DEDUP_KEYS,
        lambda df: first_by_key(df, _DEDUP_KEYS, ["log_offset"]),
    )


def clickstream_dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a dataset and return its deduplicated clickstream events."""
    with Replay(spark, data_dir) as replay:
        events = run_clickstream_dedup_first(spark, replay["clickstream"], replay.job)
    return events.read().select(*_OUTPUT_COLUMNS)
