"""Ingest support tickets, which arrive as JSON in two schema versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewheel import schemas
from tidewheel.jobs.ingest.topics import run_json_topic_ingest
from tidewheel.replay import Replay, get_table_path
from tidewheel.session import new_scratch_path
from tidewheel.sinks.tables import store
from tidewheel.sources import TableSource, read_table
from tidewheel.sources.records import VersionedSchema, readable_json, versioned_json

TOPIC = "support-tickets"

TICKET_SCHEMA = """
    ticket_id string, customer_id string, category string, priority string, status string,
    created_timestamp timestamp
"""

TICKET_VERSIONS = VersionedSchema(
    versions={
        1: "ticket_id string, wait_seconds bigint",
        2: "ticket_id string, wait_seconds double, channel string, description string",
    },
    target="ticket_id string, wait_seconds double, channel string, description string",
    defaults={"channel": "UNKNOWN"},
)


def decode_valid_tickets(records: DataFrame) -> DataFrame:
    """Decode tickets from raw topic records, dropping malformed ones."""
    return readable_json(records, TOPIC, TICKET_SCHEMA)


def run_ticket_schema_evolution(
    spark: SparkSession, records: TableSource, output: str
) -> DataFrame:
    """Write tickets of both schema versions to one new table with the target schema."""
    raw_records = read_table(spark, records, schemas.TOPIC_RECORDS)
    return store(versioned_json(raw_records, TOPIC, TICKET_VERSIONS), output)


def ticket_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ticket record in a dataset, marked as decoded or rejected."""
    with Replay(spark, data_dir) as replay:
        tables = run_json_topic_ingest(
            spark, replay["topic_records"], replay.job, TOPIC, TICKET_SCHEMA
        )
    field_names = StructType.fromDDL(TICKET_SCHEMA).names
    return tables.outcomes("outcome", "DECODED").select(
        "log_offset", "record_time", "outcome", *field_names
    )


def ticket_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset's tickets of both schema versions, conformed to the target schema."""
    records_path = get_table_path(data_dir, "topic_records")
    return run_ticket_schema_evolution(spark, records_path, new_scratch_path(spark))
