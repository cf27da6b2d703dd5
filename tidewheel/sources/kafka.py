"""Kafka source for batch and streaming reads. Requires Spark's `spark-sql-kafka` package."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, shiftleft
from pyspark.sql.types import StructType

from tidewheel.functions.avro import AvroSchemas
from tidewheel.functions.time import parse_instant
from tidewheel.schemas import CHANGELOGS, ChangelogSpec
from tidewheel.sources.records import READABLE, decode_avro, decode_json, record_key

# The partition ID is packed into the low bits of `log_offset`. This makes it unique within a topic
# and preserves per-key ordering, since records with the same key share a partition.
_PARTITION_BITS = 16


@dataclass(frozen=True)
class KafkaTopic:
    """A source that reads one Kafka topic or a comma-separated list of topics.

    For schemas listed in `schemas.CHANGELOGS`, null values are treated as tombstones by default.

    Attributes:
        start: `earliest`, `latest`, or offsets by topic and partition in Spark's JSON format.
        time_column: Schema column to populate from the record timestamp.
        key_column: String column in the schema to populate from the record key.
        key_format: `raw` for text, or `json` for an object with the key column as a field.
        deleted_column: Schema column that is true for tombstones (records with a null value).
        avro_schemas: Schemas for Avro values in Schema Registry wire format. If unset, use JSON.
        client_options: Kafka consumer properties, such as `security.protocol`.
    """

    servers: str
    topics: str
    start: str = "earliest"
    records_per_batch: int | None = None
    time_column: str | None = None
    key_column: str | None = None
    key_format: str = "raw"
    deleted_column: str | None = None
    avro_schemas: AvroSchemas | None = None
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        options = {
            f"kafka.{name}": value for name, value in self.client_options.items()
        }
        options["kafka.bootstrap.servers"] = self.servers
        options["subscribe"] = self.topics
        options["startingOffsets"] = self.start
        if self.records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.records_per_batch)
        return options

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the available records as a batch DataFrame with the given schema."""
        return self.decode(
            spark.read.format("kafka").options(**self.options()).load(), schema
        )

    def stream(
        self, spark: SparkSession, schema: str, fill_cores: bool = False
    ) -> DataFrame:
        """Read records as a streaming DataFrame with the given schema."""
        return self.decode(self.messages(spark, fill_cores), schema)

    def messages(self, spark: SparkSession, fill_cores: bool = False) -> DataFrame:
        """Return the raw stream from Spark's Kafka source."""
        reader = spark.readStream.format("kafka").options(**self.options())
        if fill_cores:
            reader = reader.option(
                "minPartitions", spark.sparkContext.defaultParallelism
            )
        return reader.load()

    def decode(self, messages: DataFrame, schema: str) -> DataFrame:
        """Populate `schema` from record metadata where possible, and from the value otherwise.

        If the value is needed, malformed records are dropped. Use `unreadable` to retrieve them.
        """
        target_schema = StructType.fromDDL(schema)
        explicit_spec = ChangelogSpec(
            self.key_column, self.deleted_column, self.time_column
        )
        default_spec = CHANGELOGS.get(schema, ChangelogSpec(None, None, None))
        is_tombstone = isnull("record_value") & lit(
            bool(explicit_spec.deleted or default_spec.deleted)
        )
        key = record_key(
            self.key_format, explicit_spec.key or default_spec.key or "key"
        )
        metadata = key, is_tombstone, col("record_time")
        records = _to_topic_records(messages).withColumns(
            {name: value for name, value in zip(explicit_spec, metadata) if name}
        )

        value_schema = StructType(
            [column for column in target_schema if column.name not in records.columns]
        )
        if value_schema.names:
            records = self._decode_value(records, value_schema).filter(
                col(READABLE) | is_tombstone
            )
        coalesced_cols = {
            name: coalesce(name, value)
            for name, value in zip(default_spec, metadata)
            if name
        }
        return records.withColumns(coalesced_cols).to(target_schema)

    def unreadable(self, messages: DataFrame) -> DataFrame:
        """Return the raw records whose non-null value cannot be decoded."""
        records = _to_topic_records(messages).filter("record_value IS NOT NULL")
        decoded = self._decode_value(records, StructType.fromDDL("_any string"))
        return decoded.filter(~col(READABLE)).select(*records.columns)

    def _decode_value(self, records: DataFrame, value_schema: StructType) -> DataFrame:
        if self.avro_schemas:
            return decode_avro(records, None, self.avro_schemas)
        return decode_json(records, value_schema.toDDL(), parse_time=parse_instant)


def _to_topic_records(messages: DataFrame) -> DataFrame:
    return messages.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("log_offset"),
        "topic",
        col("key").alias("record_key"),
        col("value").alias("record_value"),
        col("timestamp").alias("record_time"),
    )
