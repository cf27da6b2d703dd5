"""Kafka sink. Requires Spark's `spark-sql-kafka` package."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tidewheel.sinks.records import encode_records


@dataclass(frozen=True)
class KafkaSink:
    """Publishes rows as JSON records, or as is if they already have `key` and `value` columns.

    Spark's Kafka writer provides at-least-once delivery, so consumers should upsert by `keys`.
    """

    servers: str
    topic: str
    keys: Sequence[str] = ()
    raw_key: bool = False
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def encode(self, rows: DataFrame) -> DataFrame:
        """Serialize rows for Spark's Kafka writer. Without `keys`, encoded records have no key."""
        if {"key", "value"} <= set(rows.columns):
            return rows.select(
                "key", "value", *{"timestamp"}.intersection(rows.columns)
            )
        records = encode_records(rows, self.keys, self.raw_key)
        return records if self.keys else records.select("value")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Publish a batch to the topic."""
        options = {
            f"kafka.{name}": value for name, value in self.client_options.items()
        }
        options["kafka.bootstrap.servers"] = self.servers
        self.encode(rows).write.format("kafka").options(
            topic=self.topic, **options
        ).save()
