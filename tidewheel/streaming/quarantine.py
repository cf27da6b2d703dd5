"""Quarantine the records that a job's Kafka sources cannot decode."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

from tidewheel.sources.kafka import KafkaTopic
from tidewheel.streaming.job import JobConfig


@contextmanager
def quarantining(
    spark: SparkSession, topics: Mapping[str, KafkaTopic], job: JobConfig
) -> Iterator[None]:
    """Append each topic's malformed records to a Parquet table while the `with` block runs `job`.

    The tables are stored at `<output>/_quarantine/<name>`. Each is written by a separate streaming
    query, because the job's filters would drop these records before they reach its output.
    """
    with ExitStack() as stack:
        queries = []
        for name, topic in topics.items():
            writer = topic.unreadable(topic.messages(spark)).writeStream.trigger(
                **job.pace()
            )
            checkpoint_path = f"{job.checkpoint}/quarantine/{name}"
            table_path = f"{job.output}/_quarantine/{name}"
            queries.append(
                writer.start(table_path, "parquet", checkpointLocation=checkpoint_path)
            )
            stack.callback(queries[-1].stop)
        yield
        for query in queries:
            if not (job.trigger and query.isActive):
                query.awaitTermination()
