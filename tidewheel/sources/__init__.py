"""Input sources. A source given as a plain string is treated as a path to Parquet files."""

from typing import Annotated, Protocol

from pyspark.sql import DataFrame, SparkSession

from tidewheel.sources.files import FileSource


class Streamable(Protocol):
    """A streaming source, such as `FileSource` or `KafkaTopic`."""

    def stream(
        self, spark: SparkSession, schema: str, fill_cores: bool = False
    ) -> DataFrame: ...


class Readable(Protocol):
    """A batch source, such as `FileSource` or `JdbcTable`."""

    def read(self, spark: SparkSession, schema: str) -> DataFrame: ...


StreamSource = str | Streamable
# A changelog that a job materializes as a lookup table. Do not rate-limit it, or the first events
# will be joined against an incomplete table.
LookupLog = Annotated[StreamSource, "lookup"]
TableSource = str | Readable | DataFrame


def read_stream(
    spark: SparkSession, source: StreamSource, schema: str, fill_cores: bool = False
) -> DataFrame:
    """Read a stream with `schema`. Set `fill_cores` to parallelize expensive per-row work."""
    return (FileSource(source) if isinstance(source, str) else source).stream(
        spark, schema, fill_cores
    )


def read_table(spark: SparkSession, source: TableSource, schema: str) -> DataFrame:
    """Read a table with `schema`. If `source` is already a DataFrame, return it unchanged."""
    if isinstance(source, DataFrame):
        return source
    return (FileSource(source) if isinstance(source, str) else source).read(
        spark, schema
    )
